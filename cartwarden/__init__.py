"""Order-risk analytics for an online shop, on PySpark.

The main entry points are :class:`cartwarden.sources.shop.Shop`, which loads the raw tables, and
:func:`cartwarden.plans.fact.build_order_fact`, which builds a fact table with one scored row per order.
"""

__version__ = "0.1.0"
