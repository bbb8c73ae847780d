"""Pass undeclared order, user and coupon columns through to the fact table, preserving types and values.

Each source's extra columns are packed into a struct to avoid name collisions with fact columns, then flattened at
the end. On a collision, the fact column takes precedence, followed by the order column; any other column gets the
prefix of its source.
"""

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwarden.sources.schemas import COUPONS, ORDERS, USERS, Table, quoted
from cartwarden.sources.shop import Shop


class ExtraColumns(NamedTuple):
    """The columns of a source table that are not in its declared schema."""

    table: Table
    prefix: str

    @property
    def column(self) -> str:
        """The name of the struct that holds the extra columns."""
        return f"{self.prefix}extras"

    def names(self, shop: Shop) -> list[str]:
        """Return the names of this table's extra columns in ``shop``."""
        return self.table.undeclared(shop.table(self.table))

    def bundled(self, shop: Shop) -> DataFrame:
        """Return the source table with any extra columns packed into a struct."""
        df = shop.table(self.table)
        extra_cols = self.names(shop)
        return (
            df.select(
                *self.table.columns,
                F.struct(*map(quoted, extra_cols)).alias(self.column),
            )
            if extra_cols
            else df
        )


ORDER_EXTRAS = ExtraColumns(ORDERS, "order_")
USER_EXTRAS = ExtraColumns(USERS, "user_")
COUPON_EXTRAS = ExtraColumns(COUPONS, "coupon_")
SOURCES = (ORDER_EXTRAS, USER_EXTRAS, COUPON_EXTRAS)


def flatten_extras(fact: DataFrame, sources: Sequence[ExtraColumns]) -> DataFrame:
    """Flatten the structs of ``sources`` into top-level columns, adding prefixes to resolve name collisions."""
    if not sources:
        return fact
    fact_cols = fact.drop(*(source.column for source in sources)).columns
    extras = [
        (source, name)
        for source in sources
        for name in fact.schema[source.column].dataType.names
    ]
    name_counts = Counter(name.lower() for _, name in extras)
    used_names = {name.lower() for name in fact_cols}
    flattened_cols = []
    for source, name in extras:
        output_name = name
        if (
            name.lower() in used_names
            or name_counts[name.lower()] > 1
            and source is not ORDER_EXTRAS
        ):
            while (
                output_name.lower() in used_names or output_name.lower() in name_counts
            ):
                output_name = source.prefix + output_name
        used_names.add(output_name.lower())
        flattened_cols.append(F.col(source.column)[name].alias(output_name))
    return fact.select(*fact_cols, *flattened_cols)
