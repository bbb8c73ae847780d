"""Small helpers for writing projections and aggregates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

MONEY_TOTAL = "decimal(28,2)"


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def alias_columns(**expressions: Column | str) -> list[Column]:
    """Convert ``name=expression`` pairs (SQL strings or columns) to aliased columns for ``select`` or ``agg``."""
    return [
        (
            F.expr(f"{expression} AS {name}")
            if isinstance(expression, str)
            else expression.alias(name)
        )
        for name, expression in expressions.items()
    ]


def flag_sql(condition: str) -> str:
    """Return a SQL expression that is 1 if ``condition`` is true, and 0 if it is false or null."""
    return f"IF({condition}, 1, 0)"


def money_total_sql(amount: str, where: str | None = None) -> str:
    """Return SQL for the exact sum of ``amount`` over the rows matching ``where``; 0 if there are none."""
    term = amount if where is None else f"IF({where}, {amount}, NULL)"
    return f"CAST(coalesce(sum({term}), 0) AS {MONEY_TOTAL})"
