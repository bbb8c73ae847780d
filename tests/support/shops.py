"""Helpers for writing small shop datasets as Parquet tables."""

from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from cartwarden.sources import schemas
from cartwarden.sources.schemas import MONEY, ROW_NO, Table

ALL_TABLES = [table for table in vars(schemas).values() if isinstance(table, Table)]

_TYPES = {
    "bigint": (pa.int64(), int),
    "int": (pa.int32(), int),
    "string": (pa.string(), str),
    "date": (pa.date32(), date.fromisoformat),
    "timestamp_ntz": (pa.timestamp("us"), datetime.fromisoformat),
    MONEY: (pa.decimal128(18, 2), Decimal),
}


def make_records(columns, *rows):
    """Convert tuples to dicts keyed by the space-separated names in ``columns``."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_arrow_table(table, rows):
    """Build an Arrow table from dicts. Missing columns are null, and ``row_no`` defaults to the 1-based position."""
    numbered_rows = [{ROW_NO: position, **row} for position, row in enumerate(rows, 1)]
    columns = {}
    for name, dtype in table.columns.items():
        arrow_type, parse = _TYPES[dtype]
        values = [
            None if row.get(name) is None else parse(str(row[name]))
            for row in numbered_rows
        ]
        columns[name] = pa.array(values, arrow_type)
    return pa.table(columns)


def make_dataframe(spark, table, rows):
    """Build a DataFrame from dicts using :func:`make_arrow_table`."""
    return spark.createDataFrame(make_arrow_table(table, rows), table.ddl)


def write_shop(data_dir, **rows_by_table):
    """Write every raw table to ``data_dir``. Keywords are table names without ``shop_``; omitted tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for table in ALL_TABLES:
        rows = rows_by_table.pop(table.name.removeprefix("shop_"), [])
        pq.write_table(
            make_arrow_table(table, rows), data_dir / f"{table.name}.parquet"
        )
    assert not rows_by_table, f"Unknown tables: {list(rows_by_table)}"
    return str(data_dir)
