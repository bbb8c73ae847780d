"""Parse and validate CSV order exports whose schema varies between files.

Spark's CSV reader applies one schema to all files and tolerates malformed quoting, so lines are split and
validated with regular expressions instead, each against the header of its own file.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwarden.functions.expressions import alias_columns
from cartwarden.operators.joins import lookup_join
from cartwarden.sources.schemas import ORDERS, ROW_NO

ACCEPTED = "accepted"

_IDS = ("order_id", "user_id", "session_id")
_AMOUNTS = ("gross_amount", "discount_amount")
EXPORT_COLUMNS = (*_IDS, "order_ts", "coupon_id", *_AMOUNTS, "shipping_pincode")

# A field is either fully quoted, with inner quotes doubled, or contains no quotes. Possessive quantifiers never
# backtrack, so a line of any length is matched in linear time and constant stack space.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_COLUMN_PATTERNS = {
    **dict.fromkeys(_IDS, r"\A[0-9]{1,18}\z"),
    **dict.fromkeys(_AMOUNTS, r"\A-?[0-9]{1,16}(\.[0-9]{1,2})?\z"),
}


def _split_fields(line_column: str) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    fields = F.regexp_extract_all(
        F.concat(line_column, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    return F.when(
        F.col(line_column).rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"),
        fields,
    )


def _unquote_sql(field: str) -> str:
    unescaped_sql = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""nullif(IF(startswith({field}, '"'), {unescaped_sql}, {field}), '')"""


def _parse_file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's header, field count and 1-based column positions (``<column>_at``, null if absent)."""

    def column_position_sql(column: str) -> str:
        candidate_names = filter(None, (column, ORDERS.stand_ins.get(column)))
        positions_sql = ", ".join(
            f"nullif(array_position(names, '{name}'), 0)" for name in candidate_names
        )
        return f"int(coalesce({positions_sql})) AS {column}_at"

    return (
        lines.groupBy("file_name")
        .agg(F.min_by("line_text", ROW_NO).alias("header"))
        .withColumn("fields", _split_fields("header"))
        .selectExpr(
            "*", f"transform(fields, field -> {_unquote_sql('field')}) AS names"
        )
        .selectExpr(
            "file_name",
            "header",
            "array_size(names) AS width",
            *map(column_position_sql, EXPORT_COLUMNS),
        )
    )


def validate_export_lines(lines: DataFrame) -> DataFrame:
    """Return every data line with its ``status`` and, if accepted, its values as raw order columns.

    A file's first line is its header; empty lines and repeated headers are skipped. Statuses, in order of
    precedence, are ``missing_column``, ``malformed``, ``bad_value`` and ``accepted``.
    """
    has_missing_column = " OR ".join(
        f"{column}_at IS NULL"
        for column in EXPORT_COLUMNS
        if column not in ORDERS.optional
    )
    has_bad_value = " OR ".join(
        f"{column} NOT RLIKE r'{pattern}'"
        for column, pattern in _COLUMN_PATTERNS.items()
    )
    status_sql = f"""
        CASE WHEN {has_missing_column} THEN 'missing_column'
             WHEN array_size(fields) IS DISTINCT FROM width THEN 'malformed'
             WHEN order_id IS NULL OR {has_bad_value} THEN 'bad_value'
             ELSE '{ACCEPTED}' END"""
    string_columns = {
        column: _unquote_sql(f"get(fields, {column}_at - 1)")
        for column in EXPORT_COLUMNS
    }
    typed_columns = {
        name: f"IF(status = '{ACCEPTED}', try_cast({name} AS {ORDERS.columns[name]}), NULL)"
        for name in string_columns
    }
    return (
        lookup_join(
            lines.select(ROW_NO, "file_name", "line_text"),
            _parse_file_headers(lines),
            "file_name",
        )
        .filter("line_text NOT IN ('', header)")
        .withColumn("fields", _split_fields("line_text"))
        .select("*", *alias_columns(**string_columns))
        .select("*", *alias_columns(status=status_sql))
        .select(
            ROW_NO, "file_name", "line_text", "status", *alias_columns(**typed_columns)
        )
    )
