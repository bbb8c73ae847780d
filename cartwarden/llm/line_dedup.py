"""Line-level deduplication of boilerplate repeated across a site's pages, such as menus, notices and signatures.

Lines are classified per site, by the fraction of the site's pages that contain them, so a sentence that is
boilerplate on one site is kept on another that only quotes it. Only built-in DataFrame operations are used.
Lines are counted by their 64-bit hash. Pages are then joined to their site's boilerplate, which Spark broadcasts if
there are few sites; otherwise the pages are shuffled once, with large sites split across many tasks.

Lines are split on line feeds and compared after trimming ASCII whitespace. Blank lines are never removed.
Pages without a site are treated as one site. Every row counts as a page, including duplicates and null texts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwarden.functions.expressions import ColumnOrName, alias_columns
from cartwarden.llm.corpus import make_unique_column_name, staged
from cartwarden.operators.joins import lookup_join, union_all

MAX_RATIO = 0.01
MIN_PAGES = 5

_LINES_PER_BUCKET = 8
_WHITE_SPACE = " \t\v\f\r"


def _hash_line(line: Column) -> Column:
    """Return the 64-bit hash of the trimmed line, or null if it is blank."""
    trimmed = F.btrim(line, F.lit(_WHITE_SPACE))
    return F.when(trimmed != "", F.xxhash64(trimmed))


def _find_boilerplate_lines(
    docs: DataFrame, site: ColumnOrName, max_ratio: float, min_pages: int
) -> DataFrame:
    pages = docs.select(
        *alias_columns(
            site=F.xxhash64(site), lines=F.transform(F.split("text", "\n"), _hash_line)
        )
    )
    site_totals = pages.groupBy("site").agg(*alias_columns(site_pages="count(*)"))
    frequent_lines = (
        pages.selectExpr("site", "explode_outer(array_distinct(lines)) AS line")
        .groupBy("site", "line")
        .agg(*alias_columns(line_pages="count(line)"))
        .filter(F.col("line_pages") >= min_pages)
    )
    line_stats = lookup_join(frequent_lines, site_totals, "site", "inner")
    return line_stats.filter(
        F.col("line_pages") / F.col("site_pages") > max_ratio
    ).select("site", "line")


def _build_hash_tables(boilerplate: DataFrame) -> DataFrame:
    """Return each site's boilerplate line hashes as an array of buckets for constant-time lookups.

    Regardless of its page count, a site has fewer boilerplate lines than its mean lines per page divided by
    ``max_ratio``.
    """
    bucket_counts = boilerplate.groupBy("site").agg(
        *alias_columns(buckets=f"ceil(count(*) / {_LINES_PER_BUCKET})")
    )
    entries = lookup_join(boilerplate, bucket_counts, "site").selectExpr(
        "site", "pmod(line, buckets) AS bucket", "line"
    )
    return (
        union_all(
            [
                entries,
                bucket_counts.selectExpr(
                    "site", "explode(sequence(0, buckets - 1)) AS bucket"
                ),
            ]
        )
        .groupBy("site", "bucket")
        .agg(*alias_columns(lines="collect_list(line)"))
        .groupBy("site")
        .agg(
            *alias_columns(
                buckets="sort_array(collect_list(struct(bucket, lines))).lines"
            )
        )
    )


def remove_boilerplate_lines(
    docs: DataFrame,
    site: ColumnOrName = "source",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Remove boilerplate lines from each row's ``text``, and add ``n_lines`` and ``n_lines_removed``.

    A line is removed from all pages of a site if it occurs on more than ``max_ratio`` of them and on at least
    ``min_pages``; without that minimum, a single-page site would lose all its text. ``site`` is a column or an
    expression, such as :func:`cartwarden.llm.html_text.url_host`. Null text stays null and has zero lines, a page
    containing only boilerplate becomes empty, and empty input yields no rows.
    """
    hash_tables = _build_hash_tables(
        staged(_find_boilerplate_lines(docs, site, max_ratio, min_pages), "boilerplate")
    )
    join_key, buckets_col, lines_col, retained_col = temp_cols = [
        make_unique_column_name(docs, name)
        for name in ("site", "buckets", "lines", "kept")
    ]

    def should_keep_line(line: Column) -> Column:
        bucket = F.get(
            buckets_col, F.pmod(_hash_line(line), F.array_size(buckets_col)).cast("int")
        )
        return ~F.array_contains(bucket, _hash_line(line)).eqNullSafe(True)

    output_cols = {
        "text": F.array_join(retained_col, "\n"),
        "n_lines": F.zeroifnull(F.array_size(lines_col)).cast("long"),
        "n_lines_removed": F.zeroifnull(
            F.array_size(lines_col) - F.array_size(retained_col)
        ).cast("long"),
    }
    return (
        lookup_join(
            docs.withColumn(join_key, F.xxhash64(site)),
            staged(hash_tables.toDF(join_key, buckets_col), "site-tables"),
            join_key,
        )
        .withColumn(lines_col, F.split("text", "\n"))
        .withColumn(retained_col, F.filter(lines_col, should_keep_line))
        .withColumns(output_cols)
        .drop(*temp_cols)
    )
