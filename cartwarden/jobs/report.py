"""Analysis report job: builds the trend, pattern, segment and impact tables from the saved fact table."""

from pyspark.sql import DataFrame, SparkSession

from cartwarden.functions.expressions import alias_columns
from cartwarden.jobs.curated import load_fact, publish_fact
from cartwarden.operators.summaries import explode_segments, subset_totals
from cartwarden.plans.measures import measure_sql
from cartwarden.plans.scoring import IS_HIGH_RISK
from cartwarden.reports.impact import estimate_impact
from cartwarden.reports.patterns import PATTERNS, patterns_by_tier, summarize_patterns
from cartwarden.reports.segments import rank_segments
from cartwarden.reports.trends import weekly_trends
from cartwarden.session import run_concurrently
from cartwarden.sources.files import DEFAULT_FILE_OPTIONS, FileOptions
from cartwarden.sources.outputs import publish_csv
from cartwarden.sources.scratch import materialize, scratch_path, scratch_scope
from cartwarden.sources.shop import Shop

HEADLINES_TABLE_NAME = "headline_counts"


def headline_counts(fact: DataFrame) -> DataFrame:
    """Return the order count and net amount per week, risk band, discount flag, pattern and impact category."""
    measures = measure_sql("orders", "net_amount")
    segment_totals_df = (
        explode_segments(
            fact.withColumnRenamed("week_start", "week"),
            ["week", "risk_band", "high_discount_flag"],
        )
        .groupBy(*alias_columns(section="dimension", item="segment"))
        .agg(*alias_columns(**measures))
    )
    subset_conditions = {
        **{f"pattern/{name}": condition for name, condition in PATTERNS.items()},
        "impact/refunded": "refund_flag = 1",
        "impact/high_risk": IS_HIGH_RISK,
    }
    subset_totals_df = subset_totals(
        fact, "entry", subset_conditions, **measures
    ).select(
        *alias_columns(
            section="split_part(entry, '/', 1)", item="split_part(entry, '/', 2)"
        ),
        *measures,
    )
    return segment_totals_df.unionByName(subset_totals_df)


REPORT_TABLES = {
    "weekly_risk_trends": weekly_trends,
    "fraud_pattern_summary": summarize_patterns,
    "pattern_tier_distribution": patterns_by_tier,
    "segment_rankings": rank_segments,
    "impact_estimate": estimate_impact,
    HEADLINES_TABLE_NAME: headline_counts,
}


def build_report(
    spark: SparkSession,
    fact_path: str,
    output_dir: str,
    options: FileOptions = DEFAULT_FILE_OPTIONS,
) -> DataFrame:
    """Rebuild :data:`REPORT_TABLES` in ``output_dir`` from ``fact_path`` and return the headline counts.

    The fact table is fully parsed once up front, so a malformed row fails the job before any table is overwritten.
    """
    with scratch_scope(spark):
        fact = materialize(load_fact(spark, fact_path, options), "fact")

        def publish_table(name: str) -> tuple[str, DataFrame]:
            return name, publish_csv(REPORT_TABLES[name](fact), f"{output_dir}/{name}")

        return dict(run_concurrently(spark, publish_table, REPORT_TABLES))[
            HEADLINES_TABLE_NAME
        ]


def analysis_report_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the fact table, build the report tables from it, and return the headline counts."""
    fact_path = scratch_path(spark, "fact")
    publish_fact(Shop.from_parquet(spark, data_dir), fact_path)
    return build_report(spark, fact_path, output_dir or scratch_path(spark, "report"))
