"""Complaint guardrail metrics, which measure whether treatment accounts open more support tickets during a trial."""

from pyspark.sql import DataFrame, SparkSession

from cartwarden.controls.experiments import filter_to_trial_period, get_trial_members
from cartwarden.functions.expressions import alias_columns
from cartwarden.operators.dedup import first_per_key
from cartwarden.operators.joins import lookup_join
from cartwarden.plans.cleaning import prepare_orders
from cartwarden.sources.shop import Shop


def clean_tickets(raw_tickets: DataFrame, orders: DataFrame) -> DataFrame:
    """Deduplicate tickets (keeping the first row), lowercase the topic and fill a null ``user_id`` from the order."""
    buyers = orders.selectExpr("order_id", "user_id AS buyer")
    return lookup_join(
        first_per_key(raw_tickets, ["ticket_id"]), buyers, "order_id"
    ).select(
        "ticket_id",
        "opened_ts",
        *alias_columns(user_id="coalesce(user_id, buyer)", topic="lower(topic)"),
    )


def count_complaints_by_arm(members: DataFrame, tickets: DataFrame) -> DataFrame:
    """Return each arm's ticket counts during the trial and its tickets per member relative to the control arm."""
    member_ticket_counts = (
        filter_to_trial_period(members, tickets, "opened_ts")
        .groupBy("experiment", "user_id")
        .agg(
            *alias_columns(
                tickets="count(*)", payment_tickets="count_if(topic = 'payment')"
            )
        )
    )
    aggregates = alias_columns(
        members="count(*)",
        tickets="coalesce(sum(tickets), 0)",
        payment_tickets="coalesce(sum(payment_tickets), 0)",
        complainants="count(tickets)",
    )

    def build_ratio_sql(count_column: str) -> str:
        control_rate = f"max(IF(arm = 'control', {count_column} / members, NULL)) OVER (PARTITION BY experiment)"
        return f"try_divide({count_column} / members, {control_rate})"

    arm_metrics = (
        members.join(member_ticket_counts, ["experiment", "user_id"], "left")
        .groupBy("experiment", "arm")
        .agg(*aggregates)
    )
    return arm_metrics.select(
        "*",
        *alias_columns(
            ticket_ratio=build_ratio_sql("tickets"),
            payment_ticket_ratio=build_ratio_sql("payment_tickets"),
        ),
    )


def experiment_complaint_guardrails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare overall and payment-related support ticket rates between each trial's treatment and control arms."""
    shop = Shop.from_parquet(spark, data_dir)
    tickets = clean_tickets(shop.support_tickets, prepare_orders(shop.orders))
    return count_complaints_by_arm(get_trial_members(shop.experiment_arms), tickets)
