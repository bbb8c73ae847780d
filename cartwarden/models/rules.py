"""Rule mining for loss orders that match none of the hand-written patterns.

Rules are learned by sequential covering: each is fitted on the orders that earlier rules do not match. Candidates are
subsets of the conditions along the decision paths of a shallow random forest. All candidates are evaluated in one
pass, and the highest-scoring one is selected. The selected rules are then evaluated on holdout accounts.
A rule is a Spark SQL predicate on the fact table and the account's refund history, so it can be reused as a pattern.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import combinations
from math import floor, log, sqrt
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cartwarden.behaviour.history import compute_refund_history
from cartwarden.functions.expressions import alias_columns
from cartwarden.operators.summaries import explode_segments, subset_totals
from cartwarden.plans.cleaning import prepare_orders
from cartwarden.plans.fact import build_order_fact
from cartwarden.plans.measures import measure_sql, measures
from cartwarden.reports.patterns import PATTERN_SIGNALS, PATTERNS
from cartwarden.sources.scratch import materialize, scratch_path
from cartwarden.sources.shop import Shop

# Features available to rules. Numeric features map to the number of decimal places kept in their thresholds.
NUMERIC_FEATURES = {
    "net_amount": 0,
    "coupon_discount_pct": 2,
    "account_age_days": 0,
    "order_hour": 0,
    "item_count": 0,
    "total_qty": 0,
    "payment_fail_count_before_success": 0,
    "device_reuse_count": 0,
    "pincode_reuse_count": 0,
    "coupon_variety": 0,
    "earlier_orders": 0,
    "earlier_refunds": 0,
    "earlier_refund_rate": 2,
}
CATEGORICAL_FEATURES = (
    "payment_method",
    "top_category",
    "channel",
    "shipping_city_tier",
    "coupon_type",
)

MIN_SUPPORT = 0.01
"""Minimum fraction of training orders that a rule or categorical value must cover."""

MIN_LIFT = 1.5
"""Minimum lift over the baseline loss rate, measured at the rule's lower confidence bound."""

_NUM_TREES = 20
_BITS_PER_WORD = 31

Rule = tuple[str, ...]


class Feature(NamedTuple):
    """A numeric feature, or a one-hot indicator for a single categorical ``value``."""

    column: str
    value: str | None = None

    def number(self) -> str:
        """Return a SQL expression that encodes the feature as a finite, non-null double."""
        if self.value is None:
            return f"least(greatest(coalesce(double({self.column}), 0), -1e18), 1e18)"
        return f"double({self.column} <=> {self._literal()})"

    def condition(self, threshold: float, above: bool) -> str:
        """Return the SQL predicate for one side of a split, handling nulls the same way as the tree."""
        if self.value is not None:
            return f"{self.column} {'=' if above else 'IS DISTINCT FROM'} {self._literal()}"
        decimals = NUMERIC_FEATURES[self.column]
        operand = (
            f"coalesce({self.column}, 0)" if above == (threshold < 0) else self.column
        )
        return f"{operand} {'>' if above else '<='} {floor(threshold * 10**decimals) / 10**decimals:.{decimals}f}"

    def _literal(self) -> str:
        return "'" + self.value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def discover_rules(
    fact_df: DataFrame, max_rules: int = 5, max_conditions: int = 3
) -> DataFrame:
    """Return up to ``max_rules`` rules with their loss rates on the training set and a 25% account holdout.

    Lift is relative to all orders that match no pattern. The result is empty if no rule has significant lift.
    """
    matches_pattern = " OR ".join(f"({condition})" for condition in PATTERNS.values())
    holdout_expr = "pmod(xxhash64(coalesce(user_id, order_id)), 4) = 0 AS held_out"
    unmatched_df = fact_df.filter(f"NOT ({matches_pattern})").selectExpr(
        *NUMERIC_FEATURES,
        *CATEGORICAL_FEATURES,
        "loss_flag",
        "loss_amount",
        holdout_expr,
    )
    unmatched_df = materialize(unmatched_df, "missed-orders")

    train_df = unmatched_df.filter("NOT held_out")
    order_count, loss_count = train_df.agg(*measures("orders", "loss_orders")).first()
    features = _build_features(train_df, min_orders=order_count * MIN_SUPPORT)
    rules = []
    while len(rules) < max_rules and not train_df.filter("loss_flag = 1").isEmpty():
        best_rule = _select_best_rule(
            train_df,
            _generate_candidate_rules(train_df, features, max_conditions),
            min_rate=MIN_LIFT * loss_count / order_count,
        )
        if best_rule is None:
            break
        rules.append(" AND ".join(best_rule))
        train_df = train_df.filter(f"({rules[-1]}) IS NOT TRUE")
    return _build_rule_report(unmatched_df, rules)


def _wilson_lower_bound(losses: float, orders: float) -> float:
    """Return the one-sided 95% Wilson lower bound on the loss rate, which penalises small samples."""
    z = 1.645
    return (
        losses
        + z * z / 2
        - z * sqrt(losses * (orders - losses) / max(orders, 1) + z * z / 4)
    ) / (orders + z * z)


def _build_features(train_df: DataFrame, min_orders: float) -> list[Feature]:
    # Safe to collect: at most 1 / MIN_SUPPORT values per categorical column meet the threshold.
    frequent_df = (
        explode_segments(train_df, CATEGORICAL_FEATURES)
        .groupBy("dimension", "segment")
        .count()
        .filter(F.col("count") >= min_orders)
    )
    return [
        *map(Feature, NUMERIC_FEATURES),
        *sorted(Feature(row.dimension, row.segment) for row in frequent_df.collect()),
    ]


def _generate_candidate_rules(
    train_df: DataFrame, features: Sequence[Feature], max_conditions: int
) -> list[Rule]:
    feature_vector = array_to_vector(
        F.expr(f"array({', '.join(feature.number() for feature in features)})")
    )
    # Regression trees split a binary label as Gini impurity would, but keep branches where losses are the minority.
    forest = RandomForestRegressor(
        labelCol="loss_flag",
        numTrees=_NUM_TREES,
        maxDepth=max_conditions,
        minWeightFractionPerNode=MIN_SUPPORT,
        featureSubsetStrategy="onethird",
        bootstrap=False,
        seed=0,
    ).fit(train_df.select(feature_vector.alias("features"), "loss_flag"))

    # Reading the saved model is the only public way to access tree nodes from Python.
    path = scratch_path(train_df.sparkSession, "forest")
    forest.save(path)
    nodes_df = train_df.sparkSession.read.parquet(f"{path}/data")
    nodes = {(row.treeID, row.nodeData.id): row.nodeData for row in nodes_df.collect()}
    tree_paths = {
        path
        for tree_id in range(_NUM_TREES)
        for path in _iter_tree_paths(nodes, features, tree_id, 0, {})
    }
    return sorted(
        {
            rule
            for path in tree_paths
            for size in range(len(path))
            for rule in combinations(path, size + 1)
        }
    )


def _iter_tree_paths(
    nodes: Mapping[tuple[int, int], Row],
    features: Sequence[Feature],
    tree_id: int,
    node_id: int,
    conditions: Mapping[tuple[Feature, bool], str],
) -> Iterator[Rule]:
    """Yield the path conditions for a node and each of its descendants. A tighter bound replaces a looser one."""
    node = nodes[tree_id, node_id]
    if conditions:
        yield tuple(sorted(conditions.values()))
    if node.leftChild >= 0:
        feature, (threshold,) = (
            features[node.split.featureIndex],
            node.split.leftCategoriesOrThreshold,
        )
        for child_id, above in ((node.leftChild, False), (node.rightChild, True)):
            child_conditions = {
                **conditions,
                (feature, above): feature.condition(threshold, above),
            }
            yield from _iter_tree_paths(
                nodes, features, tree_id, child_id, child_conditions
            )


def _count_matches(train_df: DataFrame, rules: Sequence[Rule]) -> list[tuple[int, int]]:
    """Return the number of orders and losses that each rule matches.

    Hundreds of rules share a few dozen conditions, so each condition is evaluated once per order and packed into a
    bitset. Orders are aggregated by bitset, and each rule is applied as a bitmask.
    """
    conditions = sorted({"true", *(condition for rule in rules for condition in rule)})
    words = {
        f"word_{i}": conditions[i : i + _BITS_PER_WORD]
        for i in range(0, len(conditions), _BITS_PER_WORD)
    }
    bitset_exprs, mask_exprs = {}, {}
    for name, predicates in words.items():
        bitset_exprs[name] = " | ".join(
            f"IF({predicate}, {1 << bit}, 0)"
            for bit, predicate in enumerate(predicates)
        )
        rule_masks = (
            sum(
                1 << bit
                for bit, predicate in enumerate(predicates)
                if predicate in rule
            )
            for rule in rules
        )
        mask_exprs[name] = f"array({', '.join(map(str, rule_masks))})[rule_no]"
    bitset_groups = train_df.select(
        "loss_flag", *alias_columns(**bitset_exprs)
    ).groupBy(*words)
    totals_df = (
        bitset_groups.agg(*alias_columns(orders="count(*)", losses="sum(loss_flag)"))
        # The aggregate is small but expensive to process, so stop Spark from coalescing its partitions.
        .repartition(train_df.sparkSession.sparkContext.defaultParallelism)
        .selectExpr("*", f"explode(sequence(0, {len(rules) - 1})) AS rule_no")
        .filter(
            " AND ".join(f"({mask} & ~{name}) = 0" for name, mask in mask_exprs.items())
        )
        .groupBy("rule_no")
        .sum("orders", "losses")
    )
    counts_by_rule = {
        rule_no: (orders, losses) for rule_no, orders, losses in totals_df.collect()
    }
    return [counts_by_rule.get(rule_no, (0, 0)) for rule_no in range(len(rules))]


def _select_best_rule(
    train_df: DataFrame, candidates: Sequence[Rule], min_rate: float
) -> Rule | None:
    """Select the best candidate by log-likelihood gain, which favours high support, with a penalty per condition."""
    (total_orders, total_losses), *counts = _count_matches(train_df, [(), *candidates])
    baseline_log_likelihood = _log_likelihood(total_losses, total_orders)
    scores = {
        rule: _log_likelihood(matched_losses, matched_orders)
        + _log_likelihood(total_losses - matched_losses, total_orders - matched_orders)
        - baseline_log_likelihood
        - len(rule) * log(total_orders)
        for rule, (matched_orders, matched_losses) in zip(
            candidates, counts, strict=True
        )
        if _wilson_lower_bound(matched_losses, matched_orders) > min_rate
    }
    return max(
        (rule for rule in scores if scores[rule] > 0), key=scores.get, default=None
    )


def _log_likelihood(losses: float, orders: float) -> float:
    return sum(
        count * log(count / orders) for count in (losses, orders - losses) if count > 0
    )


def _build_rule_report(unmatched_df: DataFrame, rules: Sequence[str]) -> DataFrame:
    totals_df = subset_totals(
        unmatched_df,
        "rule_no",
        dict(enumerate(["true", *rules])),
        **measure_sql("orders", "loss_orders", "loss_amount"),
        holdout_orders="count_if(held_out)",
        holdout_losses="count_if(held_out AND loss_flag = 1)",
    )
    holdout_rate = "try_divide(holdout_losses, holdout_orders)"
    return totals_df.filter("rule_no > 0").select(
        "rule_no",
        F.get(F.lit(["true", *rules]), "rule_no").alias("rule"),
        "orders",
        "loss_orders",
        "loss_amount",
        *alias_columns(
            training_loss_rate="try_divide(loss_orders - holdout_losses, orders - holdout_orders)",
            holdout_orders="holdout_orders",
            holdout_loss_rate=holdout_rate,
            holdout_lift=f"try_divide({holdout_rate}, try_divide(all_holdout_losses, all_holdout_orders))",
        ),
    )


def loss_rule_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover short, interpretable rules for loss orders that the hand-written patterns miss."""
    shop = Shop.from_parquet(spark, data_dir)
    history_df = compute_refund_history(prepare_orders(shop.orders), shop.refunds)
    features = [
        column
        for column in (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES)
        if column not in history_df.columns
    ]
    fact_df = build_order_fact(
        shop,
        [
            "order_id",
            "user_id",
            *features,
            *PATTERN_SIGNALS,
            "loss_flag",
            "loss_amount",
        ],
    )
    return discover_rules(fact_df.join(history_df, "order_id", "left"))
