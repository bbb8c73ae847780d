"""Validate models against reference calculations, injected patterns and holdout accuracy."""

from datetime import datetime
from itertools import combinations

import numpy as np
import pytest

from cartwarden.behaviour.profiles import ABUSE_RATES
from cartwarden.models import losses, rules, unsupervised, weights
from cartwarden.models.logistic import fit_logistic, with_probability
from cartwarden.plans.signals import SIGNALS
from cartwarden.reports.patterns import PATTERN_SIGNALS
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import collect_by_key, run_sql
from tests.support.shops import write_shop

pytestmark = pytest.mark.slow

HOLDOUT_FILTER = "order_ts >= TIMESTAMP '2024-02-01'"


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def area_under_roc(labels, scores):
    positives = labels.sum()
    negatives = (1 - labels).sum()
    return (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_signal_weights_have_zero_gradient_on_order_level_data(spark, data_dir):
    fact_pdf = run_sql("fact_orders_enriched", data_dir).df().assign(intercept=1)
    weights_pdf = weights.learned_signal_weights(spark, data_dir).toPandas()
    design_matrix = fact_pdf[weights_pdf.term].to_numpy(float)
    coefficients = np.log(weights_pdf.odds_ratio.to_numpy())

    residuals = (
        1 / (1 + np.exp(-design_matrix @ coefficients)) - fact_pdf.loss_flag.to_numpy()
    )
    gradient = design_matrix.T @ residuals / len(fact_pdf) + 0.001 * coefficients * (
        weights_pdf.term != "intercept"
    )
    assert list(gradient) == pytest.approx([0] * 11, abs=1e-10)
    assert list(weights_pdf.fired_orders) == list(design_matrix.sum(axis=0))


@pytest.mark.parametrize(
    ("loss", "odds_ratio"), [("id < 1", pytest.approx(1)), ("true", None)]
)
def test_odds_ratio_is_one_for_constant_signals_and_null_for_constant_labels(
    spark, loss, odds_ratio
):
    signal_exprs = (f"{index % 2} AS {signal}" for index, signal in enumerate(SIGNALS))
    fact_df = spark.range(100_000).selectExpr(
        *signal_exprs, f"int({loss}) AS loss_flag"
    )
    odds_ratios = collect_by_key(
        weights.fit_signal_weights(fact_df), "term", "odds_ratio"
    )
    assert [odds_ratios[signal] for signal in SIGNALS] == [odds_ratio] * 10


def test_loss_model_outperforms_risk_score_on_holdout_auc(spark, large_sample_dir):
    predictions = losses.loss_probability_model(spark, large_sample_dir).toPandas()
    assert len(predictions) == len(
        run_sql("clean_orders", large_sample_dir).filter(HOLDOUT_FILTER)
    )
    baseline_auc = area_under_roc(predictions.loss_flag, predictions.risk_score)
    assert (
        area_under_roc(predictions.loss_flag, predictions.loss_probability)
        > baseline_auc
    )
    assert predictions.loss_probability.mean() == pytest.approx(
        predictions.loss_flag.mean(), abs=0.02
    )


def test_rto_model_outperforms_pincode_rate_on_holdout_auc(spark, large_sample_dir):
    predictions = losses.cod_rto_model(spark, large_sample_dir).toPandas()
    baseline_auc = area_under_roc(predictions.rto_flag, predictions.pincode_rto_rate)
    assert (
        area_under_roc(predictions.rto_flag, predictions.rto_probability) > baseline_auc
    )
    assert predictions.rto_probability.mean() == pytest.approx(
        predictions.rto_flag.mean(), abs=0.02
    )


def test_pincode_rates_come_from_training_orders_only(spark, awkward_dir):
    shipped = run_sql("orders_joined", awkward_dir).filter(
        "payment_method = 'cod' AND shipped_flag = 1"
    )
    train_pdf = shipped.filter(f"NOT ({HOLDOUT_FILTER})").df()
    holdout_pdf = shipped.filter(HOLDOUT_FILTER).df().set_index("order_id")
    pincode_rates = train_pdf.groupby("shipping_pincode").rto_flag.mean()
    expected = (
        holdout_pdf.shipping_pincode.map(pincode_rates)
        .fillna(train_pdf.rto_flag.mean())
        .to_dict()
    )
    assert collect_by_key(
        losses.cod_rto_model(spark, awkward_dir), "order_id", "pincode_rto_rate"
    ) == pytest.approx(expected)


@pytest.mark.parametrize(
    ("model", "probability"),
    [
        (losses.loss_probability_model, "loss_probability"),
        (losses.cod_rto_model, "rto_probability"),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, awkward_dir, tmp_path, model, probability
):
    before = collect_by_key(model(spark, awkward_dir), "order_id", probability)
    tables = generate_edge_case_tables()
    tables["refunds"] = [
        row for row in tables["refunds"] if row["order_id"] not in before
    ]
    for row in tables["shipments"]:
        if row["order_id"] in before:
            row["shipment_status"] = "rto"
    after = collect_by_key(
        model(spark, write_shop(tmp_path, **tables)), "order_id", probability
    )
    assert before
    assert all(0 <= prob <= 1 for prob in before.values())
    assert after == pytest.approx(before, abs=1e-9)


@pytest.mark.parametrize(
    ("training_times", "refunded", "chance"),
    [([], [], 0.5), ([1], [], 0), ([1], [1], 1)],
)
def test_saved_model_predicts_constant_for_empty_or_single_class_training_data(
    spark, tmp_path, training_times, refunded, chance
):
    orders = [
        {"order_id": month, "order_ts": datetime(2024, month, 1)}
        for month in [*training_times, 2]
    ]
    shop_dir = write_shop(
        tmp_path,
        orders=orders,
        refunds=[{"refund_id": key, "order_id": key} for key in refunded],
    )
    assert collect_by_key(
        losses.loss_probability_model(spark, shop_dir), "order_id", "loss_probability"
    ) == {2: chance}


def test_null_features_are_imputed_as_zero(spark):
    df = spark.range(200).selectExpr(
        "nullif(id % 2, 0) AS x", "int(id % 2 = 1 OR id % 10 = 0) AS label"
    )
    predictions_df = (
        with_probability(df, fit_logistic(df, "label", ["x"]), "chance")
        .select("x", "chance")
        .distinct()
    )
    assert collect_by_key(predictions_df, "x", "chance") == pytest.approx(
        {None: 0.2, 1: 1}, abs=0.02
    )


def test_anomaly_scores_are_squared_mahalanobis_distances(spark, data_dir):
    orders_pdf = run_sql("orders_joined", data_dir).df().set_index("order_id")
    features = np.log1p(
        orders_pdf[list(unsupervised.ANOMALY_MEASURES)]
        .astype(float)
        .fillna(0)
        .clip(lower=0)
    )
    centred = features - features.mean()
    expected = (
        (centred.to_numpy() @ np.linalg.pinv(features.cov()) * centred)
        .sum(axis=1)
        .to_dict()
    )
    scores = collect_by_key(
        unsupervised.order_anomaly_model(spark, data_dir), "order_id", "anomaly_score"
    )
    assert scores == pytest.approx(expected, rel=1e-9)


@pytest.mark.parametrize("orders", [1, 50])
def test_constant_and_duplicate_features_do_not_affect_anomaly_score(spark, orders):
    df = spark.range(orders).selectExpr(
        "id AS order_id", "id AS a", "id AS same_as_a", "0.7 AS constant"
    )
    scores = collect_by_key(
        unsupervised.mahalanobis_scores(df, ["a", "same_as_a", "constant"]),
        "order_id",
        "anomaly_score",
    )
    assert sum(scores.values()) == pytest.approx(orders - 1)


def test_clusters_are_compact_and_assign_accounts_to_nearest_centroid(spark, data_dir):
    profiles_pdf = (
        run_sql("user_behaviour_profiles", data_dir)
        .filter("orders > 0")
        .df()
        .set_index("user_id")
        .sort_index()
    )
    rates = profiles_pdf[list(ABUSE_RATES)]
    scaled_rates = (rates - rates.mean()) / rates.std()
    actual = (
        unsupervised.user_behaviour_clusters(spark, data_dir)
        .toPandas()
        .set_index("user_id")
        .sort_index()
    )

    centroids = scaled_rates.groupby(actual.cluster).mean()
    distances = np.linalg.norm(
        scaled_rates.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert actual.orders.equals(profiles_pdf.orders)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert list(actual.distance) == pytest.approx(
        distances[np.arange(len(actual)), actual.cluster]
    )
    assert (distances.argmin(axis=1) == actual.cluster).mean() >= 0.98
    assert (actual.distance**2).sum() <= 0.65 * (scaled_rates**2).to_numpy().sum()


@pytest.mark.parametrize(
    "values", [[1.0], [0.0, 1.0, 2.0], [0.0, 0.001, 0.002, 0.003, 500.0]]
)
def test_up_to_k_distinct_points_form_separate_clusters(spark, values):
    rows = [
        (user_id, 1, 0.0, value, 0.0, 0.0) for user_id, value in enumerate(values * 3)
    ]
    clustered_df = unsupervised.cluster_accounts(
        spark.createDataFrame(rows, ["user_id", "orders", *ABUSE_RATES])
    )
    assert clustered_df.selectExpr(
        "count(DISTINCT cluster)", "round(max(distance), 9)"
    ).first() == (len(values), 0)


def make_synthetic_fact_table(spark, loss_percent_expr):
    """Return synthetic orders with independent, hash-generated features.

    ``loss_percent_expr`` is a SQL expression for each order's loss probability, as a percentage.
    """
    return (
        spark.range(30_000)
        .selectExpr(
            "id AS order_id",
            "nullif(id % 9000, 0) AS user_id",
            *(
                f"nullif(pmod(xxhash64(id, '{name}'), 24), 7) AS {name}"
                for name in rules.NUMERIC_FEATURES
            ),
            *(
                f"""array("it's", 'b', NULL)[pmod(xxhash64(id, '{name}'), 3)] AS {name}"""
                for name in rules.CATEGORICAL_FEATURES
            ),
            *(
                f"int(pmod(xxhash64(id, '{name}'), 20) = 0) AS {name}"
                for name in PATTERN_SIGNALS
            ),
        )
        .selectExpr(
            "*",
            f"int(pmod(xxhash64(order_id), 100) < {loss_percent_expr}) AS loss_flag",
            "1.00 AS loss_amount",
        )
    )


def test_rule_discovery_recovers_injected_rule_and_excludes_known_patterns(spark):
    loss_percent_expr = """CASE WHEN cod_flag = 1 THEN 100 WHEN order_hour > 17 AND channel = "it's" THEN 60 ELSE 5 END"""
    top_rule = (
        rules.discover_rules(make_synthetic_fact_table(spark, loss_percent_expr))
        .orderBy("rule_no")
        .first()
    )
    assert {"order_hour > 17", r"channel = 'it\'s'"} <= set(
        top_rule.rule.split(" AND ")
    )
    assert top_rule.holdout_loss_rate == pytest.approx(0.6, abs=0.12)
    assert top_rule.holdout_lift > 4


def test_rule_discovery_recovers_independent_rules_without_spurious_conditions(spark):
    injected_rules = {
        r"channel = 'it\'s' AND order_hour > 17": 70,
        "coalesce(total_qty, 0) <= 2": 40,
        "item_count > 17 AND top_category = 'b'": 30,
    }
    loss_percent_expr = f"CASE {' '.join(f'WHEN {rule} THEN {rate}' for rule, rate in injected_rules.items())} ELSE 3 END"
    assert {
        row.rule
        for row in rules.discover_rules(
            make_synthetic_fact_table(spark, loss_percent_expr)
        ).collect()
    } == injected_rules.keys()


@pytest.mark.parametrize(
    ("feature", "threshold"),
    [
        (rules.Feature("total_qty"), 2.5),
        (rules.Feature("total_qty"), -2.5),
        (rules.Feature("channel", "app"), 0.5),
    ],
)
def test_sql_condition_matches_tree_split_for_nulls(spark, feature, threshold):
    nulls_df = spark.sql("SELECT bigint(NULL) AS total_qty, string(NULL) AS channel")
    branch_exprs = (
        f"({feature.condition(threshold, above)}) IS TRUE" for above in (True, False)
    )
    is_above, *actual = nulls_df.selectExpr(
        f"{feature.number()} > {threshold}", *branch_exprs
    ).first()
    assert actual == [is_above, not is_above]


def test_discovered_rules_generalize_to_holdout_accounts(spark, large_sample_dir):
    discovered_rules = rules.loss_rule_discovery(spark, large_sample_dir).collect()
    assert discovered_rules
    assert all(
        row.holdout_lift > 1.5 and row.rule.count(" AND ") < 3
        for row in discovered_rules
    )


def test_match_counts_are_exact_for_rules_with_shared_conditions(spark):
    rows = [(None if n % 11 == 0 else n % 50, int(n % 3 == 0)) for n in range(300)]
    matching_amounts = {
        f"amount > {threshold}": range(threshold + 1, 50) for threshold in range(20)
    }
    matching_amounts |= {
        f"coalesce(amount, 0) <= {threshold}": [None, *range(threshold + 1)]
        for threshold in range(10, 30)
    }
    candidates = [
        (),
        *combinations(matching_amounts, 1),
        *combinations(matching_amounts, 2),
    ]
    matches = (
        [
            loss
            for amount, loss in rows
            if all(amount in matching_amounts[cond] for cond in rule)
        ]
        for rule in candidates
    )
    actual = rules._count_matches(
        spark.createDataFrame(rows, "amount int, loss_flag int"), candidates
    )
    assert actual == [(len(flags), sum(flags)) for flags in matches]
