"""Logistic regression over SQL features, saved as a Spark ML pipeline that needs only the input columns."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

TRAINING_END = date(2024, 2, 1)
"""Default cutoff date: earlier orders are used for training and the rest are scored."""

_L2_PENALTY = 0.001


def split_by_time(orders: DataFrame, training_end: date) -> tuple[DataFrame, DataFrame]:
    """Split orders into those before ``training_end`` and those on or after it, dropping any with a null timestamp."""
    cutoff = f"TIMESTAMP_NTZ '{training_end.isoformat()}'"
    return orders.filter(f"order_ts < {cutoff}"), orders.filter(f"order_ts >= {cutoff}")


def fit_logistic(
    train_df: DataFrame, label_col: str, features: Sequence[str]
) -> PipelineModel:
    """Fit a logistic regression for the probability that ``label_col`` is 1. Null features are treated as 0.

    If the training data has only one class, the model always predicts that class. If it is empty, it predicts 0.5.
    """
    (base_rate,) = train_df.selectExpr(f"avg({label_col})").first()
    if base_rate in (None, 0, 1):
        probability = 0.5 if base_rate is None else base_rate
        statement = f"SELECT *, array({1 - probability}D, {probability}D) AS probability FROM __THIS__"
        return PipelineModel([SQLTransformer(statement=statement)])

    inputs = {f"_input_{index}": feature for index, feature in enumerate(features)}
    features_sql = ", ".join(
        f"coalesce(double({feature}), 0) AS {name}" for name, feature in inputs.items()
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {features_sql} FROM __THIS__"),
        VectorAssembler(inputCols=list(inputs), outputCol="features"),
        LogisticRegression(labelCol=label_col, regParam=_L2_PENALTY, tol=1e-5),
    ]
    return Pipeline(stages=stages).fit(train_df)


def with_probability(df: DataFrame, model: PipelineModel, output_col: str) -> DataFrame:
    """Add ``output_col``, the positive-class probability predicted by a model from :func:`fit_logistic`."""
    scored = model.transform(df)
    is_vector = dict(scored.dtypes)["probability"] == "vector"
    probabilities = (
        vector_to_array(scored["probability"]) if is_vector else scored["probability"]
    )
    return scored.select(*df.columns, probabilities[1].alias(output_col))
