"""Predict the probability that a request misses the latency target, using only features known when it arrives."""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tallydeck.dashboard.params import with_param_map
from tallydeck.functions.clock import timestamp_ntz_lit
from tallydeck.functions.requests import IS_SLOW, route_of
from tallydeck.storage.scratch import materialized

_CATEGORICAL_FEATURES = ("route", "method", "api_version", "has_key", "time_slot")

# Number of feature hashing buckets. On a collision, the more frequent value dominates the shared coefficient.
_NUM_HASHED_FEATURES = 1 << 16

# L2 regularization strength, in examples. It shrinks the effect of rare feature values and weakens with more data.
_PRIOR_EXAMPLES = 1.0
_MAX_ITERATIONS = 25


def build_labelled_requests(log_df: DataFrame) -> DataFrame:
    """Return deduplicated timed requests with their features and ``slow`` label, dropping all other response fields."""
    return (
        log_df.dropna(subset=["created_at", "process_time"])
        .withColumn("route", route_of("path"))
        .selectExpr(
            "id",
            f"{IS_SLOW} AS slow",
            "route",
            "method",
            "api_version",
            "key IS NOT NULL AS has_key",
            "IF(weekday(created_at) < 5, 'weekday ', 'weekend ') || hour(created_at) AS time_slot",
            "params",
        )
        .distinct()
    )


def fit(requests_df: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression on the output of :func:`build_labelled_requests`, or return ``None`` if it is empty.

    Requests with the same features and label become one weighted example, so solver iterations do not rescan the log.
    """
    grouped_df = _with_feature_tokens(
        requests_df.groupBy(*_CATEGORICAL_FEATURES, "params", "slow").count()
    )
    examples_df = grouped_df.groupBy("tokens", expr("double(slow) AS label")).agg(
        expr("sum(count) AS weight")
    )
    examples_df = materialized(examples_df, "slow-request-examples")
    (total_weight,) = examples_df.selectExpr("sum(weight)").first()
    if total_weight is None:
        return None
    hashing_tf = HashingTF(
        inputCol="tokens",
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
        binary=True,
    )
    regression = LogisticRegression(
        family="binomial",
        weightCol="weight",
        regParam=_PRIOR_EXAMPLES / total_weight,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
    )
    return Pipeline(stages=[hashing_tf, regression]).fit(examples_df)


def score(model: PipelineModel | None, requests_df: DataFrame) -> DataFrame:
    """Add ``risk``, the predicted probability that a request is slow, or 0.5 if there is no model."""
    if model is None:
        return requests_df.withColumn("risk", lit(0.5))
    scored_df = model.transform(_with_feature_tokens(requests_df))
    return scored_df.select(
        *requests_df.columns, vector_to_array("probability")[1].alias("risk")
    )


def score_requests_from_cutoff(log_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on requests before ``cutoff`` and return the predicted risk and actual label of the remaining requests."""
    is_before_cutoff = col("created_at") < timestamp_ntz_lit(cutoff)
    model = fit(build_labelled_requests(log_df.filter(is_before_cutoff)))
    return score(
        model, build_labelled_requests(log_df.filter(~is_before_cutoff))
    ).select("id", "slow", "risk")


def _with_feature_tokens(df: DataFrame) -> DataFrame:
    """Add ``tokens``: one ``feature=value`` string per categorical feature and one ``param=name`` per parameter."""
    feature_tokens = ", ".join(
        f"concat_ws('=', '{feature}', string({feature}))"
        for feature in _CATEGORICAL_FEATURES
    )
    param_tokens = (
        "transform(coalesce(map_keys(param_map), array()), name -> 'param=' || name)"
    )
    return (
        with_param_map(df)
        .withColumn("tokens", expr(f"concat(array({feature_tokens}), {param_tokens})"))
        .drop("param_map")
    )
