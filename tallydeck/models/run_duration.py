"""Linear regression of crawler run duration on workload."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, covar_pop, expr, lit

from tallydeck.functions.clock import seconds_between

# Features within this tolerance of perfect correlation are treated as collinear.
_COLLINEARITY_TOLERANCE = 1e-12


def predict_durations(runs_df: DataFrame) -> DataFrame:
    """Return each run's actual and expected seconds, using a least-squares fit on upstream calls and menus changed."""
    valid_df = runs_df.filter("fin > debut").dropna(
        subset=["requetes", "debut_menus", "fin_menus"]
    )
    features_df = valid_df.select(
        "id",
        seconds_between("debut", "fin").cast("double").alias("actual_seconds"),
        expr("double(requetes) AS calls"),
        expr("abs(double(fin_menus) - debut_menus) AS menus_changed"),
    )
    fitted_df = with_least_squares_fit(
        features_df, "actual_seconds", ["calls", "menus_changed"], "expected_seconds"
    )
    return fitted_df.select("id", "actual_seconds", "expected_seconds")


def with_least_squares_fit(
    df: DataFrame, target_col: str, feature_cols: list[str], prediction_col: str
) -> DataFrame:
    """Add ``prediction_col``, the ordinary least-squares fit of ``target_col`` on ``feature_cols`` and an intercept.

    Means and covariances come from a single aggregation. Solving with the pseudo-inverse keeps the fit exact for
    constant or collinear features, where Spark's own regression falls back to an iterative approximation.
    """
    columns = [*feature_cols, target_col]
    means, covariances = df.agg(
        array(*[avg(column) for column in columns]),
        array(
            *[
                array(*[covar_pop(feature, column) for column in columns])
                for feature in feature_cols
            ]
        ),
    ).first()
    if means[-1] is None:
        return df.withColumn(prediction_col, lit(None).cast("double"))

    cov = np.array(covariances)
    stddevs = np.sqrt(cov.diagonal())
    scale = np.divide(1.0, stddevs, out=np.zeros_like(stddevs), where=stddevs > 0)
    correlations = cov[:, :-1] * np.outer(scale, scale)
    coefs = scale * (
        np.linalg.pinv(correlations, _COLLINEARITY_TOLERANCE, hermitian=True)
        @ (scale * cov[:, -1])
    )
    terms = [
        (col(name) - mean) * float(coef)
        for name, mean, coef in zip(feature_cols, means[:-1], coefs, strict=True)
    ]
    return df.withColumn(prediction_col, sum(terms, lit(means[-1])))
