"""Anomaly scores for visitors and API keys, relative to other clients of the same kind.

Baselines are computed from the log as the median and upper spread (84th percentile minus median) of each signal, both
robust to outliers. A client's score for an abuse pattern is the number of spreads by which it exceeds the median in
that pattern's signals, so every score can be explained from the other columns in its row.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    greatest,
    least,
    lit,
    percentile_approx,
    struct,
)

from tallydeck.functions.clock import window_start
from tallydeck.functions.requests import IS_THROTTLED, route_of
from tallydeck.operators.keyed import lookup_join
from tallydeck.storage.scratch import materialized

SUSPECT_SCORE = 3.0

_IS_MISS = "status IN (404, 405)"

# Added to the denominator of each rate, so that a single mistyped path does not flag a client as a scanner.
_SMOOTHING_REQUESTS = 10

# Signal name -> (SQL expression, minimum spread). The minimum applies when nearly all clients have the same value.
_SIGNALS = {
    "burst": ("ln(peak_per_minute)", 0.5),
    "refusals": (f"throttled / (requests + {_SMOOTHING_REQUESTS})", 0.05),
    "misses": (f"not_found / (requests + {_SMOOTHING_REQUESTS})", 0.05),
    "probing": ("ln(1 + missed_routes)", 0.5),
    "guessing": (
        f"ln(1 + missed_paths) * not_found / (requests + {_SMOOTHING_REQUESTS})",
        0.5,
    ),
    "sharing": ("ln(1 + addresses)", 0.5),
}

# (pattern, primary signal, supporting signal). The supporting signal's score is capped at the primary signal's:
# a key with a rate limit of zero is always throttled, but that does not make it a scraper.
_PATTERNS = (
    ("scraper", "burst", "refusals"),
    ("scanner", "probing", "misses"),
    ("scanner", "guessing", "misses"),
    ("leaked_key", "sharing", "sharing"),
)


def aggregate_client_behaviour(log_df: DataFrame) -> DataFrame:
    """Aggregate deduplicated requests into one row of metrics per ``kind`` (visitor or key) and ``client``."""
    flags = [f"{IS_THROTTLED} AS is_throttled", f"{_IS_MISS} AS is_miss"]
    volume_df = (
        _explode_by_client(
            log_df.selectExpr("id", "hashed_ip", "key", "created_at", *flags).distinct()
        )
        .groupBy("kind", "client", window_start("created_at", 1).alias("minute"))
        .agg(
            F.expr("count(*) AS requests"),
            F.expr("count_if(is_throttled) AS throttled"),
            F.expr("count_if(is_miss) AS not_found"),
        )
    )
    paths_df = (
        _explode_by_client(log_df.filter(_IS_MISS))
        .select("kind", "client", "path")
        .distinct()
    )
    routes_df = paths_df.groupBy("kind", "client", route_of("path").alias("route")).agg(
        F.expr("count(path) AS paths")
    )
    addresses_df = (
        log_df.filter("key <> ''")
        .selectExpr("'key' AS kind", "key AS client", "hashed_ip")
        .distinct()
    )
    return (
        volume_df.unionByName(routes_df, allowMissingColumns=True)
        .unionByName(addresses_df, allowMissingColumns=True)
        .groupBy("kind", "client")
        .agg(
            *[
                F.expr(f"sum({name}) AS {name}")
                for name in ("requests", "throttled", "not_found")
            ],
            F.expr("max(IF(minute IS NULL, 1, requests)) AS peak_per_minute"),
            F.expr("count(route) AS missed_routes"),
            F.expr("coalesce(sum(paths), 0) AS missed_paths"),
            F.expr("IF(kind = 'key', count(hashed_ip), 1) AS addresses"),
        )
    )


def compute_signal_baselines(behaviour_df: DataFrame) -> DataFrame:
    """Compute the approximate median and 84th percentile of every signal for each kind of client."""
    return behaviour_df.groupBy("kind").agg(
        *[
            percentile_approx(F.expr(expr), [0.5, 0.84], 1000).alias(name)
            for name, (expr, _) in _SIGNALS.items()
        ]
    )


def with_scores(
    behaviour_df: DataFrame, baselines_df: DataFrame, threshold: float = SUSPECT_SCORE
) -> DataFrame:
    """Add each client's highest ``score`` and its ``pattern``, which is ``normal`` for scores below ``threshold``."""
    signal_scores = {
        name: F.expr(
            f"greatest({expr} - {name}[0], 0) / greatest({name}[1] - {name}[0], {min_spread})"
        )
        for name, (expr, min_spread) in _SIGNALS.items()
    }
    pattern_scores = []
    for pattern, primary, supporting in _PATTERNS:
        score = (
            signal_scores[primary]
            + least(signal_scores[primary], signal_scores[supporting])
        ) / 2
        pattern_scores.append(
            struct(score.alias("score"), lit(pattern).alias("pattern"))
        )
    # ``baselines_df`` has at most two rows, so it is safe to broadcast.
    return (
        behaviour_df.join(broadcast(baselines_df), "kind")
        .withColumn("worst", greatest(*pattern_scores))
        .withColumn("score", F.round("worst.score", 2))
        .selectExpr(
            *behaviour_df.columns,
            "score",
            f"IF(score >= {threshold}, worst.pattern, 'normal') AS pattern",
        )
    )


def abusive_client_scores(log_df: DataFrame) -> DataFrame:
    """Return the score, pattern and ``rank`` of every visitor and key. Ranks are per kind, and ties share a rank.

    Scores have two decimals and a bounded range, so ranks are computed from a histogram to avoid sorting all clients.
    """
    behaviour_df = materialized(aggregate_client_behaviour(log_df), "client-behaviour")
    scored_df = materialized(
        with_scores(behaviour_df, compute_signal_baselines(behaviour_df)),
        "client-scores",
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("kind").orderBy(desc("score"))
    )
    ranks_df = (
        scored_df.groupBy("kind", "score")
        .count()
        .withColumn("rank", cumulative_count - col("count") + 1)
    )
    return lookup_join(scored_df, ranks_df, "kind", "score").select(
        "kind",
        "rank",
        "client",
        "score",
        "pattern",
        *behaviour_df.drop("kind", "client").columns,
    )


def _explode_by_client(requests_df: DataFrame) -> DataFrame:
    """Explode each request into one row for its visitor and one for its API key, skipping either if missing."""
    return (
        requests_df.withColumn("kind", F.expr("explode(array('visitor', 'key'))"))
        .withColumn(
            "client", F.expr("IF(kind = 'visitor', hashed_ip, nullif(key, ''))")
        )
        .filter("client IS NOT NULL")
    )
