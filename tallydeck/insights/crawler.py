"""Reports on crawler runs, each treated as the half-open time interval ``[debut, fin)``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallydeck.dashboard.tasks import finished_runs
from tallydeck.functions.clock import day_of, day_start, seconds_between
from tallydeck.functions.requests import IS_ERROR, IS_SLOW
from tallydeck.operators.keyed import lookup_join
from tallydeck.operators.running import running_totals, totals_before
from tallydeck.sources.schemas import ENTITIES

_SECONDS_PER_DAY = 86_400


def run_traffic(runs_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Count API requests, errors and slow responses during each finished run.

    Runs overlap heavily, so this avoids a range join with requests. Each count is the log's running total just before
    the run ends minus the running total just before it starts.
    """
    conditions = {"requests": "true", "errors": IS_ERROR, "slow": IS_SLOW}
    bounds_df = finished_runs(runs_df).selectExpr(
        "id", "stack(2, debut, -1, greatest(debut, fin), 1) (at, sign)"
    )
    requests_df = log_df.filter("created_at IS NOT NULL").selectExpr(
        "created_at AS at",
        *[f"IF({condition}, 1, 0) AS {name}" for name, condition in conditions.items()],
    )
    cumulative_df = totals_before(requests_df, bounds_df, list(conditions))
    delta_exprs = [expr(f"sum(sign * {name}) AS {name}") for name in conditions]
    return lookup_join(bounds_df, cumulative_df, "at").groupBy("id").agg(*delta_exprs)


def concurrency_daily(runs_df: DataFrame) -> DataFrame:
    """Compute daily active runs, peak concurrency, the earliest peak time and seconds with at least one active run.

    Uses a sweep line that resets each day: runs that span midnight are treated as starting again at midnight.
    """
    valid_runs_df = runs_df.filter("fin > debut")
    bounds_df = valid_runs_df.selectExpr(
        "stack(2, debut, 1L, fin, -1L) (at, active)"
    ).filter((col("active") > 0) | (col("at") > day_start("at")))
    carryover_df = (
        valid_runs_df.groupBy(
            day_of("debut").alias("first_day"),
            day_of("fin - INTERVAL 1 MICROSECOND").alias("last_day"),
        )
        .count()
        .filter("last_day > first_day")
        .withColumn("day", expr("explode(sequence(first_day + 1, last_day))"))
        .select(day_start("day"), "count")
    )
    events_df = bounds_df.union(carryover_df).withColumn(
        "started", expr("greatest(active, 0)")
    )

    # Busy time is the sum of the busy-to-idle transition times minus the sum of the idle-to-busy transition times.
    transition_sign = "int(total_active = 0) - int(total_active = active)"
    return (
        running_totals(events_df, ["active", "started"], restart_daily=True)
        .withColumn("midnight", day_start("at"))
        .withColumn("clock", seconds_between("midnight", "at"))
        .groupBy(day_of("at").alias("day"))
        .agg(
            expr("sum(started) AS active_runs"),
            expr("max(total_active) AS peak_runs"),
            expr("min_by(at, struct(-total_active, at)) AS peak_at"),
            expr(
                f"double(sum(clock * ({transition_sign})) + IF(sum(active) > 0, {_SECONDS_PER_DAY}, 0)) AS busy_seconds"
            ),
        )
    )


def run_faults_daily(runs_df: DataFrame) -> DataFrame:
    """Count the runs per day that are excluded from the task rollups or distort them.

    Runs are grouped by start date, falling back to end date. ``shrinking`` runs ended with a lower count for at least
    one entity type. ``uncounted`` runs finished but are missing a start or end count for at least one entity type.
    """
    deltas_sql = ", ".join(
        f"bigint(fin_{entity}) - debut_{entity}" for entity in ENTITIES
    )
    checks = {
        "never_started": "debut IS NULL",
        "never_ended": "fin IS NULL",
        "no_duration": "fin <= debut",
        "shrinking": "array_min(changes) < 0",
        "uncounted": f"fin - debut IS NOT NULL AND size(changes) < {len(ENTITIES)}",
    }
    return (
        runs_df.withColumn("changes", expr(f"array_compact(array({deltas_sql}))"))
        .groupBy(day_of("coalesce(debut, fin)").alias("day"))
        .agg(
            expr("count(*) AS runs"),
            *[expr(f"count_if({check}) AS {name}") for name, check in checks.items()],
        )
    )
