"""Exact distinct visitors per hour, emitted once when each window closes. State is kept only for open windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, window
from pyspark.sql.streaming import StreamingQuery

from tallydeck.functions.clock import from_instant, to_instant
from tallydeck.sources.schemas import SCHEMAS
from tallydeck.streaming.sinks import start

ON_TIME_TOLERANCE_HOURS = 1

_IS_ON_TIME = (
    f"(abs(loaded_at - created_at) <= INTERVAL {ON_TIME_TOLERANCE_HOURS} HOUR) IS TRUE"
)

# The watermark starts at the Unix epoch and would silently drop earlier rows, so shift event times far enough that
# year 1 falls after the epoch.
_TIME_SHIFT = "INTERVAL 800000 DAYS"


def stream_closed_hours(
    log: DataFrame, output_dir: str, every: str | None = None
) -> list[StreamingQuery]:
    """Append closed hourly windows to ``output_dir/hours`` and rows that are not on time to ``output_dir/untimely``.

    A row is on time if ``loaded_at`` is within one hour of ``created_at``, in either direction. The log must arrive in
    ``loaded_at`` order. An on-time row then lags the latest event time by at most two hours, so a two-hour watermark
    closes windows without dropping any on-time rows.
    """
    # Use two aggregations instead of ``dropDuplicates``, which would shuffle all rows of a visitor's hour to one task.
    hourly_visitors_df = (
        log.filter(f"{_IS_ON_TIME} AND hashed_ip IS NOT NULL")
        .select(to_instant(f"created_at + {_TIME_SHIFT}").alias("created"), "hashed_ip")
        .withWatermark("created", f"{2 * ON_TIME_TOLERANCE_HOURS} hours")
        .groupBy(window("created", "1 hour"), "hashed_ip")
        .count()
        .groupBy("window")
        .agg(expr("count(*) AS visitors"))
        .select(
            (from_instant("window.start") - expr(_TIME_SHIFT)).alias("hour"), "visitors"
        )
    )
    outputs = {
        "hours": hourly_visitors_df,
        "untimely": log.filter(f"NOT {_IS_ON_TIME}"),
    }
    return [
        start(
            df.writeStream.format("parquet").option("path", f"{output_dir}/{name}"),
            f"{output_dir}/checkpoint/{name}",
            every,
        )
        for name, df in outputs.items()
    ]


def read_closed_hours(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the visitor counts for the hourly windows closed so far."""
    return spark.read.schema("hour timestamp_ntz, visitors bigint").parquet(
        f"{output_dir}/hours"
    )


def read_untimely_rows(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the log rows that failed the on-time check."""
    return spark.read.schema(SCHEMAS["requests_logs"]).parquet(f"{output_dir}/untimely")
