"""Load exported request-log files into the request table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallydeck.dashboard.params import with_param_map
from tallydeck.functions.clock import day_of
from tallydeck.operators.keyed import union_all
from tallydeck.sources.tables import read_export
from tallydeck.storage.request_table import RequestTable, collect_id_ranges
from tallydeck.storage.scratch import materialized


def load_export(table: RequestTable, export_path: str) -> DataFrame:
    """Deduplicate and store an export's valid requests, quarantine the rest, and return daily reconciliation counts.

    In the result, ``rows_read`` equals ``repeats + rejected + stored``; the last two are counted in the written tables.
    The quarantine is written first, so the main write only has to exclude its ids and does not reparse any JSON.
    """
    log = read_export(table.spark, export_path, "requests_logs").withColumn(
        "day", day_of("created_at")
    )
    id_ranges = collect_id_ranges(log)
    table.quarantine(find_rejected_requests(log), id_ranges)
    table.insert(log, id_ranges)
    return _reconcile_daily_counts(
        rows_read=log,
        rejected=table.read_quarantine(id_ranges),
        stored=table.read(id_ranges),
    )


def find_rejected_requests(log: DataFrame) -> DataFrame:
    """Return rows with a null ``created_at`` or non-null ``params`` that is not a JSON object, adding a ``reason``.

    Each distinct string is parsed once. Invalid ones are materialized so that Spark has size statistics for the join.
    """
    parsed_params = with_param_map(
        log.filter("params IS NOT NULL").select("params").distinct()
    )
    invalid_params = materialized(
        parsed_params.filter("param_map IS NULL").select("params"), "malformed-params"
    )
    malformed = log.filter("created_at IS NOT NULL").join(
        invalid_params, "params", "left_semi"
    )
    missing_timestamp = log.filter("created_at IS NULL").selectExpr(
        "*", "'no created_at' AS reason"
    )
    return missing_timestamp.unionByName(
        malformed.selectExpr("*", "'params is not a JSON object' AS reason")
    )


def _reconcile_daily_counts(**datasets: DataFrame) -> DataFrame:
    """Count the read, duplicate, rejected and stored rows per day, excluding ids seen only in earlier loads."""
    return (
        union_all(
            df.selectExpr("day", "id", f"'{name}' AS place")
            for name, df in datasets.items()
        )
        .groupBy("day", "id")
        .agg(*[expr(f"count_if(place = '{name}') AS {name}") for name in datasets])
        .filter("rows_read > 0")
        .withColumn("repeats", expr("rows_read - 1"))
        .groupBy("day")
        .agg(
            *[
                expr(f"sum({name}) AS {name}")
                for name in ("rows_read", "repeats", "rejected", "stored")
            ]
        )
    )
