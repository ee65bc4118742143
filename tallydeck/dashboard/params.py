"""Which query parameters clients send. ``params`` counts only where it is a valid JSON object."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    desc,
    explode,
    expr,
    lit,
)

from tallydeck.functions.clock import week_start
from tallydeck.functions.json_text import (
    is_string,
    variant_to_map,
    with_parsed_json,
    with_column_evaluated_once,
)
from tallydeck.operators.ranking import top_per_group

TOP_PARAMS = 10
TOP_VALUES = 3


def with_param_map(log: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``param_map``, the top-level members of ``params`` with the last of a repeated name.

    It is null where ``params`` is no JSON object. With ``strict``, that fails the job unless ``params`` is null too.
    """
    found = variant_to_map("_json")
    if strict:
        refusal = "IF(params IS NULL, NULL, raise_error('params is not a JSON object: ' || params))"
        found = coalesce(found, expr(refusal))
    return with_column_evaluated_once(
        with_parsed_json(log, "params", "_json"), "param_map", found
    ).drop("_json")


def count_params(log: DataFrame, *dimensions: str, strict: bool = False) -> DataFrame:
    """The ``requests`` that carry each ``param``, split by any further columns of the log."""
    return (
        _explode_params(log, dimensions, strict)
        .groupBy(*dimensions, "param")
        .agg(expr("sum(requests) AS requests"))
    )


def top_params(counts: DataFrame, top: int = TOP_PARAMS) -> DataFrame:
    """The most used names in :func:`param_counts`, ties going to the first name."""
    totals = counts.groupBy("param").agg(expr("sum(requests) AS total"))
    return totals.orderBy(desc("total"), "param").limit(top).toDF("Param", "Total")


def weekly_top_params(daily_counts: DataFrame, top: int = TOP_PARAMS) -> DataFrame:
    """The most used names of each week and, under a null ``week_start``, of all time, undated requests included."""
    totals = (
        daily_counts.withColumn(
            "week_start", explode(array_distinct(array(week_start("day"), lit(None))))
        )
        .groupBy("week_start", "param")
        .agg(expr("sum(requests) AS total"))
    )
    ranked = top_per_group(totals, ["week_start"], [desc("total"), "param"], top)
    return ranked.select("week_start", "position", "param", "total")


def param_top_values(log: DataFrame, top: int = TOP_VALUES) -> DataFrame:
    """The most sent text values of each parameter, and how many different ones it has."""
    counts = (
        _explode_params(log, (), strict=False)
        .filter(is_string("value"))
        .groupBy("param", expr("string(value) AS value"))
        .agg(expr("sum(requests) AS requests"))
    )
    # Counting a column that both branches read lets them share one parse and one shuffle.
    variety = counts.groupBy("param").agg(expr("count(requests) AS distinct_values"))
    ranked = top_per_group(counts, ["param"], [desc("requests"), "value"], top)
    return ranked.join(variety, "param").select(
        "param", "position", "value", "requests", "distinct_values"
    )


def _explode_params(
    log: DataFrame, dimensions: tuple[str, ...], strict: bool
) -> DataFrame:
    """One row per member of each distinct ``params`` text. Texts repeat heavily, so each is parsed only once."""
    texts = (
        log.filter("params <> '{}'")
        .groupBy(*dimensions, "params")
        .agg(expr("count(*) AS requests"))
    )
    return with_param_map(texts, strict).select(
        *dimensions, "requests", explode("param_map").alias("param", "value")
    )
