"""Definitions of the stored dashboard rollups: names, columns, refresh intervals and sources.

Related rollups are projections of one panel, and most panels derive from one small aggregate of the log. Building all
37 from the log takes five scans of a few columns each. Building from daily partial aggregates reads only small tables.

A catalogue lists the rollups to refresh. Besides the built-in ones, it can define any number of custom SQL rollups.
"""

import json
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tallydeck.dashboard import headline, params, series, tasks
from tallydeck.dashboard.tallies import to_request_measures
from tallydeck.functions.clock import day_start
from tallydeck.functions.requests import WATCHED_STATUSES
from tallydeck.plans import distinct_counts
from tallydeck.plans.partials import SERVICE_SUMMARY
from tallydeck.storage.files import Folder
from tallydeck.storage.store import Version

NAME_PREFIX = "v_gf_"
FINISHED_RUNS_VIEW = f"{NAME_PREFIX}tache_base"


@dataclass(frozen=True)
class RollupSources:
    """Rollup inputs: a traffic summary, four lazily built log aggregates, and the source ``tables``."""

    traffic: DataFrame
    headline: Callable[[], DataFrame]
    hourly_visitors: Callable[[], DataFrame]
    profile: Callable[[], DataFrame]
    params: Callable[[], DataFrame]
    tables: Mapping[str, DataFrame]

    @classmethod
    def from_log(
        cls,
        log: DataFrame,
        tache: DataFrame,
        rate_buckets: DataFrame,
        **extra_tables: DataFrame,
    ) -> Self:
        """Create sources that scan the full log."""
        measures = to_request_measures(log)
        return cls(
            SERVICE_SUMMARY.merge(measures),
            lambda: headline.traffic_kpis(measures),
            lambda: series.hourly_traffic(measures),
            lambda: series.hour_of_day_profile(measures),
            lambda: params.count_params(log),
            {
                "requests_logs": log,
                "tache": tache,
                "rate_buckets": rate_buckets,
                **extra_tables,
            },
        )

    @classmethod
    def from_partials(cls, partials: Version, **tables: DataFrame) -> Self:
        """Create sources from stored partial aggregates, so built-in rollups read no raw log or per-visitor rows."""
        traffic = partials.read("traffic")
        seen_counts = partials.read(distinct_counts.SEEN_COUNTS)
        return cls(
            traffic,
            lambda: distinct_counts.traffic_kpis(traffic, seen_counts),
            lambda: partials.read(distinct_counts.HOURLY_VISITORS),
            lambda: distinct_counts.hour_of_day_profile(traffic, seen_counts),
            lambda: partials.read("params"),
            tables,
        )


PANELS: dict[str, Callable[[RollupSources], DataFrame]] = {
    "traffic": lambda sources: sources.headline(),
    "ratelimit": lambda sources: headline.ratelimit_kpis(
        sources.traffic, sources.tables["rate_buckets"]
    ),
    "statuses": lambda sources: headline.status_breakdown(sources.traffic),
    "versions": lambda sources: headline.requests_by_api_version(sources.traffic),
    "methods": lambda sources: headline.requests_by_method(sources.traffic),
    "hours": lambda sources: series.hourly_service(sources.traffic),
    "visitors": lambda sources: sources.hourly_visitors(),
    "profile": lambda sources: sources.profile(),
    "days": lambda sources: series.daily_status_counts(sources.traffic).withColumn(
        "day", day_start("day")
    ),
    "params": lambda sources: params.top_params(sources.params()),
    "run_starts": lambda sources: tasks.by_start_day(sources.tables["tache"]),
    "run_ends": lambda sources: tasks.by_end_day(sources.tables["tache"]),
}


@dataclass(frozen=True)
class Rollup:
    """A stored projection of a panel. ``columns`` maps output names to panel columns, with the unique key first."""

    panel: str
    interval_minutes: int
    columns: Mapping[str, str]
    condition: str | None = None

    @property
    def key(self) -> str:
        """The name of the unique key column."""
        return next(iter(self.columns))

    def cut_from(self, panel: DataFrame) -> DataFrame:
        """Apply the optional filter to the panel, then select and alias the rollup's columns."""
        filtered = panel.filter(self.condition) if self.condition else panel
        return filtered.selectExpr(
            *[f"`{source}` AS `{name}`" for name, source in self.columns.items()]
        )


@dataclass(frozen=True)
class UserRollup:
    """A custom rollup defined in a catalogue: a Spark SQL query over the source tables with a unique ``key`` column."""

    sql: str
    key: str
    interval_minutes: int

    def reads(self, table: str) -> bool:
        """Return whether the table name appears in the query text."""
        return re.search(rf"\b{table}\b", self.sql, re.IGNORECASE) is not None

    def rows(self, spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Return the query result. Tables are bound as CTEs, so existing views in the session are unaffected."""
        inputs = {name: df for name, df in tables.items() if self.reads(name)}
        query = f"SELECT * FROM ({self.sql.strip().removesuffix(';')}\n)"
        if not inputs:
            return spark.sql(query)
        ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in inputs)
        return spark.sql(
            f"WITH {ctes} {query.replace('{', '{{').replace('}', '}}')}", **inputs
        )


# Maps each rollup name to a refresh interval in minutes (built-in) or a custom definition.
Catalogue = Mapping[str, int | UserRollup]


def read_catalogue(spark: SparkSession, path: str) -> Catalogue:
    """Read a JSON mapping of rollup names to minutes, or to objects with ``sql``, ``key`` and ``interval_minutes``."""
    folder, slash, filename = str(path).rpartition("/")
    entries = json.loads(Folder(spark, folder + slash or ".").read_text(filename))
    if not isinstance(entries, dict):
        raise ValueError(f"{path} must hold a JSON object")
    catalogue = {}
    for name, entry in entries.items():
        match entry:
            case int(minutes):
                catalogue[name] = minutes
            case {"sql": str(sql), "key": str(key), "interval_minutes": int(minutes)}:
                catalogue[name] = UserRollup(sql, key, minutes)
            case _:
                raise ValueError(
                    f"{name!r} in {path} needs whole minutes, or sql, key and interval_minutes"
                )
    return catalogue


def _single_metric_rollup(
    panel: str, source_column: str, label: str = "Total"
) -> Rollup:
    return Rollup(panel, 5, {"id": "id", label: source_column})


def _identity_mapping(*columns: object) -> dict[str, str]:
    return {str(column): str(column) for column in columns}


# The dashboards depend on these table names, column labels and refresh intervals (in minutes).
_TRAFFIC_METRICS = (
    "total_requests",
    "status_requests",
    "unique_ips",
    "requests_with_key",
    "distinct_keys",
)
_DELTA_LABELS = {
    "Regions": "Régions",
    "Types_Restaurants": "Types Restaurants",
    "Categories": "Catégories",
}
_ROLLUPS = {
    "tache_duree_jour": Rollup(
        "run_starts", 30, {"Jour": "Jour", "Durée": "mean_seconds"}
    ),
    "tache_requetes_jour": Rollup(
        "run_ends", 30, {"Date": "Date", "Requêtes": "calls"}
    ),
    "tache_nb_jour": Rollup("run_ends", 30, {"Date": "Date", "Tâches": "runs"}),
    "tache_delta_jour": Rollup(
        "run_ends",
        30,
        {
            _DELTA_LABELS.get(column, column): column
            for column in ("Date", *tasks.DELTA_COLUMNS)
        },
    ),
    **{name: _single_metric_rollup("traffic", name) for name in _TRAFFIC_METRICS},
    "max_ratelimit_used": _single_metric_rollup(
        "ratelimit", "max_ratelimit_used", "Max"
    ),
    "avg_ratelimit_used": _single_metric_rollup(
        "ratelimit", "avg_ratelimit_used", "Moyenne"
    ),
    "max_ratelimit_limit": _single_metric_rollup(
        "ratelimit", "max_ratelimit_limit", "Max"
    ),
    "bucket_count": _single_metric_rollup("ratelimit", "bucket_count"),
    **{
        f"status_{status}": _single_metric_rollup("statuses", str(status))
        for status in (200, 404, 500, 503)
    },
    "status_breakdown": Rollup(
        "statuses", 5, _identity_mapping("id", *WATCHED_STATUSES)
    ),
    "requests_by_api_version": Rollup(
        "versions", 5, _identity_mapping("Version", "Total")
    ),
    "requests_by_method": Rollup("methods", 5, _identity_mapping("Method", "Total")),
    "hourly_error_rate": Rollup(
        "hours", 15, {"Hour": "hour", "Taux d'erreurs en %": "error_pct"}
    ),
    "hourly_requests": Rollup("hours", 15, {"Heure": "hour", "Requêtes": "requests"}),
    "hourly_ratelimit_used": Rollup(
        "hours", 15, {"Heure": "hour", "Ratelimit Utilisée": "mean_used"}, "metered > 0"
    ),
    "hourly_process_time": Rollup(
        "hours", 15, {"Heure": "hour", "Process Time": "mean_ms"}, "metered > 0"
    ),
    "hourly_under_200ms": Rollup(
        "hours", 15, {"Hour": "hour", "% < 200ms": "under_200ms_pct"}
    ),
    "hourly_unique_visitors": Rollup(
        "visitors", 15, {"Hour": "hour", "Visiteurs uniques": "visitors"}
    ),
    "hourly_total_24h": Rollup("profile", 15, {"hour": "hour", "Total": "requests"}),
    "hourly_unique_ips_24h": Rollup(
        "profile", 15, {"hour": "hour", "Total": "unique_ips"}
    ),
    **{
        f"daily_status_{status}": Rollup(
            "days", 30, {"Jour": "day", str(status): "requests"}, f"status = {status}"
        )
        for status in WATCHED_STATUSES
    },
    "top_params": Rollup("params", 30, _identity_mapping("Param", "Total")),
}

ROLLUPS = {NAME_PREFIX + name: rollup for name, rollup in _ROLLUPS.items()}
LOG_ROLLUPS = tuple(
    name
    for name in ROLLUPS
    if not name.startswith((f"{NAME_PREFIX}tache", f"{NAME_PREFIX}bucket"))
)
DEFAULT_INTERVALS = {name: rollup.interval_minutes for name, rollup in ROLLUPS.items()}
