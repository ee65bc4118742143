"""Reports on API key usage, API version adoption and IP addresses linked by shared keys."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, lag

from tallydeck.functions.clock import week_start
from tallydeck.functions.requests import IS_METERED, IS_THROTTLED
from tallydeck.operators.components import connected_components, map_to_component
from tallydeck.operators.keyed import lookup_join
from tallydeck.storage.scratch import materialized


def api_key_usage(log_df: DataFrame, buckets_df: DataFrame) -> DataFrame:
    """Summarize metered usage and rate-limit buckets per API key, including keys found in only one input."""
    usage_df = (
        log_df.filter(f"{IS_METERED} AND key IS NOT NULL")
        .groupBy("key")
        .agg(
            expr("count(*) AS requests"),
            expr(f"count_if({IS_THROTTLED}) AS throttled"),
            expr("count(DISTINCT hashed_ip) AS visitors"),
            expr("max(ratelimit_used) AS peak_used"),
            expr("max(created_at) AS last_seen"),
        )
    )
    limits_df = (
        buckets_df.filter("key IS NOT NULL")
        .groupBy("key")
        .agg(
            expr("count(*) AS bucket_count"),
            expr("max(request_limit) AS request_limit"),
        )
    )
    return usage_df.join(limits_df, "key", "full").fillna(
        0, ["requests", "throttled", "visitors", "bucket_count"]
    )


def api_version_adoption(log_df: DataFrame) -> DataFrame:
    """Count API keys per week and version, including how many are new or have switched versions.

    A key's version for a week is the version of its latest metered request in that week.
    """
    return (
        log_df.filter(
            f"{IS_METERED} AND key <> '' AND created_at IS NOT NULL AND api_version IS NOT NULL"
        )
        .groupBy("key", week_start("created_at").alias("week_start"))
        .agg(expr("max_by(api_version, struct(created_at, id)) AS api_version"))
        .withColumn(
            "earlier",
            lag("api_version").over(Window.partitionBy("key").orderBy("week_start")),
        )
        .groupBy("week_start", "api_version")
        .agg(
            expr("count(*) AS key_count"),
            expr("count_if(earlier IS NULL) AS first_seen"),
            expr("count_if(earlier <> api_version) AS switched"),
        )
    )


def client_identity_groups(log_df: DataFrame) -> DataFrame:
    """Group IPs that are transitively linked by shared API keys, labeling each group with its minimum ``hashed_ip``.

    Each IP is represented by its minimum key, so connected components runs on a graph of keys only. The many IPs with
    a single key add no edges to that graph.
    """
    ip_keys_df = (
        log_df.filter("hashed_ip IS NOT NULL AND key <> ''")
        .select("hashed_ip", "key")
        .distinct()
    )
    ip_keys_df = materialized(ip_keys_df, "key-uses")
    min_keys_df = ip_keys_df.groupBy("hashed_ip").agg(expr("min(key) AS component"))
    components_df = connected_components(
        lookup_join(ip_keys_df, min_keys_df, "hashed_ip").selectExpr(
            "key AS a", "component AS b"
        )
    )

    members_df = map_to_component(min_keys_df, "component", components_df)
    groups_df = (
        members_df.groupBy("component")
        .agg(expr("min(hashed_ip) AS group_ip"), expr("count(*) AS group_ips"))
        .join(
            components_df.groupBy("component").agg(expr("count(*) AS group_keys")),
            "component",
            "left",
        )
        .fillna(1, ["group_keys"])
    )
    return lookup_join(members_df, groups_df, "component").drop("component")
