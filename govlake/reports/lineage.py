"""Lineage reports. ``links`` holds the current rows of the item-to-data-source bridge table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from govlake.functions.json_text import string_field
from govlake.functions.text import mentions_failure
from govlake.operators.frames import union_by_name
from govlake.operators.graph import (
    connected_components,
    reachable_from,
    reachable_pairs,
)
from govlake.operators.joins import join_dimension
from govlake.storage.scratch import materialize


def gateway_dependencies(
    links: DataFrame, gateways: DataFrame, items: DataFrame
) -> DataFrame:
    """Count sources, datasets and workspaces per gateway, whether listed or only referenced."""
    gateway_links = links.where("gateway_id IS NOT NULL")
    usage_counts = (
        join_dimension(gateway_links, items, "item_id", ["workspace_id"])
        .groupBy("gateway_id")
        .agg(
            F.count_distinct("datasource_id").alias("sources"),
            F.count_distinct("item_id").alias("datasets"),
            F.count_distinct("workspace_id").alias("workspaces"),
        )
    )
    listed_gateways = gateways.where("gateway_id IS NOT NULL").withColumn(
        "is_listed", F.lit(True)
    )
    return (
        listed_gateways.select(
            "gateway_id", "is_listed", "display_name", "gateway_status"
        )
        .join(usage_counts, "gateway_id", "full")
        .fillna({"is_listed": False, "sources": 0, "datasets": 0, "workspaces": 0})
    )


def lineage_edges(
    links: DataFrame, report_reads: DataFrame, items: DataFrame
) -> DataFrame:
    """Return direct dependencies between current items, with ``source`` upstream of ``target``.

    When a data source is itself an item, the last segment of its path is the item id.
    """
    segments = F.array_remove(
        F.split(string_field("connection_details_json", "path"), "/"), ""
    )
    last_segment = F.lower(F.try_element_at(segments, F.lit(-1)))
    report_edges = report_reads.selectExpr(
        "dataset_id AS source", "report_id AS target"
    )
    edges = union_by_name(
        links.select(last_segment.alias("source"), F.col("item_id").alias("target")),
        report_edges,
    ).distinct()
    for endpoint in ("source", "target"):
        edges = join_dimension(
            edges, items, endpoint, [], dimension_key="item_id", how="inner"
        )
    return edges


def lineage_impact(
    links: DataFrame, report_reads: DataFrame, items: DataFrame
) -> DataFrame:
    """Return each item's transitive downstream dependants with the minimum hop count."""
    pairs = reachable_pairs(lineage_edges(links, report_reads, items))
    return pairs.selectExpr("source AS upstream_id", "target AS downstream_id", "hops")


def open_outages(refreshes: DataFrame) -> DataFrame:
    """Return datasets that have failed refreshes with no later completed refresh.

    Running and cancelled refreshes load no new data, so they do not end an outage.
    """
    started = refreshes.where("start_time IS NOT NULL")
    completed = started.where("lower(status) = 'completed'").groupBy("dataset_id")
    last_success = completed.agg(F.max("start_time").alias("fresh_from"))
    return (
        join_dimension(
            started.where(mentions_failure("status")),
            last_success,
            "dataset_id",
            ["fresh_from"],
        )
        .where("fresh_from IS NULL OR start_time > fresh_from")
        .groupBy(F.col("dataset_id").alias("source"))
        .agg(F.min("start_time").alias("failing_since"), F.count("*").alias("failures"))
    )


def stale_dependants(
    edges: DataFrame, refreshes: DataFrame, items: DataFrame, activity: DataFrame
) -> DataFrame:
    """Return the items downstream of each dataset whose refreshes are still failing.

    ``refreshes`` holds the latest record for each refresh. ``used_while_stale`` flags items with
    any activity since the failures began.
    """
    outages = materialize(open_outages(refreshes))
    outage_columns = ["failing_since", "failures"]
    impact = reachable_from(edges, outages).toDF("upstream_id", "downstream_id", "hops")
    last_activity = activity.groupBy("item_id").agg(
        F.max("creation_time").alias("last_used")
    )
    dependants = join_dimension(
        join_dimension(
            impact,
            outages,
            "upstream_id",
            outage_columns,
            dimension_key="source",
            how="inner",
        ),
        items.join(last_activity, "item_id", "left"),
        "downstream_id",
        ["item_name", "item_type", "last_used"],
        dimension_key="item_id",
    )
    return dependants.selectExpr(
        "*", "(last_used >= failing_since) <=> true AS used_while_stale"
    )


def shared_source_groups(links: DataFrame) -> DataFrame:
    """Group datasets that are connected by shared data sources, directly or transitively.

    The graph's nodes are sources, and each dataset adds an edge from each of its sources to its
    minimum source id. A widely shared source stays a single node, and no dataset pairs are built.
    """
    # A single API call returns all of a dataset's sources, which bounds the window partition size.
    edges = materialize(
        links.selectExpr(
            "item_id AS dataset_id",
            "datasource_id AS source",
            "min(datasource_id) OVER (PARTITION BY item_id) AS target",
        )
    )
    components = connected_components(edges)
    labelled = join_dimension(
        edges, components, "target", ["component"], dimension_key="node"
    )
    # The prefixes prevent a dataset without sources from colliding with a source of the same id.
    label = (
        "coalesce('source ' || coalesce(component, target), 'dataset ' || dataset_id)"
    )
    members = materialize(
        labelled.selectExpr("dataset_id", "source", f"{label} AS label")
    )
    groups = members.groupBy("label").agg(
        F.min("dataset_id").alias("group_id"),
        F.count_distinct("dataset_id").alias("group_size"),
        F.count_distinct("source").alias("group_sources"),
    )
    datasets = members.select("dataset_id", "label").distinct()
    return join_dimension(datasets, groups, "label", groups.columns[1:]).drop("label")
