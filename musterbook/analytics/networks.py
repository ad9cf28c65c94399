"""Factory clustering by fuzzy name matching and by shared sites."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, when

from musterbook.functions.spelling import CURRENT_RULES
from musterbook.operators.components import (
    connected_components,
    link_to_group_min,
    with_component,
)
from musterbook.operators.frames import join_per_key, union_all
from musterbook.operators.similarity import (
    find_single_edit_pairs,
    hash_deletion_variants,
)
from musterbook.runtime import materialize


def _get_canonical_names(dim_factory: DataFrame) -> DataFrame:
    return dim_factory.select(
        "factory_id", CURRENT_RULES.spell("factory_name").alias("name")
    )


def _get_distinct_names(dim_factory: DataFrame) -> DataFrame:
    return (
        _get_canonical_names(dim_factory)
        .groupBy("name")
        .agg(F.min("factory_id").alias("id"))
    )


def find_similar_names(dim_factory: DataFrame) -> DataFrame:
    """Find all pairs of canonical names with a Levenshtein distance of 1, measured in code points."""
    names = _get_distinct_names(dim_factory)
    return (
        find_single_edit_pairs(names)
        .join(names.selectExpr("id AS left_id", "name AS left_name"), "left_id")
        .join(names.selectExpr("id AS right_id", "name AS right_name"), "right_id")
        .select("left_id", "right_id", "left_name", "right_name")
    )


def build_name_edges(dim_factory: DataFrame) -> DataFrame:
    """Build an edge list connecting identical or similar names, with about one edge per name instead of all pairs.

    Among names that share a deletion variant, each links to the preceding name whose range of deletion
    positions extends furthest into its own.
    """
    variant_window = Window.partitionBy("digest", "check").orderBy("first_gap", "id")
    preceding_rows = variant_window.rowsBetween(Window.unboundedPreceding, -1)
    full_name_id = F.min(when(col("last_gap") == 0, col("id"))).over(preceding_rows)
    fuzzy_edges = (
        hash_deletion_variants(_get_distinct_names(dim_factory))
        .withColumns(
            {
                "furthest": F.max(struct("last_gap", "id")).over(preceding_rows),
                "whole_name": full_name_id,
            }
        )
        .withColumn(
            "overlapping", expr("if(furthest.last_gap >= first_gap, furthest.id, NULL)")
        )
        .selectExpr("id", "explode(array(overlapping, whole_name)) AS partner")
        .filter("id != partner")
        .selectExpr(
            "least(id, partner) AS left_id", "greatest(id, partner) AS right_id"
        )
    )
    return union_all(
        [
            fuzzy_edges,
            link_to_group_min(_get_canonical_names(dim_factory), "factory_id", "name"),
        ]
    )


def cluster_factories_by_name(dim_factory: DataFrame) -> DataFrame:
    """Cluster factories transitively by identical or similar names. ``cluster_id`` is the proposed surviving id."""
    components = connected_components(build_name_edges(dim_factory))
    sizes = components.groupBy(col("root").alias("cluster_id")).agg(
        count("*").alias("others")
    )
    clustered = with_component(
        dim_factory.select("factory_id"), components, "factory_id", "cluster_id"
    )
    return join_per_key(clustered, sizes, ["cluster_id"], "left").selectExpr(
        "factory_id", "cluster_id", "1 + zeroifnull(others) AS cluster_size"
    )


def find_shared_site_networks(
    facts: DataFrame, dim_factory: DataFrame, dim_location: DataFrame
) -> DataFrame:
    """Assign factories to connected components by shared sites, with each one's ``factories`` and ``sites`` counts."""
    factory_sites = materialize(
        facts.select("factory_id", "location_id")
        .distinct()
        .join(dim_factory.select("factory_id"), "factory_id")
        .join(dim_location.select("location_id"), "location_id")
    )
    components = connected_components(
        link_to_group_min(factory_sites, "factory_id", "location_id")
    )
    factories = with_component(
        dim_factory.select("factory_id"), components, "factory_id", "network_id"
    )
    # All factories at a site are in the same network, so any one of them identifies the site's network.
    site_representatives = factory_sites.groupBy("location_id").agg(
        F.min("factory_id").alias("tenant")
    )
    sites = with_component(site_representatives, components, "tenant", "network_id")
    sizes = (
        union_all([factories, sites])
        .groupBy("network_id")
        .agg(
            count("factory_id").alias("factories"), count("location_id").alias("sites")
        )
    )
    return join_per_key(factories, sizes, ["network_id"])
