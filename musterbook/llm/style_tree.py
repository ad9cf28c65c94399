"""Main text extraction from web pages using site style trees (Yi, Liu and Li, KDD 2003).

The DOM structures of a host's pages are merged into one tree. A node's importance is the entropy of its child
layout and text content across pages. Boilerplate varies little, so pruning low-importance branches from a page
leaves its main content. Spark builds the trees by aggregating per node, so no task has to hold all of a
host's pages.

Ads and comments also vary between pages, and a single-page host has nothing to compare against. To handle these
cases, pruning also uses markup hints: landmarks, roles and common class names.
"""

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    expr,
    inline,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from musterbook.llm import urls
from musterbook.llm.columns import encode_utf8
from musterbook.llm.page_pruning import Importance, Page
from musterbook.operators.frames import join_salted
from musterbook.runtime import materialize_as_parquet

MAX_BROADCAST_NODES = 1_000_000
OBSERVATION_TYPE = pa.struct(
    {
        "node": pa.int64(),
        "is_style": pa.bool_(),
        "feature": pa.int64(),
        "weight": pa.int32(),
    }
)


def _apply_page_udf(
    func: Callable, return_type: pa.DataType, *extra_columns: str
) -> Column:
    """Parse each row's ``host`` and ``html`` into a ``Page`` and pass it to ``func`` with the ``extra_columns`` values."""

    def process_batch(*columns: pa.Array) -> pa.Array:
        rows = ([value.as_py() for value in row] for row in zip(*columns))
        results = (
            func(Page(host or "", html.decode(errors="replace")), *extra_args)
            for host, html, *extra_args in rows
        )
        return pa.array(results, return_type, size=len(columns[0]))

    return arrow_udf(process_batch, from_arrow_type(return_type))(
        "host", "html", *extra_columns
    )


def build_style_trees(page_observations: DataFrame, min_pages: int) -> DataFrame:
    """Aggregate the ``observations`` of distinct pages into one row per ``node`` found on at least ``min_pages`` pages.

    For a node on m pages, ``presentation`` is the base-m entropy of its ``styles``. A text block found on
    k of those pages has entropy log_m(k), and ``content`` is 1 minus the length-weighted mean of these entropies.
    """

    def weighted_mean_log_count(condition: str) -> Column:
        return expr(
            f"sum(weight * ln(k)) FILTER (WHERE {condition}) / sum(weight) FILTER (WHERE {condition})"
        )

    features = (
        page_observations.select(inline("observations"))
        .groupBy("node", "is_style", "feature")
        .agg(expr("count(*) AS k"), expr("sum(weight) AS weight"))
        .groupBy("node")
        .agg(
            expr("int(count_if(is_style)) AS styles"),
            weighted_mean_log_count("is_style").alias("alike_styles"),
            weighted_mean_log_count("NOT is_style").alias("alike_texts"),
        )
    )
    nodes = page_observations.selectExpr(
        "explode(array_distinct(observations.node)) AS node"
    )
    page_counts = (
        nodes.groupBy("node")
        .agg(expr("count(*) AS pages"))
        .where(col("pages") >= max(min_pages, 2))
    )
    return page_counts.join(features, "node").selectExpr(
        "node",
        "pages",
        "styles",
        "round(1 - alike_styles / ln(pages), 6) AS presentation",
        "round(1 - alike_texts / ln(pages), 6) AS content",
    )


def _broadcast_lookup(trees: DataFrame) -> Callable[[Page], Mapping[int, Importance]]:
    table = trees.select("node", *Importance._fields).toArrow().sort_by("node")
    broadcast_columns = trees.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in table.columns]
    )

    def lookup_importance(page: Page) -> dict[int, Importance]:
        nodes, *metrics = broadcast_columns.value
        page_nodes = np.array(list(set(page.nodes)))
        indices = nodes.searchsorted(page_nodes)
        indices = indices[nodes.searchsorted(page_nodes, "right") > indices]
        rows = zip(*(column[indices].tolist() for column in (nodes, *metrics)))
        return {
            node: Importance(*(None if np.isnan(value) else value for value in values))
            for node, *values in rows
        }

    return lookup_importance


def extract_main_text(
    pages: DataFrame,
    threshold: float = 0.4,
    min_pages: int = 2,
    max_broadcast_nodes: int = MAX_BROADCAST_NODES,
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Add a ``text`` column with each page's main content: one block per line, in page order, whitespace collapsed.

    A branch is pruned if its importance is below ``threshold`` times that of the page's main branch. Trees with at most
    ``max_broadcast_nodes`` nodes in total are broadcast; otherwise pages are joined to their nodes, with the same result.

    Null or empty HTML, or a page with no main content, yields empty text. Malformed markup is parsed best-effort.
    Pages without a host are processed independently. Duplicate pages count once in the tree, but all are returned.
    Other columns are preserved, but an existing ``text`` column is replaced. Empty input returns no rows.
    """
    input_row = struct("*").dropFields("text").alias("row")
    rows = pages.select(
        input_row,
        urls.host(url_column).alias("host"),
        encode_utf8(html_column).alias("html"),
    )
    rows = rows.withColumn("page", xxhash64("host", "html"))
    observations = _apply_page_udf(
        lambda page: list(page.observations()), pa.list_(OBSERVATION_TYPE)
    )
    page_observations = materialize_as_parquet(
        rows.where("host IS NOT NULL")
        .select("page", observations.alias("observations"))
        .distinct()
    )
    trees = materialize_as_parquet(build_style_trees(page_observations, min_pages))
    if trees.count() <= max_broadcast_nodes:
        lookup_importance = _broadcast_lookup(trees)
        text = _apply_page_udf(
            lambda page: page.main_text(lookup_importance(page), threshold), pa.string()
        )
        return rows.select("row.*", text.alias("text"))

    def prune_page(page: Page, tree: list[dict] | None) -> str:
        return page.main_text(
            {node.pop("node"): Importance(**node) for node in tree or ()}, threshold
        )

    nodes = page_observations.selectExpr(
        "page", "explode(array_distinct(observations.node)) AS node"
    )
    scored_nodes = join_salted(nodes, trees, ["node"], "pages", ["page"])
    page_trees = materialize_as_parquet(
        scored_nodes.groupBy("page").agg(
            collect_list(struct("node", *Importance._fields)).alias("tree")
        )
    )
    return rows.join(page_trees, "page", "left").select(
        "row.*", _apply_page_udf(prune_page, pa.string(), "tree").alias("text")
    )
