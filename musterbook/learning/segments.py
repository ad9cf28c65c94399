"""Factory segmentation by workforce composition."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, lit

from musterbook.analytics.star_join import join_dimension_labels
from musterbook.model import MEASURES
from musterbook.operators.dimensions import Members
from musterbook.operators.frames import all_not_null
from musterbook.runtime import materialize

SHARE_COLUMNS = {
    "line_share": "line_workers",
    "female_share": "female_workers_count",
    "migrant_share": "migrant_workers_count",
}


def compute_workforce_shares(facts: DataFrame, members: Members) -> DataFrame:
    """Compute each factory's line, female and migrant worker shares (0 to 1) from facts with no null measures."""
    complete_facts = facts.filter(all_not_null(MEASURES) & (col("total_workers") > 0))
    share_exprs = [
        expr(f"least(greatest(sum({measure}) / sum(total_workers), 0D), 1D) AS {share}")
        for share, measure in SHARE_COLUMNS.items()
    ]
    return (
        join_dimension_labels(complete_facts, members, "factory_name")
        .groupBy("factory_name")
        .agg(*share_exprs)
    )


def segment_factories(
    facts: DataFrame, members: Members, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster factories by their three workforce shares with k-means and add a ``segment`` column."""
    points = materialize(compute_workforce_shares(facts, members)).withColumn(
        "features", array(*SHARE_COLUMNS)
    )
    # MLlib fails when it is asked for more clusters than there are distinct points.
    num_clusters = len(points.select("features").distinct().take(num_segments))
    if num_clusters < 2:
        return points.drop("features").withColumn("segment", lit(0))
    model = KMeans(
        k=num_clusters, seed=seed, predictionCol="segment", maxIter=50, tol=1e-3
    ).fit(points)
    return model.transform(points).drop("features")
