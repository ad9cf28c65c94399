"""Imputation of missing line worker counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, least, lit

from musterbook.functions.spelling import CURRENT_RULES
from musterbook.operators.frames import broadcast_if_small, join_per_key
from musterbook.runtime import materialize

SPLIT_SQL = """CASE WHEN NOT nvl(line_workers BETWEEN 0 AND total_workers, false) THEN 'unlabeled'
                WHEN fact_id % 5 = 0 THEN 'test' ELSE 'train' END"""

# Weight of the parent group's mean in a factory or factory type estimate, as a pseudocount of facts.
PRIOR_WEIGHT = 0.5


def _shrinkage_sql(level: str, prior: str) -> str:
    return f"(zeroifnull({level}_shares) + {PRIOR_WEIGHT}D * {prior}) / (zeroifnull({level}_facts) + {PRIOR_WEIGHT}D)"


def impute_line_workers(facts: DataFrame, dim_factory: DataFrame) -> DataFrame:
    """Predict ``line_workers`` for every fact with a positive headcount from its factory's mean line worker share.

    The model is hierarchical: a factory's mean share is shrunk towards its type's mean, which is shrunk
    towards the global mean, so factories with few or no labelled facts still get a stable estimate.
    The model is fitted on the ``train`` split only; the ``test`` split is held out for evaluation.
    """
    eligible_facts = facts.filter("total_workers > 0").withColumn(
        "split", expr(SPLIT_SQL)
    )
    train_stats = (
        eligible_facts.filter("split = 'train'")
        .groupBy("factory_id")
        .agg(
            expr("sum(line_workers / total_workers) AS own_shares"),
            expr("count(*) AS own_facts"),
        )
    )
    factory_types = dim_factory.select(
        "factory_id", CURRENT_RULES.spell("factory_type").alias("factory_type")
    )
    factory_stats = materialize(train_stats.join(factory_types, "factory_id", "full"))
    type_stats = factory_stats.groupBy("factory_type").agg(
        F.sum("own_shares").alias("type_shares"), F.sum("own_facts").alias("type_facts")
    )
    global_mean = factory_stats.selectExpr(
        "nvl(sum(own_shares) / sum(own_facts), 0.5D)"
    ).scalar()
    shares = materialize(
        join_per_key(factory_stats, type_stats, ["factory_type"])
        .withColumn("overall", global_mean)
        .selectExpr(
            "factory_id",
            f"{_shrinkage_sql('own', _shrinkage_sql('type', 'overall'))} AS share",
        )
    )
    predicted = col("total_workers") * least(coalesce("share", global_mean), lit(1.0))
    return join_per_key(
        eligible_facts, broadcast_if_small(shares), ["factory_id"], "left"
    ).select(
        "fact_id",
        "split",
        "total_workers",
        "line_workers",
        predicted.alias("predicted_line_workers"),
    )
