"""Sampling of labelled documents for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from musterbook.runtime import materialize_as_parquet


def sample_labelled_examples(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_examples: int,
    id_column: str,
    text: str,
) -> DataFrame:
    """Return ``text`` and a 0/1 ``label`` for up to ``max_examples`` labelled ids, sampled uniformly by hash (``draw``).

    Null labels and null ids are skipped, and an id with several labels takes the highest. Only the sampled
    ids are broadcast, so the documents are not shuffled.
    """
    binary_labels = labels.select(
        col(id_column).alias("id"),
        (col(label_column).cast("int") > 0).cast("int").alias("label"),
    )
    texts = documents.select(col(id_column).alias("id"), col(text).alias("text"))
    valid_labels = (
        binary_labels.dropna()
        .groupBy("id")
        .agg(F.max("label").alias("label"))
        .join(texts, "id", "left_semi")
    )
    sampled_labels = (
        valid_labels.withColumn("draw", xxhash64("id"))
        .orderBy("draw")
        .limit(max_examples)
    )
    return texts.join(broadcast(materialize_as_parquet(sampled_labels)), "id").drop(
        "id"
    )
