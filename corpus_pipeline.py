"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the dataset directory, which contains
the labels and the benchmark. Every stage except the last returns documents with the same columns as its input.

    spark-submit corpus_pipeline.py DATASET OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct

from musterbook.llm import (
    decontamination,
    line_dedup,
    packing,
    queries,
    simhash,
    toxicity,
)
from musterbook.runtime import build_session, new_scratch_path, materialize_as_parquet


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the dataset's labels. Empty texts are also scored."""
    return toxicity.drop_toxic(
        docs, queries.build_toxicity_model(spark, sf_dir), queries.TOXICITY_THRESHOLD
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by 3+ documents from all but the last. No documents are dropped; null texts stay null."""
    deduped = line_dedup.dedupe_lines(
        docs.select("doc_id", "text", struct("*").dropFields("text").alias("row"))
    )
    updates = {
        "text": col("text"),
        "n_chars": expr("if(n_dropped > 0, length(text), row.n_chars)"),
    }
    return deduped.select(
        *(updates.get(name, col("row")[name]).alias(name) for name in docs.columns)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicate documents, keeping the lowest id per cluster. Null and blank texts form one cluster."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_DIFFERING_BITS
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their content in the benchmark. Documents with no words are kept."""
    rows = docs.select(struct("*").alias("row"))
    benchmark = queries.read_table(spark, sf_dir, "benchmark")
    contamination = decontamination.find_contamination(
        rows, benchmark, id_column="row.doc_id", text="row.text"
    )
    return decontamination.drop_contaminated(contamination).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and sequence position. Null text counts as empty."""
    return packing.pack(queries.chunk_documents(docs), queries.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset's documents, materializing each result in the shared scratch directory."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize_as_parquet(
            stage(spark, docs, sf_dir), new_scratch_path(spark, name)
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a dataset's documents into packed training sequences."
    )
    parser.add_argument(
        "dataset",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the sequences, as Parquet")
    arguments = parser.parse_args()
    packing.assemble_sequences(
        run_pipeline(build_session(), arguments.dataset)
    ).write.parquet(arguments.output)
