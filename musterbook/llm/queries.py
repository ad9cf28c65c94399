"""Named queries that run the corpus operators on a dataset's full tables with production settings."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr

from musterbook.llm import (
    decontamination,
    exact_dedup,
    line_dedup,
    quality,
    secret_scan,
    simhash,
    toxicity,
    warc,
)
from musterbook.llm.packing import pack
from musterbook.llm.style_tree import extract_main_text
from musterbook.llm.tokens import tokenize
from musterbook.runtime import new_scratch_path
from musterbook.sources.folder import Folder

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
TOKENIZER_NAME = "word_bpe_49k.json"
TOXICITY_THRESHOLD = 0.7
SHINGLE_WORDS, MAX_DIFFERING_BITS = 4, 4
MIN_BYTES_PER_TASK = 2**20


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a dataset table, repartitioning across cores if it is so small that Spark would read it in one task."""
    df = spark.read.parquet(f"{folder}/{table}.parquet")
    num_cores = spark.sparkContext.defaultParallelism
    num_tasks = (
        Folder(spark, str(folder)).size(f"{table}.parquet") // MIN_BYTES_PER_TASK
    )
    return (
        df.repartition(min(num_tasks, num_cores), df.columns[0])
        if 1 < num_tasks < 3 * num_cores
        else df
    )


def held_out() -> Column:
    """Return a predicate for the holdout set: the third of documents whose labels are excluded from training."""
    return expr("crc32(string(doc_id)) % 3 = 1")


def _read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labels").filter(~held_out())


def build_toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the dataset's labelled documents, excluding the holdout set."""
    return toxicity.train_toxicity(
        read_table(spark, folder, "documents"), _read_training_labels(spark, folder)
    )


def chunk_documents(
    documents: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Tokenize documents into chunks, each with a checksum. ``tokenizer_folder`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = Path(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    return tokenize(
        documents, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT
    ).withColumn("ids_crc32", crc32("ids"))


def pack_document_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence using best-fit bin packing."""
    return pack(
        chunk_documents(read_table(spark, folder, "documents")).drop("ids"),
        SEQUENCE_TOKENS,
    )


def extract_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    pages = extract_main_text(read_table(spark, folder, "pages"))
    return pages.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score quality and flag documents to keep. They have no URL, so source is used as host and language as path."""
    documents = read_table(spark, folder, "documents")
    classifier = quality.train_quality_classifier(
        documents, _read_training_labels(spark, folder)
    )
    scores = quality.score_quality(
        documents, classifier, {"host": col("source"), "path": col("lang")}
    )
    return scores.select(
        "doc_id",
        "keep",
        "score",
        "text_score",
        "host",
        "host_quality",
        "path",
        "path_quality",
    )


def find_near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its connected component of near-duplicates."""
    groups = simhash.group_near_duplicates(
        read_table(spark, folder, "documents"), SHINGLE_WORDS, MAX_DIFFERING_BITS
    )
    return groups.withColumn(
        "fingerprint", expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word overlap with the benchmark and a digest of the matching item ids."""
    documents = read_table(spark, folder, "documents")
    benchmark = read_table(spark, folder, "benchmark")
    return decontamination.find_contamination(documents, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(sort_array(CAST(items AS ARRAY<STRING>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and holdout flag."""
    scored = toxicity.score_toxicity(
        read_table(spark, folder, "documents"), build_toxicity_model(spark, folder)
    )
    predicted = (col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        col("toxicity").alias("score"),
        predicted,
    )


def round_trip_warc_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC with payload deduplication, then read back each page's capture metadata."""
    archive_path = new_scratch_path(spark, "archives")
    warc.write_warc(
        read_table(spark, folder, "pages"), archive_path, min_revisit_bytes=0
    )
    return warc.read_captures(spark, archive_path, with_payloads=False).selectExpr(
        "bigint(get(metadata, 0).fields['page-id']) AS page_id",
        "nvl(original.response.payload_bytes, response.payload_bytes) AS payload_bytes",
        "nvl(original.response.payload_digest, response.payload_digest) AS payload_digest",
        "response.record_type",
        "bigint(get(original.metadata, 0).fields['page-id']) AS refers_to",
    )


def find_secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Find the secret spans in each document: full regex matches and tokens flagged by the randomness model."""
    documents = read_table(spark, folder, "documents")
    model = secret_scan.train_randomness_model(
        secret_scan.generate_training_samples(documents)
    )
    rules = [rule._replace(whole_match=True) for rule in secret_scan.BASE_RULES]

    def format_spans_sql(spans: str) -> str:
        return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    def count_spans_sql(kind: str) -> str:
        return (
            f"bigint(size(filter(secrets, span -> span.kind = '{kind}'))) AS n_{kind}"
        )

    base_spans_sql = format_spans_sql("filter(secrets, span -> span.kind != 'random')")
    return secret_scan.scan_secrets(documents, model, rules).selectExpr(
        "doc_id",
        *(count_spans_sql(rule.kind) for rule in rules),
        f"sha2({base_spans_sql}, 256) AS base_sha256",
        f"{format_spans_sql('secrets')} AS spans",
        count_spans_sql("random"),
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate lines found in three or more documents, returning line counts and a digest of each remaining text."""
    deduplicated = line_dedup.dedupe_lines(
        read_table(spark, folder, "documents"), min_length=20, min_documents=3
    )
    return deduplicated.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(nvl(text, ''), 256) AS kept_sha256"
    )


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates, ignoring ASCII case."""
    groups = exact_dedup.group_exact_duplicates(read_table(spark, folder, "documents"))
    return groups.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(sha256)) AS text_sha256"
    )
