"""Deduplicate lines across documents using LSM-style sorted runs of line hashes, implemented entirely in Spark SQL.

The runs store each line hash once, with its owning document. Each batch is anti-joined against the existing runs
with a sort-merge join, and the unmatched lines form a new run. Once a level has enough runs, they are compacted into
a single run at the next level, so each batch is joined against only a logarithmic number of runs.
"""

import re
import string
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    collect_set,
    expr,
    length,
    lit,
    lower,
    octet_length,
    percentile_approx,
    posexplode,
    sha2,
    split,
    substring,
    translate,
    unhex,
    when,
)

from musterbook.llm.columns import wrap_documents, identity
from musterbook.operators.frames import join_salted, union_all
from musterbook.runtime import (
    new_scratch_path,
    get_shuffle_partitions,
    materialize_as_parquet,
)
from musterbook.sources.folder import Folder

WHITE_SPACE = " \t\n\v\f\r"
RUN_NAME_PATTERN = re.compile(r"run-(\d+)-(\d+)")


def _lower_ascii(text: Column) -> Column:
    """Lowercase only A-Z. For pure ASCII text, ``lower`` is equivalent to ``translate`` and much faster."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def hash_lines(
    documents: DataFrame,
    min_length: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``identity``, ``line_no`` and ``line_hash`` for lines whose key has at least ``min_length`` characters.

    The key is the line with surrounding ASCII whitespace trimmed and A-Z lowercased. The hash is 128 bits.
    """
    lines = documents.select(
        identity(id_column, text_column).alias("identity"),
        coalesce(text_column, lit("")).alias("text"),
    ).select("identity", posexplode(split("text", "\n")).alias("line_no", "line"))
    key = btrim("line", lit(WHITE_SPACE))
    line_hash = substring(unhex(sha2(_lower_ascii(key), 256)), 1, 16)
    return lines.filter(length(key) >= min_length).select(
        "identity", "line_no", line_hash.alias("line_hash")
    )


class IndexRun(NamedTuple):
    """A sorted run of the lines added by batches ``[first, end)``. Runs with the same batch count share a level."""

    first: int
    end: int

    @property
    def name(self) -> str:
        return f"run-{self.first:08d}-{self.end:08d}"


class LineIndex:
    """Index of the ``line_hash`` and ``owner`` of every line seen so far, persisted in a folder across jobs.

    Each run is a Parquet table bucketed and sorted by hash, so joins and compactions never shuffle it. A run is active
    once fully written, until a wider run supersedes it; runs are never modified or deleted. Concurrent writers are not
    supported. ``buckets`` is fixed when the first batch is added and should be sized for the whole corpus.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        buckets: int | None = None,
        runs_per_level: int = 3,
    ):
        if runs_per_level < 2:
            raise ValueError("runs_per_level must be 2 or more.")
        self.spark = spark
        self.folder = Folder(spark, str(folder))
        self.runs_per_level = runs_per_level
        stored_buckets = self.folder.has("buckets") and int(
            self.folder.read_text("buckets")
        )
        self.buckets = stored_buckets or buckets or get_shuffle_partitions(spark)

    def runs(self) -> list[IndexRun]:
        """Return the active runs, oldest first."""
        committed_runs = [
            IndexRun(*map(int, match.groups()))
            for match in map(RUN_NAME_PATTERN.fullmatch, self.folder.names())
            if match
        ]
        active_runs = []
        for run in sorted(committed_runs, key=lambda run: (run.first, -run.end)):
            if not active_runs or run.first >= active_runs[-1].end:
                active_runs.append(run)
        return active_runs

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit. Spark only tracks bucketing through its catalog."""
        name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def _read(self, run: IndexRun) -> DataFrame:
        bucket_spec = f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {self.buckets} BUCKETS"
        with self._table_name() as name:
            sql_args = {"place": self.folder.uri(run.name)}
            schema_ddl = self.folder.read_text("columns")
            self.spark.sql(
                f"CREATE TABLE {name} ({schema_ddl}) USING parquet {bucket_spec} LOCATION :place",
                sql_args,
            )
            return self.spark.table(name)

    def _write(self, lines: DataFrame, run: IndexRun) -> None:
        for setting, value in {
            "buckets": str(self.buckets),
            "columns": lines.schema.toNullable().toDDL(),
        }.items():
            if not self.folder.has(setting):
                self.folder.publish_text(setting, value)
        staging_dir = f"draft-{uuid.uuid4().hex}"
        with self._table_name() as name:
            writer = (
                lines.write.format("parquet")
                .bucketBy(self.buckets, "line_hash")
                .sortBy("line_hash")
            )
            writer.saveAsTable(name, path=self.folder.uri(staging_dir))
        self.folder.move(staging_dir, run.name)

    def unseen(self, lines: DataFrame) -> DataFrame:
        """Return the unindexed hashes in ``hash_lines`` output, each with its largest document id as ``owner``."""
        owners = lines.groupBy("line_hash").agg(F.max("identity.id").alias("owner"))
        new_hashes = owners.repartition(self.buckets, "line_hash")
        for run in self.runs():
            new_hashes = new_hashes.join(
                self._read(run).hint("merge"), "line_hash", "left_anti"
            )
        return new_hashes

    def add(self, lines: DataFrame) -> None:
        """Write the unseen hashes in a ``hash_lines`` batch as a new run. Re-adding a batch does not change owners."""
        batch_id = max((run.end for run in self.runs()), default=0)
        self._write(self.unseen(lines), IndexRun(batch_id, batch_id + 1))
        self._compact()

    def _compact(self) -> None:
        while (
            len(latest_runs := self.runs()[-self.runs_per_level :])
            == self.runs_per_level
        ):
            if (
                latest_runs[0].end - latest_runs[0].first
                > latest_runs[-1].end - latest_runs[-1].first
            ):
                return
            merged = union_all(map(self._read, latest_runs)).repartition(
                self.buckets, "line_hash"
            )
            self._write(merged, IndexRun(latest_runs[0].first, latest_runs[-1].end))

    def repeats(self, lines: DataFrame) -> DataFrame:
        """Filter already indexed ``lines`` to those owned by another document. The id in the join key reduces skew."""
        owners = union_all(map(self._read, self.runs())).withColumnRenamed(
            "line_hash", "owned"
        )
        return lines.join(
            owners, expr("line_hash = owned AND identity.id <=> owner"), "left_anti"
        )


def drop_lines(
    documents: DataFrame,
    lines: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove ``lines`` (rows of ``hash_lines``) from documents, adding ``n_lines`` (original count) and ``n_dropped``."""
    dropped = materialize_as_parquet(
        lines.groupBy("identity").agg(collect_set("line_no").alias("dropped"))
    )
    joined = wrap_documents(
        documents.drop("n_lines", "n_dropped"), id_column, text_column
    ).join(dropped, "identity", "left")
    original_text = col("row")[text_column]
    joined = joined.withColumn("lines", split(coalesce(original_text, lit("")), "\n"))
    filtered_text = expr(
        r"array_join(transform(array_except(sequence(0, size(lines) - 1), dropped), at -> lines[at]), '\n')"
    )
    return joined.select(
        col("row")
        .withField(
            text_column,
            when(col("dropped").isNull(), original_text).otherwise(filtered_text),
        )
        .alias("row"),
        expr("bigint(size(lines)) AS n_lines"),
        expr("bigint(nvl(array_size(dropped), 0)) AS n_dropped"),
    ).select("row.*", "n_lines", "n_dropped")


def dedupe_batch(
    index: LineIndex,
    documents: DataFrame,
    min_length: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add a batch of documents to a persistent index and drop lines owned by other documents (see ``drop_lines``).

    A line is kept in the document with the largest id in the first batch containing it. Replays give the same result.
    """
    lines = materialize_as_parquet(
        hash_lines(documents, min_length, id_column, text_column)
    )
    index.add(lines)
    return drop_lines(documents, index.repeats(lines), id_column, text_column)


def _split_by_id_desc(lines: DataFrame, batches: int) -> list[DataFrame]:
    """Split lines into roughly equal batches by id range, in descending order with null ids last."""
    quantiles = [i / batches for i in range(1, batches)]
    bounds = (
        lines.agg(percentile_approx("identity.id", quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    predicates, below_bound = [], lit(True)
    for bound in sorted(set(bounds or ()), reverse=True):
        predicates.append(below_bound & (col("identity.id") >= bound))
        below_bound = col("identity.id") < bound
    return [
        lines.filter(predicate)
        for predicate in (*predicates, below_bound | col("identity.id").isNull())
    ]


def dedupe_lines(
    documents: DataFrame,
    min_length: int = 20,
    min_documents: int = 3,
    batches: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop lines whose key occurs in at least ``min_documents`` documents, except in the one with the largest numeric id.

    The corpus is loaded into a new index in ``batches`` by descending id, so a line's first owner is final.
    The number of batches does not affect the result. See ``drop_lines`` for the added columns.

    Null or empty text counts as one empty line and is left unchanged. A document with all lines dropped is kept with
    empty text. Rows sharing an id count as one document but are all returned; null sorts as the lowest id. Other
    columns are preserved unless their names collide with an added column. Empty input returns no rows.
    """
    spark = documents.sparkSession
    lines = materialize_as_parquet(
        hash_lines(documents, min_length, id_column, text_column)
    )
    index = LineIndex(spark, new_scratch_path(spark, "lines"))
    for batch in _split_by_id_desc(lines, batches):
        index.add(batch)
    duplicates = materialize_as_parquet(index.repeats(lines))
    counts_per_document = duplicates.groupBy("line_hash", "identity.id").count()
    hash_counts = counts_per_document.groupBy("line_hash").agg(
        expr("count(*) + 1 AS holders"), F.sum("count").alias("rows")
    )
    frequent_hashes = materialize_as_parquet(
        hash_counts.filter(col("holders") >= min_documents)
    )
    lines_to_drop = join_salted(
        duplicates, frequent_hashes, ["line_hash"], "rows", ["identity", "line_no"]
    )
    return drop_lines(documents, lines_to_drop, id_column, text_column)
