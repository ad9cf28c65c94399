"""Streaming queries that maintain monitoring tables as reports and staged rows arrive."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, expr, to_date
from pyspark.sql.streaming import StreamingQuery

from musterbook.functions.spelling import CURRENT_RULES
from musterbook.model import FACTORY, ID, NATURAL_KEYS, STAGING_KEYS, TEXT, build_schema
from musterbook.operators.aliases import DEFAULT_ALIASES, Aliases
from musterbook.operators.conform import conform_rows
from musterbook.operators.dimensions import find_new_members
from musterbook.operators.frames import measure, prefilter_by_keys, all_not_null
from musterbook.operators.reports import resolve_upload_dates
from musterbook.operators.staging import aggregate_facts, require_complete
from musterbook.sources.table import KeyedTable, Table
from musterbook.streaming.runner import start_stream, use_rocksdb

MAX_FOLDERS = 32


class StreamHandle(NamedTuple):
    """A running query and its output table. The checkpoint and the table are stored under the same folder."""

    query: StreamingQuery
    table: Table


class TriageHandle(NamedTuple):
    """A running query and its output tables for complete and quarantined rows."""

    query: StreamingQuery
    complete: Table
    quarantine: Table


def triage_rows(
    rows: DataFrame,
    folder: str,
    aliases: Aliases = DEFAULT_ALIASES,
    every: str | None = None,
) -> TriageHandle:
    """Conform a stream of ``report_rows`` and append each row exactly once to the complete or quarantine table."""
    conformed = conform_rows(rows, aliases).withColumn(
        "is_complete", all_not_null(STAGING_KEYS)
    )
    complete = Table(
        rows.sparkSession,
        f"{folder}/complete",
        conformed.schema,
        max_folders=MAX_FOLDERS,
    )
    quarantine = Table(
        rows.sparkSession,
        f"{folder}/quarantine",
        conformed.schema,
        max_folders=MAX_FOLDERS,
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            complete.append(batch.filter("is_complete"), ("triage", batch_id))
            quarantine.append(batch.filter("NOT is_complete"), ("triage", batch_id))
        finally:
            batch.unpersist()

    return TriageHandle(
        start_stream(conformed, write_batch, f"{folder}/checkpoint", every),
        complete,
        quarantine,
    )


def _start_upsert_stream(
    totals: DataFrame, key_columns: Sequence[str], folder: str, every: str | None
) -> StreamHandle:
    """Upsert only the groups that changed in each micro-batch. Spark's state store holds the running aggregate."""
    table = KeyedTable(
        totals.sparkSession, f"{folder}/totals", totals.schema, key_columns
    )
    return StreamHandle(
        start_stream(
            totals, lambda batch, _: table.upsert(batch), f"{folder}/checkpoint", every
        ),
        table,
    )


def monitor_headcounts(
    staged: DataFrame, folder: str, every: str | None = None
) -> StreamHandle:
    """Incrementally aggregate a stream of staged rows into facts. State is exact; only the output is rounded."""
    use_rocksdb(staged.sparkSession)
    return _start_upsert_stream(aggregate_facts(staged), NATURAL_KEYS, folder, every)


def count_uploads_per_day(uploads: DataFrame) -> DataFrame:
    """Return the upload count, date error count and maximum lag in days per received day and date source."""
    return (
        resolve_upload_dates(uploads)
        .withColumn("received_day", to_date("received_at"))
        .groupBy("received_day", "date_source")
        .agg(
            count("*").alias("uploads"),
            count("date_error").alias("date_errors"),
            F.max(datediff("received_day", "snapshot_date")).alias("max_lag_days"),
        )
    )


def monitor_uploads(
    uploads: DataFrame, folder: str, every: str | None = None
) -> StreamHandle:
    """Maintain ``count_uploads_per_day`` incrementally. Late-arriving uploads still count toward their received day."""
    return _start_upsert_stream(
        count_uploads_per_day(uploads), ["received_day", "date_source"], folder, every
    )


def monitor_new_factories(
    staged: DataFrame, dim_factory: DataFrame, folder: str, every: str | None = None
) -> StreamHandle:
    """Append each staged name missing from the dimension once, with the existing factory it is a ``variant_of``.

    Names are deduplicated against the output table. Unlike deduplication in the state store, this lets
    each task collapse repeats of a placeholder name before the shuffle. Each micro-batch scans the output
    table and the dimension once, and shuffles only the rows that match its own names.
    """
    normalized = CURRENT_RULES.spell("factory_name").alias("factory_name")
    existing = dim_factory.select(
        normalized, "factory_id", (normalized == col("factory_name")).alias("is_exact")
    )
    schema = build_schema(factory_name=TEXT, variant_of=ID)
    sink = Table(
        staged.sparkSession, f"{folder}/announced", schema, max_folders=MAX_FOLDERS
    )

    def write_batch(batch: DataFrame, _: int) -> None:
        names = measure(batch.distinct())
        matched, emitted = (
            prefilter_by_keys(df, names.frame, FACTORY.key, names.rows)
            for df in (existing, sink.read())
        )
        variants = matched.groupBy("factory_name").agg(
            expr("min(factory_id) AS variant_of"), expr("any(is_exact) AS is_stored")
        )
        new_names = find_new_members(names.frame, emitted, FACTORY).join(
            variants, "factory_name", "left"
        )
        sink.append(new_names.filter("is_stored IS NOT TRUE"))

    names = require_complete(staged, FACTORY.key).select(normalized)
    return StreamHandle(
        start_stream(names, write_batch, f"{folder}/checkpoint", every), sink
    )
