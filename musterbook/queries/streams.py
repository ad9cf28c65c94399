"""Queries that run the streaming jobs against a dataset.

The source table is replayed in batches. For each batch, the job resumes from its checkpoint, processes
the available data and stops. Its output tables are read after the last batch.
"""

from pyspark.sql import DataFrame, SparkSession

from musterbook.model import FACTORY, STAGING_TABLE, STAR_TABLES
from musterbook.queries.workspace import (
    read_facts_after_load,
    facts_by_file,
    create_scratch_warehouse,
)
from musterbook.runtime import new_scratch_path
from musterbook.sources.dataset import Dataset
from musterbook.streaming import ingest, monitors
from musterbook.streaming.runner import replay_table


def stream_ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream workbooks into an empty star schema, including late-arriving reports and corrections."""
    dataset = Dataset(spark, data_dir)
    checkpoint_dir = new_scratch_path(spark, "stream")
    warehouse = create_scratch_warehouse(dataset)
    aliases = dataset.aliases()
    for workbook_stream in replay_table(dataset, "workbook_files"):
        ingest.stream_workbooks(
            warehouse, workbook_stream, checkpoint_dir, aliases
        ).awaitTermination()
    return facts_by_file(warehouse)


def stream_ingest_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the star schema from a stream of JSON uploads."""
    dataset = Dataset(spark, data_dir)
    checkpoint_dir = new_scratch_path(spark, "stream")
    warehouse = create_scratch_warehouse(dataset, STAR_TABLES)
    aliases = dataset.aliases()
    previous_max_fact_id = warehouse.facts.highest("fact_id")
    for payload_stream in replay_table(dataset, "upload_payloads"):
        ingest.stream_payloads(
            warehouse, payload_stream, checkpoint_dir, aliases
        ).awaitTermination()
    return read_facts_after_load(warehouse, previous_max_fact_id)


def stream_conform_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean report rows as they arrive, sending incomplete ones to quarantine."""
    dataset = Dataset(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "stream")
    aliases = dataset.aliases()
    for row_stream in replay_table(dataset, "report_rows"):
        job = monitors.triage_rows(row_stream, scratch_dir, aliases)
        job.query.awaitTermination()
    return job.complete.read().unionByName(job.quarantine.read())


def stream_staged_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running headcounts by factory, location and product as rows are staged."""
    scratch_dir = new_scratch_path(spark, "stream")
    for staging_stream in replay_table(Dataset(spark, data_dir), STAGING_TABLE):
        job = monitors.monitor_headcounts(staging_stream, scratch_dir)
        job.query.awaitTermination()
    return job.table.read()


def stream_new_factories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit staged factory names missing from the dimension, flagging variants of existing names."""
    dataset = Dataset(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "stream")
    for staging_stream in replay_table(dataset, STAGING_TABLE):
        job = monitors.monitor_new_factories(
            staging_stream, dataset.read(FACTORY.table), scratch_dir
        )
        job.query.awaitTermination()
    return job.table.read()


def stream_upload_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track upload counts, date errors and maximum reporting lag by arrival day and date source."""
    scratch_dir = new_scratch_path(spark, "stream")
    for upload_stream in replay_table(Dataset(spark, data_dir), "report_uploads"):
        job = monitors.monitor_uploads(upload_stream, scratch_dir)
        job.query.awaitTermination()
    return job.table.read()
