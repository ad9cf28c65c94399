"""Streaming ingestion of reports into the star schema.

All state lives in the warehouse. Each fact records its source report, so replayed batches
and out-of-order reports do not change the result.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from musterbook.operators.aliases import DEFAULT_ALIASES, Aliases
from musterbook.operators.frames import measure, union_all
from musterbook.plans.ingest import ingest_payloads, ingest_workbooks
from musterbook.sources.landing import list_landed_files, read_landed_files
from musterbook.sources.payloads import JSON_ROUTE, files_to_payloads
from musterbook.sources.warehouse import Warehouse
from musterbook.sources.workbooks import FILE_ROUTE
from musterbook.streaming.runner import start_stream


def stream_workbooks(
    warehouse: Warehouse,
    files: DataFrame,
    checkpoint: str,
    aliases: Aliases = DEFAULT_ALIASES,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest a stream of ``workbook_files``."""
    return start_stream(
        files,
        lambda batch, _: ingest_workbooks(warehouse, batch, None, aliases),
        checkpoint,
        every,
    )


def stream_payloads(
    warehouse: Warehouse,
    payloads: DataFrame,
    checkpoint: str,
    aliases: Aliases = DEFAULT_ALIASES,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest a stream of ``upload_payloads``."""
    return start_stream(
        payloads,
        lambda batch, _: ingest_payloads(warehouse, batch, aliases),
        checkpoint,
        every,
    )


def stream_reports(
    warehouse: Warehouse,
    workbooks: str | None,
    checkpoint: str,
    aliases: Aliases = DEFAULT_ALIASES,
    every: str | None = None,
    payloads: str | None = None,
) -> StreamingQuery:
    """Watch the landing folders for ``workbooks``, JSON ``payloads`` or both, and ingest or reject each file.

    Each micro-batch lists the folders and ingests the files that have no receipt yet. Processed files are
    therefore tracked in a table and do not accumulate in driver memory. Receipts are written last, so a file
    whose load was interrupted is reprocessed, as is a file that was replaced.
    Files must be fully written before they are moved in. See ``sources.landing`` for how a sender requests a date.
    """
    folders = {
        route: folder
        for route, folder in ((FILE_ROUTE, workbooks), (JSON_ROUTE, payloads))
        if folder
    }
    if not folders:
        raise ValueError("There is no folder to watch.")

    def ingest_new_files(listing: DataFrame, _: int) -> None:
        processed_files = warehouse.receipts.read().selectExpr(
            "route", "upload_id AS file_id", "received_at"
        )
        route_counts = {route: count_if(col("route") == route) for route in folders}
        new_files = measure(
            listing.join(processed_files, processed_files.columns, "left_anti"),
            **route_counts
        )
        for route in filter(new_files.figures.get, folders):
            files = read_landed_files(
                new_files.frame.filter(col("route") == route), folders[route]
            )
            if route == FILE_ROUTE:
                ingest_workbooks(warehouse, files, None, aliases)
            else:
                ingest_payloads(warehouse, files_to_payloads(files), aliases)

    ticks = (
        warehouse.spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    listings = (
        list_landed_files(ticks, folder).withColumn("route", lit(route))
        for route, folder in folders.items()
    )
    return start_stream(union_all(listings), ingest_new_files, checkpoint, every)
