"""Helpers for starting streaming queries and reading from landing folders."""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from musterbook.model import SCHEMAS
from musterbook.runtime import new_scratch_path
from musterbook.sources.dataset import Dataset
from musterbook.sources.folder import Folder

# Aggregation state has one row per fact, which is too large for the heap. RocksDB stores it on executor disks.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def use_rocksdb(spark: SparkSession) -> None:
    """Use the RocksDB state store for subsequent queries, unless the session already configures a provider."""
    for key, value in STATE_STORE_CONFIG.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def start_stream(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Pass each micro-batch of new or updated rows to ``write_batch``, which must be idempotent.

    ``every`` is the trigger interval, such as "1 minute". Without it, the query processes the available data
    and stops. Restarting with the same ``checkpoint`` resumes where the query left off.
    """
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", str(checkpoint)
    )
    triggered_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.foreachBatch(write_batch).start()


def create_landing_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    """Create a stream reader for files of any age. By default Spark skips those over a week older than the newest."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="1000000d"
    )


def read_landing(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream Parquet files from a landing folder using the declared schema of ``table``."""
    return (
        create_landing_reader(spark, files_per_batch)
        .schema(SCHEMAS[table])
        .parquet(str(folder))
    )


def replay_table(
    dataset: Dataset, table: str, num_batches: int = 3
) -> Iterator[DataFrame]:
    """Copy all rows of a table to a landing folder in batches, in no particular order.

    Yields the folder's stream after each batch so the caller can start its job, let it catch up
    and stop, as a scheduler would. This backfills a job through the same code path as live traffic.
    """
    spark, df = dataset.spark, dataset.read(table)
    folder = Folder(spark, new_scratch_path(spark, f"replay-{table}"))
    id_columns = [column for column, dtype in df.dtypes if dtype == "bigint"]
    shuffled = df.repartition(spark.sparkContext.defaultParallelism, *id_columns)
    batched = shuffled.withColumn(
        "delivery", pmod(xxhash64(*id_columns), lit(num_batches))
    )
    batched.write.parquet(f"{folder.path}/waiting", partitionBy="delivery")
    for batch_index in range(num_batches):
        if folder.has(f"waiting/delivery={batch_index}"):
            folder.move(f"waiting/delivery={batch_index}", f"landing/{batch_index}")
        yield read_landing(spark, f"{folder.path}/landing/*", table)
