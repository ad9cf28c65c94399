"""Export tables as plain Parquet directories for downstream tools."""

import uuid

from pyspark.sql import DataFrame

from musterbook.model import FACTORY, FACT_TABLE, LOCATION, MEASURES, SCHEMAS
from musterbook.operators.dimensions import Members, join_dimensions
from musterbook.sources.folder import Folder

COLUMNS = (
    "fact_id",
    "date",
    "factory_name",
    *FACTORY.attributes,
    "product_type",
    *LOCATION.key,
    *MEASURES,
)


def publish_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` as plain Parquet, replacing any previous export, and read it back.

    Files are swapped only after the write completes, and a rerun recovers from an interrupted swap.
    Nothing is deleted: the previous export is archived under ``_replaced``, which Parquet readers ignore.
    """
    spark, run_id = df.sparkSession, uuid.uuid4().hex
    folder = Folder(spark, str(path))
    staging_dir = f"_drafts/{run_id}"
    df.write.parquet(f"{folder.path}/{staging_dir}")
    for name in folder.names():
        if name.startswith("export-"):
            folder.move(name, f"_replaced/{run_id}/{name}")
    for name in folder.names(staging_dir):
        if name.startswith("part-"):
            folder.move(f"{staging_dir}/{name}", name.replace("part-", "export-", 1))
    return spark.read.schema(df.schema).parquet(folder.path)


def export_labor_metrics(facts: DataFrame, members: Members, path: str) -> DataFrame:
    """Export all facts with their dimension columns via ``publish_parquet``. Unmatched dimensions are null.

    Measures are cast to 32 bits, even if a cleanup has widened the stored columns. Overflow raises an error.
    """
    return publish_parquet(
        join_dimensions(facts.to(SCHEMAS[FACT_TABLE]), members, whole_rows=True).select(
            *COLUMNS
        ),
        path,
    )
