"""Generate surrogate keys without a central counter. Ids are unique and above existing ones, but not contiguous."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    xxhash64,
)

from musterbook.operators.frames import to_struct

NUM_BUCKETS = 16_384


def assign_surrogate_keys(
    df: DataFrame,
    id_column: str,
    key: Sequence[str],
    above: int | Column,
    apart: Sequence[str] = (),
) -> DataFrame:
    """Assign ids greater than ``above`` to rows unique on ``key``, numbering each ``apart`` group independently.

    Rows are hashed into buckets with interleaved sequences: bucket 0 gets offsets 1, NUM_BUCKETS + 1 and so on,
    and bucket 1 gets 2, NUM_BUCKETS + 2. Ids depend only on the set of keys, not on partitioning or timing,
    so they are deterministic across task retries and job restarts.
    """
    row_index = (
        row_number()
        .over(Window.partitionBy("_lane", *apart).orderBy(to_struct(key)))
        .cast("bigint")
        - 1
    )
    return (
        df.withColumn("_lane", pmod(xxhash64(to_struct(key)), lit(NUM_BUCKETS)))
        .withColumn(id_column, row_index * NUM_BUCKETS + col("_lane") + (above + 1))
        .drop("_lane")
    )


def assign_ordered_keys(
    df: DataFrame, id_column: str, order_by: Sequence[str], above: int
) -> DataFrame:
    """Assign ids greater than ``above`` that increase monotonically with ``order_by``.

    Gaps depend on Spark's range partition boundaries, so materialize the result before using it.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return sorted_df.withColumn(id_column, monotonically_increasing_id() + (above + 1))
