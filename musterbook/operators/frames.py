"""General DataFrame utilities that preserve parallelism under data skew."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lag,
    lead,
    lit,
    try_divide,
    when,
    xxhash64,
)

from musterbook.runtime import materialize, get_shuffle_partitions

MAX_BROADCAST_BYTES = 32 * 2**20
SALTS_PER_SHARE = 4
ROWS_PER_TASK = 400_000
LEAST_HOT_SHARE = 0.001
FIXED_WIDTH_TYPES = {"boolean", "int", "bigint", "double", "date", "timestamp_ntz"}


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def all_not_null(columns: Iterable[str]) -> Column:
    """Return a condition that is true when all ``columns`` are non-null."""
    return expr(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def _struct_sql(columns: Iterable[str]) -> str:
    return "struct(" + ", ".join(f"`{column}`" for column in columns) + ")"


def to_struct(columns: Iterable[str]) -> Column:
    """Combine ``columns`` into a struct. Struct comparison is field by field and null-safe."""
    return expr(_struct_sql(columns))


class SizedFrame(NamedTuple):
    """A materialized DataFrame with its row count, size in bytes and additional metrics (``figures``)."""

    frame: DataFrame
    rows: int
    size: int
    figures: dict


def row_size_bytes(frame: DataFrame) -> Column:
    """Estimate the size in bytes of each row in a DataFrame of numeric, date and string columns."""
    string_sizes = (
        f" + nvl(octet_length(`{name}`), 0)"
        for name, dtype in frame.dtypes
        if dtype == "string"
    )
    return expr(f"{8 * (len(frame.columns) + 1)}L{''.join(string_sizes)}")


def measure(frame: DataFrame, **figures: Column) -> SizedFrame:
    """Materialize a DataFrame, observing its size and any additional aggregates without an extra job."""
    observation = Observation()
    figures |= {"_rows": expr("count(*)"), "_size": F.sum(row_size_bytes(frame))}
    materialized = materialize(
        frame.observe(
            observation, *(value.alias(name) for name, value in figures.items())
        )
    )
    metrics = observation.get
    return SizedFrame(
        materialized, metrics.pop("_rows"), metrics.pop("_size") or 0, metrics
    )


def is_within_broadcast_limit(size: int | None) -> bool:
    """Check whether ``size`` in bytes (None for an empty DataFrame) is within the broadcast limit."""
    return (size or 0) <= MAX_BROADCAST_BYTES


def fits_broadcast(frame: DataFrame, rows: int) -> bool:
    """Check whether a DataFrame with this row count is safe to broadcast. Always false for variable-width types."""
    is_fixed_width = all(dtype in FIXED_WIDTH_TYPES for _, dtype in frame.dtypes)
    return is_fixed_width and is_within_broadcast_limit(
        rows * 8 * (len(frame.columns) + 1)
    )


def broadcast_if_small(frame: DataFrame, rows: int | None = None) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it is small enough; otherwise leave it to a shuffle join.

    Spark does not know the size of a checkpoint, and would shuffle the large side of the join to find out.
    """
    return (
        broadcast(frame)
        if fits_broadcast(frame, frame.count() if rows is None else rows)
        else frame
    )


def prefilter_by_keys(
    large_df: DataFrame, small_df: DataFrame, key: Sequence[str], small_count: int
) -> DataFrame:
    """Drop rows of ``large_df`` whose key cannot match ``small_df`` ahead of a join, without a shuffle.

    Only key hashes are broadcast. If ``small_count`` hashes exceed the broadcast limit, no rows are dropped.
    """
    hashes = small_df.selectExpr(f"xxhash64({_struct_sql(key)}) AS _hash")
    if not fits_broadcast(hashes, small_count):
        return large_df
    return large_df.join(
        broadcast(hashes), expr(f"xxhash64({_struct_sql(key)}) = _hash"), "left_semi"
    )


def join_per_key(
    rows: DataFrame, agg_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join possibly skewed ``rows`` to an aggregate with one row per ``key``. The join is null-safe.

    Adaptive query execution splits a skewed join partition only when both sides come directly from a shuffle.
    An aggregate joined on its own grouping columns does not, so a skewed key would stay in one task.
    Joining on a hash of the key forces a new shuffle of the aggregate and gives a single numeric sort key.
    The keys themselves, which must have the same types, are compared after their hashes match.
    """
    value_columns = [f"`{column}`" for column in agg_df.columns if column not in key]
    lookup = agg_df.selectExpr(f"{_struct_sql(key)} AS _key", *value_columns)
    # Use BETWEEN because Spark would add an equality predicate to the sort key.
    condition = expr(
        f"xxhash64({_struct_sql(key)}) = xxhash64(_key) AND {_struct_sql(key)} BETWEEN _key AND _key"
    )
    return rows.join(lookup, condition, how).drop("_key")


def join_salted(
    rows: DataFrame,
    agg_df: DataFrame,
    key: Sequence[str],
    size: str,
    salt_columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run a salted ``join_per_key`` against a materialized aggregate whose ``size`` column counts each key's rows.

    Keys with more rows than an average partition are salted by a hash of ``salt_columns``, and their aggregate rows
    are replicated per salt. There are fewer skewed keys than partitions, so they are safe to broadcast.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    key_hash = xxhash64(to_struct(key))
    skew_ratio = try_divide(
        col(size) * num_partitions, agg_df.agg(F.sum(size)).scalar()
    )
    skewed_keys = agg_df.select(
        key_hash.alias("_hot"), skew_ratio.alias("shares")
    ).filter("shares > 1")
    skewed_keys = broadcast(
        skewed_keys.groupBy("_hot").agg(
            F.ceil(F.max("shares") * SALTS_PER_SHARE).alias("_salts")
        )
    )

    def add_salt(frame: DataFrame, salt_sql: str) -> DataFrame:
        joined = frame.join(skewed_keys, key_hash == col("_hot"), "left")
        return joined.withColumn("_salt", expr(salt_sql)).drop("_hot", "_salts")

    salted_rows = add_salt(
        rows, f"nvl(pmod(xxhash64({_struct_sql(salt_columns)}), _salts), 0L)"
    )
    replicated_agg = add_salt(agg_df, "explode(sequence(0L, nvl(_salts, 1) - 1))")
    return join_per_key(salted_rows, replicated_agg, [*key, "_salt"], how).drop("_salt")


def find_skewed_ids(
    rows: DataFrame, id_column: str, total: int
) -> dict[int | None, int]:
    """Map each skewed id, including null, to the number of salt buckets it needs.

    Each accounts for over ``LEAST_HOT_SHARE`` of the ``total`` rows, so the result is small for any table size.
    """
    rows_per_salt = ROWS_PER_TASK / SALTS_PER_SHARE
    skewed_ids = (
        rows.groupBy(id_column)
        .count()
        .filter(col("count") > max(rows_per_salt, total * LEAST_HOT_SHARE))
    )
    return {id_: ceil(count / rows_per_salt) for id_, count in skewed_ids.collect()}


def join_skewed_ids(
    rows: DataFrame,
    lookup: DataFrame,
    id_column: str,
    salt_counts: Mapping[int | None, int],
    salt_columns: Sequence[str],
    how: str = "inner",
    num_partitions: int | None = None,
) -> DataFrame:
    """Inner or left join on ``id_column``, salting the ids from ``find_skewed_ids`` by a hash of ``salt_columns``.

    Null ids never match. If ``num_partitions`` is set, ``rows`` is repartitioned first; otherwise Spark may broadcast.
    """
    join_keys = [id_column]
    if salt_counts:
        cases = (
            f"WHEN `{id_column}` <=> {'NULL' if id_ is None else id_} THEN {count}"
            for id_, count in salt_counts.items()
        )
        num_salts_sql = f"CASE {' '.join(cases)} ELSE 1 END"
        rows = rows.withColumn(
            "_salt",
            expr(f"pmod(xxhash64({_struct_sql(salt_columns)}), {num_salts_sql})"),
        )
        lookup = lookup.withColumn(
            "_salt", expr(f"explode(sequence(0L, {num_salts_sql} - 1))")
        )
        join_keys.append("_salt")
    return (
        (rows.repartition(num_partitions, *join_keys) if num_partitions else rows)
        .join(lookup, join_keys, how)
        .drop("_salt")
    )


def _select_row_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    values_sql = _struct_sql(column for column in rows.columns if column not in key)
    # This runs as a sort-based aggregate. A leading hash resolves nearly every comparison on the first column.
    groups = rows.groupBy(expr(f"xxhash64({_struct_sql(key)})"), *key)
    return groups.agg(
        expr(f"{agg_func}({values_sql}, {_struct_sql(order_by)}) AS _row")
    ).selectExpr(*key, "_row.*")


def first_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, sorted by ``order_by``. Uses partial aggregation before the shuffle."""
    return _select_row_per_key(rows, key, order_by, "min_by")


def last_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key, sorted by ``order_by``. Uses partial aggregation before the shuffle."""
    return _select_row_per_key(rows, key, order_by, "max_by")


def with_previous_value(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    value: Column,
) -> DataFrame:
    """Add ``previous``, the lag of ``value`` within each key, sorted by ``order_by``.

    To avoid sorting a long history in one task, each key is sub-partitioned by ``block``, which must be
    non-decreasing in ``order_by``. A second window over each block's first and last rows fills in the boundaries.
    """
    block_window = Window.partitionBy(*key, "_block").orderBy(*order_by)
    lagged = rows.withColumn("_block", block).withColumns(
        {
            "previous": lag(value).over(block_window),
            "_opens": lag(lit(False), 1, True).over(block_window),
            "_closes": lead(lit(False), 1, True).over(block_window),
        }
    )
    boundaries_grouped = lagged.withColumn(
        "_block", expr("if(_opens OR _closes, NULL, _block)")
    )
    previous = when(col("_opens"), lag(value).over(block_window)).otherwise(
        col("previous")
    )
    return boundaries_grouped.withColumn("previous", previous).drop(
        "_block", "_opens", "_closes"
    )
