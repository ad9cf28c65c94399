"""Helpers for adding computed columns to documents with arbitrary schemas."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

SLICE_BYTES = 2**20


def encode_utf8(text: str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(col(text).cast("string"), lit("")).cast("binary")


def slice_by_bytes(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts, each holding at most ``slice_bytes`` bytes plus one text."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((np.cumsum(lengths) - lengths) // slice_bytes, prepend=-1)
    ).tolist()
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield texts[start:end]


def apply_text_udf(
    text: str,
    func: Callable[[pa.Array], pa.Array],
    return_type: pa.DataType,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to a text column in null-free Arrow arrays of about ``slice_bytes`` bytes of UTF-8.

    Only the text column is sent to the Python workers. Each task gets its own copy of ``func``.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(func, slice_by_bytes(texts, slice_bytes))

    return arrow_udf(process_batches, from_arrow_type(return_type))(encode_utf8(text))


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing existing columns with the same names.

    Uses a generator expression so that Spark evaluates the struct once, however often it is referenced downstream.
    """
    inlined = inline(array(struct_column))
    field_names = {name.lower() for name in df.select(inlined).columns}
    expanded = df.select("*", inlined)
    replaced_columns = [df[name] for name in df.columns if name.lower() in field_names]
    return expanded.drop(*replaced_columns) if replaced_columns else expanded


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once even if ``func`` uses it inside a lambda."""
    return transform(array(value), lambda bound: func(bound))[0]


def identity(id_column: str, text: str) -> Column:
    """Build a row key that tolerates null or duplicate ids. Rows share a key only if both id and text match."""
    return struct(
        col(id_column).alias("id"), xxhash64(encode_utf8(text)).alias("text_hash")
    )


def wrap_documents(documents: DataFrame, id_column: str, text: str) -> DataFrame:
    """Return each document's ``identity`` key, with its columns nested in a ``row`` struct to avoid name collisions."""
    return documents.select(
        identity(id_column, text).alias("identity"), struct("*").alias("row")
    )
