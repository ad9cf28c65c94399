"""Small test corpora. All text is synthetic."""

import os
import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "id row identity key count lines line n_lines n_dropped fingerprint component_id content first label score "
    "toxicity keep n_words n_hit items spans contaminated secrets item length offset sequence_id piece ids host page"
).split()


def generate_text(seed: object, num_words: int) -> str:
    """Generate deterministic text that mixes a few frequent words with many rare pseudowords."""
    rng = random.Random(str(seed))

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "to", "in", "für", "été"])
        return "".join(
            rng.choice("bdfklmnprst") + rng.choice("aeiou")
            for _ in range(rng.randint(1, 3))
        )

    return " ".join(
        generate_word() + rng.choice([""] * 9 + [",", "."]) for _ in range(num_words)
    )


EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, " \t\n\r\n "),
    (4, "word"),
    (5, "ÉCOLE École école İ ß \U0001f600 a b \x00 end"),
    (6, generate_text("twice", 40)),
    (6, generate_text("twice", 40)),
    (7, generate_text("one id", 30)),
    (7, generate_text("two texts", 30)),
    (None, generate_text("no id", 30)),
    (None, None),
    (-(2**62), generate_text("long", 40_000)),
    (2**62, "x" * 50_000),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], clashing: bool = False
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``. ``clashing`` adds columns that collide with operator columns."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    return (
        with_conflicting_columns(df.repartition(2)) if clashing else df.repartition(2)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("mine")))


def read_table_rows(folder: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{folder}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def get_tokenizer_path(name: str = "word_bpe_49k.json") -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
