"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "doc_key",
        "count",
        "line",
        "line_hash",
        "removed",
        "fingerprint",
        "first",
        "root",
        "passes",
    ),
    *(
        "score",
        "threshold",
        "toxic",
        "item_id",
        "weight",
        "rank",
        "random",
        "host",
        "group",
        "found",
        "_salt",
        "a.b",
    ),
)


def create_df(spark: SparkSession, rows: Iterable[tuple], **columns: str) -> DataFrame:
    """Create a DataFrame from tuples; ``columns`` maps column names to Arrow type aliases."""
    schema = pa.schema(
        {name: pa.type_for_alias(dtype) for name, dtype in columns.items()}
    )
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(columns, row, strict=True)) for row in rows], schema
        )
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], **extra_columns: str
) -> DataFrame:
    """Create a multi-partition ``(doc_id, text, ...)`` DataFrame, adding columns that test for name collisions."""
    return with_conflicting_columns(
        create_df(
            spark, rows, doc_id="int64", text="string", **extra_columns
        ).repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def assert_extra_columns_preserved(
    result: pa.Table, replaced: str | None = None
) -> None:
    assert all(
        set(result[name].to_pylist()) == {"extra"}
        for name in CONFLICTING_COLUMNS
        if name != replaced
    )


def generate_text(rng: random.Random, num_words: int, vocabulary: int = 5000) -> str:
    """Generate random text with a heavily skewed word frequency distribution."""
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply ``num_edits`` random word insertions, deletions or substitutions."""
    words = text.split(" ")
    for _ in range(num_edits):
        pos = rng.randrange(len(words) or 1)
        new_words = [f"x{rng.randrange(50)}"]
        length, replacement = rng.choice([(0, new_words), (1, new_words), (1, [])])
        words[pos : pos + length] = replacement
    return " ".join(words)
