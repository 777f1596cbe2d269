"""Join a DataFrame with heavily skewed keys to a lookup table of unknown size."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    lit,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    StringType,
    StructType,
)

from wordtide.settings import BROADCAST_BYTES, parallelism
from wordtide.storage.scratch import materialize_summary

_SALT = "_salt"
SALTS_PER_CORE = 4
FIELD_BYTES = 8


@dataclass(frozen=True)
class LookupTable:
    """A materialized table with few rows per key. ``is_small`` is true if it fits within the broadcast threshold."""

    table: DataFrame
    is_small: bool

    @classmethod
    def of(cls, df: DataFrame) -> "LookupTable":
        """Eagerly materialize ``df`` and estimate its size."""
        return cls.of_stored(materialize_summary(df))

    @classmethod
    def of_stored(cls, df: DataFrame) -> "LookupTable":
        """Wrap a DataFrame that is cheap to rescan and estimate its size."""
        return cls(df, estimate_size_bytes(df) <= BROADCAST_BYTES.get(df.sparkSession))

    def renamed(self, **renames: str) -> "LookupTable":
        """Return a copy with columns renamed according to ``old="new"`` arguments."""
        columns = (
            col(name).alias(renames.get(name, name)) for name in self.table.columns
        )
        return LookupTable(self.table.select(*columns), self.is_small)

    def attach(
        self,
        df: DataFrame,
        join_keys: Sequence[str],
        spread_by: Sequence[Column | str],
        how: str = "inner",
    ) -> DataFrame:
        """Join ``df`` to the lookup table using a null-safe inner, left, semi or anti join.

        A small table is broadcast. Otherwise ``df`` is salted by the ``spread_by`` columns, and each lookup row
        is replicated only for the salts that occur with its key: many for a hot key, one for a rare key.
        """
        if self.is_small:
            return _join(df, broadcast(self.table), join_keys, how)
        salt_count = SALTS_PER_CORE * parallelism(df.sparkSession)
        salted = df.withColumn(_SALT, pmod(xxhash64(*spread_by), lit(salt_count)))
        replicated = _join(
            salted.select(*join_keys, _SALT).distinct(),
            self.table.hint("merge"),
            join_keys,
            "inner",
        )
        return _join(salted, replicated.hint("merge"), [*join_keys, _SALT], how).drop(
            _SALT
        )


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[Column | str],
    how: str = "inner",
) -> DataFrame:
    """Measure ``table`` and join ``rows`` to it once; see ``LookupTable.attach``."""
    return LookupTable.of(lookup_df).attach(df, join_keys, spread_by, how)


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of a DataFrame in bytes."""
    row_bytes = sum(
        _estimate_value_bytes(col(field.name), field.dataType) for field in df.schema
    )
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def _join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {name: f"_key_{name}" for name in join_keys}
    conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the size in bytes of a value in a Spark row."""
    if isinstance(data_type, StringType | BinaryType):
        return zeroifnull(octet_length(value)) + 2 * FIELD_BYTES
    if isinstance(data_type, AtomicType):
        return lit(FIELD_BYTES)
    if isinstance(data_type, StructType):
        return (
            sum(
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            )
            + 2 * FIELD_BYTES
        )
    if isinstance(data_type, ArrayType):
        zero = lit(0).cast("long")
        element_bytes = aggregate(
            value,
            zero,
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
        return zeroifnull(element_bytes) + 2 * FIELD_BYTES
    raise TypeError(
        f"The size of a column of type {data_type.simpleString()} cannot be measured."
    )
