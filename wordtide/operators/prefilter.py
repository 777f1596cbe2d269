"""Prefilter a large table to the rows that may match a batch's keys, without shuffling the table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod

# Maximum number of rows in the Bloom filter. At two numbers per row, it is about 50 MB when broadcast.
SLOTS = 2**21
BITS_PER_KEY = 3


def prefilter(df: DataFrame, keys_df: DataFrame, join_key: str) -> DataFrame:
    """Drop most of the rows whose ``join_key`` value is not in ``keys_df``.

    Uses a blocked Bloom filter, whose size is bounded regardless of the number of keys. There are no false
    negatives, and the false positive rate is about 1 in 70 with ten million keys. One hash of the key selects a
    64-bit slot, and 6-bit slices of a second hash select the bits to set in it.
    """
    slot = pmod(F.hash(join_key), lit(SLOTS))
    bit_positions = (
        f"int(xxhash64(`{join_key}`) >> {6 * i} & 63)" for i in range(BITS_PER_KEY)
    )
    mask = expr(" | ".join(f"shiftleft(1L, {position})" for position in bit_positions))
    bloom_df = keys_df.groupBy(slot.alias("_slot")).agg(bit_or(mask).alias("_bits"))
    return df.join(
        broadcast(bloom_df),
        (slot == col("_slot")) & (col("_bits").bitwiseAND(mask) == mask),
        "semi",
    )
