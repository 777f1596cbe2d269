"""Mixing sources to target weights by Pareto order sampling (Rosén, 1997), in built-in functions only.

Each source gets a target in words. As many whole copies of the source as fit are certain. For the remainder, every
document has an inclusion probability, and is ranked by the odds of a random number over its inclusion odds. The sample
is the best-ranked documents, and its size is fixed in words: it ends where it comes nearest to the remainder.

No source is ever sorted. Ever finer histograms of the ranks close in on the few documents among which a source's
sample ends. Only these are ordered, and each document then compares its own rank with the source's cut.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    least,
    lit,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from wordtide.functions.text import num_words
from wordtide.llm.corpus import ROW
from wordtide.operators.lookup import LookupTable, lookup
from wordtide.storage.scratch import materialize

# Each pass over the ranks settles so many of their bits.
RANK_BITS_PER_PASS = 7

_RANDOM_BITS = 52


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Deal the weights of ``cycle`` out to the sources, again and again, in code point order with null last."""
    place = row_number().over(Window.orderBy(col("source").asc_nulls_last())) - 1
    weights = lit([float(weight) for weight in cycle])
    return (
        docs.select("source")
        .distinct()
        .withColumn("weight", weights[place % len(cycle)])
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_copies: int = 2,
    length_preference: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Add to each row its ``size`` in words, its source's ``source_size`` and ``target``, and its ``copies``.

    The sources share ``volume`` times all words by ``weights``, a table of ``source`` and ``weight``. No target exceeds
    ``max_copies`` times its source, and what one cannot take is shared by the others. Inclusion probabilities follow
    ``size ** length_preference``, up to 1. A source misses its target by at most half a document, and the same
    ``seed`` gives the same mix under any partitioning.

    Null is a source like any other. A source without a positive weight gives nothing, and repeated weights add up. A
    null or empty text has size 0 and only its source's whole copies. Rows that repeat an id and a text tie, and are
    drawn together. All columns are kept, but for those that the four new ones replace.
    """
    random_bits = shiftrightunsigned(
        xxhash64(lit(seed), "doc_id", "text"), 64 - _RANDOM_BITS
    )
    rows = docs.select(
        struct("*").alias(ROW),
        "source",
        num_words("text").alias("size"),
        ((random_bits + 0.5) / 2**_RANDOM_BITS).alias("random"),
    )
    sizes = materialize(rows.drop(ROW))
    classes = materialize(
        sizes.groupBy("source", "size").agg(F.sum("size").alias("words"))
    )
    preference = when(col("size") > 0, F.pow("size", length_preference)).otherwise(0.0)
    quotas = _with_inclusion_scale(
        _compute_source_targets(classes, weights, volume, max_copies),
        classes,
        preference,
    )

    rank = _pareto_rank(col("random"), least(col("scale") * preference, lit(1.0)))
    ranked = quotas.attach(sizes, ["source"], spread_by=["random"]).withColumn(
        "rank", rank
    )
    decided = lookup(
        rows,
        _join_by_source(quotas.table, _compute_rank_cutoffs(ranked)),
        ["source"],
        spread_by=["random"],
    )

    copies = col("whole_copies") + when(rank < col("cut"), 1).otherwise(0)
    row = col(ROW)
    for name in ("size", "source_size", "target"):
        row = row.withField(name, col(name))
    return decided.select(row.withField("copies", copies).alias(ROW)).select(f"{ROW}.*")


def repeat_documents(planned: DataFrame) -> DataFrame:
    """Carry out ``plan_mix``: give each row once for each of its ``copies``, numbered from 1 in ``copy``."""
    numbers = when(col("copies") > 0, sequence(lit(1), col("copies")))
    return planned.withColumn("copy", explode(numbers)).drop(
        "size", "source_size", "target", "copies"
    )


def _compute_source_targets(
    classes: DataFrame, weights: DataFrame, volume: float, max_copies: int
) -> DataFrame:
    """Give each source its ``target``, split into ``whole_copies`` and a ``remainder`` of words."""
    sources = _join_by_source(
        classes.groupBy("source").agg(F.sum("words").alias("source_size")),
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight")),
    )
    size = col("source_size")
    sources = sources.withColumn("all_words", F.sum(size).over(Window.partitionBy()))
    filled = _with_water_filling_level(
        sources, col("weight"), size * max_copies, col("all_words") * volume, within=[]
    )
    target = least(zeroifnull(col("level") * col("weight")), size * max_copies)
    whole_copies = floor(zeroifnull(try_divide(target, size)))
    return filled.select(
        "source",
        "source_size",
        target.alias("target"),
        whole_copies.alias("whole_copies"),
        (target - whole_copies * size).alias("remainder"),
    )


def _with_inclusion_scale(
    targets: DataFrame, classes: DataFrame, preference: Column
) -> LookupTable:
    """Add the ``scale`` at which the probabilities ``min(scale * preference, 1)`` yield the remainder on average."""
    sources = LookupTable.of(targets)
    words = col("words")
    weighed = sources.attach(classes.filter("size > 0"), ["source"], spread_by=["size"])
    filled = _with_water_filling_level(
        weighed, words * preference, words, col("remainder"), within=["source"]
    )
    scales = filled.groupBy("source").agg(F.max("level").alias("scale"))
    return LookupTable.of(_join_by_source(sources.table, scales).fillna(0.0, ["scale"]))


def _with_water_filling_level(
    vessels: DataFrame, weight: Column, cap: Column, amount: Column, within: list[str]
) -> DataFrame:
    """Add the ``level`` at which the shares ``min(level * weight, cap)`` of a group's rows add up to ``amount``.

    Rows fill up in the order of cap over weight. Supposing the rows before any one to be full gives a level that is
    at most the true one, and equal to it for the right row.
    """
    group = Window.partitionBy(*within)
    filling = group.orderBy((cap / weight).asc_nulls_last(), cap)
    full = zeroifnull(
        F.sum(cap).over(filling.rowsBetween(Window.unboundedPreceding, -1))
    )
    emptying = group.orderBy((cap / weight).desc_nulls_first(), cap.desc())
    tried = vessels.withColumn("level", (amount - full) / F.sum(weight).over(emptying))
    return tried.withColumn("level", F.max("level").over(group))


def _pareto_rank(random: Column, inclusion: Column) -> Column:
    """Return Q / (1 + Q) for the ratio Q of the two odds. It orders like Q, and is 0 if certain and 1 if excluded."""
    return (
        random * (1 - inclusion) / (random * (1 - inclusion) + inclusion * (1 - random))
    )


def _compute_rank_cutoffs(ranked: DataFrame) -> DataFrame:
    """Give each source that has a remainder the ``cut`` below which the ranks are taken."""
    contenders = ranked.filter("size > 0 AND remainder > 0").withColumnRenamed(
        "remainder", "lacking"
    )
    for bits in range(RANK_BITS_PER_PASS, _RANDOM_BITS, RANK_BITS_PER_PASS):
        contenders, is_crowded = _select_cutoff_bins(contenders, 2**bits)
        if not is_crowded:
            break
    first_left_out = F.min(when(col("overshoots"), col("rank")))
    return (
        contenders.groupBy("source", "bin", "lacking", "rank")
        .agg(F.sum("size").alias("words"))
        .withColumn(
            "overshoots",
            _preceding_word_count("rank") + col("words") / 2 > col("lacking"),
        )
        .groupBy("source")
        .agg(least(first_left_out, (F.max("bin") + 1) / 2**bits, lit(1.0)).alias("cut"))
    )


def _select_cutoff_bins(contenders: DataFrame, bins: int) -> tuple[DataFrame, bool]:
    """Keep of each source the bin of ranks in which its ``lacking`` words are reached, and what is lacking there.

    Also tell whether one of these bins has too many different ranks to be sorted.
    """
    binned = contenders.withColumn("bin", floor(col("rank") * bins))
    is_crowded = (count("*") > 2**RANK_BITS_PER_PASS) & (F.min("rank") < F.max("rank"))
    last = LookupTable.of(
        binned.groupBy("source", "lacking", "bin")
        .agg(F.sum("size").alias("words"), is_crowded.alias("is_crowded"))
        .withColumn("lacking", col("lacking") - _preceding_word_count("bin"))
        .filter("lacking > 0 AND lacking <= words")
    )
    kept = last.attach(binned.drop("lacking"), ["source", "bin"], spread_by=["random"])
    stored = materialize(
        kept.select("source", "size", "random", "rank", "bin", "lacking")
    )
    return stored, not last.table.filter("is_crowded").isEmpty()


def _preceding_word_count(order: str) -> Column:
    return F.sum("words").over(Window.partitionBy("source").orderBy(order)) - col(
        "words"
    )


def _join_by_source(sources: DataFrame, facts: DataFrame) -> DataFrame:
    """Left join two tables with one row per source, in which null matches null."""
    theirs = facts.withColumnRenamed("source", "their_source").hint("merge")
    return sources.join(
        theirs, col("source").eqNullSafe(col("their_source")), "left"
    ).drop("their_source")
