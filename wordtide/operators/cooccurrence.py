"""Linking items that occur together more than once, without pairing up the items of every basket."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    monotonically_increasing_id,
    sort_array,
)

from wordtide.operators.lookup import lookup
from wordtide.storage.scratch import materialize


def find_cooccurrence_edges(baskets: DataFrame, items: str) -> DataFrame:
    """Return ``(low, high)`` edges that connect exactly the items chained by sharing two or more baskets.

    ``baskets`` has one row per basket, with its ``items`` in an array. Equal baskets are merged first: their
    items are all linked, so one star connects them, however many the copies. So are baskets that are equal but
    for items that no other basket has.

    Among the rest, two items in two common baskets form a 4-cycle. Following Chiba and Nishizeki (1985),
    each cycle is sought only from its corner of highest degree, by stepping to lower corners. A membership
    then costs the lesser of its basket's size and its item's popularity: a basket of thousands of rare items
    and an item in a third of all baskets are both cheap.
    """
    copies, unique = _merge_duplicate_baskets(
        baskets.select(array_distinct(items).alias("items"))
    )
    near_copies, weighed = _merge_duplicate_baskets(
        unique.groupBy("basket").agg(collect_list("item").alias("items"))
    )
    ends = (
        copies.union(near_copies)
        .union(_find_cycles_from_items(weighed))
        .union(_find_cycles_from_baskets(weighed))
    )
    edges = ends.select(
        least("item", "other").alias("low"), greatest("item", "other").alias("high")
    )
    return edges.filter("low != high")


def _merge_duplicate_baskets(baskets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return a star for each basket that repeats, and the members of the other baskets ``_with_degrees``."""
    contents = baskets.select(sort_array("items").alias("items")).filter(
        "size(items) > 1"
    )
    merged = materialize(
        contents.groupBy("items")
        .count()
        .withColumn("basket", monotonically_increasing_id())
    )
    stars = merged.filter("count > 1").select(
        explode("items").alias("item"), col("items")[0].alias("other")
    )
    return stars, _with_degrees(
        merged.filter("count = 1").select("basket", explode("items").alias("item"))
    )


def _with_degrees(members: DataFrame) -> DataFrame:
    """Add each item's number of ``baskets`` and each basket's ``size``, keeping what can lie on a cycle."""
    popularity = (
        members.groupBy("item").agg(count("*").alias("baskets")).filter("baskets > 1")
    )
    return materialize(
        lookup(members, popularity, ["item"], spread_by=["basket"])
        .withColumn("size", count("*").over(Window.partitionBy("basket")))
        .filter("size > 1")
    )


def _find_cycles_from_items(weighed: DataFrame) -> DataFrame:
    """Step from an item through its smaller baskets to less popular items, and keep those reached twice."""
    leaders = weighed.filter("baskets >= size").select("basket", "item", "baskets")
    others = weighed.select(
        "basket", col("item").alias("other"), col("baskets").alias("other_baskets")
    )
    return (
        leaders.join(others.hint("merge"), "basket")
        .filter("(other_baskets, other) < (baskets, item)")
        .groupBy("item", "other")
        .agg(count("*").alias("shared"))
        .filter("shared > 1")
        .select("item", "other")
    )


def _find_cycles_from_baskets(weighed: DataFrame) -> DataFrame:
    """Step from a basket through its rarer items to smaller baskets.

    The items that two baskets share are all linked to each other, so a star connects them.
    """
    leaders = weighed.filter("baskets < size").select("item", "basket", "size")
    rare = weighed.filter(col("baskets") < weighed.agg(F.max("size")).scalar())
    others = rare.select(
        "item", col("basket").alias("other_basket"), col("size").alias("other_size")
    )
    return (
        leaders.join(others.hint("merge"), "item")
        .filter("(other_size, other_basket) < (size, basket)")
        .select(
            "item",
            F.min("item")
            .over(Window.partitionBy("basket", "other_basket"))
            .alias("other"),
        )
        .distinct()
    )
