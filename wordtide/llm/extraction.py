"""Main text extraction from web pages, using wrapper induction over all pages of each host.

Pages are parsed once, before any shuffle, and their compressed outlines are materialized. Each host's distinct layouts,
which contain no text, are aligned into one tree. Slot contents are pre-aggregated per group of pages, Spark sums the
partial counts per host, and the resulting extraction rule for each layout is joined back to its pages.
"""

import json
import pickle
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_list,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    when,
    xxhash64,
)

from wordtide.llm.dom import Block, Layout, outline
from wordtide.llm.hashing import decode_texts, slices
from wordtide.llm.wrappers import (
    CONSTANT_TEXT_RATIO,
    MIN_PAGES,
    MIN_PAGES_AMONG_CONTENT,
    MergedTree,
    Wrapper,
    apply_rule,
    build_content_rule,
    extract_text_by_markup,
    text_hash,
)
from wordtide.operators.lookup import LookupTable, lookup
from wordtide.storage.scratch import materialize

GROUP_PAGES = 200

_HOST = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_LAYOUT = ("host", "layout_hash")
_SLOT = ("host", "slot")
_CONTAINER = ("host", "container")


def extract_main_text(pages: DataFrame, group_pages: int = GROUP_PAGES) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` for each ``(page_id, url, html)`` row.

    The text is the article without the site's template, menus, adverts, forms and comments. Blocks appear in page
    order, one per line, with character references decoded and whitespace collapsed. Counts are pre-aggregated in
    Python over groups of up to ``group_pages`` pages; the group size does not affect the result.

    Null or empty HTML yields empty text, and malformed markup is repaired where possible. If a page is the only one on
    its host, or its URL is null or has no host, there is no template and extraction uses its markup alone. Duplicate
    pages each get an output row and do not cause their article to be classified as template. Other columns are ignored.
    """
    if group_pages < 1:
        raise ValueError(f"A group must have at least one page, not {group_pages}.")
    host = regexp_extract(lower(coalesce("url", lit(""))), _HOST, 1).alias("host")
    row_key = struct(
        xxhash64("page_id", "url", "html").alias("hash"),
        monotonically_increasing_id().alias("row"),
    )
    parsed = pages.select(
        "page_id", "url", host, row_key.alias("draw"), _outline_column()
    )
    outlines = materialize(parsed.select("page_id", "url", "host", "draw", "outline.*"))

    with_host = outlines.filter(col("host") != "")
    layouts = materialize(_align_layouts(with_host))
    counts = materialize(
        _count_texts(_deduplicate_articles(with_host), layouts, group_pages)
    )
    with_rules = lookup(
        outlines,
        _build_layout_rules(layouts, _compute_slot_stats(counts)),
        _LAYOUT,
        spread_by=["draw"],
        how="left",
    )
    schema = f"page_id {outlines.schema['page_id'].dataType.simpleString()}, url STRING, text STRING"
    return with_rules.select("page_id", "url", "layout", "blocks", "rule").mapInArrow(
        _extract_batches, schema
    )


def _outline_column() -> Column:
    @arrow_udf("layout string, layout_hash long, article_hash long, blocks binary")
    def outline_udf(pages: pa.Array) -> pa.Array:
        fields = {
            "layout": pa.string(),
            "layout_hash": pa.int64(),
            "article_hash": pa.int64(),
            "blocks": pa.binary(),
        }
        rows = [
            row
            for chunk in slices(pages)
            for row in _outline_rows(decode_texts(pages[chunk]))
        ]
        return pa.array(rows, pa.struct(fields))

    return outline_udf("html").alias("outline")


def _outline_rows(pages: list[str]) -> Iterator[tuple[str, int, int, bytes]]:
    serialize_and_align = cache(
        lambda layout: (json.dumps(layout), MergedTree().align(layout))
    )
    for layout, blocks in map(outline, pages):
        layout_json, slots = serialize_and_align(layout)
        article = "\n".join(extract_text_by_markup(slots, blocks))
        yield layout_json, text_hash(layout_json), text_hash(article), zlib.compress(
            pickle.dumps(blocks), level=1
        )


def _align_layouts(pages: DataFrame) -> DataFrame:
    """Return each host's distinct layouts with ``slots``, the slot IDs of their nodes in the host's merged tree."""

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_host = None
        for rows in (
            batch[chunk] for batch in batches for chunk in slices(batch["layout"])
        ):
            aligned = []
            for row in rows.to_pylist():
                if row["host"] != current_host:
                    current_host, tree, slot_ids = row["host"], MergedTree(), {}
                slots = tree.align(_deserialize_layout(row["layout"]))
                aligned.append(
                    [
                        slot_ids.setdefault(slot, len(slot_ids))
                        for slot in slots.values()
                    ]
                )
            yield rows.append_column("slots", pa.array(aligned, pa.list_(pa.int64())))

    layouts = (
        pages.select(*_LAYOUT, "layout")
        .distinct()
        .repartition("host")
        .sortWithinPartitions(*_LAYOUT)
    )
    return layouts.mapInArrow(
        align_partition,
        "host STRING, layout_hash BIGINT, layout STRING, slots ARRAY<BIGINT>",
    )


def _deduplicate_articles(pages: DataFrame) -> DataFrame:
    """Keep one page per host and article, so that duplicates do not inflate the template counts."""
    keys = ["host", "article_hash"]
    article_stats = pages.groupBy(*keys).agg(
        F.min("draw").alias("first"), F.count("*").alias("copies")
    )
    joined = lookup(
        pages, article_stats.filter("copies > 1"), keys, spread_by=["draw"], how="left"
    )
    return joined.filter(col("first").isNull() | (col("draw") == col("first"))).select(
        *pages.columns
    )


def _count_texts(pages: DataFrame, layouts: DataFrame, group_pages: int) -> DataFrame:
    """Sum ``pages``, ``characters`` and ``linked`` by host, slot and ``text_hash`` (null for a slot's page count)."""
    keys = ["host", "slot", "container", "text_hash"]
    metrics = ["pages", "characters", "linked"]

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dtype = pa.struct(
            dict.fromkeys(keys + metrics, pa.int64()) | {"host": pa.string()}
        )
        for batch in batches:
            for start in range(0, len(batch), group_pages):
                yield pa.RecordBatch.from_struct_array(
                    pa.array(_aggregate_group(batch.slice(start, group_pages)), dtype)
                )

    aligned = LookupTable.of_stored(layouts.drop("layout")).attach(
        pages, _LAYOUT, spread_by=["draw"]
    )
    schema = ", ".join(
        ["host STRING", *(f"{name} BIGINT" for name in keys[1:] + metrics)]
    )
    partial_counts = aligned.select("host", "layout", "slots", "blocks").mapInArrow(
        pre_aggregate, schema
    )
    return partial_counts.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in metrics)
    )


def _aggregate_group(group: pa.RecordBatch) -> list[tuple]:
    key_cache = {}
    page_counts = Counter()
    char_counts = Counter()
    linked_counts = Counter()
    for row in group.to_pylist():
        host, layout = row["host"], row["layout"]
        if (host, layout) not in key_cache:
            slots = MergedTree().align(_deserialize_layout(layout))
            ids = dict(zip(slots.values(), row["slots"], strict=True))
            key_cache[host, layout] = {
                path: (host, ids[slot], ids[slot.container])
                for path, slot in slots.items()
            }
        slot_keys = key_cache[host, layout]
        page_counts.update((*slot_key, None) for slot_key in slot_keys.values())
        for path, text, linked in set(_deserialize_blocks(row["blocks"])):
            key = (*slot_keys[path], text_hash(text))
            page_counts[key] += 1
            char_counts[key] += len(text)
            linked_counts[key] += linked
    return [
        (*key, count, char_counts[key], linked_counts[key])
        for key, count in page_counts.items()
    ]


def _compute_slot_stats(counts: DataFrame) -> DataFrame:
    """Compute each slot's totals and ``template``, equivalent to building a ``Wrapper`` from all the host's pages."""
    is_slot_total = col("text_hash").isNull()
    pages = col("pages")
    containers = counts.filter(is_slot_total & (col("slot") == col("container")))
    joined = lookup(
        counts,
        containers.select(*_CONTAINER, pages.alias("container_pages")),
        _CONTAINER,
        ["text_hash"],
    )
    is_constant = (
        ~is_slot_total
        & (pages >= MIN_PAGES)
        & (pages >= CONSTANT_TEXT_RATIO * col("container_pages"))
    )
    slots = materialize(
        joined.groupBy(*_SLOT, "container").agg(
            F.sum(when(is_slot_total, pages)).alias("pages"),
            F.sum("characters").alias("characters"),
            F.sum("linked").alias("linked"),
            collect_list(
                when(is_constant, struct("text_hash", "pages", "characters"))
            ).alias("constants"),
            bool_or(~is_slot_total & ~is_constant).alias("varies"),
        )
    )
    min_pages = (
        when(bool_or("varies"), MIN_PAGES_AMONG_CONTENT)
        .otherwise(MIN_PAGES)
        .alias("needed")
    )
    with_min_pages = lookup(
        slots, slots.groupBy(*_CONTAINER).agg(min_pages), _CONTAINER, spread_by=["slot"]
    )
    template = F.filter("constants", lambda text: text["pages"] >= col("needed"))
    return with_min_pages.select(
        *_SLOT, "pages", "characters", "linked", template.alias("template")
    )


def _build_layout_rules(layouts: DataFrame, slot_stats: DataFrame) -> DataFrame:
    """Build a pickled content extraction ``rule`` for each layout from its slot statistics."""

    def build_rule(layout: pa.Scalar, nodes: pa.Scalar) -> bytes:
        slots = MergedTree().align(_deserialize_layout(layout.as_py()))
        for slot, node in zip(slots.values(), nodes.as_py(), strict=True):
            slot.pages, slot.characters, slot.linked = (
                node["pages"],
                node["characters"],
                node["linked"],
            )
            slot.template = {text["text_hash"] for text in node["template"]}
            slot.template_characters = sum(
                text["characters"] for text in node["template"]
            )
        return pickle.dumps(build_content_rule(slots))

    @arrow_udf("binary")
    def rule_udf(layout_jsons: pa.Array, nodes: pa.Array) -> pa.Array:
        return pa.array(map(build_rule, layout_jsons, nodes), pa.binary())

    exploded = layouts.select(*_LAYOUT, posexplode("slots").alias("place", "slot"))
    nodes = sort_array(
        collect_list(struct("place", "pages", "characters", "linked", "template"))
    )
    grouped = (
        lookup(exploded, slot_stats, _SLOT, spread_by=["layout_hash"])
        .groupBy(*_LAYOUT)
        .agg(nodes.alias("nodes"))
    )
    return grouped.join(layouts.hint("merge"), list(_LAYOUT)).select(
        *_LAYOUT, rule_udf("layout", "nodes").alias("rule")
    )


def _extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in (
        batch[chunk] for batch in batches for chunk in slices(batch["blocks"])
    ):
        texts = [
            _extract_page_text(**row)
            for row in rows.select(["layout", "blocks", "rule"]).to_pylist()
        ]
        yield rows.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )


def _extract_page_text(layout: str, blocks: bytes, rule: bytes | None) -> str:
    if rule is not None:
        return apply_rule(pickle.loads(rule), _deserialize_blocks(blocks))
    page = _deserialize_layout(layout), _deserialize_blocks(blocks)
    return Wrapper([page]).main_text(*page)


def _deserialize_layout(layout_json: str) -> Layout:
    def build_node(label: list, children: list) -> Layout:
        return tuple(label), tuple(build_node(*child) for child in children)

    return build_node(*json.loads(layout_json))


def _deserialize_blocks(compressed: bytes) -> list[Block]:
    return pickle.loads(zlib.decompress(compressed))
