"""A block layout for iterating over rows of keys, such as the words of a post or the endpoints of an edge.

Joining a model to every occurrence of a key replicates its values once per occurrence. Instead, rows are partitioned
once into blocks of bounded size, with keys dictionary-encoded as small integer codes. In each pass, a block receives
one value and returns one partial sum per distinct key, so even the hottest key is shuffled only once per block. Keys
are hash-partitioned into shards, which exchange data with the blocks as packed arrays.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    inline,
    lit,
    pmod,
    posexplode,
    size,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from wordtide.settings import KEYS_PER_BLOCK, round_up_to_core_multiple
from wordtide.storage.scratch import WorkingTable, materialize

# A key's address is its shard and its offset (``place``) within that shard. Offsets are assigned in key order.
ADDRESS_COLUMNS = ["shard", "place"]
CODE_DTYPE = np.int32


class Block(NamedTuple):
    """A block's key ``codes``, flattened in row order. ``shards``, ``places`` and ``values`` are indexed by code."""

    row_ids: np.ndarray
    lengths: np.ndarray
    codes: np.ndarray
    shards: np.ndarray
    places: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class KeyMatrix:
    """Materialized row blocks. ``keys`` holds each distinct ``key`` with its address and frequency (``uses``)."""

    keys: DataFrame
    blocks: DataFrame
    routes: DataFrame
    row_count: int
    block_count: int
    shard_count: int

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys_col: str,
        row_id: str | None = None,
        keys_per_block: int | None = None,
        blocks_per_shard: int = 1,
    ) -> "KeyMatrix":
        """Build a matrix from rows with a nonempty key array and an integer ``row_id`` (optional for distinct rows)."""
        spark = rows.sparkSession
        keys_type = rows.schema[keys_col].dataType.simpleString()
        id_cols = [col(row_id).cast("long").alias("row_id")] if row_id else []
        vocab_schema = f"key {keys_type}, uses ARRAY<BIGINT>"
        with WorkingTable() as staging:
            staged = staging.replace(
                rows.select(
                    *id_cols,
                    col(keys_col).alias("keys"),
                    size(keys_col).alias("length"),
                )
            )
            row_count, total_keys = staged.agg(
                count("*"), zeroifnull(F.sum("length"))
            ).first()
            block_count = round_up_to_core_multiple(
                spark,
                math.ceil(total_keys / (keys_per_block or KEYS_PER_BLOCK.get(spark))),
            )
            partitioned = staged.repartition(block_count, staged.columns[0]).withColumn(
                "block", spark_partition_id()
            )
            schema = f"block INT, row_ids BINARY, lengths BINARY, codes BINARY, {vocab_schema}"
            blocks = materialize(partitioned.mapInArrow(_encode_block, schema))

        shard_count = round_up_to_core_multiple(spark, block_count // blocks_per_shard)
        entry = posexplode(arrays_zip("key", "uses"))
        entries = blocks.select("block", entry.alias("code", "entry")).select(
            "block", "code", "entry.*"
        )
        sharded = entries.withColumn(
            "shard", pmod(xxhash64("key"), lit(shard_count)).cast("int")
        )
        schema = f"shard INT, routes ARRAY<STRUCT<block: INT, codes: BINARY, places: BINARY>>, {vocab_schema}"
        shards = materialize(
            _group_by_partition(sharded, "shard", shard_count).applyInArrow(
                _assign_shard_offsets, schema
            )
        )
        key_index = shards.select("shard", entry.alias("place", "entry")).select(
            *ADDRESS_COLUMNS, "entry.*"
        )
        routes = shards.select("shard", inline("routes"))
        return cls(
            key_index,
            blocks.drop("key", "uses"),
            routes,
            row_count,
            block_count,
            shard_count,
        )

    def map_blocks(
        self, values: DataFrame, func: Callable[[Block], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each block. ``values`` must have one row per key, with its address and numeric columns."""
        by_shard = partial(_group_by_partition, part="shard", parts=self.shard_count)
        by_block = partial(_group_by_partition, part="block", parts=self.block_count)
        message_schema = (
            "shard INT, block INT, codes BINARY, places BINARY, values BINARY"
        )
        messages = (
            by_shard(self.routes)
            .cogroup(by_shard(values))
            .applyInArrow(_scatter_to_blocks, message_schema)
        )
        cogrouped = by_block(self.blocks).cogroup(by_block(messages))
        return cogrouped.applyInArrow(
            lambda block, block_messages: func(_open_block(block, block_messages)),
            schema,
        )

    def sum_by_key(
        self,
        values: DataFrame,
        func: Callable[[Block], Sequence[np.ndarray]],
        sum_cols: Sequence[str],
    ) -> DataFrame:
        """Sum the code-indexed arrays from ``func`` by key, returning each key's address, ``uses`` and ``sum_cols``."""
        message_schema = "shard INT, places BINARY, amounts BINARY"
        messages = self.map_blocks(
            values, lambda block: _scatter_to_shards(block, func(block)), message_schema
        )
        schema = ", ".join(
            [
                "shard INT, place INT, uses BIGINT",
                *(f"{name} DOUBLE" for name in sum_cols),
            ]
        )
        return _group_by_partition(messages, "shard", self.shard_count).applyInArrow(
            lambda group: _sum_shard_amounts(group, sum_cols), schema
        )


def _group_by_partition(rows: DataFrame, part: str, parts: int) -> GroupedData:
    return rows.repartitionById(parts, part).groupBy(part)


def _encode_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (batches := list(batches)):
        return
    rows = pa.Table.from_batches(batches)
    encoded = pc.list_flatten(rows["keys"]).dictionary_encode(null_encoding="encode")
    codes = np.concatenate([chunk.indices.to_numpy() for chunk in encoded.chunks])
    block = {
        "block": [rows["block"][0]],
        "row_ids": [
            (
                rows["row_id"].to_numpy().tobytes()
                if "row_id" in rows.column_names
                else b""
            )
        ],
        "lengths": [rows["length"].to_numpy().tobytes()],
        "codes": [codes.tobytes()],
    }
    yield pa.record_batch(
        block
        | _build_vocabulary_columns(encoded.chunks[-1].dictionary, np.bincount(codes))
    )


def _assign_shard_offsets(entries: pa.Table) -> pa.Table:
    keys = entries["key"].unique().sort()
    codes = entries["code"].to_numpy()
    offsets = pc.index_in(entries["key"], keys).to_numpy()
    routes = [
        {
            "block": block_id,
            "codes": codes[indices].tobytes(),
            "places": offsets[indices].tobytes(),
        }
        for block_id, indices in _positions_by_label(
            entries["block"].to_numpy()
        ).items()
    ]
    counts = np.bincount(offsets, entries["uses"].to_numpy())
    return pa.table(
        {"shard": [entries["shard"][0]], "routes": [routes]}
        | _build_vocabulary_columns(keys, counts)
    )


def _build_vocabulary_columns(
    keys: pa.Array, counts: np.ndarray
) -> dict[str, pa.Array]:
    to_list_array = partial(pa.ListArray.from_arrays, [0, len(keys)])
    return {
        "key": to_list_array(keys),
        "uses": to_list_array(pa.array(counts.astype(np.int64))),
    }


def _scatter_to_blocks(routes: pa.Table, values: pa.Table) -> pa.Table:
    offsets = values["place"].to_numpy()
    columns = values.drop_columns(ADDRESS_COLUMNS).columns
    by_offset = np.empty((len(offsets), len(columns)))
    for i, column in enumerate(columns):
        by_offset[offsets, i] = column.to_numpy()
    payloads = [
        by_offset[np.frombuffer(buffer, CODE_DTYPE)].tobytes()
        for buffer in routes["places"].to_pylist()
    ]
    return routes.append_column("values", pa.array(payloads))


def _open_block(encoded_block: pa.Table, messages: pa.Table) -> Block:
    codes = _concat_buffers(messages["codes"], CODE_DTYPE)
    order = np.empty_like(codes)
    order[codes] = np.arange(len(codes))
    keys_per_message = pc.binary_length(messages["codes"]).to_numpy() // codes.itemsize
    return Block(
        row_ids=_concat_buffers(encoded_block["row_ids"], np.int64),
        lengths=_concat_buffers(encoded_block["lengths"], CODE_DTYPE),
        codes=_concat_buffers(encoded_block["codes"], CODE_DTYPE).astype(np.intp),
        shards=np.repeat(messages["shard"].to_numpy(), keys_per_message)[order],
        places=_concat_buffers(messages["places"], CODE_DTYPE)[order],
        values=_concat_buffers(messages["values"], np.float64)
        .reshape(len(codes), -1)
        .T.take(order, axis=1),
    )


def _scatter_to_shards(block: Block, partial_sums: Sequence[np.ndarray]) -> pa.Table:
    by_code = np.column_stack([np.bincount(block.codes), *partial_sums]).astype(float)
    codes_by_shard = _positions_by_label(block.shards)
    return pa.table(
        {
            "shard": list(codes_by_shard),
            "places": [
                block.places[codes].tobytes() for codes in codes_by_shard.values()
            ],
            "amounts": [by_code[codes].tobytes() for codes in codes_by_shard.values()],
        }
    )


def _sum_shard_amounts(messages: pa.Table, sum_cols: Sequence[str]) -> pa.Table:
    offsets = _concat_buffers(messages["places"], CODE_DTYPE)
    partial_sums = _concat_buffers(messages["amounts"], np.float64).reshape(
        len(offsets), -1
    )
    counts, *sums = (np.bincount(offsets, column) for column in partial_sums.T)
    address = [
        pa.repeat(messages["shard"][0], len(counts)),
        np.arange(len(counts), dtype=CODE_DTYPE),
    ]
    return pa.table(
        [*address, counts.astype(np.int64), *sums],
        names=[*ADDRESS_COLUMNS, "uses", *sum_cols],
    )


def _concat_buffers(payloads: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.concatenate(
        [np.frombuffer(payload.as_buffer(), dtype) for payload in payloads]
    )


def _positions_by_label(labels: np.ndarray) -> dict[np.integer, np.ndarray]:
    """Map each label to the indices where it occurs."""
    order = np.argsort(labels)
    return {
        labels[indices[0]]: indices
        for indices in np.split(order, np.flatnonzero(np.diff(labels[order])) + 1)
    }
