"""Toxicity filtering with a convolutional classifier and per-language thresholds.

The model is trained on a bounded sample of the labelled documents, using only their words as features. Every document
is then scored without a shuffle, and the thresholds are calibrated on all labelled documents.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    max_by,
    octet_length,
    sequence,
    struct,
    try_divide,
    xxhash64,
)

from wordtide.llm.convnet import ConvNet, hash_to_buckets
from wordtide.llm.corpus import (
    DOC_KEY,
    ROW,
    doc_key,
    join_decisions,
    text_or_empty,
    drop_rejected_docs,
)
from wordtide.llm.hashing import NormalizedWordHasher, slices
from wordtide.llm.shipping import SelfContainedBroadcast, small_batches
from wordtide.operators.lookup import lookup
from wordtide.storage.scratch import materialize

MAX_TRAINING_ROWS = 10_000
MAX_TRAINING_BYTES = 48 * 2**20

DEFAULT_THRESHOLD = 0.5
THRESHOLD_STEPS = 100
# Languages with fewer labelled documents than this in either class use the default threshold.
MIN_CALIBRATION_ROWS = 20


def classify_toxicity(
    docs: DataFrame, labels: DataFrame, model: ConvNet | None = None
) -> DataFrame:
    """Return ``doc_id``, ``doc_key``, ``lang``, ``score``, ``threshold`` and ``rejected`` for every row.

    ``labels`` holds ``doc_id`` and ``toxic`` (0 or 1) for the training documents. If ``model`` is omitted, one is
    trained with ``fit_toxicity``. A document is rejected if its score is at or above the threshold for its ``lang``.

    Null text is scored as empty, and a null ``lang`` is treated as a separate language. Labels with a null id or value
    are ignored, and conflicting labels resolve to 1. If there are no toxic labels, nothing is rejected. Duplicate rows
    get the same result, and other columns are ignored.
    """
    model = model or fit_toxicity(docs, labels)
    score = toxicity_score(docs.sparkSession, model, "text")
    with small_batches(docs.sparkSession):
        scored = materialize(
            docs.select("doc_id", doc_key(), "lang", score.alias("score"))
        )
    joined = lookup(
        scored,
        calibrate_thresholds(scored, labels),
        ["lang"],
        spread_by=[DOC_KEY],
        how="left",
    )
    return joined.fillna(DEFAULT_THRESHOLD, ["threshold"]).withColumn(
        "rejected", col("score") >= col("threshold")
    )


def drop_toxic(
    docs: DataFrame, labels: DataFrame, model: ConvNet | None = None
) -> DataFrame:
    """Drop the documents that ``classify_toxicity`` rejects and return all other rows unchanged."""
    return drop_rejected_docs(
        docs, classify_toxicity(docs, labels, model).filter("rejected")
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
    seed: int = 0,
) -> ConvNet:
    """Train on a random sample of untruncated labelled texts, capped at ``max_rows`` and ``max_bytes`` in total.

    Duplicate texts count once, and training runs in a single task. The model is deterministic for a given ``seed``,
    regardless of partitioning.
    """
    sizes = docs.select(
        "doc_id", doc_key(), octet_length(text_or_empty()).alias("bytes")
    )
    sample = (
        sizes.join(_deduplicate_labels(labels), "doc_id")
        .groupBy(xxhash64(lit(seed), col(DOC_KEY)["text_hash"]).alias("draw"))
        .agg(
            F.min(DOC_KEY).alias(DOC_KEY),
            F.max("toxic").alias("toxic"),
            F.max("bytes").alias("bytes"),
        )
        .filter(col("bytes") <= max_bytes)
        .orderBy("draw")
        .limit(max_rows)
        .withColumn("bytes", F.sum("bytes").over(Window.orderBy("draw")))
        .filter(col("bytes") <= max_bytes)
    )
    texts = join_decisions(docs.select("doc_id", "text"), sample, "inner").select(
        "draw", "toxic", f"{ROW}.text"
    )

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, examples = NormalizedWordHasher(), {}
        for rows in (
            batch[chunk] for batch in batches for chunk in slices(batch["text"])
        ):
            words = hasher(rows["text"])
            buckets = np.split(hash_to_buckets(words.hashes), words.bounds[1:-1])
            examples |= zip(
                rows["draw"].to_pylist(),
                zip(buckets, rows["toxic"].to_pylist(), strict=True),
                strict=True,
            )
        train_set = [examples[sample_key] for sample_key in sorted(examples)]
        network = ConvNet.fit(
            [text for text, _ in train_set],
            np.array([label for _, label in train_set]),
            seed,
        )
        yield pa.record_batch({"weights": [network.to_bytes()]})

    with small_batches(docs.sparkSession):
        model_row = (
            texts.distinct().repartition(1).mapInArrow(train, "weights BINARY").first()
        )
    return (
        ConvNet.from_bytes(model_row.weights)
        if model_row
        else ConvNet.fit([], np.empty(0), seed)
    )


def toxicity_score(spark: SparkSession, model: ConvNet, text: Column | str) -> Column:
    """Score the full text from 0 to 1. The model is broadcast; its size is bounded by the training sample."""
    model_broadcast = SelfContainedBroadcast(spark, model, NormalizedWordHasher())

    @arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        network, hasher = model_broadcast.unpack()
        results = np.empty(len(texts))
        for chunk in slices(texts):
            words = hasher(texts[chunk])
            results[chunk] = network.scores(
                np.split(
                    network.rows_of(hash_to_buckets(words.hashes)), words.bounds[1:-1]
                )
            )
        return pa.array(results)

    return scores(text)


def calibrate_thresholds(scored: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the ``threshold`` on ``score`` that maximizes F1 for each ``lang`` with enough labels.

    Candidate thresholds are multiples of 0.01, and ties go to the one closest to the default. F1 is computed from a
    score histogram of all labelled rows.
    """
    score_bin = least(floor(col("score") * THRESHOLD_STEPS), lit(THRESHOLD_STEPS - 1))
    histogram = (
        scored.select("doc_id", "lang", score_bin.alias("step"))
        .join(_deduplicate_labels(labels), "doc_id")
        .groupBy("lang", "step")
        .agg(F.sum("toxic").alias("toxic"), count("*").alias("rows"))
    )
    candidates = histogram.withColumn(
        "cut", explode(sequence(lit(1), lit(THRESHOLD_STEPS - 1)))
    )
    is_rejected = (col("step") >= col("cut")).cast("int")
    true_pos = F.sum(is_rejected * col("toxic"))
    predicted_pos = F.sum(is_rejected * col("rows"))
    actual_pos = F.sum("toxic")
    actual_neg = F.sum("rows") - F.sum("toxic")
    threshold = col("cut") / THRESHOLD_STEPS
    return (
        candidates.groupBy("lang", "cut")
        .agg(
            try_divide(2 * true_pos, predicted_pos + actual_pos).alias("f1"),
            least(actual_pos, actual_neg).alias("scarcer"),
        )
        .filter(col("scarcer") >= MIN_CALIBRATION_ROWS)
        .groupBy("lang")
        .agg(
            max_by(
                threshold, struct("f1", -F.abs(threshold - DEFAULT_THRESHOLD), "cut")
            ).alias("threshold")
        )
    )


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.select(
        "doc_id", (col("toxic").cast("int") != 0).cast("int").alias("toxic")
    ).dropna()
    return valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
