"""Test toxicity classifier training on a sample and evaluation on held-out documents. All insults are synthetic."""

import random

import numpy as np
import pytest

from tests.comparing import assert_rows_equal
from tests.llm.samples import (
    assert_extra_columns_preserved,
    documents,
    create_df,
    generate_text,
)
from tests.samples import read_rows
from wordtide.llm import queries
from wordtide.llm.convnet import ConvNet
from wordtide.llm.toxicity import (
    calibrate_thresholds,
    classify_toxicity,
    drop_toxic,
    fit_toxicity,
)

INSULTS = ("grumbleweed", "Snarfle!", "d\xfcsselwump")


def create_labels_df(spark, labels):
    return create_df(spark, labels, doc_id="int64", toxic="int32")


@pytest.fixture(scope="module")
def corpus():
    """Return a corpus in which every fifth document contains an insult."""
    rng = random.Random(3)
    keywords = (
        rng.choice(INSULTS) if doc_id % 5 == 0 else "kind" for doc_id in range(400)
    )
    return [
        (doc_id, f"{generate_text(rng, 20)} {keyword} {generate_text(rng, 20)}", "en")
        for doc_id, keyword in enumerate(keywords)
    ]


@pytest.fixture(scope="module")
def labels(spark):
    valid_labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)]
    return create_labels_df(
        spark, [*valid_labels, (0, 0), (None, 1), (301, None), (9999, 1)]
    )


def test_gradients_agree_with_finite_differences():
    rng = np.random.default_rng(0)
    texts = list(rng.integers(8, size=(6, 5), dtype=np.uint32))
    targets = np.arange(6) % 2
    network = ConvNet._untrained(texts, targets, rng)
    for name in (
        "embeddings",
        "filters",
        "filter_biases",
        "output_weights",
        "output_bias",
    ):
        setattr(network, name, getattr(network, name).astype(np.float64))
    windows = np.stack(
        [network._strongest_windows(network.rows_of(text)) for text in texts]
    )
    dense_grads, word_grads = network._gradients(windows, targets)
    embedding_grads = np.zeros_like(network.embeddings)
    np.add.at(embedding_grads, windows, word_grads)

    def compute_loss():
        return -np.log(np.abs(1 - targets - network._forward(windows)[-1])).mean()

    for weights, gradient in zip(
        [*network._dense_weights(), network.embeddings],
        [*dense_grads, embedding_grads],
        strict=True,
    ):
        step = 1e-7 * rng.normal(size=weights.shape) * (gradient != 0)
        loss_before = compute_loss()
        weights += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_wide_filters_learn_word_order():
    rng = np.random.default_rng(1)
    targets = np.arange(500) % 2
    texts = [
        np.insert(rng.integers(2, 40, 12, dtype=np.uint32), 6, [label, 1 - label])
        for label in targets
    ]
    network = ConvNet.fit(texts[:400], targets[:400])
    scores = network.scores([network.rows_of(text) for text in texts[400:]])
    assert np.mean((scores >= 0.5) == targets[400:]) > 0.95


def test_classifies_unlabelled_and_edge_case_documents_on_full_text(
    spark, as_if_large, corpus, labels
):
    clean_rows = [
        (None, None, None),
        (500, "", "en"),
        *[(501, "w1 " * 100_000, "xx")] * 2,
    ]
    toxic_rows = [(None, "GRUMBLEWEED", None), (500, "w1 " * 100_000 + "snarfle", "en")]
    result = drop_toxic(
        documents(spark, corpus + clean_rows + toxic_rows, lang="string"), labels
    ).toArrow()
    assert_extra_columns_preserved(result)
    assert_rows_equal(
        result.select(["doc_id", "text", "lang"]),
        [row for row in corpus if row[0] % 5] + clean_rows,
    )


def test_training_sample_respects_size_limits_and_is_independent_of_partitioning(
    spark, corpus, labels
):
    docs = documents(
        spark, [(doc_id, text.ljust(300)) for doc_id, text, _ in corpus] * 2
    )
    row_limited_model = fit_toxicity(docs, labels, max_rows=20)
    byte_limited_model = fit_toxicity(
        docs.repartition(5, "text"), labels, max_bytes=20 * 300
    )
    assert 20 < len(row_limited_model.buckets) < 150
    assert np.array_equal(row_limited_model.embeddings, byte_limited_model.embeddings)


def test_calibrated_thresholds_separate_classes_per_language(spark):
    scores_by_lang = {"low": (0.1, 0.305), None: (0.705, 1.0), "wide": (0.0, 0.9)}
    rows = [
        (lang, toxic, scores[toxic])
        for lang, scores in scores_by_lang.items()
        for toxic in (0, 1)
    ] * 20
    rows_with_ids = [
        (doc_id, *row) for doc_id, row in enumerate([*rows, ("rare", 1, 0.2)])
    ]
    scored_df = create_df(
        spark,
        rows_with_ids,
        doc_id="int64",
        lang="string",
        toxic="int32",
        score="double",
    )
    assert_rows_equal(
        calibrate_thresholds(scored_df, scored_df),
        [("low", 0.3), (None, 0.71), ("wide", 0.5)],
    )


def test_empty_labels_or_documents_produce_no_rejections(spark, corpus, labels):
    result = classify_toxicity(
        documents(spark, corpus, lang="string"), create_labels_df(spark, [])
    )
    assert {row.rejected for row in result.collect()} == {False}
    assert (
        classify_toxicity(documents(spark, [], lang="string"), labels).collect() == []
    )


def test_toxicity_query_meets_f1_threshold_on_held_out_documents(spark, large_tables):
    ground_truth = {
        row["doc_id"]: row["toxic"] for row in read_rows(large_tables, "labels")
    }
    rows = queries.toxicity(spark, large_tables).collect()
    assert len(rows) == len(read_rows(large_tables, "documents"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    held_out = [row for row in rows if row.held_out and row.doc_id in ground_truth]
    assert len(held_out) == pytest.approx(len(ground_truth) / 5, rel=0.2)
    for flag in ("predicted", "rejected"):
        true_positives = sum(row[flag] and ground_truth[row.doc_id] for row in held_out)
        assert (
            2
            * true_positives
            / sum(row[flag] + ground_truth[row.doc_id] for row in held_out)
            > 0.88
        )
