"""Test the corpus pipeline, where each stage consumes the previous stage's output. All texts are synthetic."""

import random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.samples import create_df, generate_text
from wordtide.llm.queries import read_corpus_table
from wordtide.storage.scratch import materialize

COLUMNS = {
    "doc_id": "int64",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "int64",
}


def write_corpus(spark, folder, texts, toxic_ids, benchmark_items):
    docs = [
        (doc_id, text, "en", f"source{doc_id % 3}", text and len(text))
        for doc_id, text in texts.items()
    ]
    tables = {
        "documents": create_df(spark, docs, **COLUMNS),
        "labels": create_df(
            spark,
            [(doc_id, int(doc_id in toxic_ids)) for doc_id in texts],
            doc_id="int64",
            toxic="int32",
        ),
        "benchmark": create_df(
            spark, enumerate(benchmark_items), item_id="int64", text="string"
        ),
    }
    for name, df in tables.items():
        pq.write_table(df.toArrow(), folder / f"{name}.parquet")
    return str(folder)


def test_each_stage_drops_expected_documents(spark, tmp_path):
    rng = random.Random(6)
    texts, benchmark_item = {
        doc_id: generate_text(rng, 60) for doc_id in range(200)
    }, generate_text(rng, 20)
    toxic_ids = set(range(100, 140))
    texts |= {doc_id: f"{texts[doc_id]} grumbleweed" for doc_id in toxic_ids}
    unique_line = generate_text(rng, 30)
    texts |= {200: texts[0], 201: f"{texts[1]}\n{unique_line}", 202: texts[2].upper()}
    texts |= {203: f"{generate_text(rng, 50)} {benchmark_item}", 204: None}
    data_dir = write_corpus(spark, tmp_path, texts, toxic_ids, [benchmark_item])

    docs = original_docs = read_corpus_table(spark, data_dir)
    remaining_ids = set(texts)
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES[:-1], [toxic_ids, {200}, {202}, {203}], strict=True
    ):
        docs, remaining_ids = (
            materialize(stage(spark, docs, data_dir)),
            remaining_ids - dropped_ids,
        )
        assert docs.dtypes == original_docs.dtypes
        assert sorted(row.doc_id for row in docs.collect()) == sorted(remaining_ids)
    assert tuple(docs.filter("doc_id = 201").first()) == (
        201,
        unique_line,
        "en",
        "source0",
        len(unique_line),
    )

    mixed = corpus_pipeline.mix_sources(spark, docs, data_dir).collect()
    assert {row.doc_id for row in mixed} < remaining_ids
    assert len(mixed) == pytest.approx(1.5 * len(remaining_ids), rel=0.03)


def test_decontamination_combines_short_line_matches_per_benchmark_item(
    spark, tmp_path
):
    question = generate_text(random.Random(7), 20)
    four_words = "The red ferry leaves."
    six_words = "A blue barge waits till noon."
    three_words = "Nobody sails today."
    other_item_line = "Ask us"
    items = [
        f"{four_words}\n{question}\n{six_words}\n{three_words}\n{four_words.upper()}\nFog",
        f"{other_item_line}\n{generate_text(random.Random(8), 20)}",
    ]
    items += [
        "tiny\nriddle",
        "x = ( y + z ) / 2\nSolve this for both unknowns.",
        None,
        "",
    ]
    contaminated_texts = [
        f"{four_words}\n{six_words}",
        f"{four_words}\n{three_words}\nfog",
        f"{three_words}\n{six_words.replace('blue', 'grey')}",
        question,
    ]
    contaminated_texts += ["a tiny riddle", "so x = ( y + z ) / 2"]
    clean_texts = [
        six_words,
        f"{four_words}\n{three_words}",
        f"{four_words}\n{four_words}",
        f"{six_words}\n{other_item_line}",
        f"{four_words}\nA blue barge",
        "tiny",
        None,
    ]
    data_dir = write_corpus(
        spark, tmp_path, dict(enumerate(clean_texts + contaminated_texts)), set(), items
    )
    result = corpus_pipeline.remove_benchmark_quotes(
        spark, read_corpus_table(spark, data_dir), data_dir
    )
    assert [row.text for row in result.sort("doc_id").collect()] == clean_texts


def test_empty_corpus_returns_empty_mix(spark, tmp_path):
    mixed = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, {}, set(), []))
    assert (mixed.columns, mixed.collect()) == ([*COLUMNS, "copy"], [])
