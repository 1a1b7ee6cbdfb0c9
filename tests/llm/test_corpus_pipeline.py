"""Stages of the corpus pipeline on small made-up rows, odd ones included."""

from __future__ import annotations

import random

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b for a in "ka lo mi nu re so".split() for b in "ta vi ren dol mar sen".split()]


def text(seed: int, n: int = 80) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def table(spark, rows: list[tuple]):
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], DOCS).repartition(3)


def kept(df) -> list[tuple]:
    return sorted(((r["doc_id"], r["text"]) for r in df.collect()), key=str)


def test_one_document_of_each_group_stays(spark):
    rows = [(1, text(1)), (2, text(2)), (2, text(2)), (3, text(3)), (5, text(1)), (5, text(4)), (None, text(3)), (None, text(5)), (7, None), (8, "")]
    got = kept(corpus_pipeline.keep_one_of_each(spark, table(spark, rows), ""))
    assert got == sorted([(1, text(1)), (2, text(2)), (3, text(3)), (5, text(4)), (None, text(5)), (7, None)], key=str)
    assert kept(corpus_pipeline.keep_one_of_each(spark, table(spark, []), "")) == []


def test_only_texts_with_benchmark_phrases_go(spark, tmp_path):
    question = text(100, 20)
    spark.createDataFrame([(1, question), (2, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(1, text(1)), (1, f"{text(2)} {question}"), (None, text(3)), (None, question), (4, None), (5, f"{text(6, 900)} {question}")]
    got = kept(corpus_pipeline.drop_contaminated(spark, table(spark, rows), str(tmp_path)))
    assert got == sorted([rows[0], rows[2], rows[4], rows[5]], key=str)


def test_personal_data_is_hidden_in_every_row(spark):
    # The address is made up for the test.
    rows = [(1, text(1)), (1, text(1)), (None, None), (3, ""), (4, "mail ann@example.org")]
    docs = table(spark, rows)
    hidden = corpus_pipeline.hide_personal_data(spark, docs, "")
    assert hidden.columns == docs.columns
    assert kept(hidden) == sorted([*rows[:4], (4, "mail [EMAIL]")], key=str)


def test_mix_repeats_whole_documents(spark):
    rows = [(k, text(k)) for k in range(20)] + [(None, None), (3, "")]
    got = kept(corpus_pipeline.mix_sources(spark, table(spark, rows), ""))
    assert set(got) <= set(rows) and sum(len((t or "").split()) for _, t in got) == 20 * 80
    assert kept(corpus_pipeline.mix_sources(spark, table(spark, []), "")) == []
