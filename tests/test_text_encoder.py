import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from quarry.operators.subword import PORTION, encode_subwords, embed_first_token, encodings, word_piece_file
from quarry.plans import text_encoder as TE
from quarry.plans.reviews import reviews
from quarry.session import read_table

from table_checks import SF


def test_review_ids_are_padded_and_masked(spark):
    tokens = {r.token: r.token_id for r in read_table(spark, SF, "subword_tokens").collect()}
    text = reviews(spark, SF).select("reviewId", "content")
    rows = TE.review_subword_encode(spark, SF).join(text, "reviewId").limit(300).collect()
    names = {i: t for t, i in tokens.items()}
    for r in rows:
        n = sum(r.attention_mask)
        assert len(r.input_ids) == len(r.attention_mask) == 256 and r.attention_mask == [1] * n + [0] * (256 - n)
        assert r.input_ids[0] == tokens["[CLS]"] and r.input_ids[n - 1] == tokens["[SEP]"] and set(r.input_ids[n:]) <= {tokens["[PAD]"]}
        joined = "".join(names[i].removeprefix("##") for i in r.input_ids[1 : n - 1])
        if n < 256 and "[UNK]" not in joined and (r.content or "").isascii():
            assert joined == "".join((r.content or "").lower().split())


def test_vectors_equal_full_attention(spark):
    tokens, weights = read_table(spark, SF, "subword_tokens"), read_table(spark, SF, "encoder_weights")
    # A second listing of every token and weight under larger ids, which has to change nothing.
    again = tokens.unionByName(tokens.select((F.col("token_id") + 90_000).alias("token_id"), "token", F.reverse("embedding").alias("embedding")))
    doubled = weights.unionByName(weights.select((F.col("row_id") + 90_000).alias("row_id"), "tensor", "row_no", F.reverse("weights").alias("weights")))
    encode = TE.attention_encoder(again, doubled)()
    w, table = TE.tensors(weights), {r.token_id: r.embedding for r in tokens.collect()}
    ids, mask = np.array([[2, 200, 300, 3, 0], [2, 3, 0, 0, 0]]), np.array([[1, 1, 1, 1, 0], [1, 1, 0, 0, 0]])
    for row, m, got in zip(ids, mask, encode(ids, mask)):
        x = np.array([table[i] for i in row[m == 1]]) + w["position"][: m.sum()]
        score = np.exp((x @ w["query"]) @ (x @ w["key"]).T / 8)
        want = x + score / score.sum(axis=1, keepdims=True) @ (x @ w["value"])
        assert np.allclose(got, want[0], atol=1e-3)


def test_one_vector_per_article(spark):
    out = {r.article_id: r.embedding for r in TE.embed_corpus(spark, SF).collect()}
    assert set(out) == {r[0] for r in read_table(spark, SF, "news_articles").select("article_id").distinct().collect()}
    assert {len(v) for v in out.values()} == {64} and len({tuple(v) for v in out.values()}) > len(out) / 2


def test_encoder_gets_texts_in_bounded_portions(spark):
    tokenizer = word_piece_file({t: i for i, t in enumerate(["[PAD]", "[UNK]", "[CLS]", "[SEP]", "a"])})
    texts = spark.range(1000).coalesce(1).select("id", F.repeat(F.lit("a "), (F.col("id") % 5).cast("int")).alias("text"))
    # Its vector: the number of texts it got together, and of tokens in this one.
    sizes = lambda: lambda ids, mask: np.stack([np.full(len(ids), len(ids)), mask.sum(axis=1)], axis=1)
    rows = texts.select("id", embed_first_token(F.col("text"), tokenizer, sizes, 8).alias("v")).collect()
    assert [r.v[1] for r in sorted(rows)] == [i % 5 + 2 for i in range(1000)]
    assert max(r.v[0] for r in rows) <= PORTION


def test_ids_are_made_in_bounded_portions(spark):
    tokenizer = word_piece_file({t: i for i, t in enumerate(["[PAD]", "[UNK]", "[CLS]", "[SEP]", "a"])})
    parts = list(encodings(iter([pd.Series(["a"] * 1000), pd.Series([None, "a a"])]), tokenizer, 5, 0))
    assert max(map(len, parts)) <= PORTION and sum(map(len, parts)) == 1002
    assert [e.ids for e in parts[-1]] == [[2, 3, 0, 0, 0], [2, 4, 4, 3, 0]]
    texts = spark.range(1000).coalesce(1).select("id", F.repeat(F.lit("a "), (F.col("id") % 4).cast("int")).alias("text"))
    rows = texts.select("id", encode_subwords(F.col("text"), tokenizer, 5).alias("e")).collect()
    assert [sum(r.e.attention_mask) for r in sorted(rows)] == [i % 4 + 2 for i in range(1000)]
