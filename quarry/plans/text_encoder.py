"""Subword ids of reviews and vectors of articles, from a vocabulary and an encoder stored as tables."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.dedup import one_per_key
from quarry.operators.subword import embed_first_token, encode_subwords, word_piece_file
from quarry.plans.reviews import reviews
from quarry.session import read_table

MAX_TOKENS = 256


def vocabulary(tokens: DataFrame) -> DataFrame:
    """One row per token; a token listed under several ids keeps the smallest."""
    best = tokens.groupBy("token").agg(F.min_by(F.struct("token_id", "embedding"), "token_id").alias("t"))
    return best.select("token", "t.token_id", "t.embedding")


def tokenizer_file(tokens: DataFrame) -> str:
    """The tokenizer of a vocabulary table, whose size is that of a vocabulary and doesn't grow with the texts."""
    return word_piece_file({r["token"]: r["token_id"] for r in vocabulary(tokens).select("token", "token_id").collect()})


def pad_id(tokens: DataFrame) -> int:
    return tokens.where(F.col("token") == "[PAD]").agg(F.min("token_id")).first()[0]


def review_subword_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """256 subword ids and an attention mask per review; a review without text has only the two end tokens."""
    tokens = read_table(spark, base_dir, "subword_tokens")
    encoded = encode_subwords(F.col("content"), tokenizer_file(tokens), MAX_TOKENS, pad_id(tokens))
    return reviews(spark, base_dir).select("reviewId", encoded.alias("e")).select("reviewId", "e.input_ids", "e.attention_mask")


def tensors(weights: DataFrame) -> dict[str, np.ndarray]:
    """Weight matrices by name; where a row is stored more than once, the one with the smallest row_id counts."""
    rows = weights.groupBy("tensor", "row_no").agg(F.min_by("weights", "row_id").alias("weights")).orderBy("tensor", "row_no").collect()
    names = {r["tensor"] for r in rows}
    return {name: np.array([r["weights"] for r in rows if r["tensor"] == name], np.float32) for name in names}


def attention_encoder(tokens: DataFrame, weights: DataFrame) -> Callable[[], Callable[[np.ndarray, np.ndarray], np.ndarray]]:
    """The first-token output of one attention layer with a residual link over token and position vectors.

    Only the first token's query is needed, so a text of n tokens costs n steps instead of n squared.
    """
    table = vocabulary(tokens).orderBy("token_id").select("token_id", "embedding").collect()
    ids, vectors = np.array([r["token_id"] for r in table]), np.array([r["embedding"] for r in table], np.float32)
    w = tensors(weights)

    def encode(tokens: np.ndarray, mask: np.ndarray) -> np.ndarray:
        x = vectors[np.searchsorted(ids, tokens)] + w["position"][: tokens.shape[1]]
        # (x K) q equals x (K q), which never builds the keys of all tokens.
        score = np.einsum("ntd,nd->nt", x, x[:, 0] @ w["query"] @ w["key"].T) / np.sqrt(x.shape[2])
        score = np.where(mask > 0, score, -np.inf)
        share = np.exp(score - score.max(axis=1, keepdims=True))
        share /= share.sum(axis=1, keepdims=True)
        return x[:, 0] + np.einsum("nt,ntd->nd", share, x) @ w["value"]

    return lambda: encode


def embed_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """One vector per news article: the encoder's first-token output over the article's first 256 tokens."""
    tokens = read_table(spark, base_dir, "subword_tokens")
    encoder = attention_encoder(tokens, read_table(spark, base_dir, "encoder_weights"))
    vector = embed_first_token(F.col("text"), tokenizer_file(tokens), encoder, MAX_TOKENS, pad_id(tokens))
    return one_per_key(read_table(spark, base_dir, "news_articles"), ["article_id"]).select("article_id", vector.alias("embedding"))
