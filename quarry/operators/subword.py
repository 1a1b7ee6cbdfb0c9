"""Subword encoding and first-token embeddings with caller-supplied tokenizer and encoder, in Arrow batches.

The tokenizer is the content of a ``tokenizers`` JSON file, so tasks need no access to the file itself. It
is loaded once per task by an iterator pandas UDF; texts are encoded in portions of bounded size, truncated and
padded to a fixed length with an attention mask.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def word_piece_file(vocabulary: dict[str, int]) -> str:
    """A tokenizer file for a word-piece vocabulary: lower-cased words and marks, ``##`` before continuations, [CLS] and [SEP] around."""
    from tokenizers import Tokenizer, normalizers, pre_tokenizers, processors
    from tokenizers.models import WordPiece

    tokenizer = Tokenizer(WordPiece(vocab=vocabulary, unk_token="[UNK]", continuing_subword_prefix="##"))
    tokenizer.normalizer = normalizers.BertNormalizer(lowercase=True)
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    ends = [(t, vocabulary[t]) for t in ("[CLS]", "[SEP]")]
    tokenizer.post_processor = processors.TemplateProcessing(single="[CLS] $A [SEP]", special_tokens=ends)
    return tokenizer.to_str()


#: Texts encoded at once: the tokens and vectors of a whole Arrow batch take up gigabytes.
PORTION = 256


def encodings(batches: Iterator[pd.Series], tokenizer: str, max_len: int, pad_id: int) -> Iterator[list]:
    """The encodings of all texts in order, at most PORTION at a time, each cut or padded to ``max_len``."""
    from tokenizers import Tokenizer

    tok = Tokenizer.from_str(tokenizer)
    tok.enable_truncation(max_length=max_len)
    tok.enable_padding(length=max_len, pad_id=pad_id)
    for texts in batches:
        for at in range(0, len(texts), PORTION):
            yield tok.encode_batch([t if isinstance(t, str) else "" for t in texts.iloc[at : at + PORTION]])


ENCODED = T.StructType(
    [T.StructField("input_ids", T.ArrayType(T.IntegerType())), T.StructField("attention_mask", T.ArrayType(T.IntegerType()))]
)


def encode_subwords(text: Column, tokenizer: str, max_len: int = 256, pad_id: int = 0) -> Column:
    """``max_len`` subword ids and the matching attention mask for each text (null text encodes as empty)."""

    @pandas_udf(ENCODED)
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for enc in encodings(batches, tokenizer, max_len, pad_id):
            yield pd.DataFrame({"input_ids": [e.ids for e in enc], "attention_mask": [e.attention_mask for e in enc]})

    return encode(F.coalesce(text, F.lit("")))


def embed_first_token(
    text: Column,
    tokenizer: str,
    load_encoder: Callable[[], Callable[[np.ndarray, np.ndarray], np.ndarray]],
    max_len: int = 256,
    pad_id: int = 0,
) -> Column:
    """One vector per text: the first-token output of a caller-supplied encoder.

    ``load_encoder`` runs once per task and returns a function from (ids, attention_mask),
    both (n, max_len) integer arrays, to (n, max_len, dim) outputs, or to those of the first token alone,
    (n, dim). Texts are tokenised and encoded in portions of bounded size.
    """

    @pandas_udf(T.ArrayType(T.FloatType()))
    def embed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = load_encoder()
        for enc in encodings(batches, tokenizer, max_len, pad_id):
            ids = np.asarray([e.ids for e in enc], dtype=np.int64).reshape(len(enc), max_len)
            mask = np.asarray([e.attention_mask for e in enc], dtype=np.int64).reshape(len(enc), max_len)
            out = np.asarray(encoder(ids, mask), dtype=np.float32)
            yield pd.Series(list(out[:, 0] if out.ndim == 3 else out))

    return embed(F.coalesce(text, F.lit("")))
