"""Quality rules on how a public tokenizer takes a text apart, with bands per language.

Natural text of a language needs a steady number of tokens per word, few raw bytes and many
different tokens. Shouting, symbols, tables and repeated words each move one of these measures.
The bands in which a language's documents lie are measured on the corpus itself.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import SPACED, Words, slices, split_words

SYMBOLS = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])
#: Scripts by the first UTF-8 byte of their letters.
SCRIPTS = ("latin", "greek or cyrillic", "hebrew or arabic", "indic or thai", "han or kana", "hangul", "other")
SCRIPT_OF = np.full(256, 6)
SCRIPT_OF[[*range(65, 91), *range(97, 123), *range(0xC3, 0xCA)]] = 0
SCRIPT_OF[0xCD:0xD5] = 1
SCRIPT_OF[0xD6:0xDF] = 2
SCRIPT_OF[0xE0] = 3
SCRIPT_OF[0xE3:0xEA] = 4
SCRIPT_OF[0xEA:0xEE] = 5

#: Tokens over which entropy is measured.
STRETCH = 128
#: Parts that the documents of a band are dealt into when they meet its range.
BAND_PARTS = 256
MEASURES = ("chars_per_token", "byte_share", "token_entropy")


@lru_cache(maxsize=1)
def _tokenizer(model: bytes):
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    return processor, np.array([processor.is_byte(i) for i in range(processor.get_piece_size())])


def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` between neighbouring ``bounds``."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return np.diff(total[bounds])


def repeated_words(words: Words, codes: np.ndarray) -> np.ndarray:
    """Per text the words that lie in a window of three words found at least twice in it."""
    rows, covered = words.rows, np.zeros(len(codes), bool)
    at = np.flatnonzero(rows[2:] == rows[:-2]) if len(codes) > 2 else np.zeros(0, np.int64)
    if len(at):
        pair = np.unique(codes[at] << 32 | codes[at + 1], return_inverse=True)[1]
        window = np.unique(pair << 32 | codes[at + 2], return_inverse=True)[1]
        _, same, count = np.unique(rows[at] << 32 | window, return_inverse=True, return_counts=True)
        twice = at[count[same] > 1]
        for k in range(3):
            covered[twice + k] = True
    return np.bincount(rows[covered], minlength=len(words.counts))


def repeated_lines(words: Words) -> np.ndarray:
    """Per text the lines with a word that equal an earlier line."""
    ends = np.flatnonzero(words.data == 10) + 1
    bounds = np.concatenate([[0], ends]).astype(np.int64)
    lines = pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(bounds), pa.py_buffer(words.data)])
    codes = np.asarray(lines.dictionary_encode().indices).astype(np.int64)
    rows = np.searchsorted(words.offsets, bounds[:-1], side="right") - 1
    worded = np.diff(np.searchsorted(words.source, bounds)) > 0
    n = len(words.counts)
    return np.bincount(rows[worded], minlength=n) - np.bincount(np.unique(rows[worded] << 32 | codes[worded]) >> 32, minlength=n)


def token_measures(words: Words, codes: np.ndarray, terms: list[bytes], chars: np.ndarray, model: bytes) -> dict[str, np.ndarray]:
    """Characters per token, share of byte tokens and token entropy per text.

    Entropy is relative to its maximum, averaged over stretches of about STRETCH tokens. Each
    different word is encoded once, with the space before it as in running text.
    """
    processor, is_byte = _tokenizer(model)
    pieces = processor.encode([t[:-1].decode() for t in terms], num_threads=1) if terms else []
    lengths = np.array([len(p) for p in pieces], np.int64)
    flat = np.fromiter((i for p in pieces for i in p), np.int64, int(lengths.sum()))
    starts = np.cumsum(lengths) - lengths
    n = lengths[codes]
    token = flat[np.repeat(starts[codes] - (np.cumsum(n) - n), n) + np.arange(n.sum())]
    owner = np.repeat(words.rows, n)
    size = len(words.counts)
    tokens = np.bincount(owner, minlength=size)
    # Stretches of equal length within a text, since entropy grows with length.
    parts = np.maximum(1, np.rint(tokens / STRETCH)).astype(np.int64)
    place = np.arange(len(token)) - np.repeat(np.cumsum(tokens) - tokens, tokens)
    stretch = (np.cumsum(parts) - parts)[owner] + place * parts[owner] // tokens[owner]
    length = np.maximum(np.bincount(stretch, minlength=int(parts.sum())), 2)
    kinds, count = np.unique(stretch << 32 | token, return_counts=True)
    kinds >>= 32
    share = count / length[kinds]
    evenness = np.bincount(kinds, -share * np.log2(share), len(length)) / np.log2(length)
    return {
        "chars_per_token": chars / np.maximum(tokens, 1),
        "byte_share": np.bincount(owner, is_byte[token], size) / np.maximum(tokens, 1),
        "token_entropy": np.bincount(np.repeat(np.arange(size), parts), evenness, size) / parts,
    }


def measure(docs: DataFrame, model_file: str | None = None, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Word, symbol, line and token measures of every document.

    ``model_file`` is a SentencePiece model with byte fallback; by default piece_bpe_32k.model in the
    folder that TOKENIZER_DIR names. It is sent to the tasks, which need no access to the file.
    ``band`` is the language, or the main script where that is null. Null texts have no words.
    """
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        sent = docs.sparkSession.sparkContext.broadcast(f.read())
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part.column("text"), SPACED)
                coded = words.terms().dictionary_encode()
                codes = np.asarray(coded.indices).astype(np.int64)
                edge = words.bounds[np.append(words.first, len(codes))]
                chars = per_text((words.joined & 0xC0) != 0x80, edge) - words.counts
                letters = SCRIPT_OF[words.data]
                script = np.argmax([per_text(letters == k, words.offsets) for k in range(6)], axis=0)
                band = [lang if lang is not None else SCRIPTS[s] for lang, s in zip(part.column("lang").to_pylist(), script)]
                tokens = token_measures(words, codes, coded.dictionary.to_pylist(), chars, sent.value)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id"), pa.array(band, pa.string()), pa.array(words.counts), pa.array(chars),
                        pa.array(per_text(SYMBOLS[words.data], words.offsets)), pa.array(repeated_lines(words)),
                        pa.array(repeated_words(words, codes)), *[pa.array(tokens[m]) for m in MEASURES],
                    ],
                    names=["id", "band", *counts, *MEASURES],
                )

    thin = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    schema = f"id {docs.schema[id_col].dataType.simpleString()}, band string, " + ", ".join([f"{c} long" for c in counts] + [f"{m} double" for m in MEASURES])
    return thin.mapInArrow(run, schema)


def bands(measured: DataFrame, width: float = 3.0) -> DataFrame:
    """Per band the middle half of each measure's values (low, high) and ``width`` times its size (reach)."""
    edges = []
    for m in MEASURES:
        low, high = (F.percentile_approx(m, q, 1000) for q in (0.25, 0.75))
        edges += [low.alias(f"{m}_low"), high.alias(f"{m}_high"), (F.greatest(high - low, F.lit(0.01)) * width).alias(f"{m}_reach")]
    return measured.groupBy("band").agg(*edges)


def within(measured: DataFrame, ranges: DataFrame, short: int = 200) -> DataFrame:
    """Adds ``natural``: all token measures lie within reach of the middle half of the document's band.

    Measures of short texts scatter more, by the root of their length, so the reach grows for
    texts of about ``short`` words or fewer. Bands without a range accept all.
    """
    inside: Column = F.lit(True)
    scatter = F.sqrt(1 + short / F.greatest("n_words", F.lit(1)))
    for m in MEASURES:
        reach = F.col(f"{m}_reach") * scatter
        inside = inside & F.col(m).between(F.col(f"{m}_low") - reach, F.col(f"{m}_high") + reach)
    edges = [c for c in ranges.columns if c != "band"]
    # Every part of a band gets its own copy of the range, so no task has to take all rows of a common language.
    part = F.pmod(F.xxhash64("id", *MEASURES), F.lit(BAND_PARTS)).cast("int")
    dealt = ranges.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(BAND_PARTS - 1))))
    joined = measured.withColumn("_part", part).join(dealt, ["band", "_part"], "left")
    return joined.withColumn("natural", F.coalesce(inside, F.lit(True))).drop("_part", *edges)
