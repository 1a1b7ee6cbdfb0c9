"""Aligns the tokens that two tokenizers make of the same texts, and counts aligned pairs over the corpus.

Where a token of each side ends at the same byte, the two are linked and both sequences are cut into
groups. Counting the links of every pair of ids takes three steps, none of which holds the
records of all documents at once:

1. Each slice of the corpus writes its pair-document records as sorted, zstd-compressed runs, one per
   radix part of the second side's ids. A run keeps what its pairs add up to apart from who they came from.
2. The totals of all runs of a part meet in one task, which merges them with a heap, a few at a time. Runs are
   ordered by the second side first, so when its next id comes up, the highest count of the last one is known.
3. Each run's records are read again beside the counts and credited to their documents.

Two linked tokens end alike, so the shorter one is an ending of the longer one. The different pairs are therefore
never more than the bytes of both vocabularies, which bounds the totals of a run and the counts sent to all tasks.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import merge

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.units import split_units
from quarry.llm.words import ragged, slices
from quarry.session import write_segments

#: Parts into which pairs are dealt by the low bits of the second side's id.
RADIX = 64
#: Runs merged at once; more are merged in turns.
FAN_IN = 64
SLICE_BYTES = 4_000_000
#: Different units whose alignment a task remembers; beyond it, the memory starts anew.
REMEMBERED = 250_000
#: Longer ones are aligned each time they occur.
LONGEST_REMEMBERED = 64


def byte_symbols() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable Latin-1 for itself, the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + n): b for n, b in enumerate(others)}


class Aligner:
    """Tokens of text parts on both sides, their groups and their linked pairs."""

    def __init__(self, byte_level: str, pieces: bytes):
        """``byte_level`` is the content of a byte-level BPE file, ``pieces`` that of a SentencePiece model with byte fallback."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.first, self.second = Tokenizer.from_str(byte_level), SentencePieceProcessor(model_proto=pieces)
        self.first.encode_special_tokens = True
        symbols = byte_symbols()
        size = self.first.get_vocab_size()
        tokens = [self.first.id_to_token(i) or "" for i in range(size)]
        self.first_bytes = [bytes(symbols.get(c, 63) for c in t) for t in tokens]
        names = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        if any("▁" in name.lstrip("▁") for name in names):
            raise ValueError("the SentencePiece model has pieces that run from one word into the next")
        self.second_bytes = [
            bytes([int(name[3:-1], 16)]) if self.second.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)
        ]
        self.known: dict[bytes, tuple[str, bytes]] = {}

    def align(self, units: list[bytes]) -> list[tuple[str, bytes]]:
        """Per unit its groups as text, and its numbers of tokens on both sides and linked pairs as 64-bit numbers.

        Units begin with a space. One whose tokens don't spell it out has no groups and no tokens.
        """
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = [u for u in units if u not in self.known]
        texts = [u.decode() for u in new]
        first = self.first.encode_batch_fast(texts, add_special_tokens=False)
        second = self.second.encode([t[1:] for t in texts], num_threads=1)
        passing = {u: self._link(u, a.ids, b) for u, a, b in zip(new, first, second)}
        found = [self.known.get(u) or passing[u] for u in units]
        self.known.update((u, x) for u, x in passing.items() if len(u) <= LONGEST_REMEMBERED)
        return found

    def _link(self, unit: bytes, first: list[int], second: list[int]) -> tuple[str, bytes]:
        a_bytes, b_bytes = self.first_bytes, self.second_bytes
        if b"".join([a_bytes[a] for a in first]) != unit or b"".join([b_bytes[b] for b in second]) != unit:
            return "", b""
        groups, pairs = [], [len(first), len(second)]
        a = b = a_from = b_from = 0
        a_end, b_end = len(a_bytes[first[0]]), len(b_bytes[second[0]])
        while True:
            if a_end == b_end:
                groups.append(",".join(map(str, first[a_from : a + 1])) + "|" + ",".join(map(str, second[b_from : b + 1])))
                pairs.append(second[b] << 32 | first[a])
                a_from, b_from = a + 1, b + 1
                if a_from == len(first):
                    return ";".join(groups), np.array(pairs, np.int64).tobytes()
                a, b = a_from, b_from
                a_end += len(a_bytes[first[a]])
                b_end += len(b_bytes[second[b]])
            elif a_end < b_end:
                a += 1
                a_end += len(a_bytes[first[a]])
            else:
                b += 1
                b_end += len(b_bytes[second[b]])


@lru_cache(maxsize=1)
def _aligner(byte_level: str, pieces: bytes) -> Aligner:
    return Aligner(byte_level, pieces)


def pack(keys: np.ndarray, *columns: np.ndarray) -> bytes:
    """Columns of equal length, the first best in ascending order, as one zstd-compressed run."""
    return zstandard.compress(np.stack([np.diff(keys, prepend=0), *columns]).astype(np.int64).tobytes())


def unpack(run: bytes, width: int) -> np.ndarray:
    """The ``width`` columns of a run."""
    columns = np.frombuffer(zstandard.decompress(run), np.int64).reshape(width, -1).copy()
    np.cumsum(columns[0], out=columns[0])
    return columns


def runs(pairs: np.ndarray, rows: np.ndarray) -> tuple[list[bytes], list[bytes]]:
    """Per radix part the totals of its pairs (pair, links, documents) and, in the same order, their records (row, links)."""
    codes, pair = np.unique(pairs, return_inverse=True)
    order = np.argsort((codes >> 32) % RADIX, kind="stable")
    place = np.empty(len(codes), np.int64)
    place[order] = np.arange(len(codes))
    codes = codes[order]
    records, links = np.unique(place[pair] << 32 | rows, return_counts=True)
    pair, rows = records >> 32, records & 0xFFFFFFFF
    documents = np.bincount(pair, minlength=len(codes))
    first = np.append(np.cumsum(documents) - documents, len(records))
    total = np.add.reduceat(links, first[:-1]) if len(codes) else links
    edges = np.searchsorted((codes >> 32) % RADIX, np.arange(RADIX + 1))
    totals = [pack(codes[a:b], total[a:b], documents[a:b]) for a, b in zip(edges[:-1], edges[1:])]
    return totals, [pack(rows[first[a] : first[b]], links[first[a] : first[b]]) for a, b in zip(edges[:-1], edges[1:])]


def write_runs(
    docs: DataFrame, path: str, byte_level_file: str | None = None, pieces_file: str | None = None,
    digest: bool = False, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Step 1: align the texts of ``docs`` and write one row per slice of them to ``path``.

    The files are byte_bpe_50k.json and piece_bpe_32k.model in the folder that TOKENIZER_DIR names, if not
    given. Both are sent to the tasks. With ``digest`` the SHA-256 of a document's groups is kept in their place.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(byte_level_file or os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(pieces_file or os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        sent = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))
    longs, binaries = T.ArrayType(T.LongType()), T.ArrayType(T.BinaryType())
    schema = T.StructType().add("ids", T.ArrayType(docs.schema[id_col].dataType)).add("groups", T.ArrayType(T.StringType()))
    for name, kind in [("n_first", longs), ("n_second", longs), ("n_links", longs), ("totals", binaries), ("records", binaries)]:
        schema.add(name, kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*sent.value)
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                yield _align_slice(aligner, part, digest, schema.fieldNames())

    thin = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    write_segments(thin.mapInArrow(run, schema), path)
    return docs.sparkSession.read.schema(schema).parquet(path)


def _align_slice(aligner: Aligner, part: pa.RecordBatch, digest: bool, names: list[str]) -> pa.RecordBatch:
    units, codes, counts = split_units(part.column("text"), lead=" ")
    found = aligner.align(units)
    sizes = np.array([len(x) // 8 for _, x in found], np.int64)
    numbers = np.frombuffer(b"".join([x for _, x in found]), np.int64)
    start = np.cumsum(sizes) - sizes
    rows = np.repeat(np.arange(len(counts)), counts)
    # One unit that its tokens don't spell out leaves its whole document without tokens.
    spelled = np.bincount(rows[sizes[codes] == 0], minlength=len(counts)) == 0
    groups, at = [], 0
    for n, whole in zip(counts.tolist(), spelled.tolist()):
        text = ";".join([found[u][0] for u in codes[at : at + n].tolist()]) if whole else ""
        groups.append(hashlib.sha256(text.encode()).hexdigest() if digest and text else text)
        at += n
    kept = spelled[rows]
    codes, rows = codes[kept], rows[kept]
    links = np.maximum(sizes - 2, 0)[codes]
    per_text = lambda values: np.bincount(rows, values, len(counts)).astype(np.int64)
    measures = [per_text(numbers[start[codes]]), per_text(numbers[start[codes] + 1]), per_text(links)]
    at = np.repeat(start[codes] + 2 - (np.cumsum(links) - links), links) + np.arange(links.sum())
    one = lambda x: ragged(x, np.array([len(x)]))
    return pa.RecordBatch.from_arrays(
        [
            one(part.column("id")), one(pa.array(groups, pa.string())), *map(one, measures),
            *[one(pa.array(r, pa.binary())) for r in runs(numbers[at], np.repeat(rows, links))],
        ],
        names=names,
    )


def merged(parts: Iterable[bytes]) -> Iterator[tuple[int, int]]:
    """Pairs of several runs in order, each with its links in all of them."""
    streams = [zip(*unpack(run, 3)[:2].tolist()) for run in parts]
    last, total = None, 0
    for pair, n in merge(*streams):
        if pair != last:
            if last is not None:
                yield last, total
            last, total = pair, 0
        total += n
    if last is not None:
        yield last, total


def _combine(parts: Iterable[bytes]) -> bytes:
    both = np.array(list(merged(parts)), np.int64).reshape(-1, 2)
    return pack(both[:, 0], both[:, 1], np.zeros(len(both), np.int64))


def _gather(batches: Iterator[pa.RecordBatch]) -> dict[int, list[bytes]]:
    """Up to FAN_IN runs of each part of a task; further ones are merged into one."""
    held: dict[int, list[bytes]] = {}
    for batch in batches:
        for part, run in zip(batch.column("part").to_pylist(), batch.column("run").to_pylist()):
            waiting = held.setdefault(part, [])
            waiting.append(run)
            if len(waiting) == FAN_IN:
                held[part] = [_combine(waiting)]
    return held


def count_pairs(written: DataFrame) -> DataFrame:
    """Step 2: links of every pair of ids over the corpus: ``first``, ``second``, ``n`` and ``best``.

    ``best`` marks pairs whose count is the highest of their second id, ties included. Runs are merged within their
    task, then within groups of tasks, then per radix part, so no task meets one run from every other.
    """

    def shrink(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = _gather(batches)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(map(_combine, held.values()), pa.binary())], names=["part", "run"])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs_of_part in _gather(batches).values():
            pairs = np.array(list(merged(runs_of_part)), np.int64).reshape(-1, 2)
            second = pairs[:, 0] >> 32
            begins = np.flatnonzero(np.diff(second, prepend=-1))
            highest = np.maximum.reduceat(pairs[:, 1], begins) if len(begins) else pairs[:, 1]
            best = pairs[:, 1] == np.repeat(highest, np.diff(np.append(begins, len(pairs))))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (pairs[:, 0] & 0xFFFFFFFF, second, pairs[:, 1], best)], names=["first", "second", "n", "best"])

    run = "part int, run binary"
    totals = written.select(F.posexplode("totals").alias("part", "run")).mapInArrow(shrink, run)
    spread = max(1, round(written.rdd.getNumPartitions() ** 0.5))
    near = totals.withColumn("near", F.spark_partition_id() % spread).repartition("part", "near").drop("near")
    return near.mapInArrow(shrink, run).repartition("part").mapInArrow(finish, "first long, second long, n long, best boolean")


def credit(written: DataFrame, counted: DataFrame) -> DataFrame:
    """Step 3: one row per document with its groups, tokens and links, and what the counts of its links add up to.

    Columns: ``id``, ``groups``, ``n_first`` and ``n_second`` (tokens), ``n_links`` (as many as groups), ``n_best`` (links
    whose pair is the most frequent of its second id) and ``count_sum``.
    """
    table = counted.select((F.col("second") * (1 << 32) + F.col("first")).alias("pair"), "n", "best").toArrow().sort_by("pair")
    sent = written.sparkSession.sparkContext.broadcast([table.column(c).to_numpy() for c in ("pair", "n", "best")])
    plain = ("groups", "n_first", "n_second", "n_links")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, best = sent.value
        for batch in batches:
            for n in range(batch.num_rows):
                column = lambda name: batch.column(name)[n].values
                n_best, count_sum = np.zeros((2, len(column("ids"))), np.int64)
                for totals, records in zip(column("totals").to_pylist(), column("records").to_pylist()):
                    codes, _, documents = unpack(totals, 3)
                    rows, links = unpack(records, 2)
                    at = np.repeat(np.searchsorted(pairs, codes), documents)
                    np.add.at(count_sum, rows, links * counts[at])
                    np.add.at(n_best, rows, links * best[at])
                yield pa.RecordBatch.from_arrays(
                    [column("ids"), *map(column, plain), pa.array(n_best), pa.array(count_sum)], names=["id", *plain, "n_best", "count_sum"]
                )

    id_type = written.schema["ids"].dataType.elementType.simpleString()
    return written.mapInArrow(run, f"id {id_type}, groups string, n_first long, n_second long, n_links long, n_best long, count_sum long")
