"""SimHash near-duplicate groups by bit-sliced comparison of fingerprints.

A fingerprint has bit k set when more than half of a text's shingle hashes have it. Equal
fingerprints are merged first. Fingerprints within the radius must agree on some of their
bit blocks, so each is filed under every combination of blocks that could agree, and only
fingerprints filed together are compared. The comparison works on vertical bit planes: one
machine word holds the same bit of 64 fingerprints, distances are counted for all 64 at once
in carry-save counters, and a word is abandoned once all its distances exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.components import connected_components
from quarry.llm.words import SPACED, slices, split_words
from quarry.session import checkpoint

#: Fingerprints filed together are compared in chunks of about this many.
CHUNK = 4096
#: Words of 64 comparisons that are counted at once.
LANES = 1 << 15
FULL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprints(docs: DataFrame, shingle: int = 4, id_col: str = "doc_id", text_col: str = "text", seed: int = 42) -> DataFrame:
    """``id`` and 64-bit ``fingerprint`` of each document.

    Words are separated by white space, A-Z lower-cased. Each shingle of ``shingle`` words,
    repeats included, is hashed by XXH64; a shorter text is one shingle. A text without words
    (null, empty) has fingerprint 0.
    """
    schema = T.StructType().add("id", docs.schema[id_col].dataType).add("fingerprint", T.LongType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                values = text_fingerprints(part.column("text"), shingle, seed)
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(values.view(np.int64))], names=["id", "fingerprint"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, schema)


def text_fingerprints(texts: pa.Array, shingle: int, seed: int) -> np.ndarray:
    words = split_words(texts, SPACED, lower=True)
    n = np.maximum(words.counts - shingle + 1, np.minimum(words.counts, 1))
    out = np.zeros(len(n), np.uint64)
    some = np.flatnonzero(n)
    if not len(some):
        return out
    at = np.cumsum(n) - n
    start = np.arange(n.sum()) - np.repeat(at - words.first, n)
    end = np.minimum(start + shingle, np.repeat(words.first + words.counts, n))
    joined, digest = words.joined.tobytes(), xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], seed) for a, b in zip(words.bounds[start].tolist(), (words.bounds[end] - 1).tolist())), np.uint64, len(start)
    )
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    ones = np.add.reduceat(bits, at[some], axis=0, dtype=np.int32)
    out[some] = np.packbits(2 * ones > n[some, None], axis=1).view(">u8")[:, 0]
    return out


def near_pairs(fingerprint: np.ndarray, group_end: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers i < j of fingerprints that differ in at most ``radius`` bits.

    Row i is compared with the rows after it up to ``group_end[i]``.
    """
    n = len(fingerprint)
    width = -(-n // 64)
    bits = np.zeros((width * 64, 64), np.uint8)
    bits[:n] = np.unpackbits(fingerprint.astype(">u8").view(np.uint8).reshape(n, 8), axis=1)
    planes = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u8")
    row_bits = np.where(bits[:n].T == 1, FULL, np.uint64(0))
    first, last = (np.arange(n) + 1) // 64, (group_end - 1) // 64
    lanes = np.where(group_end > np.arange(n) + 1, last - first + 1, 0)
    total = np.cumsum(lanes)
    digits = max(1, int(radius + 1).bit_length())
    for low in range(0, int(total[-1]) if n else 0, LANES):
        lane = np.arange(low, min(low + LANES, int(total[-1])))
        row = np.searchsorted(total, lane, side="right")
        word = first[row] + lane - (total[row] - lanes[row])
        # Lanes outside the rows to compare count as too far from the start.
        far = ~(_below(group_end[row] - 64 * word) & ~_below(row + 1 - 64 * word))
        counter = [np.zeros(len(lane), np.uint64) for _ in range(digits)]
        for k in range(64):
            carry = planes[k][word] ^ row_bits[k][row]
            for c in range(digits):
                counter[c], carry = counter[c] ^ carry, counter[c] & carry
            far |= carry
            if k % 8 == 7:
                far |= _exceeds(counter, radius)
                open_ = far != FULL
                if not open_.all():
                    row, word, far = row[open_], word[open_], far[open_]
                    counter = [c[open_] for c in counter]
                    if not len(row):
                        break
        if len(row):
            lane, bit = np.nonzero(np.unpackbits((~far).astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            yield row[lane], word[lane] * 64 + bit


def _below(count: np.ndarray) -> np.ndarray:
    """Words whose lowest ``count`` bits are set."""
    count = np.clip(count, 0, 64).astype(np.uint64)
    return np.where(count == 64, FULL, (np.uint64(1) << np.minimum(count, np.uint64(63))) - np.uint64(1))


def _exceeds(counter: list[np.ndarray], radius: int) -> np.ndarray:
    """Where the vertical counters are above ``radius``."""
    above, equal = np.zeros_like(counter[0]), np.full_like(counter[0], FULL)
    for c in reversed(range(len(counter))):
        if radius >> c & 1:
            equal &= counter[c]
        else:
            above |= equal & counter[c]
            equal &= ~counter[c]
    return above


def join_labels(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Give linked rows one label, the smallest row number of their group, in place."""
    while True:
        a, b = label[i], label[j]
        apart = a != b
        if not apart.any():
            return
        i, j = i[apart], j[apart]
        np.minimum.at(label, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while not np.array_equal(nearer := label[label], label):
            label[:] = nearer


def _links(radius: int):
    """Per group of fingerprints filed together, a link from each to the smallest it is connected to."""

    def linked(file: np.ndarray, value: np.ndarray) -> pa.RecordBatch:
        ends = np.flatnonzero(np.append(file[1:] != file[:-1], True)) + 1
        label = np.arange(len(file))
        for i, j in near_pairs(value.view(np.uint64), ends[np.searchsorted(ends, label, side="right")], radius):
            join_labels(label, i, j)
        moved = np.flatnonzero(label != np.arange(len(file)))
        return pa.RecordBatch.from_arrays([pa.array(value[moved]), pa.array(value[label[moved]])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, value = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            file = np.concatenate([file, np.asarray(batch.column("file"))])
            value = np.concatenate([value, np.asarray(batch.column("fingerprint"))])
            # The last group may go on in the next batch.
            whole = int(np.searchsorted(file, file[-1])) if len(file) else 0
            if whole:
                yield linked(file[:whole], value[:whole])
                file, value = file[whole:], value[whole:]
        if len(file):
            yield linked(file, value)

    return run


def near_links(distinct: DataFrame, radius: int = 4, blocks: int = 6) -> DataFrame:
    """Links ``a``, ``b`` that connect all ``fingerprint`` values within ``radius`` bits of each other.

    Two values within the radius differ in at most ``radius`` of ``blocks`` blocks, so they agree
    on the other ``blocks - radius``; more blocks give longer keys for larger corpora. Where
    many values share a key, they are dealt into chunks and every two chunks meet in a group
    of their own, so no task gets more than two chunks at once. Groups return a spanning set of
    links, not all pairs.
    """
    edges = [64 * k // blocks for k in range(blocks + 1)]
    masks = []
    for kept in combinations(range(blocks), blocks - radius):
        mask = sum(((1 << edges[k + 1]) - 1) ^ ((1 << edges[k]) - 1) for k in kept)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    keys = F.array(*[F.xxhash64(F.lit(n), F.col("fingerprint").bitwiseAND(F.lit(m))) for n, m in enumerate(masks)])
    filed = distinct.select("fingerprint", F.explode(keys).alias("key"))
    shared = filed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / CHUNK).cast("int")
    chunk = F.pmod(F.xxhash64("fingerprint", F.lit(7)), parts).cast("int")
    met = (
        filed.join(shared, "key")
        .select("fingerprint", "key", chunk.alias("own"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
        .select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("file"), "fingerprint")
    )
    return (
        met.repartition("file").sortWithinPartitions("file", "fingerprint")
        .mapInArrow(_links(radius), "a long, b long").distinct()
    )


def near_duplicates(
    docs: DataFrame, shingle: int = 4, radius: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id``, ``fingerprint`` and ``component`` (the smallest id reachable over near fingerprints) per document.

    Every row is returned once. Rows with equal fingerprints, texts without words among them,
    belong together. Null ids are never a component's name unless it has no other.
    """
    prints = checkpoint(fingerprints(docs, shingle, id_col, text_col))
    smallest = checkpoint(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")))
    roots = connected_components(near_links(smallest.select("fingerprint"), radius))
    rooted = smallest.join(roots, smallest["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    names = rooted.groupBy("root").agg(F.min("first_id").alias("component"))
    return prints.join(rooted.join(names, "root").select("fingerprint", "component"), "fingerprint").select(
        "id", "fingerprint", "component"
    )
