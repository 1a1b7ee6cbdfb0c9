"""Exact phrase and proximity search of benchmark texts in a corpus, through a positional inverted index.

``build_index`` cuts the corpus into segments of whole documents and stores, for every term of
a segment, the sorted positions where it occurs. Segments are independent rows, so building
and searching need no shuffle and a document is never split. ``search`` sends benchmark
windows to the segments in blocks of bounded size. Within a segment it starts from the
postings of each window's rarest term, shifts them to where the window would begin, and
intersects them with the shifted postings of the next rarest terms until all have agreed
(phrase) or all lie close by (proximity).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from quarry.llm.words import ALNUM, ragged, slices, split_words
from quarry.session import write_segments

#: Words of benchmark windows sent to the segments at once; more are searched in further blocks.
BLOCK_WORDS = 1_000_000
#: Text per segment. A segment is one row, and rows of half a megabyte or more strain the memory of the JVM.
SEGMENT_BYTES = 300_000
#: Candidate positions held at once while a segment is searched.
CANDIDATES = 1 << 18


def build_index(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the positional index of ``docs`` to ``path`` and return it.

    Words are runs of ASCII letters and digits and of non-ASCII characters, A-Z lower-cased.
    Null and empty texts are indexed with no words; null and repeated ids are kept as rows.
    """
    id_type = docs.schema[id_col].dataType
    ints = T.ArrayType(T.IntegerType())
    schema = (
        T.StructType().add("segment", T.StringType()).add("ids", T.ArrayType(id_type)).add("counts", ints)
        .add("terms", T.ArrayType(T.BinaryType())).add("frequencies", ints).add("positions", ints)
    )

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SEGMENT_BYTES):
                words = split_words(part.column("text"), ALNUM, lower=True)
                coded = words.terms().dictionary_encode()
                codes = np.asarray(coded.indices)
                one = lambda x: ragged(x, np.array([len(x)]))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([uuid.uuid4().hex]), one(part.column("id")), one(words.counts.astype(np.int32)),
                        one(coded.dictionary.cast(pa.binary())),
                        one(np.bincount(codes, minlength=len(coded.dictionary)).astype(np.int32)),
                        one(np.argsort(codes, kind="stable").astype(np.int32)),
                    ],
                    names=schema.fieldNames(),
                )

    thin = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    write_segments(thin.mapInArrow(segments, schema), path)
    return docs.sparkSession.read.schema(schema).parquet(path)


class Windows:
    """A block of benchmark windows: term numbers per word (-1 beyond a short one) and the item of each."""

    def __init__(self, items: list, terms: list[list[bytes]], length: int):
        vocabulary: dict[bytes, int] = {}
        rows, owner = [], []
        for item, words in enumerate(terms):
            codes = [vocabulary.setdefault(w, len(vocabulary)) for w in words]
            for at in range(0, max(1, len(codes) - length + 1)):
                window = codes[at : at + length]
                rows.append(window + [-1] * (length - len(window)))
                owner.append(item)
        self.items, self.vocabulary = items, pa.array(list(vocabulary), pa.binary())
        self.owner, self.terms = np.array(owner, np.int64), np.array(rows, np.int64).reshape(-1, length)


def query_blocks(queries: DataFrame, id_col: str, text_col: str) -> Iterator[tuple[list, list[list[bytes]]]]:
    """Benchmark items with at least one word, read one partition at a time, in blocks of BLOCK_WORDS words."""
    items, terms, total = [], [], 0
    for row in queries.select(F.col(id_col), F.col(text_col)).toLocalIterator():
        words = split_words(pa.array([row[1]], pa.string()), ALNUM, lower=True)
        if not words.counts[0]:
            continue
        items.append(row[0])
        terms.append(words.terms().to_pylist())
        total += int(words.counts[0])
        if total >= BLOCK_WORDS:
            yield items, terms
            items, terms, total = [], [], 0
    yield items, terms


class Postings:
    """One segment's index, restricted to the terms of a query vocabulary."""

    def __init__(self, segment: dict[str, np.ndarray | pa.Array], vocabulary: pa.Array):
        frequency = np.asarray(segment["frequencies"]).astype(np.int64)
        start = np.cumsum(frequency) - frequency
        term = pc.index_in(vocabulary, segment["terms"])
        found = np.asarray(term.is_valid())
        at = np.asarray(term.fill_null(0)).astype(np.int64)
        self.frequency = np.where(found, frequency[at] if len(frequency) else 0, 0)
        self.start = np.where(found, start[at] if len(start) else 0, 0)
        self.positions = np.asarray(segment["positions"]).astype(np.int64)
        #: Term and position as one sorted number, so one binary search finds a position in any term's postings.
        self.keys = (np.repeat(np.arange(len(frequency)), frequency) << 32) | self.positions
        self.rank = at

    def nearest(self, term: np.ndarray, low: np.ndarray) -> np.ndarray:
        """The first posting of each term at or after ``low``, or a number beyond any text."""
        key = (self.rank[term] << 32) | np.maximum(low, 0)
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] >= key, self.keys[at] - (self.rank[term] << 32), 1 << 40)


def intersect(
    postings: Postings, windows: np.ndarray, reach: int | None = None, text: tuple[np.ndarray, np.ndarray] | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Window numbers and word positions of matches.

    With ``reach`` None the position is where the exact phrase starts. Otherwise it is an
    occurrence of the window's rarest term with every other term at most ``reach`` words away
    in the same text; ``text`` has the first and last position of the text around each position.
    """
    counts = np.where(windows >= 0, postings.frequency[windows], np.iinfo(np.int64).max)
    alive = np.flatnonzero((counts > 0).all(axis=1))
    order = np.argsort(counts[alive], axis=1, kind="stable")
    lead = windows[alive, order[:, 0]]
    total = np.cumsum(postings.frequency[lead])
    at = 0
    while at < len(alive):
        end = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + CANDIDATES, side="right")))
        n = postings.frequency[lead[at:end]]
        row = np.repeat(np.arange(at, end), n)
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        position = postings.positions[postings.start[lead[row]] + within]
        if reach is None:
            position = position - order[row, 0]
        for k in range(1, windows.shape[1]):
            offset = order[row, k]
            term = windows[alive[row], offset]
            if reach is None:
                ok = postings.nearest(np.maximum(term, 0), position + offset) == position + offset
            else:
                low, high = np.maximum(position - reach, text[0][position]), np.minimum(position + reach, text[1][position])
                ok = postings.nearest(np.maximum(term, 0), low) <= high
            ok |= term < 0
            row, position = row[ok], position[ok]
            if not len(row):
                break
        yield alive[row], position
        at = end


def search(
    index: DataFrame, queries: DataFrame, id_col: str = "item_id", text_col: str = "text", window: int = 13, reach: int | None = 26
) -> DataFrame:
    """Matches of benchmark ``queries`` in an index: one row per indexed document.

    A phrase is any ``window`` consecutive words of an item (all words of a shorter one). A
    proximity match is any such window whose words all lie within ``reach`` words of its rarest
    one, in any order; ``reach`` None skips these. Columns: ``id``, ``n_words``, ``n_hit`` (words inside
    any phrase), ``spans`` (those words as [start, end) runs), ``items`` (ids of items with a
    phrase) and ``near_items`` (ids of items with a proximity match). Items without words never
    match, and an empty benchmark leaves every document without a hit.
    """
    item_type = queries.schema[id_col].dataType
    id_type = index.schema["ids"].dataType.elementType
    span = T.StructType().add("start", T.IntegerType()).add("end", T.IntegerType())
    schema = (
        T.StructType().add("segment", T.StringType()).add("row", T.IntegerType()).add("id", id_type)
        .add("n_words", T.LongType()).add("spans", T.ArrayType(span))
        .add("items", T.ArrayType(item_type)).add("near_items", T.ArrayType(item_type))
    )
    parts = []
    for items, terms in query_blocks(queries, id_col, text_col):
        sent = index.sparkSession.sparkContext.broadcast(Windows(items, terms, window))
        parts.append(index.mapInArrow(_searcher(sent, schema, reach), schema))
    found = reduce(DataFrame.unionByName, parts)
    if len(parts) > 1:
        found = found.groupBy("segment", "row").agg(
            F.first("id").alias("id"), F.first("n_words").alias("n_words"),
            _merged(F.array_sort(F.flatten(F.collect_list("spans")))).alias("spans"),
            F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
            F.array_distinct(F.flatten(F.collect_list("near_items"))).alias("near_items"),
        )
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("id", "n_words", hit.alias("n_hit"), "spans", "items", "near_items")


def _merged(spans):
    """Sorted spans with overlapping and touching ones joined."""

    def add(done, s):
        last = F.try_element_at(done, F.lit(-1))
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"))
        return F.when(
            F.coalesce(last["end"] >= s["start"], F.lit(False)),
            F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(joined)),
        ).otherwise(F.concat(done, F.array(s)))

    return F.aggregate(spans, F.filter(spans, lambda s: F.lit(False)), add)


def _searcher(sent, schema: T.StructType, reach: int | None):
    item_type = to_arrow_type(schema["items"].dataType.elementType)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(batch.num_rows):
                segment = {name: batch.column(name)[n].values for name in ("ids", "counts", "terms", "frequencies", "positions")}
                yield _search_segment(segment, batch.column("segment")[n].as_py(), sent.value, reach, item_type)

    return run


def _search_segment(segment: dict, number: str, windows: Windows, reach: int | None, item_type: pa.DataType) -> pa.RecordBatch:
    counts = np.asarray(segment["counts"]).astype(np.int64)
    size, n_docs = int(counts.sum()), len(counts)
    owner = np.repeat(np.arange(n_docs), counts)
    edges = np.zeros(size + 1, np.int64)
    pairs, near = [np.zeros((0, 2), np.int64)], [np.zeros((0, 2), np.int64)]
    if size and len(windows.terms):
        postings = Postings(segment, windows.vocabulary)
        length = (windows.terms >= 0).sum(axis=1)
        for row, start in intersect(postings, windows.terms, None):
            end = start + length[row]
            # A phrase doesn't run from one document into the next.
            inside = (start >= 0) & (end <= size) & (owner[np.maximum(start, 0)] == owner[np.minimum(end, size) - 1])
            row, start, end = row[inside], start[inside], end[inside]
            edges += np.bincount(start, minlength=size + 1) - np.bincount(end, minlength=size + 1)
            pairs.append(np.unique(np.stack([owner[start], windows.owner[row]], axis=1), axis=0))
        if reach is not None:
            text = (np.cumsum(counts) - counts)[owner], (np.cumsum(counts) - 1)[owner]
            for row, position in intersect(postings, windows.terms, reach, text):
                near.append(np.unique(np.stack([owner[position], windows.owner[row]], axis=1), axis=0))
    hit = np.cumsum(edges[:-1]) > 0
    # Runs of hit words, cut where a document begins.
    first = np.zeros(size, bool)
    first[(np.cumsum(counts) - counts)[counts > 0]] = True
    begins = np.flatnonzero(hit & (first | ~np.concatenate([[False], hit[:-1]])))
    ends = np.flatnonzero(hit & (np.concatenate([first[1:], [True]]) | ~np.concatenate([hit[1:], [False]]))) + 1
    of = owner[begins]
    base = np.cumsum(counts) - counts
    spans = pa.StructArray.from_arrays(
        [pa.array((begins - base[of]).astype(np.int32)), pa.array((ends - base[of]).astype(np.int32))], names=["start", "end"]
    )

    def items_of(parts: list[np.ndarray]) -> pa.Array:
        both = np.unique(np.concatenate(parts), axis=0)
        names = pa.array([windows.items[i] for i in both[:, 1]], item_type)
        return ragged(names, np.bincount(both[:, 0], minlength=n_docs))

    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.full(n_docs, number)), pa.array(np.arange(n_docs, dtype=np.int32)), segment["ids"],
            pa.array(counts), ragged(spans, np.bincount(of, minlength=n_docs)),
            items_of(pairs), items_of(near),
        ],
        names=["segment", "row", "id", "n_words", "spans", "items", "near_items"],
    )


def contaminated(found: DataFrame, one_in: int = 20) -> DataFrame:
    """Adds ``contaminated``: benchmark phrases cover at least one in ``one_in`` words of the document."""
    return found.withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words")))
