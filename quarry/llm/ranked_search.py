"""Ranked search of a corpus: the best documents for each query text, exactly scored.

``build_index`` stores the corpus as segments of whole documents with, for every term, the documents
that hold it and how often. ``search`` scores with whole numbers only, so results don't depend on the
order of additions. Every query runs through a segment in two steps. Terms found in few documents are
taken term by term: their shares are summed into one list of documents and partial scores. That list then
acts as one more posting list, with its highest value as bound, beside the long lists of common terms,
and documents are taken in order. Only lists whose bounds together can reach the query's current
k-th best score propose documents; the others are looked up at those documents alone, best bound
first, and documents that can no longer reach that score are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from quarry.llm.decontaminate import query_blocks
from quarry.llm.words import ALNUM, ragged, slices, split_words
from quarry.session import write_segments

#: Text per segment, which is one row of the index.
SEGMENT_BYTES = 1_000_000
#: A posting list is short if it holds at most one in so many documents of its segment.
SHORT = 16


def build_index(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the term index of ``docs`` to ``path`` and return it.

    Terms are runs of ASCII letters and digits and of non-ASCII characters, A-Z lower-cased. Documents of
    a segment are in order of their ids, nulls last. Repeated rows are documents of their own.
    """
    ints = T.ArrayType(T.IntegerType())
    schema = (
        T.StructType().add("ids", T.ArrayType(docs.schema[id_col].dataType)).add("lengths", ints)
        .add("terms", T.ArrayType(T.BinaryType())).add("frequencies", ints).add("rows", ints).add("counts", ints)
    )

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SEGMENT_BYTES):
                part = part.take(pc.sort_indices(part.column("id")))
                words = split_words(part.column("text"), ALNUM, lower=True)
                coded = words.terms().dictionary_encode()
                postings, counts = np.unique(np.asarray(coded.indices).astype(np.int64) << 32 | words.rows, return_counts=True)
                one = lambda x: ragged(x, np.array([len(x)]))
                yield pa.RecordBatch.from_arrays(
                    [
                        one(part.column("id")), one(words.counts.astype(np.int32)),
                        one(coded.dictionary.cast(pa.binary())),
                        one(np.bincount(postings >> 32, minlength=len(coded.dictionary)).astype(np.int32)),
                        one((postings & 0xFFFFFFFF).astype(np.int32)), one(counts.astype(np.int32)),
                    ],
                    names=schema.fieldNames(),
                )

    thin = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    write_segments(thin.mapInArrow(segments, schema), path)
    return docs.sparkSession.read.schema(schema).parquet(path)


def document_frequencies(index: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """How many documents hold each term of ``vocabulary``; each task sends one number per term it has seen."""
    sent = index.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(sent.value), np.int64)
        for batch in batches:
            for n in range(batch.num_rows):
                term = pc.index_in(batch.column("terms")[n].values, sent.value)
                found = np.asarray(term.is_valid())
                total[np.asarray(term.drop_null())] += np.asarray(batch.column("frequencies")[n].values)[found]
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["term", "n"])

    counted = index.select("terms", "frequencies").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    frequency = np.zeros(len(vocabulary), np.int64)
    frequency[np.asarray(counted.column("term"))] = np.asarray(counted.column("n"))
    return frequency


class Queries:
    """A block of queries: per query the numbers of its terms, how often it repeats them, and the terms' weights."""

    def __init__(self, ids: list, terms: list[list[bytes]]):
        vocabulary: dict[bytes, int] = {}
        coded = [np.array([vocabulary.setdefault(w, len(vocabulary)) for w in words], np.int64) for words in terms]
        self.ids, self.vocabulary = ids, pa.array(list(vocabulary), pa.binary())
        self.terms = [np.unique(codes, return_counts=True) for codes in coded]

    def weigh(self, frequency: np.ndarray, n_docs: int, n_terms: int) -> None:
        self.n_docs, self.n_terms = n_docs, n_terms
        self.weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * frequency + 1))).astype(np.int64)


class Segment:
    """Posting lists of the queries' terms in one segment, with each document's share of the score."""

    def __init__(self, ids: pa.Array, lengths: np.ndarray, terms: pa.Array, frequencies: np.ndarray, rows: np.ndarray, counts: np.ndarray, queries: Queries):
        self.ids, self.size = ids, len(lengths)
        term = pc.index_in(terms, queries.vocabulary)
        found = np.flatnonzero(np.asarray(term.is_valid()))
        length = frequencies[found].astype(np.int64)
        begin = (np.cumsum(frequencies, dtype=np.int64) - frequencies)[found]
        first = np.cumsum(length) - length
        at = np.repeat(begin - first, length) + np.arange(length.sum())
        self.rows, often = rows[at].astype(np.int64), counts[at].astype(np.int64)
        number = np.asarray(term.drop_null()).astype(np.int64)
        damped = 100 - 75 + 75 * lengths.astype(np.int64) * queries.n_docs // max(queries.n_terms, 1)
        self.share = np.repeat(queries.weights[number], length) * (1_000_000_000 * often // (1000 * often + 8 * damped[self.rows]))
        self.first, self.length, self.bound = (np.zeros(len(queries.vocabulary), np.int64) for _ in range(3))
        self.first[number], self.length[number] = first, length
        if len(found):
            self.bound[number] = np.maximum.reduceat(self.share, first)

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        part = slice(self.first[term], self.first[term] + self.length[term])
        return self.rows[part], self.share[part]

    def accumulate(self, terms: np.ndarray, repeats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents that hold any of ``terms``, in order, and their summed shares."""
        length = self.length[terms]
        at = np.repeat(self.first[terms] - (np.cumsum(length) - length), length) + np.arange(length.sum())
        rows, shares = self.rows[at], self.share[at] * np.repeat(repeats, length)
        order = np.argsort(rows, kind="stable")
        rows = rows[order]
        begins = np.flatnonzero(np.diff(rows, prepend=-1))
        return rows[begins], np.add.reduceat(shares[order], begins) if len(begins) else shares

    def best(self, terms: np.ndarray, repeats: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best documents with a score of at least ``least``, best first and then in order, and their scores."""
        held = self.bound[terms] > 0
        terms, repeats = terms[held], repeats[held]
        short = self.length[terms] * SHORT <= self.size
        lists = [(*self.accumulate(terms[short], repeats[short]), 1)]
        lists += [(*self.postings(t), r) for t, r in zip(terms[~short], repeats[~short])]
        bounds = np.concatenate([[lists[0][1].max(initial=0)], self.bound[terms[~short]] * repeats[~short]])
        order = np.argsort(-bounds, kind="stable")[: np.count_nonzero(bounds)]
        # What the lists from each place on can add together; once that is below the least score, they propose no documents.
        rest = np.append(np.cumsum(bounds[order][::-1])[::-1], 0)
        leading = int(np.count_nonzero(rest[:-1] >= least))
        score = np.zeros(self.size, np.int64)
        for n in order[:leading]:
            rows, shares, times = lists[n]
            score[rows] += shares * times
        alive = np.flatnonzero(score)
        score = score[alive]
        for place in range(leading, len(order)):
            reach = score + rest[place] >= least
            alive, score = alive[reach], score[reach]
            if not len(alive):
                break
            rows, shares, times = lists[order[place]]
            at = np.minimum(np.searchsorted(rows, alive), len(rows) - 1)
            score = score + np.where(rows[at] == alive, shares[at] * times, 0)
        enough = score >= least
        alive, score = alive[enough], score[enough]
        top = np.argsort(-score, kind="stable")[:k]
        return alive[top], score[top]


def search(index: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """The ``k`` best documents with a score above 0 for each query: ``query``, ``rank`` from 1, ``id`` and ``score``.

    A term weighs floor(1000 ln((2 N + 2) / (2 df + 1))) among N documents with terms, df of which hold
    it; its share grows with its occurrences and shrinks with the document's length. Equal scores are
    ranked by id, null ids last. Queries without terms, and null texts, find nothing.
    """
    id_type = index.schema["ids"].dataType.elementType
    schema = T.StructType().add("query", queries.schema[id_col].dataType).add("number", T.LongType()).add("id", id_type).add("score", T.LongType())
    length = F.transform("lengths", lambda n: n.cast("long"))
    n_docs, n_terms = index.select(
        F.size(F.filter("lengths", lambda n: n > 0)).alias("docs"), F.aggregate(length, F.lit(0).cast("long"), lambda a, n: a + n).alias("terms")
    ).agg(F.coalesce(F.sum("docs"), F.lit(0)), F.coalesce(F.sum("terms"), F.lit(0))).first()
    found, before = None, 0
    for ids, terms in query_blocks(queries, id_col, text_col):
        block = Queries(ids, terms)
        block.weigh(document_frequencies(index, block.vocabulary), n_docs, n_terms)
        part = index.mapInArrow(_searcher(index.sparkSession.sparkContext.broadcast(block), schema, k, before), schema)
        found, before = part if found is None else found.unionByName(part), before + len(ids)
    rank = F.row_number().over(Window.partitionBy("number").orderBy(F.desc("score"), F.asc_nulls_last("id")))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query", "rank", "id", "score")


def _searcher(sent, schema: T.StructType, k: int, before: int):
    query_type, id_type = to_arrow_type(schema["query"].dataType), to_arrow_type(schema["id"].dataType)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = sent.value
        #: Per query the best of the task so far: score from high to low, then ids with nulls last.
        best: list[list[tuple]] = [[] for _ in queries.ids]
        for batch in batches:
            for n in range(batch.num_rows):
                column = lambda name: batch.column(name)[n].values
                segment = Segment(
                    column("ids"), np.asarray(column("lengths")), column("terms"), np.asarray(column("frequencies")),
                    np.asarray(column("rows")), np.asarray(column("counts")), queries,
                )
                for q, (terms, repeats) in enumerate(queries.terms):
                    least = -best[q][-1][0] if len(best[q]) == k else 1
                    rows, scores = segment.best(terms, repeats, k, least)
                    if len(rows):
                        ids = segment.ids.take(pa.array(rows)).to_pylist()
                        new = [(-s, i is None, i) for s, i in zip(scores.tolist(), ids)]
                        best[q] = sorted(best[q] + new, key=lambda x: x[:2] if x[1] else x)[:k]
        flat = [(queries.ids[q], q + before, i, -s) for q, top in enumerate(best) for s, _, i in top]
        columns = list(zip(*flat)) or [()] * 4
        kinds = (query_type, pa.int64(), id_type, pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=schema.fieldNames())

    return run
