"""Personal data: fixed formats, and identifiers in other formats found by the words around them.

E-mail addresses, IP addresses, card and phone numbers in fixed formats are the seeds. The words
next to seeds and to other identifier-like tokens form a graph of patterns and instances, which
Spark scores in rounds: a pattern is as reliable as the instances it stands next to, an
instance as the patterns around it. Reliable patterns then mark identifiers of any format.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.words import ragged, slices, text_bytes
from quarry.session import checkpoint, job_dir

#: Kinds in the order that ties on a start are sorted by.
KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match never starts inside a run of digits, since the whole run would do.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: A word of a number written in groups, such as (0171) or 234-5.
GROUP = re.compile(r"\+?[(]?[0-9][0-9()./-]*")
#: Signs that stand inside words only in addresses and the like, as in ann(at)example.org.
INNER = "@([{<"
#: Bytes without which a text has no identifier at all.
TELLTALE = np.isin(np.arange(256), [*range(48, 58), *INNER.encode()])

Span = tuple[str, int, int]
SPAN = T.StructType().add("kind", T.StringType()).add("start", T.IntegerType()).add("end", T.IntegerType())


def _digits(text: str) -> list[int]:
    return [ord(c) - 48 for c in text if "0" <= c <= "9"]


def luhn(digits: list[int]) -> bool:
    """Whether the check digit at the end is right."""
    doubled = [d * 2 - 9 * (d > 4) for d in digits[-2::-2]]
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def fixed_spans(text: str) -> list[Span]:
    """Leftmost matches of each fixed format as (kind, start, end), sorted by start and kind."""
    found: list[Span] = []
    end = 0
    for m in DOMAIN.finditer(text):
        start = m.start()
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < m.start():
            end = m.end()
            found.append(("email", start, end))
    found += [("ip", m.start(), m.end()) for m in IP.finditer(text) if all(int(p[-4:]) < 256 and not p[:-3].strip("0") for p in m[0].split("."))]
    found += [("card", m.start(), m.end()) for m in CARD.finditer(text) if 14 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    found += [("phone", m.start(), m.end()) for m in PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def identifier_like(text: str, words: list[tuple[int, int]], spans: list[Span], least_digits: int) -> Iterator[tuple[int, int]]:
    """Start and end of what may be an identifier of no fixed format, without punctuation around it.

    These are words with at least ``least_digits`` digits, neighbouring groups of digits that have as many together, and
    words with an at sign or bracket inside. Words that a fixed span touches are left out.
    """
    covered = sorted((s, e) for _, s, e in spans)
    at, reached = 0, -1
    first, digits = -1, 0
    for n, (s, e) in enumerate(words):
        while at < len(covered) and covered[at][0] < e:
            reached = max(reached, covered[at][1])
            at += 1
        if reached > s:
            first, digits = -1, 0
            continue
        word = text[s:e]
        own = sum("0" <= c <= "9" for c in word)
        grouped = own > 0 and GROUP.fullmatch(word.rstrip(".,;:!?")) is not None
        if grouped:
            first, digits = (s, own) if first < 0 else (first, digits + own)
            # A group goes on over a single space, to another one that no span touches.
            follows = n + 1 < len(words) and words[n + 1][0] == e + 1 and text[e] == " " and GROUP.fullmatch(text[slice(*words[n + 1])].rstrip(".,;:!?"))
            if follows and word[-1] not in ".,;:!?" and (at == len(covered) or covered[at][0] >= words[n + 1][1]):
                continue
            s, own, first, digits = first, digits, -1, 0
        while s < e and not text[s].isalnum():
            s += 1
        while e > s and not text[e - 1].isalnum():
            e -= 1
        if grouped and text[max(0, s - 1)] == "(" and ")" in text[s:e]:
            s -= 1
        if s < e and (own >= least_digits or any(c in INNER for c in text[s:e])):
            yield s, e


def contexts(text: str, spans: list[Span], least_digits: int = 5) -> Iterator[tuple[str | None, int, int, list[str]]]:
    """Fixed spans and what else may be an identifier, with their patterns: the words before and after.

    Yields kind (None for no fixed format), start, end and patterns.
    """
    words = [(m.start(), m.end()) for m in WORD.finditer(text)]
    starts, ends = [w[0] for w in words], [w[1] for w in words]
    name = lambda n: text[words[n][0] : words[n][1]].lower()[:40] if 0 <= n < len(words) else ""
    for kind, s, e in [*spans, *((None, *found) for found in identifier_like(text, words, spans, least_digits))]:
        before, after = bisect_right(starts, s) - 2, bisect_left(ends, e) + 1
        yield kind, s, e, [f"{name(before - 1)} {name(before)} _", f"{name(before)} _", f"_ {name(after)}", f"{name(before)} _ {name(after)}"]


def _with_telltale(part: pa.RecordBatch) -> np.ndarray:
    """Rows whose text has a digit, an at sign or a bracket."""
    data, offsets = text_bytes(part.column("text"))
    at = np.searchsorted(np.flatnonzero(TELLTALE[data]), offsets)
    return at[1:] > at[:-1]


def pattern_instances(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """How often each ``pattern`` stands around each ``instance`` (a digest), with the seed's ``kind`` or null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows = [
                    (pattern, xxhash.xxh64_intdigest(text[s:e]) - (1 << 63), kind)
                    for text in part.column("text").filter(pa.array(_with_telltale(part))).to_pylist()
                    for kind, s, e, patterns in contexts(text, fixed_spans(text))
                    for pattern in patterns
                ]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.int64()), pa.array([r[2] for r in rows], pa.string())],
                    names=["pattern", "instance", "kind"],
                )

    found = docs.select(F.col(text_col).alias("text")).mapInArrow(run, "pattern string, instance long, kind string")
    return found.groupBy("pattern", "instance").agg(F.count(F.lit(1)).alias("n"), F.min("kind").alias("kind"))


def score_patterns(graph: DataFrame, rounds: int = 3, doubt: float = 2.0) -> DataFrame:
    """``pattern``, ``kind``, ``confidence`` and ``support`` after ``rounds`` of scoring over the graph.

    A pattern's confidence for a kind is the mean score of its instances, with ``doubt``
    instances of score 0 added; an instance without a fixed format scores the mean confidence of
    its patterns. Seeds always score 1 for their kind.
    """
    graph = checkpoint(graph)
    support = graph.groupBy("pattern").agg(F.sum("n").alias("support"))
    seeds = graph.where("kind is not null").select("pattern", "instance", "n", "kind", F.lit(1.0).alias("score"))
    others = graph.where("kind is null").select("pattern", "instance", "n")
    degree = others.groupBy("instance").agg(F.sum("n").alias("degree"))
    scored = seeds
    for step in range(rounds):
        patterns = checkpoint(
            scored.groupBy("pattern", "kind").agg(F.sum(F.col("n") * F.col("score")).alias("mass")).join(support, "pattern")
            .select("pattern", "kind", "support", (F.col("mass") / (F.col("support") + doubt)).alias("confidence"))
        )
        if step < rounds - 1:
            means = (
                others.join(patterns, "pattern").groupBy("instance", "kind").agg(F.sum(F.col("n") * F.col("confidence")).alias("mass"))
                .join(degree, "instance").select("instance", "kind", (F.col("mass") / F.col("degree")).alias("score"))
            )
            scored = seeds.unionByName(others.join(means, "instance").select("pattern", "instance", "n", "kind", "score"))
    return patterns


def reliable_patterns(patterns: DataFrame, confidence: float = 0.8, support: int = 10) -> DataFrame:
    """The patterns to search with, each once: ``pattern`` and ``best``, its highest confidence with the kind."""
    kept = patterns.where((F.col("confidence") >= confidence) & (F.col("support") >= support))
    return kept.groupBy("pattern").agg(F.max(F.struct("confidence", "kind")).alias("best"))


def stored(table: DataFrame) -> DataFrame:
    """The table written to the shared folder, so that Spark knows its size and sends a small one to all tasks of a join."""
    path = job_dir(table.sparkSession, "identifiers", fresh=True)
    table.write.mode("overwrite").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def learn(docs: DataFrame, text_col: str = "text") -> DataFrame | dict:
    """Reliable context patterns of a corpus; an empty dict when it has none."""
    patterns = stored(reliable_patterns(score_patterns(pattern_instances(docs, text_col))))
    return {} if patterns.isEmpty() else patterns


def with_context_spans(docs: DataFrame, patterns: DataFrame | dict, text_col: str) -> DataFrame:
    """Adds ``_more``: the spans that ``patterns`` find in each text, null where there are none.

    Words that may be identifiers are joined with the patterns, which can be any number, and the
    spans with the documents by a digest of the text.
    """
    if isinstance(patterns, dict):
        return docs.withColumn("_more", F.lit(None).cast(T.ArrayType(SPAN)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                part = part.filter(pa.array(_with_telltale(part)))
                rows = [
                    (digest, s, e, pattern)
                    for digest, text in dict(zip(part.column("digest").to_pylist(), part.column("text").to_pylist())).items()
                    for kind, s, e, around in contexts(text, fixed_spans(text))
                    if kind is None
                    for pattern in around
                ]
                types = {"digest": pa.string(), "start": pa.int32(), "end": pa.int32(), "pattern": pa.string()}
                yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types.values())], names=list(types))

    text = F.col(f"`{text_col}`")
    words = docs.select(F.md5(text).alias("digest"), text.alias("text")).mapInArrow(run, "digest string, start int, end int, pattern string")
    best = words.join(patterns, "pattern").groupBy("digest", "start", "end").agg(F.max("best")["kind"].alias("kind"))
    more = stored(best.groupBy(F.col("digest").alias("_digest")).agg(F.collect_list(F.struct("kind", "start", "end")).alias("_more")))
    return docs.join(more, F.md5(text) == F.col("_digest"), "left").drop("_digest")


def all_spans(text: str, more: list[dict] | None) -> tuple[list[Span], list[Span]]:
    """Fixed-format spans, and these with the spans that context adds."""
    fixed = fixed_spans(text)
    return fixed, sorted(fixed + [(s["kind"], s["start"], s["end"]) for s in more or ()], key=lambda s: (s[1], KINDS.index(s[0])))


def find(docs: DataFrame, patterns: DataFrame | dict, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``fixed`` and ``spans`` (fixed ones and those found by context) per document.

    Spans have kind, start and end in code points, end exclusive. Null texts have none.
    """
    schema = T.StructType().add("id", docs.schema[id_col].dataType).add("fixed", T.ArrayType(SPAN)).add("spans", T.ArrayType(SPAN))

    def column(lists: list[list[Span]]) -> pa.Array:
        flat = [s for spans in lists for s in spans]
        fields = [pa.array([s[k] for s in flat], t) for k, t in enumerate((pa.string(), pa.int32(), pa.int32()))]
        return ragged(pa.StructArray.from_arrays(fields, names=["kind", "start", "end"]), np.array([len(x) for x in lists]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found: list[tuple[list[Span], list[Span]]] = [([], [])] * part.num_rows
                for n in np.flatnonzero(_with_telltale(part)):
                    found[n] = all_spans(part.column("text")[n].as_py(), part.column("_more")[n].as_py())
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), column([f[0] for f in found]), column([f[1] for f in found])], names=["id", "fixed", "spans"]
                )

    thin = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return with_context_spans(thin, patterns, "text").mapInArrow(run, schema)


def redact_text(text: str, spans: list[Span]) -> str:
    """The text with each span, or run of overlapping ones, replaced by the first one's kind in brackets."""
    out, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            out += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redact(docs: DataFrame, patterns: DataFrame | dict, text_col: str = "text") -> DataFrame:
    """The documents with personal data replaced by its kind, all else as it was."""
    docs_columns = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text_col)
            for part in slices(batch, text_col):
                texts, rows = part.column(at), np.flatnonzero(_with_telltale(part.select([at]).rename_columns(["text"])))
                found = part.select([at, part.num_columns - 1]).take(pa.array(rows))
                new = [redact_text(t, all_spans(t, more)[1]) for t, more in zip(*(c.to_pylist() for c in found.columns))]
                mask = np.zeros(part.num_rows, bool)
                mask[rows] = True
                new_texts = pc.replace_with_mask(texts, pa.array(mask), pa.array(new, texts.type))
                yield part.set_column(at, part.schema.field(at), new_texts).select(docs_columns)

    return with_context_spans(docs, patterns, text_col).mapInArrow(run, docs.schema)
