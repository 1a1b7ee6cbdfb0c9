"""Secrets: fixed formats, and strings of the same make found by automata learned from them.

Values found in fixed formats are the labelled credentials, grouped into formats by their kind and the
character classes they use. Spark counts the prefixes of each format; states of that prefix tree whose
continuations are statistically alike are merged, which turns the tree into a small probabilistic automaton
with loops, whose chances are then counted over every character of every credential. All other strings of the
corpus teach a model of ordinary strings. Any string, short or long, is a secret when it is far likelier to be
one more credential of a known format than one more ordinary string.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.words import ragged, slices, text_bytes
from quarry.session import checkpoint

#: Kinds in the order that ties on a start are sorted by.
KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Bytes of which a text with an assignment or a mixed string has at least one.
TELLTALE = np.isin(np.arange(256), [*range(48, 58), 58, 61])
#: Character classes: digits, hexadecimal letters, other letters by case, and signs.
CLASSES = str.maketrans(
    {**{c: "0" for c in "0123456789"}, **{c: "a" for c in "abcdef"}, **{c: "z" for c in "ghijklmnopqrstuvwxyz"},
     **{c: "Z" for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}, **{c: "+" for c in "+/_.=-"}}
)
SYMBOLS = "0azZ+"
#: The class of every byte, 5 for those outside the strings of a text.
CLASS_OF = np.full(256, len(SYMBOLS), np.int16)
for _byte in b"+-./0123456789=ABCDEFGHIJKLMNOPQRSTUVWXYZ_abcdefghijklmnopqrstuvwxyz":
    CLASS_OF[_byte] = SYMBOLS.index(chr(_byte).translate(CLASSES))
#: Lengths are counted one by one up to here, and together beyond.
LENGTHS = 256

Span = tuple[str, int, int]


def fixed_spans(text: str) -> list[tuple[str, int, int, str]]:
    """Leftmost matches of each fixed format as (kind, start, end, value), sorted by start and kind."""
    found = [("assign", m.start(), m.end(), m[1]) for m in ASSIGN.finditer(text) if len(m[1]) >= 6] if ":" in text or "=" in text else []
    found += [("access", m.start(), m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 20] if "AKIA" in text else []
    found += [("hex", m.start(), m.end(), m[0]) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


class Strings:
    """All runs of letters, digits and the signs +/_.=- in a batch of texts, without a full stop at their end.

    ``start`` and ``end`` are byte offsets into the joined texts; ``context`` and ``next`` give for each of their
    characters the classes of the three before it, as one number, and its own.
    """

    def __init__(self, data: np.ndarray):
        c = CLASS_OF[data]
        c[:-1][(data[:-1] == 46) & (c[1:] == 5)] = 5
        one, two, three = (np.concatenate([np.full(k, 5, np.int16), c[: len(c) - k]]) for k in (1, 2, 3))
        two[one == 5] = 5
        three[two == 5] = 5
        inside = c < 5
        self.start, self.end = np.flatnonzero(inside & (one == 5)), np.flatnonzero(~inside & (one < 5))
        self.context, self.next = (three * 36 + two * 6 + one)[inside], c[inside]
        self.length = self.end - self.start


@dataclass
class Ordinary:
    """How likely ordinary strings are: chances of a class after the three before it, and of each length."""

    weight: np.ndarray
    length: np.ndarray
    total: int

    @classmethod
    def of(cls, after: np.ndarray, lengths: np.ndarray) -> Ordinary:
        after = after.reshape(216, 5) + 0.05
        return cls(np.log(after / after.sum(axis=1, keepdims=True)), length_chances(lengths), int(lengths.sum()))

    def scores(self, strings: Strings) -> np.ndarray:
        """Log-likelihood of every string."""
        total = np.concatenate([[0.0], np.cumsum(self.weight[strings.context, strings.next])])
        edge = np.concatenate([[0], np.cumsum(strings.length)])
        return np.diff(total[edge]) + self.length[np.minimum(strings.length, LENGTHS)]


def length_chances(counts: np.ndarray) -> np.ndarray:
    """Log-probability of each length, with a small chance for those not seen."""
    counts = counts + 0.1 / LENGTHS
    return np.log(counts / counts.sum())


@dataclass
class Automaton:
    """Next-state and log-probability tables over character classes, chances of each length, and the credentials it stands for."""

    step: np.ndarray
    weight: np.ndarray
    length: np.ndarray = field(default_factory=lambda: np.zeros(LENGTHS + 1))
    total: int = 0

    def states(self, classes: str) -> tuple[list[int], list[int]]:
        """The state before each character, and the character's class number."""
        state, path, step = 0, [], self.step.tolist()
        numbers = [SYMBOLS.index(c) for c in classes]
        for k in numbers:
            path.append(state)
            state = step[state][k]
        return path, numbers

    def score(self, classes: str) -> float:
        """Log-likelihood of a string."""
        path, numbers = self.states(classes)
        return float(self.weight[path, numbers].sum() + self.length[min(len(classes), LENGTHS)])


@dataclass
class _Node:
    counts: dict[str, float] = field(default_factory=lambda: defaultdict(float))
    next: dict[str, int] = field(default_factory=dict)


def infer(prefixes: dict[str, dict[str, int]], alpha: float = 0.01) -> Automaton:
    """Merge the states of a prefix tree that can't be told apart.

    ``prefixes`` gives for each kept prefix how often each class follows it. A state is merged
    into the first settled one whose frequencies differ by less than the Hoeffding bound at
    ``alpha``, and so are the states that both lead to. Continuations that were too rare to keep
    stay in the state they come from.
    """
    nodes: dict[str, _Node] = {}
    for prefix, follow in prefixes.items():
        nodes[prefix] = _Node(defaultdict(float, follow))
    merged: dict[str, str] = {}

    def find(p: str) -> str:
        while p in merged:
            p = merged[p]
        return p

    def child(p: str, c: str) -> str | None:
        """The state after class ``c``, looked up through the merges."""
        q = links.get((p, c))
        return find(q) if q is not None else None

    links = {(p[:-1], p[-1]): p for p in nodes if p and p[:-1] in nodes}

    def alike(p: str, q: str) -> bool:
        pairs, seen = [(p, q)], set()
        while pairs:
            a, b = pairs.pop()
            if a == b or (a, b) in seen:
                continue
            seen.add((a, b))
            n, m = sum(nodes[a].counts.values()), sum(nodes[b].counts.values())
            if n and m:
                bound = math.sqrt(0.5 * math.log(2 / alpha)) * (1 / math.sqrt(n) + 1 / math.sqrt(m))
                if any(abs(nodes[a].counts[c] / n - nodes[b].counts[c] / m) > bound for c in SYMBOLS):
                    return False
            pairs += [(x, y) for c in SYMBOLS if (x := child(a, c)) is not None and (y := child(b, c)) is not None]
        return True

    def fold(p: str, into: str) -> None:
        pairs = [(p, into)]
        while pairs:
            a, b = map(find, pairs.pop())
            if a == b:
                continue
            merged[a] = b
            for c in SYMBOLS:
                nodes[b].counts[c] += nodes[a].counts[c]
                x, y = links.get((a, c)), links.get((b, c))
                if x is not None and y is not None:
                    pairs.append((x, y))
                elif x is not None:
                    links[b, c] = x

    settled: list[str] = []
    for p in sorted(nodes, key=lambda p: (len(p), p)):
        if p in merged:
            continue
        target = next((q for q in settled if alike(p, q)), None)
        if target is None:
            settled.append(p)
        else:
            fold(p, target)
    settled = [p for p in settled if p not in merged] or [""]
    number = {p: n for n, p in enumerate(settled)}
    step, weight = np.zeros((len(settled), len(SYMBOLS)), np.int64), np.zeros((len(settled), len(SYMBOLS)))
    for p, n in number.items():
        counts = nodes[p].counts if p in nodes else {}
        total = sum(counts.values())
        for k, c in enumerate(SYMBOLS):
            after = child(p, c)
            step[n, k] = number.get(after, n) if after is not None else n
            weight[n, k] = math.log((counts.get(c, 0) + 0.01) / (total + 0.01 * len(SYMBOLS)))
    return Automaton(step, weight)


def credentials(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Labelled credentials of a corpus: ``kind``, ``classes`` (their character classes) and how often that occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = [
                    (s[0], s[3].translate(CLASSES))
                    for text in part.column("text").take(pa.array(worth_reading(part))).to_pylist()
                    for s in fixed_spans(text)
                ]
                yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.string()) for k in (0, 1)], names=["kind", "classes"])

    found = docs.select(F.col(text_col).alias("text")).mapInArrow(run, "kind string, classes string")
    return found.groupBy("kind", "classes").agg(F.count(F.lit(1)).alias("n"))


def ordinary_strings(docs: DataFrame, text_col: str = "text") -> Ordinary:
    """The model of all strings outside fixed formats. Each task sends one table of counts, whose size is fixed."""
    cells = 216 * 5

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(cells + LENGTHS + 1, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                texts, rows, cut = part.column("text"), [], []
                for n in worth_reading(part).tolist():
                    text = texts[n].as_py()
                    if spans := fixed_spans(text):
                        rows.append(n)
                        cut.append(_without(text, spans))
                mask = np.zeros(len(texts), bool)
                mask[rows] = True
                strings = Strings(text_bytes(pc.replace_with_mask(texts, pa.array(mask), pa.array(cut, texts.type)))[0])
                counts[:cells] += np.bincount(strings.context.astype(np.int64) * 5 + strings.next, minlength=cells)
                counts[cells:] += np.bincount(np.minimum(strings.length, LENGTHS), minlength=LENGTHS + 1)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], names=["cell", "n"])

    counted = docs.select(F.col(text_col).alias("text")).mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(cells + LENGTHS + 1)
    counts[counted.column("cell").to_numpy()] = counted.column("n").to_numpy()
    return Ordinary.of(counts[:cells], counts[cells:])


def _without(text: str, spans: list[tuple[str, int, int, str]]) -> str:
    """The text with a space in place of each span."""
    parts, at = [], 0
    for _, start, end, _ in spans:
        parts.append(text[at : max(at, start)])
        at = max(at, end)
    return " ".join([*parts, text[at:]])


def learn(labelled: DataFrame, depth: int = 32, one_in: int = 500, least: int = 20) -> dict[str, Automaton]:
    """One automaton for each format: a kind of credential and the character classes it uses, as in ``hex:0a``.

    States come from prefixes of up to ``depth`` characters that at least one in ``one_in`` of the format's own
    credentials have, which holds a tree to ``depth`` x ``one_in`` states at any corpus size. Formats of fewer than ``least``
    credentials teach nothing.
    """
    used = F.array_join(F.array_sort(F.array_distinct(F.split("classes", ""))), "")
    labelled = checkpoint(labelled.withColumn("format", F.concat_ws(":", "kind", used)))
    total = labelled.groupBy("format").agg(F.sum("n").alias("total")).where(F.col("total") >= least)
    at = labelled.select("format", "classes", "n", F.explode(F.sequence(F.lit(0), F.least(F.length("classes") - 1, F.lit(depth)))).alias("at"))
    follow = at.groupBy("format", F.expr("substring(classes, 1, at)").alias("prefix"), F.expr("substring(classes, at + 1, 1)").alias("next")).agg(F.sum("n").alias("n"))
    size = follow.groupBy("format", "prefix").agg(F.sum("n").alias("size")).join(total, "format").where(F.col("size") * one_in >= F.col("total"))
    trees: dict[str, dict[str, dict[str, int]]] = defaultdict(lambda: defaultdict(dict))
    for row in follow.join(size, ["format", "prefix"]).select("format", "prefix", "next", "n").toLocalIterator():
        trees[row[0]][row[1]][row[2]] = row[3]
    automata = {name: infer(tree) for name, tree in trees.items()}
    _count_all_characters(labelled, automata)
    return automata


def _count_all_characters(labelled: DataFrame, automata: dict[str, Automaton]) -> None:
    """Set the chances of classes and lengths from whole credentials, which walk through the states of their format."""
    sent = labelled.sparkSession.sparkContext.broadcast(automata)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, int, int], int] = defaultdict(int)
        for batch in batches:
            for name, classes, n in zip(*(batch.column(c).to_pylist() for c in ("format", "classes", "n"))):
                if name in sent.value:
                    for state, k in zip(*sent.value[name].states(classes)):
                        counts[name, state, k] += n
                    # Lengths are counted as classes of no state.
                    counts[name, -1, min(len(classes), LENGTHS)] += n
        columns = [*zip(*[(*key, n) for key, n in counts.items()])] or [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), *[pa.int64()] * 3))], names=["format", "state", "k", "n"])

    counted = labelled.select("format", "classes", "n").mapInArrow(run, "format string, state long, k long, n long")
    weights = {name: np.full(a.weight.shape, 0.01) for name, a in automata.items()}
    lengths = {name: np.zeros(LENGTHS + 1) for name in automata}
    for name, state, k, n in counted.groupBy("format", "state", "k").agg(F.sum("n")).collect():
        if state < 0:
            lengths[name][k] = n
        else:
            weights[name][state, k] += n
    for name, a in automata.items():
        a.weight = np.log(weights[name] / weights[name].sum(axis=1, keepdims=True))
        a.length, a.total = length_chances(lengths[name]), int(lengths[name].sum())


def worth_reading(part: pa.RecordBatch) -> np.ndarray:
    """Numbers of the rows whose text can hold a secret."""
    data, offsets = text_bytes(part.column("text"))
    at = np.searchsorted(np.flatnonzero(TELLTALE[data]), offsets)
    return np.flatnonzero((at[1:] > at[:-1]) | _has_letters_only_secret(data, offsets))


def _has_letters_only_secret(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Texts with AKIA or with 24 hexadecimal letters in a row, which need no digit."""
    start = np.flatnonzero((data[:-3] == 65) & (data[1:-2] == 75) & (data[2:-1] == 73) & (data[3:] == 65)) if len(data) > 3 else np.zeros(0, np.int64)
    other = np.flatnonzero((data < 97) | (data > 102))
    run = other[1:][np.diff(other) > 24] - 1
    found = np.zeros(len(offsets) - 1, bool)
    found[np.searchsorted(offsets, np.concatenate([start, run]), side="right") - 1] = True
    return found


class Judge:
    """Finds the strings of a text that are likelier credentials than ordinary strings."""

    def __init__(self, automata: dict[str, Automaton], ordinary: Ordinary, odds: float):
        self.automata, self.ordinary = automata, ordinary
        #: What a format's likelihood must exceed the ordinary one by: its rarity, and the wanted odds.
        self.margin = {name: math.log(odds * max(ordinary.total, 1) / a.total) for name, a in automata.items()}
        self.known: dict[str, tuple[float, str]] = {}

    def best(self, classes: str) -> tuple[float, str]:
        """The highest likelihood of a credential with these classes, less its margin, and its kind."""
        if classes not in self.known:
            if len(self.known) > 100_000:
                self.known.clear()
            self.known[classes] = max((a.score(classes) - self.margin[name], name.split(":")[0]) for name, a in self.automata.items())
        return self.known[classes]

    def secrets(self, data: np.ndarray) -> Iterator[tuple[int, int, str]]:
        """Start and end in bytes, and kind, of the strings in joined texts that are secrets."""
        if not self.automata:
            return
        strings = Strings(data)
        score = self.ordinary.scores(strings)
        # No likelihood exceeds 1, so strings that are ordinary enough need no automaton.
        for n in np.flatnonzero(score < -min(self.margin.values())).tolist():
            start, end = int(strings.start[n]), int(strings.end[n])
            best, kind = self.best(data[start:end].tobytes().decode().translate(CLASSES))
            if best > score[n]:
                yield start, end, kind


def find(
    docs: DataFrame, automata: dict[str, Automaton], ordinary: Ordinary, odds: float = 100.0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id``, ``fixed`` and ``spans`` (fixed ones and other secrets) per document.

    A string outside the fixed spans is a secret if it is ``odds`` times likelier a credential than not, given how many
    credentials and ordinary strings the corpus has. Spans have kind, start and end in code points, end exclusive. Null texts have none.
    """
    span = T.StructType().add("kind", T.StringType()).add("start", T.IntegerType()).add("end", T.IntegerType())
    schema = T.StructType().add("id", docs.schema[id_col].dataType).add("fixed", T.ArrayType(span)).add("spans", T.ArrayType(span))
    sent = docs.sparkSession.sparkContext.broadcast((automata, ordinary))

    def column(lists: list[list[Span]]) -> pa.Array:
        flat = [s for spans in lists for s in spans]
        fields = [pa.array([s[k] for s in flat], t) for k, t in enumerate((pa.string(), pa.int32(), pa.int32()))]
        return ragged(pa.StructArray.from_arrays(fields, names=["kind", "start", "end"]), np.array([len(x) for x in lists]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = Judge(*sent.value, odds)
        for batch in batches:
            for part in slices(batch, "text"):
                fixed: list[list[Span]] = [[] for _ in range(part.num_rows)]
                for n in worth_reading(part).tolist():
                    fixed[n] = [s[:3] for s in fixed_spans(part.column("text")[n].as_py())]
                spans = [list(s) for s in fixed]
                data, offsets = text_bytes(part.column("text"))
                for start, end, kind in judge.secrets(data):
                    n = int(np.searchsorted(offsets, start, side="right")) - 1
                    first = len(data[offsets[n] : start].tobytes().decode())
                    last = first + end - start
                    if all(last <= s or e <= first for _, s, e in fixed[n]):
                        spans[n].append((kind, first, last))
                spans = [sorted(s, key=lambda s: (s[1], KINDS.index(s[0]))) for s in spans]
                yield pa.RecordBatch.from_arrays([part.column("id"), column(fixed), column(spans)], names=["id", "fixed", "spans"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, schema)
