"""Main text of web pages by a recurrent labeller of their text blocks.

A page becomes the sequence of its text blocks, each described by the tags and names it lies
in and by its words, both hashed. A bidirectional LSTM in numpy reads the whole sequence and
decides for every block whether it belongs to the article. It is trained on pages whose markup
already says so (article, nav, footer and the like); these telltale tags are hidden from it at
random, and blocks under other common names are mixed in, so that it learns from words, place
and neighbours too.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.words import slices

#: Elements whose text is not part of the visible page.
HIDDEN = frozenset("title script style noscript template svg math textarea select option button iframe object canvas".split())
#: Elements that stand inside a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
#: Elements that hold no text themselves. What stands in a head is hidden on its own, so a head without an end tag hides nothing else.
VOID = frozenset("head area base br col embed hr img input link meta param source track wbr".split())
#: Tags and names that mark the article, and those that mark the rest.
ARTICLE = ("article", "main", "content", "post", "entry", "story", "body-text")
OTHER = (
    "nav", "header", "footer", "aside", "form", "menu", "sidebar", "ad", "ads", "advert", "banner", "cookie", "notice", "consent",
    "promo", "related", "share", "social", "newsletter", "subscribe", "comment", "comments", "disqus", "breadcrumb", "pagination",
    "widget", "popup", "legal", "copyright",
)
#: Elements that a start tag ends, if they were opened inside the nearest of the elements named second.
ENDS = {
    "li": (("li",), ("ul", "ol", "menu")), **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("tr", "table"))), "tr": (("tr",), ("table",)),
    **dict.fromkeys(("thead", "tbody", "tfoot"), (("thead", "tbody", "tfoot"), ("table",))),
}
PATH, WORDS, HIDDEN_UNITS = 128, 32, 16
INPUTS = PATH + WORDS + 3

Block = tuple[tuple[str, ...], str]


class _Blocks(HTMLParser):
    """Collects text blocks with the names of the containers around them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        #: Open containers with the names of all around them, each once, the nearest last.
        self.open: list[tuple[str, tuple[str, ...]]] = []
        #: Where in ``open`` each tag stands.
        self.places: dict[str, list[int]] = defaultdict(list)
        self.text: list[str] = []
        self.hidden: str | None = None
        #: Elements opened inside a hidden option.
        self.inside: list[str] = []

    def flush(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text = []
        if text:
            self.blocks.append((self.open[-1][1] if self.open else (), text))

    def last(self, tags: tuple[str, ...]) -> int:
        """Where the innermost open container with one of these tags stands, or -1."""
        return max(self.places[t][-1] if self.places[t] else -1 for t in tags)

    def close_from(self, place: int) -> None:
        while len(self.open) > place:
            self.places[self.open.pop()[0]].pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.hidden == "option" and tag not in VOID:
            # The next option ends this one.
            self.inside = [] if tag == "option" else [*self.inside, tag]
        if self.hidden:
            return
        if tag in HIDDEN:
            self.hidden, self.inside = tag, []
        elif tag in INLINE:
            if tag == "br":
                self.text.append(" ")
        else:
            self.flush()
            if tag not in VOID:
                if self.open and self.open[-1][0] == "p":
                    self.close_from(len(self.open) - 1)
                if tag in ENDS and (place := self.last(ENDS[tag][0])) > self.last(ENDS[tag][1]):
                    self.close_from(place)
                named = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
                own = dict.fromkeys((tag, *named.replace("-", " ").replace("_", " ").split()))
                around = self.open[-1][1] if self.open else ()
                self.places[tag].append(len(self.open))
                self.open.append((tag, (*(n for n in around if n not in own), *own)))

    def handle_endtag(self, tag: str) -> None:
        if self.hidden == "option" and tag != "option":
            if tag in self.inside:
                del self.inside[len(self.inside) - 1 - self.inside[::-1].index(tag) :]
                return
            # The end of the element around an option ends the option too.
            self.hidden = None
        if self.hidden:
            self.hidden = None if tag == self.hidden else self.hidden
        elif tag not in INLINE:
            self.flush()
            if (place := self.last((tag,))) >= 0:
                self.close_from(place)

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.text.append(data)


def text_blocks(html: str) -> list[Block]:
    """Text blocks of a page in order, white space collapsed and character references decoded."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.flush()
    return parser.blocks


def describe(blocks: list[Block]) -> np.ndarray:
    """One row of inputs per block: hashed container names, far ones weaker, hashed words, length and shape."""
    paths: dict[tuple[str, ...], np.ndarray] = {}
    x = np.zeros((len(blocks), INPUTS), np.float32)
    for n, (names, text) in enumerate(blocks):
        if names not in paths:
            paths[names] = np.zeros(PATH, np.float32)
            for far in range(len(names), 0, -1):
                paths[names][crc32(names[-far].encode()) % PATH] = (1 + far / 16) ** -0.5
        x[n, :PATH] = paths[names]
        words = text.split(" ")
        hashed = np.bincount([crc32(w.lower().encode()) % WORDS for w in words], minlength=WORDS)
        x[n, PATH : PATH + WORDS] = hashed / np.sqrt((hashed**2).sum())
        x[n, -3:] = np.log1p(len(words)) / 5, text[-1] in ".!?", n / len(blocks)
    return x


def known_label(names: tuple[str, ...]) -> int | None:
    """1 inside an article, 0 inside a part that is never one, None where the markup doesn't say."""
    marks = [name in ARTICLE for name in names if name in ARTICLE or name in OTHER]
    return int(all(marks)) if marks else None


class Labeller:
    """A bidirectional LSTM with one output per step."""

    def __init__(self, seed: int = 42) -> None:
        random = np.random.default_rng(seed)
        h = HIDDEN_UNITS
        make = lambda *shape: (random.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.weights = {}
        for way in ("forth", "back"):
            self.weights |= {f"{way}_x": make(INPUTS, 4 * h), f"{way}_h": make(h, 4 * h), f"{way}_b": np.zeros(4 * h, np.float32)}
            self.weights[f"{way}_b"][h : 2 * h] = 1
        self.weights |= {"out": make(2 * h + INPUTS, 1)[:, 0], "out_b": np.zeros(1, np.float32)}

    def _read(self, x: np.ndarray, mask: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """States of one direction for a batch of sequences (steps x pages x inputs); padding leaves a state as it is."""
        w_h, h = self.weights[f"{way}_h"], HIDDEN_UNITS
        inputs = x @ self.weights[f"{way}_x"] + self.weights[f"{way}_b"]
        state, cell = np.zeros((x.shape[1], h), np.float32), np.zeros((x.shape[1], h), np.float32)
        states, trace = np.zeros((*x.shape[:2], h), np.float32), []
        for t in range(len(x)) if way == "forth" else reversed(range(len(x))):
            gates = inputs[t] + state @ w_h
            i, f, o = (1 / (1 + np.exp(-gates[:, k * h : (k + 1) * h])) for k in (0, 1, 2))
            g = np.tanh(gates[:, 3 * h :])
            on = mask[t][:, None]
            new = np.where(on, f * cell + i * g, cell)
            squashed = np.tanh(new)
            trace.append((t, i, f, o, g, cell, squashed, state, on))
            cell, state = new, np.where(on, o * squashed, state)
            states[t] = state
        return states, trace

    def scores(self, x: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, tuple]:
        forth, back = self._read(x, mask, "forth"), self._read(x, mask, "back")
        seen = np.concatenate([forth[0], back[0], x], axis=2)
        return 1 / (1 + np.exp(-(seen @ self.weights["out"] + self.weights["out_b"]))), (seen, forth[1], back[1])

    def gradients(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy, by backpropagation through time."""
        p, (seen, forth, back) = self.scores(x, mask)
        error = ((p - y) * mask / mask.sum()).astype(np.float32)
        grads = {"out": np.einsum("tp,tpk->k", error, seen), "out_b": error.sum(keepdims=True)[0]}
        h = HIDDEN_UNITS
        for k, (way, trace) in enumerate((("forth", forth), ("back", back))):
            w_h = self.weights[f"{way}_h"]
            inward = error[:, :, None] * self.weights["out"][k * h : (k + 1) * h]
            d_gates = np.zeros((*x.shape[:2], 4 * h), np.float32)
            d_h, d_state, d_cell = np.zeros_like(w_h), np.zeros((x.shape[1], h), np.float32), np.zeros((x.shape[1], h), np.float32)
            for t, i, f, o, g, cell, squashed, state, on in reversed(trace):
                d = d_state + inward[t]
                d_new = np.where(on, d * o * (1 - squashed**2), 0) + d_cell
                step = np.concatenate([d_new * g * i * (1 - i), d_new * cell * f * (1 - f), d * squashed * o * (1 - o), d_new * i * (1 - g**2)], axis=1)
                step = np.where(on, step, 0)
                d_gates[t] = step
                d_h += state.T @ step
                d_state = np.where(on, 0, d) + step @ w_h.T
                d_cell = np.where(on, d_new * f, d_new)
            grads |= {f"{way}_x": np.einsum("tpi,tpg->ig", x, d_gates), f"{way}_h": d_h, f"{way}_b": d_gates.sum(axis=(0, 1))}
        return grads

    def label(self, pages: list[np.ndarray], room: int = 20_000) -> list[np.ndarray]:
        """Whether each block of each page belongs to the article; at most ``room`` steps of padded pages at once."""
        out: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        order = sorted((n for n in range(len(pages)) if len(pages[n])), key=lambda n: len(pages[n]))
        while order:
            width = max(1, room // len(pages[order[-1]]))
            some, order = order[-width:], order[:-width]
            p, _ = self.scores(*padded([pages[n] for n in some]))
            for k, n in enumerate(some):
                out[n] = p[: len(pages[n]), k] >= 0.5
        return out


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sequences as one array of steps x pages x inputs, and which steps are real."""
    lengths = np.array([len(p) for p in pages])
    x = np.zeros((lengths.max(), len(pages), pages[0].shape[1]), np.float32)
    for n, page in enumerate(pages):
        x[: len(page), n] = page
    return x, np.arange(lengths.max())[:, None] < lengths


def examples(pages: list[list[Block]], seed: int = 42) -> list[tuple[np.ndarray, np.ndarray]]:
    """Training sequences with labels from pages whose markup tells the article from the rest.

    Article marks are replaced by others of the same meaning or left out; blocks from other
    pages are put in under names of parts that aren't the article.
    """
    random = np.random.default_rng(seed)
    texts = [text for blocks in pages for _, text in blocks]
    out = []
    for blocks in pages:
        labelled = [(names, text, known_label(names)) for names, text in blocks]
        if not any(y == 1 for _, _, y in labelled):
            continue
        mark = [("article",), (), *((a,) for a in ARTICLE)][random.integers(2 + len(ARTICLE))]
        made: list[tuple[tuple[str, ...], str, int]] = []
        for names, text, y in labelled:
            if y == 1:
                names = tuple(n for name in names for n in (mark if name in ARTICLE else (name,)))
            made.append((names, text, y or 0))
        for _ in range(random.integers(0, 4)):
            at = int(random.integers(0, len(made) + 1))
            inside = made[at - 1][0] if at and made[at - 1][2] else ("body",)
            name, tag = OTHER[random.integers(len(OTHER))], ("p", "li", "h2")[random.integers(3)]
            more = [((*inside, "div", name, tag), texts[random.integers(len(texts))], 0) for _ in range(random.integers(1, 4))]
            made[at:at] = more
        out.append((describe([(n, t) for n, t, _ in made]), np.array([y for _, _, y in made], np.float32)))
    return out


def sample_pages(pages: DataFrame, html_col: str, key_col: str, sample: int, longest: int, seed: int) -> list[str]:
    """The markup of at most ``sample`` pages of up to ``longest`` characters, those with the lowest hashes of key and seed.

    Hashes alone decide, and only markup of the chosen pages leaves its task. Rows that share a key give one page.
    """
    hashed = pages.where(F.length(html_col) <= longest).select(F.xxhash64(F.lit(seed), key_col).alias("h"), F.col(html_col).alias("html"))
    chosen = hashed.select("h").distinct().orderBy("h").limit(sample)
    rows = hashed.join(F.broadcast(chosen), "h").groupBy("h").agg(F.min("html").alias("html")).collect()
    return [r["html"] for r in sorted(rows, key=lambda r: r["h"])]


def train(pages: DataFrame, html_col: str = "html", key_col: str = "page_id", sample: int = 800, longest: int = 100_000, epochs: int = 12, seed: int = 42) -> Labeller:
    """Fit the labeller on at most ``sample`` pages, picked by hash among those of up to ``longest`` characters.

    Without any page whose markup names its article, a made-up one is learned from.
    """
    picked = sample_pages(pages, html_col, key_col, sample, longest, seed)
    plain = [(("html", "body", "nav", "li"), "Home"), (("html", "body", "article", "p"), "Some words."), (("html", "body", "footer"), "Imprint")]
    known = examples([b for html in picked if (b := text_blocks(html))], seed) or examples([plain] * 64, seed)
    random, model = np.random.default_rng(seed), Labeller(seed)
    first = {k: np.zeros_like(w) for k, w in model.weights.items()}
    second = {k: np.zeros_like(w) for k, w in model.weights.items()}
    step = 0
    for _ in range(epochs):
        order = sorted(random.permutation(len(known)), key=lambda n: len(known[n][0]))
        batches = [order[k : k + 16] for k in range(0, len(order), 16)]
        for b in random.permutation(len(batches)):
            x, mask = padded([known[n][0] for n in batches[b]])
            y = padded([known[n][1][:, None] for n in batches[b]])[0][:, :, 0]
            step += 1
            for k, g in model.gradients(x, mask, y).items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                pace = 0.01 * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                model.weights[k] = (model.weights[k] - pace * first[k] / (np.sqrt(second[k]) + 1e-8)).astype(np.float32)
    return model


def main_text(pages: DataFrame, model: Labeller, html_col: str = "html", name: str = "text") -> DataFrame:
    """The pages with ``name``, the blocks of the article joined by newlines, in place of the markup.

    Null and empty pages, and pages without an article, have an empty text.
    """
    sent = pages.sparkSession.sparkContext.broadcast(model)
    rest = [c for c in pages.columns if c not in (html_col, name)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, html_col):
                blocks = [text_blocks(html or "") for html in part.column(html_col).to_pylist()]
                kept = sent.value.label([describe(b) for b in blocks])
                texts = ["\n".join(t for (_, t), k in zip(b, keep) if k) for b, keep in zip(blocks, kept)]
                yield pa.RecordBatch.from_arrays([*[part.column(c) for c in rest], pa.array(texts, pa.string())], names=[*rest, name])

    schema = T.StructType([*[pages.schema[c] for c in rest], T.StructField(name, T.StringType())])
    return pages.select(*rest, html_col).mapInArrow(run, schema)
