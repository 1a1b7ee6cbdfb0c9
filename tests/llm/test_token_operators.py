"""Token counts, token alignment and ranked search against plain versions on small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import pytest

from quarry.llm import alignment, ranked_search, token_counts
from quarry.session import job_dir

DOCS = "doc_id long, text string, n_tokens string, groups string, rank string"
WORDS = "the of river Stones don't stéin größer 東京 42 a,b x|y (see) Unterhaltung señor 🙂 ...".split()
#: Made up to meet the edges of both tokenizers: special strings, odd white space, symbols of their own, and one very long word.
ODD = [
    None, "", " ", "  ", "a ", " a", "a  b", "a\n\n b\t c \n", "<|endoftext|>x <|ENDOFTEXT|><|startoftext|>", "<s> </s> <0x41>", "low▁line ▁",
    "İΑΣ Σ é ́x", "a  b　c", "\x00 \x1c \x7f", "x" * 4000 + "'LL", "  ﻿z",
]


def made_docs(n: int = 50) -> list[tuple]:
    r = random.Random(5)
    rows = [(i, " ".join(r.choices(WORDS, k=r.randint(1, 90))), "x", "x", "x") for i in range(n)]
    return rows + [(100 + i, t, None, None, None) for i, t in enumerate(ODD)] + [rows[0], (None, rows[1][1], None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_docs(), DOCS).repartition(3)


def tokenizer(name: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_token_counts_equal_the_library(spark, docs):
    library = tokenizer("word_bpe_49k.json")
    want = Counter((i, len((t or "").encode()), n := len(library.encode(t or "", add_special_tokens=False)), n > 50) for i, t, *_ in made_docs())
    assert Counter(map(tuple, token_counts.count_tokens(docs, limit=50).collect())) == want
    assert token_counts.count_tokens(docs.limit(0)).count() == 0


def test_merges_follow_rank_not_place():
    merges = token_counts.PairMerges(["b c", "a b", "c d", "a bc"], "")
    assert [merges.count(w) for w in ("", "a", "ab", "abc", "abcd", "cdab", "zz", "abz")] == [0, 1, 1, 1, 2, 2, 2, 2]


def aligned(rows: list[tuple]) -> Counter:
    """Groups and counts from whole encoded texts."""
    from sentencepiece import SentencePieceProcessor

    first, second = tokenizer("byte_bpe_50k.json"), SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    first.encode_special_tokens = True
    symbols = alignment.byte_symbols()
    spell_second = lambda i: bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
    found, links = [], Counter()
    for doc_id, text, *_ in rows:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        spelled = [bytes(symbols[c] for c in first.id_to_token(i)) for i in a], [spell_second(i) for i in b]
        if not text or any(b"".join(s) != (" " + text).encode() for s in spelled):
            found.append((doc_id, 0, 0, [], ""))
            continue
        ends = [[len(b"".join(s[: k + 1])) for k in range(len(s))] for s in spelled]
        groups, pairs, last = [], [], 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            parts = [[i for i, e in zip(ids, side) if last < e <= end] for ids, side in zip((a, b), ends)]
            groups.append("|".join(",".join(map(str, p)) for p in parts))
            pairs.append((parts[0][-1], parts[1][-1]))
            last = end
        links.update(pairs)
        found.append((doc_id, len(a), len(b), pairs, ";".join(groups)))
    highest = {b: max(n for (_, other), n in links.items() if other == b) for _, b in links}
    return Counter((i, g, a, b, len(p), sum(links[x] == highest[x[1]] for x in p), sum(links[x] for x in p)) for i, a, b, p, g in found)


def test_alignment_equals_whole_texts(spark, docs, monkeypatch):
    small = [(i, (t or "")[:600] if t else t, *rest) for i, t, *rest in made_docs()]
    table = spark.createDataFrame(small, DOCS).repartition(3)
    columns = ["id", "groups", "n_first", "n_second", "n_links", "n_best", "count_sum"]
    monkeypatch.setattr(alignment, "SLICE_BYTES", 2000)
    written = alignment.write_runs(table, job_dir(spark, "token-runs", fresh=True))
    got = alignment.credit(written, alignment.count_pairs(written)).select(columns)
    want = aligned(small)
    assert Counter(map(tuple, got.collect())) == want
    digests = alignment.write_runs(table, job_dir(spark, "token-runs", fresh=True), digest=True).selectExpr("explode(groups)").collect()
    assert Counter(r[0] for r in digests) == Counter(hashlib.sha256(w[1].encode()).hexdigest() if w[1] else "" for w in want.elements())
    nothing = alignment.write_runs(table.limit(0), job_dir(spark, "token-runs", fresh=True))
    assert alignment.credit(nothing, alignment.count_pairs(nothing)).count() == 0


def test_runs_merge_in_turns(monkeypatch):
    r = random.Random(3)
    parts = [Counter(r.choices(range(40), k=30)) for _ in range(9)]
    runs = [alignment.pack(*map(lambda x: alignment.np.array(x), zip(*[(k, n, 1) for k, n in sorted(c.items())]))) for c in parts]
    monkeypatch.setattr(alignment, "FAN_IN", 3)
    batch = alignment.pa.RecordBatch.from_pydict({"part": [1] * 9, "run": runs})
    held = alignment._gather(iter([batch]))[1]
    assert len(held) < 3 and dict(alignment.merged(held)) == dict(sum(parts, Counter()))


def scored(rows: list[tuple], query: str | None, k: int) -> list[tuple]:
    word = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    terms = lambda t: word.findall((t or "").encode().lower().decode())
    held = [(i, Counter(terms(t))) for i, t, *_ in rows]
    n, total = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    weight = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
    damped = lambda c: 100 - 75 + 75 * c.total() * n // total
    found = [(sum(weight(t) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * damped(c))) for t in terms(query)), i) for i, c in held if c]
    best = sorted((x for x in found if x[0] > 0), key=lambda x: (-x[0], x[1] is None, x[1] or 0))[:k]
    return [(rank, i, s) for rank, (s, i) in enumerate(best, 1)]


@pytest.mark.parametrize("segment,k", [(1_000_000, 10), (700, 3)])
def test_ranked_search_equals_scoring_all(spark, docs, monkeypatch, segment, k):
    r = random.Random(8)
    queries = [(q, " ".join(r.choices([*WORDS, "absent"], k=r.randint(1, 12)))) for q in range(12)] + [(12, None), (13, "!"), (14, "the the THE river"), (None, "river")]
    monkeypatch.setattr(ranked_search, "SEGMENT_BYTES", segment)
    monkeypatch.setattr(ranked_search, "SHORT", 2 if k == 3 else 16)
    index = ranked_search.build_index(docs, job_dir(spark, "term-index", fresh=True))
    found = ranked_search.search(index, spark.createDataFrame(queries, "item_id long, text string"), k=k).collect()
    got = {q: [] for q, _ in queries}
    for row in sorted(found, key=lambda row: row["rank"]):
        got[row["query"]].append((row["rank"], row["id"], row["score"]))
    assert got == {q: scored(made_docs(), text, k) for q, text in queries}


def test_ranked_search_of_nothing(spark, docs):
    queries = spark.createDataFrame([(1, "river")], "item_id long, text string")
    empty = ranked_search.build_index(docs.limit(0), job_dir(spark, "term-index", fresh=True))
    assert ranked_search.search(empty, queries).count() == 0
    index = ranked_search.build_index(docs, job_dir(spark, "term-index", fresh=True))
    assert ranked_search.search(index, queries.limit(0)).count() == 0
