"""Corpus operators against brute-force versions on small made-up rows, odd ones included."""

from __future__ import annotations

import glob
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from quarry.llm import (
    credentials, decontaminate, fertility, html_blocks, identifiers, mixing, quality, ranked_search, revisits, simhash,
    url_filter,
)
from quarry.llm.components import connected_components
from quarry.session import SEGMENT_ROWS, job_dir

DOCS = "doc_id long, text string, lang string, source string, copies string"
WORDS = [a + b for a in "ka lo mi nu ré so".split() for b in "ta vi ren Dol mar ßen".split()]


def made_docs(n: int = 60, seed: int = 1) -> list[tuple]:
    """Random texts with near copies, a repeated row, a null and empty texts, and a null id."""
    r = random.Random(seed)
    rows = [(i, " ".join(r.choices(WORDS, k=r.randint(1, 120))), "en", f"s{i % 3}", "x") for i in range(n)]
    rows += [(100 + i, rows[i][1] + " " + r.choice(WORDS), "en", None, "x") for i in range(10)]
    return rows + [rows[3], (200, None, None, None, None), (201, "", "en", "s1", "x"), (202, "", "en", "s1", "x"), (None, rows[5][1], None, "s2", None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_docs(), DOCS).repartition(3)


@pytest.mark.parametrize("operator", [decontaminate, ranked_search])
def test_index_is_read_a_few_segments_at_a_time(spark, docs, monkeypatch, operator):
    monkeypatch.setattr(operator, "SEGMENT_BYTES", 300)
    path = job_dir(spark, "small-segments", fresh=True)
    index = operator.build_index(docs.coalesce(1), path)
    groups = [pq.ParquetFile(f).metadata for f in glob.glob(os.path.join(path, "*.parquet"))]
    rows = [m.row_group(n).num_rows for m in groups for n in range(m.num_row_groups)]
    assert sum(rows) == index.count() > 2 * SEGMENT_ROWS and max(rows) <= SEGMENT_ROWS


def lowered(text):
    return (text or "").encode().lower().decode()


def test_phrases_equal_brute_force(spark, docs):
    rows = made_docs()
    r = random.Random(2)
    items = [(k, " ".join(rows[k][1].split()[:r.randint(2, 30)]).upper() + "!") for k in range(0, 40, 4)] + [(90, None), (91, "?"), (92, "absent word")]
    queries = spark.createDataFrame(items, "item_id long, text string")
    index = decontaminate.build_index(docs, job_dir(spark, "token-index", fresh=True))
    got = Counter((r["id"], r["n_words"], r["n_hit"], tuple(sorted(r["items"]))) for r in decontaminate.search(index, queries, window=5).collect())
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = [(k, w[a : a + 5]) for k, t in items if (w := word.findall(lowered(t))) for a in range(max(1, len(w) - 4))]
    want = Counter()
    for doc_id, text, *_ in rows:
        words = word.findall(lowered(text))
        hit, found = set(), set()
        for k, w in windows:
            for a in range(len(words) - len(w) + 1):
                if words[a : a + len(w)] == w:
                    hit |= set(range(a, a + len(w)))
                    found.add(k)
        want[doc_id, len(words), len(hit), tuple(sorted(found))] += 1
    assert got == want


def test_phrase_blocks_and_proximity(spark, docs, monkeypatch):
    queries = spark.createDataFrame([(k, made_docs()[k][1]) for k in range(12)], "item_id long, text string")
    index = decontaminate.build_index(docs, job_dir(spark, "token-index", fresh=True))
    columns = ["id", "n_words", "n_hit", F.array_sort("items"), F.array_sort("near_items"), F.array_sort("spans")]
    whole = sorted(map(str, decontaminate.search(index, queries).select(columns).collect()))
    monkeypatch.setattr(decontaminate, "BLOCK_WORDS", 100)
    assert sorted(map(str, decontaminate.search(index, queries).select(columns).collect())) == whole
    near = spark.createDataFrame([(1, "alpha beta gamma")], "item_id long, text string")
    texts = spark.createDataFrame([(1, "gamma x alpha y beta"), (2, "alpha " + "x " * 30 + "beta gamma"), (3, "alpha beta"), (4, "gamma")], "doc_id long, text string").coalesce(1)
    found = decontaminate.search(decontaminate.build_index(texts, job_dir(spark, "token-index", fresh=True)), near, reach=5)
    assert {r["id"] for r in found.collect() if r["near_items"]} == {1}


def test_proximity_of_any_window(spark):
    item = [f"w{k}" for k in range(25)]
    texts = [(a, " ".join(reversed(item[a : a + 13]))) for a in range(13)] + [(50, " ".join(item[13:]))]
    index = decontaminate.build_index(spark.createDataFrame(texts, "doc_id long, text string"), job_dir(spark, "token-index", fresh=True))
    found = decontaminate.search(index, spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")).collect()
    assert {r["id"]: (r["items"], r["near_items"]) for r in found} == {**{a: ([], [1]) for a in range(13)}, 50: ([], [])}


def test_simhash_groups_equal_all_pairs(docs):
    prints = {}
    for doc_id, text, *_ in made_docs():
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + 4]), 42) for k in range(max(1, len(words) - 3))] if words else []
        prints[doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == len(made_docs())
    for row in got:
        assert row["fingerprint"] % (1 << 64) == prints[row["id"]]
        group, grown = {row["id"]}, True
        while grown:
            more = {k for k, f in prints.items() if any((f ^ prints[g]).bit_count() <= 4 for g in group)}
            grown, group = more != group, more
        assert row["component"] == min(k for k in group if k is not None)


def test_bit_sliced_pairs_equal_popcount():
    r = np.random.default_rng(3)
    value = r.integers(0, 1 << 63, 300, dtype=np.uint64)
    value[100:] = value[:200] ^ (np.uint64(1) << r.integers(0, 63, 200, dtype=np.uint64))
    ends = np.repeat([130, 300], [130, 170])
    for radius in (0, 1, 4, 7):
        got = {(a, b) for i, j in simhash.near_pairs(value, ends, radius) for a, b in zip(i.tolist(), j.tolist())}
        assert got == {(a, b) for a in range(300) for b in range(a + 1, ends[a]) if int(value[a] ^ value[b]).bit_count() <= radius}


def test_components_of_chains_and_stars(spark):
    edges = [(k + 1, k) for k in range(1, 40)] + [(100, k) for k in range(101, 150)] + [(7, 7), (None, 3)]
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{k: 1 for k in range(2, 41)}, **{k: 100 for k in range(101, 150)}}


def test_mix_meets_targets(spark, docs):
    size = mixing.word_count(F.col("text"))
    got = mixing.mix(docs, size).collect()
    assert len(got) == len(made_docs())
    total = sum(r["size"] for r in got)
    sources = {r["source"]: (r["source_size"], r["target"]) for r in got}
    assert sum(t for _, t in sources.values()) == pytest.approx(total)
    for source, (source_size, target) in sources.items():
        taken = sum(r["size"] * r["copies"] for r in got if r["source"] == source)
        assert target <= 3 * source_size and abs(taken - target) <= 60
    assert all(0 <= r["copies"] <= 3 for r in got)
    key = lambda rows: sorted((str(r["doc_id"]), r["copies"]) for r in rows)
    assert key(got) == key(mixing.mix(docs.repartition(7), size).collect())
    assert mixing.emit(mixing.mix(docs, size)).count() == sum(r["copies"] for r in got)


def test_quality_model_separates_held_out(spark):
    r = random.Random(4)
    text = lambda good: " ".join(w if good else w.upper() + "!!" for w in r.choices(WORDS, k=60))
    rows = [(k, text(k % 2), k % 2) for k in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = quality.train(table.where("doc_id < 300"), table.select("doc_id", "label"), sample=300)
    odd = spark.createDataFrame([(900, None, None), (901, "", 5.0)], "doc_id long, text string, score double")
    scored = quality.score(table.where("doc_id >= 300"), model).collect()
    assert all((r["score"] >= 0.5) == bool(r["label"]) for r in scored)
    assert all(0 <= r["score"] <= 1 for r in quality.score(odd, model).collect())
    assert quality.train(table, table.select("doc_id", "label").where("false")).score(pa.array(["a"]))[0] == 0.5


def test_fixed_personal_data_and_contexts(spark):
    # All identifiers here are made up for the test.
    seeds = [(k, f"please call me at +1 (609) 555-{k:04d} today or later {WORDS[k % 36]}") for k in range(60)]
    rows = seeds + [(100, "please call me at 609.555.7777 today or later"), (101, "lot 60955577 of a@b, 300.1.1.1 and 10.0.0.1"), (102, None), (103, "")]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    patterns = identifiers.learn(texts)
    got = {r["id"]: r for r in identifiers.find(texts, patterns).collect()}
    assert [tuple(s) for s in got[100]["spans"]] == [("phone", 18, 30)] and not got[100]["fixed"]
    assert [tuple(s) for s in got[101]["spans"]] == [("ip", 35, 43)]
    assert got[102]["spans"] == [] == got[103]["spans"]
    hidden = {r["doc_id"]: r["text"] for r in identifiers.redact(texts, patterns).collect()}
    assert hidden[100] == "please call me at [PHONE] today or later" and hidden[102] is None
    assert identifiers.learn(texts.where("false")) == {}


def test_identifiers_in_groups_and_without_digits(spark):
    # All numbers and addresses here are made up for the test.
    like = lambda text: [text[s:e] for s, e in identifiers.identifier_like(text, [m.span() for m in re.finditer(r"\S+", text)], identifiers.fixed_spans(text), 5)]
    assert like("ring (0171) 234 567, or 12 34. Then 5 678 on 10.0.0.1 12345 x12345y") == ["(0171) 234 567", "12345", "x12345y"]
    assert like("to <ann(at)example.org> (see) a@b 1998, 2004 12  345 6") == ["ann(at)example.org", "a@b", "2004 12"]
    seeds = [(k, f"please call me at +1 (609) 555-{k:04d} today or write to ann{k}@example.org instead {WORDS[k % 36]}") for k in range(60)]
    rows = [(100, "please call me at (0171) 234 567 today"), (101, "or write to ann(at)example.org instead"), (102, "a plain (see below) text, 12 of 34"), (103, None)]
    texts = spark.createDataFrame(seeds + rows, "doc_id long, text string")
    patterns = identifiers.learn(texts)
    hidden = {r["doc_id"]: r["text"] for r in identifiers.redact(texts, patterns).collect()}
    assert [hidden[k] for k, _ in rows] == ["please call me at [PHONE] today", "or write to [EMAIL] instead", rows[2][1], None]


def test_rare_contexts_count_in_a_large_corpus(spark):
    scored = [("call _", "phone", 10, 0.9), ("call _", "card", 10, 0.85), ("few _", "phone", 9, 0.9), ("doubtful _", "phone", 50, 0.7), ("mail _", "email", 5_000_000, 0.9)]
    table = spark.createDataFrame(scored, "pattern string, kind string, support long, confidence double")
    patterns = identifiers.reliable_patterns(table)
    assert {r["pattern"]: r["best"]["kind"] for r in patterns.collect()} == {"call _": "phone", "mail _": "email"}
    # The numbers are made up for the test.
    rows = [(1, "é call 60955577 or few 60955578"), (2, "é call 60955577 or few 60955578"), (None, "doubtful 60955579"), (4, None)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["id"]: [tuple(s) for s in r["spans"]] for r in identifiers.find(texts, patterns).collect()}
    assert got == {1: [("phone", 7, 15)], 2: [("phone", 7, 15)], None: [], 4: []}
    assert {r["text"] for r in identifiers.redact(texts, patterns).collect()} == {"é call [PHONE] or few 60955578", "doubtful 60955579", None}


def test_learned_credential_formats(spark):
    # All credentials here are made up for the test.
    r = random.Random(5)
    make = lambda signs, n: "".join(r.choices(signs, k=n))
    hexadecimal, mixed, letters = "0123456789abcdef", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    words = lambda: " ".join(make(letters, r.randint(2, 9)) for _ in range(40)) + f" {r.randint(1, 9999)}. "
    dotted = lambda: f"{make(hexadecimal, 9)}.{make(hexadecimal, 9)}.{make(hexadecimal, 9)}"
    rows = [(k, f"{words()}token = {make(mixed, 24)} or {make(hexadecimal, 32)}") for k in range(2000)]
    # Two rarer formats: short keys, and keys with full stops in them.
    rows += [(k, f"{words()}api_key: {make(mixed, 12) if k % 2 else dotted()} ") for k in range(2000, 2100)]
    short, long, parts = make(mixed, 12), make(mixed, 24), dotted()
    odd = [
        (9000, f"see {long} there"), (9001, f"é {short}."), (9002, f"ü\n{parts}, {short}"), (9003, "number 1234567890123456 on 2024-01-02 at 10.30"),
        (9004, None), (9005, ""), (9006, "Plain words-only, well/known e.g. example.org"), (9007, "x" * 100_000),
    ]
    texts = spark.createDataFrame(rows + odd, "doc_id long, text string").repartition(3)
    automata = credentials.learn(credentials.credentials(texts))
    assert all(len(a.step) < 40 for a in automata.values())
    found = {row["id"]: row for row in credentials.find(texts, automata, credentials.ordinary_strings(texts)).collect()}
    assert all([s["kind"] for s in found[k]["fixed"]] == ["assign", "hex"] and found[k]["spans"] == found[k]["fixed"] for k in range(2000))
    spans = {k: [tuple(s) for s in found[k]["spans"]] for k, _ in odd}
    assert not any(found[k]["fixed"] for k, _ in odd)
    assert spans.pop(9000) == [("assign", 4, 28)] and spans.pop(9001) == [("assign", 2, 14)]
    assert spans.pop(9002) == [("assign", 2, 31), ("assign", 33, 45)] and not any(spans.values())
    assert credentials.learn(credentials.credentials(texts.where("false"))) == {}
    nothing = credentials.ordinary_strings(texts.where("false"))
    assert credentials.find(texts, {}, nothing).where("spans != fixed").count() == 0


def test_text_measures(spark, docs):
    got = fertility.measure(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).collect()
    by_id = {r["id"]: r for r in got}
    assert len(got) == len(made_docs())
    for doc_id, text, *_ in made_docs():
        words = (text or "").split()
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        often = Counter(windows)
        covered = {k + d for k, w in enumerate(windows) if often[w] > 1 for d in range(3)}
        row = by_id[doc_id]
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(words), sum(map(len, words)), len(covered))
    shout = spark.createDataFrame([(k, " ".join(random.Random(k).choices(WORDS, k=80)), "en") for k in range(80)] + [(999, "AQXV ZZKW!! " * 40, "en")], "doc_id long, text string, lang string")
    measured = fertility.measure(shout)
    assert {r["id"] for r in fertility.within(measured, fertility.bands(measured)).where("not natural").collect()} == {999}


def test_article_without_the_rest():
    page = lambda body: html_blocks.text_blocks(f"<html><head><title>t</title><script>var a='</p>'</script></head><body>{body}</body></html>")
    r = random.Random(6)
    text = lambda n: " ".join(r.choices(WORDS, k=n)).capitalize() + "."
    pages = [
        page(f"<nav><ul><li>{text(1)}<li>{text(1)}</ul></nav><article><h1>{text(6)}</h1><p>{text(40)}<p>{text(30)}</article><footer>{text(5)}</footer>")
        for _ in range(200)
    ]
    known = html_blocks.examples(pages)
    model = html_blocks.Labeller()
    x, mask = html_blocks.padded([k[0] for k in known[:3]])
    y = html_blocks.padded([k[1][:, None] for k in known[:3]])[0][:, :, 0]
    grads = model.gradients(x, mask, y)

    def loss():
        p, _ = model.scores(x, mask)
        return -(np.where(y == 1, np.log(p), np.log(1 - p)) * mask).sum() / mask.sum()

    for name in ("forth_h", "back_b", "out"):
        w, at = model.weights[name], np.unravel_index(np.abs(grads[name]).argmax(), grads[name].shape)
        was, w[at] = w[at], w[at] + 1e-2
        up, w[at] = loss(), was - 1e-2
        down, w[at] = loss(), was
        assert (up - down) / 2e-2 == pytest.approx(grads[name][at], rel=0.05)
    assert [t for _, t in page("<p>a &amp; b\n<b>c</b><div>d</div>")] == ["a & b c", "d"]


@pytest.mark.parametrize("html, want", [
    ("<html><head><title>t</title><meta name=a><style>b</style><body><p>one</p>", ["one"]),
    ("<head><title>t</title><p>one</p>", ["one"]),
    ("<p>one</p><datalist><option>a<option><b>b</b></datalist><p>two</p>", ["one", "two"]),
    ("<select><option>a<option>b</select><p>two</p>", ["two"]),
])
def test_end_tags_that_may_be_left_out(html, want):
    assert [text for _, text in html_blocks.text_blocks(html)] == want


def test_far_containers_describe_a_block():
    deep = lambda tag: f"<{tag} class='a b c d e f g content'>" + "<div class='x y'>" * 100 + "<ul><li class=menu>one<li>two</ul>" + "</div>" * 100 + f"</{tag}>three"
    (_, (near, _), (after, _)) = blocks = html_blocks.text_blocks(deep("article"))
    assert [t for _, t in blocks] == ["one", "two", "three"] and after == ()
    assert "article" in near and "content" in near and "menu" not in near and html_blocks.known_label(near) == 1
    other = html_blocks.text_blocks(deep("nav"))
    assert (html_blocks.describe(blocks)[1] != html_blocks.describe(other)[1]).any()


def test_training_pages_are_few_and_repeatable(spark):
    # made-up pages: many copies of one, a key with two texts, a long page, and null markup
    rows = [(k, f"<p>{k}") for k in range(40)] + [(7, "<p>7")] * 200 + [(8, "<p>80"), (100, "<p>" + "x" * 50), (101, None), (None, "<p>no key")]
    pages = spark.createDataFrame(rows, "page_id long, html string")
    pick = lambda df, n: html_blocks.sample_pages(df, "html", "page_id", n, 20, 42)
    every = pick(pages, 100)
    assert sorted(every) == sorted([*[f"<p>{k}" for k in range(40)], "<p>no key"])
    assert pick(pages.repartition(9), 10) == every[:10]
    assert pick(pages.limit(0), 10) == []


def test_article_pages_end_to_end(spark):
    r = random.Random(7)
    text = lambda n: " ".join(r.choices(WORDS, k=n)).capitalize() + "."
    rows, want = [], {}
    for k in range(150):
        body = [text(30), text(20)]
        rows.append((k, f"<body><nav><a>{text(1)}</a></nav><article><p>{body[0]}</p><p>{body[1]}</p></article><footer>{text(4)}</footer>", "x"))
        want[k] = "\n".join(body)
    rows += [(900, None, None), (901, "", "x")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    got = {r["page_id"]: r["text"] for r in html_blocks.main_text(pages, html_blocks.train(pages)).collect()}
    assert got == {**want, 900: "", 901: ""}


def test_list_as_of_fetch_time(spark):
    log = [("Example.com", "block", 10), ("example.com", None, 20), ("example.com", "block", 30), ("example.com", "block", 31), ("a.example.com/ok", "allow", 12), (None, "block", 1)]
    log = spark.createDataFrame(log, "entry string, verdict string, listed_at int")
    rows = [
        (1, "http://a.example.com/x", 5), (2, "http://a.example.com/x", 10), (3, "HTTP://u@A.Example.com:80/ok/1?q", 15), (4, "http://example.com", 20),
        (5, "http://example.com/", 40), (5, "http://example.com/", 40), (6, None, 40), (7, "no url", 40), (8, "http://notexample.com/", 40), (9, "http://example.com/", None),
    ]
    captures = spark.createDataFrame([(*r, "old") for r in rows], "id int, url string, fetched_at int, verdict string")
    got = sorted((r["id"], r["verdict"]) for r in url_filter.judge(captures, log).select("id", F.coalesce("verdict", F.lit("")).alias("verdict")).collect())
    assert got == [(1, ""), (2, "block"), (3, "allow"), (4, ""), (5, "block"), (5, "block"), (6, ""), (7, ""), (8, ""), (9, "")]
    assert url_filter.judge(captures, log.where("false")).where("verdict is null").count() == len(rows)


def test_listed_paths_keep_their_case(spark):
    log = spark.createDataFrame([("Example.com/Shop/", "block", 1), ("EXAMPLE.org", "block", 1)], "entry string, verdict string, listed_at int")
    urls = ["http://example.com/Shop/1", "http://EXAMPLE.com/Shop", "http://example.com/shop", "http://example.org/A"]
    captures = spark.createDataFrame([(u, 2) for u in urls], "url string, fetched_at int")
    got = {r["url"]: r["entry"] for r in url_filter.judge(captures, log).collect()}
    assert got == dict(zip(urls, ["example.com/Shop", "example.com/Shop", None, "example.org"]))


def test_revisits_take_latest_earlier_response(spark):
    head = lambda **kv: [(k.replace("_", "-"), v) for k, v in kv.items()]
    rows = [
        ("a1", "http://X.org", 1, False, head(ETag='"1"', Server="s", Date="d1"), "one"), ("a2", "http://x.org/#f", 5, False, head(ETag='"2"'), "two"),
        ("r0", "http://x.org/", 0, True, head(etag='"1"'), None), ("r1", "http://x.org/", 3, True, head(etag='W/"1"', date="d3", server="new"), None),
        ("r2", "http://x.org:80/", 200_000, True, head(etag='"1"'), None), ("r3", "http://x.org/", 200_000, True, [], None), ("r4", None, 7, True, None, None),
    ]
    captures = spark.createDataFrame([*rows, rows[3]], "record_id string, url string, t long, is_revisit boolean, headers array<struct<name:string,value:string>>, body string")
    got = {r["record_id"]: r for r in revisits.resolve(captures.withColumn("fetched_at", F.timestamp_seconds("t")).drop("t")).collect()}
    assert {k: (r["refers_to"], r["resolution"], r["body"]) for k, r in got.items()} == {
        "r0": (None, "missing", None), "r1": ("a1", "resolved", "one"), "r2": ("a2", "changed", None), "r3": ("a2", "unverified", "two"), "r4": (None, "missing", None),
    }
    assert [tuple(h) for h in got["r1"]["headers"]] == [("Server", "s"), ("etag", 'W/"1"'), ("date", "d3")]
