"""The corpus operators applied to whole tables, one function per result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (
    alignment, credentials, decontaminate, fertility, html_blocks, identifiers, mixing, quality, ranked_search, simhash,
    token_counts,
)
from quarry.session import checkpoint, job_dir, read_table


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: words covered by benchmark phrases of 13 words, the items they come from, and the verdict.

    ``items_sha256`` digests the matching item ids, sorted as text and joined by commas.
    ``n_near_items`` counts items of which 13 words occur close together in any order.
    """
    index = decontaminate.build_index(read_table(spark, base_dir, "documents"), job_dir(spark, "token-index", fresh=True))
    found = decontaminate.search(index, read_table(spark, base_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("items", lambda i: F.coalesce(i.cast("string"), F.lit("")))))
    return decontaminate.contaminated(found).select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), "contaminated",
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document its SimHash of 4-word shingles and the smallest doc_id reachable over steps of 4 bits or fewer."""
    found = simhash.near_duplicates(read_table(spark, base_dir, "documents"), shingle=4, radius=4)
    return found.select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document the words a weighted mix of all sources takes from it, repeats counted."""
    docs = read_table(spark, base_dir, "documents")
    mixed = mixing.mix(docs.select("doc_id", "source", "text"), mixing.word_count(F.col("text")))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def held_out(key: str = "doc_id") -> Column:
    """One document in four, which no model learns from."""
    return F.crc32(F.col(key).cast("string")) % 4 == 2


def quality_model(spark: SparkSession, base_dir: str) -> quality.Model:
    """The quality classifier, trained on labelled documents outside the held-out quarter."""
    labels = read_table(spark, base_dir, "labels").select("doc_id", F.col("quality").alias("label")).where(~held_out())
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return quality.train(docs, labels)


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document the probability of good quality, and whether it reaches 0.7."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    scored = quality.score(docs, quality_model(spark, base_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def span_list(spans: str) -> Column:
    """Spans as text: kind:start:end, joined by commas in their order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: str, kind: str) -> Column:
    """Column n_<kind>: how many spans are of that kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document its personal data: counts and digest of the fixed formats, and all spans, those found by context included."""
    docs = read_table(spark, base_dir, "documents")
    found = identifiers.find(docs, identifiers.learn(docs))
    return found.select(
        F.col("id").alias("doc_id"), *[count_kind("fixed", kind) for kind in identifiers.KINDS],
        F.sha2(span_list("fixed"), 256).alias("base_sha256"), span_list("spans").alias("spans"),
    )


def text_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document its word, line and token measures, and whether it passes the base rules and its language's token bands."""
    measured = fertility.measure(read_table(spark, base_dir, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = checkpoint(measured.withColumn("base_failed", failed))
    judged = fertility.within(measured, fertility.bands(measured.where("not base_failed")))
    return judged.select(
        F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.col("natural")).alias("kept"), *fertility.MEASURES,
    )


def secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document its secrets: counts and digest of the fixed formats, and all spans, those found by learned automata included."""
    docs = read_table(spark, base_dir, "documents")
    found = credentials.find(docs, credentials.learn(credentials.credentials(docs)), credentials.ordinary_strings(docs))
    return found.select(
        F.col("id").alias("doc_id"), *[count_kind("fixed", kind) for kind in credentials.KINDS],
        F.sha2(span_list("fixed"), 256).alias("base_sha256"), span_list("spans").alias("spans"),
    )


def article_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per web page the text of its article, without the rest of the page."""
    pages = read_table(spark, base_dir, "pages").select("page_id", "url", "html")
    found = html_blocks.main_text(pages, html_blocks.train(pages))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def aligned_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document how its tokens under two vocabularies line up, and how usual its linked pairs are in the corpus.

    ``groups_sha256`` digests the groups of ids between common token ends; it is empty for a document without tokens.
    """
    written = alignment.write_runs(read_table(spark, base_dir, "documents"), job_dir(spark, "token-runs", fresh=True), digest=True)
    found = alignment.credit(written, alignment.count_pairs(written))
    return found.select(
        F.col("id").alias("doc_id"), F.col("n_first").alias("n_a"), F.col("n_second").alias("n_b"), F.col("n_links").alias("n_groups"),
        "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"),
    )


def ranked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by weighted terms."""
    index = ranked_search.build_index(read_table(spark, base_dir, "documents"), job_dir(spark, "term-index", fresh=True))
    found = ranked_search.search(index, read_table(spark, base_dir, "benchmark"), k=10)
    return found.select(F.col("query").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")


def token_counts_of_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document its size in bytes and tokens, and whether it has more than 2,048 tokens."""
    return token_counts.count_tokens(read_table(spark, base_dir, "documents"), limit=2048).withColumnRenamed("id", "doc_id")
