"""Corpus pipeline: from raw documents to a training mix.

Each stage takes (spark, docs, base_dir) and returns a DataFrame; ``run`` writes it as Parquet to
the shared folder and hands the stored table to the next stage, so a lost executor costs at
most the stage it worked on. All stages but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm import decontaminate, identifiers, mixing, quality, queries, simhash
from quarry.session import job_dir, read_table


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality classifier scores at least 0.7."""
    scored = quality.score(docs, queries.quality_model(spark, base_dir), name="_score")
    return scored.where("_score >= 0.7").drop("_score")


def keyed(docs: DataFrame) -> DataFrame:
    """Adds ``_key``, equal only for rows with the same doc_id and text; documents without a doc_id come last in its order."""
    digest = F.xxhash64("text")
    other = F.shiftrightunsigned(digest, 2) + F.lit(1 << 62)
    return docs.withColumn("_key", F.struct(F.coalesce("doc_id", other).alias("id"), digest.alias("text")))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest doc_id; repeated rows stay once.

    Different texts under one doc_id are documents of their own.
    """
    docs = keyed(docs)
    groups = simhash.near_duplicates(docs, shingle=4, radius=4, id_col="_key")
    first = groups.where("id = component").select(F.col("id").alias("_key")).distinct()
    nth = F.row_number().over(Window.partitionBy("_key").orderBy("source", "lang"))
    return docs.join(first, "_key").withColumn("_nth", nth).where("_nth = 1").drop("_key", "_nth")


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents of which benchmark phrases cover less than one word in twenty."""
    docs = keyed(docs)
    index = decontaminate.build_index(docs, job_dir(spark, "token-index", fresh=True), id_col="_key")
    found = decontaminate.search(index, read_table(spark, base_dir, "benchmark"), reach=None)
    bad = decontaminate.contaminated(found).where("contaminated").select(F.col("id").alias("_key"))
    return docs.join(bad, "_key", "left_anti").drop("_key")


def hide_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return identifiers.redact(docs, identifiers.learn(docs)).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.emit(mixing.mix(docs, mixing.word_count(F.col("text"))))


STAGES = [
    ("quality classifier", keep_good),
    ("simhash near-dedup", keep_one_of_each),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", hide_personal_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``base_dir``."""
    docs = read_table(spark, base_dir, "documents")
    for _, stage in STAGES:
        path = job_dir(spark, "corpus-pipeline", fresh=True)
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
