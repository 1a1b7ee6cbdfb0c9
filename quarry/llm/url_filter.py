"""URL lists applied as they stood when each page was fetched, in DataFrame expressions only.

A list is a log of dated entries. Each entry's log becomes intervals in which it says one thing,
and every capture is joined with the intervals of its host, its parent domains and its path
that were open at fetch time. Later changes of a list never touch earlier captures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.urls import host, path


def intervals(log: DataFrame) -> DataFrame:
    """``entry``, ``verdict``, ``valid_from`` and ``valid_to`` (exclusive, null while open) from a list's log.

    ``log`` has ``entry`` (a domain, or a domain with the start of a path, such as ``example.com/shop``),
    ``verdict`` (null: taken off the list) and ``listed_at``. Of several rows of an entry at one
    time, the verdict last in the alphabet counts, any before none. Rows without entry or time
    are ignored; rows that repeat what is already so open no new interval. Upper and lower case
    are the same in a domain, not in a path.
    """
    written = F.regexp_replace(F.trim("entry"), r"/+$", "")
    domain = F.substring_index(written, "/", 1)
    entry = F.concat(F.lower(domain), F.substr(written, F.length(domain) + 1))
    changes = (
        log.where("entry is not null and listed_at is not null")
        .select(entry.alias("entry"), "verdict", "listed_at")
        .groupBy("entry", "listed_at").agg(F.max("verdict").alias("verdict"))
    )
    order = Window.partitionBy("entry").orderBy("listed_at")
    changes = changes.withColumn("_before", F.lag("verdict").over(order)).where(~F.col("verdict").eqNullSafe(F.col("_before")))
    return changes.select(
        "entry", "verdict", F.col("listed_at").alias("valid_from"), F.lead("listed_at").over(order).alias("valid_to")
    ).where("verdict is not null")


def matching_entries(url: Column, labels: Column, segments: Column) -> Column:
    """List entries that would match a URL: its domains of up to ``labels`` labels, its path's first ``segments`` steps."""
    names, steps = F.split(host(url), r"\."), F.filter(F.split(path(url), "/"), lambda s: s != "")
    count = F.size(names)
    domains = F.transform(
        F.sequence(F.greatest(F.lit(1), count - labels + 1), count), lambda n: F.array_join(F.slice(names, n, count), ".")
    )
    deep = F.least(F.size(steps), segments)
    paths = F.transform(
        F.when(deep > 0, F.sequence(F.lit(1), deep)).otherwise(F.array().cast("array<int>")),
        lambda n: F.concat(host(url), F.lit("/"), F.array_join(F.slice(steps, F.lit(1), n), "/")),
    )
    return F.when(host(url) == "", F.array().cast("array<string>")).otherwise(F.concat(domains, paths))


def judge(captures: DataFrame, log: DataFrame, url_col: str = "url", time_col: str = "fetched_at") -> DataFrame:
    """Adds ``verdict`` and ``entry``: what the list said about each capture when it was fetched.

    The longest matching entry counts, so a listed path or subdomain overrides its domain. Both
    are null for captures that no open entry matches, and for those without URL, host or time.
    Every capture is returned once. Columns of ``captures`` with these names are replaced.
    """
    open_ = intervals(log)
    # How deep the list's own entries go bounds what has to be looked up for a URL.
    depth = open_.agg(
        F.coalesce(F.max(F.size(F.split(F.substring_index("entry", "/", 1), r"\."))), F.lit(0)).alias("_labels"),
        F.coalesce(F.max(F.size(F.split("entry", "/")) - 1), F.lit(0)).alias("_segments"),
    ).first()
    kept = captures.drop("verdict", "entry")
    url, time = F.col(f"`{url_col}`"), F.col(f"`{time_col}`")
    asked = kept.where(url.isNotNull() & time.isNotNull()).select(url.alias("_url"), time.alias("_time")).distinct()
    asked = asked.withColumn("_entry", F.explode(matching_entries(F.col("_url"), F.lit(depth[0]), F.lit(depth[1]))))
    found = asked.join(
        open_,
        (F.col("_entry") == F.col("entry")) & (F.col("_time") >= F.col("valid_from"))
        & (F.col("valid_to").isNull() | (F.col("_time") < F.col("valid_to"))),
    )
    best = found.groupBy("_url", "_time").agg(F.max(F.struct(F.length("entry").alias("n"), "entry", "verdict")).alias("_best"))
    return (
        kept.join(best, (url == F.col("_url")) & (time == F.col("_time")), "left")
        .withColumns({"verdict": F.col("_best.verdict"), "entry": F.col("_best.entry")}).drop("_url", "_time", "_best")
    )
