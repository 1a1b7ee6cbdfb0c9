"""Web archive captures that say "not modified", resolved to the page they stand for.

Such a record has no body. It is joined to the latest earlier full response of the same
canonical URL, accepted if the validators of both agree, and given that response's body and
headers, with the headers that a 304 reply may update taken from the revisit itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.urls import canonical

#: Header fields that a 304 reply sends to update the stored response.
UPDATED = ("cache-control", "content-location", "date", "etag", "expires", "vary")


def header(headers: str, name: str) -> Column:
    """First value of a header field, any case; null if there is none."""
    return F.try_element_at(F.filter(headers, lambda h: F.lower(h["name"]) == name), F.lit(1))["value"]


def latest_earlier(captures: DataFrame, period: str = "DAY") -> DataFrame:
    """``record_id`` of each revisit with ``refers_to``, the latest full response of its ``_url`` before it.

    Rows are ordered within one URL and period only; what earlier periods ended with is carried
    over a table of one row per URL and period, so a URL with very many captures is spread out.
    """
    full = F.when(~F.col("is_revisit"), F.struct("fetched_at", "record_id"))
    rows = captures.where("_url is not null and fetched_at is not null").select(
        "_url", "fetched_at", "record_id", "is_revisit", F.date_trunc(period, "fetched_at").alias("_period"), full.alias("_full")
    )
    # At one time, revisits come before responses: only earlier ones count.
    order = Window.partitionBy("_url", "_period").orderBy("fetched_at", F.col("is_revisit").desc(), "record_id")
    near = rows.withColumn("_near", F.last("_full", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))).where("is_revisit")
    ends = rows.groupBy("_url", "_period").agg(F.max("_full").alias("_last"))
    past = Window.partitionBy("_url").orderBy("_period").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select("_url", "_period", F.last("_last", ignorenulls=True).over(past).alias("_far"))
    return near.join(ends, ["_url", "_period"]).select("record_id", F.coalesce("_near", "_far")["record_id"].alias("refers_to"))


def resolve(captures: DataFrame, period: str = "DAY") -> DataFrame:
    """Every revisit with ``refers_to``, ``resolution``, and the ``headers`` and ``body`` it stands for.

    ``captures`` has ``record_id`` (unique), ``url``, ``fetched_at``, ``is_revisit``, ``headers`` (array of name and
    value) and ``body``. ``resolution`` is ``resolved``, ``unverified`` (the revisit sends no validator),
    ``changed`` (its ETag, or else its Last-Modified, differs from the response's) or ``missing`` (no
    earlier response, or no URL or time). Only the first two get a body; the others keep their own
    headers. Repeated rows are resolved once; rows without a record_id, which nothing can refer to, are missing.
    """
    marked = captures.withColumn("_url", canonical(F.col("url")))
    links = latest_earlier(marked, period).where("record_id is not null").groupBy("record_id").agg(F.max("refers_to").alias("refers_to"))
    asked = marked.where("is_revisit").select("record_id", "url", "fetched_at", "headers").dropDuplicates(["record_id", "url", "fetched_at"])
    asked = asked.join(links, "record_id", "left")
    pages = captures.where("not is_revisit").select(F.col("record_id").alias("_id"), F.col("headers").alias("_headers"), F.col("body").alias("_body"))
    wanted = links.select(F.col("refers_to").alias("_id")).distinct()
    pages = pages.join(wanted, "_id", "left_semi").dropDuplicates(["_id"])
    joined = asked.join(pages, F.col("refers_to") == F.col("_id"), "left")

    strong = lambda tag: F.regexp_replace(F.trim(tag), "^W/", "")
    tag, date = header("headers", "etag"), header("headers", "last-modified")
    same = F.when(tag.isNotNull(), strong(tag) == strong(header("_headers", "etag"))).otherwise(date == header("_headers", "last-modified"))
    resolution = (
        F.when(F.col("_id").isNull(), "missing").when(tag.isNull() & date.isNull(), "unverified")
        .when(F.coalesce(same, F.lit(False)), "resolved").otherwise("changed")
    )
    sent = F.filter("headers", lambda h: F.lower(h["name"]).isin(*UPDATED))
    names = F.transform(sent, lambda h: F.lower(h["name"]))
    merged = F.concat(F.filter("_headers", lambda h: ~F.array_contains(names, F.lower(h["name"]))), sent)
    good = F.col("resolution").isin("resolved", "unverified")
    return joined.withColumn("resolution", resolution).select(
        "record_id", "url", "fetched_at", "refers_to", "resolution",
        F.when(good, F.coalesce(merged, "_headers")).otherwise(F.col("headers")).alias("headers"), F.when(good, F.col("_body")).alias("body"),
    )
