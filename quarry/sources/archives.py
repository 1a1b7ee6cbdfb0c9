"""CSV members of many zip archives read as one text table.

Archives are listed with the ``binaryFile`` source (one row per archive, so archives are
spread over tasks), and each task opens its archives with the standard library and yields
the CSV rows of every member in bounded Arrow batches. Every column stays text.
"""

from __future__ import annotations

import csv
import io
import zipfile
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_ROWS = 10_000


def _member_rows(archive_name: str, payload: bytes, columns: Sequence[str]) -> Iterator[pd.DataFrame]:
    buf: list[list] = []
    with zipfile.ZipFile(io.BytesIO(payload)) as zf:
        for info in zf.infolist():
            if info.is_dir() or not info.filename.lower().endswith(".csv"):
                continue
            with zf.open(info) as fh:
                reader = csv.reader(io.TextIOWrapper(fh, encoding="utf-8", newline=""))
                head = next(reader, None)
                if head is None:
                    continue
                pos = [head.index(c) if c in head else None for c in columns]
                for rec in reader:
                    vals = [rec[p] if p is not None and p < len(rec) else None for p in pos]
                    buf.append([archive_name, info.filename, *[None if v == "" else v for v in vals]])
                    if len(buf) >= BATCH_ROWS:
                        yield pd.DataFrame(buf, columns=["archive", "member", *columns])
                        buf = []
    if buf:
        yield pd.DataFrame(buf, columns=["archive", "member", *columns])


def read_zipped_csv(spark: SparkSession, root: str, columns: Sequence[str]) -> DataFrame:
    """Every CSV member of every ``*.zip`` under ``root`` as (archive, member, *columns) text rows.

    Empty fields read as null, so null and empty text are treated alike.
    """
    cols = list(columns)
    out_schema = T.StructType(
        [T.StructField("archive", T.StringType()), T.StructField("member", T.StringType())]
        + [T.StructField(c, T.StringType()) for c in cols]
    )
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.zip")
        .load(root)
        .select(F.element_at(F.split("path", "/"), -1).alias("name"), "content")
    )

    def explode_archives(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for name, payload in zip(b["name"], b["content"]):
                yield from _member_rows(name, payload, cols)

    return files.mapInPandas(explode_archives, out_schema)
