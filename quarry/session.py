"""Session-level helpers: table loading and the shared work folder."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows per row group of tables with large rows.
SEGMENT_ROWS = 8


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


def shared_dir(spark: SparkSession) -> str:
    """The folder the cluster shares for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a fresh temporary folder, so a job
    on a real cluster never writes to a machine-local path.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a shared folder is needed for job outputs and checkpoints"
        )
    folder = tempfile.mkdtemp(prefix="quarry-")
    sc.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def job_dir(spark: SparkSession, job: str, fresh: bool = False, source: str | None = None) -> str:
    """A folder under the shared folder for one job's output.

    With ``source`` (the input folder) the path is stable per input, so a rerun on the same
    tables overwrites its own output and runs on different tables never share files. With
    ``fresh`` a new, unique sub-folder is returned (stand-in inputs and scratch tables).
    """
    base = os.path.join(shared_dir(spark), job)
    if source is not None:
        base = os.path.join(base, hashlib.sha1(os.path.abspath(source).encode()).hexdigest()[:12])
    if fresh:
        base = os.path.join(base, uuid.uuid4().hex)
    return base


def table_version(df: DataFrame) -> str:
    """A text that changes with the rows of a table, whatever their order; results saved under it fit that input."""
    row = df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]).cast("decimal(38,0)"))).first()
    return f"{row[0]}_{row[1] or 0}"


def is_stored(spark: SparkSession, path: str) -> bool:
    """Whether a finished Parquet table lies at ``path``; errors other than its absence are raised."""
    try:
        spark.read.text(os.path.join(path, "_SUCCESS"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def write_segments(df: DataFrame, path: str) -> None:
    """Write a table whose rows are large, such as index segments, as Parquet with few rows per row group.

    Readers decode up to 4,096 rows of a row group at once, which with rows of a megabyte
    is more than an executor holds.
    """
    df.write.mode("overwrite").option("parquet.block.row.count.limit", SEGMENT_ROWS).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
