"""An upserted output table for streaming aggregates, safe to replay after a restart.

Each micro-batch writes the changed aggregate rows (update output mode) into its own
``batch_id=<n>`` folder, overwriting that folder only, so a batch replayed after a stop
replaces its earlier attempt instead of adding to it. Readers resolve the table by keeping,
per key, the row of the highest batch (one keyed aggregate over the change log).
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_writer(out_dir: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch's changed rows to its own folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out_dir, f"batch_id={batch_id}"))

    return write


def read_upserted(spark: SparkSession, out_dir: str, keys: Sequence[str]) -> DataFrame:
    """The current table: for each key, the row written by the latest batch."""
    log = spark.read.option("basePath", out_dir).parquet(out_dir)
    cols = [c for c in log.columns if c != "batch_id"]
    payload = [c for c in cols if c not in keys]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*payload), F.col("batch_id")).alias("r"))
    return latest.select(*keys, *[F.col(f"r.{c}").alias(c) for c in payload])


def run_to_completion(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
