"""Image classification: prepare, split, augment, train, and report on test images."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.evaluate import classification_report
from quarry.operators.images import augment_images, prepare_images
from quarry.operators.models import MLPClassifier, fit_partitions
from quarry.operators.sampling import exact_split
from quarry.session import checkpoint

SEED = 42
REPORT = "class string, precision double, recall double, f1 double, support bigint"


def classify_images(images: DataFrame, out_dir: str, side: int, copies: int = 2) -> DataFrame:
    """Train a classifier on a scanned image table and report precision, recall and F1 per class on its test images.

    ``images`` has ``vec_id``, ``class_name``, ``class_index`` and ``pixels``; images of another size than ``side`` x
    ``side`` are left out. A fifth of each class is for testing and a tenth of the rest measures each training round.
    Only images that the model learns from get altered copies: turned, shifted and mirrored. Below ``out_dir`` are written: ``history``
    (loss and accuracy per round), ``model`` (read back before scoring) and ``predictions`` (class of every test image).
    """
    spark = images.sparkSession
    labels = images.select("vec_id", "class_name", "class_index")
    prepared = prepare_images(images, side, side).where(F.col("values").isNotNull()).join(labels, "vec_id")
    split = exact_split(checkpoint(prepared), F.col("vec_id"), 0.2, SEED, ["class_index"])
    rest = exact_split(split.where(F.col("split") == "train").drop("split"), F.col("vec_id"), 0.1, SEED + 1, ["class_index"])
    rest = checkpoint(rest.withColumn("held", F.col("split") == "test"))
    learnt = augment_images(rest.where(~F.col("held")), copies, SEED, rotation=20.0, shift=0.2, shear=0.0, zoom=0.0)
    learnt = learnt.join(rest.select("vec_id", "class_index", "held"), "vec_id").select("values", "class_index", "held")
    rows = learnt.unionByName(rest.where("held").select("values", "class_index", "held"))
    n_classes = (labels.agg(F.max("class_index")).first()[0] or 0) + 1
    model = MLPClassifier(n_classes, seed=SEED).fit(fit_partitions(checkpoint(rows)), "values", "class_index", "held")
    columns = "round int, train_loss double, train_accuracy double, validation_loss double, validation_accuracy double"
    spark.createDataFrame(model.history, columns).coalesce(1).write.mode("overwrite").parquet(os.path.join(out_dir, "history"))
    model.save(spark, os.path.join(out_dir, "model"))
    model = MLPClassifier.load(spark, os.path.join(out_dir, "model"))
    names = {r["class_index"]: r["class_name"] for r in labels.select("class_index", "class_name").distinct().collect()}
    test = split.where(F.col("split") == "test").select("vec_id", F.col("class_index").alias("actual"), model.predict("values").alias("predicted"))
    test.write.mode("overwrite").parquet(os.path.join(out_dir, "predictions"))
    report = classification_report(spark.read.parquet(os.path.join(out_dir, "predictions")), "actual", "predicted", names=names.get)
    return spark.createDataFrame([(c, p or 0.0, r or 0.0, f, n) for c, p, r, f, n in report], REPORT)
