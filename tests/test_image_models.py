import math

import numpy as np
from pyspark.sql import functions as F

from quarry.plans.image_models import classify_images

SIDE = 6


def made_images(spark, n: int = 240):
    """Made-up grey images of three classes (a bright bar, a bright corner, or a dark middle), and one of a wrong size."""
    rng = np.random.default_rng(2)
    rows = []
    for i in range(n):
        img, k = rng.integers(90, 130, (SIDE, SIDE)), i % 3
        if k == 0:
            img[:, 2:4] += 110
        elif k == 1:
            img[:3, :3] += 110
        else:
            img[1:5, 1:5] -= 80
        rows.append((i, "bar corner dark".split()[k], k, bytearray(img.astype(np.uint8).tobytes())))
    rows.append((n, "bar", 0, bytearray(b"12")))
    return spark.createDataFrame(rows, "vec_id long, class_name string, class_index int, pixels binary").repartition(3)


def test_report_equals_written_predictions(spark, tmp_path):
    report = {r["class"]: r for r in classify_images(made_images(spark), str(tmp_path), SIDE).collect()}
    written = [(r.actual, r.predicted) for r in spark.read.parquet(str(tmp_path / "predictions")).collect()]
    assert len(written) == 48 == report["accuracy"].support
    for k, name in enumerate("bar corner dark".split()):
        hits = sum(a == p == k for a, p in written)
        assert report[name].support == sum(a == k for a, _ in written) == 16
        assert math.isclose(report[name].recall, hits / 16)
        assert math.isclose(report[name].precision, hits / max(1, sum(p == k for _, p in written)))
    assert math.isclose(report["accuracy"].f1, sum(a == p for a, p in written) / 48) and report["accuracy"].f1 > 0.9
    history = spark.read.parquet(str(tmp_path / "history")).orderBy("round").collect()
    assert history[-1].train_loss < history[0].train_loss / 2 and history[-1].validation_accuracy > 0.8
    assert spark.read.parquet(str(tmp_path / "history")).where(F.col("validation_loss").isNull()).count() == 0
