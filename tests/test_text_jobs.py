import pytest
from quarry.plans import reviews as RV


def test_versions_are_ordered_by_number(spark):
    # Made-up versions: long numbers, leading and trailing zeros, and texts that are no versions.
    order = ["0", "0.0.1", "1.0", "1.2", "1.2.0", "1.02.1", "1.10", "2", "99999999999999999999.1", "100000000000000000000"]
    rows = [(v, "app", v, n) for n, v in enumerate(order)] + [(f"bad{v}", "app", v, 5) for v in ("", "1.", ".1", "1.x", "1.2\n", None)]
    table = spark.createDataFrame(rows, "reviewId string, appId string, reviewCreatedVersion string, score long")
    got = {r.version: (r.previous_version, r.score_change) for r in RV.version_scores(table).collect()}
    assert got == {v: (order[n - 1], 1.0) if n else (None, None) for n, v in enumerate(order)}
