from pyspark.sql import functions as F

from quarry.operators.windows import rank_in_ranges
from quarry.plans import sales as S

from table_checks import ODD, SF, assert_frame_matches_sql


def test_report_matches_sql(spark):
    for folder in (SF, ODD):
        assert_frame_matches_sql(S.sales_performance_report(spark, folder), S.SALES_PERFORMANCE_REPORT_SQL, folder)


def test_ranks_run_through_all_ranges(spark):
    df = spark.range(5000).select(F.when(F.col("id") % 5 != 0, F.col("id") % 5).alias("g"), (F.col("id") * 7919 % 5003).alias("v"))
    ranked = rank_in_ranges(df, ["g"], [F.desc("v")]).collect()
    by_group = {}
    for r in sorted(ranked, key=lambda r: -r.v):
        by_group.setdefault(r.g, []).append(r["rank"])
    assert len(by_group) == 5 and all(ranks == list(range(1, 1001)) for ranks in by_group.values())
