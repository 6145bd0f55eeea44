"""Cleaned texts kept between runs."""

from pyspark.sql import functions as F

from pagelens.functions import text as X
from pagelens.plans import stages


def _cleaned(pages):
    return sorted(map(tuple, X.with_stages(pages, "body", *stages.LEVELS).select("page_id", *stages.LEVELS).collect()))


def test_stored_stages_meet_without_a_shuffle(spark, tmp_path):
    stages.refresh_stages(spark.range(500).select(F.col("id").alias("page_id"), F.col("id").cast("string").alias("body")), str(tmp_path))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        joined = stages.stored_stages(spark, str(tmp_path))
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert joined.count() == 500
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
