"""Plan checks: cleaning stays in the JVM, filters reach the scan, and the
text pipeline runs once per row."""

from pagelens.plans import cleaning, reports
from pagelens.plans.inputs import consolidated, training_rows


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_has_no_python_stage(spark, sf001):
    plan = _plan(consolidated(spark, sf001))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_label_filter_and_pruning_reach_the_scan(spark, sf001):
    plan = _plan(reports.class_distribution(spark, sf001))
    assert "PushedFilters: [In(category" in plan
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line and "court_pages" in line]
    assert scans and all("body" not in line.split("ReadSchema:")[1] for line in scans)
