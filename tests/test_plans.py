"""Plan shape: the batch risk report stays in the JVM, joins are equi-joins, global scans stay distributed."""

from vigil.operators.scan import Scan, prefix_scan
from vigil.plans import login, staff
from pyspark.sql import functions as F


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_risk_report_has_no_python_and_no_cartesian(spark, small_dir):
    plan = _plan(login.score_attempts(login.parsed_events(spark, small_dir), all_rules=True))
    for op in ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct",
               "BroadcastNestedLoopJoin"]:
        assert op not in plan


def test_comma_join_becomes_an_equi_join(spark, small_dir):
    staff.employees(spark, small_dir).createOrReplaceTempView("e")
    from vigil.sources.tables import load
    load(spark, small_dir, "departments").createOrReplaceTempView("d")
    plan = _plan(spark.sql("SELECT e.id, d.name FROM e, d WHERE e.dept = d.dept_id"))
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_keyless_scan_windows_only_the_bucket_table(spark):
    df = spark.range(0, 20000).select(F.col("id").alias("seq"), (F.col("id") * 7 % 1000).alias("v"))
    out = prefix_scan(df, [], ["seq"], [Scan("m", "max", F.col("v"))], buckets=16)
    plan = _plan(out)
    # The data itself is windowed per bucket; only the 16-row carry table meets in one partition.
    assert "hashpartitioning(_scan_bucket" in plan
    assert out.where("m IS NULL").count() == 0
