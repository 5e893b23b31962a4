"""Employee and department jobs: joins, grouping, ranking, running totals, sorting."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from vigil.operators import analytic as W
from vigil.session import ship_package
from vigil.sources.tables import load


def employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "employees")


def employee_department_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees with their department's name; unmatched employees are dropped."""
    e = employees(spark, data_dir)
    d = load(spark, data_dir, "departments")
    return e.join(d, e["dept"] == d["dept_id"]).select(e["id"], e["name"], e["dept"], d["name"].alias("dept_name"))


EMPLOYEE_DEPARTMENT_JOIN_SQL = """
SELECT e.id, e.name, e.dept, d.name AS dept_name FROM employees e, departments d WHERE e.dept = d.dept_id
"""


def department_member_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted employee ids per department value (null is its own group)."""
    return (employees(spark, data_dir).groupBy("dept")
            .agg(F.sort_array(F.collect_list("id")).alias("ids"), F.count("*").alias("n")))


DEPARTMENT_MEMBER_IDS_SQL = """
SELECT dept, list(id ORDER BY id) AS ids, count(*) AS n FROM employees GROUP BY dept
"""


@pandas_udf(DoubleType())
def average_of_parts(part_sum: pd.Series, part_count: pd.Series) -> float:
    """Merge (sum, count) partial buffers into a mean rounded half up to 2 places."""
    total = int(part_sum.fillna(0).sum())
    count = int(part_count.fillna(0).sum())
    if count == 0:
        return None
    exact = Decimal(total) / Decimal(count)
    return float(exact.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def register_average(spark: SparkSession, name: str = "avg_of_parts") -> str:
    """Register the merging aggregate so SQL can call it by name."""
    ship_package(spark)
    spark.udf.register(name, average_of_parts)
    return name


def dept_average_salary(spark: SparkSession, data_dir: str, buckets: int = 64) -> DataFrame:
    """Average salary per department through a registered aggregate, from SQL.

    Each department is first folded into at most ``buckets`` (sum, count)
    partial rows with built-in aggregation, so the registered function only
    merges those small buffers, never a whole department.
    """
    fn = register_average(spark)
    employees(spark, data_dir).createOrReplaceTempView("vigil_employees")
    return spark.sql(f"""
        SELECT dept, {fn}(part_sum, part_count) AS avg_salary
        FROM (SELECT dept, pmod(hash(id), {buckets}) AS part,
                     sum(CAST(salary AS BIGINT)) AS part_sum, count(salary) AS part_count
              FROM vigil_employees GROUP BY dept, pmod(hash(id), {buckets}))
        GROUP BY dept""")


DEPT_AVERAGE_SALARY_SQL = """
SELECT dept, round(avg(salary::DECIMAL(38,10)), 2)::DOUBLE AS avg_salary FROM employees GROUP BY dept
"""


def _base(spark, data_dir):
    return employees(spark, data_dir).select("id", "dept", "salary")


def salary_row_number(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.row_number_by_value(_base(spark, data_dir), ["dept"], "salary", "id", "r")


SALARY_ROW_NUMBER_SQL = """
SELECT id, dept, salary, CAST(row_number() OVER (PARTITION BY dept ORDER BY salary NULLS FIRST, id) AS INTEGER) AS r
FROM employees
"""


def salary_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.rank_by_value(_base(spark, data_dir), ["dept"], "salary", "r")


SALARY_RANK_SQL = """
SELECT id, dept, salary, CAST(rank() OVER (PARTITION BY dept ORDER BY salary NULLS FIRST) AS INTEGER) AS r
FROM employees
"""


def salary_dense_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.rank_by_value(_base(spark, data_dir), ["dept"], "salary", "r", dense=True).withColumn(
        "r", F.col("r").cast("int"))


SALARY_DENSE_RANK_SQL = """
SELECT id, dept, salary, CAST(dense_rank() OVER (PARTITION BY dept ORDER BY salary NULLS FIRST) AS INTEGER) AS r
FROM employees
"""


def dept_salary_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.group_total(_base(spark, data_dir), ["dept"], "salary", "dept_total")


DEPT_SALARY_TOTAL_SQL = """
SELECT id, dept, salary, sum(salary) OVER (PARTITION BY dept)::BIGINT AS dept_total FROM employees
"""


def salary_global_running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.running_total_by_value(employees(spark, data_dir).select("id", "salary"), [], "salary")


SALARY_GLOBAL_RUNNING_SUM_SQL = """
SELECT id, salary, CASE WHEN salary IS NOT NULL THEN sum(salary) OVER (ORDER BY salary NULLS FIRST
       RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END::BIGINT AS running
FROM employees
"""


def dept_salary_running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.running_total_by_value(_base(spark, data_dir), ["dept"], "salary")


DEPT_SALARY_RUNNING_SUM_SQL = """
SELECT id, dept, salary, CASE WHEN salary IS NOT NULL THEN sum(salary) OVER (PARTITION BY dept
       ORDER BY salary NULLS FIRST RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END::BIGINT AS running
FROM employees
"""


def employee_salary_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position by salary ascending, nulls first (ties take any order among themselves)."""
    e = employees(spark, data_dir).select("id", "salary")
    return W.position_by_value(e, "salary", "id").select("id", "salary", "position")


EMPLOYEE_SALARY_SORTED_SQL = """
SELECT id, salary, row_number() OVER (ORDER BY salary NULLS FIRST, id) AS position FROM employees
"""


def employee_sorted_mixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position by salary descending (nulls last), then id ascending."""
    e = employees(spark, data_dir).select("id", "salary")
    return W.position_by_value(e, "salary", "id", descending=True).select("position", "id", "salary")


EMPLOYEE_SORTED_MIXED_SQL = """
SELECT row_number() OVER (ORDER BY salary DESC NULLS LAST, id) AS position, id, salary FROM employees
"""


SUBJECTS = ["chinese", "math", "english", "physics", "history"]


def pivot_max(df: DataFrame, key: str, label: str, value: str, labels: list[str]) -> DataFrame:
    """One row per key, one column per label: max of the value where the label matches, else 0."""
    return df.groupBy(key).agg(*[
        F.max(F.when(F.col(label) == F.lit(x), F.col(value)).otherwise(F.lit(0))).alias(x) for x in labels])


def exam_score_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return pivot_max(load(spark, data_dir, "exam_scores"), "stu_id", "subject", "score", SUBJECTS)


EXAM_SCORE_PIVOT_SQL = "SELECT stu_id, " + ", ".join(
    f"max(CASE WHEN subject = '{s}' THEN score ELSE 0 END) AS {s}" for s in SUBJECTS) + \
    " FROM exam_scores GROUP BY stu_id"
