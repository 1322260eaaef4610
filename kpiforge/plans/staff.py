"""Staff reporting: headcount, payroll, top earners and salary uniqueness.

Staff rows take their department name from ``departments`` by id with a left
join, so staff in unknown departments stay in the reports with a NULL name.
Top-k reports use ``orderBy().limit()``, which Spark runs as a per-partition
top-k followed by a merge of k rows per partition, not a full sort. Where SQL
sorts NULL as the largest value, the same placement is written explicitly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiforge.sources.tables import read_table


def with_department_name(staff: DataFrame, departments: DataFrame) -> DataFrame:
    """Staff rows with ``department_name`` attached; NULL when the id has no row."""
    return staff.join(departments.select("department_id", "department_name"), "department_id", "left")


def above_salary(staff: DataFrame, threshold: int = 50000) -> DataFrame:
    """Every employee earning more than ``threshold``; NULL salaries are left out."""
    return staff.filter(F.col("salary") > threshold).select(*staff.columns)


def department_count(staff: DataFrame, department_id: int = 10) -> DataFrame:
    """One row: the number of employees in one department (0 when none)."""
    return staff.filter(F.col("department_id") == department_id).agg(F.count(F.lit(1)).alias("emp_count"))


def departments_with_staff(staff: DataFrame, departments: DataFrame) -> DataFrame:
    """Distinct names of departments that have at least one employee."""
    staffed = departments.join(staff.select("department_id"), "department_id", "left_semi")
    return staffed.select("department_name").distinct()


def headcount_pay(staff: DataFrame) -> DataFrame:
    """Headcount and mean salary per department id (NULL id is its own row)."""
    return staff.groupBy("department_id").agg(F.count(F.lit(1)).alias("emp_num"), F.avg("salary").alias("av_sal"))


def top_earners(staff: DataFrame, departments: DataFrame) -> DataFrame:
    """Every employee on the highest non-null salary, ties included."""
    top = staff.agg(F.max("salary").alias("salary"))
    winners = staff.join(top, "salary", "left_semi")
    return with_department_name(winners, departments).select("employee_id", "department_id", "department_name", "name")


def top_earner(staff: DataFrame, departments: DataFrame) -> DataFrame:
    """Exactly one employee: salary high to low with NULL first, then lowest id."""
    first = staff.orderBy(F.desc_nulls_first("salary"), F.asc("employee_id")).limit(1)
    return with_department_name(first, departments).select("employee_id", "department_id", "department_name", "name")


def payroll_by_department(staff: DataFrame, departments: DataFrame) -> DataFrame:
    """Total salary per department name, largest first (NULL name: unknown departments)."""
    return (
        with_department_name(staff, departments)
        .groupBy("department_name")
        .agg(F.sum("salary").alias("total_salary"))
        .orderBy(F.desc_nulls_first("total_salary"), F.asc_nulls_last("department_name"))
    )


def recent_hire_pay(staff: DataFrame, since: dt.date = dt.date(2022, 1, 1)) -> DataFrame:
    """Mean salary per employee name among those hired on or after ``since``."""
    return (
        staff.filter(F.col("hire_date") >= F.lit(since))
        .groupBy("name")
        .agg(F.avg("salary").alias("avg_salary"))
    )


def _departments_by_pay(staff: DataFrame, departments: DataFrame) -> DataFrame:
    return (
        with_department_name(staff, departments)
        .groupBy("department_name")
        .agg(F.avg("salary").alias("avg_salary"))
        .orderBy(F.desc_nulls_first("avg_salary"), F.asc_nulls_last("department_name"))
    )


def top_departments_by_pay(staff: DataFrame, departments: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` departments with the highest mean salary, ranked from 1."""
    top = _departments_by_pay(staff, departments).limit(k)
    order = Window.orderBy(F.desc_nulls_first("avg_salary"), F.asc_nulls_last("department_name"))
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "department_name", "avg_salary")


def nth_department_by_pay(staff: DataFrame, departments: DataFrame, n: int = 2) -> DataFrame:
    """The ``n``-th row of the mean-salary order (not the n-th distinct mean)."""
    return _departments_by_pay(staff, departments).offset(n - 1).limit(1)


def unique_salaries_in(staff: DataFrame, departments: DataFrame, department_name: str = "IT") -> DataFrame:
    """Distinct (name, department, salary) in one department whose salary is unique company-wide."""
    unique = (
        staff.where(F.col("salary").isNotNull())
        .groupBy("salary")
        .agg(F.count(F.lit(1)).alias("holders"))
        .where(F.col("holders") == 1)
    )
    members = with_department_name(staff, departments).where(F.col("department_name") == department_name)
    return members.join(unique, "salary", "left_semi").select("name", "department_name", "salary").distinct()


# Jobs over a folder of tables -------------------------------------------------


def _tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "staff"), read_table(spark, tables_dir, "departments")


def staff_listing_above_salary(spark: SparkSession, tables_dir: str, threshold: int = 50000) -> DataFrame:
    return above_salary(read_table(spark, tables_dir, "staff"), threshold)


def staff_department_count(spark: SparkSession, tables_dir: str, department_id: int = 10) -> DataFrame:
    return department_count(read_table(spark, tables_dir, "staff"), department_id)


def staff_departments_with_staff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return departments_with_staff(*_tables(spark, tables_dir))


def staff_department_headcount_pay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return headcount_pay(read_table(spark, tables_dir, "staff"))


def staff_top_earners(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_earners(*_tables(spark, tables_dir))


def staff_top_earner(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_earner(*_tables(spark, tables_dir))


def staff_payroll_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payroll_by_department(*_tables(spark, tables_dir))


def staff_recent_hire_pay(spark: SparkSession, tables_dir: str, since: dt.date = dt.date(2022, 1, 1)) -> DataFrame:
    return recent_hire_pay(read_table(spark, tables_dir, "staff"), since)


def staff_top3_departments_by_pay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_departments_by_pay(*_tables(spark, tables_dir), k=3)


def staff_second_department_by_pay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nth_department_by_pay(*_tables(spark, tables_dir), n=2)


def staff_unique_it_salaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unique_salaries_in(*_tables(spark, tables_dir), department_name="IT")


# DuckDB SQL stating what each job above returns, used by the tests --------------

STAFF_LISTING_ABOVE_SALARY_SQL = "SELECT * FROM staff WHERE salary > 50000"

STAFF_DEPARTMENT_COUNT_SQL = "SELECT count(*) AS emp_count FROM staff WHERE department_id = 10"

STAFF_DEPARTMENTS_WITH_STAFF_SQL = """
SELECT DISTINCT d.department_name FROM departments d
WHERE d.department_id IN (SELECT department_id FROM staff WHERE department_id IS NOT NULL)
"""

STAFF_DEPARTMENT_HEADCOUNT_PAY_SQL = """
SELECT department_id, count(*) AS emp_num, avg(salary) AS av_sal FROM staff GROUP BY department_id
"""

STAFF_TOP_EARNERS_SQL = """
SELECT s.employee_id, s.department_id, d.department_name, s.name
FROM staff s LEFT JOIN departments d ON s.department_id = d.department_id
WHERE s.salary = (SELECT max(salary) FROM staff)
"""

STAFF_TOP_EARNER_SQL = """
SELECT s.employee_id, s.department_id, d.department_name, s.name
FROM staff s LEFT JOIN departments d ON s.department_id = d.department_id
ORDER BY s.salary DESC NULLS FIRST, s.employee_id LIMIT 1
"""

STAFF_PAYROLL_BY_DEPARTMENT_SQL = """
SELECT d.department_name, CAST(sum(s.salary) AS BIGINT) AS total_salary
FROM staff s LEFT JOIN departments d ON s.department_id = d.department_id
GROUP BY d.department_name
"""

STAFF_RECENT_HIRE_PAY_SQL = """
SELECT name, avg(salary) AS avg_salary FROM staff WHERE hire_date >= DATE '2022-01-01' GROUP BY name
"""

_SQL_BY_PAY = """
SELECT d.department_name, avg(s.salary) AS avg_salary
FROM staff s LEFT JOIN departments d ON s.department_id = d.department_id
GROUP BY d.department_name
ORDER BY avg_salary DESC NULLS FIRST, d.department_name ASC NULLS LAST
"""

STAFF_TOP3_DEPARTMENTS_BY_PAY_SQL = f"""
SELECT CAST(row_number() OVER () AS INTEGER) AS rank, department_name, avg_salary
FROM ({_SQL_BY_PAY} LIMIT 3)
"""

STAFF_SECOND_DEPARTMENT_BY_PAY_SQL = f"{_SQL_BY_PAY} LIMIT 1 OFFSET 1"

STAFF_UNIQUE_IT_SALARIES_SQL = """
SELECT DISTINCT s.name, d.department_name, s.salary
FROM staff s JOIN departments d ON s.department_id = d.department_id
WHERE d.department_name = 'IT'
  AND s.salary IN (SELECT salary FROM staff WHERE salary IS NOT NULL GROUP BY salary HAVING count(*) = 1)
"""
