"""Small profiling and grading jobs from the project's exercises, re-aimed at tables.

* Text profiling counts the distinct characters of every value of a text
  column, a quick signal of repetitive or junk text.
* Grading turns numeric scores into letter bands and numbers the rows in a
  stable order, with positions computed by a distributed sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.functions.text import distinct_code_points
from kpiforge.operators.ordering import band, with_positions
from kpiforge.sources.tables import read_table

# Letter grades by lower bound: A from 90, B from 80, C below.
GRADE_BANDS = [(90, "A"), (80, "B")]
BELOW_LOWEST_GRADE = "C"


def distinct_char_profile(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Number of distinct code points in each text value, per key."""
    return docs.select(key, distinct_code_points(F.col(text)).alias("distinct_chars"))


def grade(score: Column) -> Column:
    """Letter grade of a score: A for 90 and above, B from 80, C below; NULL stays NULL."""
    return band(score, GRADE_BANDS, BELOW_LOWEST_GRADE)


def graded_rows(scores: DataFrame, order: str, score: str = "score", prefix: str = "Student ") -> DataFrame:
    """Label rows ``prefix + position`` in ``order`` and grade their scores."""
    positioned = with_positions(scores, [order], "_pos")
    return positioned.select(
        F.concat(F.lit(prefix), F.col("_pos").cast("string")).alias("label"),
        F.col(score).cast("int").alias("score"),
        grade(F.col(score)).alias("grade"),
    )


def customer_scores(customers: DataFrame) -> DataFrame:
    """Stand-in scores for grading: 60 plus the customer key modulo 41."""
    return customers.select("c_custkey", (F.lit(60) + F.pmod(F.col("c_custkey"), F.lit(41))).cast("int").alias("score"))


def text_distinct_char_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_char_profile(read_table(spark, tables_dir, "documents"))


def score_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graded_rows(customer_scores(read_table(spark, tables_dir, "customer")), "c_custkey")


SCORE_GRADES_SQL = """
SELECT 'Student ' || CAST(row_number() OVER (ORDER BY c_custkey) AS VARCHAR) AS label,
       CAST(60 + c_custkey % 41 AS INTEGER) AS score,
       CASE WHEN 60 + c_custkey % 41 >= 90 THEN 'A' WHEN 60 + c_custkey % 41 >= 80 THEN 'B' ELSE 'C' END AS grade
FROM customer
"""

TEXT_DISTINCT_CHAR_PROFILE_SQL = """
SELECT doc_id, CAST(CASE WHEN text IS NULL THEN NULL WHEN text = '' THEN 0 ELSE length(list_distinct(string_split(text, ''))) END AS INTEGER) AS distinct_chars
FROM documents
"""
