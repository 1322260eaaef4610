"""CSV files read in parts give the rows that a single task reads from the whole file."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import types as T
from kpiforge.sources.csv_records import read_csv_in_parts

SCHEMA = T.StructType([T.StructField("id", T.LongType()), *(T.StructField(n, T.StringType()) for n in ("a", "b b", "c")), T.StructField("d", T.DoubleType())])


@pytest.fixture
def part_bytes(spark):
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    yield lambda n: (spark.conf.set(key, str(n)), spark.conf.set("spark.sql.files.openCostInBytes", "0"))
    spark.conf.set(key, before)
    spark.conf.unset("spark.sql.files.openCostInBytes")


def test_a_record_longer_than_many_parts_and_several_files(spark, part_bytes, tmp_path):
    long = "line\n" * 400 + '"' + "\nend" * 300
    (tmp_path / "a.csv").write_text(f'id,"a",b b,c,d\r\n1,"{long.replace(chr(34), chr(34) * 2)}",,"",2.5\r\n2,x,y,z,\r\n')
    (tmp_path / "b.csv").write_text("id,a,b b,c,d\n3,NA,,,1e3")
    (tmp_path / "c.csv").write_text("id,a,b b,c,d\n")
    part_bytes(100)
    rows = sorted(map(tuple, read_csv_in_parts(spark, str(tmp_path), SCHEMA).collect()))
    assert rows == [(1, long, None, "", 2.5), (2, "x", "y", "z", None), (3, None, None, None, 1000.0)]
