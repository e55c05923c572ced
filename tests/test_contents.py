"""Raw rows against landed rows, with nulls, copies and columns that only one side has."""

from pyspark.sql import functions as F

from tidemark.operators.audit import compare_contents


def test_rows_are_compared_by_all_columns(spark):
    landed = spark.createDataFrame([("d", "x", None), ("d", "x", None), ("d", None, "x"), ("e", "", "y"), ("e", "a", "y")], "day string, a string, B string")
    raw = spark.createDataFrame([("x", "d", 1), ("x", "d", 1), (None, "d", 1), (None, "e", 1), ("a", "e", 1)], "a string, day string, extra int")
    got = compare_contents(landed, raw.withColumn("b", F.when(F.col("a") == "a", "y")), F.col("day")).collect()
    assert {tuple(r) for r in got} == {("d", 3, 3, 1, 1), ("e", 2, 2, 1, 1)}
    same = compare_contents(landed, landed, F.col("day")).collect()
    assert {tuple(r) for r in same} == {("d", 3, 3, 0, 0), ("e", 2, 2, 0, 0)}
