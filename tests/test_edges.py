"""Inputs at the edge of a rule; all of them are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from unioncat.functions.filing import filing_key


def test_accented_double_letters(spark):
    keys = spark.createDataFrame([("Ǽon",), ("ǿre",)], "t string").select(filing_key(F.col("t"))).collect()
    assert [r[0] for r in keys] == ["AEON", "ORE"]
