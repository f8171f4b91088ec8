"""Archive folders that tasks write themselves hold what Spark's partitioned writer would put there."""

import os
import threading

import pytest
from pyspark.sql import functions as F

from unioncat.session import TASK_BYTES, write_tasks
from unioncat.sources import feed


@pytest.fixture()
def pages(spark):
    """Pages made up for the test: odd feed names, text that is not valid UTF-8, and one hour with several pages."""
    rows = [(source, f"p{n}", f"2030-0{1 + n % 3}-01 0{n % 7}:00:00.25", n, f"no page {n} é") for source in ("A", "b/ö=%:[1]", "", "7") for n in range(20)]
    made = spark.createDataFrame(rows, "source string, path string, day string, page_no int, xml string")
    broken = F.expr("CAST(concat(CAST(xml AS BINARY), X'FF00C3') AS STRING)")
    return made.select("source", "path", F.col("day").cast("timestamp").alias("window_start"), "page_no", F.when(F.col("page_no") == 3, broken).otherwise(F.col("xml")).alias("xml"))


def test_tasks_grow_with_the_text(spark):
    assert write_tasks(spark, 1000 * TASK_BYTES + 1) == 1001
    assert write_tasks(spark, 1) == write_tasks(spark)
