import time

import pytest
from pyspark.sql import functions as F

from unioncat import session
from unioncat.plans import common, harvest, state


def shuffle_files(spark):
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {files.apply(i).getName() for i in range(files.size()) if files.apply(i).getName().startswith("shuffle_")}


def left_over(spark, before):
    """Shuffle files that are still there a moment later."""
    for _ in range(50):
        left = shuffle_files(spark) - before
        if not left:
            break
        time.sleep(0.1)
    return left


def test_stored_rows_leave_no_shuffle_files(spark):
    before = shuffle_files(spark)
    rows = state.stored(spark.range(1000).selectExpr("id % 10 AS k").groupBy("k").count(), "test-rows")
    assert not left_over(spark, before)
    assert {tuple(r) for r in rows.collect()} == {(k, 100) for k in range(10)}


def test_stored_documents_leave_no_shuffle_files(spark):
    tables = pytest.importorskip("unioncat.llm.tables")
    before = shuffle_files(spark)
    rows = tables.stored(spark.range(1000).selectExpr("id % 10 AS k").distinct(), "test-documents")
    assert not left_over(spark, before) and rows.count() == 10


def test_tasks_stay_small_as_text_grows(spark):
    name = "spark.sql.shuffle.partitions"
    before = int(spark.conf.get(name))
    with session.small_tasks(spark, 0):
        assert int(spark.conf.get(name)) == before
    with session.small_tasks(spark, 100 * before * session.TASK_BYTES):
        assert 100 * before <= int(spark.conf.get(name)) < 200 * before
    assert int(spark.conf.get(name)) == before


def test_pages_are_spread_without_sorting_their_text(spark, data_dir):
    plan = common.pages(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" in plan and "RoundRobin" not in plan


def test_tasks_follow_the_text_of_stored_records(spark, data_dir, monkeypatch):
    told = []

    def noted(session_, text_bytes):
        told.append(text_bytes)
        return session.small_tasks(session_, text_bytes)

    root = f"{data_dir}/sf0.001"
    xml = common.stored_records(spark, root).agg(F.sum(F.octet_length("xml"))).first()[0]
    for module in (harvest, state):
        monkeypatch.setattr(module, "small_tasks", noted)
    assert harvest.rekey_records(spark, root).count() and told == [xml]
    state.index_words(common.saved_store(spark, root))
    assert len(told) == 2 and told[1] > 0
