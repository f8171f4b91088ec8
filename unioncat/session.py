"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job assumes: UTC timestamps (feed datestamps end in a
# literal Z), adaptive execution for skewed keys and small-partition
# coalescing, and Arrow for the few pandas steps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


#: Text of pages or records that one task of a shuffle gets at most, if it is dealt out evenly.
TASK_BYTES = 64 << 20


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings above to an existing session."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


def build_session(master: str = "local[*]", partitions: int = 8, app: str = "unioncat",
                  extra: dict | None = None) -> SparkSession:
    """A local session for development and tests; ``extra`` adds builder settings."""
    b = (SparkSession.builder.master(master).appName(app)
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         .config("spark.sql.shuffle.partitions", str(partitions)))
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables and checkpoints here, never to a
    machine-local temporary folder.  The setting must be present; tests set
    their own when it is missing.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder")
    return d.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/unioncat/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Runtime settings that hold in this block."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Writes in this block give the disk space of their shuffles back as soon as they end.

    Otherwise shuffle files stay until the driver happens to collect garbage, and a job of many steps keeps those of all
    of them.  Rows are read from what was written, so nothing needs the shuffles again.
    """
    with _settings(spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}):
        yield


@contextmanager
def small_tasks(spark: SparkSession, text_bytes: int) -> Iterator[None]:
    """Queries in this block get tasks small enough to sort rows with ``text_bytes`` of text, in all, in memory.

    Sorts of record text otherwise outgrow a task as the tables grow, and are written to disk and read again.  Adaptive
    execution joins the tasks that turn out too small.
    """
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    while tasks * TASK_BYTES < text_bytes:
        tasks *= 2
    with _settings(spark, {"spark.sql.shuffle.partitions": str(tasks), "spark.sql.files.maxPartitionBytes": "32m",
                           "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m"}):
        yield


def write_tasks(spark: SparkSession, text_bytes: int = 0) -> int:
    """Tasks for a write that files rows into many folders by a key.

    The shuffle partition setting, at least the cluster's parallelism, and
    enough for each to sort its part of ``text_bytes`` in memory.  The
    count is given explicitly, because adaptive execution would fold a
    repartition of small rows into a few tasks, each then creating thousands
    of folders in turn.
    """
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism, -(-text_bytes // TASK_BYTES))


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext`` checkpoints at the shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
