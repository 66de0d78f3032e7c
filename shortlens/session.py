"""Session helpers: building a session and finding a shared output folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the library assumes: ANSI SQL semantics and adaptive execution,
# which splits skewed join partitions and coalesces small shuffle outputs.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    # Stream state (seen page keys, hourly windows, per-day tag counts) grows
    # with the data; RocksDB keeps it on local disk instead of the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# A Parquet writer gathers a hundred rows before it first looks at their size, and
# keeps the smallest and largest value of every row group until the file is closed.
# Both are too much where a row holds a text of many megabytes.  A reader takes up to
# a row group at once, so row groups are smaller as well.
LONG_TEXT_CONF = {
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.block.size": str(32 << 20),
}


def allow_long_texts(spark: SparkSession, *columns: str) -> None:
    """Let this session write rows whose ``columns`` hold texts of many
    megabytes as Parquet.  This changes what a writer holds in memory and which
    statistics it adds, not the rows."""
    without = {f"parquet.column.statistics.enabled#{c}": "false" for c in columns}
    for key, value in (LONG_TEXT_CONF | without).items():
        spark.conf.set(key, value)


def build_session(master: str = "local[*]", app_name: str = "shortlens",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's
    checkpoint directory).  Jobs write their tables, stream checkpoints and
    lineage cuts below it, so every executor can read them back."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by the cluster")
        # A single-machine session has no shared folder to name; give it a
        # private one so that stage tables and stream state have a home.
        root = tempfile.mkdtemp(prefix="shortlens-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/shortlens/{name}/{uuid.uuid4().hex}"
