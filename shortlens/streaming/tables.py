"""Tables that micro-batches write, in two forms.

Batch tables keep what each batch gives in its own folder and are merged when
they are read (``add_batch``, then ``all_rows``, ``newest`` or ``totals``).

Versioned tables hold state that the next batch needs.  Each merge writes a complete new version folder and then a commit marker; a
reader takes the newest committed version.  A batch replayed after a failure
finds its rows already merged (the merge is keyed), so a restart neither
loses nor doubles rows.  Old versions are left in place for audit and
time travel; the job never deletes what it did not create in the same run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_MARKER = "_COMMITTED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return "*" not in path and fs.exists(p) and fs.getFileStatus(p).isDirectory()


def committed_versions(spark: SparkSession, folder: str) -> list[int]:
    fs, p, jvm = _fs(spark, folder)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("v") and name[1:].isdigit():
            marker = jvm.org.apache.hadoop.fs.Path(st.getPath(), COMMIT_MARKER)
            if fs.exists(marker):
                out.append(int(name[1:]))
    return sorted(out)


def version_path(folder: str, version: int) -> str:
    return f"{folder}/v{version:010d}"


def latest(spark: SparkSession, folder: str, part: str, schema: T.StructType) -> DataFrame:
    """The newest committed ``part`` table, or an empty one."""
    versions = committed_versions(spark, folder)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{version_path(folder, versions[-1])}/{part}")


def committed(spark: SparkSession, folder: str, part: str, schema: T.StructType) -> DataFrame:
    """The rows of ``part`` in all committed versions together.  What a stopped
    commit left behind is not among them."""
    paths = [f"{version_path(folder, v)}/{part}" for v in committed_versions(spark, folder)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def commit(spark: SparkSession, folder: str, parts: dict[str, DataFrame]) -> int:
    """Write ``parts`` as the next version and mark it committed."""
    versions = committed_versions(spark, folder)
    version = (versions[-1] + 1) if versions else 1
    base = version_path(folder, version)
    for name, df in parts.items():
        df.write.mode("overwrite").parquet(f"{base}/{name}")
    fs, _, jvm = _fs(spark, base)
    fs.create(jvm.org.apache.hadoop.fs.Path(f"{base}/{COMMIT_MARKER}"), True).close()
    return version


BATCH = "_batch"


def _stored_batches(spark: SparkSession, folder: str) -> dict[int, str]:
    """Path of each committed batch by its id."""
    fs, p, jvm = _fs(spark, folder)
    found = {}
    for st in fs.listStatus(p) if fs.exists(p) else []:
        name = st.getPath().getName()
        if name.startswith("batch-") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), COMMIT_MARKER)):
            found.setdefault(int(name.split("-")[1]), f"{folder}/{name}")
    return found


def add_batch(spark: SparkSession, folder: str, rows: DataFrame, epoch: int) -> None:
    """Store what one micro-batch gives, in a folder of its own.  A batch that
    is stored already is skipped, and what a stopped attempt left behind is
    never read, so a replay neither loses nor doubles rows.  The work does not
    grow with the batches before."""
    if epoch in _stored_batches(spark, folder):
        return
    path = f"{folder}/batch-{epoch}-{uuid.uuid4().hex}"
    rows.withColumn(BATCH, F.lit(epoch).cast("long")).write.parquet(path)
    fs, _, jvm = _fs(spark, path)
    fs.create(jvm.org.apache.hadoop.fs.Path(f"{path}/{COMMIT_MARKER}"), True).close()


def all_rows(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """The rows of all stored batches, with their batch id."""
    full = T.StructType(schema.fields + [T.StructField(BATCH, T.LongType())])
    paths = list(_stored_batches(spark, folder).values())
    return spark.read.schema(full).parquet(*paths) if paths else spark.createDataFrame([], full)


def newest(spark: SparkSession, folder: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """For each key the values of the last batch that holds it, for batches
    that carry complete new values such as running totals."""
    values = [f for f in schema.fieldNames() if f not in keys]
    last = F.max(F.struct(BATCH, *values)).alias("last")
    return (all_rows(spark, folder, schema).groupBy(*keys).agg(last)
            .select(*[F.col(f"last.{f}").alias(f) if f in values else F.col(f)
                      for f in schema.fieldNames()]))


def totals(spark: SparkSession, folder: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """For each key the sums over all batches."""
    sums = [F.sum(f).alias(f) for f in schema.fieldNames() if f not in keys]
    return all_rows(spark, folder, schema).groupBy(*keys).agg(*sums).select(*schema.fieldNames())
