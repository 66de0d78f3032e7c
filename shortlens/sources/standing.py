"""Standing tables: named outputs that later runs append to or replace.

A table that grows is a folder of parts, one per append, named after the range
of keys it holds.  An append looks only into parts whose range meets its own,
so landing new pages does not read what was landed before.

Tables that are replaced together lie in one version folder.  A marker written
at the end switches readers to it, so a run that stops half-way leaves the
earlier tables in force.  Earlier versions stay until their owner deletes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shortlens.sources.snapshots import table_exists

FIRST, LAST = "first_key", "last_key"
PUBLISHED = "_published"


def _parts(spark: SparkSession, path: str, schema: T.StructType, key: str) -> DataFrame:
    kind = schema[key].dataType
    full = T.StructType([*schema.fields, T.StructField(FIRST, kind), T.StructField(LAST, kind)])
    return spark.read.schema(full).parquet(path) if table_exists(spark, path) else spark.createDataFrame([], full)


def stored_rows(spark: SparkSession, path: str, schema: T.StructType, key: str) -> DataFrame:
    """All rows of a growing table; none if nothing was appended yet."""
    return _parts(spark, path, schema, key).select(*schema.fieldNames())


def append_rows(rows: DataFrame, path: str, key: str, span: tuple | None = None) -> int:
    """Append the ``rows`` whose ``key`` is not stored yet and return their
    number.  ``span`` says in which range their keys lie, if the caller knows;
    else the rows are asked first.  A stopped append can be repeated."""
    low, high = span or rows.agg(F.min(key), F.max(key)).first()
    if low is None:
        return 0
    spark = rows.sparkSession

    def parts():
        return _parts(spark, path, rows.schema, key)

    own = (F.col(FIRST) == F.lit(low)) & (F.col(LAST) == F.lit(high))
    before = parts().where(own).count()
    # Conditions on the range choose folders; the others are not opened.
    near = parts().where((F.col(FIRST) <= F.lit(high)) & (F.col(LAST) >= F.lit(low))).select(key)
    kind = rows.schema[key].dataType
    (rows.join(near, key, "left_anti").select(*rows.columns)
     .withColumns({FIRST: F.lit(low).cast(kind), LAST: F.lit(high).cast(kind)})
     .write.mode("append").partitionBy(FIRST, LAST).parquet(path))
    return parts().where(own).count() - before


def _marks(spark: SparkSession, folder: str) -> tuple[list[str], object, object]:
    """Names of the markers of ``folder``, with what is needed to add one."""
    jvm = spark.sparkContext._jvm
    at = jvm.org.apache.hadoop.fs.Path(f"{folder}/{PUBLISHED}")
    fs = at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in fs.listStatus(at)) if fs.exists(at) else [], fs, jvm


def new_version(folder: str) -> str:
    """A fresh folder for the next version of the tables of ``folder``."""
    return f"{folder}/version-{uuid.uuid4().hex}"


def publish(spark: SparkSession, folder: str, version: str) -> None:
    """Make a complete ``version`` the one that readers get."""
    marks, fs, jvm = _marks(spark, folder)
    number = int(marks[-1].split(".")[0]) + 1 if marks else 1
    name = version.rsplit("/", 1)[1]
    fs.create(jvm.org.apache.hadoop.fs.Path(f"{folder}/{PUBLISHED}/{number:010d}.{name}"), False).close()


def is_published(spark: SparkSession, folder: str) -> bool:
    return bool(_marks(spark, folder)[0])


def published(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The ``table`` of the version that was published last."""
    marks, _, _ = _marks(spark, folder)
    if not marks:
        raise FileNotFoundError(f"nothing was published in {folder}")
    return spark.read.parquet(f"{folder}/{marks[-1].split('.', 1)[1]}/{table}")
