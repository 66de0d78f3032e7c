"""Parquet snapshots: overwrite a stage table, or append only the rows whose
key is not yet stored so that re-running a landing adds nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")) or (
        fs.exists(hadoop_path) and len(fs.listStatus(hadoop_path)) > 0)


def overwrite(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the new snapshot at ``path`` and return a reader of it,
    which also cuts the lineage of later stages."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_new(df: DataFrame, path: str, keys: list[str]) -> DataFrame:
    """Append the rows of ``df`` whose ``keys`` are not stored at ``path`` yet
    and return a reader of the whole table.  Appending the same rows twice
    leaves the table unchanged."""
    spark = df.sparkSession
    if table_exists(spark, path):
        stored = spark.read.schema(df.schema).parquet(path).select(*keys)
        df = df.join(stored, keys, "left_anti")
    df.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
