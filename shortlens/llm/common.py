"""Small helpers that the corpus operators share."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shortlens.session import run_folder

# A word is a run of characters other than the space and the ASCII controls
# tab, line feed, vertical tab, form feed and carriage return.  bytes.split()
# cuts at exactly these six characters.
WORD_BREAKS = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and read it back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation,
    and later steps that read the table several times do not repeat its plan."""
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file, from ``folder`` or else ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def split_bucket(id_column: str, modulus: int) -> Column:
    """``crc32`` of the id's decimal text modulo ``modulus``: a split that
    depends on nothing but the id.  A null id counts as the empty text."""
    return F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit("")).cast("binary")) % modulus


def binary_values(column) -> list:
    """Values of an Arrow string column as ``bytes`` (``None`` stays)."""
    import pyarrow as pa

    return column.cast(pa.binary()).to_pylist()
