"""Headed UTF-8 CSV hand-off with a declared schema.

Quoting follows RFC 4180 (a quote inside a field is doubled), white space at
field edges is kept, nulls are written as empty unquoted fields and empty
strings as a quoted empty field.  On the way back a quoted empty field is
read as a private-use marker character and turned back into an empty
string, so nulls and empty strings stay apart.
Timestamps carry microseconds and an offset; doubles are written in their
shortest exact form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "multiLine": "true",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with headed CSV part files."""
    # A text that begins with the marker gets one more, so that it comes back.
    df = df.select(*[
        F.when(F.col(f.name).startswith(EMPTY_MARKER), F.concat(F.lit(EMPTY_MARKER), F.col(f.name)))
        .otherwise(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields])
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


EMPTY_MARKER = "\ue000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by :func:`write_csv` with a declared schema."""
    df = spark.read.schema(schema).options(**CSV_OPTIONS).option("emptyValue", EMPTY_MARKER).csv(path)
    return df.select(*[
        F.when(F.col(f.name) == EMPTY_MARKER, F.lit(""))
        .when(F.col(f.name).startswith(EMPTY_MARKER), F.substring(f.name, 2, 2**31 - 1))
        .otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in schema.fields])
