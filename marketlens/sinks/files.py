"""File sinks: stamped CSV exports, typed Parquet extracts and stamp partitions."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.naming import snapshot_name

# CSV options that keep values as they are: quotes doubled rather than
# backslash-escaped, no trimming, NULL and empty text both written as an
# empty field, UTF-8.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def replace_output(spark: SparkSession, path: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a new folder beside ``path``, then put it in the place of ``path``.

    A run that fails leaves the earlier output as it was.  After a successful
    one the earlier output remains beside the new one as ``_previous-<run>``,
    which Spark's readers skip.
    """
    jvm = spark._jvm
    target = jvm.org.apache.hadoop.fs.Path(path.rstrip("/"))
    run = uuid.uuid4().hex[:12]
    staged, previous = (jvm.org.apache.hadoop.fs.Path(target.getParent(), f"_{kind}-{run}") for kind in ("staged", "previous"))
    write(staged.toString())
    store = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if store.exists(target) and not store.rename(target, previous):
        raise OSError(f"{path} cannot be replaced")
    if not store.rename(staged, target):
        raise OSError(f"{path} cannot be put in place")
    return path


def _flat(df: DataFrame) -> DataFrame:
    """Nested columns as JSON text, since CSV holds only flat values."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            cols.append(F.to_json(F.col(f"`{f.name}`")).alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`"))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, headers: Mapping[str, str] | None = None, single_file: bool = False) -> str:
    """Write ``df`` as CSV at ``path`` (a directory), replacing what was there.

    ``headers`` renames columns to display headers.  A header row is written
    even when there are no rows.  ``single_file`` gathers the rows into one
    part file; leave it off for large outputs.
    """
    out = _flat(df)
    if headers:
        out = out.select(*[F.col(f"`{c}`").alias(headers.get(c, c)) for c in out.columns])
    if single_file:
        out = out.coalesce(1)
    return replace_output(df.sparkSession, path, lambda to: out.write.options(**CSV_OPTIONS).csv(to))


def read_export(spark, path: str, schema: T.StructType) -> DataFrame:
    """A written CSV export read back with the report's own types.

    Columns are matched by position, so display headers do not matter; the
    result is what a reader of the file gets.
    """
    opts = {k: v for k, v in CSV_OPTIONS.items() if k not in ("emptyValue",)}
    return spark.read.schema(schema).options(**opts).option("enforceSchema", "true").csv(path)


def export_csv(
    df: DataFrame, root: str, project: str, pattern: str, stamp: str,
    headers: Mapping[str, str] | None = None, single_file: bool = False,
) -> str:
    """Month-stamped export ``<root>/<project>/<snapshot name>``; returns its path."""
    path = f"{root.rstrip('/')}/{project}/{snapshot_name(pattern, stamp)}"
    return write_csv(df, path, headers, single_file)


def export_extract(df: DataFrame, path: str) -> int:
    """Write a typed extract as Parquet (NaN stored as NULL) and check it by reading back.

    Returns the row count; raises when the extract read back holds a
    different number of rows than the frame written.
    """
    cols = [
        F.when(~F.isnan(F.col(f"`{f.name}`")), F.col(f"`{f.name}`")).alias(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ]
    out = df.select(*cols)
    replace_output(df.sparkSession, path, lambda to: out.write.parquet(to))
    written = df.sparkSession.read.parquet(path).count()
    expected = df.count()
    if written != expected:
        raise RuntimeError(f"extract at {path} holds {written} rows, expected {expected}")
    return written


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> str:
    """Parquet table replacing what was at ``path``."""
    w = df.write.partitionBy(*partition_by) if partition_by else df.write
    return replace_output(df.sparkSession, path, w.parquet)


def publish_partition(df: DataFrame, path: str, column: str = "stamp") -> str:
    """Write into ``path`` partitioned by ``column``, replacing only the values written.

    Dynamic partition overwrite leaves every other stamp untouched, so a
    re-run replaces its own month and a failed run loses nothing earlier.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )
    return path
