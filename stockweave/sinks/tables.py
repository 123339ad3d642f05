"""Table writers on plain Parquet.

* ``replace_table`` -- overwrite a table with a query result.
* ``replace_partitions`` -- overwrite only the partitions present in the result
  (dynamic partition overwrite), leaving the others untouched.
* ``append_absent`` -- append only rows whose key the table lacks, so a rerun
  adds nothing.
* ``ensure_table`` -- create an empty table with a schema when missing.

Appending to a path that is also read in the same job is unsafe on Parquet,
so ``append_absent`` checkpoints the new rows before writing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether the folder holds a table, asked of the file system that Spark itself uses for the path."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return False
    names = [status.getPath().getName() for status in files.listStatus(folder)]
    return any(n == "_SUCCESS" or n.endswith(".parquet") or "=" in n for n in names)


def ensure_table(spark: SparkSession, path: str, schema: T.StructType,
                 partition_by: list[str] | None = None) -> DataFrame:
    """Create ``path`` as an empty Parquet table with ``schema`` unless it exists; return it.

    The empty table is appended, so stored rows survive even if another job creates the
    table at the same time.
    """
    if not table_exists(spark, path):
        writer = spark.createDataFrame([], schema).write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
    return spark.read.schema(schema).parquet(path)


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  sort_within: list[str] | None = None) -> DataFrame:
    """Overwrite ``path`` with ``df`` and return the table read back."""
    out = df
    if partition_by:
        out = out.repartition(*partition_by)
    if sort_within:
        # A task may write several partitions, so their columns come first.
        out = out.sortWithinPartitions(*(partition_by or []), *sort_within)
    writer = out.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return read_back(df.sparkSession, path, df.schema)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str],
                       sort_within: list[str] | None = None, together: bool = False) -> None:
    """Overwrite only the partitions of ``path`` that ``df`` holds rows for.

    ``df`` may read ``path`` itself: the old files go when all new ones are written. With
    ``together``, the rows of each partition already lie in one task and are not shuffled again.
    """
    out = df if together else df.repartition(*partition_by)
    if sort_within:
        out = out.sortWithinPartitions(*partition_by, *sort_within)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def append(df: DataFrame, path: str) -> None:
    """Append rows with no duplicate check (use ``append_absent`` for rerun-safe loads)."""
    df.write.mode("append").parquet(path)


def read_partitioned(spark: SparkSession, path: str, partition_types: dict[str, str]) -> DataFrame:
    """Read a partitioned table with the partition columns typed as given.

    Without a schema Spark infers partition types from the folder names, so a
    ticker such as ``000001`` would come back as the integer 1. The file
    columns keep their stored types.
    """
    inferred = spark.read.parquet(path).schema
    fields = [T.StructField(f.name, T._parse_datatype_string(partition_types[f.name]), f.nullable)
              if f.name in partition_types else f for f in inferred]
    return spark.read.schema(T.StructType(fields)).parquet(path)


def read_back(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a written table with the columns in the order of ``schema``."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def append_absent(new_rows: DataFrame, path: str, keys: list[str], schema: T.StructType,
                  prune_on: str | None = None) -> DataFrame:
    """Append the rows of ``new_rows`` whose ``keys`` are not yet stored at ``path``.

    The table is created first when missing, so the check always has a table
    to compare with. The rows to add are checkpointed (reliably, in the
    session's checkpoint folder) before the write, because they were computed
    from the table being written. With ``prune_on`` (a key column such as the
    date), only stored rows inside the batch's range of that column are read
    for the check; appends keep files clustered by load, so Parquet statistics
    skip the rest of the table. Returns the rows appended.
    """
    spark = new_rows.sparkSession
    stored = ensure_table(spark, path, schema)
    batch = new_rows.select(*schema.fieldNames()).checkpoint(eager=True)
    existing = stored.select(*keys)
    if prune_on is not None:
        lo, hi = batch.agg(F.min(prune_on), F.max(prune_on)).first()
        existing = existing.filter(F.col(prune_on).between(lo, hi) | F.col(prune_on).isNull())
    same = F.lit(True)
    for k in keys:
        same = same & F.col(f"new.{k}").eqNullSafe(F.col(f"old.{k}"))
    fresh = batch.alias("new").join(existing.distinct().alias("old"), same, "left_anti")
    fresh = fresh.checkpoint(eager=True)
    fresh.write.mode("append").parquet(path)
    return fresh
