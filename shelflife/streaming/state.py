"""A table holding the current row per key, merged from micro-batches.

The table is bucketed by a hash of the key and merged copy-on-write: a batch
rewrites only the buckets its keys fall in. The merged buckets are first
written to a staging folder for that batch id, then copied over the table's
buckets with dynamic partition overwrite. A replayed batch (after a stop or a
lost executor) reuses a complete staging copy, and otherwise recomputes the
same result, because keeping the greatest version per key is idempotent. The
first batch has nothing to read from the table and is written there at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelflife.functions.current import latest_per_key, latest_rows

BUCKET = "_bucket"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return fs.exists(p)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created earlier in the same run (never an input path)."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def write_once(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` to ``path`` unless a complete earlier attempt already did."""
    if not path_exists(df.sparkSession, f"{path}/_SUCCESS"):
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)


def current_state(spark: SparkSession, folder: str, *sources: str) -> str:
    """The subfolder of ``folder`` that holds a job's progress on the source files as they are now.

    File streams never read a path again that they know. So a job goes on from
    its progress only while every file it has seen is still there with the same
    size and modification time; new files are read next. Once a file was replaced or
    removed, the job starts anew in the next subfolder and reads all files. Earlier
    progress stays where it is.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(sources))
             .select("path", "modificationTime", "length"))  # a listing, as the content isn't selected
    run = 1
    while path_exists(spark, f"{folder}/{run + 1}"):
        run += 1
    if path_exists(spark, f"{folder}/{run}/files"):
        seen = spark.read.schema(files.schema).parquet(f"{folder}/{run}/files")
        if seen.join(files, files.columns, "left_anti").isEmpty():
            files = files.join(seen, files.columns, "left_anti")
        else:
            run += 1
    files.write.mode("append").parquet(f"{folder}/{run}/files")
    return f"{folder}/{run}"


class KeyedTable:
    """One current row per key (greatest ``version``), stored as Parquet buckets."""

    def __init__(self, spark: SparkSession, path: str, key: str, version: str, schema: T.StructType,
                 buckets: int = 64):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.version = version
        self.schema = schema
        self.buckets = buckets

    @property
    def data_path(self) -> str:
        return f"{self.path}/data"

    def exists(self) -> bool:
        return path_exists(self.spark, self.data_path)

    def _bucketed(self, df: DataFrame) -> DataFrame:
        return df.withColumn(BUCKET, F.pmod(F.xxhash64(F.col(self.key)), F.lit(self.buckets)).cast("int"))

    def _stored(self) -> DataFrame:
        if self.exists():
            return self.spark.read.schema(self._stored_schema()).parquet(self.data_path)
        return self.spark.createDataFrame([], self._stored_schema())

    def _stored_schema(self) -> T.StructType:
        return T.StructType(self.schema.fields + [T.StructField(BUCKET, T.IntegerType())])

    def read(self) -> DataFrame:
        """The current rows, one per key, with the input columns."""
        return self._stored().select(*self.schema.fieldNames())

    def prior_of(self, rows: DataFrame) -> DataFrame:
        """Stored rows for the keys in ``rows`` (only their buckets are read), columns prefixed ``prior_``."""
        incoming = self._bucketed(rows)
        touched = incoming.select(BUCKET).distinct()
        # At most ``buckets`` rows, so broadcasting the bucket list is bounded.
        stored = self._stored().join(F.broadcast(touched), BUCKET, "left_semi")
        return stored.select(*[F.col(c).alias(f"prior_{c}") for c in self.schema.fieldNames()])

    def changes(self, rows: DataFrame) -> DataFrame:
        """The latest incoming row per key that is newer than the stored one, with the
        stored row alongside (``prior_`` columns, null for a new key)."""
        latest = latest_per_key(rows, self.key, self.version)
        prior = self.prior_of(latest)
        joined = latest.join(prior, latest[self.key] == prior[f"prior_{self.key}"], "left")
        newer = F.col(f"prior_{self.version}").isNull() | (F.col(self.version) > F.col(f"prior_{self.version}"))
        return joined.where(newer)

    def merge(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert ``rows`` by key, keeping the greatest version; safe to replay for a batch id."""
        rows = rows.select(*self.schema.fieldNames())
        if not self.exists():
            self._write(self._bucketed(latest_rows(rows, self.key, self.version)))
            return
        staging = f"{self.path}/_staging/batch_id={batch_id}"
        if not path_exists(self.spark, f"{staging}/_SUCCESS"):
            touched = self._bucketed(rows).select(BUCKET).distinct()
            stored = self._stored().join(F.broadcast(touched), BUCKET, "left_semi").drop(BUCKET)
            merged = latest_rows(stored.unionByName(rows), self.key, self.version)
            self._bucketed(merged).write.mode("overwrite").partitionBy(BUCKET).parquet(staging)
        staged = self.spark.read.schema(self._stored_schema()).parquet(staging)
        self._write(staged)
        remove_own_folder(self.spark, staging)

    def _write(self, rows: DataFrame) -> None:
        """Replace the buckets that ``rows`` fall in."""
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BUCKET).parquet(self.data_path))
