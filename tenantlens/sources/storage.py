"""Stored tables: full replacement, month partitions and a recoverable commit.

Parquet has no transactions, so a table that is rewritten from its own
contents is first staged beside itself, then published with a pending
marker.  If a run stops between staging and publishing, the next run
publishes the staged data again before doing anything else, so a rerun
gives the same table.  Markers and staging live in sibling folders
(``<table>__commit``, ``<table>__staged``) that readers of the table never see.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.errors import AnalysisException


def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop(spark, path)
    return bool(fs.exists(jpath))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names an existing file (not a folder)."""
    fs, jpath = _hadoop(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isFile())


def modified(spark: SparkSession, path: str) -> int:
    """When a file was last written, in milliseconds; 0 if there is none."""
    fs, jpath = _hadoop(spark, path)
    return fs.getFileStatus(jpath).getModificationTime() if fs.exists(jpath) else 0


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file, replacing an older one."""
    fs, jpath = _hadoop(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
        out.hflush()
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, jpath = _hadoop(spark, path)
    if not fs.exists(jpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(jpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder or file that this run created itself."""
    fs, jpath = _hadoop(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def _write(df: DataFrame, path: str, partition_by=None, cluster_by=None) -> None:
    if partition_by:
        keys = [partition_by] if isinstance(partition_by, str) else list(partition_by)
        order = [*keys, *(cluster_by or ())]
        # Range partitions on (partition, cluster keys): a large partition value
        # is spread over several tasks, and each task writes one or two folders.
        df = df.repartitionByRange(*order).sortWithinPartitions(*order)
        df.write.mode("overwrite").partitionBy(*keys).parquet(path)
    else:
        if cluster_by:
            df = df.sortWithinPartitions(*cluster_by)
        df.write.mode("overwrite").parquet(path)


def _marker(path: str) -> str:
    return path.rstrip("/") + "__staged/pending"


def read_record(spark: SparkSession, path: str) -> dict | None:
    """The JSON record in a marker file.  One that was cut short while it was
    written counts as absent: what it announces had not begun."""
    try:
        return json.loads(read_text(spark, path) or "null")
    except ValueError:
        return None


def publish_staged(spark: SparkSession, staging: str, path: str, schema: StructType, partition_by=None, cluster_by=None) -> None:
    """Replace the table at ``path`` with the rows stored at ``staging``.

    A marker beside the table names those rows until all are written.  If the
    write stops halfway, the next one that reads the table with ``read_table``
    or replaces it writes it from them first.
    """
    record = {"staging": staging, "schema": schema.json(), "partition_by": partition_by, "cluster_by": cluster_by}
    write_text(spark, _marker(path), json.dumps(record))
    _write(spark.read.schema(schema).parquet(staging), path, partition_by, cluster_by)
    write_text(spark, _marker(path), "")


def finish_replacement(spark: SparkSession, path: str) -> None:
    """Finish replacing the table at ``path`` if an earlier run stopped at it."""
    record = read_record(spark, _marker(path))
    if record:
        publish_staged(spark, record["staging"], path, StructType.fromJson(json.loads(record["schema"])),
                       record["partition_by"], record["cluster_by"])


def replace_tables(tables: dict[str, DataFrame], partition_by=None, cluster_by=None) -> None:
    """Replace the tables at the given paths in full, or none of them: rows for
    a path that exists are first stored beside it, so that a query that fails
    leaves every stored table as it was, and a write that fails is finished by
    the next run."""
    staged = {}
    for path, df in tables.items():
        finish_replacement(df.sparkSession, path)
        if len(tables) > 1 or path_exists(df.sparkSession, path):
            staged[path] = f"{path.rstrip('/')}__staged/{uuid.uuid4().hex}"
            _write(df, staged[path])
    for path, df in tables.items():
        if path in staged:
            publish_staged(df.sparkSession, staged[path], path, df.schema, partition_by, cluster_by)
            remove_own(df.sparkSession, staged[path])
        else:
            _write(df, path, partition_by, cluster_by)


def write_table(df: DataFrame, path: str, partition_by=None, cluster_by=None) -> None:
    """Replace the table at ``path`` in full; it stays as it was if ``df``
    fails.  With ``partition_by`` each value gets its own folder (NULL in a
    folder of its own) and rows are sorted by ``cluster_by`` inside each file,
    so min/max statistics let readers skip."""
    replace_tables({path: df}, partition_by, cluster_by)


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a stored table back.  Columns follow ``schema``'s order and types
    where given (partition columns read back last otherwise); stored columns
    that the schema lacks come after them.  An empty table reads as empty, and
    a replacement that stopped halfway is finished first."""
    finish_replacement(spark, path)
    try:
        df = spark.read.parquet(path)
    except AnalysisException:
        if schema is None or not path_exists(spark, path):
            raise
        return spark.createDataFrame([], schema)
    if schema is None:
        return df
    stored = set(df.columns)
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields if f.name in stored]
    extra = [c for c in df.columns if c not in set(schema.fieldNames())]
    return df.select(*cols, *extra)


class PartitionedTable:
    """A Parquet table partitioned by one column, rewritten through a
    recoverable commit.

    ``replace`` swaps in a whole new table; ``replace_partitions`` swaps in
    only the partitions present in the new rows and leaves the others
    untouched.  Both stage the rows first, so the new rows may be computed
    from the table itself.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str,
                 cluster_by=(), schema: StructType | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = partition_by
        self.cluster_by = tuple(cluster_by)
        self.schema = schema
        self.commit_dir = self.path + "__commit"

    # -- reading -----------------------------------------------------------
    def exists(self) -> bool:
        """Whether a table is stored: written in full (Spark leaves _SUCCESS)
        or through a partition commit of this class (which leaves its note)."""
        if not path_exists(self.spark, self.path):
            return False
        return (path_exists(self.spark, self.path + "/_SUCCESS")
                or path_exists(self.spark, self.commit_dir + "/last"))

    def read(self) -> DataFrame:
        """The stored rows with this table's columns, in its order."""
        return read_table(self.spark, self.path, self.schema)

    def read_as_stored(self) -> DataFrame:
        """The stored rows with the columns they were written with (the model
        schema when no row is stored)."""
        try:
            return self.spark.read.parquet(self.path)
        except AnalysisException:
            return self.read()

    # -- writing -----------------------------------------------------------
    def replace(self, df: DataFrame, note: dict | None = None) -> None:
        self._commit(df, "full", note)

    def replace_partitions(self, df: DataFrame, note: dict | None = None) -> None:
        self._commit(df, "partitions", note)

    def recover(self) -> dict | None:
        """Finish a publish that an earlier run left pending and return its note;
        None when there was nothing to finish."""
        pending = read_record(self.spark, self._pending_path())
        if not pending:
            return None
        if read_text(self.spark, self._done_path(pending["token"])) is not None:
            return None
        self._publish(pending)
        return pending.get("note")

    def last_note(self) -> dict | None:
        return read_record(self.spark, self.commit_dir + "/last")

    def version(self) -> list[int]:
        """Changes whenever the table is written, by this class or by Spark."""
        return [modified(self.spark, f) for f in (self.path + "/_SUCCESS", self.commit_dir + "/last")]

    def _pending_path(self) -> str:
        return self.commit_dir + "/pending"

    def _done_path(self, token: str) -> str:
        return f"{self.commit_dir}/done/{token}"

    def _commit(self, df: DataFrame, mode: str, note: dict | None) -> None:
        self.recover()
        token = uuid.uuid4().hex
        staging = f"{self.commit_dir}/staging/{token}"
        # Staged as computed; the publish step clusters the rows into partitions.
        write_table(df, staging)
        pending = {"token": token, "mode": mode, "note": note or {}, "schema": df.schema.json()}
        write_text(self.spark, self._pending_path(), json.dumps(pending))
        self._publish(pending)
        remove_own(self.spark, staging)

    def _publish(self, pending: dict) -> None:
        staging = f"{self.commit_dir}/staging/{pending['token']}"
        try:
            rows = self.spark.read.parquet(staging)
        except AnalysisException:
            # Nothing was staged: no partition to swap, or an empty table.
            if pending["mode"] == "partitions":
                self._finish(pending)
                return
            rows = self.spark.createDataFrame([], StructType.fromJson(json.loads(pending["schema"])))
        rows = rows.select(*[c for c in rows.columns if c != self.partition_by], self.partition_by)
        order = [self.partition_by, *self.cluster_by]
        writer = rows.repartitionByRange(*order).sortWithinPartitions(*order).write
        if pending["mode"] == "partitions":
            writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        else:
            writer = writer.mode("overwrite")
        writer.partitionBy(self.partition_by).parquet(self.path)
        self._finish(pending)

    def _finish(self, pending: dict) -> None:
        write_text(self.spark, self.commit_dir + "/last", json.dumps(pending["note"]))
        write_text(self.spark, self._done_path(pending["token"]), "")
