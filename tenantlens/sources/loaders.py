"""Loading raw landing files with their declared schemas.

Files are Parquet or headed CSV.  Nothing is inferred: a file whose columns
or types differ from the declared schema fails the load, and in CSV an
unparseable value fails the job instead of becoming NULL.  Empty CSV fields,
including a trailing empty last field, read as NULL with either line ending.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tenantlens.sources.schemas import RAW_SCHEMAS


# Columns of free text, whose quoted values may run over several lines.
FREE_TEXT = frozenset(["account_name", "campaign_name"])
# Parquet files whose footers Spark reads at the same time, where tasks cannot.
FOOTERS_AT_A_TIME = 16


class SchemaMismatch(ValueError):
    """A landing file's columns or types differ from the declared schema."""


def _check_parquet_schema(found: StructType, declared: StructType, path: str) -> None:
    got = [(f.name, f.dataType.simpleString()) for f in found.fields]
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    if sorted(got) != sorted(want):
        raise SchemaMismatch(f"{path}: columns {got} differ from the declared {want}")


def _store_of(path: str):
    """The store that holds a path, as pyarrow opens it, and the path there; None if pyarrow does not know the store."""
    scheme, found, rest = path.partition(":")
    if not found or scheme == "file":
        return pafs.LocalFileSystem(), "/" + (rest if found else path).lstrip("/")
    host, _, inside = rest.removeprefix("//").partition("/")
    try:
        store, root = pafs.FileSystem.from_uri(f"{scheme}://{host}/")
    except (pa.ArrowInvalid, pa.ArrowNotImplementedError):
        return None
    return store, f"{root.rstrip('/')}/{inside}" if root.strip("/") else inside


def _read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The column names of each Parquet file, sorted, from its footer alone."""
    for batch in batches:
        names = []
        for path in batch.column("path").to_pylist():
            store, place = _store_of(path)
            with store.open_input_file(place) as file:
                names.append(sorted(pq.read_schema(file).names))
        yield pa.RecordBatch.from_arrays([batch.column("path"), batch.column("folders"), pa.array(names, pa.list_(pa.string()))],
                                         ["path", "folders", "names"])


def parquet_column_sets(spark: SparkSession, path: str) -> dict[frozenset[str], str]:
    """The different sets of column names that the Parquet files under ``path``
    have, each with one of its files.  The ``name=value`` folders of a
    partitioned layout count as columns.

    Tasks read the footers, so one Spark job does for any number of files, and
    only the different sets come back.  Files in a store that pyarrow cannot
    open have their footers read by Spark, a small job for each.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path.rstrip("/")).select("path")
    folders = F.regexp_extract_all("path", F.lit("/([^/=]+)=[^/]*(?=/)"), F.lit(1))
    files = files.select("path", folders.alias("folders"))
    first = files.first()
    if first is None:
        return {}
    if _store_of(first.path):
        found = files.mapInArrow(_read_footers, "path string, folders array<string>, names array<string>")
        sets = found.groupBy(F.array_sort(F.array_union("names", "folders")).alias("names")).agg(F.min("path").alias("path"))
        return {frozenset(r.names): r.path for r in sets.collect()}

    def columns(file) -> frozenset[str]:
        literal = re.sub(r"([\\{}\[\]*?])", r"\\\1", file.path)
        return frozenset([*spark.read.parquet(literal).schema.names, *file.folders])

    listed = files.orderBy(F.desc("path")).collect()
    with ThreadPoolExecutor(FOOTERS_AT_A_TIME) as pool:
        return dict(zip(pool.map(columns, listed), (file.path for file in listed)))


def load_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read landed Parquet files, failing when their schema differs from
    ``schema``: every file must have exactly the declared columns, and the
    merged schema the declared types."""
    declared = set(schema.fieldNames())
    for names, file in parquet_column_sets(spark, path).items():
        if names != declared:
            raise SchemaMismatch(f"{file}: columns {sorted(names)} differ from the declared {sorted(declared)}")
    found = spark.read.option("mergeSchema", True).parquet(path).schema
    _check_parquet_schema(found, schema, path)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def load_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read headed CSV files with ``schema``: the header must name the declared
    columns, empty fields are NULL and any unparseable value fails the read.
    Timestamps without a zone are taken as UTC.  Quoted fields may hold commas,
    backslashes and doubled quotes, and in tables with free text (``FREE_TEXT``)
    also line breaks, for which Spark reads each file in one task."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .option("encoding", "UTF-8")
        .option("multiLine", not FREE_TEXT.isdisjoint(schema.fieldNames()))
        .option("escape", '"')
        .option("dateFormat", "yyyy-MM-dd")
        .option("timeZone", "UTC")
        .csv(path)
    )


def load_raw(spark: SparkSession, path: str, schema: StructType, fmt: str | None = None) -> DataFrame:
    """Read landing files in ``fmt`` ('parquet' or 'csv'; by default taken
    from the path's extension) with the declared ``schema``."""
    fmt = fmt or ("csv" if path.rstrip("/").lower().endswith(".csv") else "parquet")
    if fmt == "csv":
        return load_csv(spark, path, schema)
    if fmt == "parquet":
        return load_parquet(spark, path, schema)
    raise ValueError(f"unsupported landing format {fmt!r}")


def source_path(source_dir: str, table: str) -> str:
    """Path of a raw table inside a source folder of Parquet files."""
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_source(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """One raw table of a source folder, with its declared schema.  Files are
    checked against it when they are loaded, not each time they are read."""
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(source_path(source_dir, table))


def register_source(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Expose a raw table as a session view named after it."""
    df = read_source(spark, source_dir, table)
    df.createOrReplaceTempView(table)
    return spark.table(table)
