"""File ingestion: CSV with declared or inferred schemas, folders, any format, encodings.

CSV records may hold quoted commas, doubled quotes and CR/LF line breaks, so
files are parsed with ``multiLine``. Spark reads such a file in one task; a
large one is therefore cut into records by :mod:`emporium.sources.records`,
which many tasks share. Every file lands once as Parquet.
Parsing is strict (``FAILFAST``) and every file is validated by a full write,
because ``count()`` alone does not parse the columns.
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.schemas import RAW_SCHEMAS
from emporium.sources.catalog import new_version, point_table, replace_table, stop_writing
from emporium.sources.records import csv_records, has_large_files

# A NULL is an unquoted empty field; a quoted empty field stays an empty string.
CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "mode": "FAILFAST",
    "nullValue": "\u0000",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# For single records, which have no header and end without a line break.
RECORD_OPTIONS = {**CSV_OPTIONS, "header": "false", "lineSep": "\n"}


def read_csv_inferred(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """A CSV with a header row, column types inferred from the data."""
    settings = {**CSV_OPTIONS, **options}
    if not _read_in_parts(spark, path, options):
        return spark.read.options(**{"inferSchema": "true", **settings}).csv(path)
    names = spark.read.options(**settings).csv(path).columns
    records = csv_records(spark, path, options.get("encoding", "UTF-8"))
    inferred = spark.read.options(**{**RECORD_OPTIONS, "inferSchema": "true"}).csv(records.rdd.map(lambda row: row[0])).schema
    return _parse_records(records, [field.dataType for field in inferred], names)


def read_csv_declared(spark: SparkSession, path: str, schema: T.StructType, **options: str) -> DataFrame:
    """A CSV read by position against ``schema``; the header row is skipped, never loaded."""
    if not _read_in_parts(spark, path, options):
        return spark.read.schema(schema).options(**{**CSV_OPTIONS, "enforceSchema": "true", **options}).csv(path)
    records = csv_records(spark, path, options.get("encoding", "UTF-8"))
    return _parse_records(records, [field.dataType for field in schema], schema.names)


def _read_in_parts(spark: SparkSession, path: str, options: dict[str, str]) -> bool:
    """Whether many tasks should read a file of ``path``; options other than the encoding are left to Spark's reader."""
    return options.keys() <= {"encoding"} and has_large_files(spark, path)


def _parse_records(records: DataFrame, types: list[T.DataType], names: list[str]) -> DataFrame:
    schema = ", ".join(f"c{i} {kind.simpleString()}" for i, kind in enumerate(types))
    return records.select(F.from_csv("record", schema, RECORD_OPTIONS).alias("r")).select("r.*").toDF(*names)


def list_files(spark: SparkSession, folder: str, pattern: str = "*.csv") -> list[str]:
    """Files directly in ``folder`` matching ``pattern`` (not recursive), sorted.

    Listing goes through Spark's file index, so it works on any file system
    the cluster can read; file contents are not read. A missing folder is an error.
    """
    found = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "false").load(folder).inputFiles()
    )
    parent = folder.rstrip("/").split("/")[-1]
    # Spark names input files as URIs, in which blanks and accents are escaped.
    return sorted(f for f in map(unquote, found) if f.rstrip("/").split("/")[-2] == parent)


def file_name(path: str) -> str:
    return path.rstrip("/").split("/")[-1]


def table_name_for(file: str, prefix: str = "", suffix: str = "", extension: str = ".csv") -> str:
    """The table a file loads into: its name without extension, each affix removed only if present."""
    name = file_name(file)
    if name.endswith(extension):
        name = name[: -len(extension)]
    if prefix and name.startswith(prefix):
        name = name[len(prefix):]
    if suffix and name.endswith(suffix):
        name = name[: -len(suffix)]
    if not name:
        raise ValueError(f"file {file!r} leaves an empty table name")
    return name


@dataclass
class LoadedTable:
    table_name: str
    path: str
    row_count: int


def stage_csv(
    df: DataFrame, table: str, database: str, root: str | None = None
) -> tuple[str, int]:
    """Parse and write ``df`` as a new table version; return its path and rows written.

    The write parses every column, so a malformed record fails here, before
    any catalog entry changes. Rows are counted during the same pass.
    """
    spark = df.sparkSession
    seen = Observation(f"rows_{table}")
    counted = df.observe(seen, F.count(F.lit(1)).alias("rows"))
    path = new_version(spark, f"{database}.{table}", root)
    counted.write.mode("errorifexists").parquet(path)
    return path, int(seen.get["rows"])


def ingest_folder(
    spark: SparkSession,
    folder: str,
    database: str,
    prefix: str = "",
    suffix: str = "",
    schemas: dict[str, T.StructType] | None = None,
    root: str | None = None,
    parallel_files: int = 8,
) -> DataFrame:
    """Load every ``*.csv`` directly in ``folder`` into its own replaced table.

    A file whose table has a declared schema is read against it, any other
    file with inferred types. All files are parsed and written as new
    versions first; only when every file succeeded are the catalog entries
    switched, so a malformed file or two files naming one table leave every
    existing table as it was. Returns (table_name, row_count) per file; a folder
    without CSV files is an error.
    """
    schemas = RAW_SCHEMAS if schemas is None else schemas
    files = list_files(spark, folder)
    if not files:
        raise FileNotFoundError(f"no CSV files in {folder!r}")
    targets: dict[str, str] = {}
    for f in files:
        # Spark takes only letters, digits and underscores in table names.
        table = re.sub("[^A-Za-z0-9_]", "_", table_name_for(f, prefix, suffix))
        if table in targets:
            raise ValueError(f"files {file_name(targets[table])!r} and {file_name(f)!r} both load table {table!r}")
        targets[table] = f

    def stage(item: tuple[str, str]) -> LoadedTable:
        table, f = item
        df = read_csv_declared(spark, f, schemas[table]) if table in schemas else read_csv_inferred(spark, f)
        path, rows = stage_csv(df, table, database, root)
        return LoadedTable(table, path, rows)

    # All but large CSV files are read by one task each, so files are staged as
    # concurrent Spark jobs to keep every core busy.
    try:
        with ThreadPoolExecutor(max_workers=max(1, min(parallel_files, len(targets)))) as pool:
            staged = list(pool.map(stage, targets.items()))
    except BaseException:
        for table in targets:
            stop_writing(spark, f"{database}.{table}", root)
        raise
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for loaded in staged:
        point_table(spark, f"{database}.{loaded.table_name}", loaded.path, columns_may_change=True)
    return spark.createDataFrame(
        [(t.table_name, t.row_count) for t in staged], "table_name string, row_count bigint"
    )


def load_uri(
    spark: SparkSession, uri: str, fmt: str, table: str, root: str | None = None
) -> tuple[DataFrame, int]:
    """Load ``uri`` in format csv, json or parquet with inferred schema into replaced ``table``.

    Returns the table and the rows written, counted during the write. A
    missing location raises before anything is written.
    """
    fmt = fmt.lower()
    if fmt == "csv":
        df = read_csv_inferred(spark, uri)
    elif fmt == "json":
        df = spark.read.option("mode", "FAILFAST").json(uri)
    elif fmt == "parquet":
        df = spark.read.parquet(uri)
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    seen = Observation(f"rows_{fmt}")
    written = replace_table(df.observe(seen, F.count(F.lit(1)).alias("rows")), table, root=root, columns_may_change=True)
    return written, int(seen.get["rows"])


# Encodings tried after UTF-8, in order. Spark names the first one ISO-8859-1.
FALLBACK_ENCODINGS = ("latin1", "cp1252", "iso-8859-1")
SPARK_CHARSET = {"latin1": "ISO-8859-1", "iso-8859-1": "ISO-8859-1", "cp1252": "windows-1252", "utf-8": "UTF-8"}


def detect_encoding(spark: SparkSession, path: str, fallbacks=FALLBACK_ENCODINGS) -> str | None:
    """'utf-8' when every byte sequence of the file is valid UTF-8, else the first fallback.

    The check runs on executors over the file's lines; Spark does not fail on
    invalid UTF-8, so the bytes are tested instead of catching errors. Every
    byte is a valid ISO-8859-1 character, so the first single-byte fallback
    always decodes. Returns None for a missing or empty file.
    """
    try:
        lines = spark.read.text(path)
        verdict = lines.agg(
            F.count(F.lit(1)).alias("n"), F.bool_and(F.is_valid_utf8("value")).alias("ok")
        ).first()
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return None
        raise
    if verdict is None or verdict["n"] == 0:
        return None
    if verdict["ok"]:
        return "utf-8"
    for name in fallbacks:
        if SPARK_CHARSET.get(name.lower()) == "ISO-8859-1":
            return name
    return fallbacks[0]


def read_csv_any_encoding(
    spark: SparkSession, path: str, schema: T.StructType | None = None
) -> tuple[DataFrame | None, str | None]:
    """Read a CSV in UTF-8 or its detected single-byte encoding, characters intact.

    Returns (None, None) for a missing or empty file.
    """
    encoding = detect_encoding(spark, path)
    if encoding is None:
        return None, None
    charset = SPARK_CHARSET.get(encoding.lower(), encoding)
    if schema is None:
        return read_csv_inferred(spark, path, encoding=charset), encoding
    return read_csv_declared(spark, path, schema, encoding=charset), encoding


def read_folder_tolerant(spark: SparkSession, folder: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """Read every CSV directly in ``folder`` under its file stem, skipping files that fail.

    Each file is fully parsed (a ``noop`` write) before it is accepted.
    Returns the accepted DataFrames and a report of (file_stem, status,
    row_count, reason) with one row per file; an empty folder gives none.
    """
    tables: dict[str, DataFrame] = {}
    report: list[tuple[str, str, int | None, str | None]] = []
    for f in list_files(spark, folder):
        stem = table_name_for(f)
        try:
            df = read_csv_inferred(spark, f)
            if not df.columns:
                report.append((stem, "skipped", None, "empty file"))
                continue
            seen = Observation(f"rows_{stem}")
            df.observe(seen, F.count(F.lit(1)).alias("rows")).write.format("noop").mode("overwrite").save()
            tables[stem] = df
            report.append((stem, "loaded", int(seen.get["rows"]), None))
        except Exception as err:
            report.append((stem, "skipped", None, str(err).strip()))
    frame = spark.createDataFrame(
        report, "file_stem string, status string, row_count bigint, reason string"
    )
    return tables, frame
