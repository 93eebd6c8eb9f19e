"""Catalog tables and views: atomic replace, append, layered databases.

Tables are stored as Parquet below the session's warehouse folder. A replace
writes a new version folder first and only then points the catalog entry at
it, so a failed write leaves the previous table readable (a plain overwrite
deletes the old files before the new ones exist).

A catalog can't change the columns and the folder of a table in one step. Tables whose columns may
change from load to load are therefore views over their current version: redefining a
view changes both at once, and readers find the old or the new table at any moment.
"""

from __future__ import annotations

import os
import re
import time
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from emporium.session import warehouse_root


# Ids in hexadecimal digits take half the space of the default compression.
COMPRESSION = "zstd"


def layer_database(base: str, layer: str | None) -> str:
    """``base`` for no layer, else ``base_<layer>`` with the layer trimmed."""
    return base if layer is None else f"{base}_{layer.strip()}"


def ensure_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")


def _split(name: str) -> tuple[str, str]:
    database, _, table = name.rpartition(".")
    if not database:
        raise ValueError(f"table name {name!r} needs a database prefix")
    return database, table


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in _split(name))


def table_location(spark: SparkSession, name: str, root: str | None = None) -> str:
    """The folder that holds every stored version of table ``name``."""
    database, table = _split(name)
    return f"{(root or warehouse_root(spark)).rstrip('/')}/{database}.db/{table}"


# By the folder of their table, the versions that this process has written, oldest first: "writing",
# "published" once the catalog has pointed to them, or "stopped".
_written: dict[str, dict[str, str]] = {}


def new_version(spark: SparkSession, name: str, root: str | None = None) -> str:
    """A folder for another version of table ``name``; nothing is written yet."""
    folder = table_location(spark, name, root)
    path = f"{folder}/v{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"
    _written.setdefault(folder, {})[path] = "writing"
    return path


def stop_writing(spark: SparkSession, name: str, root: str | None = None) -> None:
    """Give up the versions of table ``name`` that this process has begun but not published."""
    versions = _written.get(table_location(spark, name, root), {})
    versions.update({path: "stopped" for path, state in versions.items() if state == "writing"})


def written_versions(spark: SparkSession, name: str, root: str | None = None) -> dict[str, str]:
    """The versions of table ``name`` that this process has written and not removed, oldest first, with their states."""
    return _written.setdefault(table_location(spark, name, root), {})


def replace_table(
    df: DataFrame,
    name: str,
    *,
    root: str | None = None,
    comment: str | None = None,
    partition_by: list[str] | None = None,
    columns_may_change: bool = False,
) -> DataFrame:
    """Write ``df`` as a new version of table ``name`` and switch the catalog to it.

    With ``columns_may_change`` a new table is a view over its version, which later loads can
    replace by one with other columns in one step. Returns the table as read back from the catalog.
    """
    spark = df.sparkSession
    database, _ = _split(name)
    path = new_version(spark, name, root)
    writer = df.write.mode("errorifexists").format("parquet").option("compression", COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    try:
        writer.save(path)
        ensure_database(spark, database)
        point_table(spark, name, path, comment=comment, columns_may_change=columns_may_change)
    except BaseException:
        stop_writing(spark, name, root)
        raise
    if partition_by:
        spark.sql(f"MSCK REPAIR TABLE {_quote(name)}")
    return spark.table(_quote(name))


def qualified_path(path: str) -> str:
    """``path`` made absolute when it is a relative local path without a scheme."""
    if "://" in path or path.startswith("/") or ":" in path.split("/")[0]:
        return path
    return os.path.abspath(path)


def replace_table_counted(df: DataFrame, name: str, **options) -> tuple[DataFrame, int]:
    """:func:`replace_table`, also returning the rows written, counted during the write."""
    seen = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    written = replace_table(df.observe(seen, F.count(F.lit(1)).alias("rows")), name, **options)
    return written, int(seen.get["rows"])


def point_table(spark: SparkSession, name: str, path: str, *, comment: str | None = None,
                columns_may_change: bool = False) -> None:
    """(Re)register ``name`` as an external Parquet table over ``path``, or as a view with ``columns_may_change``.

    A view, and a table that keeps its columns, is switched in one catalog change, so readers find
    either the old rows or the new ones. Any other table whose columns change, or a partitioned one, is
    dropped and created again.
    """
    path = qualified_path(path)
    exists = spark.catalog.tableExists(_quote(name))
    if is_view(spark, name) if exists else columns_may_change:
        _point_view(spark, name, path, comment)
    else:
        _point_table(spark, name, path, comment)
    _published(path)


def _published(path: str) -> None:
    for versions in _written.values():
        if path in versions:
            versions[path] = "published"


def is_view(spark: SparkSession, name: str) -> bool:
    return spark.catalog.getTable(_quote(name)).tableType == "VIEW"


def _point_view(spark: SparkSession, name: str, path: str, comment: str | None) -> None:
    quoted = ["`" + part.replace("`", "``") + "`" for part in [path, *spark.read.parquet(path).columns]]
    text = f"SELECT {', '.join(quoted[1:])} FROM parquet.{quoted[0]}"
    if spark.catalog.tableExists(_quote(name)):
        spark.sql(f"ALTER VIEW {_quote(name)} AS {text}")
        if comment is not None:
            spark.sql(f"ALTER VIEW {_quote(name)} SET TBLPROPERTIES ('comment' = {_literal(comment)})")
    else:
        spark.sql(f"CREATE VIEW {_quote(name)} COMMENT {_literal(comment or '')} AS {text}")


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def current_folder(spark: SparkSession, name: str) -> str | None:
    """The folder that table ``name``, or the view over its current version, reads; None for any other view."""
    described = {r[0]: r[1] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}").collect()}
    if described.get("Type") != "VIEW":
        return described.get("Location")
    found = re.search(r"FROM parquet\.`((?:[^`]|``)+)`$", described["View Text"])
    return found and found[1].replace("``", "`")


def _point_table(spark: SparkSession, name: str, path: str, comment: str | None) -> None:
    if spark.catalog.tableExists(_quote(name)) and _same_columns(spark, name, path):
        spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION {_literal(path)}")
        if comment is not None:
            spark.sql(f"COMMENT ON TABLE {_quote(name)} IS {_literal(comment)}")
        spark.catalog.refreshTable(_quote(name))
        return
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
    spark.catalog.createTable(_quote(name), path=path, source="parquet", description=comment)


def _same_columns(spark: SparkSession, name: str, path: str) -> bool:
    if any(column.isPartition for column in spark.catalog.listColumns(_quote(name))):
        return False
    stored, written = spark.table(_quote(name)).schema, spark.read.parquet(path).schema
    return [(f.name, f.dataType) for f in stored] == [(f.name, f.dataType) for f in written]


def append_table(df: DataFrame, name: str, *, root: str | None = None) -> int:
    """Create table ``name`` or add ``df``'s rows to it by column name; returns its total rows afterwards."""
    spark = df.sparkSession
    database, _ = _split(name)
    ensure_database(spark, database)
    if spark.catalog.tableExists(_quote(name)):
        columns = spark.table(_quote(name)).columns
        if len(df.columns) != len(columns):
            raise ValueError(f"{name} has the columns {columns}, the rows to append {df.columns}")
        if is_view(spark, name):
            df.select(*columns).write.mode("append").parquet(current_folder(spark, name))
        else:
            df.select(*columns).write.mode("append").insertInto(_quote(name))
    else:
        path = f"{table_location(spark, name, root)}/append-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").format("parquet").save(path)
        point_table(spark, name, path)
    spark.catalog.refreshTable(_quote(name))
    return spark.table(_quote(name)).count()


def publish_view(spark: SparkSession, name: str, sql_text: str, *, comment: str | None = None) -> None:
    """Create or replace a persistent view ``name`` defined by ``sql_text``."""
    database, _ = _split(name)
    ensure_database(spark, database)
    comment_clause = ""
    if comment:
        comment_clause = f" COMMENT {_literal(comment)}"
    spark.sql(f"CREATE OR REPLACE VIEW {_quote(name)}{comment_clause} AS {sql_text}")


def table_comment(spark: SparkSession, name: str) -> str | None:
    """The comment the catalog stores for a table or view, if any."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}").collect()
    for row in rows:
        if (row[0] or "").strip() == "Comment":
            return row[1]
    return None


def fresh_table(spark: SparkSession, name: str) -> DataFrame:
    """Table ``name`` as the catalog holds it now.

    A streaming micro-batch runs in its own session; this drops what the
    caller's session cached about the table before reading it.
    """
    spark.catalog.refreshTable(_quote(name))
    return spark.table(_quote(name))


BUCKET_COLUMN = "merge_bucket"


def key_bucket(keys: list[str], buckets: int) -> Column:
    """The hash bucket of a row's key columns, 0 .. buckets-1."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def _write_buckets(rows: DataFrame, path: str) -> None:
    """Write ``rows`` partitioned by bucket. Gather each bucket first; else every task writes a file for every bucket."""
    rows.write.mode("errorifexists").partitionBy(BUCKET_COLUMN).parquet(path, compression=COMPRESSION)


def _replace_rows(current: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """``updates`` and the rows of ``current`` whose keys they don't have; a NULL key equals no other.

    ``updates`` is read in one place only, because Spark finds a persisted micro-batch just once in a plan.
    """
    both = current.withColumn("_new", F.lit(False)).unionByName(updates.withColumn("_new", F.lit(True)))
    both = both.repartition(BUCKET_COLUMN)
    replaced = F.max("_new").over(Window.partitionBy(BUCKET_COLUMN, *keys))
    known = reduce(Column.__and__, (F.col(k).isNotNull() for k in keys))
    return both.withColumn("_replaced", replaced & known).where("_new or not _replaced").drop("_new", "_replaced")


def upsert_bucketed(
    updates: DataFrame,
    name: str,
    keys: list[str],
    *,
    buckets: int = 64,
    resolve: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
    root: str | None = None,
) -> DataFrame:
    """Merge ``updates`` into table ``name``, rewriting only the hash buckets they touch.

    The table is partitioned by a hash bucket of ``keys``. Rows of the
    touched buckets are read (partition pruning), merged with the updates by
    ``resolve(current, updates)`` (default: updates replace rows with equal
    keys), which gathers them by ``BUCKET_COLUMN``, written to a new folder, and each touched partition is re-pointed
    there; untouched buckets are neither read nor written. Reapplying the
    same updates leaves the same rows.
    """
    spark = updates.sparkSession
    updates = updates.withColumn(BUCKET_COLUMN, key_bucket(keys, buckets))
    version = new_version(spark, name, root)
    database, _ = _split(name)
    if not spark.catalog.tableExists(_quote(name)):
        _write_buckets(updates.repartition(BUCKET_COLUMN), version)
        ensure_database(spark, database)
        point_table(spark, name, version)
        spark.sql(f"ALTER TABLE {_quote(name)} RECOVER PARTITIONS")
        return fresh_table(spark, name)
    touched = sorted(r[0] for r in updates.select(BUCKET_COLUMN).distinct().collect())
    current = fresh_table(spark, name).where(F.col(BUCKET_COLUMN).isin(touched))
    merged = resolve(current, updates) if resolve else _replace_rows(current, updates, keys)
    _write_buckets(merged, version)
    folders = {f"{BUCKET_COLUMN}={bucket}": f"{version}/{BUCKET_COLUMN}={bucket}" for bucket in touched}
    known = {row[0] for row in spark.sql(f"SHOW PARTITIONS {_quote(name)}").collect()}
    added = " ".join(f"PARTITION ({p}) LOCATION {_literal(folder)}" for p, folder in folders.items() if p not in known)
    if added:
        spark.sql(f"ALTER TABLE {_quote(name)} ADD IF NOT EXISTS {added}")
    for partition in sorted(known & set(folders)):
        spark.sql(f"ALTER TABLE {_quote(name)} PARTITION ({partition}) SET LOCATION {_literal(folders[partition])}")
    _published(version)
    return fresh_table(spark, name)


def scan_source(spark: SparkSession, database: str, name: str) -> DataFrame:
    """One raw table of a source database, as registered in the catalog."""
    return spark.table(f"`{database}`.`{name}`")


def table_row_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    """(table_name, row_count) of each catalog table, computed in one job."""
    parts = [
        spark.table(n).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
        .select(F.lit(n).alias("table_name"), "row_count")
        for n in names
    ]
    return reduce(DataFrame.unionByName, parts)
