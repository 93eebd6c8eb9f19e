"""Removing stored versions of replaced tables that nothing reads any more."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporium.sources.catalog import current_folder, fresh_table, is_view, table_location, written_versions


def _hadoop_folder(spark: SparkSession, path: str):
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark._jsc.hadoopConfiguration())


def stored_versions(spark: SparkSession, name: str, root: str | None = None) -> list[str]:
    """Names of all version folders of table ``name``, whole or partial, in the order of their names."""
    folder, files = _hadoop_folder(spark, table_location(spark, name, root))
    if not files.exists(folder):
        return []
    return sorted(entry.getPath().getName() for entry in files.listStatus(folder) if entry.isDirectory())


def versions_in_use(spark: SparkSession, name: str, root: str | None = None) -> set[str]:
    """Names of the versions that the catalog reads; a table merged in parts may read several."""
    parts = [] if is_view(spark, name) else [c for c in spark.catalog.listColumns(name) if c.isPartition]
    paths = fresh_table(spark, name).inputFiles() if parts else [current_folder(spark, name) or ""]
    return {version for version in stored_versions(spark, name, root)
            if any(f"/{version}/" in f"{path}/" for path in paths)}


def unused_versions(spark: SparkSession, name: str, root: str | None = None) -> list[str]:
    """Names of stored versions that the catalog doesn't read: former ones and what stopped loads left."""
    used = versions_in_use(spark, name, root)
    return [version for version in stored_versions(spark, name, root) if version not in used]


def remove_old_versions(spark: SparkSession, name: str, keep: int = 0, root: str | None = None) -> list[str]:
    """Delete replaced versions of table ``name``, and what its stopped replacements left; returns the deleted folders.

    The current version stays, and so do the ``keep`` last ones before it. Only folders that this
    process has written itself are deleted. Those of earlier processes stay where they are, as another
    application may still read them; :func:`unused_versions` names them for whoever looks after the storage.
    A query that still reads a former version fails once that is gone.
    """
    written, used = written_versions(spark, name, root), versions_in_use(spark, name, root)
    idle = {path: state for path, state in written.items() if path.rsplit("/", 1)[-1] not in used}
    former = [path for path, state in idle.items() if state == "published"]
    removed = former[:max(0, len(former) - keep)] + [path for path, state in idle.items() if state == "stopped"]
    for path in removed:
        folder, files = _hadoop_folder(spark, path)
        files.delete(folder, True)
        del written[path]
    return removed


def clean_tables(spark: SparkSession, names: list[str], keep: int = 0, root: str | None = None) -> DataFrame:
    """:func:`remove_old_versions` of several tables; returns table_name, row_count and versions_left of each."""
    rows = []
    for name in names:
        remove_old_versions(spark, name, keep, root)
        rows.append((name.rpartition(".")[2], fresh_table(spark, name).count(), len(stored_versions(spark, name, root))))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, versions_left bigint")
