"""Access to the nine raw tables stored as Parquet in one folder."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from emporium.schemas import RAW_TABLES
from emporium.session import configure


@dataclass
class RawTables:
    """Lazily opened raw tables ``<folder>/<name>.parquet``.

    Each table is read once per instance; the scan is lazy, so Catalyst prunes
    columns and pushes filters down to each Parquet reader.
    """

    spark: SparkSession
    folder: str
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self.spark.read.parquet(f"{self.folder.rstrip('/')}/{name}.parquet")
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        full = name if name.startswith("raw_") else f"raw_{name}"
        if full in RAW_TABLES:
            return self.table(full)
        raise AttributeError(name)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "RawTables":
        configure(spark)
        return cls(spark, folder)


@dataclass
class FrameTables(RawTables):
    """Raw tables given as DataFrames, for callers that already hold them."""

    frames: dict[str, DataFrame] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        return self.frames[name]
