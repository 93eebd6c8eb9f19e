"""Documents dealt into consecutive ranges of doc_id, one partition each."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def range_bounds(docs: DataFrame, ranges: int | None = None) -> list[int]:
    """First doc_ids of up to ``ranges`` ranges with about as many rows each (default: the shuffle partitions)."""
    ranges = ranges or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / ranges for i in range(ranges)]
    found = docs.agg(F.percentile_approx("doc_id", shares, 100 * ranges)).first()[0] or []
    return sorted(set(found))


def range_number(bounds: list[int]):
    """A column function: the number of the range that a doc_id lies in, 0 for null."""

    @F.pandas_udf("int")
    def number(doc_id: pd.Series) -> pd.Series:
        known = doc_id.notna().to_numpy()
        result = np.zeros(len(doc_id), np.int32)
        ids = doc_id[known].astype("int64").to_numpy()
        result[known] = np.maximum(np.searchsorted(bounds, ids, side="right") - 1, 0)
        return pd.Series(result)

    return number


def in_ranges(docs: DataFrame, bounds: list[int], *first: str) -> DataFrame:
    """``docs`` in one partition per range (column ``part``), sorted by ``first``, doc_id and text."""
    return docs.repartitionById(max(1, len(bounds)), F.col("part")).sortWithinPartitions(*first, "doc_id", "text")
