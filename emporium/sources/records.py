"""Records of large CSV files, read by many tasks.

A quoted field may hold line breaks, so a task can't tell from its part of a file whether it begins inside a field,
and Spark leaves such a file to one task. Here the file is read as lines, in the splits that Spark makes of any text.
A first pass finds how each split changes the state (inside a quoted field or not); one small row per split then
tells where every split begins, and a second pass joins the lines of each record.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Files up to this size are read whole by one task.
WHOLE_FILE_BYTES = 128 * 1024 * 1024

# A line that ends inside a quoted field: any number of complete fields, then a quote that isn't closed.
OPEN_FIELD = re.compile(
    rb'(?:(?:"(?:[^"]++|"")*+"[^,]*+|[^",][^,]*+|),)*+"(?:[^"]++|"")*+\Z')


def ends_inside(line: bytes, inside: bool) -> bool:
    """Whether a quoted field is open after ``line``, which began inside one or not."""
    return OPEN_FIELD.match(b'"' + line if inside else line) is not None


def has_large_files(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is or holds a file too large for one task; only sizes are read."""
    files = spark.read.format("binaryFile").load(path)
    if len(files.columns) > 4:  # folders that stand for column values are left to Spark's reader
        return False
    return (files.agg(F.max("length")).first()[0] or 0) > WHOLE_FILE_BYTES


def _by_split(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], pa.Array]]:
    """Lines of each batch by their split, in the order of the file."""
    for batch in batches:
        table = pa.Table.from_batches([batch])
        for file in pc.unique(table["file"]):
            of_file = table.filter(pc.equal(table["file"], file))
            for start in pc.unique(of_file["start"]):
                lines = of_file.filter(pc.equal(of_file["start"], start))["line"].combine_chunks()
                yield (file.as_py(), start.as_py()), lines


def _quoted(lines: pa.Array) -> list[int]:
    return pc.indices_nonzero(pc.match_substring(lines, '"')).to_pylist()


def _states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per split: the state after it if it begins outside or inside a field, and the lines until that field's record ends."""
    found: dict[tuple[str, int], list] = {}
    for split, lines in _by_split(batches):
        state = found.setdefault(split, [False, True, None, 0])
        for i in _quoted(lines):
            line = lines[i].as_py()
            state[0], state[1] = ends_inside(line, state[0]), ends_inside(line, state[1])
            if state[2] is None and not state[1]:
                state[2] = state[3] + i + 1
        state[3] += len(lines)
    rows = [dict(file=file, start=start, outside=s[0], inside=s[1], rest=s[3] if s[2] is None else s[2], ended=s[2] is not None)
            for (file, start), s in found.items()]
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def csv_records(spark: SparkSession, path: str, charset: str = "UTF-8") -> DataFrame:
    """The records of the CSV files at ``path`` but for their headers, one per row in column ``record``.

    Fields are separated by commas and quoted by double quotes, inner ones doubled. Spark's driver gets one row per
    split and the rest of each record that crosses a split.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.col("value").cast("binary").alias("line"))
    states = lines.mapInArrow(
        _states, "file string, start long, outside boolean, inside boolean, rest long, ended boolean").collect()

    skipped: dict[tuple[str, int], int] = {}   # lines at the start of a split that belong to an earlier one's last record
    owners: dict[tuple[str, int], tuple[str, int]] = {}
    file = owner = None
    inside = False
    for s in sorted(states, key=lambda s: (s.file, s.start)):
        split = (s.file, s.start)
        if s.file != file:
            file, inside = s.file, False
        if inside:
            skipped[split], owners[split] = s.rest, owner
        if not inside or s.ended:
            owner = split
        inside = s.inside if inside else s.outside

    def rests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        taken: dict[tuple[str, int], list[bytes]] = {}
        for split, part in _by_split(batches):
            if split in skipped:
                kept = taken.setdefault(split, [])
                kept += part[:skipped[split] - len(kept)].to_pylist()
        if taken:
            yield pa.RecordBatch.from_pylist(
                [dict(file=f, start=start, text=b"\n".join(kept)) for (f, start), kept in taken.items()])

    ends: dict[tuple[str, int], bytes] = {}
    if skipped:
        begun_inside = lines.where(F.col("start").isin(sorted({start for _, start in skipped})))
        for r in sorted(begun_inside.mapInArrow(rests, "file string, start long, text binary").collect()):
            split = owners[r.file, r.start]
            ends[split] = ends.get(split, b"") + b"\n" + bytes(r.text)
    first = lines.select("line").first()
    returns = first is not None and bytes(first.line).endswith(b"\r")

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left, header, pending, last = dict(skipped), None, [], None

        def finished(records: list[bytes]) -> Iterator[pa.RecordBatch]:
            nonlocal header
            if returns:
                # Spark's reader also turns the file's line breaks within quotes into plain ones.
                records = [r.replace(b"\r\n", b"\n").removesuffix(b"\r") for r in records]
            records = [r for r in records if r]
            if header and records:
                records, header = records[1:], False
            yield pa.RecordBatch.from_pydict({"record": pa.array([r.decode(charset, "replace") for r in records], pa.string())})

        for split, part in _by_split(batches):
            if split != last:
                if pending:
                    yield from finished([b"\n".join(pending) + ends.get(last, b"")])
                pending, last, header = [], split, split[1] == 0
            over = min(left.get(split, 0), len(part))
            if over:
                left[split] -= over
            records = []
            for line in part[over:].to_pylist():
                if pending:
                    pending.append(line)
                    if b'"' in line and not ends_inside(line, True):
                        records.append(b"\n".join(pending))
                        pending = []
                elif b'"' in line and ends_inside(line, False):
                    pending = [line]
                else:
                    records.append(line)
            yield from finished(records)
        if pending:
            yield from finished([b"\n".join(pending) + ends.get(last, b"")])

    return lines.mapInArrow(joined, "record string")
