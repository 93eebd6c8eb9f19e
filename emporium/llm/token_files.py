"""Token ids in Arrow files of fixed-size lists.

The ids of consecutive documents are laid end to end and cut into sequences of
equal length. A file is an Arrow stream with a footer; its batches hold ``ids``
and ``mask`` as fixed-size lists, so any sequence is found by its number and
used from a memory map without a copy. ``mask`` is false where the last
sequence of a file is filled up. An index names each document's place.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.ordered import in_ranges, range_bounds, range_number
from emporium.llm.tokens import word_memory
from emporium.llm.words import slices

SEQUENCES_PER_BATCH = 128
INDEX_SCHEMA = "doc_id long, part int, file string, position long, n_tokens long"


class SequenceFile:
    """Writes ids as batches of fixed-size lists."""

    def __init__(self, path: str, length: int, vocabulary: int) -> None:
        files, name = fs.FileSystem.from_uri(path)
        if isinstance(files, fs.LocalFileSystem):
            files.create_dir(name.rpartition("/")[0])
        self.length = length
        self.type = pa.uint16() if vocabulary <= 1 << 16 else pa.uint32()
        self.schema = pa.schema([("ids", pa.list_(self.type, length)), ("mask", pa.list_(pa.bool_(), length))])
        self.stream = files.open_output_stream(name)
        self.writer = pa.ipc.new_file(self.stream, self.schema)
        self.waiting: list[np.ndarray] = []
        self.held = 0

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.held += len(ids)
        size = self.length * SEQUENCES_PER_BATCH
        if self.held >= size:
            line = np.concatenate(self.waiting)
            whole = len(line) - len(line) % size
            for start in range(0, whole, size):
                self._write(line[start:start + size], size)
            self.waiting, self.held = [line[whole:].copy()], len(line) - whole

    def _write(self, line: np.ndarray, filled: int) -> None:
        ids = pa.array(line.astype(self.type.to_pandas_dtype()))
        mask = pa.array(np.arange(len(line)) < filled)
        self.writer.write_batch(pa.RecordBatch.from_arrays(
            [pa.FixedSizeListArray.from_arrays(ids, self.length),
             pa.FixedSizeListArray.from_arrays(mask, self.length)], schema=self.schema))

    def close(self) -> None:
        if self.held:
            line = np.concatenate(self.waiting)
            self._write(np.pad(line, (0, -len(line) % self.length)), len(line))
        self.writer.close()
        self.stream.close()


class SequenceReader:
    """Reads runs of ids from one file; a local file is mapped, not loaded."""

    def __init__(self, path: str) -> None:
        files, name = fs.FileSystem.from_uri(path)
        source = pa.memory_map(name) if isinstance(files, fs.LocalFileSystem) else files.open_input_file(name)
        self.reader = pa.ipc.open_file(source)
        self.size = SEQUENCES_PER_BATCH * self.reader.schema.field("ids").type.list_size
        self.number, self.batch = -1, np.zeros(0)

    def read(self, position: int, count: int) -> np.ndarray:
        parts = []
        while count:
            number, start = divmod(position, self.size)
            if number != self.number:
                column = self.reader.get_batch(number).column("ids")
                self.number, self.batch = number, column.flatten().to_numpy()
            parts.append(self.batch[start:start + count])
            position += len(parts[-1])
            count -= len(parts[-1])
        return np.concatenate(parts)


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, length: int = 2048, end_id: int = 1) -> None:
    """Encode all of ``docs`` (doc_id, text) into files below ``folder``, in ascending order of doc_id.

    Every text (null: empty) gives its ids without special tokens and then ``end_id``. Each
    range of doc_ids is one file. Rows without doc_id come first, and rows with
    the same doc_id are ordered by text. ``folder`` must be a new path that all
    executors reach. A file counts only once the index names it, so files of
    tasks that failed or ran twice do no harm.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    bounds = range_bounds(docs)
    dealt = in_ranges(docs.withColumn("part", range_number(bounds)("doc_id")), bounds)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory, file, path, position = word_memory(tokenizer_path), None, "", 0
        for batch in batches:
            for part in slices(batch):
                ids, starts = memory.encode(part.column("text"))
                if file is None:
                    number = part.column("part")[0].as_py()
                    path = f"{folder}/ids/{number:06d}-{uuid.uuid4().hex}.arrow"
                    file = SequenceFile(path, length, max(end_id + 1, memory.tokenizer.get_vocab_size()))
                line = np.insert(ids, starts[1:], end_id)
                file.add(line)
                sizes = np.diff(starts) + 1
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("part"), pa.array([path] * part.num_rows),
                     pa.array(position + np.cumsum(sizes) - sizes), pa.array(sizes)],
                    ["doc_id", "part", "file", "position", "n_tokens"])
                position += len(line)
        if file is not None:
            file.close()

    dealt.mapInArrow(write, INDEX_SCHEMA).write.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents read back from the files: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before; ``ids`` holds
    little-endian unsigned 32-bit integers.
    """
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")
    before, total = [], 0
    for part, size in sorted(index.groupBy("part").agg(F.sum("n_tokens")).collect()):
        before.append((part, total))
        total += size
    offsets = F.broadcast(spark.createDataFrame(before, "part int, before long"))  # one row per file
    schema = "doc_id long, start long, n_tokens long, ids binary"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, reader = None, None
        for batch in batches:
            for begin in range(0, batch.num_rows, 1000):
                part, ids = batch.slice(begin, 1000), []
                for file, position, count in zip(*(part.column(c).to_pylist() for c in ("file", "position", "n_tokens"))):
                    if file != path:
                        path, reader = file, SequenceReader(file)
                    ids.append(reader.read(position, count).astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("start"), part.column("n_tokens"), pa.array(ids, pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    placed = index.join(offsets, "part").select(
        "doc_id", (F.col("before") + F.col("position")).alias("start"), "n_tokens", "file", "position")
    return placed.mapInArrow(read, schema)
