"""SpotSigs fingerprints: chains of content words that follow common words.

Common words are spread through running text but rare in menus, tables and
other fillers, so the chains that start at them describe what a text says.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.ordered import in_ranges, range_bounds, range_number
from emporium.llm.words import PUNCTUATED, mixed, slices, word_hashes

# Frequent function words of English, German, French and Spanish.
ANCHORS = """
a an and are as at be by for from in is it of on or that the this to was with
auf das dem den der des die ein eine er ist mit nicht sie sich und von zu
au ce dans des elle est et il la le les pas pour que qui sur un une
con de del el en es las los no para por se su una y
""".split()
CHAIN = 2

FINGERPRINT_SCHEMA = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                      "edited_fingerprint string, near_edited double, near_next double")


def signatures(texts: list[str], chain: int = CHAIN) -> list[np.ndarray]:
    """For each text the sorted distinct 32-bit hashes of its spots.

    A spot is an anchor and the ``chain`` content words after it. One content word
    in eight, chosen by its hash, is an anchor too, for lists and tables without common words.
    A text without spots uses the chains at all its words, and failing that its checksum.
    """
    anchors = np.sort(word_hashes(pa.array(ANCHORS), between=PUNCTUATED)[0])
    words, starts, _ = word_hashes(pa.array(texts, pa.large_string()), between=PUNCTUATED)
    spot = anchors[np.minimum(np.searchsorted(anchors, words), len(anchors) - 1)] == words
    content, starting = words[~spot], spot | (words % np.uint64(8) == 0)
    # Content words before each word, and where each text's content ends.
    before = np.concatenate([[0], np.cumsum(~spot)])
    found = []

    def chained(at: np.ndarray, line: np.ndarray, position: np.ndarray, end: int) -> np.ndarray:
        fits = position + chain <= end
        code = words[at[fits]]
        for step in range(chain):
            code = mixed(code + line[position[fits] + step])
        return np.unique((code >> np.uint64(32)).astype(np.uint32))

    for text, a, b in zip(texts, starts[:-1].tolist(), starts[1:].tolist()):
        at = a + np.flatnonzero(starting[a:b])
        own = chained(at, content, before[at + 1], before[b])
        if not len(own):
            at = np.arange(a, b)
            own = chained(at, words, at + 1, b)
        found.append(own if len(own) or not text else np.array([zlib.crc32(text.encode())], np.uint32))
    return found


def written(signs: np.ndarray) -> str:
    """A fingerprint as text: eight hex digits for each signature, in ascending order."""
    return signs.astype(">u4").tobytes().hex()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two fingerprints, 1 if both are empty."""
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / (len(a) + len(b) - common) if len(a) or len(b) else 1.0


def spliced(text: str, following: str) -> str:
    """``text`` with the last half of its characters replaced by as many of the next text's first."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of all texts, of their edited versions, and how alike they are.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. The edited
    version has its second half taken from the next document in ascending order of
    doc_id (after the last: the first). Returns ``doc_id``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and
    ``near_next``. A null text counts as empty, whose fingerprint is empty.
    Rows with the same doc_id follow each other by text, and rows without one
    precede all others.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    bounds = range_bounds(docs)
    numbered = docs.withColumn("part", range_number(bounds)("doc_id"))
    # The first document of a range also goes, as a follower, to the range before.
    before = F.when(F.col("part") == 0, len(bounds) - 1).otherwise(F.col("part") - 1).cast("int")
    followers = numbered.where(F.col("doc_id").isin(bounds)).withColumn("part", before)
    both = numbered.withColumn("follower", F.lit(False)).union(followers.withColumn("follower", F.lit(True)))
    dealt = in_ranges(both, bounds, "follower")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            for part in slices(batch):
                rows = [last] if last else []
                fresh = part.column("text").to_pylist()
                rows += zip(part.column("doc_id").to_pylist(), fresh, part.column("follower").to_pylist(),
                            signatures(fresh))
                yield _compared(rows)
                last = rows[-1]
        if last and not last[2]:
            yield _compared([last, last])

    return dealt.mapInArrow(compare, FINGERPRINT_SCHEMA)


def _compared(rows: list[tuple]) -> pa.RecordBatch:
    """Compare each row but the last with the one after it; followers give no row."""
    pairs = [(one, two) for one, two in zip(rows, rows[1:]) if not one[2]]
    edited = [spliced(one[1], two[1]) for one, two in pairs]
    signs = signatures(edited)
    columns = [
        pa.array([one[0] for one, _ in pairs], pa.int64()),
        pa.array([len(one[1]) for one, _ in pairs], pa.int64()),
        pa.array([hashlib.sha256(text.encode()).hexdigest() for text in edited], pa.string()),
        pa.array([written(one[3]) for one, _ in pairs], pa.string()),
        pa.array([written(own) for own in signs], pa.string()),
        pa.array([likeness(one[3], own) for (one, _), own in zip(pairs, signs)], pa.float64()),
        pa.array([likeness(one[3], two[3]) for one, two in pairs], pa.float64()),
    ]
    return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in FINGERPRINT_SCHEMA.split(", ")])
