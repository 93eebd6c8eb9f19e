"""SentencePiece ids of whole texts, and texts back from ids.

The best segmentation is found from left to right. Each boundary of a text keeps
one backpointer: the last piece of the segmentation that ends there. Of the pieces that
end at a boundary, exactly one goes with the piece before it: merging both from
single characters, best score first, leaves just these two. A piece that ends further on can
only start within the longest piece's length, so once the paths from all those boundaries
meet, everything before that point is final and leaves the window.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from emporium.llm.words import slices

SPACE = "▁"
# No piece goes on from a letter into white space, so all paths meet before these runs.
RUN = re.compile(f"{SPACE}+[^{SPACE}]*")
# Runs whose ids a worker remembers until twice as many have come without them, and the most characters of such a run.
REMEMBERED_RUNS = 400_000
REMEMBERED_LENGTH = 40
# Pairs of neighbouring pieces that a worker has tried and remembers.
REMEMBERED_PAIRS = 1_000_000
NEVER = float("-inf")


class PieceModel:
    """A SentencePiece model of merged pairs with byte pieces for unknown characters.

    The pieces of such a model have whole numbers as scores, the order of their merges. Models
    with other scores choose pieces by probability; they raise a ValueError.
    """

    def __init__(self, path: str) -> None:
        model = SentencePieceProcessor(model_file=path)
        packed = struct.Struct("<i").pack
        self.ids, self.score, content = {}, {}, []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                content.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                content.append(b"")
            else:
                content.append(piece.replace(SPACE, " ").encode())
                self.ids[piece], self.score[piece] = packed(i), model.get_score(i)
        if not all(score.is_integer() for score in self.score.values()):
            raise ValueError(f"{path} is no model of merged pairs")
        self.byte = [packed(model.piece_to_id(f"<0x{value:02X}>")) for value in range(256)]
        # The bytes of all pieces in a row, and where and how long each is.
        self.spelled = np.frombuffer(b"".join(content), np.uint8)
        self.lengths = np.array([len(piece) for piece in content])
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.longest = max(map(len, self.ids))
        # Lengths of pieces by their last three and last two characters, longest first.
        sizes: dict[str, set[int]] = {}
        for piece in self.ids:
            if len(piece) > 1:
                sizes.setdefault(piece[-3:], {1}).add(len(piece))
                if piece[-2:] in self.ids:
                    sizes[piece[-3:]].add(2)
        self.sizes = {end: sorted(found, reverse=True) for end, found in sizes.items()}
        self.crossing = any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.ids)
        self.made: dict[str, list[tuple[float, str, str]]] = {}
        # By piece, whether it goes with each piece before it that has been tried.
        self.fitting: dict[str, dict[str, bool]] = {piece: {} for piece in self.ids}
        self.pairs = 0
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def merges(self, piece: str) -> list[tuple[float, str, str]]:
        """The merges that make ``piece`` from characters, best score first, then leftmost.

        Each has its score and the first and last part before it; an endless one of the lowest score
        closes the list. Empty where merging doesn't lead to ``piece``.
        """
        if piece not in self.made:
            parts, steps = list(piece), []
            while pairs := [(self.score[a + b], -i) for i, (a, b) in enumerate(pairwise(parts)) if a + b in self.score]:
                score, i = max(pairs)
                steps.append((score, parts[0], parts[-1]))
                parts[-i:2 - i] = [parts[-i] + parts[1 - i]]
            self.made[piece] = [*steps, (NEVER, piece, piece)] if len(parts) == 1 else []
        return self.made[piece]

    def fits(self, before: str, piece: str) -> bool:
        """Whether merging leaves ``before`` (empty at the start) and ``piece`` side by side."""
        if self.pairs >= REMEMBERED_PAIRS:
            self.pairs = 0
            for tried in self.fitting.values():
                tried.clear()
        self.pairs += 1
        fits = self._apart(self.merges(before), self.merges(piece)) if before else bool(self.merges(piece))
        self.fitting.setdefault(piece, {})[before] = fits
        return fits

    def _apart(self, left: list[tuple[float, str, str]], right: list[tuple[float, str, str]]) -> bool:
        """Go through the merges of two neighbours in order; none across their boundary may come first."""
        i = j = 0
        while right:
            (one, _, end), (two, start, _) = left[i], right[j]
            across = self.score.get(end + start, NEVER)
            if across > one and across >= two:
                return False
            if one == two == NEVER:
                return True
            i, j = (i + 1, j) if one >= two else (i, j + 1)
        return False

    def _go_on(self, last: list[str], text: str) -> None:
        """Add the last piece up to each further boundary of ``text`` to ``last``."""
        sizes, fitting, single = self.sizes, self.fitting, (1,)
        for end in range(len(last), len(text) + 1):
            near = text[end - 3:end] if end > 2 else text[:end]
            for size in sizes.get(near) or sizes.get(near[-2:], single):
                if size > end:
                    continue
                piece = text[end - size:end]
                if piece in fitting:
                    fits = fitting[piece].get(last[-size])
                elif size > 1:
                    continue
                else:
                    fits = None
                if fits or fits is None and self.fits(last[-size], piece):
                    last.append(piece)
                    break

    def pieces(self, text: str) -> Iterator[str]:
        """The pieces of ``text``, given out as soon as no later character can change them."""
        last, begin = [""], 0  # last piece up to each boundary of the window, and where the window begins
        while begin + len(last) <= len(text):
            self._go_on(last, text[begin:begin + len(last) + 4 * self.longest])
            final = self._meeting(last) if len(last) > self.longest else 0
            yield from self._path(last, final)
            last, begin = last[final:], begin + final
        yield from self._path(last, len(last) - 1)

    def _meeting(self, last: list[str]) -> int:
        """The boundary where the paths from all boundaries that a later piece can start at meet."""
        alive = set(range(len(last) - self.longest, len(last)))
        while len(alive) > 1:
            end = max(alive)
            alive.remove(end)
            alive.add(end - len(last[end]))
        return alive.pop()

    @staticmethod
    def _path(last: list[str], end: int) -> list[str]:
        path = []
        while end > 0:
            path.append(last[end])
            end -= len(last[end])
        return path[::-1]

    def _ids(self, pieces: Iterable[str]) -> bytes:
        return b"".join([self.ids.get(piece) or b"".join([self.byte[value] for value in piece.encode()])
                         for piece in pieces])

    def _remember(self, runs: Iterable[str]) -> None:
        """Find the ids of short runs in alphabetical order: each starts where it differs from the one before."""
        last, before = [""], ""
        for run in sorted(runs):
            if run in self.older:
                self.known[run] = self.older[run]
                continue
            while not run.startswith(before):
                before = before[:-1]
            del last[len(before) + 1:]
            self._go_on(last, run)
            self.known[run], before = self._ids(self._path(last, len(run))), run

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian 32-bit integers."""
        spaced = [SPACE + text.replace(" ", SPACE) if text else "" for text in texts]
        if self.crossing:
            return [self._ids(self.pieces(text)) for text in spaced]
        runs = [RUN.findall(text) for text in spaced]
        if len(self.known) >= REMEMBERED_RUNS:
            self.known, self.older = {}, self.known
        fresh = set(chain.from_iterable(runs)) - self.known.keys()
        long = [run for run in fresh if len(run) > REMEMBERED_LENGTH]
        self._remember(fresh.difference(long))
        self.known.update((run, self._ids(self.pieces(run))) for run in long)
        ids = [b"".join(map(self.known.__getitem__, found)) for found in runs]
        for run in long:
            del self.known[run]
        return ids

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(self.encode_all([text])[0], "<i4").tolist()

    def decode_all(self, ids: np.ndarray, starts: np.ndarray) -> list[str]:
        """The texts whose ids stand in a row in ``ids``; ``starts`` says where each begins, and where the last ends."""
        sizes = self.lengths[ids]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        data = self.spelled[np.repeat(self.begins[ids] - ends[:-1], sizes) + np.arange(ends[-1])]
        cuts = ends[starts].tolist()
        return [data[a:b].tobytes().decode("utf-8", "replace").removeprefix(" ") for a, b in pairwise(cuts)]

    def decode(self, ids: list[int]) -> str:
        return self.decode_all(np.array(ids, np.int64), np.array([0, len(ids)]))[0]


@lru_cache(maxsize=1)
def piece_model(path: str) -> PieceModel:
    """The model that the tasks of one Python worker share."""
    return PieceModel(path)


def encode(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of each row of ``docs`` (doc_id, text).

    Null and empty texts have no ids. Repeated rows are kept and other columns are
    ignored. Every executor reads the model at ``model_path``.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(model_path)
        for batch in batches:
            for part in slices(batch):
                found = model.encode_all([text or "" for text in part.column("text").to_pylist()])
                ends = np.cumsum([0, *map(len, found)], dtype=np.int32) // 4
                ids = pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(found), "<i4"))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids], ["doc_id", "ids"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(encoded, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with the ``text`` that the ids stand for.

    It equals the text that was encoded, but for the character U+2581, which
    becomes a space. Null ids count as none.
    """

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(model_path)
        for batch in batches:
            for start in range(0, batch.num_rows, 100):
                part = batch.slice(start, 100)
                ids = part.column("ids")
                starts = np.cumsum([0, *ids.value_lengths().fill_null(0).to_pylist()])
                texts = model.decode_all(ids.flatten().to_numpy(), starts)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decoded, "doc_id long, ids array<int>, text string")
