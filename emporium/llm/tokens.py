"""Token ids of whole texts, with words that recur encoded once."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from emporium.llm.words import text_bytes, word_hashes

# Words whose ids a Python worker remembers from one run of texts to the next.
REMEMBERED_WORDS = 400_000
# Bytes of new words that go to the tokenizer in one call; it needs a few hundred times as much memory.
RUN_BYTES = 64 << 10
# Marks that always start a new token after a letter.
MARKS = b".,;:!?"


class WordMemory:
    """Encodes texts with a tokenizer file, without the special tokens it would add.

    A tokenizer that drops white space and case gives a text the ids of its
    words in a row. Each distinct word is then encoded once, all new words in one call
    with a special token between them. Any other tokenizer, and texts that
    spell out a special token, are encoded whole.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.tokenizer = Tokenizer.from_file(path)
        added = {i: token.content for i, token in self.tokenizer.get_added_tokens_decoder().items()}
        self.added = "(?i)" + "|".join(re.escape(content) for content in added.values())
        self.divider, self.mark = next(iter(added.items()), (None, ""))
        parts = [self._ids(part) for part in ("ab", "é", ".")]
        self.by_word = bool(added) and self._ids(f" Ab \tÉ\n{self.mark} ab.") == [
            *parts[0], *parts[1], self.divider, *parts[0], *parts[2]]
        self.hashes, self.ends, self.ids = np.zeros(0, np.uint64), np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row (uint32), and where each text's ids start (null: none)."""
        column = pc.fill_null(column, "")
        if not self.by_word or pc.any(pc.match_substring_regex(column, self.added)).as_py():
            whole = [np.array(self._ids(text), np.uint32) for text in column.to_pylist()]
            return (np.concatenate([np.zeros(0, np.uint32), *whole]),
                    np.cumsum([0, *map(len, whole)]))
        hashes, starts, first = word_hashes(column, MARKS)
        unique, index, word = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.minimum(np.searchsorted(self.hashes, unique), max(len(self.hashes) - 1, 0))
        known = self.hashes[at] == unique if len(self.hashes) else np.zeros(len(unique), bool)
        begins, counts = np.zeros(len(unique), np.int64), np.zeros(len(unique), np.int64)
        begins[known], counts[known] = self.ends[at[known]], np.diff(self.ends)[at[known]]
        table = self.ids
        if not known.all():
            data = text_bytes(column)[0].tobytes()
            stops = np.append(first, len(data))
            ids = self._divided([data[stops[i]:stops[i + 1]] for i in index[~known].tolist()])
            ends = np.flatnonzero(ids == self.divider)
            begins[~known] = len(table) + np.concatenate([[0], ends[:-1] + 1])
            counts[~known] = ends - np.concatenate([[0], ends[:-1] + 1])
            table = np.concatenate([table, ids])
        size = counts[word]
        ends = np.concatenate([[0], np.cumsum(size)])
        result = table[np.repeat(begins[word] - ends[:-1], size) + np.arange(ends[-1])]
        self._remember(unique, known, begins, counts, table)
        return result, ends[starts]

    def _divided(self, words: list[bytes]) -> np.ndarray:
        """Ids of ``words`` in a row, each followed by the divider."""
        mark = f" {self.mark} ".encode()
        runs = np.cumsum([len(word) for word in words]) // RUN_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(runs)) + 1).tolist(), len(words)]
        return np.concatenate([np.array(self._ids((mark.join(words[a:b]) + mark).decode()), np.uint32)
                               for a, b in zip(cuts, cuts[1:])])

    def _remember(self, unique, known, begins, counts, table) -> None:
        if len(self.hashes) + int((~known).sum()) <= REMEMBERED_WORDS:
            old = np.ones(len(self.hashes), bool)
            old[np.searchsorted(self.hashes, unique[known])] = False
            begins = np.concatenate([begins, self.ends[:-1][old]])
            counts = np.concatenate([counts, np.diff(self.ends)[old]])
            unique = np.concatenate([unique, self.hashes[old]])
        elif known.all():
            return
        order = np.argsort(unique, kind="stable")
        begins, counts = begins[order], counts[order]
        self.hashes, self.ends = unique[order], np.concatenate([[0], np.cumsum(counts)])
        self.ids = table[np.repeat(begins - self.ends[:-1], counts) + np.arange(self.ends[-1])]


@lru_cache(maxsize=1)
def word_memory(path: str) -> WordMemory:
    """The memory for a tokenizer file that all tasks of a Python worker share, one after another."""
    return WordMemory(path)
