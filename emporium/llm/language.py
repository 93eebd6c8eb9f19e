"""Language identification by prediction by partial matching (PPM).

Each language gets a variable-order tree of byte contexts, counted once on
labelled texts and then frozen. A text is scored by the exact length in bits
that each language's tree would code it in: an unseen byte costs an escape and
is looked up in the next shorter context. Since the statistics don't change
while scoring, every (context, next byte) has a fixed cost, which is worked
out in advance for all languages and read from one table.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.storage import bound_batches
from emporium.llm.words import slices, text_bytes

ORDER = 3
# Labelled texts that a language's tree is counted on; whole texts, picked by a hash of doc_id.
TEXTS_PER_LANGUAGE = 400
# Costs are held in 1/COST_UNIT bits.
COST_UNIT = 1000
UNKNOWN = "und"


class ContextTrees:
    """Frozen byte-context statistics of several languages.

    ``symbols`` maps bytes to 0 (start of text and bytes that no training text
    holds) and 1..k-1. ``nodes`` gives for each triple of symbols the longest
    suffix that any language has seen; ``costs[node, symbol]`` holds the code
    length in each language.
    """

    def __init__(self, texts: dict[str, list[str]]) -> None:
        self.languages = sorted(texts)
        joined = {lang: [np.frombuffer(t.encode(), np.uint8) for t in texts[lang]] for lang in self.languages}
        present = np.zeros(256, bool)
        for parts in joined.values():
            for part in parts:
                present[part] = True
        self.symbols = np.where(present, np.cumsum(present), 0).astype(np.int64)
        k = self.k = int(present.sum()) + 1
        counted = []
        for parts in joined.values():
            gaps = np.zeros(ORDER, np.int64)
            line = np.concatenate([gaps, *(x for p in parts for x in (self.symbols[p], gaps))])
            grams = np.zeros(len(line), np.int64)
            counted.append([])
            for order in range(ORDER + 1):
                grams = grams + np.concatenate([np.zeros(order, np.int64), line[:len(line) - order]]) * k ** order
                counted[-1].append(np.unique(grams[line > 0], return_counts=True))
        contexts = [np.unique(np.concatenate([c[order][0] // k for c in counted])) for order in range(ORDER + 1)]
        first = np.cumsum([0] + [len(c) for c in contexts])
        costs = np.zeros((first[-1], k, len(self.languages)), np.float32)
        for lang, grams in enumerate(counted):
            costs[0, :, lang] = np.log2(256)
            for order, (gram, count) in enumerate(grams):
                # A context inherits the costs of its suffix; those it has seen itself replace them.
                rows = slice(first[order], first[order + 1])
                if order:
                    shorter = contexts[order] % k ** (order - 1)
                    costs[rows, :, lang] = costs[first[order - 1] + np.searchsorted(contexts[order - 1], shorter), :, lang]
                row = np.searchsorted(contexts[order], gram // k)
                total = np.bincount(row, count, len(contexts[order]))
                kinds = np.bincount(row, minlength=len(contexts[order]))
                known = np.flatnonzero(total)
                escape = np.log2((total[known] + kinds[known]) / kinds[known])
                costs[first[order] + known, :, lang] += escape[:, None].astype(np.float32)
                costs[first[order] + row, gram % k, lang] = np.log2((total + kinds)[row] / count)
        self.costs = np.minimum(costs * COST_UNIT, 65535).astype(np.uint16).reshape(-1, len(self.languages))
        every = np.arange(k ** ORDER)
        self.nodes = np.zeros(k ** ORDER, np.int32)
        for order in range(1, ORDER + 1):
            suffix = every % k ** order
            at = np.minimum(np.searchsorted(contexts[order], suffix), len(contexts[order]) - 1)
            self.nodes = np.where(contexts[order][at] == suffix, first[order] + at, self.nodes).astype(np.int32)

    def bits(self, column: pa.Array) -> np.ndarray:
        """Code length of each text (rows) in each language (columns)."""
        data, starts = text_bytes(column)
        total = np.zeros((len(column), len(self.languages)))
        filled = np.flatnonzero(np.diff(starts))
        if not len(filled):
            return total
        line = self.symbols[data]
        context = np.zeros(len(line), np.int64)
        for back in range(1, ORDER + 1):
            earlier = np.zeros(len(line), np.int64)
            earlier[back:] = line[:-back]
            for offset in range(back):
                at = starts[filled] + offset
                earlier[at[at < starts[filled + 1]]] = 0
            context += earlier * self.k ** (back - 1)
        cost = self.costs[self.nodes[context].astype(np.int64) * self.k + line]
        for lang in range(len(self.languages)):
            total[filled, lang] = np.add.reduceat(cost[:, lang], starts[filled], dtype=np.int64)
        return total / COST_UNIT


def learn(docs: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> ContextTrees | None:
    """Context trees from a sample of about ``per_language`` labelled texts for each ``lang``.

    The sample depends only on doc_id, so the same rows give the same trees.
    Rows without text or lang teach nothing; without any labelled text there are no trees (None).
    """
    labelled = docs.where("lang is not null and text is not null and text <> ''")
    sizes = {lang: n for lang, n in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = F.lit(False)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / float(1 << 40)
    for lang, n in sizes.items():
        share = share | ((F.col("lang") == lang) & (draw <= per_language / n if n > per_language else F.lit(True)))
    texts: dict[str, list[str]] = {}
    for lang, text in labelled.where(share).select("lang", "text").orderBy("lang", "text").collect():
        texts.setdefault(lang, []).append(text)
    return ContextTrees(texts)


def identify(docs: DataFrame, trees: ContextTrees | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` added (columns of these names are replaced).

    ``lang_pred`` is the language with the shortest code for the whole text,
    the alphabetically first on a tie. ``score`` is its share of the
    probability, 0 to 1. A text that is null or has no letter gets ``und`` and 0,
    and so does every text if there are no trees.
    """
    spark, docs = docs.sparkSession, docs.drop("lang_pred", "score")
    if trees is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    packed = io.BytesIO()
    np.savez(packed, costs=trees.costs, nodes=trees.nodes, symbols=trees.symbols)
    shared = spark.sparkContext.broadcast((trees.languages, trees.k, packed.getvalue()))
    given = docs.columns
    mark = "_".join(["lettered", *given])  # unlike any column
    schema = docs.schema.add("lang_pred", "string").add("score", "double")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frozen = ContextTrees.__new__(ContextTrees)
        frozen.languages, frozen.k, arrays = shared.value
        for name, array in np.load(io.BytesIO(arrays)).items():
            setattr(frozen, name, array)
        names = np.array(frozen.languages, object)
        for batch in batches:
            for part in slices(batch):
                bits = frozen.bits(part.column("text"))
                best = bits.argmin(axis=1)
                odds = np.exp2(np.maximum(bits.min(axis=1)[:, None] - bits, -1000)).sum(axis=1)
                lettered = part.column(mark).to_numpy(zero_copy_only=False)
                pred = np.where(lettered, names[best], UNKNOWN)
                columns = [part.column(c) for c in given]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(pred, pa.string()), pa.array(np.where(lettered, 1 / odds, 0.0))],
                    schema.names)

    bound_batches(spark)
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.withColumn(mark, lettered).mapInArrow(score, schema)
