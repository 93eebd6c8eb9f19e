"""Runnable jobs over a folder of Parquet tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm import (
    fingerprints,
    language,
    licenses,
    mixing,
    ngram_join,
    packing,
    pages,
    repeats,
    search,
    sentences,
    token_files,
    vectors,
)
from emporium.llm.storage import Scratch

TOKENIZER = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of 3-word shingles are at least 90 percent alike."""
    return ngram_join.near_duplicates(_table(spark, folder, "documents"), size=3, percent=90)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, compared with those of an edited version and of the next document."""
    return fingerprints.compare_with_edits(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of the documents is held out from learning."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    trees = language.learn(docs.where(~held_out))
    named = language.identify(docs.select("doc_id", "text", held_out.alias("held_out")).drop("lang"), trees)
    return named.select("doc_id", "held_out", "lang_pred", "score")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    pieces = packing.pack(_table(spark, folder, "documents"), tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more."""
    return vectors.near_vectors(_table(spark, folder, "embeddings"), least=0.95)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats 100 bytes or more from earlier in the corpus, and a digest of the rest."""
    kept = repeats.without_repeats(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return pages.extract(_table(spark, folder, "pages"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Place and digest of every document's token ids, read back from the files they were written to."""
    files = Scratch(spark, "token-files").path("documents")
    token_files.write_token_files(_table(spark, folder, "documents"), files, tokenizer_path())
    return token_files.read_token_files(spark, files).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, and the text decoded from them."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], PIECES)
    return sentences.decode(sentences.encode(_table(spark, folder, "documents"), model), model)


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Every statement of a public license in the documents."""
    return licenses.scan(_table(spark, folder, "documents"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix whose sources weigh 3, 1, 2, 3, ... in alphabetical order.

    The mix has half as many words again as the documents, each taken twice at most.
    """
    docs = _table(spark, folder, "documents")
    return mixing.taken(docs, mixing.weights_in_turn(docs, (3, 1, 2))).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "first_position")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), k=20)
