"""Ready-to-run corpus jobs over the documents table, with production settings.

Every function takes a SparkSession and the folder holding
``documents.parquet`` (doc_id, text, lang, source, n_chars), works on all its
rows and whole texts, and returns one row per document or piece. Tokenizer
files come from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import language_id
from ledgerline.llm.mixing import mix_to_budget
from ledgerline.llm.ngram_join import near_duplicate_groups
from ledgerline.llm.packing import pack_sequences, tokenized_pieces
from ledgerline.llm.passage_dedup import remove_repeated_passages
from ledgerline.llm.quality_outliers import quality_verdicts
from ledgerline.llm.sketch_dedup import sketch_duplicate_groups
from ledgerline.llm.substring_dedup import remove_repeated_substrings
from ledgerline.llm.token_cache import token_counts
from ledgerline.llm.token_files import read_token_files, write_token_files
from ledgerline.llm.words import word_array
from ledgerline.plans.storage import drop_at_exit, ensure_checkpoint_dir, for_this_run, shared_dir

SEQUENCE_TOKENS = 2048
COUNT_LIMIT = 4096


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _new_folder(spark: SparkSession, name: str) -> str:
    return f"{shared_dir(spark)}/ledgerline/{name}-{uuid.uuid4().hex}"


def run_source_mix(spark: SparkSession, root: str) -> DataFrame:
    """A mix of 1.5 times the corpus in words, sources weighted 3, 1, 2, no document taken more than twice."""
    return mix_to_budget(_documents(spark, root), F.size(word_array("text")))


def run_substring_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Bytes left of each text once 50-byte strings of earlier documents are gone."""
    kept = remove_repeated_substrings(_documents(spark, root))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def run_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all texts, and which exceed the model's limit.

    Starts with an empty cache in the shared folder. A recurring job should
    call ``token_counts`` with a lasting cache path instead.
    """
    cache = _new_folder(spark, "token-cache")
    counts = token_counts(_documents(spark, root), _tokenizer("piece_bpe_32k.model"), cache)
    drop_at_exit(spark, cache)
    return counts.withColumn("over_limit", F.col("n_tokens") > COUNT_LIMIT)


def run_packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents tokenized and packed into sequences of 2048 tokens."""
    ensure_checkpoint_dir(spark)
    pieces = tokenized_pieces(_documents(spark, root), _tokenizer("byte_bpe_50k.json"), SEQUENCE_TOKENS, end_id=0, with_ids=False)
    return pack_sequences(pieces.checkpoint(), SEQUENCE_TOKENS)


def packed_with_ids(docs: DataFrame) -> DataFrame:
    """Pieces of ``docs`` with their token ids and their places in sequences of 2048 tokens.

    Only lengths are packed; the ids stay in the table they were written to until the places are known.
    """
    pieces = tokenized_pieces(docs, _tokenizer("byte_bpe_50k.json"), SEQUENCE_TOKENS, end_id=0)
    pieces = for_this_run(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    places = pack_sequences(pieces.select("doc_id", "piece", "length", "_row"), SEQUENCE_TOKENS)
    places = for_this_run(places.select("_row", "sequence_id", "offset"), "places")
    return pieces.join(places, "_row").drop("_row")


def run_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of all documents and the verdict of the quality rules."""
    return quality_verdicts(_documents(spark, root))


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose five-word shingles overlap by 80 % or more."""
    return near_duplicate_groups(_documents(spark, root))


def run_language_id(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of all texts; a quarter of the documents, by checksum of their id, is never learned from."""
    docs = _documents(spark, root)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    texts, labels = language_id.training_sample(docs.where(~held_out))
    model = language_id.train(texts, labels) if texts else None
    return language_id.predict_language(docs, model, keep={"doc_id": F.col("doc_id"), "held_out": held_out})


def run_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the tokenized corpus to files in the shared folder and report every document as read back from them."""
    path = _new_folder(spark, "token-files")
    write_token_files(_documents(spark, root), _tokenizer("word_bpe_49k.json"), 1, path)
    drop_at_exit(spark, path)
    return read_token_files(spark, path)


def run_passage_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Words left of each text once 13-word passages of earlier documents are gone."""
    rest = remove_repeated_passages(_documents(spark, root))
    words = rest.select("doc_id", "n_removed", word_array("kept_text").alias("_words"))
    return words.select(
        "doc_id",
        (F.size("_words") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.array_join("_words", " "), 256).alias("kept_sha256"),
    )


def run_sketch_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose four-word shingles overlap by 80 % or more, and the one of each group to keep."""
    return sketch_duplicate_groups(_documents(spark, root))
