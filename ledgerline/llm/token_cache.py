"""Token counts of whole texts, each distinct text encoded once and remembered in a cache table.

The cache maps (digest of the text, digest of the tokenizer file) to a count.
A run joins its texts to the cache by digest, encodes one copy of each text
that is missing, and appends the new counts, so the next run over a grown
corpus encodes only what is new, and another tokenizer never meets old counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.word_tokens import text_blocks, word_tokens
from ledgerline.llm.words import whole_text
from ledgerline.plans.storage import read_if_exists

CACHE_SCHEMA = "digest binary, tokenizer string, n_tokens long"


def tokenizer_version(path: str) -> str:
    """Digest of a tokenizer file; any change to it makes a new version."""
    with open(path, "rb") as f:
        return hashlib.sha256(f.read()).hexdigest()


def _count(tokenizer_path: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(tokenizer_path)
        for batch in batches:
            digests, texts = batch.column(0), batch.column(1).to_pylist()
            for block in text_blocks(texts):
                counts = tokens.encode(texts[block])[1]
                part = digests.slice(block.start, len(counts))
                yield pa.RecordBatch.from_arrays([part, pa.array(counts)], names=["digest", "n_tokens"])

    return count


def token_counts(
    docs: DataFrame, tokenizer_path: str, cache_path: str, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per row of ``docs``: id_col, n_bytes (UTF-8) and n_tokens of the whole text; appends to the cache.

    A null text counts as empty. Repeated rows stay repeated. The append is
    committed as a whole or not at all; should two runs append the same text
    at once, either count serves.
    """
    spark = docs.sparkSession
    version = tokenizer_version(tokenizer_path)
    text = whole_text(text_col)
    keyed = docs.select(
        F.col(id_col), F.octet_length(text).cast("long").alias("n_bytes"), F.unhex(F.sha2(text, 256)).alias("_digest")
    )
    texts = docs.select(F.unhex(F.sha2(text, 256)).alias("digest"), text.alias("_text"))
    stored = read_if_exists(spark, cache_path, CACHE_SCHEMA)
    if stored is not None:
        known = stored.where(F.col("tokenizer") == version).select("digest")
        texts = texts.join(known, "digest", "left_anti")
    (
        texts.dropDuplicates(["digest"])
        .mapInArrow(_count(tokenizer_path), "digest binary, n_tokens long")
        .select("digest", F.lit(version).alias("tokenizer"), "n_tokens")
        .write.mode("append")
        .parquet(cache_path)
    )
    counts = (
        spark.read.schema(CACHE_SCHEMA)
        .parquet(cache_path)
        .where(F.col("tokenizer") == version)
        .groupBy(F.col("digest").alias("_digest"))
        .agg(F.max("n_tokens").alias("n_tokens"))
    )
    return keyed.join(counts, "_digest").select(id_col, "n_bytes", "n_tokens")
