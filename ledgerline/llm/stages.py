"""Stages of the corpus pipeline: each takes all documents its predecessor kept and acts on what its operator finds.

A document is known by its id throughout. Where rows share an id, a stage that
drops documents keeps or drops them together, and a row without an id is
treated like one more id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.mixing import mix_to_budget
from ledgerline.llm.ngram_join import near_duplicate_groups
from ledgerline.llm.passage_dedup import remove_repeated_passages
from ledgerline.llm.quality_outliers import quality_verdicts
from ledgerline.llm.queries import packed_with_ids
from ledgerline.llm.repeats import text_hash
from ledgerline.llm.words import whole_text, word_array
from ledgerline.plans.storage import for_this_run


def _of_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is among ``ids``, null included."""
    wanted = ids.select(F.col("doc_id").alias("_wanted")).distinct()
    return docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("_wanted")), "left_semi")


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return _of_ids(docs, quality_verdicts(docs).where("kept"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates; documents without an id all stay."""
    copies = near_duplicate_groups(docs).where("component_id < doc_id").select("doc_id").distinct()
    # those to drop are the shorter list; once written, its size tells whether it can go to the documents
    return docs.join(for_this_run(copies, "copies"), "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; a text that loses nothing stays as it is, one that loses all goes."""
    rest = remove_repeated_passages(docs)
    # in a column each, so that no column of the documents clashes with what was found
    found = rest.select(F.struct(*rest.columns).alias("_found"))
    others = [c for c in docs.columns if c not in ("text", "n_chars")]
    own = docs.select(
        F.struct(*others).alias("_row"), F.col("doc_id").alias("_id"), text_hash(whole_text("text")).alias("_hash")
    ).dropDuplicates(["_id", "_hash"])
    joined = found.join(own, F.col("_found.doc_id").eqNullSafe(F.col("_id")) & (F.col("_found.text_hash") == F.col("_hash")))
    text = F.col("_found.kept_text")
    columns = {c: F.col("_row")[c] for c in others}
    columns |= {"text": text, "n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)}
    cut = joined.where((F.col("_found.n_removed") == 0) | (F.length(text) > 0))
    return cut.select(*[columns[c].alias(c) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take every document as often as the mix does: not at all, once or twice."""
    mix = mix_to_budget(docs, F.size(word_array("text")))
    times = mix.where("repeats > 0").groupBy(F.col("doc_id").alias("_id")).agg(F.max("repeats").alias("_repeats"))
    rows = docs.select(F.struct(*docs.columns).alias("_row"))
    taken = rows.join(times, F.col("_row.doc_id").eqNullSafe(F.col("_id")))
    copies = taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_repeats")))
    return copies.select(*[F.col("_row")[c].alias(c) for c in docs.columns])


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack what the mix took into training sequences, token ids included."""
    return packed_with_ids(docs)
