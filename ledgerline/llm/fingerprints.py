"""Document fingerprints that survive edits: hashes of a text's telling terms, over several random lexicons.

Terms that nearly every text holds say nothing, and rare ones are often typing
errors, so only terms within a band of inverse document frequency count. The
band's terms form a lexicon, of which several random parts are taken; a
fingerprint holds, for each part, a hash of the text's sorted distinct terms
in it. An edit changes the hashes of those parts whose terms it touches and
leaves the others equal. Everything is built-in DataFrame functions.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.words import whole_text

#: Share of all texts that hold a term of the lexicon, from and to. Texts of t distinct terms on average
#: can't have more than t / LEAST_SHARE such terms, whatever the size of the corpus.
LEAST_SHARE, MOST_SHARE = 0.01, 0.10

#: The lexicon is split at random into 8 parts, into 32, and so on; of each split, up to nine parts are hashed.
#: Large parts tell short texts apart, small ones survive edits of long texts.
SPLIT_BITS, PARTS = (3, 5, 6, 7, 8), 9


def term_hashes(text: Column | str) -> Column:
    """The distinct terms of a text (runs of letters and digits, lower case) as 64-bit hashes."""
    terms = F.array_remove(F.split(F.lower(whole_text(text)), r"[^\p{L}\p{N}]+"), "")
    return F.array_distinct(F.transform(terms, lambda term: F.xxhash64(term)))


def lexicon(docs: DataFrame, *, text_col: str = "text") -> list[int]:
    """Hashes of the terms within the band, counted over all texts; its size is bounded by the band's lower end."""
    texts = docs.count()
    held = docs.select(F.explode(term_hashes(text_col)).alias("term")).groupBy("term").count()
    band = F.col("count").between(math.ceil(LEAST_SHARE * texts), math.floor(MOST_SHARE * texts))
    return sorted(row[0] for row in held.where(band & (F.col("count") > 1)).select("term").collect())


def _with_bits(bits: int, value: int):
    return lambda term: term.bitwiseAND(F.lit(bits)) == F.lit(value)


def fingerprint(terms: Column) -> Column:
    """One hash per lexicon part, null where the text has none of its terms.

    A text with no term of the lexicon is hashed by all its terms. ``terms``
    must be a column that is already computed, since each part reads it.
    """
    parts, shift = [], 0
    for width in SPLIT_BITS:  # each split reads bits of the term's hash that no other split reads
        for part in range(min(PARTS, 1 << width)):
            parts.append(F.filter(terms, _with_bits(((1 << width) - 1) << shift, part << shift)))
        shift += width
    return F.transform(F.array(*parts), lambda own: F.when(F.size(own) > 0, F.xxhash64(own)))


def telling_terms(terms: Column, chosen: list[int]) -> Column:
    """Those of the terms that are in the lexicon, or all of them if none is, sorted."""
    inside = F.filter(terms, lambda t: t.isin(chosen)) if chosen else F.array().cast("array<bigint>")
    return F.sort_array(F.when(F.size(inside) > 0, inside).otherwise(terms))


def with_fingerprint(docs: DataFrame, chosen: list[int], name: str, *, text_col: str = "text") -> DataFrame:
    """``docs`` plus the fingerprint of every whole text as an array column; null texts count as empty."""
    found = docs.withColumn("_terms", term_hashes(text_col))
    return (
        found.withColumn("_terms", telling_terms(F.col("_terms"), chosen))
        .withColumn(name, fingerprint(F.col("_terms")))
        .drop("_terms")
    )


def likeness(one: Column | str, other: Column | str) -> Column:
    """Share of equal hashes among the parts of which either text has terms, 0 to 1; two texts without terms are alike."""
    equal = F.zip_with(
        one, other, lambda a, b: F.when(a.isNotNull() | b.isNotNull(), a.eqNullSafe(b).cast("double"))
    )
    seen = F.filter(equal, lambda e: e.isNotNull())
    total = F.aggregate(seen, F.lit(0.0), lambda s, e: s + e)
    return F.when(F.size(seen) == 0, F.lit(1.0)).otherwise(total / F.size(seen))


def as_text(hashes: Column | str) -> Column:
    """A fingerprint as a string: eight hexadecimal digits per part, a dash for a part without terms."""
    digits = lambda h: F.lpad(F.lower(F.hex(F.shiftrightunsigned(h, 32))), 8, "0")
    return F.array_join(F.transform(hashes, lambda h: F.coalesce(digits(h), F.lit("-"))), ".")


def with_next(docs: DataFrame, order_col: str, value: Column, name: str, *, rows_a_range: int = 2000) -> DataFrame:
    """Add ``value`` of the row that follows in ascending ``order_col``; the last row gets the first row's.

    Nulls come last and ties follow the hash of ``value``. Rows are dealt into
    ranges of the order by sampled bounds, so no task sees all of them; the
    last row of a range takes the first of the next one.
    """
    ranges = min(20_000, docs.count() // rows_a_range)
    bounds = docs.approxQuantile(order_col, [i / ranges for i in range(1, ranges)], 0.1 / ranges) if ranges > 1 else []
    # a null goes to a range of its own after the others
    splits = [-math.inf, *sorted(set(bounds)), math.inf]
    if len(splits) == 2:
        splits.insert(1, 0.0)
    order = F.coalesce(F.col(order_col).cast("double"), F.lit(math.nan))
    ranged = Bucketizer(splits=splits, inputCol="_order", outputCol="_range", handleInvalid="keep").transform(
        docs.withColumn("_value", value).withColumn("_order", order).withColumn("_tie", F.xxhash64("_value"))
    ).drop("_order")
    place = F.struct(F.col(order_col).isNull().alias("n"), F.col(order_col).alias("o"), F.col("_tie").alias("t"))
    first = ranged.groupBy("_range").agg(F.min(place).alias("_place"))
    # one row a range, so at most 20,001: each range is handed the first place of the one after it
    after = F.lead("_place").over(Window.orderBy("_range"))
    start = F.min("_place").over(Window.partitionBy())
    turns = first.select(F.col("_range").alias("_to"), F.coalesce(after, start).alias("_place"))
    heads = (
        ranged.select(place.alias("_place"), F.col("_value").alias("_head"))
        .join(F.broadcast(turns), "_place")
        .dropDuplicates(["_to"])
        .select(F.col("_to").alias("_range"), "_head")
    )
    follows = F.lead("_value").over(Window.partitionBy("_range").orderBy(F.col(order_col).asc_nulls_last(), "_tie"))
    last = F.lead(F.lit(True)).over(Window.partitionBy("_range").orderBy(F.col(order_col).asc_nulls_last(), "_tie"))
    return (
        ranged.withColumn(name, follows)
        .withColumn("_inner", last)
        .join(heads, "_range", "left")
        .withColumn(name, F.when(F.col("_inner"), F.col(name)).otherwise(F.col("_head")))
        .drop("_value", "_tie", "_range", "_inner", "_head")
    )
