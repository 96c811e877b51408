"""Mixing sources to target weights: choose documents so that each source supplies its word budget.

Per source, the documents are counted by exact length. Whole passes over the
source are taken first; for what then remains of the budget, a bounded
knapsack over the lengths decides how many documents of each length to add.
Which ones is settled by a seeded hash of their id. Only counts by length ever
meet in one task: n distinct lengths need over n*n/2 words, so they stay few.
The knapsack's table is as long as a few of its longest documents, so very long
ones are settled before it, and the others fill what they leave.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.plans.storage import ensure_checkpoint_dir

#: Documents of one source and length are spread over this many slices, so that no task must rank a huge group.
SLICES = 4096

#: Documents of more words than this don't enter the knapsack.
LONGEST_FITTED = 50_000


def source_targets(totals: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Add target to one row per source (columns source, total).

    ``weights`` repeat over the sources in code-point order, null last. The
    budget is ``share`` of all words; no target exceeds ``most`` times its
    source, and what that frees goes to the others by weight.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    rows = totals.withColumn("_w", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place + 1))
    rows = rows.withColumn("_cap", F.lit(float(most)) * F.col("total")).withColumn(
        "_budget", F.lit(float(share)) * F.sum("total").over(everything)
    )
    # Sources fill up in order of cap per weight. With those before a source full, the others share _level a weight;
    # the first source that this does not fill sets the level for all that follow.
    before = Window.orderBy(F.col("_cap") / F.col("_w"), "source").rowsBetween(Window.unboundedPreceding, -1)
    full = F.coalesce(F.sum("_cap").over(before), F.lit(0.0))
    rest = F.sum("_w").over(everything) - F.coalesce(F.sum("_w").over(before), F.lit(0.0))
    rows = rows.withColumn("_level", (F.col("_budget") - full) / rest)
    open_level = F.when(F.col("_level") * F.col("_w") <= F.col("_cap"), F.col("_level"))
    level = F.coalesce(F.max(open_level).over(everything), F.lit(float("inf")))
    return rows.select("source", "total", F.least(F.col("_cap"), level * F.col("_w")).alias("target"))


def settle_longest(lengths: np.ndarray, counts: np.ndarray, shorter: int, budget: int) -> np.ndarray:
    """How many documents of each length to take so that other, shorter ones can fill the rest of ``budget``, if possible.

    ``shorter`` is what those others have in words. From the longest down, each
    length gives its share of what is still open, rounded up or down by chance
    in proportion, but more where the shorter documents could not make up for
    it, and none that exceeds the budget.
    """
    taken = np.zeros(len(lengths), np.int64)
    chance = np.random.default_rng(len(lengths)).random(len(lengths))
    left = shorter + int(lengths @ counts)
    for i in np.argsort(-lengths, kind="stable").tolist():
        length, count = int(lengths[i]), int(counts[i])
        share = budget / left
        left -= length * count
        least = -(-max(budget - left, 0) // length)
        taken[i] = min(max(int(count * share + chance[i]), least), budget // length, count)
        budget -= length * int(taken[i])
    return taken


def fit_lengths(lengths: np.ndarray, counts: np.ndarray, budget: int, longest: int = LONGEST_FITTED) -> np.ndarray:
    """How many documents of each length to take, at most ``counts``, for a sum as near below ``budget`` as there is.

    Documents of more than ``longest`` words are settled first, see
    :func:`settle_longest`. Of the others, each length first gives its even share of all but a few documents' worth.
    The rest is filled by bounded knapsack: a dynamic program over reachable
    sums that remembers how each was reached.
    """
    total = int(lengths @ counts)
    if budget >= total:
        return counts.copy()
    long = lengths > longest
    if long.any():
        taken = np.zeros(len(lengths), np.int64)
        taken[long] = settle_longest(lengths[long], counts[long], int(lengths[~long] @ counts[~long]), budget)
        taken[~long] = fit_lengths(lengths[~long], counts[~long], budget - int(lengths @ taken), longest)
        return taken
    slack = 4 * int(lengths.max())
    share = max(budget - slack, 0) / total
    taken = (counts * share).astype(np.int64)
    left = budget - int(lengths @ taken)
    mixed_up = np.random.default_rng(len(lengths)).random(len(lengths))
    order = np.lexsort((mixed_up, taken - counts * share))
    order = order[taken[order] < counts[order]]
    more = order[np.cumsum(lengths[order]) <= left - slack]
    taken[more] += 1
    left -= int(lengths[more].sum())
    # bounded knapsack over what is left: bundles of 1, 2, 4, ... documents of a length
    reached = np.zeros(left + 1, bool)
    reached[0] = True
    via = np.full(left + 1, -1, np.int64)
    bundles: list[tuple[int, int]] = []
    for i in np.argsort(lengths, kind="stable").tolist():
        spare, n = int(min(counts[i] - taken[i], left // max(int(lengths[i]), 1))), 1
        while spare > 0 and not reached[left]:
            n = min(n, spare)
            words = n * int(lengths[i])
            new = np.flatnonzero(reached[: left + 1 - words] & ~reached[words:]) + words
            reached[new], via[new] = True, len(bundles)
            bundles.append((i, n))
            spare, n = spare - n, 2 * n
    at = int(np.flatnonzero(reached)[-1])
    while at:
        i, n = bundles[via[at]]
        taken[i] += n
        at -= n * int(lengths[i])
    return taken


def mix_to_budget(
    docs: DataFrame,
    size: Column,
    *,
    id_col: str = "doc_id",
    source_col: str = "source",
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    most: int = 2,
    seed: int = 1,
) -> DataFrame:
    """Per row of ``docs``: id_col, size, source_size, target, taken and repeats.

    repeats says how often the mix takes the document (0 to ``most``) and taken
    how many words that gives. Each source's taken words fall short of its
    target by less than its shortest document that could still be added. Null
    is a source of its own; documents of size 0 are never taken. Equal rows are
    interchangeable, so reruns agree.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    draw = F.xxhash64(F.lit(seed), F.col(id_col))
    sized = docs.select(
        F.col(id_col).alias("_id"),
        # never null, so that joins and groups treat null like any other source
        F.coalesce(F.concat(F.lit("="), F.col(source_col)), F.lit("")).alias("_source"),
        size.cast("long").alias("size"),
        F.pmod(draw, F.lit(SLICES)).cast("int").alias("_slice"),
        draw.alias("_draw"),
    ).checkpoint()
    counts = sized.groupBy("_source", "size", "_slice").agg(F.count("*").alias("_n"))
    totals = sized.groupBy("_source").agg(F.sum("size").alias("total"))
    named = F.when(F.col("_source") != "", F.expr("substring(_source, 2)"))
    targets = source_targets(totals.withColumn("source", named), weights, share, most).select(
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("_source"), F.col("total").alias("source_size"), "target"
    ).withColumn("_passes", F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))).checkpoint()

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("size", ignore_index=True)
        budget = int(round(rows["_budget"].iloc[0]))
        extra = fit_lengths(rows["size"].to_numpy(np.int64), rows["_n"].to_numpy(np.int64), budget)
        return rows[["_source", "size"]].assign(_extra=extra)

    chosen = (
        counts.where("size > 0")
        .groupBy("_source", "size")
        .agg(F.sum("_n").alias("_n"))
        .join(targets, "_source")
        .select("_source", "size", "_n", (F.col("target") - F.col("_passes") * F.col("source_size")).alias("_budget"))
        .groupBy("_source")
        .applyInPandas(fit, "_source string, size long, _extra long")
    )
    # the slices of a length give all their documents in turn until the number is reached; one slice gives a part
    earlier = Window.partitionBy("_source", "size").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    quota = (
        counts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
        .join(chosen, ["_source", "size"])
        .select("_source", "size", "_slice", (F.col("_extra") - F.col("_before")).alias("_quota"))
    )
    rank = F.row_number().over(Window.partitionBy("_source", "size", "_slice").orderBy("_draw", "_id"))
    repeats = F.when(F.col("size") > 0, F.col("_passes") + F.when(F.col("_rank") <= F.col("_quota"), 1).otherwise(0))
    return (
        sized.withColumn("_rank", rank)
        .join(quota, ["_source", "size", "_slice"], "left")
        .join(targets, "_source")
        .withColumn("repeats", F.coalesce(repeats, F.lit(0)).cast("int"))
        .select(
            F.col("_id").alias(id_col),
            "size",
            "source_size",
            "target",
            (F.col("size") * F.col("repeats")).alias("taken"),
            "repeats",
        )
    )
