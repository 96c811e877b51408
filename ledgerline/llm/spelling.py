"""Grouping spelling variants: rare words that differ by one letter from a much more common one.

Exact neighbours at one edit come from a dictionary of trie-node pairs. The
nodes of a forward trie stand for the beginnings of words and those of a
reversed trie for their ends. A word that skips a letter joins the node before
it with the node after it; a word that has a letter put in joins two nodes that
meet. Words that agree in such an integer pair differ in that one place, so
neighbours are found by an equality join, never by comparing words in bulk. A
pair is shared by no more words than there are letters, plus one.

Every task numbers nodes alike without asking others: a node's number follows
from its parent's number and the letter between them.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.repeats import mixed
from ledgerline.plans.storage import ensure_checkpoint_dir

#: Words that a task counts before it passes its counts on, and pair entries that one task joins.
COUNTED, JOINED = 250_000, 1_000_000

#: What a pair entry says of its word: two nodes that meet, a skipped letter, a skipped letter that ends a run of its like.
MEETS, SKIPS, SKIPS_RUN = 0, 1, 2

#: The letters that make up words, as Latin-1 bytes: A-Z (read as a-z), a-z and everything from U+00C0 to U+00FF.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 192 else 32 for b in range(256))

_STEP = np.uint64(0x9E3779B97F4A7C15)


def word_counts(docs: DataFrame, *, text_col: str = "text", least_length: int = 7, least_count: int = 2) -> DataFrame:
    """How often each word of at least ``least_length`` letters occurs in all texts: word, n.

    Words are runs of A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower case.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                runs = (text.as_py() or "").encode("latin-1", "replace").translate(_LETTERS).split()
                found.update([word for word in runs if len(word) >= least_length])
                if len(found) > COUNTED:
                    yield counts(found)
                    found.clear()
        yield counts(found)

    def counts(found: Counter[bytes]) -> pa.RecordBatch:
        words = pa.array([word.decode("latin-1") for word in found], pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array(list(found.values()), pa.int64())], names=["word", "n"])

    counted = docs.select(text_col).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def trie_nodes(letters: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Numbers of the nodes that each word passes from the root to its end, one word after another.

    ``letters`` holds the code points of all words in a row. A word of k letters passes k + 1 nodes.
    """
    order = np.argsort(-lengths, kind="stable")
    first = (np.cumsum(lengths) - lengths)[order]
    out = first + order
    alive = np.searchsorted(-lengths[order], -np.arange(int(lengths.max(initial=0))), "left")
    numbers = np.empty(len(letters) + len(lengths), np.uint64)
    node = np.full(len(lengths), _STEP)
    numbers[out] = node
    for depth, n in enumerate(alive.tolist()):
        node = mixed(node[:n] * _STEP + letters[first[:n] + depth].astype(np.uint64) + np.uint64(1))
        numbers[out[:n] + depth + 1] = node
    return numbers


def pair_entries(ids: np.ndarray, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All node pairs of the words: number of the node before, number of the node after, and 4 * id + kind."""
    lengths = np.array([len(word) for word in words], np.int64)
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    before = trie_nodes(letters, lengths)
    # read backwards, the words and their letters come in opposite order, and so do the nodes
    after = trie_nodes(letters[::-1], lengths[::-1])[::-1]
    skipped = np.ones(len(before), bool)
    skipped[np.cumsum(lengths + 1) - 1] = False  # no letter follows the last node
    at = np.flatnonzero(skipped)
    ends_run = np.ones(len(letters), bool)
    ends_run[:-1] = letters[1:] != letters[:-1]
    ends_run[np.cumsum(lengths)[lengths > 0] - 1] = True
    owner = ids * 4
    return (
        np.concatenate([before, before[at]]),
        np.concatenate([after, after[at + 1]]),
        np.concatenate([np.repeat(owner, lengths + 1) + MEETS, np.repeat(owner, lengths) + np.where(ends_run, SKIPS_RUN, SKIPS)]),
    )


def joined_entries(before: np.ndarray, after: np.ndarray, entry: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of neighbours among entries with equal node pairs, each neighbouring pair in both directions."""
    order = np.lexsort((after, before))
    before, after, entry = before[order], after[order], entry[order]
    left, right = [], []
    at, shift = np.arange(len(entry)), 0
    while len(at):
        shift += 1
        at = at[at + shift < len(entry)]
        at = at[(before[at] == before[at + shift]) & (after[at] == after[at + shift])]
        a, b = entry[at], entry[at + shift]
        kinds = np.minimum(a & 3, b & 3), np.maximum(a & 3, b & 3)
        # a letter put in next to its like could have been put in on either side: only the last place counts
        near = (kinds[0] != MEETS) | (kinds[1] == SKIPS_RUN)
        left += [a[near] >> 2, b[near] >> 2]
        right += [b[near] >> 2, a[near] >> 2]
    return np.concatenate([*left, np.zeros(0, np.int64)]), np.concatenate([*right, np.zeros(0, np.int64)])


def nearest_words(words: DataFrame, n_letters: int) -> DataFrame:
    """Per id of ``words`` (id, word) with neighbours at one edit: their number n_near and the smallest id, best."""

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before, after, entry = pair_entries(batch.column(0).to_numpy(), batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [pa.array(before.view(np.int64)), pa.array(after.view(np.int64)), pa.array(entry)], names=["before", "after", "entry"]
            )

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [[column.to_numpy() for column in batch.columns] for batch in batches]
        if rows:
            ids, near = joined_entries(*(np.concatenate(column) for column in zip(*rows)))
            order = np.lexsort((near, ids))
            ids, near = ids[order], near[order]
            found, first, n = np.unique(ids, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n), pa.array(near[first])], names=["id", "n_near", "best"])

    parts = max(1, math.ceil(2 * n_letters / JOINED))
    return (
        words.select("id", "word")
        .mapInArrow(entries, "before long, after long, entry long")
        .repartition(parts, "before", "after")
        .mapInArrow(join, "id long, n_near long, best long")
        .groupBy("id")
        .agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    )


def spelling_variants(
    docs: DataFrame, *, text_col: str = "text", least_length: int = 7, least_count: int = 2, ratio: int = 10
) -> DataFrame:
    """Every word of all texts with the common word that it is probably a misspelling of.

    Returns word, n (occurrences), n_near (words that differ by one letter put
    in, left out or replaced), form (the most frequent of these, ties to the
    first in code-point order, if it is at least ``ratio`` times as frequent,
    where ``ratio`` is 2 or more; else null), form_n and root (where following forms ends; the word itself
    if it has none). Null and empty texts have no words; without words the
    result is empty. Repeated rows count as often as they occur.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    counts = word_counts(docs, text_col=text_col, least_length=least_length, least_count=least_count)
    # numbered from the most frequent word on, so the best of several words is the one with the smallest id
    words = counts.orderBy(F.desc("n"), "word").withColumn("id", F.monotonically_increasing_id()).checkpoint()
    size = words.agg(F.sum(F.length("word")).alias("letters"), F.max("n").alias("most")).first()

    near = nearest_words(words, size["letters"] or 0)
    best = words.select(F.col("id").alias("best"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    own = words.join(near, "id", "left").join(best, "best", "left")
    is_form = F.col("form_n") >= ratio * F.col("n")
    own = own.select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        *[F.when(is_form, F.col(c)).alias(c) for c in ("best", "form", "form_n")],
    ).checkpoint()

    # each step multiplies the frequency, which bounds the steps; every round doubles those taken
    steps = math.log(size["most"] or 1, ratio)
    roots = own.where("best IS NOT NULL").select("id", F.col("best").alias("root_id"), F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(1, steps)))):
        onward = roots.select(F.col("id").alias("root_id"), F.col("root_id").alias("_next_id"), F.col("root").alias("_next"))
        roots = roots.join(onward, "root_id", "left").select(
            "id", F.coalesce("_next_id", "root_id").alias("root_id"), F.coalesce("_next", "root").alias("root")
        )
    return own.join(roots.select("id", "root"), "id", "left").select(
        "word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root")
    )
