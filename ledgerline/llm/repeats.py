"""Passages that occur in several documents: the distributed part shared by both kinds of substring deduplication.

Work happens in two rounds. First each document sends one hash per anchor, and
learns which of its anchors other documents have too. Then only the places
around those are compared in full, and every document learns which of its
windows also start in a document with a smaller id. In each round a task first
settles what it can among its own documents: a passage in a million documents
then sends one row per task, not one per document.

Texts that repeat as a whole are found by their digest before all that, and
only the first of each takes part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Stands for a null id: a document without an id gives way to every document with one.
NO_ID = (1 << 63) - 1

ANCHOR_SCHEMA = "key long, doc long, hash long, known boolean"
SPAN_SCHEMA = "key long, doc long, tie int, start long, length long, known boolean"

#: Length of a span that covers its text whatever its length.
WHOLE = 1 << 40

#: Tasks that share the copies of one text.
SALTS = 32

_ODD = np.random.default_rng(20).integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def text_hash(body: Column) -> Column:
    """A short hash that tells rows with equal ids apart."""
    return F.xxhash64(body).bitwiseAND(F.lit(0x7FFFFFFF)).cast("int")


def keyed_bodies(docs: DataFrame, id_col: str, body: Column) -> DataFrame:
    """Rows as doc (the id), tie (tells rows with equal ids apart) and body."""
    return docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc"),
        text_hash(body).alias("tie"),
        body.alias("body"),
    )


def exact_copies(bodies: DataFrame) -> DataFrame:
    """Texts that a document with a smaller id has as a whole, as spans: doc, tie, start, length.

    The copies of one text are spread over several tasks, however many there are.
    """
    texts = bodies.select("doc", "tie", F.sha2(F.col("body").cast("binary"), 256).alias("_text"))
    first = texts.groupBy("_text").agg(F.min("doc").alias("_first"), F.max("doc").alias("_last")).where("_first < _last")
    first = first.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = texts.withColumn("_salt", F.pmod(F.xxhash64("doc"), F.lit(SALTS)).cast("int"))
    copies = salted.join(first, ["_text", "_salt"]).where("_first < doc")
    return copies.select("doc", "tie", F.lit(0).cast("long").alias("start"), F.lit(WHOLE).cast("long").alias("length"))


def without_copies(bodies: DataFrame, copies: DataFrame) -> DataFrame:
    """Rows of ``bodies`` that are not among ``copies``."""
    copied = copies.groupBy("doc").agg(F.collect_set("tie").alias("_copied"))
    is_copy = F.coalesce(F.array_contains("_copied", F.col("tie")), F.lit(False))
    return bodies.join(copied, "doc", "left").where(~is_copy).drop("_copied")


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of unsigned 64-bit values over all others."""
    values = (values ^ (values >> np.uint64(32))) * _ODD[0]
    return values ^ (values >> np.uint64(29))


def windows_hashed(units: np.ndarray, width: int) -> np.ndarray:
    """Hash of every ``width`` consecutive units (unsigned 64-bit)."""
    n = max(len(units) - width + 1, 0)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total += units[k : k + n] * _ODD[k + 1]
    return mixed(total)


def blocks_of(lengths: np.ndarray, most: int) -> list[slice]:
    """Slices of consecutive documents with about ``most`` units each."""
    ends = np.cumsum(lengths)
    cuts = np.unique(np.searchsorted(ends, np.arange(most, int(ends[-1]) + most if len(ends) else 0, most)) + 1)
    edges = [0, *[int(c) for c in cuts if c < len(lengths)], len(lengths)]
    return [slice(a, b) for a, b in zip(edges, edges[1:]) if b > a]


def short(hashes: np.ndarray) -> np.ndarray:
    """Anchor hashes cut to their last 40 bits; a chance match only means a place looked at in vain.

    The bits stand in front: zero bytes at the low end join those before them in a row, and compress.
    """
    return hashes << np.uint64(24)


def anchor_rows(hashes: np.ndarray, docs: np.ndarray) -> pa.RecordBatch:
    """What a block of documents tells others about its anchors (``ANCHOR_SCHEMA``).

    Of the documents here that share an anchor, the smallest asks on behalf of
    all; the others already know, and travel under keys of their own.
    """
    hashes = short(hashes)
    order = np.lexsort((docs, hashes))
    hashes, docs = hashes[order], docs[order]
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (docs[1:] != docs[:-1])
    hashes, docs = hashes[fresh], docs[fresh]
    first = np.ones(len(hashes), bool)
    first[1:] = hashes[1:] != hashes[:-1]
    known = ~first
    known[:-1] |= ~first[1:]  # the smallest knows too, but still has to tell other tasks
    keys = np.where(first, hashes, mixed(hashes ^ mixed(docs.view(np.uint64))))
    return pa.RecordBatch.from_arrays(
        [
            pa.array(keys.view(np.int64)),
            pa.array(docs),
            pa.array(np.where(first, 0, hashes.view(np.int64)), mask=first),
            pa.array(known),
        ],
        names=["key", "doc", "hash", "known"],
    )


def shared_anchors(anchors: DataFrame) -> DataFrame:
    """Per doc: hashes of its anchors that other documents have too."""
    group = Window.partitionBy("key").orderBy("doc")
    shared = F.col("known") | F.lag("doc").over(group).isNotNull() | F.lead("doc").over(group).isNotNull()
    return (
        anchors.withColumn("_shared", shared)
        .where("_shared")
        .groupBy("doc")
        .agg(F.collect_set(F.coalesce("hash", "key")).alias("hashes"))
    )


def settled(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of a block's windows must ask other tasks, and which are already known to repeat a smaller document.

    Windows of the smallest document that holds a key here ask; those of others are repeats.
    """
    order = np.lexsort((docs, keys))
    first = np.ones(len(keys), bool)
    first[1:] = keys[order][1:] != keys[order][:-1]
    smallest = np.empty(len(keys), np.int64)
    smallest[order] = docs[order][first][np.cumsum(first) - 1] if len(keys) else docs
    return docs == smallest, docs > smallest


def runs(breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First positions and lengths of the stretches that begin where ``breaks`` is true."""
    starts = np.flatnonzero(breaks)
    return starts, np.diff(starts, append=len(breaks))


def repeated_spans(spans: DataFrame) -> DataFrame:
    """The places (doc, tie, start, length) that repeat a document with a smaller id."""
    group = Window.partitionBy("key").orderBy("doc").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    repeats = F.col("known") | (F.first("doc").over(group) < F.col("doc"))
    return spans.withColumn("_repeats", repeats).where("_repeats").select("doc", "tie", "start", "length")


def removed_mask(spans: list[dict], n: int) -> np.ndarray:
    """Which of a document's ``n`` units lie in any of the spans."""
    edge = np.zeros(n + 1, np.int64)
    if spans:
        starts = np.array([s["start"] for s in spans])
        np.add.at(edge, starts, 1)
        np.add.at(edge, np.minimum(starts + np.array([s["length"] for s in spans]), n), -1)
    return np.cumsum(edge[:n]) > 0


def without_spans(bodies: DataFrame, spans: DataFrame, id_kind: str, cut) -> DataFrame:
    """Every row of ``bodies`` with its spans (doc, tie, start, length) cut out by ``cut(body, spans) -> (n_units, n_removed, n_spans, kept)``."""
    kind = bodies.schema["body"].dataType.simpleString()

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, bodies, spans = (batch.column(k).to_pylist() for k in (0, 2, 3))
            ties = batch.column(1).to_pylist()
            own = [[s for s in found or () if s["tie"] == tie] for found, tie in zip(spans, ties)]
            made = [cut(b, s) for b, s in zip(bodies, own)]
            counts = [pa.array([m[k] for m in made], pa.int64()) for k in range(3)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([None if d == NO_ID else d for d in docs], pa.int64()),
                    batch.column(1),
                    *counts,
                    pa.array([m[3] for m in made], batch.schema.field(2).type),
                ],
                names=["doc", "tie", "n_units", "n_removed", "n_spans", "kept"],
            )

    # by doc alone, like the join before it, so that the texts move once for both
    spans = spans.groupBy("doc").agg(F.collect_list(F.struct("tie", "start", "length")).alias("spans"))
    joined = bodies.join(spans, "doc", "left").select("doc", "tie", "body", "spans")
    cleaned = joined.mapInArrow(remove, f"doc long, tie int, n_units long, n_removed long, n_spans long, kept {kind}")
    return cleaned.withColumn("doc", F.col("doc").cast(id_kind))
