"""Near-duplicate groups by bottom-k sketches: documents whose four-word shingles overlap by 80 % or more.

One hash function orders all shingles, and a document's sketch keeps its
smallest hashes. Inverted lists of the kept values show which sketches overlap.
Two sketches together are a sample of the union of both sets, from which their
likeness is estimated; documents whose estimate comes anywhere near the
threshold form a cluster. Within clusters the full sets are compared, so every
link is exact.

The estimate's margin is wide enough to lose one link in ten thousand million.
Equal sets are merged first, by digest. A group too large for one task is
dealt into parts, each compared with itself and with a few leaders of the
group; only documents that this leaves unconnected meet all others.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm import repeats
from ledgerline.llm.components import connected_components
from ledgerline.llm.ngram_join import word_hashes
from ledgerline.llm.words import whole_text
from ledgerline.plans.storage import ensure_checkpoint_dir

#: Words in a shingle, the percentage of two sets' union that must be shared, and the hashes that a sketch keeps.
SHINGLE, LEAST_PERCENT, KEPT = 4, 80, 48

#: Chance of missing a link that the estimate's margin allows.
LOSS = 1e-10

#: Characters handled at once; documents and bytes compared in one task; documents that every part of a large group meets.
BLOCK_BYTES, MOST_DOCS, MOST_BYTES, LEADERS = 1_000_000, 3_000, 64 << 20, 32

FULL = np.uint64((1 << 64) - 1)


def least_share(kept: int, percent: int, loss: float) -> float:
    """The share of a union's ``kept`` smallest hashes that sets with ``percent`` in common have in common, but for ``loss``."""
    p, tail, shared = percent / 100, 0.0, 0
    while True:
        tail += math.comb(kept, shared) * p**shared * (1 - p) ** (kept - shared)
        if tail > loss:
            return shared / kept
        shared += 1


SHARE = least_share(KEPT, LEAST_PERCENT, LOSS)


def shingle_sets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts one after another, rising within each text, and the size of each set.

    Fewer than four words are one shingle; a text without words has none.
    """
    words, counts = word_hashes(texts)
    ends = np.cumsum(counts)
    doc = np.repeat(np.arange(len(texts)), counts)
    at = np.arange(len(words))
    # a window belongs to the text it starts in and must end there
    whole = np.flatnonzero(at + SHINGLE <= ends[doc])
    hashes, docs = repeats.windows_hashed(words, SHINGLE)[whole], doc[whole]
    for length in range(1, SHINGLE):
        of_length = np.flatnonzero(counts == length)
        if len(of_length):
            first = ends[of_length] - length
            hashes = np.concatenate([hashes, repeats.windows_hashed(words, length)[first]])
            docs = np.concatenate([docs, of_length])
    order = np.lexsort((hashes, docs))
    hashes, docs = hashes[order], docs[order]
    new = np.ones(len(docs), bool)
    new[1:] = (docs[1:] != docs[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[new], np.bincount(docs[new], minlength=len(texts))


def sketches(sets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One row per set: its smallest hashes, filled up with the greatest number."""
    starts = np.cumsum(sizes) - sizes
    column = np.arange(KEPT)
    rows = np.full((len(sizes), KEPT), FULL)
    held = column < sizes[:, None]
    rows[held] = sets[(starts[:, None] + column)[held]]
    return rows


def summaries(bodies: DataFrame) -> DataFrame:
    """Per document its set's size, a digest in two halves that equal sets have in common, and its sketch."""

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for block in repeats.blocks_of(np.array([len(t) + 1 for t in texts], np.int64), BLOCK_BYTES):
                sets, sizes = shingle_sets(texts[block])
                rows = sketches(sets, sizes)
                sums = [np.concatenate([[np.uint64(0)], np.cumsum(repeats.mixed(sets ^ key))]) for key in repeats._ODD[51:53]]
                ends = np.cumsum(sizes)
                halves = [pa.array((total[ends] - total[ends - sizes]).view(np.int64)) for total in sums]
                held = np.minimum(sizes, KEPT)
                kept = rows[np.arange(KEPT) < held[:, None]].view(np.int64)
                offsets = np.concatenate([[0], np.cumsum(held)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.start, len(sizes)), pa.array(sizes), *halves, pa.ListArray.from_arrays(offsets, kept)],
                    names=["doc", "n", "digest", "digest2", "sketch"],
                )

    return bodies.select("doc", "body").mapInArrow(summarize, "doc long, n long, digest long, digest2 long, sketch array<long>")


def linked(
    docs: np.ndarray, known: np.ndarray, rows: np.ndarray, sizes: np.ndarray, verify: Callable[[int, np.ndarray], np.ndarray] | None
) -> list[tuple[int, int]]:
    """Links that connect documents whose estimated likeness is near the threshold, and that pass ``verify(x, others)``.

    Documents with equal ``known`` are connected already. Pairs that links connect by way of others are left out.
    """
    _, group = np.unique(known, return_inverse=True)
    values, ids = np.unique(rows, return_inverse=True)
    ids = ids.reshape(rows.shape)
    held = np.minimum(sizes, KEPT)
    top = np.where(sizes > KEPT, rows[:, -1], FULL)  # up to here a sketch has all hashes of its set
    largest = np.bincount(group).argmax()
    # of two groups, looking from one is enough
    from_here = np.flatnonzero(group != largest) if np.sum(group == largest) > 1 else np.arange(len(docs))
    links, mark = [], np.zeros(len(values), bool)
    for x in from_here.tolist():
        others = np.flatnonzero((group != group[x]) & (100 * sizes >= LEAST_PERCENT * sizes[x]) & (100 * sizes[x] >= LEAST_PERCENT * sizes))
        if not len(others):
            continue
        own = ids[x, : held[x]]
        mark[own] = True
        shared = mark[ids[others]].sum(axis=1)
        mark[own] = False
        there = np.minimum((rows[others] <= top[x]).sum(axis=1), held[others])
        here = np.searchsorted(rows[x, : held[x]], top[others], "right")
        others = others[shared >= SHARE * (here + there - shared)]
        if verify is not None and len(others):
            others = others[verify(x, others)]
        for y in others.tolist():
            if group[y] != group[x]:
                links.append((int(docs[x]), int(docs[y])))
                group[group == group[y]] = group[x]
    return links


def _alike_sketches(docs: np.ndarray, known: np.ndarray, bodies: pa.Array) -> list[tuple[int, int]]:
    """Links between documents whose sketches are alike; a body is the set's size and then its sketch."""
    lengths = bodies.value_lengths().to_numpy() - 1
    numbers = bodies.flatten().to_numpy(zero_copy_only=False)
    first = np.cumsum(lengths + 1) - lengths - 1
    rows = np.full((len(docs), KEPT), FULL)
    held = np.arange(KEPT) < lengths[:, None]
    rows[held] = numbers.view(np.uint64)[(first[:, None] + 1 + np.arange(KEPT))[held]]
    return linked(docs, known, rows, numbers[first], None)


def _alike_texts(docs: np.ndarray, known: np.ndarray, bodies: pa.Array) -> list[tuple[int, int]]:
    """Links between documents whose full sets overlap enough."""
    sets, sizes = shingle_sets(bodies.to_pylist())
    starts = np.cumsum(sizes) - sizes

    def overlap_enough(x: int, others: np.ndarray) -> np.ndarray:
        own = sets[starts[x] : starts[x] + sizes[x]]
        lengths = sizes[others]
        first = np.cumsum(lengths) - lengths
        theirs = sets[np.arange(int(lengths.sum())) + np.repeat(starts[others] - first, lengths)]
        found = own[np.minimum(np.searchsorted(own, theirs), len(own) - 1)] == theirs
        shared = np.add.reduceat(found, first, dtype=np.int64)
        return 100 * shared >= LEAST_PERCENT * (sizes[x] + lengths - shared)

    return linked(docs, known, sketches(sets, sizes), sizes, overlap_enough)


def _whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows of one block after another, from batches in order of their block."""
    waiting: list[pa.Table] = []
    for batch in batches:
        table = pa.Table.from_batches([batch])
        keys = table["block"].to_numpy()
        edges = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for a, b in zip(edges, edges[1:]):
            if waiting and waiting[0]["block"][0].as_py() != keys[a]:
                yield pa.concat_tables(waiting)
                waiting = []
            waiting.append(table.slice(a, b - a))
    if waiting:
        yield pa.concat_tables(waiting)


def _compared(members: DataFrame, bodies: DataFrame, alike: Callable) -> DataFrame:
    """Links (a, b) found in each block of ``members`` (block, doc, known)."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_blocks(batches):
            columns = [rows[name].combine_chunks() for name in ("doc", "known", "body")]
            links = alike(columns[0].to_numpy(), columns[1].to_numpy(), columns[2]) if len(rows) > 1 else []
            if links:
                a, b = zip(*links)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    rows = members.join(bodies, "doc").select("block", "doc", "known", "body")
    return rows.repartition("block").sortWithinPartitions("block", "doc").mapInArrow(compare, "a long, b long")


def links_in_groups(members: DataFrame, bodies: DataFrame, alike: Callable) -> DataFrame:
    """Links that connect all alike documents of each group.

    ``members`` holds group, doc and weight (bytes); it is read several times
    and should be written out. ``bodies`` holds doc and body.
    """
    parts = F.greatest(F.ceil(F.count("*") / MOST_DOCS), F.ceil(F.sum("weight") / MOST_BYTES)).cast("int")
    groups = members.groupBy("group").agg(F.count("*").alias("_n"), parts.alias("_parts")).where("_n > 1")
    members = members.join(groups, "group").withColumn("_part", F.pmod(F.xxhash64("doc"), F.col("_parts")).cast("int"))
    block = F.xxhash64("group", "_part").alias("block")
    known = F.col("doc").alias("known")
    large = members.where("_parts > 1")
    if large.isEmpty():
        return _compared(members.select(block, "doc", known), bodies, alike)

    every_part = F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))
    by_chance = Window.partitionBy("group").orderBy(F.xxhash64("doc", F.lit(1)), "doc")
    leaders = large.withColumn("_rank", F.row_number().over(by_chance)).where(F.col("_rank") <= LEADERS)
    spread = members.select("group", "doc", "_part").unionByName(leaders.select("group", "doc", every_part.alias("_part"))).distinct()
    links = _compared(spread.select(block, "doc", known), bodies, alike).checkpoint()

    # whatever the leaders did not connect with most of its group meets all of the group
    found = connected_components(links).select(F.col("node").alias("doc"), F.col("component").alias("_found"))
    settled = large.join(found, "doc", "left").withColumn("known", F.coalesce("_found", "doc")).drop("_found").checkpoint()
    counts = settled.groupBy("group", "known").agg(F.count("*").alias("_n"))
    main = counts.groupBy("group").agg(F.max_by("known", F.struct("_n", "known")).alias("_main"))
    rest = settled.join(main, "group").where("known != _main")
    rest_parts = rest.groupBy("group").agg(F.max("_parts").alias("_parts"), F.ceil(F.count("*") / MOST_DOCS).cast("int").alias("_rests"))
    tile = F.xxhash64("group", "_part", "_rest").alias("block")
    every_rest = F.explode(F.sequence(F.lit(0), F.col("_rests") - 1)).alias("_rest")
    rest_part = F.pmod(F.xxhash64("doc"), F.col("_rests")).cast("int").alias("_rest")
    meet = rest.drop("_parts").join(rest_parts, "group").select("group", "doc", "known", rest_part, every_part.alias("_part"))
    all_parts = settled.drop("_parts").join(rest_parts, "group").select("group", "doc", "known", every_rest, "_part")
    tiles = meet.unionByName(all_parts).select(tile, "doc", "known").distinct()
    return links.unionByName(_compared(tiles, bodies, alike))


def sketch_groups(sets: DataFrame) -> DataFrame:
    """Documents that share one of the values by which alike sketches must meet: group, doc, weight.

    ``sets`` holds doc, digest and sketch. Alike sketches share so many values
    that each needs to look only at its rarest ones; a group is named by the
    smallest document of an inverted list.
    """
    kept = sets.select("doc", "digest", F.size("sketch").alias("_kept"), F.explode("sketch").alias("value"))
    lists = kept.groupBy("value").agg(F.count("*").alias("_often"), F.min("doc").alias("_first")).where("_often > 1")
    shared = kept.join(lists, "value").groupBy("doc", "digest", "_kept").agg(
        F.sort_array(F.collect_list(F.struct("_often", "value", "_first"))).alias("_shared")
    )
    looked_at = F.col("_kept") - F.ceil(SHARE * F.col("_kept")) + 1
    # values that no other sketch has are the rarest of all
    rarest = F.slice("_shared", F.lit(1), F.greatest(looked_at - (F.col("_kept") - F.size("_shared")), F.lit(0)).cast("int"))
    names = F.array_distinct(F.transform(rarest, lambda s: s["_first"]))
    return shared.select(F.explode(names).alias("group"), "doc").distinct().withColumn("weight", F.lit(8 * KEPT))


def sketch_duplicate_groups(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: id_col (integer), n_shingles, component_id (the smallest id that links lead to) and kept.

    Words are read in lower case (A-Z only). kept is true for the document that
    gave its group the name. Texts without words are linked with nothing. Rows
    with equal ids count as one document; rows without an id take no part and
    have no component. An empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), whole_text(text_col).cast("binary").alias("body"))
    found = summaries(rows).checkpoint()

    # of equal sets only the first document's takes part
    own = F.struct("n", "sketch")
    sets = (
        found.where("doc IS NOT NULL AND n > 0")
        .groupBy("digest", "digest2")
        .agg(F.min("doc").alias("doc"), F.min_by(own, "doc").alias("_own"), F.count("*").alias("copies"))
        .select("digest", "digest2", "doc", "copies", "_own.n", "_own.sketch")
        .checkpoint()
    )
    sized = sets.select("doc", F.concat(F.array("n"), "sketch").alias("body"))
    alike = links_in_groups(sketch_groups(sets).checkpoint(), sized, _alike_sketches)
    clusters = connected_components(alike).select(F.col("component").alias("group"), F.col("node").alias("doc"))
    # a shingle takes about eight bytes of text and eight of hash
    members = clusters.join(sets.groupBy("doc").agg((16 * F.max("n")).alias("weight")), "doc").checkpoint()
    links = links_in_groups(members, rows.where("doc IS NOT NULL"), _alike_texts)

    groups = connected_components(links).withColumnRenamed("node", "doc")
    named = sets.join(groups, "doc", "left").select("digest", "digest2", "copies", "doc", F.coalesce("component", "doc").alias("component"))
    # the copies of one set are spread over several tasks, however many there are
    salts = F.explode(F.sequence(F.lit(0), F.lit(repeats.SALTS - 1))).alias("_salt")
    named = named.where("copies > 1 OR component < doc").select("digest", "digest2", "component", salts)
    salted = found.select("doc", "n", "digest", "digest2", F.pmod(F.xxhash64("doc"), F.lit(repeats.SALTS)).cast("int").alias("_salt"))
    kind = docs.schema[id_col].dataType.simpleString()
    component = F.when(F.col("doc").isNotNull(), F.coalesce("component", "doc")).cast(kind)
    return salted.join(named, ["digest", "digest2", "_salt"], "left").select(
        F.col("doc").cast(kind).alias(id_col),
        F.col("n").alias("n_shingles"),
        component.alias("component_id"),
        (component == F.col("doc")).alias("kept"),
    )
