"""Similarity join on word n-grams: link documents whose sets of five-word shingles overlap by 80 % or more.

The documents are rows and the shingles columns of a sparse matrix; a pair's
overlap is an entry of the matrix times its transpose. Only blocks of the
product that can hold a link are computed. Two linked documents share one of
their rarest shingles (how many of them must be looked at follows from the set
size), so documents meet in blocks by those. Short outlines of their sets rule
out most of them, and only the texts of the others are sent to their blocks.
Within a block pairs outside the size bounds, or decided by distances already
known, are passed over.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm import repeats
from ledgerline.llm.components import connected_components
from ledgerline.llm.words import whole_text
from ledgerline.plans.storage import ensure_checkpoint_dir, written_out

#: Words in a shingle, and the percentage of two sets' union that must be shared.
SHINGLE, LEAST_PERCENT = 5, 80

#: Characters handled at once, and documents in a block of the product; larger blocks are dealt into tiles.
BLOCK_BYTES, TILE_DOCS = 1_000_000, 3_000

#: Counters of shingle frequency sent as one row.
CHUNK = 1 << 16

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts one after another, A-Z read as a-z, and the number of words of each text."""
    raw = np.frombuffer(b" ".join([b"", *texts, b""]).translate(_LOWER), np.uint8)
    space = _SPACE[raw]
    starts = np.flatnonzero(~space[1:] & space[:-1]) + 1
    lengths = np.flatnonzero(space[1:] & ~space[:-1]) + 1 - starts
    letters = raw[~space].astype(np.uint64) + np.uint64(1)
    ahead = np.cumsum(lengths) - lengths
    powers = np.cumprod(np.full(int(lengths.max(initial=0)) + 1, repeats._ODD[50]))
    letters *= powers[np.arange(len(letters)) - np.repeat(ahead, lengths)]
    hashes = repeats.mixed(np.add.reduceat(letters, ahead)) if len(starts) else np.zeros(0, np.uint64)
    ends = np.cumsum([len(t) + 1 for t in texts])
    return hashes, np.diff(np.searchsorted(starts, ends), prepend=0)


def shingle_sets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of all texts one after another, sorted within each text, and the size of each set.

    A text with fewer than five words has one shingle, its whole sequence; one without words has none.
    """
    words, counts = word_hashes(texts)
    starts = np.cumsum(counts) - counts
    row = np.repeat(np.arange(len(texts)), np.maximum(counts - SHINGLE + 1, 0))
    windows = np.maximum(counts - SHINGLE + 1, 0)
    at = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows) + starts[row]
    shingles = repeats.windows_hashed(words, SHINGLE)[at]
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    whole = [repeats.windows_hashed(words[starts[i] : starts[i] + counts[i]], int(counts[i]))[0] for i in short]
    row = np.concatenate([row, short])
    shingles = np.concatenate([shingles, np.array(whole, np.uint64)])
    order = np.lexsort((shingles, row))
    row, shingles = row[order], shingles[order]
    fresh = np.ones(len(row), bool)
    fresh[1:] = (row[1:] != row[:-1]) | (shingles[1:] != shingles[:-1])
    return shingles[fresh], np.bincount(row[fresh], minlength=len(texts))


def _sets(batch: pa.RecordBatch, column: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    texts = batch.column(column).to_pylist()
    for block in repeats.blocks_of(np.array([len(t) + 1 for t in texts], np.int64), BLOCK_BYTES):
        yield (block, *shingle_sets(texts[block]))


def shingle_frequencies(bodies: DataFrame, bits: int) -> np.ndarray:
    """How many sets of all documents hold shingles of each of 2**``bits`` hash buckets, capped at 32 bits."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << bits, np.uint32)
        for batch in batches:
            for _, shingles, _ in _sets(batch, 0):
                total += np.bincount((shingles >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits).astype(np.uint32)
        # most counters of a task are small: with equal bytes of all counters side by side they take some bits each
        planes = [part.view(np.uint8).reshape(-1, 4).T.tobytes() for part in np.split(total, max(1, (1 << bits) // CHUNK))]
        parts = [zlib.compress(part, 1) for part in planes]
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())], names=["chunk", "counts"]
        )

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        planes = (np.frombuffer(zlib.decompress(c), np.uint8).reshape(4, -1) for c in rows["counts"])
        total = sum(np.ascontiguousarray(p.T).view(np.uint32)[:, 0].astype(np.int64) for p in planes)
        total = np.minimum(total, (1 << 32) - 1).astype(np.uint32)
        return pd.DataFrame({"chunk": [rows["chunk"].iloc[0]], "counts": [total.tobytes()]})

    schema = "chunk int, counts binary"
    rows = bodies.select("body").mapInArrow(count, schema).groupBy("chunk").applyInPandas(add, schema).collect()
    return np.frombuffer(b"".join(r["counts"] for r in sorted(rows)), np.uint32)


def links_in_block(docs: np.ndarray, sets: np.ndarray, sizes: np.ndarray) -> list[tuple[int, int]]:
    """Links that join up the documents of a block whose sets overlap enough; pairs already joined are left out.

    The block's matrix is kept by columns: each shingle with the documents that
    hold it. A row of the product then adds up only the columns of one
    document's shingles. Jaccard distance obeys the triangle inequality, so a
    document linked to an earlier one needs a row of its own only if something
    outside is near enough.
    """
    n = len(docs)
    order = np.argsort(sets, kind="stable")
    holders = np.repeat(np.arange(n), sizes)[order]
    fresh = np.ones(len(sets), bool)
    fresh[1:] = sets[order][1:] != sets[order][:-1]
    tops, heights = repeats.runs(fresh)
    column = np.empty(len(sets), np.int64)
    column[order] = np.cumsum(fresh) - 1
    starts = np.cumsum(sizes) - sizes
    group = np.arange(n)
    needed = sizes > 0
    links = []
    reach = 1 - LEAST_PERCENT / 100
    for x in range(n):
        if not needed[x]:
            continue
        own = column[starts[x] : starts[x] + sizes[x]]
        ends = np.cumsum(heights[own])
        entries = np.arange(ends[-1]) + np.repeat(tops[own] - ends + heights[own], heights[own])
        overlap = np.bincount(holders[entries], minlength=n)
        # the overlap that two sets need follows from their sizes alone
        linked = (100 + LEAST_PERCENT) * overlap >= LEAST_PERCENT * (sizes[x] + sizes)
        for g in np.unique(group[linked]).tolist():
            if g != group[x]:
                links.append((int(docs[x]), int(docs[g])))
                group[group == g] = group[x]
        distance = 1 - overlap / (sizes[x] + sizes - overlap)
        outside = distance[group != group[x]]
        nearest = outside.min() if len(outside) else 2.0
        # those this near to x can't reach anything outside
        needed[linked & (distance + reach < nearest - 1e-9)] = False
    return links


def _search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute the blocks of the product from rows that arrive in order of their block."""
    for rows in _whole_blocks(batches):
        keys = rows["block"].to_numpy()
        docs, texts = rows["doc"].to_numpy(), rows["body"].to_pylist()
        edges = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        links = []
        for a, b in zip(edges, edges[1:]):
            if b - a > 1:
                links += links_in_block(docs[a:b], *shingle_sets(texts[a:b]))
        if links:
            a, b = zip(*links)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def _whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows that arrive in order of their block, in tables that hold all rows of each of their blocks."""
    waiting: list[pa.Table] = []
    for batch in _then_none(batches):
        if batch is None:
            if waiting:
                yield pa.concat_tables(waiting)
            return
        table = pa.Table.from_batches([batch])
        keys = table["block"].to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))  # the last block may go on in the next batch
        if last or (waiting and waiting[-1]["block"][-1].as_py() != keys[0]):
            yield pa.concat_tables([*waiting, table.slice(0, last)])
            waiting, table = [], table.slice(last)
        waiting.append(table)


def _then_none(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from (b for b in batches if b.num_rows)
    yield None


def outlines(shingles: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """A short bit string per set; each shingle flips one of its bits.

    It has at least one bit a shingle, a power of two and 64 or more. Shingles
    that two sets share flip the same bits, so the outlines differ in no more
    bits than the sets in shingles. Halves laid over each other (exclusive or)
    are the outline of half the length.
    """
    widths = np.maximum(64, 1 << np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64))
    ends = np.cumsum(widths)
    own = np.repeat(np.arange(len(sizes)), sizes)
    at = (shingles & (widths[own] - 1).astype(np.uint64)).astype(np.int64) + (ends - widths)[own]
    odd = np.bincount(at, minlength=int(ends[-1]) if len(ends) else 0) & 1
    edges = np.concatenate([[0], ends // 8]).astype(np.int32)
    bits = np.packbits(odd.astype(np.uint8), bitorder="little")
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(edges), pa.py_buffer(bits)])


def may_have_link(blocks: np.ndarray, sizes: np.ndarray, bits: list[bytes]) -> np.ndarray:
    """Whether each row's outline leaves room for a link to another row of its block.

    Rows come in order of block and size. No link is ruled out: two sets that
    overlap enough differ in few shingles, and their outlines in no more bits.
    """
    words = np.frombuffer(b"".join(bits), np.uint64)
    widths = np.array([len(b) // 8 for b in bits], np.int64)
    starts = np.cumsum(widths) - widths
    found = np.zeros(len(sizes), bool)
    left, step = np.arange(len(sizes)), 0
    while len(left):
        # each row meets the next larger ones until they are too large for it
        step += 1
        left = left[left + step < len(sizes)]
        right = left + step
        left = left[(blocks[left] == blocks[right]) & (100 * sizes[left] >= LEAST_PERCENT * sizes[right])]
        unsure = left[~(found[left] & found[left + step])]
        for width in np.unique(widths[unsure]):
            a = unsure[widths[unsure] == width]
            b = a + step
            place = np.arange(width)
            other = words[starts[b][:, None] + place]
            wider = widths[b] > width
            other[wider] ^= words[starts[b[wider]][:, None] + width + place]
            differ = np.bitwise_count(words[starts[a][:, None] + place] ^ other).sum(axis=1, dtype=np.int64)
            near = (100 + LEAST_PERCENT) * differ <= (100 - LEAST_PERCENT) * (sizes[a] + sizes[b])
            found[a[near]] = found[b[near]] = True
    return found


def _rule_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows (block, doc, n_shingles, outline) in order of block and size, the doc and block of those that may have a link."""
    for rows in _whole_blocks(batches):
        blocks = rows["block"].to_numpy()
        found = may_have_link(blocks, rows["n_shingles"].to_numpy(), rows["outline"].to_pylist())
        yield pa.RecordBatch.from_arrays([pa.array(rows["doc"].to_numpy()[found]), pa.array(blocks[found])], names=["doc", "block"])


def summaries(rows: DataFrame) -> DataFrame:
    """Per row of ``rows`` (doc, body): doc, n_shingles, two hashes of its whole set and its outline."""

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, shingles, sizes in _sets(batch, 1):
                ends = np.cumsum(sizes)
                hashes = []
                for seed in (1, 2):
                    total = np.cumsum(repeats.mixed(shingles ^ repeats._ODD[seed]), dtype=np.uint64)
                    total = np.concatenate([np.zeros(1, np.uint64), total])
                    hashes.append(pa.array((total[ends] - total[ends - sizes]).view(np.int64)))
                own = batch.column(0).slice(block.start, len(sizes))
                yield pa.RecordBatch.from_arrays(
                    [own, pa.array(sizes, pa.int64()), *hashes, outlines(shingles, sizes)],
                    names=["doc", "n_shingles", "set1", "set2", "outline"],
                )

    return rows.mapInArrow(summarize, "doc long, n_shingles long, set1 long, set2 long, outline binary")


def with_first_holder(found: DataFrame) -> DataFrame:
    """``found`` (from ``summaries``) with first: the smallest document with the same set, null if that is the row itself.

    The copies of one set are spread over several tasks, however many there are.
    """
    held = found.where("doc IS NOT NULL AND n_shingles > 0")
    first = held.groupBy("set1", "set2").agg(F.min("doc").alias("first"), F.max("doc").alias("_last")).where("first < _last")
    first = first.drop("_last").withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(repeats.SALTS - 1))))
    salted = held.withColumn("_salt", F.pmod(F.xxhash64("doc"), F.lit(repeats.SALTS)).cast("int"))
    joined = salted.join(first, ["set1", "set2", "_salt"], "left")
    return joined.select("doc", F.when(F.col("first") < F.col("doc"), F.col("first")).alias("first"))


def likely_among(rows: DataFrame, wanted: DataFrame, bits: int) -> DataFrame:
    """All of ``rows`` whose doc ``wanted`` has, and few others, told by 2**``bits`` marks (15 or more) that go to the rows."""
    slot = F.pmod(F.xxhash64("doc"), F.lit(1 << bits)) + 1
    bit = F.bitmap_bit_position(slot)
    marks = wanted.groupBy(F.bitmap_bucket_number(slot).alias("_part")).agg(F.bitmap_construct_agg(bit).alias("_marks"))
    octet = F.conv(F.hex(F.substring("_marks", F.shiftright(bit, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    joined = rows.withColumn("_part", F.bitmap_bucket_number(slot)).join(F.broadcast(marks), "_part")
    return joined.where(F.getbit(octet, (bit % 8).cast("int")) == 1).select(rows.columns)


def near_duplicate_groups(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: id_col (integer), n_shingles and component_id, the smallest id that links lead to.

    Exact: no linked pair is missed, and every link is checked on whole sets.
    Texts without words are linked with nothing. Rows with equal ids count as
    one document; rows without an id take no part and have no component. An
    empty table gives an empty result.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), whole_text(text_col).cast("binary").alias("body"))
    bodies = rows.where(F.col("doc").isNotNull())
    ensure_checkpoint_dir(spark)
    found = summaries(rows).checkpoint()
    # of equal sets only the first document's takes part; the others are linked to it
    holders_of_sets = with_first_holder(found)
    copies = holders_of_sets.where("first IS NOT NULL").select(F.col("first").alias("a"), F.col("doc").alias("b"))
    only_copies = holders_of_sets.groupBy("doc").agg(F.count("*").alias("_n"), F.count("first").alias("_copies")).where("_n = _copies")
    magnitude = found.count().bit_length()
    bits = min(24, max(16, magnitude + 2))
    frequency = spark.sparkContext.broadcast(shingle_frequencies(bodies, bits))

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = frequency.value
        for batch in batches:
            docs = batch.column(0).to_numpy()
            for block, shingles, sizes in _sets(batch, 1):
                row = np.repeat(np.arange(len(sizes)), sizes)
                order = np.lexsort((shingles, often[(shingles >> np.uint64(64 - bits)).astype(np.int64)], row))
                looked_at = sizes - -(-sizes * LEAST_PERCENT // 100) + 1
                order = order[np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes) < looked_at[row]]
                row = row[order]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(repeats.short(shingles[order]).view(np.int64)), pa.array(docs[block][row]), pa.array(sizes[row], pa.int32())],
                    names=["shingle", "doc", "size"],
                )

    # A block takes its name from one of the documents that share a shingle. Sets that overlap enough are of similar
    # size, so a document whose neighbours in order of size are too small and too large has no partner here.
    holders = Window.partitionBy("shingle").orderBy("size", "doc")
    smaller, larger = F.lag("size").over(holders), F.lead("size").over(holders)
    met = (
        bodies.select("doc", "body")
        .mapInArrow(rarest, "shingle long, doc long, size int")
        .withColumn("block", F.first("doc").over(holders.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .withColumn("_near", (100 * smaller >= LEAST_PERCENT * F.col("size")) | (100 * F.col("size") >= LEAST_PERCENT * larger))
        .where("_near")
        .select("doc", "block")
        .distinct()
        .join(only_copies, "doc", "left_anti")
    )
    # a block that keeps one document has nothing to compare; in one too large for a task, every two parts meet in a tile
    parts = F.ceil(F.count("*") / TILE_DOCS).cast("int").alias("_parts")
    shared = met.groupBy("block").agg(parts, F.count("*").alias("_docs")).where("_docs > 1").drop("_docs")
    own = F.pmod(F.xxhash64("doc"), F.col("_parts")).cast("int")
    other = F.explode(F.when(F.col("_parts") > 1, F.sequence(F.lit(0), F.col("_parts") - 1)).otherwise(F.array(F.lit(0))))
    tiles = (
        met.join(shared, "block")
        .select("doc", "block", own.alias("_own"), other.alias("_other"))
        .groupBy("doc")
        .agg(F.collect_list(F.xxhash64("block", F.least("_own", "_other"), F.greatest("_own", "_other"))).alias("blocks"))
    )
    # most documents that meet are far from linked: outlines show it, and only the texts of the others have to move
    tiles = (
        tiles.join(found.select("doc", "n_shingles", "outline"), "doc")
        .select(F.explode("blocks").alias("block"), "doc", "n_shingles", "outline")
        .repartition("block")
        .sortWithinPartitions("block", "n_shingles")
        .mapInArrow(_rule_out, "doc long, block long")
        .groupBy("doc")
        .agg(F.collect_set("block").alias("blocks"))
    )

    # a written table's size is known, so while it is small it goes to the texts and not they to it;
    # once it is large, texts without a possible partner still stay where they are
    with written_out(tiles) as tiles:
        links = (
            likely_among(bodies, tiles, min(27, max(16, magnitude + 3)))
            .join(tiles, "doc")
            .select(F.explode("blocks").alias("block"), "doc", "body")
            .repartition("block")
            .sortWithinPartitions("block", "doc")
            .mapInArrow(_search_blocks, "a long, b long")
        )
        groups = connected_components(links.unionByName(copies))

    kind = docs.schema[id_col].dataType.simpleString()
    return found.join(groups.withColumnRenamed("node", "doc"), "doc", "left").select(
        F.col("doc").cast(kind).alias(id_col), "n_shingles", F.coalesce("component", "doc").cast(kind).alias("component_id")
    )
