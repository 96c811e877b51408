"""Packing tokenized documents into training sequences of fixed capacity, with few sequences left unfilled.

Documents are tokenized and cut into pieces that fit a sequence. The pieces
are dealt into packs of bounded size by a hash of their key; each pack is
filled best fit first and then improved by local search: documents move or
change places between underfull sequences, always raising the sum of squared
fills, until sequences run empty. Packs are independent, so the work spreads
over the cluster and loses less than one sequence per pack.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.word_tokens import text_blocks, word_tokens
from ledgerline.llm.words import whole_text

#: Pieces packed together in one task: enough to fill sequences well, few enough for a task's memory.
PACK_PIECES = 20_000

#: Bins tried as givers in one step of the local search, and documents of a bin that may leave in pairs.
SOURCES, PAIRED = 8, 32


def tokenized_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_ids: bool = True,
) -> DataFrame:
    """Token ids of every whole text plus ``end_id``, cut into pieces of at most ``capacity`` ids.

    Returns id_col, piece (from 0), start (the document's ids before it),
    length, ids_crc32 (of the ids as little-endian unsigned 32-bit integers)
    and, if ``with_ids``, ids. Only longer documents are cut; their first piece
    takes the remainder, so all others fill a sequence. A null text counts as
    empty and gives one piece holding the end id; repeated rows stay repeated.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, piece int, start long, length long, ids_crc32 long"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(tokenizer_path)
        for batch in batches:
            keys, texts = batch.column(0), batch.column(1).to_pylist()
            for block in text_blocks(texts):
                ids, counts = tokens.encode(texts[block])
                row, piece, start, length, crc, kept = [], [], [], [], [], []
                at = 0
                for i, n in enumerate(counts.tolist()):
                    own = np.append(ids[at : at + n], np.uint32(end_id)).astype("<u4")
                    at += n
                    first = (n + 1) % capacity or capacity
                    edges = [0, *range(min(first, n + 1), n + 2, capacity)]
                    for k, (a, b) in enumerate(zip(edges, edges[1:])):
                        row.append(block.start + i)
                        piece.append(k)
                        start.append(a)
                        length.append(b - a)
                        crc.append(zlib.crc32(own[a:b].tobytes()))
                        if with_ids:
                            kept.append(own[a:b])
                columns = [
                    keys.take(pa.array(row, pa.int64())),
                    pa.array(piece, pa.int32()),
                    *(pa.array(x, pa.int64()) for x in (start, length, crc)),
                ]
                if with_ids:
                    columns.append(pa.array(kept, pa.list_(pa.int64())))
                yield pa.RecordBatch.from_arrays(columns, names=names)

    names = [id_col, "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    return docs.select(id_col, whole_text(text_col).alias("_text")).mapInArrow(
        cut, schema + ", ids array<long>" * with_ids
    )


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Item numbers by bin: the longest items first, each into the fullest bin that still has room."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set when some bin has exactly r left
    for item in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[item])
        fitting = rooms >> n
        if fitting:
            room = n + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            room, at = capacity, len(bins)
            bins.append([])
        bins[at].append(item)
        by_room[room - n].append(at)
        rooms |= 1 << (room - n)
    return bins


def _best_exchange(source, targets, bins, fills, lengths, capacity) -> tuple[int, tuple | None]:
    """The exchange that moves most tokens from ``source`` into one of ``targets``: (tokens, (out, back, target))."""
    room = capacity - fills[targets]
    items = np.array([i for b in targets for i in bins[b]], np.int64)
    holder = np.repeat(targets, [len(bins[b]) for b in targets])
    own = sorted(bins[source], key=lambda i: -lengths[i])
    best: tuple[int, tuple | None] = (0, None)
    for out in [(i,) for i in own] + list(combinations(own[:PAIRED], 2)):
        n = int(lengths[list(out)].sum())
        if n <= best[0]:
            continue
        if len(out) == 1 and (fits := np.flatnonzero(room >= n)).size:
            best = (n, (out, None, int(targets[fits[np.argmin(room[fits])]])))
            continue
        gain = n - lengths[items]
        gain[gain > capacity - fills[holder]] = 0
        if gain.max() > best[0]:
            k = int(np.argmax(gain))
            best = (int(gain[k]), (out, int(items[k]), int(holder[k])))
    return best


def empty_by_swaps(bins: list[list[int]], lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Fewer bins by local search among the underfull ones.

    One of the emptiest bins gives tokens to a fuller one: a document moves
    there, or one or two documents change places with a single shorter one.
    Each exchange raises the sum of squared fills, so the search ends; it stops
    early at the fewest bins possible, or when the others have no room left for
    what the emptiest holds.
    """
    least = -(-int(lengths.sum()) // capacity)
    bins = [list(b) for b in bins]
    fills = np.array([int(lengths[b].sum()) for b in bins], np.int64)
    live = len(bins)
    while live > least:
        underfull = np.flatnonzero((fills < capacity) & (fills > 0))
        underfull = underfull[np.argsort(fills[underfull], kind="stable")]
        if len(underfull) < 2 or (capacity - fills[underfull[1:]]).sum() < fills[underfull[0]]:
            break
        for k, source in enumerate(underfull[: min(SOURCES, len(underfull) - 1)].tolist()):
            gain, exchange = _best_exchange(source, underfull[k + 1 :], bins, fills, lengths, capacity)
            if exchange:
                break
        else:
            break
        out, back, to = exchange
        bins[source] = [i for i in bins[source] if i not in out] + ([] if back is None else [back])
        bins[to] = [i for i in bins[to] if i != back] + list(out)
        fills[source] -= gain
        fills[to] += gain
        live -= not bins[source]
    return [b for b in bins if b]


def pack_sequences(
    pieces: DataFrame, capacity: int, *, key_cols: tuple[str, ...] = ("doc_id", "piece"), length_col: str = "length"
) -> DataFrame:
    """Give each piece a sequence_id and its offset there; offsets are gapless from 0.

    All columns of ``pieces`` stay; existing columns sequence_id and offset are
    replaced. Lengths must be 1 to ``capacity``. ``pieces`` is read twice, so
    pass a checkpointed or written table. Pieces with equal keys and lengths
    are interchangeable. The same pieces give the same packing.
    """
    pieces = pieces.drop("sequence_id", "offset", "_pack")
    packs = max(1, -(-pieces.count() // PACK_PIECES))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop(columns="_pack").sort_values([*key_cols, length_col], kind="stable", ignore_index=True)
        lengths = rows[length_col].to_numpy(np.int64)
        if len(lengths) and (lengths.min() < 1 or lengths.max() > capacity):
            raise ValueError(f"lengths must be 1 to {capacity}")
        bins = empty_by_swaps(best_fit(lengths, capacity), lengths, capacity)
        order = np.array([i for b in bins for i in b], np.int64)
        bin_of = np.repeat(np.arange(len(bins)), [len(b) for b in bins])
        before = np.cumsum(lengths[order]) - lengths[order]
        first = np.concatenate([[0], np.cumsum([len(b) for b in bins])])[:-1]
        rows = rows.iloc[order].reset_index(drop=True)
        rows["sequence_id"] = int(key[0]) * 2 * PACK_PIECES * 1000 + bin_of
        rows["offset"] = before - before[first][bin_of]
        return rows

    return (
        pieces.withColumn("_pack", F.pmod(F.xxhash64(*key_cols), F.lit(packs)))
        .groupBy("_pack")
        .applyInPandas(pack, f"{fields}, sequence_id long, offset long")
    )
