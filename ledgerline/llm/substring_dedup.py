"""Exact substring deduplication: remove bytes that an earlier document already has, found with suffix arrays.

Texts that repeat as a whole are found by their digest first. Of the others, a
50-byte window is filed under the smallest hash among its 16-byte substrings,
so equal windows are filed alike wherever they stand. Pieces of text filed
under a hash that only one document has need no further look. The others meet
in shards by hash; each shard's pieces are joined into one string, whose suffix
array puts equal windows side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import repeats
from ledgerline.llm.suffix_arrays import shares_prefix, suffix_array
from ledgerline.llm.words import whole_text

#: Bytes in a window that counts as a repeat, and in the substrings that it is filed by.
WINDOW, GRAM = 50, 16

#: Bytes handled at once while filing, and joined into one suffix array.
BLOCK_BYTES, SHARD_BYTES = 1_000_000, 4_000_000

#: Pieces that are known to repeat have a length and no text, others a text alone.
PIECE_SCHEMA = "key long, doc long, tie int, start long, length long, piece binary"


def _files(raw: bytes) -> np.ndarray:
    """For every window of ``raw``: the hash it is filed under."""
    n = len(raw) - GRAM + 1
    if len(raw) < WINDOW:
        return np.zeros(0, np.uint64)
    words = np.ndarray(len(raw) - 7, "<u8", raw, strides=(1,))
    least = repeats.mixed(repeats.mixed(words[:n].copy()) + words[8:].copy())
    left, width = WINDOW - GRAM + 1, 1
    while 2 * width <= left:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    return np.minimum(least[: len(raw) - WINDOW + 1], least[left - width :])


def _blocks(batch: pa.RecordBatch, column: int) -> Iterator[tuple[slice, bytes, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of documents: rows, joined bytes, the positions of whole windows, their files, their documents' rows."""
    lengths = pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False).astype(np.int64)
    for block in repeats.blocks_of(lengths, BLOCK_BYTES):
        own = lengths[block]
        raw = b"".join(batch.column(column).slice(block.start, len(own)).to_pylist())
        ends = np.cumsum(own)
        files = _files(raw)
        row = np.repeat(np.arange(len(own)), own)[: len(files)]
        at = np.flatnonzero(np.arange(len(files)) <= ends[row] - WINDOW) if len(files) else np.zeros(0, np.int64)
        yield block, raw, at, files[at], row[at]


def _send_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        docs = batch.column(0).to_numpy()
        for block, _, at, files, row in _blocks(batch, 2):
            if len(at):
                first = np.ones(len(at), bool)
                first[1:] = (files[1:] != files[:-1]) | (row[1:] != row[:-1])
                yield repeats.anchor_rows(files[first], docs[block][row[first]])


def _send_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces of text filed under shared hashes; a piece that a smaller document here has too is a known repeat."""
    for batch in batches:
        docs, ties, shared = batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(3)
        for block, raw, at, files, row in _blocks(batch, 2):
            own = shared.slice(block.start, block.stop - block.start)
            some = np.isin(repeats.short(files), own.flatten().to_numpy(zero_copy_only=False).view(np.uint64))
            at, files, row = at[some], files[some], row[some]
            if not len(at):
                continue
            breaks = np.ones(len(at), bool)
            breaks[1:] = (files[1:] != files[:-1]) | (at[1:] != at[:-1] + 1) | (row[1:] != row[:-1])
            first, count = repeats.runs(breaks)
            begin, size = at[first], count + WINDOW - 1
            start_of_row = np.zeros(len(docs[block]), np.int64)
            lengths = pc.binary_length(batch.column(2)).to_numpy(zero_copy_only=False).astype(np.int64)[block]
            start_of_row[1:] = np.cumsum(lengths)[:-1]
            doc, tie = docs[block][row[first]], ties[block][row[first]]
            pieces = [raw[a : a + n] for a, n in zip(begin.tolist(), size.tolist())]
            smallest: dict[bytes, int] = {}
            for piece, d in zip(pieces, doc.tolist()):
                if d < smallest.get(piece, d + 1):
                    smallest[piece] = d
            known = doc > np.array([smallest[p] for p in pieces])
            keys = files[first]
            keys = np.where(known, repeats.mixed(keys ^ begin.astype(np.uint64)), keys)
            yield pa.RecordBatch.from_arrays(
                [
                    # half of the hash will do: keys that meet by chance are only searched together
                    pa.array((keys << np.uint64(32)).view(np.int64)),
                    pa.array(doc),
                    pa.array(tie),
                    pa.array(begin - start_of_row[row[first]]),
                    pa.array(size, mask=~known),
                    pa.array([None if k else p for k, p in zip(known.tolist(), pieces)], pa.binary()),
                ],
                names=["key", "doc", "tie", "start", "length", "piece"],
            )


def repeated_in_shard(pieces: list[bytes], docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that a smaller document in the shard has too: piece number, first window, number of windows.

    Equal pieces enter the suffix array once, for the smallest document that
    has them, and what is found holds for all of them.
    """
    number: dict[bytes, int] = {}
    same_as = np.array([number.setdefault(p, len(number)) for p in pieces])
    owner = np.full(len(number), repeats.NO_ID)
    np.minimum.at(owner, same_as, docs)
    piece, first, count = _repeated_windows(list(number), owner)
    # the owner of a piece keeps what only it has; its other holders repeat the owner from end to end
    copies = np.flatnonzero(docs > owner[same_as])
    whole = np.array([len(pieces[i]) - WINDOW + 1 for i in copies.tolist()], np.int64)
    holders = np.flatnonzero(docs == owner[same_as])
    holders = holders[np.argsort(same_as[holders], kind="stable")]
    begin, end = (np.searchsorted(same_as[holders], piece, side) for side in ("left", "right"))
    times = end - begin
    at = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(begin, times)
    return (
        np.concatenate([copies, holders[at]]),
        np.concatenate([np.zeros(len(copies), np.int64), np.repeat(first, times)]),
        np.concatenate([whole, np.repeat(count, times)]),
    )


def _repeated_windows(pieces: list[bytes], docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lengths = np.array([len(p) for p in pieces], np.int64)
    text = b"\0".join(pieces) + b"\0"
    ends = np.cumsum(lengths + 1) - 1  # where the separators stand
    symbols = np.frombuffer(text, np.uint8).astype(np.int16) + 2
    symbols[ends] = 1
    symbols[-1] = 0
    order = suffix_array(symbols)
    piece = np.repeat(np.arange(len(pieces)), lengths + 1)
    order = order[order <= ends[piece[order]] - WINDOW]  # suffixes that hold a whole window
    group = np.flatnonzero(~shares_prefix(text, order, WINDOW))
    smallest = np.minimum.reduceat(docs[piece[order]], group)
    repeats_one = np.zeros(len(text) + 1, bool)
    repeats_one[order] = docs[piece[order]] > np.repeat(smallest, np.diff(group, append=len(order)))
    edges = np.flatnonzero(np.diff(repeats_one, prepend=False))
    first, count = edges[::2], edges[1::2] - edges[::2]  # separators keep runs within a piece
    return piece[first], first - (ends - lengths)[piece[first]], count


def _search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Search rows that arrive in order of their key, in shards of whole keys."""

    def search(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        known = pc.is_null(rows["piece"])
        yield from rows.filter(known).select(["doc", "tie", "start", "length"]).to_batches()
        rows = rows.filter(pc.invert(known))
        if len(rows):
            docs, ties, starts = (rows[c].to_numpy() for c in ("doc", "tie", "start"))
            piece, first, count = repeated_in_shard(rows["piece"].to_pylist(), docs)
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs[piece]), pa.array(ties[piece]), pa.array(starts[piece] + first), pa.array(count + WINDOW - 1)],
                names=["doc", "tie", "start", "length"],
            )

    waiting: list[pa.Table] = []
    held = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        keys = table["key"].to_numpy()
        held += table.nbytes
        if held >= SHARD_BYTES:
            # the last key may go on in the next batch
            last = int(np.searchsorted(keys, keys[-1]))
            if last or (waiting and waiting[-1]["key"][-1].as_py() != keys[0]):
                yield from search(pa.concat_tables([*waiting, table.slice(0, last)]))
                waiting, table = [], table.slice(last)
                held = table.nbytes
        waiting.append(table)
    if waiting:
        yield from search(pa.concat_tables(waiting))


def remove_repeated_substrings(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove each byte covered by a 50-byte string that also starts in a document with a smaller id.

    Returns one row per row of ``docs``: id_col (integer), n_bytes, n_removed,
    n_spans (runs of removed bytes) and kept (binary, since a cut may split a
    character). Texts are read as UTF-8 and null as empty; matches never cross
    documents and are judged on the input, not on what is left. A null id
    counts as larger than all others; rows with equal ids never remove from
    each other.
    """
    bodies = repeats.keyed_bodies(docs, id_col, whole_text(text_col).cast("binary"))
    # an exact copy goes as a whole, and what else it repeats or is repeated by, its first copy shows as well
    copies = repeats.exact_copies(bodies)
    others = repeats.without_copies(bodies, copies)
    files = others.select("doc", "tie", "body").mapInArrow(_send_files, repeats.ANCHOR_SCHEMA)
    told = others.join(repeats.shared_anchors(files), "doc").select("doc", "tie", "body", "hashes")
    found = (
        told.mapInArrow(_send_pieces, PIECE_SCHEMA)
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(_search_shards, "doc long, tie int, start long, length long")
    )
    kind = docs.schema[id_col].dataType.simpleString()
    return repeats.without_spans(bodies, found.union(copies), kind, _cut).select(
        F.col("doc").alias(id_col), F.col("n_units").alias("n_bytes"), "n_removed", "n_spans", "kept"
    )


def _cut(body: bytes, spans: list[dict]) -> tuple[int, int, int, bytes]:
    if not spans or len(body) < WINDOW:
        return len(body), 0, 0, body
    gone = repeats.removed_mask(spans, len(body))
    n_spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
    return len(body), int(gone.sum()), n_spans, np.frombuffer(body, np.uint8)[~gone].tobytes()
