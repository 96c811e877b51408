"""Passage deduplication: remove runs of words that an earlier document already has.

Difference-cover anchors: only words at positions 0, 1 and 3 modulo 7 start an
anchor of seven words. Whatever the offset between two copies of a passage of
13 words, some anchor falls on the same words in both, so comparing three
anchors in seven finds every repeat. Around shared anchors whole windows are
then compared, which extends each match to its full length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import repeats
from ledgerline.llm.words import SPACE, whole_text, word_array

#: Words in a window that counts as a repeat.
WINDOW = 13

#: Every difference modulo PERIOD is one between two members of COVER.
PERIOD, COVER = 7, (0, 1, 3)
ANCHOR = WINDOW - PERIOD + 1

_WORD = re.compile(f"[^{SPACE}]+")

#: Words handled at once in a task.
BLOCK_WORDS = 1_000_000


def _word_hashes(body: str) -> Column:
    return F.transform(word_array(body), lambda w: F.xxhash64(w))


def _blocks(batch: pa.RecordBatch, column: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Blocks of documents: their rows, word hashes one after another, and word counts."""
    lengths = pc.list_value_length(batch.column(column)).to_numpy(zero_copy_only=False).astype(np.int64)
    units = batch.column(column).flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    ends = np.concatenate([[0], np.cumsum(lengths)])
    for block in repeats.blocks_of(lengths, BLOCK_WORDS):
        yield block, units[ends[block.start] : ends[block.stop]], lengths[block]


def _places(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of every word: the row of its document and its place there."""
    starts = np.cumsum(lengths) - lengths
    row = np.repeat(np.arange(len(lengths)), lengths)
    return row, np.arange(len(row)) - starts[row]


def _anchors(units: np.ndarray, row: np.ndarray, place: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors in documents long enough for a window."""
    at = np.flatnonzero(
        np.isin(np.arange(PERIOD), COVER)[place % PERIOD] & (place <= lengths[row] - ANCHOR) & (lengths[row] >= WINDOW)
    )
    return at, repeats.windows_hashed(units, ANCHOR)[at]


def _send_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        docs = batch.column(0).to_numpy()
        for block, units, lengths in _blocks(batch, 1):
            row, place = _places(lengths)
            at, hashes = _anchors(units, row, place, lengths)
            if len(at):
                yield repeats.anchor_rows(hashes, docs[block][row[at]])


def _send_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows around shared anchors: those that must ask other tasks, and the known repeats joined into spans."""
    for batch in batches:
        docs, ties = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        shared = batch.column(3)
        for block, units, lengths in _blocks(batch, 2):
            row, place = _places(lengths)
            at, hashes = _anchors(units, row, place, lengths)
            own = shared.slice(block.start, len(lengths))
            # a shared hash counts only in the documents that were told of it, but telling others apart is not needed
            at = at[np.isin(repeats.short(hashes), own.flatten().to_numpy(zero_copy_only=False).view(np.uint64))]
            near = np.zeros(len(units) + PERIOD, bool)
            for back in range(PERIOD):
                near[np.maximum(at - back, 0)] = True
            at = np.flatnonzero(near[: len(units)])
            at = at[place[at] <= lengths[row[at]] - WINDOW]
            if not len(at):
                continue
            keys, doc = repeats.windows_hashed(units, WINDOW)[at], docs[block][row[at]]
            ask, known = repeats.settled(keys, doc)
            asked = at[ask]
            told = at[known]
            first, count = repeats.runs(np.diff(told, prepend=-2) != 1) if len(told) else (told, told)
            # a run never crosses documents: the last words of each start no window
            begins = np.concatenate([asked, told[first]])
            spans = np.concatenate([np.full(len(asked), WINDOW), count + WINDOW - 1])
            key = np.concatenate([keys[ask], repeats.mixed(told[first].astype(np.uint64) ^ keys[known][first])])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(key.view(np.int64)),
                    pa.array(docs[block][row[begins]]),
                    pa.array(ties[block][row[begins]]),
                    pa.array(place[begins]),
                    pa.array(spans.astype(np.int64)),
                    pa.array(np.arange(len(begins)) >= len(asked)),
                ],
                names=["key", "doc", "tie", "start", "length", "known"],
            )


def _cut(body: str, spans: list[dict]) -> tuple[int, int, int, str]:
    if not spans:
        return 0, 0, 0, body
    words = _WORD.findall(body)
    if len(words) < WINDOW:  # a copy, but too short to count as a repeat
        return len(words), 0, 0, body
    gone = repeats.removed_mask(spans, len(words))
    n_spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
    return len(words), int(gone.sum()), n_spans, " ".join([w for w, g in zip(words, gone.tolist()) if not g])


def remove_repeated_passages(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove each word covered by a 13-word window that also starts in a document with a smaller id.

    Returns one row per row of ``docs``: id_col (integer), text_hash
    (``repeats.text_hash`` of the whole text, which tells rows with equal ids
    apart), n_removed, n_spans (runs of removed words) and kept_text. A text
    that loses nothing is kept as it is; of others, the remaining words are
    joined by single spaces. Windows are judged on the input, not on what is
    left. A null text has no words; a null id counts as larger than all
    others; rows with equal ids never remove from each other. Windows are told
    apart by 64-bit hashes.
    """
    bodies = repeats.keyed_bodies(docs, id_col, whole_text(text_col))
    # an exact copy goes as a whole, and what else it repeats or is repeated by, its first copy shows as well
    copies = repeats.exact_copies(bodies)
    others = repeats.without_copies(bodies, copies)
    anchors = others.select("doc", _word_hashes("body")).mapInArrow(_send_anchors, repeats.ANCHOR_SCHEMA)
    told = others.join(repeats.shared_anchors(anchors), "doc")
    windows = told.select("doc", "tie", _word_hashes("body"), "hashes").mapInArrow(_send_windows, repeats.SPAN_SCHEMA)
    kind = docs.schema[id_col].dataType.simpleString()
    return repeats.without_spans(bodies, repeats.repeated_spans(windows).union(copies), kind, _cut).select(
        F.col("doc").alias(id_col),
        F.col("tie").alias("text_hash"),
        "n_removed",
        "n_spans",
        F.col("kept").alias("kept_text"),
    )
