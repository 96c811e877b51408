"""A token corpus on disk: one long id array in document order, with document boundaries in Elias-Fano form.

Each row of the table is a block: consecutive documents in ascending id
order, their token ids back to back in the narrowest unsigned integers that
hold them, and the boundaries between documents as an Elias-Fano sequence,
which needs about 2 + log2(ids per document) bits a document instead of 64.
A block can be read alone; ``select`` returns any boundary directly.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.word_tokens import text_blocks, word_tokens
from ledgerline.llm.words import whole_text

#: One select sample per this many boundaries.
SAMPLE_EVERY = 64


class EliasFano:
    """A non-decreasing sequence of non-negative integers in near-minimal space.

    The low bits of each value are packed as they are; the high bits are stored
    in unary in a bit vector of at most two bits per value plus one. The
    position of every 64th set bit is kept, so ``select`` scans a few words.
    """

    def __init__(self, n: int, low_bits: int, low: bytes, high: bytes):
        self.n, self.low_bits, self.low, self.high = n, low_bits, low, high
        self._ones: np.ndarray | None = None
        bits = np.unpackbits(np.frombuffer(high, np.uint8), bitorder="little")
        self.samples = np.flatnonzero(bits)[::SAMPLE_EVERY]

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        n = len(values)
        top = int(values[-1]) if n else 0
        low_bits = max(0, (top // n).bit_length() - 1) if n else 0
        low = (values[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
        high = np.zeros((top >> low_bits) + n + 1 if n else 0, np.uint8)
        high[(values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)] = 1
        pack = lambda bits: np.packbits(bits.astype(np.uint8).ravel(), bitorder="little").tobytes()
        return cls(n, low_bits, pack(low), pack(high))

    def values(self) -> np.ndarray:
        """The whole sequence."""
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))[: self.n]
        bits = np.unpackbits(np.frombuffer(self.low, np.uint8), bitorder="little")[: self.n * self.low_bits]
        low = bits.reshape(self.n, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))
        return ((ones - np.arange(self.n)) << self.low_bits) + low

    def select(self, i: int) -> int:
        """The ``i``-th value, reading only the bits around it."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        at = int(self.samples[i // SAMPLE_EVERY])
        left = i % SAMPLE_EVERY
        byte, skip = divmod(at, 8)
        word = self.high[byte] >> skip << skip
        while (ones := word.bit_count()) <= left:
            left -= ones
            byte += 1
            word = self.high[byte]
        for _ in range(left):
            word &= word - 1
        high = byte * 8 + (word & -word).bit_length() - 1 - i
        first = i * self.low_bits
        chunk = int.from_bytes(self.low[first // 8 : (first + self.low_bits + 7) // 8], "little")
        return (high << self.low_bits) | (chunk >> first % 8) & ((1 << self.low_bits) - 1)


def write_token_files(
    docs: DataFrame, tokenizer_path: str, end_id: int, path: str, *, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Write every whole text's ids plus ``end_id`` in ascending id order to ``path``, which must not exist yet.

    Parts are ranges of document ids, so their order is the documents' order;
    every block knows how many token ids of its part come before it. Null texts
    count as empty, null ids come first, and rows with equal ids are ordered by
    their text's hash. An empty table gives empty files.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    names = ["part", "first", "n_ids", "width", "ids", "low_bits", "low", "high", "docs"]
    schema = f"part int, first long, n_ids long, width int, ids binary, low_bits int, low binary, high binary, docs array<{kind}>"

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, part, first = word_tokens(tokenizer_path), TaskContext.get().partitionId(), 0
        for batch in batches:
            keys, texts = batch.column(0), batch.column(1).to_pylist()
            for block in text_blocks(texts):
                ids, counts = tokens.encode(texts[block])
                ends = np.cumsum(counts + 1)
                ids = np.insert(ids, np.cumsum(counts), end_id)
                width = 2 if ids.max(initial=0) < 1 << 16 else 4
                ef = EliasFano.encode(ends)
                row = [part, first, len(ids), width, ids.astype(f"<u{width}").tobytes(), ef.low_bits]
                own = pa.array([keys.slice(block.start, len(counts)).to_pylist()], pa.list_(keys.type))
                types = [pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.int32()]
                arrays = [pa.array([v], t) for v, t in zip(row, types)]
                yield pa.RecordBatch.from_arrays(
                    [*arrays, pa.array([ef.low], pa.binary()), pa.array([ef.high], pa.binary()), own], names=names
                )
                first += len(ids)

    ordered = docs.select(id_col, whole_text(text_col).alias("_text")).repartitionByRange(id_col)
    ordered.sortWithinPartitions(id_col, F.xxhash64("_text")).mapInArrow(blocks, schema).write.parquet(path)


def _documents(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, np.ndarray, EliasFano]]:
    """Per block of ``batch``, which ends with width, ids, low_bits, low, high and docs: its documents, ids and boundaries."""
    for i in range(batch.num_rows):
        width, ids, low_bits, low, high = (batch.column(k)[i].as_py() for k in range(-6, -1))
        keys = batch.column(-1)[i].values
        yield keys, np.frombuffer(ids, f"<u{width}"), EliasFano(len(keys), low_bits, low, high)


def read_token_files(spark: SparkSession, path: str, *, id_col: str = "doc_id") -> DataFrame:
    """Per document of the files: id_col, start (ids of all documents before it), n_tokens, ids_crc32.

    The crc covers the document's ids, end id included, as little-endian
    unsigned 32-bit integers.
    """
    table = spark.read.parquet(path)
    kind = table.schema["docs"].dataType.elementType.simpleString()
    ahead = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # one row for each task that wrote, so small whatever the corpus
    parts = table.groupBy("part").agg(F.sum("n_ids").alias("_n"))
    before = parts.select("part", F.coalesce(F.sum("_n").over(ahead), F.lit(0)).alias("_before"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, (keys, ids, ends) in zip(batch.column(0).to_pylist(), _documents(batch)):
                ids, bounds = memoryview(ids.astype("<u4")).cast("B"), [0, *map(ends.select, range(len(keys)))]
                crc = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(bounds, bounds[1:])]
                starts = np.array(bounds)
                yield pa.RecordBatch.from_arrays(
                    [keys, pa.array(first + starts[:-1]), pa.array(np.diff(starts)), pa.array(crc, pa.int64())],
                    names=[id_col, "start", "n_tokens", "ids_crc32"],
                )

    return (
        table.join(F.broadcast(before), "part")
        .select((F.col("_before") + F.col("first")).alias("_first"), "width", "ids", "low_bits", "low", "high", "docs")
        .mapInArrow(documents, f"`{id_col}` {kind}, start long, n_tokens long, ids_crc32 long")
    )


def read_documents(spark: SparkSession, path: str, wanted: list, *, id_col: str = "doc_id") -> DataFrame:
    """Token ids, end id included, of the ``wanted`` documents: id_col and ids. Only their own ids are unpacked."""
    table = spark.read.parquet(path)
    kind = table.schema["docs"].dataType.elementType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, ids, ends in _documents(batch):
                at = [i for i, key in enumerate(keys.to_pylist()) if key in wanted]
                found = [ids[ends.select(i - 1) if i else 0 : ends.select(i)].astype(np.int64) for i in at]
                yield pa.RecordBatch.from_arrays([keys.take(pa.array(at, pa.int64())), pa.array(found, pa.list_(pa.int64()))], names=[id_col, "ids"])

    holds = F.arrays_overlap("docs", F.array(*[F.lit(key).cast(kind) for key in wanted]))
    return table.where(holds).select("width", "ids", "low_bits", "low", "high", "docs").mapInArrow(cut, f"`{id_col}` {kind}, ids array<long>")
