"""Compressed binary storage for token ids, with random access for training jobs.

A store is a folder of shards and a Parquet ``manifest``, which is written last. Shard layout::

    chunks          a fixed number of ids each, transposed into planes: the first byte (or bit) of
                    every id, then the second, and so on. Each plane is one Zstandard frame.
    chunk index     uint64: the start offset of each plane, then the end offset of the last one
    document ends   uint64: 0, then the cumulative token count at the end of each document
    document ids    int64; documents with a null id come last and have no entry
    footer          see ``_FOOTER_FORMAT``

All numbers are little-endian. High-order planes are nearly constant, so they compress very well.
"""

import io
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from corridora.llm.batches import (
    as_list,
    sizes_to_offsets,
    set_default_arrow_batch_size,
    iter_record_batches,
    slice_texts,
)
from corridora.llm.expressions import sanitize_text
from corridora.llm.tokens import ID_TYPE, TextEncoder, build_text_encoder
from corridora.session import prevent_auto_broadcast
from corridora.storage.files import ExecutorFolder

IDS_PER_TASK = 64 << 20

_MAGIC = b"TOKPLAN1"
# Chunk index offset, document count, non-null document id count, token count, ids per chunk,
# bits per plane, magic bytes.
_FOOTER_FORMAT = "<4Q2I8s"
_ID_BITS = 8 * ID_TYPE.itemsize
_SHARD_SCHEMA = pa.schema(
    {"file": pa.string(), "n_documents": pa.int64(), "n_tokens": pa.int64()}
)
_DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "start": pa.int64(), "ids": pa.binary()}
)


@dataclass(frozen=True)
class ChunkLayout:
    """Chunk size and compression settings.

    ``plane_bits`` is 8 for byte planes or 1 for bit planes, ``ids`` is the number of token ids per
    chunk, and ``level`` is the Zstandard compression level.
    """

    plane_bits: int = 8
    ids: int = 1 << 18
    level: int = 3

    def __post_init__(self) -> None:
        if self.plane_bits not in (1, 8) or self.ids < 1:
            raise ValueError(
                "Planes have 1 or 8 bits, and a chunk holds at least one id"
            )


def write_tokens(
    docs: DataFrame,
    folder: str,
    encode: TextEncoder | None = None,
    layout: ChunkLayout = ChunkLayout(),
    file_system: FileSystem | None = None,
) -> None:
    """Tokenize documents and write them to a new store, ordered by ``doc_id`` with nulls last.

    Texts are smaller than their token ids, so they are sorted before tokenization. Each task then
    encodes one range partition and writes it as a shard. Every row is stored; duplicate ids are
    ordered by text hash. Null or empty text encodes to just the end token, and an empty DataFrame
    produces a store with no shards.
    """
    store = ExecutorFolder(docs.sparkSession, folder, file_system)
    store.make_new()
    set_default_arrow_batch_size(docs.sparkSession)
    sorted_docs = docs.orderBy(F.asc_nulls_last("doc_id"), F.xxhash64("text"))
    texts = sorted_docs.select(
        F.col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    write_partition = partial(
        _write_shard, store, encode or build_text_encoder(docs.sparkSession), layout
    )
    shards = texts.mapInArrow(write_partition, from_arrow_schema(_SHARD_SCHEMA))
    # The unpartitioned window is cheap because there is only one row per task.
    start = F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
    shards.withColumn("start", start).write.parquet(f"{store.uri}/manifest")


def read_tokens(
    spark: SparkSession,
    folder: str,
    ids_per_task: int = IDS_PER_TASK,
    file_system: FileSystem | None = None,
) -> DataFrame:
    """Read a store as ``doc_id``, ``start`` (the document's global token offset) and ``ids``."""
    store = ExecutorFolder(spark, folder, file_system)
    splits = (
        spark.read.parquet(f"{store.uri}/manifest")
        .withColumn("parts", F.floor(F.col("n_tokens") / ids_per_task) + 1)
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    )
    tasks = prevent_auto_broadcast(splits).repartition(max(1, splits.count()))
    return tasks.mapInArrow(
        partial(_read_parts, store), from_arrow_schema(_DOCUMENT_SCHEMA)
    )


class TokenShard:
    """Random-access shard reader that decompresses only the chunks in the requested range."""

    def __init__(self, file: BinaryIO):
        self._file = file
        file.seek(-struct.calcsize(_FOOTER_FORMAT), io.SEEK_END)
        *footer, magic = struct.unpack(_FOOTER_FORMAT, file.read())
        if magic != _MAGIC:
            raise ValueError("This is not a complete token shard")
        (
            index_offset,
            n_docs,
            n_doc_ids,
            self.n_tokens,
            self._chunk_ids,
            self._plane_bits,
        ) = footer
        self._planes = _ID_BITS // self._plane_bits
        n_chunks = -(-self.n_tokens // self._chunk_ids)
        file.seek(index_offset)
        self._index, self.bounds, doc_ids = (
            np.frombuffer(file.read(8 * count), "<i8").tolist()
            for count in (n_chunks * self._planes + 1, n_docs + 1, n_doc_ids)
        )
        self.doc_ids = doc_ids + [None] * (n_docs - n_doc_ids)
        self._unpacked = (None, None)

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in the shard-relative range ``[start, stop)``."""
        size = self._chunk_ids
        slices = [np.empty(0, ID_TYPE)]
        for offset in range(start - start % size, min(stop, self.n_tokens), size):
            slices.append(
                self._chunk(offset // size)[max(start - offset, 0) : stop - offset]
            )
        return np.concatenate(slices)

    def _chunk(self, chunk_index: int) -> np.ndarray:
        if self._unpacked[0] != chunk_index:
            offsets = self._index[
                chunk_index * self._planes : (chunk_index + 1) * self._planes + 1
            ]
            self._file.seek(offsets[0])
            frames = [
                zstandard.decompress(self._file.read(size)) for size in np.diff(offsets)
            ]
            planes = np.frombuffer(b"".join(frames), np.uint8).reshape(self._planes, -1)
            if self._plane_bits == 1:
                planes = np.packbits(
                    np.unpackbits(planes, axis=1), axis=0, bitorder="little"
                )
            ids = np.stack(list(planes), axis=1).view(ID_TYPE)[: self._chunk_ids, 0]
            self._unpacked = (
                chunk_index,
                ids[: self.n_tokens - chunk_index * self._chunk_ids],
            )
        return self._unpacked[1]


def _planes(chunk: bytes, plane_bits: int) -> np.ndarray:
    planes = np.frombuffer(chunk, np.uint8).reshape(-1, ID_TYPE.itemsize).T
    if plane_bits == 1:
        planes = np.packbits(np.unpackbits(planes, axis=0, bitorder="little"), axis=1)
    return np.ascontiguousarray(planes)


def _write_shard(
    folder: ExecutorFolder,
    encode: TextEncoder,
    layout: ChunkLayout,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write a partition to a shard named by partition id, so task retries are idempotent."""
    if (first_batch := next(batches, None)) is None:
        return
    doc_ids, token_counts = [], []

    def encode_batches() -> Iterator[bytes]:
        for batch in chain([first_batch], batches):
            doc_ids.extend(batch["doc_id"].drop_null().to_pylist())
            for texts in slice_texts(batch["text"]):
                encoded_docs = as_list(encode(texts))
                token_counts.extend(
                    len(ids) // ID_TYPE.itemsize for ids in encoded_docs
                )
                yield b"".join(encoded_docs)

    file_name = f"shard-{TaskContext.get().partitionId():010d}.tokens"
    compress = zstandard.ZstdCompressor(layout.level, write_checksum=True).compress
    with folder.create(file_name) as file:
        frame_sizes = [
            file.write(compress(plane))
            for chunk in _iter_chunks(encode_batches(), layout.ids * ID_TYPE.itemsize)
            for plane in _planes(chunk, layout.plane_bits)
        ]
        for section in (
            sizes_to_offsets(frame_sizes),
            sizes_to_offsets(token_counts),
            doc_ids,
        ):
            file.write(np.asarray(section, "<i8").tobytes())
        totals = (sum(frame_sizes), len(token_counts), len(doc_ids), sum(token_counts))
        file.write(
            struct.pack(_FOOTER_FORMAT, *totals, layout.ids, layout.plane_bits, _MAGIC)
        )
    yield pa.record_batch(
        [[file_name], [len(token_counts)], [sum(token_counts)]], schema=_SHARD_SCHEMA
    )


def _iter_chunks(stream: Iterator[bytes], size: int) -> Iterator[bytes]:
    """Split a stream into chunks of ``size`` bytes; the last may be shorter."""
    buffer = b""
    for data in stream:
        buffer += data
        aligned_end = len(buffer) - len(buffer) % size
        yield from (
            buffer[offset : offset + size] for offset in range(0, aligned_end, size)
        )
        buffer = buffer[aligned_end:]
    if buffer:
        yield buffer


def _read_parts(
    folder: ExecutorFolder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for split in batch.to_pylist():
            with folder.open(split["file"]) as file:
                yield from iter_record_batches(
                    _iter_documents(TokenShard(file), split), _DOCUMENT_SCHEMA, "ids"
                )


def _iter_documents(shard: TokenShard, split: dict) -> Iterator[dict]:
    doc_start, doc_stop = (
        (split["part"] + i) * split["n_documents"] // split["parts"] for i in (0, 1)
    )
    for index in range(doc_start, doc_stop):
        start, stop = shard.bounds[index : index + 2]
        ids = shard.read(start, stop).tobytes()
        yield {
            "doc_id": shard.doc_ids[index],
            "start": split["start"] + start,
            "ids": ids,
        }
