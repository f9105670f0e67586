"""Store token ids as length-delimited binary records, with an offset index for shuffled reads.

A dataset is a directory of shards and a ``manifest.json`` that lists them in order. All numbers are little-endian.

``<shard>.records`` has one record per document, framed as in TFRecord files::

    uint64 payload length | uint32 masked CRC-32C of the length | payload | uint32 masked CRC-32C of the payload
    payload: int64 doc_id | uint8 whether doc_id is set | uint8 bytes per id | the ids

``<shard>.index`` has three int64 per record: its byte offset, its size, and its token offset within the shard.
"""

from __future__ import annotations

import json
import struct
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderledger.files import HadoopPath
from orderledger.llm.arrays import RaggedArray, lengths_to_offsets, slices_by_size
from orderledger.llm.batches import (
    select_id_and_text,
    sort_with_text_hash,
    map_batches,
    cache_per_worker,
)
from orderledger.llm.checksums import masked_crc32c
from orderledger.llm.tokenizing import ID_TYPE, get_encoder_factory

MANIFEST_FILE = "manifest.json"
RECORD_SCHEMA = "record_no long, start long, doc_id long, n_tokens long, ids binary"
_INDEX_SCHEMA = "shard long, offset long, size long, record_no long, start long"
_LENGTH = "<Q"
_CHECKSUM = "<I"
_PAYLOAD_HEAD = "<q?B"
_PAYLOAD_SLICE = slice(
    struct.calcsize(_LENGTH) + struct.calcsize(_CHECKSUM), -struct.calcsize(_CHECKSUM)
)
_READ_BYTES = 2**20


def write_records(
    docs: DataFrame,
    output_dir: str,
    tokenizer_file: str | None = None,
    *,
    end_id: int = 0,
    shards: int | None = None,
) -> None:
    """Tokenize ``text``, append ``end_id``, and write one record per row of ``docs`` in ascending ``doc_id`` order.

    Each task streams one range partition into one shard; by default Spark chooses the number of partitions.
    Every task attempt uses a unique file name and the manifest is written last, so a lost executor or a cancelled
    job never commits a partial dataset. Raises ``FileExistsError`` if ``output_dir`` already has a manifest.

    A null or empty text produces a record of only ``end_id``, and long texts are never truncated. Null ids sort
    first. Rows with duplicate ids each get a record, ordered by text hash. Other columns are ignored, and empty
    input produces a dataset with no shards.
    """
    spark = docs.sparkSession
    target = HadoopPath(spark, output_dir)
    if (target / MANIFEST_FILE).exists():
        raise FileExistsError(f"{output_dir} already holds records")
    get_encoder = get_encoder_factory(spark, tokenizer_file, end_id)
    uri = target.uri

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        if (first_batch := next(batches, None)) is None:
            return
        fs, path = FileSystem.from_uri(uri)
        fs.create_dir(path)
        name = f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex[:12]}"
        n_records = n_tokens = 0
        with (
            fs.open_output_stream(f"{path}/{name}.records") as data_file,
            fs.open_output_stream(f"{path}/{name}.index") as index_file,
        ):
            for batch in chain([first_batch], batches):
                ids = get_encoder()(batch["text"])
                frames = _encode_frames(
                    [
                        _serialize_payload(doc_id, row)
                        for doc_id, row in zip(batch["doc_id"].to_pylist(), ids)
                    ]
                )
                offsets = data_file.tell() + lengths_to_offsets(
                    [len(frame) for frame in frames]
                )
                entries = np.column_stack(
                    [offsets[:-1], np.diff(offsets), n_tokens + ids.offsets[:-1]]
                )
                index_file.write(entries.astype("<i8").tobytes())
                data_file.write(b"".join(frames))
                n_records, n_tokens = n_records + len(ids), n_tokens + len(ids.values)
        yield [name], [n_records], [n_tokens]

    sorted_docs = sort_with_text_hash(
        select_id_and_text(docs), "doc_id", partitions=shards
    )
    shard_stats = map_batches(
        sorted_docs, write_shard, "name string, records long, tokens long"
    ).collect()
    manifest = {
        "end_id": end_id,
        "shards": [shard.asDict() for shard in sorted(shard_stats)],
    }
    (target / MANIFEST_FILE).create_text(json.dumps(manifest))


def read_records(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Read a dataset in stored order, one task per shard. A corrupt record raises ``OSError`` in its task.

    ``record_no`` is zero-based, ``start`` is the number of token ids in all earlier records, and ``ids`` holds the
    record's token ids as little-endian unsigned 32-bit integers.
    """
    get_dataset, shard_ids = _open(spark, dataset_dir)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for shard in _iter_ids(batches):
            offsets, sizes, record_nos, starts = get_dataset().index(shard)
            with get_dataset().open(shard, "records") as data_file:
                for rows in slices_by_size(sizes, _READ_BYTES):
                    block = np.frombuffer(
                        data_file.read_at(sizes[rows].sum(), offsets[rows.start]),
                        np.uint8,
                    )
                    frames = [
                        frame.tobytes()
                        for frame in RaggedArray.from_lengths(block, sizes[rows])
                    ]
                    yield _decode_frames(frames, record_nos[rows], starts[rows])

    return map_batches(shard_ids, read_shards, RECORD_SCHEMA)


def read_shuffled(spark: SparkSession, dataset_dir: str, seed: int = 0) -> DataFrame:
    """Return the rows of ``read_records`` in a random order determined only by ``seed`` and the record count.

    Only index entries are shuffled. Each task then fetches its records by offset.
    """
    get_dataset, shard_ids = _open(spark, dataset_dir)

    def read_index_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for shard in _iter_ids(batches):
            entries = get_dataset().index(shard)
            yield np.full(len(entries[0]), shard), *entries

    def fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            for rows in slices_by_size(batch["size"].to_numpy(), 8 * _READ_BYTES):
                shards, offsets, sizes, record_nos, starts = (
                    column[rows].to_numpy() for column in batch.columns
                )
                frames = [b""] * len(shards)
                for shard in np.unique(shards):
                    with get_dataset().open(shard, "records") as data_file:
                        for row in np.flatnonzero(shards == shard):
                            frames[row] = data_file.read_at(sizes[row], offsets[row])
                yield _decode_frames(frames, record_nos, starts)

    entries = map_batches(shard_ids, read_index_entries, _INDEX_SCHEMA)
    return map_batches(
        entries.orderBy(F.xxhash64(F.lit(seed), "record_no"), "record_no"),
        fetch_records,
        RECORD_SCHEMA,
    )


@dataclass(frozen=True)
class _RecordDataset:
    uri: str
    names: list[str]
    records_before: np.ndarray
    tokens_before: np.ndarray

    def open(self, shard: int, suffix: str) -> pa.NativeFile:
        fs, path = FileSystem.from_uri(self.uri)
        return fs.open_input_file(f"{path}/{self.names[shard]}.{suffix}")

    def index(self, shard: int) -> tuple[np.ndarray, ...]:
        """Return the byte offset, size, record number and global token offset of each record in a shard."""
        record_nos = np.arange(
            self.records_before[shard], self.records_before[shard + 1]
        )
        with self.open(shard, "index") as file:
            if file.size() != 3 * 8 * len(record_nos):
                raise OSError(f"the index of shard {self.names[shard]} is damaged")
            offsets, sizes, starts = np.frombuffer(file.read(), "<i8").reshape(-1, 3).T
        return offsets, sizes, record_nos, self.tokens_before[shard] + starts


def _open(
    spark: SparkSession, dataset_dir: str
) -> tuple[Callable[[], _RecordDataset], DataFrame]:
    location = HadoopPath(spark, dataset_dir)
    shards = json.loads((location / MANIFEST_FILE).read_text())["shards"]
    names, record_counts, token_counts = (
        [shard[key] for shard in shards] for key in ("name", "records", "tokens")
    )
    dataset = _RecordDataset(
        location.uri,
        names,
        lengths_to_offsets(record_counts),
        lengths_to_offsets(token_counts),
    )
    return cache_per_worker(spark, lambda: dataset), spark.range(
        len(shards), numPartitions=len(shards) or 1
    )


def _iter_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[int]:
    return (shard_id for batch in batches for shard_id in batch["id"].to_pylist())


def _serialize_payload(doc_id: int | None, ids: np.ndarray) -> bytes:
    return (
        struct.pack(_PAYLOAD_HEAD, doc_id or 0, doc_id is not None, ids.itemsize)
        + ids.tobytes()
    )


def _encode_frames(payloads: Sequence[bytes]) -> list[bytes]:
    lengths = [struct.pack(_LENGTH, len(payload)) for payload in payloads]
    return [
        b"".join(parts)
        for parts in zip(
            lengths, _pack_checksums(lengths), payloads, _pack_checksums(payloads)
        )
    ]


def _pack_checksums(messages: Sequence[bytes]) -> list[bytes]:
    return [struct.pack(_CHECKSUM, checksum) for checksum in masked_crc32c(messages)]


def _decode_frames(
    frames: Sequence[bytes], record_nos: np.ndarray, starts: np.ndarray
) -> Sequence:
    """Validate frame lengths and checksums, and decode the frames into the columns of ``RECORD_SCHEMA``."""
    payloads = [frame[_PAYLOAD_SLICE] for frame in frames]
    doc_ids, rows = [], []
    for record_no, payload, actual, expected in zip(
        record_nos, payloads, frames, _encode_frames(payloads)
    ):
        if actual != expected:
            raise OSError(
                f"record {record_no} is damaged: its length or a checksum doesn't match"
            )
        doc_id, has_id, bytes_per_id = struct.unpack_from(_PAYLOAD_HEAD, payload)
        doc_ids.append(doc_id if has_id else None)
        rows.append(
            np.frombuffer(
                payload, f"<u{bytes_per_id}", offset=struct.calcsize(_PAYLOAD_HEAD)
            )
        )
    ids = RaggedArray.from_lengths(
        np.concatenate(rows, dtype=ID_TYPE), [len(row) for row in rows]
    )
    return record_nos, starts, doc_ids, ids.lengths, ids.to_binary()
