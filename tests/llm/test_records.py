"""Test binary token records by reading them with the library and by parsing the raw files."""

import json
import random
import struct
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from orderledger.llm.checksums import crc32c
from orderledger.llm.records import read_records, read_shuffled, write_records
from tests.llm.brute_force import id_bytes, reference_token_ids
from tests.llm.corpus import EDGE_CASE_ROWS

ROWS_SORTED_BY_ID = sorted(EDGE_CASE_ROWS, key=lambda row: (row[0] is not None, row[0]))


def reference_crc32c(message):
    state = 0xFFFFFFFF
    for byte in message:
        state ^= byte
        for _ in range(8):
            state = state >> 1 ^ 0x82F63B78 * (state & 1)
    return state ^ 0xFFFFFFFF


def masked_crc32c(message):
    checksum = reference_crc32c(message)
    return struct.pack("<I", ((checksum >> 15 | checksum << 17) + 0xA282EAD8) % 2**32)


@pytest.fixture(scope="module")
def folder(odd_docs, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("records") / "data set")
    write_records(odd_docs, path, shards=3)
    return path


def test_crc32c_matches_reference():
    messages = [
        random.Random(length).randbytes(length) for length in (*range(40), 1000, 4097)
    ]
    assert crc32c(messages).tolist() == [
        reference_crc32c(message) for message in messages
    ]
    assert crc32c([b"123456789"]).tolist() == [0xE3069283]


def test_reads_records_in_id_order_with_token_offsets(spark, folder):
    expected, token_offset = [], 0
    for record_no, (doc_id, text, _) in enumerate(ROWS_SORTED_BY_ID):
        ids = [*reference_token_ids(text), 0]
        expected.append((record_no, token_offset, doc_id, len(ids), id_bytes(ids)))
        token_offset += len(ids)
    assert [tuple(row) for row in read_records(spark, folder).collect()] == expected


def test_files_match_documented_framing_and_index(folder):
    shards = json.loads(Path(folder, "manifest.json").read_text())["shards"]
    doc_ids = []
    for shard in shards:
        data, index = (
            Path(folder, f"{shard['name']}.{suffix}").read_bytes()
            for suffix in ("records", "index")
        )
        entries = list(struct.iter_unpack("<3q", index))
        assert sum(size for _, size, _ in entries) == len(data)
        for offset, size, _ in entries:
            length = struct.pack("<Q", size - 16)
            payload = data[offset + 12 : offset + size - 4]
            assert data[offset : offset + size] == length + masked_crc32c(
                length
            ) + payload + masked_crc32c(payload)
            doc_ids.append(struct.unpack_from("<q", payload)[0] if payload[8] else None)
    assert len(shards) == 3 and doc_ids == [row[0] for row in ROWS_SORTED_BY_ID]


def test_shuffled_reads_are_deterministic_permutations(spark, folder):
    first_read, same_seed_read, other_seed_read = (
        read_shuffled(spark, folder, seed).collect() for seed in (1, 1, 2)
    )
    assert first_read == same_seed_read != other_seed_read
    assert (
        sorted(first_read)
        == sorted(other_seed_read)
        == read_records(spark, folder).collect()
        != first_read
    )


@pytest.mark.parametrize(
    "position",
    [0, 9, 23, -1],
    ids=["length", "its checksum", "payload", "last checksum"],
)
def test_detects_corrupted_byte(spark, documents, tmp_path, position):
    write_records(documents(["some text"]), str(tmp_path))
    (file,) = tmp_path.glob("*.records")
    # Flip one bit to simulate corruption.
    data = bytearray(file.read_bytes())
    data[position] ^= 1
    file.write_bytes(data)
    with pytest.raises(PythonException, match="record 0 is damaged"):
        read_records(spark, str(tmp_path)).collect()


def test_ignores_files_from_failed_attempts_and_refuses_to_overwrite(
    spark, no_docs, tmp_path
):
    (tmp_path / "00000000-lost.records").write_bytes(b"cut off")
    write_records(no_docs, str(tmp_path))
    assert (
        read_records(spark, str(tmp_path)).collect()
        == read_shuffled(spark, str(tmp_path)).collect()
        == []
    )
    with pytest.raises(FileExistsError):
        write_records(no_docs, str(tmp_path))
