import shutil
import struct
import zlib
from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import PythonException

from ordertide.llm import queries, records
from ordertide.llm.queries import BYTE_LEVEL_TOKENIZER
from ordertide.llm.records import (
    frame_record,
    read_records,
    read_shuffled,
    unframe_record,
    write_records,
)
from tests.compare import assert_rows
from tests.llm.made_up import EDGE_CASE_ROWS, make_documents, load_reference_tokenizer

pytestmark = pytest.mark.usefixtures("tokenizer_files")


@pytest.fixture(scope="module")
def folder(odd_docs, tmp_path_factory):
    path = tmp_path_factory.mktemp("token records")
    write_records(odd_docs, str(path), BYTE_LEVEL_TOKENIZER, end_id=2, shards=4)
    return path


def encode_rows(rows):
    tokenizer = load_reference_tokenizer(BYTE_LEVEL_TOKENIZER)
    return [
        (r[0], [*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 2])
        for r in rows
    ]


def test_frame_layout():
    # CRC-32 of "123456789" is 0xCBF43926; rotating it right by 15 bits gives 0x724D97E8.
    record = frame_record(b"123456789")
    assert record[:8] == struct.pack("<Q", 9) and record[12:21] == b"123456789"
    assert record[21:] == struct.pack("<I", (0x724D97E8 + 0xA282EAD8) % 2**32)


def test_detects_corruption_in_any_frame_byte():
    record = frame_record(b"payload")
    assert unframe_record(record) == b"payload"
    for offset in range(len(record)):
        with pytest.raises(OSError, match="damaged"):
            unframe_record(
                record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :]
            )


def test_edge_case_rows_round_trip_in_doc_id_order(spark, folder):
    rows = sorted(read_records(spark, str(folder)).collect(), key=lambda row: row.start)
    assert_rows([(row.doc_id, row.ids) for row in rows], encode_rows(EDGE_CASE_ROWS))
    doc_ids = [row.doc_id for row in rows]
    assert doc_ids == sorted(doc_ids, key=lambda n: (n is not None, n))
    assert [row.start for row in rows] == [
        0,
        *accumulate(len(row.ids) for row in rows[:-1]),
    ]


def test_shards_can_be_scanned_without_index(folder):
    shards = sorted(folder.glob("*.records"))
    assert len(shards) == 4
    for shard in shards:
        data, offsets = shard.read_bytes(), [0]
        while offsets[-1] < len(data):
            offsets.append(
                offsets[-1] + 16 + struct.unpack_from("<Q", data, offsets[-1])[0]
            )
        assert offsets.pop() == len(data)
        assert np.fromfile(shard.with_suffix(".index"), "<u8")[::2].tolist() == offsets


def test_shuffled_read_preserves_rows_and_is_deterministic_per_seed(spark, folder):
    first, same_seed, other_seed = (
        read_shuffled(spark, str(folder), seed).collect() for seed in (1, 1, 2)
    )
    assert first == same_seed != other_seed
    assert_rows(first, read_records(spark, str(folder)).collect())


@pytest.mark.parametrize("suffix", ["records", "index"])
def test_detects_truncated_file(spark, folder, tmp_path, suffix):
    copy_dir = shutil.copytree(folder, tmp_path / "copy")
    target_file = next(copy_dir.glob(f"*.{suffix}"))
    target_file.write_bytes(target_file.read_bytes()[:-16])
    with pytest.raises(PythonException, match="damaged"):
        read_records(spark, str(copy_dir)).collect()


def test_ignores_output_of_failed_task_attempts(spark, tmp_path, monkeypatch):
    write_shard = records._write_shard
    task_context = records.TaskContext

    def fail_once(*args):
        result = write_shard(*args)
        if task_context.get().attemptNumber() == 0:
            raise RuntimeError("lost")
        return result

    monkeypatch.setattr(records, "_write_shard", fail_once)
    rows = [(n, f"text {n}") for n in range(10)]
    write_records(
        make_documents(spark, rows),
        str(tmp_path),
        BYTE_LEVEL_TOKENIZER,
        end_id=2,
        shards=2,
    )
    assert len(list(tmp_path.glob("*.records"))) == 4
    assert_rows(read_records(spark, str(tmp_path)).drop("start"), encode_rows(rows))


def test_large_token_ids_use_four_bytes(spark, tmp_path):
    write_records(
        make_documents(spark, [(1, "a")]),
        str(tmp_path),
        BYTE_LEVEL_TOKENIZER,
        end_id=70_000,
    )
    assert_rows(read_records(spark, str(tmp_path)), [(1, 0, [64, 70_000])])


def test_empty_input(spark, no_docs, tmp_path):
    write_records(no_docs, str(tmp_path), BYTE_LEVEL_TOKENIZER, end_id=2)
    assert read_records(spark, str(tmp_path)).collect() == []


def test_token_records_query_matches_reference_tokenizer(spark, small_archive):
    docs = sorted(
        encode_rows(queries.read_table(spark, small_archive, "documents").collect())
    )
    starts = accumulate((len(ids) for _, ids in docs), initial=0)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for (doc_id, ids), start in zip(docs, starts)
    ]
    assert_rows(queries.token_records(spark, small_archive), expected)
