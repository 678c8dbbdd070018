"""Store token ids as length-delimited binary records, with an offset index for shuffled reads.

A folder contains shards in ascending ``doc_id`` order. All integers are little-endian.

    NAME.records   per document: uint64 length, uint32 length checksum,
                   payload (int64 doc_id, then uint16 or uint32 token ids), uint32 payload checksum
    NAME.index     per document: uint64 record offset, uint64 token count
    manifest/      Parquet, per shard: shard, name, id_bytes, records, tokens

Checksums are CRC-32, masked with a rotation and a constant so that data with embedded checksums
is still protected. Each task attempt writes to a unique file name, and only the attempt that
Spark commits is added to the manifest. Readers must ignore files not listed in the manifest.

Every row is written, including duplicates. Null text is treated as empty. A null ``doc_id`` sorts
first and is stored as the minimum int64, so that value also reads back as null.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, xxhash64

from ordertide.llm.batches import lengths_to_offsets, slice_by_size, iter_text_batches
from ordertide.llm.frames import valid_utf8_text
from ordertide.llm.tokenizing import (
    build_library_encoder,
    load_tokenizer,
    read_tokenizer,
)
from ordertide.operators.scan import with_prefix_aggregate
from ordertide.sources.filesystem import Location

_MANIFEST = "shard int, name string, id_bytes int, records long, tokens long"

_HEADER_BYTES = 12
_DOC_ID_BYTES = 8
_CHECKSUM_BYTES = 4
_OVERHEAD_BYTES = _HEADER_BYTES + _DOC_ID_BYTES + _CHECKSUM_BYTES
_MASK_DELTA = 0xA282EAD8
_NO_ID = -(2**63)


def write_records(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shards: int | None = None,
) -> None:
    """Tokenize each text, append ``end_id``, and write the records as shards.

    Args:
        folder: Output directory. Must be accessible to every executor through PyArrow and must
            not already contain a manifest.
        shards: Number of ``doc_id`` range partitions. Defaults to Spark's shuffle partitioning.
    """
    tokenizer_json = read_tokenizer(docs.sparkSession, tokenizer_file)
    if not 0 <= end_id < 2**31:
        raise ValueError("end_id must be a token id")
    max_token_id = max(end_id, *load_tokenizer(tokenizer_json).get_vocab().values())
    id_bytes = 2 if max_token_id < 2**16 else 4
    target = Location(docs.sparkSession, folder)
    target.make_folder()
    uri = target.absolute()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = iter_text_batches(batches)
        if (first := next(batches, None)) is not None:
            encoder = build_library_encoder(tokenizer_json)
            encoded = (
                (b["doc_id"], encoder.encode(b["text"]))
                for b in chain([first], batches)
            )
            yield _write_shard(uri, encoded, end_id, id_bytes)

    # Tiebreaker keys let a partition boundary split rows with the same id, or identical rows.
    keys = {"text_hash": xxhash64("text"), "origin": spark_partition_id()}
    df = docs.select(col("doc_id").cast("long"), valid_utf8_text()).withColumns(keys)
    sort_cols = ["doc_id", *keys]
    sharded = (
        df.repartitionByRange(shards, *sort_cols)
        if shards
        else df.repartitionByRange(*sort_cols)
    )
    sorted_df = sharded.sortWithinPartitions(*sort_cols).select("doc_id", "text")
    sorted_df.mapInArrow(write_partition, _MANIFEST).write.parquet(f"{uri}/manifest")


def read_records(spark: SparkSession, folder: str, packed: bool = False) -> DataFrame:
    """Read doc_id, ids and ``start`` (the global token offset). Corrupt data raises an error.

    Args:
        packed: Return the ids as binary (little-endian uint32 values) instead of an array.
    """
    uri = Location(spark, folder).absolute()

    def read_partition(manifest: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _fetch_documents(uri, _read_index_entries(uri, manifest), packed)

    return _read_manifest(spark, uri).mapInArrow(
        read_partition, _document_schema(packed)
    )


def read_shuffled(
    spark: SparkSession, folder: str, seed: int, packed: bool = False
) -> DataFrame:
    """Return the ``read_records`` rows in a seeded random order, shuffling only the index."""
    uri = Location(spark, folder).absolute()
    entries = _read_manifest(spark, uri).mapInArrow(
        lambda manifest: _read_index_entries(uri, manifest),
        "name string, id_bytes long, offset long, tokens long, start long",
    )
    shuffled = entries.orderBy(xxhash64(lit(seed), "start"))
    return shuffled.mapInArrow(
        lambda batches: _fetch_documents(uri, batches, packed), _document_schema(packed)
    )


def masked_checksum(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return struct.pack("<I", ((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF)


def frame_record(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join(
        [length, masked_checksum(length), payload, masked_checksum(payload)]
    )


def unframe_record(record: bytes) -> bytes:
    """Validate a record's length and checksums and return its payload."""
    payload = record[_HEADER_BYTES:-_CHECKSUM_BYTES]
    if frame_record(payload) != record:
        raise OSError("A record is damaged: its length or a checksum is wrong")
    return payload


def _write_shard(
    uri: str,
    encoded: Iterable[tuple[pa.Array, pa.ListArray]],
    end_id: int,
    id_bytes: int,
) -> pa.RecordBatch:
    """Stream a partition to its records and index files and return its manifest row."""
    shard_id = TaskContext.get().partitionId()
    name = f"shard-{shard_id:06d}-{uuid.uuid4().hex}"
    filesystem, path = _resolve_file_system(uri)
    end_token = end_id.to_bytes(id_bytes, "little")
    num_records = num_tokens = 0
    with (
        filesystem.open_output_stream(f"{path}/{name}.records") as data_file,
        filesystem.open_output_stream(f"{path}/{name}.index") as index_file,
    ):
        for doc_ids, ids in encoded:
            lengths = ids.value_lengths().to_numpy()
            token_arrays = np.split(
                ids.flatten().to_numpy().astype(f"<u{id_bytes}"), np.cumsum(lengths)
            )
            frames = [
                frame_record(struct.pack("<q", doc_id) + tokens.tobytes() + end_token)
                for doc_id, tokens in zip(
                    doc_ids.fill_null(_NO_ID).to_pylist(), token_arrays
                )
            ]
            offsets = (
                data_file.tell()
                + lengths_to_offsets(np.fromiter(map(len, frames), int))[:-1]
            )
            index_file.write(
                np.column_stack([offsets, lengths + 1]).astype("<u8").tobytes()
            )
            data_file.write(b"".join(frames))
            num_records, num_tokens = num_records + len(frames), num_tokens + int(
                lengths.sum()
            ) + len(frames)
    values = [
        pa.array([shard_id], pa.int32()),
        [name],
        pa.array([id_bytes], pa.int32()),
    ]
    return pa.record_batch(
        [*values, [num_records], [num_tokens]],
        ["shard", "name", "id_bytes", "records", "tokens"],
    )


def _read_manifest(spark: SparkSession, uri: str) -> DataFrame:
    """Read the manifest with one partition per shard, adding each shard's global token offset."""
    manifest = spark.read.schema(_MANIFEST).parquet(f"{uri}/manifest")
    num_shards = (manifest.agg(F.max("shard")).first()[0] or 0) + 1
    tokens, shard = col("tokens"), col("shard")
    with_offsets = with_prefix_aggregate(
        manifest, "start", F.sum, tokens, shard, (), num_shards.bit_length()
    )
    return with_offsets.fillna(0, "start").repartitionById(num_shards, shard)


def _read_index_entries(
    uri: str, manifest: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, path = _resolve_file_system(uri)
    for shard in chain.from_iterable(batch.to_pylist() for batch in manifest):
        start = shard["start"]
        with filesystem.open_input_file(f"{path}/{shard['name']}.index") as index_file:
            while block := index_file.read(2**20):
                offsets, token_counts = np.frombuffer(block, "<i8").reshape(-1, 2).T
                starts = start + lengths_to_offsets(token_counts)
                start = int(starts[-1])
                shard_cols = {
                    key: pa.repeat(shard[key], len(token_counts))
                    for key in ("name", "id_bytes")
                }
                record_cols = {
                    "offset": offsets,
                    "tokens": token_counts,
                    "start": starts[:-1],
                }
                yield pa.record_batch(shard_cols | record_cols)
        if start != shard["start"] + shard["tokens"]:
            raise OSError(f"The index of {shard['name']} is damaged")


def _document_schema(packed: bool) -> str:
    return f"doc_id long, start long, ids {'binary' if packed else 'array<int>'}"


def _fetch_documents(
    uri: str, entries: Iterable[pa.RecordBatch], packed: bool
) -> Iterator[pa.RecordBatch]:
    """Read the documents referenced by the index entries, preserving entry order."""
    for batch in entries:
        sizes = (
            _OVERHEAD_BYTES + batch["tokens"].to_numpy() * batch["id_bytes"].to_numpy()
        )
        for batch_slice in slice_by_size(sizes):
            entries_pdf = batch[batch_slice].to_pandas().assign(size=sizes[batch_slice])
            payloads = [b""] * len(entries_pdf)
            for name, group in entries_pdf.groupby("name"):
                ranges = group["offset"].to_numpy(), group["size"].to_numpy()
                for row_idx, record in zip(
                    group.index, _read_ranges(uri, name, *ranges)
                ):
                    payloads[row_idx] = unframe_record(record)
            doc_ids = np.array(
                [struct.unpack_from("<q", payload)[0] for payload in payloads]
            )
            ids = [
                np.frombuffer(payload, f"<u{id_bytes}", offset=_DOC_ID_BYTES).astype(
                    "<i4"
                )
                for payload, id_bytes in zip(payloads, entries_pdf["id_bytes"])
            ]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids, mask=doc_ids == _NO_ID),
                    "start": batch["start"][batch_slice],
                    "ids": pa.array(
                        [tokens.tobytes() for tokens in ids] if packed else ids
                    ),
                }
            )


def _read_ranges(
    uri: str, name: str, offsets: np.ndarray, sizes: np.ndarray
) -> list[bytes]:
    """Read byte ranges from a shard's records file, coalescing adjacent ranges into one read."""
    filesystem, path = _resolve_file_system(uri)
    gaps = np.flatnonzero(offsets[1:] != (offsets + sizes)[:-1]) + 1
    records = []
    with filesystem.open_input_file(f"{path}/{name}.records") as data_file:
        for run_offsets, run_sizes in zip(
            np.split(offsets, gaps), np.split(sizes, gaps)
        ):
            bounds = lengths_to_offsets(run_sizes).tolist()
            block = data_file.read_at(bounds[-1], run_offsets[0])
            records += [block[start:stop] for start, stop in zip(bounds, bounds[1:])]
    return records


def _resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else uri)
