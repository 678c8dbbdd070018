"""Format conversations as training text with a loss mask, attachment references and token counts.

Each input row is a turn with ``conv_id``, ``turn``, ``role`` and ``parts``: an array of structs
with a ``type`` and, depending on the type, ``text``, ``uri``, ``width``, ``height``, ``seconds`` or
``pages``.

Duplicate rows are kept as separate turns. Turns are ordered by ``turn`` (nulls last), then by role
and content. A null role, text or parts array is treated as empty. Rows with a null ``conv_id`` are
grouped into one conversation.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    make_valid_utf8,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ordertide.llm.batches import SLICE_BYTES, lengths_to_offsets, concat_list_ranges
from ordertide.llm.chat_template import ChatFormat, Flattener, typed_part
from ordertide.llm.frames import valid_utf8_text
from ordertide.llm.tokenizing import ChunkCache, build_library_encoder, read_tokenizer
from ordertide.operators.lookup import join_lookup
from ordertide.workspace import materialize_parquet

SEGMENT_TURNS = 4096
PIECE_CHARS = 2**24

_FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "segment": pa.int64(),
        "piece": pa.int64(),
        "whole": pa.bool_(),
        "n_turns": pa.int64(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "attachments": pa.list_(
            pa.struct(
                {
                    "kind": pa.string(),
                    "uri": pa.string(),
                    "start": pa.int64(),
                    "tokens": pa.int64(),
                }
            )
        ),
        "n_tokens": pa.int64(),
    }
)


def with_text_parts(turns: DataFrame) -> DataFrame:
    """Convert each turn's plain ``text`` column to a single-element ``parts`` array."""
    part = struct(lit("text").alias("type"), valid_utf8_text())
    return turns.select("conv_id", "turn", "role", array(part).alias("parts"))


def format_conversations(
    turns: DataFrame,
    tokenizer_file: str,
    chat_format: ChatFormat = ChatFormat(),
    segment_turns: int = SEGMENT_TURNS,
    piece_chars: int = PIECE_CHARS,
) -> DataFrame:
    """Apply the chat template to each conversation and count its tokens.

    A typical conversation produces one row with ``whole`` set to true. Very long conversations are
    split at turn boundaries to bound task and row sizes. To reassemble one, concatenate its texts
    ordered by ``segment`` (nulls last) and ``piece``.

    Args:
        segment_turns: size of the turn-number ranges that are formatted independently.
        piece_chars: soft limit on text length. A row ends after the turn that exceeds it.

    Returns:
        A DataFrame with conv_id, segment, piece, whole, n_turns, text, loss_spans, attachments and
        n_tokens. ``n_tokens`` counts attachment placeholders at their expanded size.
    """
    tokenizer_definition = read_tokenizer(turns.sparkSession, tokenizer_file)
    segmented_turns = turns.select(
        # Wrap the ID in a struct to make the join key null-safe.
        struct(col("conv_id").cast("long").alias("id")).alias("conversation"),
        expr(f"cast(turn AS long) div {segment_turns:d}").alias("segment"),
        "turn",
        make_valid_utf8(coalesce(col("role").cast("string"), lit(""))).alias("role"),
        "parts",
    )
    segment_counts = (
        segmented_turns.select("conversation", "segment")
        .distinct()
        .groupBy("conversation")
        .count()
    )
    split_conversations = materialize_parquet(segment_counts.where(col("count") > 1))

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sorted_turns = chain.from_iterable(batch.to_pylist() for batch in batches)
        encoder = None
        for pieces in _batch_pieces(_pieces(sorted_turns, chat_format, piece_chars)):
            encoder = encoder or build_library_encoder(tokenizer_definition)
            yield _to_record_batch(pieces, encoder)

    sort_keys: list[Column | str] = ["conversation", "segment", asc_nulls_last("turn")]
    return (
        join_lookup(
            segmented_turns, split_conversations, ["conversation"], spread_by=["turn"]
        )
        .repartition("conversation", "segment")
        .sortWithinPartitions(*sort_keys, "role", "parts")
        .select(
            "conversation.id",
            "segment",
            isnull("count").alias("uncut"),
            "role",
            "parts",
        )
        .mapInArrow(format_partition, from_arrow_schema(_FORMATTED_SCHEMA))
    )


Piece = tuple[dict, Flattener]  # (position in the conversation, formatted content)


def _pieces(
    sorted_turns: Iterable[dict], chat_format: ChatFormat, piece_chars: int
) -> Iterator[Piece]:
    by_segment = groupby(
        sorted_turns, lambda turn: (turn["id"], turn["segment"], turn["uncut"])
    )
    for (conv_id, segment, is_single_segment), turns in by_segment:
        position = {"conv_id": conv_id, "segment": segment}
        piece_index, flattener = 0, Flattener(chat_format)
        for turn in turns:
            if flattener.length > piece_chars:
                yield position | {"piece": piece_index, "whole": False}, flattener
                piece_index = piece_index + 1
                flattener = Flattener(chat_format)
            flattener.visit_turn(turn["role"], map(typed_part, turn["parts"] or []))
        yield position | {
            "piece": piece_index,
            "whole": is_single_segment and piece_index == 0,
        }, flattener


def _batch_pieces(pieces: Iterable[Piece]) -> Iterator[list[Piece]]:
    batch, batch_chars = [], 0
    for piece in pieces:
        batch.append(piece)
        batch_chars += piece[1].length
        if batch_chars >= SLICE_BYTES:
            yield batch
            batch, batch_chars = [], 0
    if batch:
        yield batch


def _to_record_batch(pieces: list[Piece], encoder: ChunkCache) -> pa.RecordBatch:
    piece_texts = [flattener.prose for _, flattener in pieces]
    token_ids = encoder.encode(
        pa.array(chain.from_iterable(piece_texts), pa.large_string())
    )
    token_counts = concat_list_ranges(
        token_ids, lengths_to_offsets(np.fromiter(map(len, piece_texts), int))
    ).value_lengths()
    rows = [
        {
            **position,
            "n_turns": flattener.turns,
            "text": flattener.text(),
            "loss_spans": flattener.loss_spans,
            "attachments": flattener.attachments,
            "n_tokens": flattener.fixed_tokens + token_count,
        }
        for (position, flattener), token_count in zip(pieces, token_counts.to_pylist())
    ]
    return pa.RecordBatch.from_pylist(rows, _FORMATTED_SCHEMA)
