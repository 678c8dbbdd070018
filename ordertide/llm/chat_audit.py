"""Parse formatted conversations to verify that no turn was lost, injected or masked incorrectly."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from ordertide.llm.chat_template import parse_turns, unescape

_SUMMARY_FIELDS = {
    "n_turns": pa.int64(),
    "turns_sha256": pa.string(),
    "loss_chars": pa.int64(),
    "loss_sha256": pa.string(),
    "formatted_chars": pa.int64(),
    "n_tokens": pa.int64(),
}
_RESULT_SCHEMA = pa.schema(
    {"conv_id": pa.int64(), "summary": pa.struct(_SUMMARY_FIELDS)}
)


def audit_conversations(formatted: DataFrame) -> DataFrame:
    """Compute per-conversation counts and digests from the output of ``format_conversations``.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_sha256``
    and ``loss_chars`` cover the unescaped text selected by the loss mask.

    Unsplit conversations are summarized before the shuffle. Hashing is sequential, so the pieces
    of a split conversation are shuffled to one partition and hashed in order, one at a time.
    """

    def summarize_unsplit(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (
                    {
                        "conv_id": row["conv_id"],
                        "summary": _summarize_conversation([row]),
                    }
                    if row["whole"]
                    else row
                )
                for row in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(
                rows, batch.schema.append(_RESULT_SCHEMA.field("summary"))
            )

    def summarize_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = chain.from_iterable(batch.to_pylist() for batch in batches)
        rows = (
            {
                "conv_id": conv_id,
                "summary": summary or _summarize_conversation(conv_pieces),
            }
            for (conv_id, summary), conv_pieces in groupby(
                pieces, itemgetter("conv_id", "summary")
            )
        )
        while batch_rows := list(islice(rows, 1000)):
            yield pa.RecordBatch.from_pylist(batch_rows, _RESULT_SCHEMA)

    result_schema = from_arrow_schema(_RESULT_SCHEMA)
    return (
        formatted.mapInArrow(
            summarize_unsplit, StructType([*formatted.schema, result_schema["summary"]])
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", asc_nulls_last("segment"), "piece")
        .mapInArrow(summarize_split, result_schema)
        .select("conv_id", "summary.*")
    )


def _summarize_conversation(pieces: Iterable[dict]) -> dict:
    turns_hash, loss_hash = sha256(), sha256()
    n_turns = loss_chars = formatted_chars = n_tokens = 0
    for piece in pieces:
        for role, text in parse_turns(piece["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in piece["loss_spans"]:
            loss_text = unescape(piece["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
        formatted_chars += len(piece["text"])
        n_tokens += piece["n_tokens"]
    return {
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
        "n_tokens": n_tokens,
    }
