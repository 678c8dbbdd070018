"""Merkle tree document fingerprints: equal roots mean equal texts, and subtrees locate edits.

Documents are split into sections, paragraphs and sentences, so edits can be located even within a
long paragraph. A paragraph is a line plus its trailing newlines. Sections use content-defined
chunking: they end at a blank line or at a paragraph selected by its checksum, so an insertion does
not shift other boundaries. Long sentences are chunked at word boundaries in the same way. Text is
not normalized, and null is treated as the empty string.

Trees are serialized to bytes in pre-order. Each node stores its digest, its text length in code
points and the byte size of its descendants. Comparing trees does not require the original texts.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lower, make_valid_utf8, substring
from pyspark.sql.pandas.types import from_arrow_type

from ordertide.llm.batches import map_texts

# Average number of paragraphs per section when there are no blank lines.
SECTION_PARAGRAPHS = 8
# Sentences over LONG_SENTENCE_CHARS code points are split into phrases. A phrase runs for
# MIN_PHRASE_CHARS, then for another PHRASE_WORDS words on average.
LONG_SENTENCE_CHARS = 256
MIN_PHRASE_CHARS = 24
PHRASE_WORDS = 8

Node = tuple[
    bytes, int, int, int, int
]  # digest, text span, byte span of its descendants

_DIGEST_BYTES = 16
_NODE_BYTES = 24
_NODE_LAYOUT = "<16sII"
_LEVELS = (b"document", b"section", b"paragraph", b"sentence")
_PARAGRAPH = re.compile(r"[^\n]+\n*|\n+")
_SENTENCE = re.compile(r"[^.!?。！？]+[.!?。！？]*\s*|[.!?。！？]+\s*")
# East Asian scripts start at U+2E80; each character from there on is treated as a word.
_WORD = re.compile(r"[^\s⺀-\U0010ffff]{1,64}\s*|\S\s*|\s+")
_SPANS = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_COMPARISON = pa.struct({"likeness": pa.float64(), "removed": _SPANS, "added": _SPANS})


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return doc_id, ``fingerprint`` (the root hash) and Merkle ``tree`` for each input row."""
    trees = docs.select("doc_id", build_merkle_tree(col("text")).alias("tree"))
    return trees.select("doc_id", root(col("tree")).alias("fingerprint"), "tree")


def compare_versions(rows: DataFrame, text: str, others: list[str]) -> DataFrame:
    """Replace text columns with fingerprints and diffs, preserving all other columns.

    ``text`` is replaced by its fingerprint. Each column in ``others`` is replaced by its diff
    against ``text`` (see ``compare_tree_columns``), plus its own ``fingerprint`` field. Trees are
    held in memory for only one row at a time.
    """
    version_type = pa.struct([*_COMPARISON, pa.field("fingerprint", pa.string())])
    result_type = pa.struct(
        {"fingerprint": pa.string(), "others": pa.list_(version_type)}
    )

    @arrow_udf(from_arrow_type(result_type))
    def compare(*texts: pa.Array) -> pa.Array:
        diffs = (
            _compare_text_versions(*(value.as_py() or "" for value in row))
            for row in zip(*texts)
        )
        return pa.array(diffs, result_type)

    texts = (make_valid_utf8(col(name).cast("string")) for name in [text, *others])
    diff_cols = {name: col(text)["others"][index] for index, name in enumerate(others)}
    return rows.withColumn(text, compare(*texts)).withColumns(
        {text: col(text)["fingerprint"], **diff_cols}
    )


def build_merkle_tree(text: Column) -> Column:
    def build_trees(texts: pa.Array) -> pa.Array:
        return pa.array(map(build_tree, texts.to_pylist()), pa.binary())

    return map_texts(build_trees, "binary", text)


def root(tree: Column) -> Column:
    """Return the root hash, or fingerprint, as 32 hexadecimal digits."""
    return lower(F.hex(substring(tree, 1, _DIGEST_BYTES)))


def compare_tree_columns(old_tree: Column, new_tree: Column) -> Column:
    """Return a struct of ``likeness``, ``removed`` and ``added`` from ``compare_trees``.

    A null tree is treated as the tree of the empty string.
    """

    @arrow_udf(from_arrow_type(_COMPARISON))
    def compare(old: pa.Array, new: pa.Array) -> pa.Array:
        empty = build_tree("")
        diffs = (
            compare_trees(a.as_py() or empty, b.as_py() or empty)
            for a, b in zip(old, new)
        )
        return pa.array(diffs, _COMPARISON)

    return compare(old_tree, new_tree)


def build_tree(text: str, level: int = 0) -> bytes:
    """Build the serialized Merkle tree for ``text``.

    Hashes are domain-separated by level name, so a text cannot collide with a list of digests.
    """
    if level == len(_LEVELS) - 1:
        content, descendants = text.encode(), b""
    else:
        split = (_split_sections, _PARAGRAPH.findall, _split_sentences)[level]
        children = [build_tree(part, level + 1) for part in split(text)]
        content = b"".join([child[:_DIGEST_BYTES] for child in children])
        descendants = b"".join(children)
    digest = blake2b(content, digest_size=_DIGEST_BYTES, person=_LEVELS[level]).digest()
    return struct.pack(_NODE_LAYOUT, digest, len(text), len(descendants)) + descendants


def compare_trees(old: bytes, new: bytes) -> dict:
    """Diff two trees level by level, descending only into unmatched subtrees.

    Returns the code point spans ``removed`` from the old text and ``added`` to the new one, and
    ``likeness``, the fraction of both texts outside those spans (1 if both are empty). Moved
    content does not count as an edit, so texts with different roots can have a ``likeness`` of 1.
    """
    removed, added = _nodes(old, 0, 0, len(old)), _nodes(new, 0, 0, len(new))
    total_length = removed[0][2] + added[0][2]
    for level in range(len(_LEVELS)):
        if level:
            removed, added = _get_children(old, removed), _get_children(new, added)
        removed, added = _trim_common_ends(removed, added)
        removed, added = _find_unmatched_nodes(removed, added), _find_unmatched_nodes(
            added, removed
        )
    edited_length = sum(end - start for _, start, end, _, _ in removed + added)
    similarity = 1 - edited_length / (total_length or 1)
    return {
        "likeness": similarity,
        "removed": _nodes_to_spans(removed),
        "added": _nodes_to_spans(added),
    }


def _compare_text_versions(text: str, *others: str) -> dict:
    def get_fingerprint(tree: bytes) -> dict:
        return {"fingerprint": tree[:_DIGEST_BYTES].hex()}

    old = build_tree(text)
    diffs = [
        compare_trees(old, new) | get_fingerprint(new)
        for new in map(build_tree, others)
    ]
    return get_fingerprint(old) | {"others": diffs}


def _split_sections(text: str) -> list[str]:
    sections, start, end = [], 0, 0
    for paragraph in _PARAGRAPH.findall(text):
        end += len(paragraph)
        is_boundary = zlib.crc32(paragraph.encode()) % SECTION_PARAGRAPHS == 0
        if is_boundary or paragraph.endswith("\n\n") or end == len(text):
            sections.append(text[start:end])
            start = end
    return sections


def _split_sentences(paragraph: str) -> Iterator[str]:
    for sentence in _SENTENCE.findall(paragraph):
        yield from (
            _split_phrases(sentence)
            if len(sentence) > LONG_SENTENCE_CHARS
            else (sentence,)
        )


def _split_phrases(sentence: str) -> Iterator[str]:
    start = end = 0
    for word in _WORD.findall(sentence):
        end += len(word)
        is_boundary = (
            end - start >= MIN_PHRASE_CHARS
            and zlib.crc32(word.encode()) % PHRASE_WORDS == 0
        )
        if is_boundary or end - start >= LONG_SENTENCE_CHARS or end == len(sentence):
            yield sentence[start:end]
            start = end


def _nodes(tree: bytes, start: int, offset: int, stop: int) -> list[Node]:
    """Deserialize the sibling nodes in ``tree[offset:stop]``, whose text begins at ``start``."""
    nodes = []
    while offset < stop:
        digest, length, size = struct.unpack_from(_NODE_LAYOUT, tree, offset)
        offset += _NODE_BYTES + size
        nodes.append((digest, start, start + length, offset - size, offset))
        start += length
    return nodes


def _get_children(tree: bytes, parents: list[Node]) -> list[Node]:
    return [
        node
        for _, start, _, *byte_span in parents
        for node in _nodes(tree, start, *byte_span)
    ]


def _trim_common_ends(
    old: list[Node], new: list[Node]
) -> tuple[list[Node], list[Node]]:
    """Trim the common prefix and suffix, so an edit among duplicate nodes is located correctly."""
    head = 0
    tail = 0
    max_common = min(len(old), len(new))
    while head < max_common and old[head][0] == new[head][0]:
        head += 1
    while head + tail < max_common and old[-1 - tail][0] == new[-1 - tail][0]:
        tail += 1
    return old[head : len(old) - tail], new[head : len(new) - tail]


def _find_unmatched_nodes(nodes: list[Node], others: list[Node]) -> list[Node]:
    """Return the multiset difference of ``nodes`` minus ``others``, compared by digest."""
    remaining_counts = Counter([node[0] for node in others])
    unmatched = []
    for node in nodes:
        if remaining_counts.get(node[0]):
            remaining_counts[node[0]] -= 1
        else:
            unmatched.append(node)
    return unmatched


def _nodes_to_spans(nodes: list[Node]) -> list[dict[str, int]]:
    spans: list[dict[str, int]] = []
    for _, start, end, _, _ in nodes:
        if spans and spans[-1]["end"] == start:
            spans[-1]["end"] = end
        else:
            spans.append({"start": start, "end": end})
    return spans
