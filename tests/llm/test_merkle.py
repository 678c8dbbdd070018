import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from ordertide.llm import merkle
from ordertide.llm.merkle import (
    build_tree,
    compare_trees,
    compare_versions,
    compare_tree_columns,
    fingerprint_documents,
)
from tests.compare import assert_rows
from tests.llm.made_up import EDGE_CASE_ROWS, prose

texts = st.text("ab .!\n😀。", max_size=40)


def compare_texts(old, new):
    return compare_trees(build_tree(old), build_tree(new))


def extract_spans(text, spans):
    return [text[span["start"] : span["end"]] for span in spans]


@given(old=texts, new=texts)
def test_root_hash_reflects_equality_and_spans_cover_all_differences(old, new):
    assert (build_tree(old)[:16] == build_tree(new)[:16]) == (old == new)
    diff = compare_texts(old, new)
    removed = "".join(extract_spans(old, diff["removed"]))
    added = "".join(extract_spans(new, diff["added"]))
    assert sorted(old + added) == sorted(new + removed)
    assert diff["likeness"] == compare_texts(new, old)["likeness"]
    assert diff["likeness"] == 1 - len(removed + added) / max(len(old + new), 1)


def test_localizes_edit_to_sentence():
    old = "Title\n\nFirst 😀 one. Second one. Third one.\nLast line."
    new = "Title\n\nFirst 😀 one. Changed! Third one.\nA new line.\nLast line."
    diff = compare_texts(old, new)
    assert extract_spans(old, diff["removed"]) == ["Second one. "]
    assert extract_spans(new, diff["added"]) == ["Changed! ", "A new line.\n"]


@pytest.mark.parametrize("spaces", [True, False])
def test_localizes_edit_in_text_without_punctuation(spaces):
    ideographs = "".join(
        map(chr, random.Random(1).choices(range(0x4E00, 0x5600), k=20_000))
    )
    old = " ".join(re.findall(r"\w+", prose(1, 3000))) if spaces else ideographs
    new = f"{old[:9000]}X{old[9001:]}"
    diff = compare_texts(old, new)
    (span,) = diff["removed"]
    assert 8500 < span["start"] <= 9000 < span["end"] < 9500
    assert diff["added"] == [span]
    assert compare_texts(old, f"X{old}")["likeness"] > 0.98


def test_reports_edited_line_among_identical_lines():
    diff = compare_texts(
        "Same.\n\n" * 9, "Same.\n\n" * 3 + "Else.\n\n" + "Same.\n\n" * 5
    )
    assert diff["removed"] == diff["added"] == [{"start": 21, "end": 28}]


def test_edit_in_repeated_character_run_may_also_be_reported_at_run_end():
    diff = compare_texts("字" * 20_000, "字" * 9000 + "X" + "字" * 10_999)
    assert diff["added"][0]["start"] <= 9000 < diff["added"][0]["end"]
    assert diff["likeness"] > 0.97


def test_moved_paragraph_changes_root_hash_but_yields_empty_diff():
    assert build_tree("a\nb\n")[:16] != build_tree("b\na\n")[:16]
    assert compare_texts("a\nb\n", "b\na\n") == {
        "likeness": 1,
        "removed": [],
        "added": [],
    }


def test_skips_identical_subtrees(monkeypatch):
    text, calls = prose(1, 50_000), []
    original_nodes = merkle._nodes
    monkeypatch.setattr(
        merkle, "_nodes", lambda *args: calls.append(1) or original_nodes(*args)
    )
    assert compare_texts(text, "Inserted at the top.\n" + text)["added"] == [
        {"start": 0, "end": 21}
    ]
    assert len(calls) < 10


def test_fingerprints_edge_case_rows(odd_docs):
    expected = [
        (doc_id, build_tree(text or "")[:16].hex())
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert_rows(fingerprint_documents(odd_docs).drop("tree"), expected)


def test_replaces_invalid_utf8_bytes(spark):
    # Deliberately corrupt input: 0xFF is not a valid UTF-8 start byte.
    docs = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert fingerprint_documents(docs).first().tree == build_tree("a\ufffdb")


def test_compares_stored_trees_without_source_text(spark, odd_docs, tmp_path):
    fingerprint_documents(odd_docs).write.parquet(f"{tmp_path}/trees")
    tree = col("tree")
    null_tree = lit(None).cast("binary")
    result_df = spark.read.parquet(f"{tmp_path}/trees").select(
        "doc_id",
        compare_tree_columns(tree, tree)["likeness"],
        compare_tree_columns(tree, null_tree)["likeness"],
    )
    assert_rows(
        result_df,
        [(doc_id, 1.0, float(not text)) for doc_id, text, _ in EDGE_CASE_ROWS],
    )


def test_compares_version_columns_against_baseline(spark):
    schema = "n int, a string, b string, c string"
    versions_df = spark.createDataFrame([(7, "One. Two.", "One. Six.", None)], schema)
    row = compare_versions(versions_df, "a", ["b", "c"]).first()
    assert (row.n, row.a) == (7, build_tree("One. Two.")[:16].hex())
    assert (row.b.likeness, row.b.removed, row.b.added) == (
        1 - 8 / 18,
        [(5, 9)],
        [(5, 9)],
    )
    assert (row.c.likeness, row.c.fingerprint) == (0, build_tree("")[:16].hex())


def test_empty_input(no_docs):
    assert fingerprint_documents(no_docs).collect() == []
