import math
import re
from collections import Counter

import numpy as np
import pytest

from ordertide.llm import queries
from ordertide.llm.mixing import (
    MixConfig,
    compute_copy_counts,
    mix_sources,
    allocate_targets,
)
from ordertide.operators.lookup import BROADCAST_LIMIT_KEY
from tests.compare import assert_rows
from tests.llm.made_up import EDGE_CASE_ROWS, make_documents

# Skewed sources: one hot key and one tiny source. The names sort differently by code point than in UTF-16.
SOURCES = ["hot"] * 9 + ["Z"] * 3 + ["\uff5e"] * 4 + ["😀"] * 3 + [None] * 2 + ["tiny"]
ROWS = [(n, "word " * (1 + n * n % 97), SOURCES[n % len(SOURCES)]) for n in range(4000)]


@pytest.fixture(scope="module")
def copies(spark):
    return compute_copy_counts(
        make_documents(spark, ROWS), queries.MIX_CONFIG
    ).toPandas()


def group_by_source(pdf):
    return (group for _, group in pdf.groupby("source", dropna=False))


@pytest.mark.parametrize(
    ("share", "targets"), [(0.5, [30, 40, 30, 0]), (9, [330, 40, 30, 0])]
)
def test_redistributes_excess_from_capped_sources(spark, share, targets):
    rows = [(1.0, 165), (2.0, 20), (3.0, 15), (4.0, 0)]
    sources = spark.createDataFrame(rows, "weight double, source_size long")
    assert [
        row.target for row in allocate_targets(sources, share, max_copies=2).collect()
    ] == targets


def test_targets_follow_weights_in_code_point_order(copies):
    per_source = copies.fillna({"source": "null"}).groupby("source").first()
    assert per_source.target["tiny"] == 3 * per_source.source_size["tiny"]
    assert per_source.target.sum() == pytest.approx(copies["size"].sum())
    weights = (
        per_source.target[["Z", "hot", "\uff5e", "😀", "null"]] / per_source.target["Z"]
    )
    assert weights.tolist()[:4] == pytest.approx([1, 2, 1, 2])
    expected_null_target = 3 * min(
        per_source.target["Z"], per_source.source_size["null"]
    )
    assert per_source.target["null"] == pytest.approx(expected_null_target)


def test_rates_are_exponential_in_size_and_meet_targets(copies):
    for group in group_by_source(copies):
        assert (group.rate * group["size"]).sum() == pytest.approx(
            group.target.iloc[0], rel=1e-4
        )
        uncapped = group[group.rate < 3]
        tilts = (np.log(uncapped.rate) / uncapped["size"]).tolist()
        assert tilts == pytest.approx(tilts[:1] * len(tilts))


def test_copy_counts_round_rates_without_bias_and_approximate_targets(copies):
    assert copies.copies.between(np.floor(copies.rate), np.ceil(copies.rate)).all()
    for group in group_by_source(copies):
        assert (
            abs((group.copies * group["size"]).sum() - group.target.iloc[0])
            <= group["size"].max()
        )
    rounding_bias = (copies.copies - copies.rate).groupby(copies.rate % 1 > 0.5).mean()
    assert rounding_bias.abs().max() < 0.03


def test_copy_counts_are_independent_of_row_order_partitioning_and_join_strategy(
    spark, configure, copies
):
    configure(BROADCAST_LIMIT_KEY, 0)
    rerun_df = compute_copy_counts(
        make_documents(spark, ROWS[::-1]).repartition(5), queries.MIX_CONFIG
    )
    assert_rows(
        rerun_df.select("doc_id", "copies"),
        copies[["doc_id", "copies"]].values.tolist(),
    )


def test_edge_case_rows_are_replicated_unchanged(odd_docs):
    copy_counts = compute_copy_counts(odd_docs, queries.MIX_CONFIG).collect()
    sizes = [
        (row[0], len(re.findall(r"[^\x20\x09-\x0D]+", row[1] or "")))
        for row in EDGE_CASE_ROWS
    ]
    assert_rows([(row.doc_id, row.size) for row in copy_counts], sizes)
    assert all(row.copies == 1 for row in copy_counts if row.size == 0)
    mixed_df = mix_sources(odd_docs, queries.MIX_CONFIG)
    rows = mixed_df.collect()
    assert mixed_df.columns == odd_docs.columns and set(rows) <= set(odd_docs.collect())
    expected = Counter(row.doc_id for row in copy_counts for _ in range(row.copies))
    assert Counter(row.doc_id for row in rows) == expected


@pytest.mark.parametrize("share", [1e-6, 2.9999])
def test_rates_converge_for_extreme_shares(spark, share):
    docs = make_documents(spark, [(n, "w " * 10 ** (n % 6), "a") for n in range(18)])
    rows = compute_copy_counts(docs, MixConfig({"a": 1}, share=share)).collect()
    assert sum(row.rate * row.size for row in rows) == pytest.approx(
        rows[0].target, rel=1e-4
    )


def test_excludes_source_without_weight(spark):
    docs = make_documents(spark, [(1, "a b", "a"), (2, "c d", "b"), (3, "", "b")])
    assert [row.doc_id for row in mix_sources(docs, MixConfig({"a": 1})).collect()] == [
        1,
        1,
    ]


def test_rejects_nan_weight(odd_docs):
    with pytest.raises(ValueError, match="finite"):
        compute_copy_counts(odd_docs, MixConfig({"a": math.nan}))


def test_empty_input(no_docs):
    assert compute_copy_counts(no_docs, queries.MIX_CONFIG).collect() == []


def test_source_mix_query_approximates_every_target(spark, small_archive):
    mix = queries.source_mix(spark, small_archive).toPandas()
    assert len(mix) == 200 and (mix.taken <= 3 * mix["size"]).all()
    for group in group_by_source(mix):
        assert abs(group.taken.sum() - group.target.iloc[0]) <= group["size"].max() / 2
