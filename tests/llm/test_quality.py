import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from ordertide.llm import quality, queries
from ordertide.llm.additive_model import BoostingParams, fit_additive_model
from ordertide.llm.quality import drop_low_quality, fit_quality_model, score_quality
from ordertide.llm.text_features import FEATURES, extract_text_features
from tests.compare import assert_rows
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    make_documents,
    get_executed_plan,
    prose,
)

LABELS_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def model(spark, sample_archive):
    docs = queries.read_table(spark, sample_archive, "documents")
    return queries.fit_archive_quality_model(docs, sample_archive)


def test_features_match_hand_computed_values():
    features = dict(
        zip(
            FEATURES,
            extract_text_features(pa.array(["go go GO go 42!\nend.\nend."]))[0],
        )
    )
    assert features["log_words"] == pytest.approx(np.log(8))
    assert features["upper_case_share"] == pytest.approx(2 / 14)
    assert (
        features["letterless_word_share"]
        == features["repeated_phrase_share"]
        == pytest.approx(1 / 7)
    )
    assert features["top_word_share"] == pytest.approx(3 / 7)
    assert (
        features["stutter_share"]
        == features["repeated_word_share"]
        == pytest.approx(4 / 7)
    )
    assert (features["repeated_line_share"], features["unfinished_line_share"]) == (
        1 / 3,
        0,
    )


def test_features_are_independent_of_batching():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "a b",
        "a b",
        "a b a b a",
        prose(1, 500),
    ]
    unbatched = np.vstack([extract_text_features(pa.array([text])) for text in texts])
    assert np.array_equal(extract_text_features(pa.array(texts)), unbatched)
    assert not unbatched[0].any()


def test_learning_xor_requires_pairwise_interaction():
    features = np.random.default_rng(0).random((6000, 4))
    labels = ((features[:, 1] > 0.5) ^ (features[:, 3] > 0.5)).astype(int)

    def accuracy(fitted_model):
        return (
            (fitted_model.probabilities(features[4000:]) >= 0.5) == labels[4000:]
        ).mean()

    main_effects_model, pairwise_model = (
        fit_additive_model(features[:4000], labels[:4000], BoostingParams(pairs=n))
        for n in (0, 1)
    )
    assert (
        accuracy(main_effects_model) < 0.6
        and accuracy(pairwise_model) > 0.93
        and (1, 3) in pairwise_model.tables
    )


def test_held_out_accuracy(spark, sample_archive):
    scores = queries.quality_scores(spark, sample_archive)
    rows = scores.join(
        queries.read_table(spark, sample_archive, "labels"), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    for label in 0, 1:
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and row.quality == label
        ]
        assert np.mean(is_correct) >= 0.9


def test_held_out_labels_do_not_leak_into_training(
    spark, sample_archive, model, tmp_path
):
    labels = queries.read_table(spark, sample_archive, "labels")
    flipped = when(queries.held_out(), 1 - col("quality")).otherwise(col("quality"))
    labels.withColumn("quality", flipped).repartition(3).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs = queries.read_table(spark, sample_archive, "documents")
    retrained = queries.fit_archive_quality_model(docs, str(tmp_path))
    assert all(
        np.array_equal(table, retrained.tables[term])
        for term, table in model.tables.items()
    )


def test_edge_case_scores_depend_only_on_text(odd_docs, model):
    probabilities = model.probabilities(
        extract_text_features(pa.array([row[1] or "" for row in EDGE_CASE_ROWS]))
    )
    expected = [
        (row[0], p, int(p >= 0.5))
        for row, p in zip(EDGE_CASE_ROWS, probabilities.tolist())
    ]
    assert all(0 <= p <= 1 for p in probabilities)
    assert_rows(score_quality(odd_docs, model), expected)
    filtered_df = drop_low_quality(odd_docs, model)
    assert (
        filtered_df.columns == odd_docs.columns
        and "Exchange" not in get_executed_plan(filtered_df)
    )
    assert_rows(filtered_df.select("doc_id"), [row[:1] for row in expected if row[2]])


def test_training_sample_is_bounded_with_duplicate_ids(spark, monkeypatch):
    monkeypatch.setattr(
        quality, "fit_additive_model", lambda features, *_: len(features)
    )
    docs = make_documents(spark, [(n % 60, prose(n, 20)) for n in range(300)])
    labels = spark.createDataFrame([(n, n % 2) for n in range(60)], LABELS_SCHEMA)
    assert 10 <= fit_quality_model(docs, labels, max_training_rows=20) <= 20


def test_all_documents_pass_without_usable_labels(spark, odd_docs):
    labels = spark.createDataFrame(
        [(None, 0), (1, None), (2, 7), (12345, 0)], LABELS_SCHEMA
    )
    scores = score_quality(odd_docs, fit_quality_model(odd_docs, labels))
    assert {(row.score, row.predicted) for row in scores.collect()} == {(0.5, 1)}


def test_empty_input(no_docs, model):
    assert score_quality(no_docs, model).collect() == []
