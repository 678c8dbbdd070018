from collections import Counter

import pytest

import corpus_pipeline
from ordertide.llm.queries import WORD_TOKENIZER, read_table
from ordertide.workspace import materialize_parquet
from tests.compare import assert_rows
from tests.llm.made_up import load_reference_tokenizer
from tests.llm.test_simhash import find_close_pairs, reference_fingerprint
from tests.test_scale import with_transient_task_failures

pytestmark = pytest.mark.usefixtures("tokenizer_files")


def collect_stage_outputs(spark, docs, archive):
    """Return the input rows, followed by the output rows of each pipeline stage."""
    results = [docs.collect()]
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize_parquet(stage(spark, docs, archive))
        results.append(docs.collect())
    return results


@pytest.mark.parametrize("odd", [False, True])
def test_each_stage_produces_expected_output(spark, small_archive, odd_docs, odd):
    docs = read_table(spark, small_archive, "documents")
    if odd:
        docs = odd_docs.unionByName(docs, allowMissingColumns=True)
    raw, filtered, exact_deduped, near_deduped, mixed, encoded = collect_stage_outputs(
        spark, docs, small_archive
    )

    assert (
        set(raw) > set(filtered) > set(exact_deduped) >= set(near_deduped) > set(mixed)
    )
    labels = {
        r.doc_id: r.quality
        for r in read_table(spark, small_archive, "labels").collect()
    }
    label_counts = Counter(labels.get(row.doc_id) for row in filtered)
    assert label_counts[0] <= 3 and label_counts[1] >= 0.9 * sum(
        labels.get(row.doc_id) == 1 for row in raw
    )
    assert sorted(row.text or "" for row in exact_deduped) == sorted(
        {row.text or "" for row in filtered}
    )
    assert not find_close_pairs(
        [reference_fingerprint(row.text) for row in near_deduped], 2
    )
    assert 1 < max(Counter(mixed).values()) <= 3
    tokenizer = load_reference_tokenizer(WORD_TOKENIZER)
    expected_ids = [
        tokenizer.encode(row.text or "", add_special_tokens=False).ids for row in mixed
    ]
    assert_rows(
        encoded, [(row.doc_id, ids, len(ids)) for row, ids in zip(mixed, expected_ids)]
    )


@pytest.mark.parametrize("name", ["exact_dedup", "simhash_near_dedup", "source_mixing"])
def test_task_retries_do_not_change_stage_output(spark, small_archive, name):
    docs = read_table(spark, small_archive, "documents").repartition(4)
    stage = dict(corpus_pipeline.STAGES)[name]
    expected = stage(spark, docs, small_archive).collect()
    assert_rows(
        stage(spark, with_transient_task_failures(docs), small_archive), expected
    )


def test_empty_archive(spark, small_archive, tmp_path):
    for name in "documents", "labels":
        read_table(spark, small_archive, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (result.columns, result.collect()) == (["doc_id", "ids", "n_tokens"], [])
