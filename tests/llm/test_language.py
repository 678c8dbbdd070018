import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, trim

from ordertide.llm import language_model, queries
from ordertide.llm.language import identify_languages
from ordertide.llm.language_model import fit_language_model
from ordertide.llm.pages import extract_domain, extract_language_signals, extract_tld
from ordertide.operators.lookup import BROADCAST_LIMIT_KEY
from tests.compare import assert_rows
from tests.llm.made_up import EDGE_CASE_ROWS, EDGE_CASE_TEXTS

# All texts, hosts and pages in this module are synthetic.
SAMPLES = {
    "de": "der hund läuft über die straße und sucht nach einem großen knochen im garten ",
    "en": "the dog runs across the street and looks for a large bone within the garden ",
    "fr": "le chien traverse la rue et cherche un très grand os dans le jardin voisin ",
}
EVIDENCE_SCHEMA = "doc_id string, text string, declared string, host string"
CASES = [
    ("text wins", SAMPLES["en"] * 3, "fr", "shop.example.de", "en"),
    ("declared", "", "fr", None, "fr"),
    ("suffix", "2024", None, "unseen.example.at", "de"),
    ("host", None, None, "fr.many.example.com", "fr"),
    ("other host", None, None, "de.many.example.com", "de"),
    ("domain", None, None, "new.exemple.org", "fr"),
    ("unknown declaration", None, "xx", "www.exemple.org", "fr"),
    ("template default", None, "en", "de.many.example.com", "de"),
    ("nothing", " 12 ", None, None, "und"),
]
NEIGHBOURS = [
    *[(None, SAMPLES["fr"], "fr", "fr.many.example.com")] * 30,
    *[(None, SAMPLES["de"], "en", "de.many.example.com")] * 30,
    *[(None, SAMPLES["fr"], None, "www.exemple.org")] * 20,
    *[(None, SAMPLES["en"], "en", f"site{n}.org") for n in range(100)],
]


@pytest.fixture(scope="module")
def model(spark):
    rows = [*SAMPLES.items(), (None, "ignored"), ("en", None)]
    return fit_language_model(spark.createDataFrame(rows, "lang string, text string"))


@pytest.mark.parametrize("broadcast_limit", [2**27, 0])
def test_strongest_signal_determines_language(spark, configure, model, broadcast_limit):
    configure(BROADCAST_LIMIT_KEY, broadcast_limit)
    df = spark.createDataFrame(
        [case[:4] for case in CASES] + NEIGHBOURS, EVIDENCE_SCHEMA
    )
    predictions = identify_languages(df, model).collect()
    by_id = {row.doc_id: row for row in predictions if row.doc_id}
    assert len(predictions) == len(CASES + NEIGHBOURS)
    assert {doc_id: row.language for doc_id, row in by_id.items()} == {
        c[0]: c[4] for c in CASES
    }
    assert (
        by_id["text wins"].confidence
        > by_id["host"].confidence
        > by_id["domain"].confidence
    )
    assert (by_id["nothing"].confidence, by_id["host"].text_language) == (0, "und")


def test_row_is_excluded_from_its_own_host_prior(spark, model):
    rows = [
        ("alone", "le", None, "alone.example"),
        ("no host", "le", None, None),
        *NEIGHBOURS,
    ]
    predictions = identify_languages(
        spark.createDataFrame(rows, EVIDENCE_SCHEMA), model
    ).filter("doc_id IS NOT NULL")
    first, second = (row.confidence for row in predictions.collect())
    assert first == pytest.approx(second) and first < 1


def test_likelihoods_are_independent_of_batch_and_chunk_size(model, monkeypatch):
    texts = [text or "" for text in EDGE_CASE_TEXTS] + list(SAMPLES.values())
    unbatched_scores = np.vstack([model._score(pa.array([text])) for text in texts])
    monkeypatch.setattr(language_model, "_BYTES_PER_STEP", 7)
    assert np.allclose(model._score(pa.array(texts)), unbatched_scores)
    assert not unbatched_scores[:3].any()


def test_extracts_language_signals_from_url_and_html(spark):
    body = '<script>"</p>"</script><nav>menu</nav><!-- x --><p>d&eacute;j&agrave; 1 < 2<footer>end'
    meta = '<meta content="de" http-equiv="Content-Language"><nav>only a menu</nav>'
    pages = [
        (
            "HTTPS://me@WWW.Example.co.uk.:8080/a?b",
            f"<HTML class=x LANG='fr-CA'>{body}",
        ),
        ("blog.example.de/path", meta),
        ("http://192.0.2.1/", "<html data-lang=es>" + "<" * 5000),
        (None, None),
    ]
    signals = spark.createDataFrame(pages, "url string, html string").select(
        *extract_language_signals(col("url"), col("html"))
    )
    host = col("host")
    assert_rows(
        signals.select(
            trim("text"), "declared", host, extract_domain(host), extract_tld(host)
        ),
        [
            ("déjà 1 < 2", "fr", "www.example.co.uk", "example.co.uk", "uk"),
            ("only a menu", "de", "blog.example.de", "example.de", "de"),
            ("<" * 5000, None, "192.0.2.1", "192.0.2.1", ""),
            ("", None, None, None, None),
        ],
    )


def with_evidence_columns(docs):
    return docs.withColumns(
        {"declared": lit(None).cast("string"), "host": col("source")}
    )


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs, model):
    predictions = identify_languages(with_evidence_columns(odd_docs), model).collect()
    assert_rows([row[:1] for row in predictions], [row[:1] for row in EDGE_CASE_ROWS])
    assert all(0 <= row.confidence <= 1 and row.language for row in predictions)
    assert identify_languages(with_evidence_columns(no_docs), model).collect() == []


def test_language_is_undetermined_without_training_data(odd_docs, no_docs):
    empty_model = fit_language_model(no_docs.withColumn("lang", lit("en")))
    predictions = identify_languages(
        with_evidence_columns(odd_docs), empty_model
    ).collect()
    assert [(row.language, row.confidence) for row in predictions] == [
        ("und", 0)
    ] * len(EDGE_CASE_ROWS)


def test_held_out_accuracy(spark, sample_archive):
    predictions = queries.languages(spark, sample_archive)
    docs = queries.read_table(spark, sample_archive, "documents").filter(
        queries.held_out()
    )
    pages = predictions.filter("page_id IS NOT NULL").collect()
    assert (
        np.mean(
            [r.language == r.lang for r in predictions.join(docs, "doc_id").collect()]
        )
        > 0.98
    )
    assert (
        len(pages) == 250
        and np.mean([r.text_language == r.declared for r in pages]) > 0.98
    )
