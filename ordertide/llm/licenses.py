"""Licence detection by SHA-256 of canonicalized text, which ignores formatting differences.

Digests are looked up for the whole document (licence files), for each paragraph and line (embedded
notices), and for each span from the opening to the closing words of a licence's terms (terms
between a header and code). There is no fuzzy matching: a licence with one word changed, or one
that is only mentioned, is not reported.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_remove,
    array_sort,
    coalesce,
    col,
    collect_set,
    concat,
    get,
    inline_outer,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    split,
    struct,
    transform,
    trim,
    when,
)

from ordertide.llm.frames import text_or_empty
from ordertide.llm.known_licenses import (
    ALL_RIGHTS_RESERVED,
    CATEGORY_PATTERNS,
    TERMS_BOUNDARIES,
    TERMS_DIGESTS,
    iter_license_texts,
)
from ordertide.operators.lookup import join_lookup
from ordertide.workspace import materialize_parquet

# Spelling variants mapped to their canonical form, mostly from the SPDX matching guidelines.
SPELLING_VARIANTS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authorisation": "authorization",
    "authorised": "authorized",
    "centre": "center",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "gplv": "gpl v",
    "https": "http",
    "judgement": "judgment",
    "licence": "license",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "organisation": "organization",
    "per cent": "percent",
    "programme": "program",
    "share alike": "sharealike",
    "sub license": "sublicense",
    "whilst": "while",
    "wilful": "willful",
}

# Prefilter substrings that are unaffected by spelling normalization. If every known licence text
# contains one of them, so must any match.
LICENSE_KEYWORDS = ("licen", "under", "reserved", "warrant", "public")

SCOPES = ("document", "paragraph", "line")

_LINE_START_PATTERN = r"(?m)^[^\p{L}\p{N}\n\r©(]*+"
_COPYRIGHT_LINE_PATTERN = (
    _LINE_START_PATTERN
    + r"(?:copyright\h*(?:\(c\)|[©<\[{]|\d{4})|©|\(c\)\h*\d{4}).*"
    + r"(?:[^\p{L}\p{N}]*+all rights reserved)?"
)
# Without a copyright symbol or year, match only the first line: others may be wrapped sentences.
_BARE_COPYRIGHT_LINE_PATTERN = r"\A[^\p{L}\p{N}]*+copyright\h(?!holder|owner|notice).*"
# List numbers at the start of a line, or after a sentence in reflowed text.
_LIST_NUMBER_PATTERN = (
    _LINE_START_PATTERN
    + r"\(?\d{1,2}[.)](?=\h+\p{L})|[.:;](?<=\p{L}{2}.)\h+\(?\d{1,2}[.)](?=\s)"
)
# Articles and version number prefixes ("v", "version").
_STOPWORD_PATTERN = r"\b(?:the|an?) |\bv(?:ersion)? ?(?=\d)"
_BLANK_LINE_PATTERN = r"\n[^\p{L}\p{N}\n]*+\n"

# Clauses that contain the licensor's name, mapped to a generic replacement.
_LICENSOR_NAME_PATTERN = r"(?: [^ ]++){1,12}?"
_LICENSOR_REPLACEMENTS = {
    rf"neither names? of{_LICENSOR_NAME_PATTERN} nor names? of{_LICENSOR_NAME_PATTERN} may be used to": "no name may be used to",
    rf"names? of{_LICENSOR_NAME_PATTERN} may not be used to": "no name may be used to",
    rf"software is provided by{_LICENSOR_NAME_PATTERN} as is": "software is provided as is",
    rf"no event shall{_LICENSOR_NAME_PATTERN} be liable": "no event shall licensor be liable",
}
# Each match attempt stops at the next occurrence of its opening words, keeping the search linear.
_TERMS_PATTERN = "|".join(
    f"{first}(?:(?!{first}|{last}).)*+{last}"
    for first, last in TERMS_BOUNDARIES.items()
)


def canonicalize_text(text: Column) -> Column:
    """Normalize text to lowercase, single-spaced words with canonical spellings.

    Removes copyright lines, the licensor's name, list numbers, articles and punctuation.
    """
    strip_pattern = f"{_COPYRIGHT_LINE_PATTERN}|{_BARE_COPYRIGHT_LINE_PATTERN}|{_LIST_NUMBER_PATTERN}"
    text = regexp_replace(lower(text), strip_pattern, " ")
    text = regexp_replace(replace(text, lit("&"), lit(" and ")), r"[^\p{L}\p{N}]+", " ")
    for variant, canonical in SPELLING_VARIANTS.items():
        text = replace(text, lit(variant), lit(canonical))
    text = regexp_replace(text, _STOPWORD_PATTERN, "")
    for pattern, replacement in _LICENSOR_REPLACEMENTS.items():
        text = regexp_replace(text, pattern, replacement)
    return trim(text)


def extract_license_terms(canonical: Column) -> Column:
    """Extract the distinct spans of canonical text delimited by ``TERMS_BOUNDARIES``."""
    return array_distinct(regexp_extract_all(canonical, lit(_TERMS_PATTERN), 0))


def built_in_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in catalogue as ``license`` and ``text`` rows."""
    licenses, texts = zip(*iter_license_texts())
    return spark.createDataFrame(pa.table({"license": licenses, "text": texts}))


def read_license_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Read a catalogue from a folder with one file per licence, named by its identifier."""
    license_id = regexp_replace("_metadata.file_name", r"\.txt$", "").alias("license")
    return spark.read.text(folder, wholetext=True).select(
        license_id, col("value").alias("text")
    )


def scan_licenses(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Return one row per ``doc_id`` with license, category, licenses and matches.

    ``matches`` lists each detected licence with its match scope and digest. ``license`` is the
    most restrictive of ``licenses``, with ties going to the name that sorts last; any granted
    licence takes precedence over "All rights reserved". If nothing matches, as with null text,
    ``license`` is null and ``category`` is "none". Rows with the same id, including null, are
    aggregated together. Document text is never shuffled.

    Args:
        catalogue: ``license`` and ``text`` rows; defaults to the built-in catalogue. Its size is
            checked before broadcasting.
    """
    spark = docs.sparkSession
    canonical = col("form")
    known_digests = materialize_parquet(
        _built_in_digests(spark) if catalogue is None else _catalogue_digests(catalogue)
    )
    keywords = (
        LICENSE_KEYWORDS if known_digests.filter(~col("has_cue")).isEmpty() else ("",)
    )
    terms = when(
        col("scope") == "document",
        array_remove(extract_license_terms(canonical), canonical),
    )
    candidates = concat(array(canonical), coalesce(terms, array()))
    scope = when(col("inner") > 0, "terms").otherwise(col("scope"))
    passages = (
        docs.select("doc_id", lower(text_or_empty()).alias("text"))
        .select("doc_id", inline_outer(_candidate_passages(col("text"), keywords)))
        .select("doc_id", "scope", canonicalize_text(col("passage")).alias("form"))
        .select("doc_id", "scope", posexplode(candidates).alias("inner", "form"))
        .select("doc_id", scope.alias("scope"), sha2(canonical, 256).alias("digest"))
    )
    joined = join_lookup(
        passages, known_digests.drop("has_cue"), ["digest"], spread_by=["doc_id"]
    )

    license_id = col("license")
    match = when(license_id.isNotNull(), struct(license_id, "scope", "digest"))
    doc_matches = joined.groupBy("doc_id").agg(
        array_sort(collect_set(match)).alias("matches")
    )
    license_ids = array_distinct("matches.license")
    strictest = array_max(transform(license_ids, _restrictiveness_rank))
    category = get(lit(list(CATEGORY_PATTERNS)), strictest["category"])
    return doc_matches.select(
        "doc_id",
        strictest["license"].alias("license"),
        coalesce(category, lit("none")).alias("category"),
        license_ids.alias("licenses"),
        "matches",
    )


def _built_in_digests(spark: SparkSession) -> DataFrame:
    terms_table = pa.table(
        {"license": list(TERMS_DIGESTS), "digest": list(TERMS_DIGESTS.values())}
    )
    terms_digests = spark.createDataFrame(terms_table).withColumn("has_cue", lit(True))
    return _catalogue_digests(built_in_licenses(spark)).unionByName(terms_digests)


def _catalogue_digests(catalogue: DataFrame) -> DataFrame:
    """Hash and deduplicate canonical texts, keeping the licence identifier that sorts first."""
    canonicalized = catalogue.select(
        "license", canonicalize_text(col("text")).alias("form")
    )
    canonical = col("form")
    return (
        canonicalized.filter(col("license").isNotNull() & (canonical != ""))
        .groupBy(
            sha2(canonical, 256).alias("digest"),
            _contains_any(canonical, LICENSE_KEYWORDS).alias("has_cue"),
        )
        .agg(F.min("license").alias("license"))
    )


def _candidate_passages(text: Column, keywords: tuple[str, ...]) -> Column:
    """Return the document, paragraph and line passages that contain a prefilter keyword."""

    def build_scope_passages(scope: str, parts: Column) -> Column:
        candidates = array_distinct(
            F.filter(parts, lambda part: _contains_any(part, keywords))
        )
        scope_col = lit(scope).alias("scope")
        return transform(
            candidates, lambda part: struct(scope_col, part.alias("passage"))
        )

    parts = array(text), split(text, _BLANK_LINE_PATTERN), split(text, "\n")
    return when(
        _contains_any(text, keywords), concat(*map(build_scope_passages, SCOPES, parts))
    )


def _contains_any(text: Column, keywords: tuple[str, ...]) -> Column:
    return reduce(lambda a, b: a | b, (text.contains(keyword) for keyword in keywords))


def _restrictiveness_rank(name: Column) -> Column:
    """Return a sort key that orders licences by restrictiveness."""
    patterns = sorted(
        enumerate(CATEGORY_PATTERNS.values()), key=lambda entry: not entry[1]
    )
    category = coalesce(
        *(when(name.rlike(pattern), index) for index, pattern in patterns)
    )
    is_granted = (name != ALL_RIGHTS_RESERVED).alias("granted")
    return struct(is_granted, category.alias("category"), name.alias("license"))
