"""Language identification by Bayesian fusion of text, declared language and host signals.

    P(language | row) ~ P(text | language) * P(declared | language) * P(language | host)

The last two terms are estimated from the input, with each text's posterior acting as a soft vote.
A declaration that sites use regardless of their actual language therefore gets little weight.
Votes are smoothed hierarchically: host towards domain, domain towards TLD, and TLD towards the
corpus distribution and the country's language. Priors are leave-one-out: each level excludes the
votes of the child being smoothed, and each row excludes its own vote. As a result, long texts are
classified by content, while short or empty ones fall back on their markup and related pages.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    broadcast,
    coalesce,
    col,
    element_at,
    exp,
    greatest,
    lit,
    monotonically_increasing_id,
    struct,
    transform,
    when,
    zip_with,
)

from ordertide.llm.language_model import LanguageModel
from ordertide.llm.pages import extract_domain, extract_tld
from ordertide.operators.lookup import join_lookup
from ordertide.workspace import materialize_parquet

UNDETERMINED = "und"
# Prior strength, as a pseudo-count of votes.
PRIOR_VOTES = 5.0
# Prior probabilities that the declared language and the country-code TLD's language are correct.
DECLARATION_TRUST, SUFFIX_TRUST = 0.8, 0.7

# Country-code TLDs with a single dominant language.
COUNTRY_SUFFIXES = {
    "ar": "eg sa",
    "cs": "cz",
    "da": "dk",
    "de": "at de li",
    "el": "gr",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe uy ve",
    "fi": "fi",
    "fr": "fr mc",
    "hu": "hu",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ro": "ro",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "uk": "ua",
    "vi": "vn",
    "zh": "cn tw",
}


def identify_languages(
    df: DataFrame, model: LanguageModel, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return ``keys``, language, confidence, text_language, declared and host for each input row.

    ``df`` must have ``text``, ``declared`` and ``host``, as produced by
    ``extract_language_signals``. Null signals and declared languages unknown to the model are
    ignored. ``text_language`` is the prediction from the text alone. Rows with no evidence are
    labelled ``UNDETERMINED`` with confidence 0. Ties are broken alphabetically by language.
    Duplicate rows each contribute a vote. Texts are read once, and only their scores are
    materialized and joined.
    """
    if not model.languages:
        undetermined = lit(UNDETERMINED)
        default_columns = undetermined.alias("language"), lit(0.0).alias("confidence")
        return df.select(
            *keys,
            *default_columns,
            undetermined.alias("text_language"),
            "declared",
            "host",
        )

    language_codes = lit(list(model.languages))
    text_scores = model.log_likelihoods(col("text")).alias("text")
    scored = df.select(struct(*keys).alias("keys"), "declared", "host", text_scores)
    has_text = array_min("text") < 0
    evidence = materialize_parquet(
        scored.withColumns(
            {
                "row_no": monotonically_increasing_id(),
                "claim": coalesce(
                    array_position(language_codes, col("declared")), lit(0)
                ),
                "votes": _scale_to_total(
                    transform("text", exp), has_text.cast("double")
                ),
            }
        )
    )
    declared_likelihoods, corpus_prior = _declaration_likelihoods(
        evidence, len(model.languages)
    )
    host_votes = _aggregate_host_votes(evidence, model.languages, corpus_prior)

    leave_one_out_votes = _subtract_votes("host_votes")
    prior = zip_with(
        coalesce(leave_one_out_votes, lit(corpus_prior)),
        "claim_likelihood",
        lambda a, b: a * b,
    )
    joint = zip_with(
        prior, "text", lambda weight, log_likelihood: weight * exp(log_likelihood)
    )
    has_evidence = has_text | (col("claim") > 0) | col("host").isNotNull()

    def predict_language(scores_column: str, has_signal: Column) -> Column:
        argmax = array_position(scores_column, array_max(scores_column)).cast("int")
        return when(has_signal, element_at(language_codes, argmax)).otherwise(
            UNDETERMINED
        )

    return (
        join_lookup(evidence, host_votes, ["host"], spread_by=["row_no"])
        .join(broadcast(declared_likelihoods), "claim")
        .withColumn("posterior", _scale_to_total(joint, has_evidence.cast("double")))
        .select(
            "keys.*",
            predict_language("posterior", has_evidence).alias("language"),
            array_max("posterior").alias("confidence"),
            predict_language("text", has_text).alias("text_language"),
            "declared",
            "host",
        )
    )


def _declaration_likelihoods(
    evidence: DataFrame, num_languages: int
) -> tuple[DataFrame, np.ndarray]:
    """Estimate P(claim | language) for each claim, and the corpus language distribution.

    ``claim`` is the 1-based index of the declared language, or 0 if it is missing or unknown.
    """
    votes = np.zeros((num_languages + 1, num_languages))
    for row in evidence.groupBy("claim").agg(_sum_votes(num_languages)).collect():
        votes[row.claim] = row.votes
    prior = (
        DECLARATION_TRUST * np.eye(num_languages)
        + (1 - DECLARATION_TRUST) / num_languages
    )
    smoothed_votes = votes[1:] + PRIOR_VOTES * prior
    likelihoods = np.vstack(
        [np.ones(num_languages), smoothed_votes / smoothed_votes.sum(axis=0)]
    )
    table = pa.table(
        {"claim": np.arange(num_languages + 1), "claim_likelihood": list(likelihoods)}
    )
    corpus_votes = votes.sum(axis=0) + 1
    return (
        evidence.sparkSession.createDataFrame(table),
        corpus_votes / corpus_votes.sum(),
    )


def _aggregate_host_votes(
    evidence: DataFrame, languages: Sequence[str], corpus_prior: np.ndarray
) -> DataFrame:
    """Sum votes per host and add its hierarchical prior, pre-aggregating before each shuffle."""
    vote_sums = _sum_votes(len(languages))
    hosts = materialize_parquet(
        evidence.filter(col("host").isNotNull()).groupBy("host").agg(vote_sums)
    )
    hosts = hosts.withColumn("domain", extract_domain(col("host")))
    domains = materialize_parquet(hosts.groupBy("domain").agg(vote_sums))
    domains = domains.withColumn("suffix", extract_tld(col("domain")))

    def compute_tld_prior(language: str, corpus_share: float) -> Column:
        matches_tld = (
            col("suffix")
            .isin(COUNTRY_SUFFIXES.get(language, "").split())
            .cast("double")
        )
        return SUFFIX_TRUST * matches_tld + (1 - SUFFIX_TRUST) * corpus_share

    prior = _scale_to_total(
        array(*map(compute_tld_prior, languages, corpus_prior.tolist())),
        lit(PRIOR_VOTES),
    )
    suffixes = materialize_parquet(
        domains.groupBy("suffix").agg(vote_sums).withColumn("votes", _add_votes(prior))
    )
    domains = _add_parent_prior(domains, "domain", suffixes, "suffix")
    return _add_parent_prior(hosts, "host", domains, "domain").toDF(
        "host", "host_votes"
    )


def _add_parent_prior(
    children: DataFrame, child_key: str, parents: DataFrame, parent_key: str
) -> DataFrame:
    """Smooth each child's votes with a prior from its parent's votes, excluding the child's own."""
    joined = join_lookup(
        children, parents.toDF(parent_key, "above"), [parent_key], spread_by=[child_key]
    )
    prior = _scale_to_total(_subtract_votes("above"), lit(PRIOR_VOTES))
    return materialize_parquet(
        joined.select(child_key, _add_votes(prior).alias("votes"))
    )


def _sum_votes(num_languages: int) -> Column:
    return array(*(F.sum(col("votes")[i]) for i in range(num_languages))).alias("votes")


def _add_votes(prior: Column) -> Column:
    return zip_with("votes", prior, lambda votes, prior_votes: votes + prior_votes)


def _subtract_votes(total_column: str) -> Column:
    """Subtract ``votes`` from ``total_column``, clamping to stay positive despite rounding error."""
    return zip_with(
        total_column, "votes", lambda total, votes: greatest(total - votes, lit(1e-9))
    )


def _scale_to_total(values: Column, total: Column) -> Column:
    """Rescale an array of positive ``values`` so that it sums to ``total``."""
    return aggregate(
        values,
        lit(0.0),
        lambda acc, value: acc + value,
        lambda values_sum: transform(values, lambda value: value / values_sum * total),
    )
