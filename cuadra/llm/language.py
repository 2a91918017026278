"""Bayesian language identification that combines a document's text with its source metadata.

    posterior(language) ∝ P(text | language) · P(declared language | language) · P(language | host)

Each text's normalized likelihoods act as soft votes, which are aggregated over all rows to estimate
the last two factors. Priors are smoothed hierarchically: host towards domain, domain towards top-level
domain (TLD), and TLD towards the corpus distribution and the language of the TLD's country. To avoid
double counting, each level excludes the votes of the level below, and the host excludes the row's own.
The text likelihood dominates for long texts; metadata resolves short or ambiguous ones. Text is never shuffled.
"""

from collections.abc import Callable, Collection

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadra.llm.batches import as_lists, map_texts
from cuadra.llm.html_text import main_texts
from cuadra.llm.language_model import (
    UNDETERMINED,
    TrigramLanguageModel,
    parse_language_code,
)
from cuadra.llm.lookups import join_lookup, exclude_documents
from cuadra.operators.lineage import snapshot

# Weight, in documents, of the prior that each level inherits from its parent.
SMOOTHING_PSEUDOCOUNT = 10
# Prior probabilities that a declared language is correct, and that a country-code TLD uses its country's language.
DECLARED_LANGUAGE_WEIGHT = 0.8
COUNTRY_PRIOR_WEIGHT = 0.7
MIN_CONFIDENCE = 0.65

# Country-code TLDs with one clearly dominant language, keyed by that language.
COUNTRY_SUFFIXES = {
    "cs": "cz",
    "da": "dk",
    "de": "at de li",
    "el": "gr",
    "en": "au ie nz uk us",
    "es": "ar bo cl cr cu ec es gt mx pe py uy ve",
    "fi": "fi",
    "fr": "fr mc sn",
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
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]*)"
_DOMAIN_PATTERN = r"(?:^|\.)([^.]+(?:\.(?:ac|co|com|edu|gob|gov|net|org)(?=\.[a-z]{2}$))?\.[a-z][^.]*)$"
_LANGUAGE_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?\s(?:xml:)?lang\s*=\s*["']?([\w-]+)""",
    r"""(?i)<meta\b(?=[^<>]*(?:content-language|og:locale))[^<>]*?\scontent\s*=\s*["']?([\w-]+)""",
)


def detect_document_languages(
    documents: DataFrame,
    model: TrigramLanguageModel,
    source_col: str | None = "source",
    declared_lang_col: str | None = None,
) -> DataFrame:
    """Return `doc_id`, `lang`, `confidence` and `text_lang` (the text-only prediction) for each input row.

    `source_col` names a column of URLs, hosts or source names, and `declared_lang_col` a column of language
    tags. Null or unknown values in either are ignored. Texts that have no letters or match no language in
    the model are labelled `und`. Ties are broken alphabetically. Duplicate rows each count towards the priors.
    """
    return _detect_languages(
        documents,
        [F.col("doc_id")],
        F.col("text"),
        _optional_string_column(source_col),
        _optional_string_column(declared_lang_col),
        model,
    )


def detect_page_languages(pages: DataFrame, model: TrigramLanguageModel) -> DataFrame:
    """Detect each page's language from its main text, HTML markup and `url`.

    The output matches `detect_document_languages`, but is keyed by `page_id`.
    """
    declared_lang = F.coalesce(
        *(
            F.nullif(F.regexp_extract("html", pattern, 1), F.lit(""))
            for pattern in _LANGUAGE_DECLARATION_PATTERNS
        )
    )
    return _detect_languages(
        pages,
        [F.col("page_id")],
        F.col("html"),
        F.col("url"),
        declared_lang,
        model,
        main_texts,
    )


def is_accepted_language(
    allowed_languages: Collection[str] | None = None,
    min_confidence: float = MIN_CONFIDENCE,
) -> Column:
    """Return a predicate for predictions in `allowed_languages` (default: any known language) that meet `min_confidence`."""
    is_allowed = (
        F.col("lang") != UNDETERMINED
        if allowed_languages is None
        else F.col("lang").isin(list(allowed_languages))
    )
    return is_allowed & (F.col("confidence") >= min_confidence)


def filter_by_language(
    documents: DataFrame,
    model: TrigramLanguageModel,
    allowed_languages: Collection[str] | None = None,
    min_confidence: float = MIN_CONFIDENCE,
    source_col: str = "source",
) -> DataFrame:
    """Return the rows that satisfy `is_accepted_language`, with their columns unchanged."""
    hash_cols = ("text", source_col)
    keys = [F.col("doc_id"), F.xxhash64(*hash_cols).alias("text_hash")]
    predictions = _detect_languages(
        documents,
        keys,
        F.col("text"),
        F.col(source_col),
        _optional_string_column(None),
        model,
    )
    return exclude_documents(
        documents,
        predictions.filter(~is_accepted_language(allowed_languages, min_confidence)),
        hash_cols,
    )


def _optional_string_column(col_name: str | None) -> Column:
    return (F.col(col_name) if col_name else F.lit(None)).cast("string")


def _detect_languages(
    df: DataFrame,
    keys: list[Column],
    content: Column,
    source: Column,
    declared_lang: Column,
    model: TrigramLanguageModel,
    extract_texts: Callable[[pa.Array], pa.Array] = lambda texts: texts,
) -> DataFrame:
    languages = F.lit(list(model.languages))
    n_languages = len(model.languages)

    def compute_votes(contents: pa.Array) -> list:
        likelihoods, letter_counts = model.likelihoods(extract_texts(contents))
        votes = likelihoods * (letter_counts > 0)[:, None]
        return [
            as_lists(
                votes.astype(np.float32).ravel(),
                np.arange(len(votes) + 1) * n_languages,
            )
        ]

    inputs = df.select(
        F.struct(*keys).alias("keys"),
        F.coalesce(
            F.regexp_extract(F.lower(source), _HOST_PATTERN, 1), F.lit("")
        ).alias("host"),
        F.coalesce(
            F.array_position(languages, parse_language_code(declared_lang)), F.lit(0)
        )
        .cast("int")
        .alias("declared"),
        content.alias("text"),
    )
    evidence = snapshot(
        map_texts(
            inputs, ["keys", "host", "declared"], compute_votes, "votes array<float>"
        )
    )
    votes_by_declaration = np.zeros((n_languages + 1, n_languages))
    for row in _sum_votes(evidence, "declared", n_languages).collect():
        votes_by_declaration[row.declared] = row.votes
    corpus_prior = (votes_by_declaration.sum(axis=0) + 1) / (
        votes_by_declaration.sum() + n_languages
    )

    with_host_priors = join_lookup(
        evidence,
        _compute_host_priors(evidence, model.languages, corpus_prior),
        "host",
        "left",
    )
    prior = F.coalesce(
        _smooth_votes(F.col("host_votes"), F.col("votes"), F.col("domain_prior")),
        F.lit(corpus_prior.tolist()),
    )
    declaration_likelihood = F.lit(
        _estimate_declaration_likelihoods(votes_by_declaration).tolist()
    )[F.col("declared")]
    scored = with_host_priors.select(
        "keys",
        "votes",
        _multiply_arrays(
            F.col("votes"), _multiply_arrays(prior, declaration_likelihood)
        ).alias("joint"),
    )

    def argmax_language(scores_col: str) -> Column:
        top_language = F.element_at(
            languages, F.array_position(scores_col, F.array_max(scores_col)).cast("int")
        )
        return F.when(F.array_max(scores_col) > 0, top_language).otherwise(UNDETERMINED)

    confidence = F.coalesce(
        F.try_divide(F.array_max("joint"), _sum_array(F.col("joint"))), F.lit(0.0)
    )
    return scored.select(
        "keys.*",
        argmax_language("joint").alias("lang"),
        confidence.alias("confidence"),
        argmax_language("votes").alias("text_lang"),
    )


def _estimate_declaration_likelihoods(votes_by_declaration: np.ndarray) -> np.ndarray:
    """Estimate P(declared | language) from the corpus. Row 0 represents a missing declaration and is uninformative."""
    votes = votes_by_declaration[1:]
    prior = DECLARED_LANGUAGE_WEIGHT * np.eye(len(votes)) + (
        1 - DECLARED_LANGUAGE_WEIGHT
    ) / len(votes)
    return np.vstack(
        [
            np.ones(len(votes)),
            (votes + SMOOTHING_PSEUDOCOUNT * prior)
            / (votes.sum(axis=0) + SMOOTHING_PSEUDOCOUNT),
        ]
    )


def _compute_host_priors(
    evidence: DataFrame, languages: tuple[str, ...], corpus_prior: np.ndarray
) -> DataFrame:
    """Return each host's `host_votes` and a `domain_prior` estimated from the other hosts in its domain and TLD."""
    n_languages = len(languages)
    domain = F.coalesce(
        F.nullif(F.regexp_extract("host", _DOMAIN_PATTERN, 1), F.lit("")), F.col("host")
    )
    hosts = snapshot(
        _sum_votes(evidence.filter("host != ''"), "host", n_languages).withColumn(
            "domain", domain
        )
    )
    domains = _sum_votes(hosts, "domain", n_languages).withColumn(
        "suffix", F.regexp_extract("domain", r"\.([a-z][^.]*)$", 1)
    )
    suffixes = _sum_votes(domains, "suffix", n_languages).withColumnRenamed(
        "votes", "suffix_votes"
    )

    is_local = [
        F.col("suffix").isin(COUNTRY_SUFFIXES.get(code, "").split()).cast("double")
        for code in languages
    ]
    country_weight = COUNTRY_PRIOR_WEIGHT * F.array_max("is_local")
    base_prior = F.zip_with(
        "is_local",
        F.lit(corpus_prior.tolist()),
        lambda local_prob, corpus_prob: country_weight * local_prob
        + (1 - country_weight) * corpus_prob,
    )
    suffixes = (
        suffixes.withColumn("is_local", F.array(*is_local))
        .withColumn("expected", base_prior)
        .drop("is_local")
    )
    suffix_prior = _smooth_votes(
        F.col("suffix_votes"), F.col("votes"), F.col("expected")
    ).alias("suffix_prior")
    domains_with_suffix = join_lookup(domains, suffixes, "suffix")
    hosts_with_domain = join_lookup(
        hosts,
        domains_with_suffix.select(
            "domain", F.col("votes").alias("domain_votes"), suffix_prior
        ),
        "domain",
    )
    domain_prior = _smooth_votes(
        F.col("domain_votes"), F.col("votes"), F.col("suffix_prior")
    )
    return hosts_with_domain.select(
        "host", F.col("votes").alias("host_votes"), domain_prior.alias("domain_prior")
    )


def _sum_votes(df: DataFrame, key: str, n_languages: int) -> DataFrame:
    return df.groupBy(key).agg(
        F.array(*(F.sum(F.col("votes")[i]) for i in range(n_languages))).alias("votes")
    )


def _smooth_votes(votes: Column, own_votes: Column, prior: Column) -> Column:
    """Return the Dirichlet posterior mean of `votes` excluding `own_votes`, with `prior` weighted by `SMOOTHING_PSEUDOCOUNT`."""
    other_votes = F.zip_with(
        votes, own_votes, lambda vote, own_vote: F.greatest(vote - own_vote, F.lit(0.0))
    )
    counts = F.zip_with(
        other_votes, prior, lambda vote, prob: vote + SMOOTHING_PSEUDOCOUNT * prob
    )
    # Normalize in the finish function to compute the total once; a plain division would recompute it per language.
    return F.aggregate(
        counts,
        F.lit(0.0),
        _add,
        lambda total: F.transform(counts, lambda count: count / total),
    )


def _multiply_arrays(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda x, y: x * y)


def _sum_array(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), _add)


def _add(total: Column, value: Column) -> Column:
    return total + value
