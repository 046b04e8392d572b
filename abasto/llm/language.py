"""Bayesian language identification from text content and source metadata.

A language's posterior is proportional to the product of three terms: the likelihood of the text,
the likelihood of the language declared in the markup, and a prior for the text's host. Priors are
smoothed hierarchically: host towards domain, domain towards domain suffix, and suffix towards the
whole corpus. The text likelihood dominates for long texts; short ones rely more on the metadata.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    btrim,
    coalesce,
    col,
    lit,
    nullif,
    regexp_extract,
    substring_index,
    trim,
    when,
)

from abasto.errors import InputError
from abasto.llm.arrays import list_array_to_matrix, list_sums, matrix_to_list_array
from abasto.llm.batches import map_text_slices, sum_over_tasks, iter_text_slices
from abasto.llm.tables import deduplicate_by_key
from abasto.llm.words import is_between, encode_texts
from abasto.operators.skew import join_lookup
from abasto.session import checkpoint

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Country-code TLDs with one dominant language. Used only to seed the suffix-level prior.
COUNTRY_SUFFIXES = {
    "de": "at de",
    "en": "au ie nz uk us",
    "es": "ar bo cl ec es mx pe uy ve",
    "fr": "fr",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn tw",
}

_TRIGRAM_BITS = 16
# Knuth's multiplicative hash constant for 32-bit integers.
_HASH_MULTIPLIER = np.uint32(2654435761)
# Fraction of a text's trigrams modelled as uniform noise, such as names and codes.
_NOISE_RATE = 0.05
# Each byte is part of three trigrams, so their likelihoods count it three times.
_TRIGRAM_OVERLAP = 3
# Smoothing strength: the weight of the parent level or initial prior, as a number of texts.
_PRIOR_PSEUDOCOUNT = 10.0
_DECLARED_ACCURACY = 0.9
_HOST_LEVELS = ("suffix", "domain", "host")

_HOST_PATTERN = r"^(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/:?#]*)"
_SUFFIX_PATTERN = r"(?:(?:ac|co|com|edu|gob|gov|net|org)\.[a-z]{2}|[^.]+)$"
_DECLARATION_PATTERNS = (
    r"""(?i)<html(?=\s)[^<>]*?\s(?:xml:)?lang\s*=\s*["']?\s*([a-z]+)""",
    r"""(?i)<meta(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?\s*([a-z]+)""",
)


@dataclass(frozen=True)
class TextModel:
    """Per-language log-likelihood ratios of hashed byte trigrams against a uniform baseline."""

    languages: tuple[str, ...]
    log_ratios: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return log-likelihoods per language (``und`` last) and a mask of texts with letters."""
        trigrams, offsets = _hash_trigrams(texts)
        sums = [list_sums(ratios.take(trigrams), offsets) for ratios in self.log_ratios]
        likelihoods = np.column_stack([*sums, np.zeros(len(texts))]) / _TRIGRAM_OVERLAP
        return likelihoods, np.maximum.reduceat(trigrams, offsets[:-1]) > 0


def parse_language_code(tag: Column) -> Column:
    """Return the lowercase language code of a tag such as ``en-GB``, or null if there is none."""
    return nullif(regexp_extract(F.lower(tag), r"^\s*([a-z]+)", 1), lit(""))


def extract_declared_language(html: Column) -> Column:
    """Extract the language from ``<html lang>``, falling back to the Content-Language meta tag."""
    return coalesce(
        *(
            parse_language_code(regexp_extract(html, pattern, 1))
            for pattern in _DECLARATION_PATTERNS
        )
    )


def fit_text_model(labelled: DataFrame) -> TextModel:
    """Fit a model from the trigram counts of ``text`` per ``lang``, ignoring unlabelled rows."""
    labelled = labelled.select(parse_language_code(col("lang")).alias("lang"), "text")
    labelled = labelled.filter(col("lang") != UNDETERMINED)
    language_rows = (
        labelled.select("lang").distinct().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(language_rows) > MAX_LANGUAGES:
        raise InputError(f"The column lang names over {MAX_LANGUAGES} languages")
    languages = tuple(row.lang for row in language_rows)

    def count_trigrams(counts: np.ndarray, batches: Iterator[pa.RecordBatch]) -> None:
        for batch in iter_text_slices(batches):
            labels = batch["lang"].to_numpy(zero_copy_only=False)
            for language in set(labels):
                trigrams, _ = _hash_trigrams(batch["text"].filter(labels == language))
                batch_counts = np.bincount(trigrams, minlength=counts.shape[1])
                counts[languages.index(language)] += batch_counts

    counts = sum_over_tasks(
        labelled, count_trigrams, (len(languages), 2**_TRIGRAM_BITS), np.int64
    )
    counts[:, 0] = 0
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    log_ratios = np.log(
        (1 - _NOISE_RATE) * frequencies * counts.shape[1] + _NOISE_RATE
    ).astype(np.float32)
    log_ratios[:, 0] = 0
    return TextModel(languages, log_ratios)


def identify_languages(
    texts: DataFrame, model: TextModel, key: str = "doc_id", min_confidence: float = 0.5
) -> DataFrame:
    """Predict each row's language from its ``text``, ``url`` (or host) and ``declared`` language.

    Returns ``key``, the most likely ``language``, its posterior ``confidence``, ``text_language``
    (the prediction from the text alone) and ``accepted`` (whether the language is one of the
    model's and meets ``min_confidence``). Text that has no letters or matches no language is
    labelled ``und``. Ties are broken alphabetically.

    Priors and the reliability of declarations are estimated from the text-only posteriors, and each
    text is excluded from its own prior (leave-one-out). A null URL or declaration contributes no
    evidence. Rows with a null key are dropped, keys are deduplicated, and empty input gives an
    empty result.
    """
    labels = [*model.languages, UNDETERMINED]
    evidence = checkpoint(
        _compute_evidence(
            deduplicate_by_key(texts, key, "text", "url", "declared"), key, model
        )
    )
    posterior_sums = array(
        *(F.sum(col("beliefs")[index]) for index in range(len(labels)))
    )

    declaration_counts = np.zeros((len(labels) + 1, len(labels)))
    for declared, soft_counts in (
        evidence.groupBy("declared").agg(posterior_sums).collect()
    ):
        declaration_counts[declared] = soft_counts
    corpus_prior = _normalize(declaration_counts.sum(axis=0) + 1)
    declaration_log_likelihoods = _declaration_log_likelihoods(declaration_counts[:-1])

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            text_log_likelihoods = list_array_to_matrix(batch["log_likelihoods"])
            log_priors = np.log(_compute_host_priors(batch, corpus_prior))
            posteriors = _softmax(
                text_log_likelihoods
                + declaration_log_likelihoods[batch["declared"].to_numpy()]
                + log_priors
            )
            is_blank = ~list_array_to_matrix(batch["beliefs"]).any(axis=1)
            posteriors[is_blank] = np.arange(len(labels)) == len(labels) - 1
            text_predictions = np.where(
                is_blank, len(labels) - 1, text_log_likelihoods.argmax(axis=1)
            )
            yield pa.record_batch(
                {
                    key: batch[key],
                    "language": pa.array(labels).take(posteriors.argmax(axis=1)),
                    "confidence": posteriors.max(axis=1),
                    "text_language": pa.array(labels).take(text_predictions),
                }
            )

    result_schema = "language string, confidence double, text_language string"
    enriched = join_lookup(
        evidence, _aggregate_host_posteriors(evidence, posterior_sums), ["host"]
    )
    predictions = enriched.mapInArrow(
        predict_batches, f"{texts.select(key).schema.toDDL()}, {result_schema}"
    )
    is_known = col("language") != UNDETERMINED
    return predictions.withColumn(
        "accepted", is_known & (col("confidence") >= min_confidence)
    )


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the trigram centred on each byte (0 for non-letters) and text offsets."""
    data, offsets = encode_texts(texts)
    lower = data | (data < 128).view(np.uint8) * np.uint8(32)
    is_letter = is_between(lower, "a", "z") | (data >= 128)
    letters = (lower * is_letter).astype(np.uint32)
    codes = letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]
    trigrams = np.zeros(len(data), np.intp)
    trigrams[1:-1] = (codes * _HASH_MULTIPLIER >> 32 - _TRIGRAM_BITS) * is_letter[1:-1]
    return trigrams, offsets


def _compute_evidence(texts: DataFrame, key: str, model: TextModel) -> DataFrame:
    """Replace each text with its ``log_likelihoods`` and text-only posteriors (``beliefs``).

    ``declared`` and ``country`` are indices into the model's ``n`` languages. Index ``n`` means a
    language outside the model, and ``n + 1`` means the value is missing.
    """
    other_index = len(model.languages)
    missing_index = len(model.languages) + 1
    languages = lit(list(model.languages)).cast("array<string>")
    declared = parse_language_code(col("declared"))
    declared_index = coalesce(
        nullif(array_position(languages, declared), lit(0)) - 1, lit(other_index)
    )

    host = btrim(regexp_extract(F.lower(trim("url")), _HOST_PATTERN, 1), lit("."))
    country = lit(missing_index)
    for index, language in enumerate(model.languages):
        if language in COUNTRY_SUFFIXES:
            matches_tld = substring_index("host", ".", -1).isin(
                COUNTRY_SUFFIXES[language].split()
            )
            country = when(matches_tld, index).otherwise(country)
    features = texts.withColumn("host", coalesce(host, lit(""))).select(
        key,
        "host",
        when(declared.isNull(), missing_index)
        .otherwise(declared_index)
        .alias("declared"),
        country.alias("country"),
        "text",
    )

    def score_batch(batch: pa.RecordBatch) -> dict:
        log_likelihoods, has_letters = model.log_likelihoods(batch["text"])
        return {name: batch[name] for name in batch.column_names[:-1]} | {
            "log_likelihoods": matrix_to_list_array(log_likelihoods),
            "beliefs": matrix_to_list_array(
                _softmax(log_likelihoods) * has_letters[:, None]
            ),
        }

    passthrough_schema = features.drop("text").schema.toDDL()
    return map_text_slices(
        features,
        score_batch,
        f"{passthrough_schema}, log_likelihoods array<double>, beliefs array<double>",
    )


def _aggregate_host_posteriors(
    evidence: DataFrame, posterior_sums: Column
) -> DataFrame:
    """For each ``host``, sum the text-only posteriors at the host, domain and suffix levels."""
    domain = regexp_extract("host", rf"(?:^|\.)([^.]+\.{_SUFFIX_PATTERN})", 1)
    hosts = checkpoint(
        evidence.groupBy("host")
        .agg(posterior_sums.alias("beliefs"))
        .withColumn("domain", domain)
        .withColumn("suffix", regexp_extract("domain", r"\.(.*)", 1))
    )
    host_totals = hosts.withColumnRenamed("beliefs", "host_tally")
    for level in ("domain", "suffix"):
        level_totals = hosts.groupBy(level).agg(posterior_sums.alias(f"{level}_tally"))
        host_totals = join_lookup(host_totals, level_totals, [level], key_source=hosts)
    return host_totals


def _compute_host_priors(batch: pa.RecordBatch, corpus_prior: np.ndarray) -> np.ndarray:
    """Refine the corpus prior with leave-one-out counts at the suffix, domain and host levels."""
    text_posteriors = list_array_to_matrix(batch["beliefs"])
    country_hints = batch["country"].to_numpy()[:, None] == np.arange(len(corpus_prior))
    priors = _normalize(corpus_prior + country_hints)
    for level in _HOST_LEVELS:
        has_level = batch[level].to_numpy(zero_copy_only=False) != ""
        other_counts = (
            list_array_to_matrix(batch[f"{level}_tally"]) - text_posteriors
        ).clip(0) * has_level[:, None]
        priors = _normalize(other_counts + _PRIOR_PSEUDOCOUNT * priors)
    return priors


def _declaration_log_likelihoods(joint_counts: np.ndarray) -> np.ndarray:
    """Estimate log P(declared | language), appending a row of zeros for missing declarations."""
    num_labels = len(joint_counts)
    prior = (
        _DECLARED_ACCURACY * np.eye(num_labels) + (1 - _DECLARED_ACCURACY) / num_labels
    )
    likelihoods = _normalize((joint_counts + _PRIOR_PSEUDOCOUNT * prior).T).T
    return np.vstack([np.log(likelihoods), np.zeros(num_labels)])


def _normalize(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)


def _softmax(logits: np.ndarray) -> np.ndarray:
    return _normalize(np.exp(logits - logits.max(axis=1, keepdims=True)))
