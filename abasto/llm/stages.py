"""Pipeline stages that turn raw documents into a training mixture.

Each stage takes and returns the columns of the ``documents`` table; other columns are dropped. Rows
with a null id are dropped, ids are deduplicated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from abasto.llm.decontamination import find_contamination, remove_documents
from abasto.llm.jaccard import jaccard_join
from abasto.llm.language import fit_text_model, identify_languages
from abasto.llm.mixing import Weights, mix_sources
from abasto.llm.quality import classify_quality
from abasto.llm.tables import deduplicate_by_key
from abasto.operators.skew import join_lookup


def keep_identified_languages(docs: DataFrame) -> DataFrame:
    """Keep documents identified as any of the languages present in the ``lang`` column.

    Text that is null or has no letters matches no language. ``lang`` is used as the declared
    language and ``source`` as the host; either may be null, and neither is modified. If no row
    declares a language, there are no labels to train on and all documents are kept.
    """
    docs = _prepare_documents(docs)
    model = fit_text_model(docs)
    if not model.languages:
        return docs
    texts = docs.withColumns({"url": col("source"), "declared": col("lang")})
    return _drop_rejected(docs, identify_languages(texts, model).filter("not accepted"))


def keep_good_quality(docs: DataFrame) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with no words."""
    docs = _prepare_documents(docs)
    return _drop_rejected(docs, classify_quality(docs).filter("not kept"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep the smallest id in each near-duplicate group; texts with no words are always kept."""
    docs = _prepare_documents(docs)
    return _drop_rejected(docs, jaccard_join(docs).filter("not kept"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop documents that are at least 5% benchmark text; documents with null text are kept."""
    docs = _prepare_documents(docs)
    return remove_documents(docs, find_contamination(docs, benchmark))


def mix_documents(docs: DataFrame, weights: Weights | None = None) -> DataFrame:
    """Resample documents to match the target source weights, preserving the total count.

    Adds each row's ``position`` in the mixture, its source's ``target_weight``, and its ``epoch``,
    which is above 0 for repeats of an oversampled source. Null is treated as a regular source, and
    every document counts equally regardless of its text.
    """
    docs = _prepare_documents(docs)
    sampled = mix_sources(docs, weights).select(
        "doc_id", "position", "epoch", "target_weight"
    )
    return join_lookup(docs, sampled, ["doc_id"])


def _prepare_documents(docs: DataFrame) -> DataFrame:
    return deduplicate_by_key(docs, "doc_id", "text", "lang", "source", "n_chars")


def _drop_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return join_lookup(docs, rejected.select("doc_id"), ["doc_id"], "anti")
