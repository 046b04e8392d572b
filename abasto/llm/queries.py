"""Queries that run each corpus operator with production settings on a data directory's full tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, array_size, col, length, lit, sha2, struct

from abasto.llm import language, language_model, warc
from abasto.llm.decontamination import find_contamination
from abasto.llm.embeddings import find_near_duplicate_vectors
from abasto.llm.extraction import extract_main_text, main_text
from abasto.llm.jaccard import jaccard_join
from abasto.llm.mixing import mix_sources
from abasto.llm.quality import classify_quality
from abasto.llm.tables import read_table
from abasto.llm.token_counts import Tokenizer, read_vocabulary
from abasto.session import make_unique_path

# About one training sequence of 2,048 tokens.
BLOCK_CHARS = 8192


def text_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document and web page, keyed by ``doc_id`` or ``page_id``.

    The documents' ``lang`` column is only used to train the text model. Pages are classified from
    their main text, URL and declared language. For documents, ``source`` is used as the host.
    """
    docs, pages = (read_table(spark, data_dir, name) for name in ("documents", "pages"))
    null_id = lit(None).cast("long")
    doc_inputs = docs.dropna(subset=["doc_id"]).select(
        struct("doc_id", null_id.alias("page_id")).alias("id"),
        "text",
        col("source").alias("url"),
    )
    page_inputs = pages.dropna(subset=["page_id"]).select(
        struct(null_id.alias("doc_id"), "page_id").alias("id"),
        main_text(col("html")).alias("text"),
        "url",
        language.extract_declared_language(col("html")).alias("declared"),
    )
    texts = doc_inputs.unionByName(page_inputs, allowMissingColumns=True)
    predictions = language.identify_languages(
        texts, language.fit_text_model(docs), key="id"
    )
    return predictions.select("id.*", *predictions.columns[1:])


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files with payload deduplication, then read and index the files."""
    warc_dir = make_unique_path(spark, "warc")
    warc.write_warc(read_table(spark, data_dir, "pages"), warc_dir)
    return warc.build_page_index(warc.read_warc(spark, warc_dir)).drop("path", "offset")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find and cluster near-duplicate vectors at cosine similarity >= 0.95."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on the 90% that are not ``held_out``."""
    docs = read_table(spark, data_dir, "documents")
    held_out = language_model.is_held_out(col("doc_id"))
    model = language_model.fit_language_model(docs.filter(~held_out))
    return language_model.score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find and cluster near-duplicate documents at Jaccard similarity >= 0.75 on 5-word shingles."""
    return jaccard_join(read_table(spark, data_dir, "documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a corpus-sized mixture, weighting each source by the square root of its size."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, size=length("text"), block_size=BLOCK_CHARS)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's weakly supervised quality score and whether it passes the filter."""
    return classify_quality(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its token count and the tree used to update the count after edits."""
    tokenized_docs = Tokenizer(read_vocabulary()).count(
        read_table(spark, data_dir, "documents")
    )
    return tokenized_docs.select("doc_id", "n_tokens", "text", "token_tree")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and summarize the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        array_size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
