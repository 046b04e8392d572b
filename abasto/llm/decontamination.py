"""Detect and remove benchmark contamination in training documents, using only built-in functions."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    explode_outer,
    flatten,
    get,
    greatest,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sort_array,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from abasto.llm.tables import deduplicate_by_key
from abasto.operators.frames import (
    checkpoint_and_measure,
    make_unique_column_name,
    with_columns_once,
)
from abasto.operators.skew import join_lookup

# Every non-alphanumeric ASCII character is a word separator.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
# Number of hash buckets for first words; bounds the filter table regardless of benchmark size.
_FIRST_WORD_FILTER_SIZE = 2**20


def tokenize_words(text: Column) -> Column:
    """Split text into runs of ASCII alphanumeric and non-ASCII characters, lowercasing only A-Z."""
    is_ascii = octet_length(text) == length(text)
    # ``lower`` is much faster than ``translate``, but would also lowercase accented letters.
    lowercased = when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
    return regexp_extract_all(
        coalesce(lowercased, lit("")), lit(f"[^{_SEPARATORS}]+"), 0
    )


def build_benchmark_ngrams(benchmark: DataFrame, width: int) -> DataFrame:
    """Return each distinct n-gram (``passage``), its hash ``key`` and the ``items`` containing it.

    N-grams have ``width`` words. A shorter item yields one n-gram; an item without words has none.
    """
    word_count = array_size("words")
    starts = when(
        word_count > 0, sequence(lit(1), greatest(word_count - width + 1, lit(1)))
    )
    return (
        benchmark.select("item_id", tokenize_words(col("text")).alias("words"))
        .withColumn("start", explode(starts))
        .groupBy(F.slice("words", col("start"), width).alias("passage"))
        .agg(collect_set(col("item_id").cast("string")).alias("items"))
        .withColumn("key", xxhash64("passage"))
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, width: int = 13, threshold_pct: int = 5
) -> DataFrame:
    """Measure n-gram overlap of documents (``doc_id``, ``text``) with items (``item_id``, ``text``).

    A word is a *hit* if it lies within a match of an n-gram from ``build_benchmark_ngrams``. Returns
    one row per document with ``doc_id``, ``n_words``, ``n_hit``, ``hit_words`` (sorted zero-based
    positions), ``items`` (matching item ids as sorted strings) and ``contaminated`` (true if there
    are hits and they make up at least ``threshold_pct`` percent of the words).

    Null text has no words. Items with a null id produce hits but are not listed; duplicate item ids
    are listed once. Documents with a null id are dropped and the rest are deduplicated by id. Empty
    input returns no rows, and an empty benchmark produces no hits.

    The benchmark n-grams are broadcast if their measured size allows, and shuffle-joined otherwise.
    Hash matches are verified word by word, so there are no false positives.
    """
    if width < 1:
        raise ValueError("width must be positive")
    benchmark_ngrams = checkpoint_and_measure(build_benchmark_ngrams(benchmark, width))
    candidates = _build_candidate_ngrams(
        deduplicate_by_key(docs, "doc_id", "text"), benchmark_ngrams.frame
    )

    is_hit = col("window") == col("passage")
    positions = sequence("start", col("start") + array_size("passage") - 1)
    n_hit = array_size("hit_words").cast("long")
    return (
        join_lookup(candidates, benchmark_ngrams, ["key"], "left")
        .filter(is_hit | (col("start") == 0))
        .groupBy("doc_id", "n_words")
        .agg(
            _sorted_union(when(is_hit, positions)).alias("hit_words"),
            _sorted_union(when(is_hit, col("items"))).alias("items"),
        )
        .select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            "hit_words",
            "items",
            ((n_hit > 0) & (100 * n_hit >= threshold_pct * col("n_words"))).alias(
                "contaminated"
            ),
        )
    )


def remove_documents(docs: DataFrame, contamination: DataFrame) -> DataFrame:
    """Drop the documents flagged as ``contaminated``, preserving all columns of ``docs``."""
    contaminated_ids = contamination.filter("contaminated").select("doc_id")
    return join_lookup(docs, contaminated_ids, ["doc_id"], "anti")


def remove_spans(docs: DataFrame, contamination: DataFrame) -> DataFrame:
    """Remove each hit word and its trailing separators from ``text``.

    All other text is preserved verbatim. Ids in ``docs`` must be unique.
    """
    hits_col = make_unique_column_name("hit_words", docs)
    tokens_col = make_unique_column_name("pieces", docs)
    doc_hits = contamination.filter("n_hit > 0").select(
        "doc_id", col("hit_words").alias(hits_col)
    )
    has_hits = col(hits_col).isNotNull()
    tokens = regexp_extract_all("text", lit(f"[^{_SEPARATORS}]+[{_SEPARATORS}]*"), 0)
    tokenized_docs = with_columns_once(
        join_lookup(docs, doc_hits, ["doc_id"], "left"),
        {tokens_col: when(has_hits, tokens)},
    )
    clean_positions = array_except(
        sequence(lit(0), array_size(tokens_col) - 1), hits_col
    )
    prefix = regexp_extract("text", f"^[{_SEPARATORS}]*", 0)
    body = array_join(transform(clean_positions, lambda pos: get(tokens_col, pos)), "")
    text = when(has_hits, concat(prefix, body)).otherwise(col("text"))
    return tokenized_docs.withColumn("text", text).drop(hits_col, tokens_col)


def _build_candidate_ngrams(docs: DataFrame, benchmark_ngrams: DataFrame) -> DataFrame:
    """Return the document n-grams whose length and first-word bucket match a benchmark n-gram.

    Every document also gets a row at ``start`` 0, so clean documents need no second pass.
    """

    def hash_bucket(word: Column) -> Column:
        return pmod(xxhash64(word), lit(_FIRST_WORD_FILTER_SIZE)).alias("slot")

    lengths = collect_set(array_size("passage")).alias("lengths")
    first_word_filter = benchmark_ngrams.groupBy(hash_bucket(col("passage")[0])).agg(
        lengths
    )
    ngram = F.slice("words", col("start") + 1, col("length"))
    return (
        docs.select("doc_id", tokenize_words(col("text")).alias("words"))
        .select("*", posexplode_outer("words"))
        .select(
            "doc_id", "words", zeroifnull("pos").alias("start"), hash_bucket(col("col"))
        )
        .join(broadcast(first_word_filter), "slot", "left")
        .withColumn("length", explode_outer("lengths"))
        .filter(col("length").isNotNull() | (col("start") == 0))
        .select(
            "doc_id",
            array_size("words").cast("long").alias("n_words"),
            "start",
            ngram.alias("window"),
        )
        .withColumn("key", xxhash64("window"))
    )


def _sorted_union(arrays: Column) -> Column:
    return sort_array(array_distinct(flatten(collect_list(arrays))))
