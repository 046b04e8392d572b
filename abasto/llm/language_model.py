"""Score documents with a maximum-entropy language model trained on the corpus.

A text is tokenized into words, with A-Z lowercased, plus an end token. Every token seen in training
is a distinct outcome, predicted hierarchically with whole words as the context at every level:

1. ``MaxEnt`` predicts a *symbol*: one of the most frequent tokens, or a class of word suffixes.
2. ``WordTrees`` resolve a shared symbol to a word in the *lexicon*, which every task holds in
   memory, or to a *shard* of rarer words (the ``shelf`` column).
3. Each shard's tree predicts the word within the shard. Shards are stored in a DataFrame, and their
   number grows with the corpus.

Unseen tokens keep their smoothed probability, so the model is a proper distribution over a
vocabulary of any size.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, crc32, desc, lit, pmod, xxhash64

from abasto.llm.arrays import (
    assign_buckets,
    list_sums,
    mix64,
    lengths_to_offsets,
    list_parent_indices,
    run_start_mask,
)
from abasto.llm.batches import map_text_slices, sum_over_tasks, iter_text_slices
from abasto.llm.maxent import ModelConfig, MaxEnt, order_by_context_similarity
from abasto.llm.tables import deduplicate_by_key
from abasto.llm.word_trees import WordTrees, compute_context_hashes
from abasto.llm.words import Words
from abasto.session import checkpoint

SMOOTHING = 0.1
_END_TOKEN = 0
# The ASCII case bit in each byte of a two-byte suffix.
_CASE_BITS = 0x2020
_TOKENS_PER_FLUSH = 2_000_000
_TOKENS_PER_SHARD = 500_000
_TOKENS_PER_TRAINING_TASK = 50_000_000
_WEIGHTS_PER_RARE_TOKEN = 4
_TREE_WEIGHTS_PER_ROW = 64
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SHARD_SCHEMA = "shelf long, mass double, tokens binary, counts binary, weights binary"
_PARTIAL_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, log_counts double, gain double"
)


@dataclass(frozen=True)
class _Tokens:
    """The flattened tokens of a batch of texts, and the token count of each text."""

    hashes: np.ndarray
    endings: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Tokens":
        words = Words.of(texts)
        penultimate = words.data[words.ends - 2] * (words.ends - words.starts > 1)
        suffixes = (
            penultimate.astype(np.int32) << 8 | words.data[words.ends - 1] | _CASE_BITS
        )
        return cls(
            np.insert(words.hashes().view(np.int64), words.offsets[1:], _END_TOKEN),
            np.insert(suffixes, words.offsets[1:], _END_TOKEN),
            words.counts + 1,
        )

    @cached_property
    def contexts(self) -> np.ndarray:
        return compute_context_hashes(self.hashes, self.lengths)


@dataclass(frozen=True)
class _Lexicon:
    """A lookup table of the most frequent ``tokens`` and their ``counts``, by descending count.

    The first half of ``numbering`` maps the top tokens to symbols, and the second half maps hashed
    suffixes to symbols. Tokens outside the lexicon are hash-partitioned into their symbol's shards.
    """

    tokens: np.ndarray
    counts: np.ndarray
    numbering: np.ndarray
    shelves_per_symbol: int = 1

    def look_up(self, tokens: _Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol and lexicon index (-1 if absent)."""
        indices = self._index.get_indexer(tokens.hashes)
        return self.symbols(indices, tokens.endings), indices

    def symbols(self, indices: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
        n_top = len(self.numbering) // 2
        suffix_slots = n_top + assign_buckets(
            mix64(suffixes), len(self.numbering) - n_top
        )
        return self.numbering[
            np.where((indices >= 0) & (indices < n_top), indices, suffix_slots)
        ]

    def shelves(self, symbols: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        buckets = assign_buckets(hashes.view(np.uint64), self.shelves_per_symbol)
        return symbols * self.shelves_per_symbol + buckets

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.tokens)


@dataclass(frozen=True)
class _SharedModel:
    """The model levels shared by all tasks. ``leaves`` is indexed by lexicon entry, then shard."""

    lexicon: _Lexicon
    leaves: np.ndarray
    maxent: MaxEnt
    trees: WordTrees

    def look_up(self, tokens: _Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's symbol, lexicon index (-1 if absent) and leaf."""
        symbols, indices = self.lexicon.look_up(tokens)
        shard_slots = len(self.lexicon.tokens) + self.lexicon.shelves(
            symbols, tokens.hashes
        )
        return (
            symbols,
            indices,
            self.leaves[np.where(indices >= 0, indices, shard_slots)],
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``shelves`` holds the sharded counts and weights of out-of-lexicon tokens."""

    steps: _SharedModel
    shelves: DataFrame
    shelf_tasks: int
    symbol_masses: np.ndarray
    train_tokens: int
    distinct_tokens: int


def is_held_out(doc_id: Column, folds: int = 10) -> Column:
    """Return whether a document is in the holdout set, about one in every ``folds`` documents."""
    return crc32(doc_id.cast("string").cast("binary")) % folds == 0


def fit_language_model(
    docs: DataFrame,
    config: ModelConfig | None = None,
    rounds: int = 2,
    lexicon_size: int = 2**19,
) -> LanguageModel:
    """Train for one epoch on the documents (``doc_id``, ``text``).

    The documents are split across ``rounds``. In each round, every task runs gradient descent
    independently from the current weights, and the updates are averaged. The weights therefore
    depend slightly on the partitioning; the counts do not. Tokens are identified by 64-bit hashes.

    Every task holds up to ``config.symbols ** 2`` of the most frequent tokens. The rest are scored
    across enough tasks that each gets at most about ``lexicon_size`` of them, which does not affect
    the scores. Rows with a null id are dropped and ids are deduplicated. If there are no documents,
    every token is unseen and has probability 1.
    """
    docs = deduplicate_by_key(docs, "doc_id", "text")
    with _shuffle_cleanup_enabled(docs.sparkSession):
        return _fit(docs, config or ModelConfig(), rounds, lexicon_size)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete each job's shuffle files when it ends, so they don't accumulate on disk."""
    previous = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous)


def _fit(
    docs: DataFrame, config: ModelConfig, rounds: int, lexicon_size: int
) -> LanguageModel:
    partials = docs.select("text").mapInArrow(
        _count_tokens, "token long, ending int, count long"
    )
    counts = checkpoint(
        partials.groupBy("token", "ending").agg(F.sum("count").alias("count"))
    )
    common, rare = _split_vocabulary(counts, config.symbols**2, config.symbols // 2)
    lexicon = _Lexicon(common["token"], common["count"], np.arange(config.symbols))
    by_suffix = rare.groupBy("ending").agg(
        F.sum("count").alias("count"), count("*").alias("n")
    )
    tail = _to_numpy(by_suffix)
    train_tokens = int(common["count"].sum() + tail["count"].sum())

    # Each task returns model-sized arrays regardless of its input size, so use few, large tasks.
    cores = docs.sparkSession.sparkContext.defaultParallelism
    docs = docs.coalesce(
        cores * (train_tokens // (cores * _TOKENS_PER_TRAINING_TASK) + 1)
    )
    order = order_by_context_similarity(_count_bigrams(docs, lexicon), config)
    lexicon = replace(lexicon, numbering=np.argsort(order))

    indices = np.concatenate(
        [np.arange(len(lexicon.tokens)), np.full(len(tail["n"]), -1)]
    )
    symbols = lexicon.symbols(
        indices, np.concatenate([common["ending"], tail["ending"]])
    )
    masses = np.concatenate(
        [common["count"] + SMOOTHING, tail["count"] + SMOOTHING * tail["n"]]
    )
    symbol_masses = np.bincount(symbols, masses, config.symbols)

    max_rare = np.bincount(
        symbols[len(lexicon.tokens) :], tail["count"], config.symbols
    ).max()
    lexicon = replace(
        lexicon, shelves_per_symbol=int(max_rare // _TOKENS_PER_SHARD) + 1
    )
    shards = checkpoint(_train_shards(docs, lexicon))
    shard_stats = _to_numpy(shards.select("shelf", "mass"))
    leaves, trees = _build_word_trees(
        lexicon, symbols[: len(lexicon.tokens)], shard_stats, config
    )

    shared_model = _SharedModel(
        lexicon, leaves, MaxEnt.unigram(config, symbol_masses), trees
    )
    for round_index in range(rounds):
        round_docs = docs.where(pmod(xxhash64("doc_id"), lit(rounds)) == round_index)
        shared_model = _train_round(round_docs, shared_model)
    return LanguageModel(
        shared_model,
        shards,
        max(cores, math.ceil(tail["n"].sum() / lexicon_size)),
        symbol_masses,
        train_tokens,
        distinct_tokens=len(lexicon.tokens) + int(tail["n"].sum()),
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute the log10 probability of each document (``doc_id``, ``text``).

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (seen in training), ``base_score`` under the
    smoothed unigram model, ``score`` under the full model, and its ``perplexity``. A null text is
    treated as empty and has only the end token. Rows with a null id are dropped, ids are
    deduplicated, and empty input produces no rows.
    """
    partials = _compute_partial_scores(
        deduplicate_by_key(docs, "doc_id", "text"), model
    )
    log_total = math.log10(model.train_tokens + SMOOTHING * (model.distinct_tokens + 1))
    base_score = F.sum("log_counts") - F.sum("n_tokens") * log_total
    return (
        _score_rare_tokens(partials, model)
        .groupBy("doc_id")
        .agg(
            F.sum("n_tokens").alias("n_tokens"),
            F.sum("n_known").alias("n_known"),
            base_score.alias("base_score"),
            (base_score + F.sum("gain")).alias("score"),
        )
        .withColumn("perplexity", F.pow(lit(10.0), -col("score") / col("n_tokens")))
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_buffered(buffer: list[_Tokens]) -> pa.RecordBatch:
        codes, hashes = pd.factorize(
            np.concatenate([tokens.hashes for tokens in buffer])
        )
        suffixes = np.empty(len(hashes), np.int32)
        suffixes[codes] = np.concatenate([tokens.endings for tokens in buffer])
        return pa.record_batch(
            {"token": hashes, "ending": suffixes, "count": np.bincount(codes)}
        )

    buffer: list[_Tokens] = []
    for batch in iter_text_slices(batches):
        buffer.append(_Tokens.of(batch["text"]))
        if sum(len(tokens.hashes) for tokens in buffer) >= _TOKENS_PER_FLUSH:
            yield count_buffered(buffer)
            buffer = []
    if buffer:
        yield count_buffered(buffer)


def _split_vocabulary(
    counts: DataFrame, max_size: int, min_size: int
) -> tuple[dict[str, np.ndarray], DataFrame]:
    """Collect the top ``min_size`` to ``max_size`` tokens, and return the rest as a DataFrame.

    The count threshold is a power of two, so it can be found without sorting the vocabulary.
    """
    histogram = counts.groupBy(F.length(F.bin("count")).alias("bits")).count().collect()
    n_tokens, threshold = 0, 1
    for bits, size in sorted(histogram, reverse=True):
        n_tokens += size
        if n_tokens > max_size:
            threshold = 2**bits
            break
    top = counts.orderBy(desc("count"), "token").take(min_size)
    is_common = (col("count") >= threshold) | col("token").isin(
        [row.token for row in top]
    )
    common = _to_numpy(counts.where(is_common))
    order = np.lexsort((common["token"], -common["count"]))
    return {name: values[order] for name, values in common.items()}, counts.where(
        ~is_common
    )


def _to_numpy(small_df: DataFrame) -> dict[str, np.ndarray]:
    table = small_df.toArrow()
    return {name: table[name].to_numpy() for name in table.column_names}


def _count_bigrams(docs: DataFrame, lexicon: _Lexicon) -> np.ndarray:
    """Count symbol bigrams, excluding those that cross a document boundary."""
    n_symbols = len(lexicon.numbering)

    def accumulate(counts: np.ndarray, batches: Iterator[pa.RecordBatch]) -> None:
        for batch in iter_text_slices(batches):
            tokens = _Tokens.of(batch["text"])
            symbols, _ = lexicon.look_up(tokens)
            bigram_ids = (symbols[:-1] * n_symbols + symbols[1:])[
                tokens.hashes[:-1] != _END_TOKEN
            ]
            np.add.at(counts.ravel(), bigram_ids, 1)

    return sum_over_tasks(
        docs.select("text"), accumulate, (n_symbols, n_symbols), np.int64
    )


def _rare_token_columns(
    lexicon: _Lexicon, tokens: _Tokens, symbols: np.ndarray, indices: np.ndarray
) -> dict[str, np.ndarray]:
    rare = np.flatnonzero(indices < 0)
    return {
        "shelf": lexicon.shelves(symbols[rare], tokens.hashes[rare]),
        "token": tokens.hashes[rare],
        "context": tokens.contexts[rare],
    }


def _build_shard_tree(counts: np.ndarray) -> WordTrees:
    n_weights = _WEIGHTS_PER_RARE_TOKEN * int(counts.sum())
    return WordTrees.unigram(np.zeros(len(counts)), counts + SMOOTHING, n_weights)


def _train_shards(docs: DataFrame, lexicon: _Lexicon) -> DataFrame:
    """Train a tree per shard and return one row each with its sorted tokens, counts and weights."""

    def extract_examples(batch: pa.RecordBatch) -> dict:
        tokens = _Tokens.of(batch["text"])
        return _rare_token_columns(lexicon, tokens, *lexicon.look_up(tokens))

    def train_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("token", "ascending"), ("context", "ascending")])
        tokens, counts = np.unique(rows["token"].to_numpy(), return_counts=True)
        tree = _build_shard_tree(counts).copy()
        tree.learn(list_parent_indices(counts), rows["context"].to_numpy())
        arrays = {
            "tokens": tokens,
            "counts": counts,
            "weights": tree.weights.astype(np.float16),
        }
        shard = {"shelf": rows["shelf"][:1], "mass": [(counts + SMOOTHING).sum()]}
        return pa.table(
            shard | {name: [values.tobytes()] for name, values in arrays.items()}
        )

    rows = map_text_slices(
        docs.select("text"), extract_examples, "shelf long, token long, context long"
    )
    return rows.groupBy("shelf").applyInArrow(train_shard, _SHARD_SCHEMA)


def _build_word_trees(
    lexicon: _Lexicon,
    symbols: np.ndarray,
    shard_stats: dict[str, np.ndarray],
    config: ModelConfig,
) -> tuple[np.ndarray, WordTrees]:
    """Return the leaf index of each lexicon token and shard, and one tree per symbol."""
    slots = np.concatenate(
        [np.arange(len(symbols)), len(symbols) + shard_stats["shelf"]]
    )
    groups = np.concatenate(
        [symbols, shard_stats["shelf"] // lexicon.shelves_per_symbol]
    )
    masses = np.concatenate([lexicon.counts + SMOOTHING, shard_stats["mass"]])
    order = np.lexsort((slots, -masses, groups))
    # Only unseen tokens map to an empty shard, and their leaf does not affect their score.
    leaves = np.zeros(
        len(symbols) + config.symbols * lexicon.shelves_per_symbol, np.int64
    )
    leaves[slots[order]] = np.arange(len(order))
    n_weights = _TREE_WEIGHTS_PER_ROW * config.rows_per_feature
    return leaves, WordTrees.unigram(groups[order], masses[order], n_weights)


def _train_round(docs: DataFrame, model: _SharedModel) -> _SharedModel:
    tree_offset = model.maxent.update_length
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def train(update: np.ndarray, batches: Iterator[pa.RecordBatch]) -> None:
        initial = broadcast_model.value
        maxent = initial.maxent.copy()
        trees = initial.trees.copy()
        for batch in iter_text_slices(batches):
            tokens = _Tokens.of(batch["text"])
            symbols, _, leaves = initial.look_up(tokens)
            maxent.learn(symbols, tokens.lengths, tokens.hashes)
            trees.learn(leaves, tokens.contexts)
        update[:tree_offset] += maxent.update_since(initial.maxent)
        update[tree_offset:] += trees.update_since(initial.trees)

    shape = (tree_offset + 2 * len(model.trees.weights),)
    maxent_update, tree_update = np.split(
        sum_over_tasks(docs.select("text"), train, shape, np.float32), [tree_offset]
    )
    broadcast_model.destroy()
    return replace(
        model,
        maxent=model.maxent.updated(maxent_update),
        trees=model.trees.updated(tree_update),
    )


def _compute_partial_scores(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return one row per document for its lexicon tokens, plus one per out-of-lexicon ``token``.

    ``gain`` is the log10 ratio of the tokens' probability in context to their unigram probability.
    For an out-of-lexicon token, it only covers the path to its shard. The per-document rows need no
    shard, so they get a negative ``shelf`` that serves only to distribute them across partitions.
    """
    shared_model = model.steps
    lexicon = model.steps.lexicon
    priors = model.symbol_masses / max(model.symbol_masses.sum(), 1)
    log_priors = np.log10(priors, where=priors > 0, out=np.zeros(len(priors)))

    def score_batch(batch: pa.RecordBatch) -> dict:
        tokens = _Tokens.of(batch["text"])
        symbols, indices, leaves = shared_model.look_up(tokens)
        gains = shared_model.maxent.log10_chances(
            symbols, tokens.lengths, tokens.hashes
        )
        gains -= log_priors[symbols]
        if len(lexicon.tokens):
            gains += shared_model.trees.gains(leaves, tokens.contexts)
        doc_ids = batch["doc_id"].cast(pa.int64())
        is_common = indices >= 0

        n_common = list_sums(is_common, lengths_to_offsets(tokens.lengths))
        log_counts = np.log10(lexicon.counts[indices[is_common]] + SMOOTHING)
        common = {
            "doc_id": doc_ids,
            "n_tokens": n_common,
            "gain": list_sums(gains[is_common], lengths_to_offsets(n_common)),
            "log_counts": list_sums(log_counts, lengths_to_offsets(n_common)),
            "shelf": np.full(len(batch), -1 - doc_ids[0].as_py() % 2**31),
        }
        rare = {
            "doc_id": doc_ids.take(list_parent_indices(tokens.lengths)[~is_common]),
            "gain": gains[~is_common],
            **_rare_token_columns(lexicon, tokens, symbols, indices),
        }
        combined = pa.concat_tables(
            [pa.table(common), pa.table(rare)], promote_options="default"
        )
        return {name: combined[name].combine_chunks() for name in combined.column_names}

    schema = (
        "doc_id long, n_tokens long, gain double, log_counts double, "
        "shelf long, token long, context long"
    )
    return map_text_slices(docs, score_batch, schema)


def _score_rare_tokens(partials: DataFrame, model: LanguageModel) -> DataFrame:
    """Finish scoring out-of-lexicon tokens, streaming them after their shard's model row."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded_shard = None
        for rows in _split_by_shard(batches):
            if rows["n_tokens"][0].is_valid:
                scored = rows.select(["doc_id", "n_tokens", "log_counts", "gain"])
                yield scored.add_column(2, "n_known", rows["n_tokens"])
                continue
            if rows["tokens"][0].is_valid:
                tokens = pd.Index(np.frombuffer(rows["tokens"][0].as_py(), np.int64))
                counts = np.frombuffer(rows["counts"][0].as_py(), np.int64)
                weights = np.frombuffer(rows["weights"][0].as_py(), np.float16).astype(
                    np.float32
                )
                tree = replace(_build_shard_tree(counts), weights=weights)
                loaded_shard = rows["shelf"][0].as_py()
                rows = rows.slice(1)
            train_counts = np.zeros(len(rows))
            gains = np.zeros(len(rows))
            if len(rows) and rows["shelf"][0].as_py() == loaded_shard:
                leaves = tokens.get_indexer(rows["token"].to_numpy())
                known = np.flatnonzero(leaves >= 0)
                train_counts[known] = counts[leaves[known]]
                gains[known] = rows["gain"].to_numpy()[known]
                gains[known] += tree.gains(
                    leaves[known], rows["context"].to_numpy()[known]
                )
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "n_tokens": np.ones(len(rows), np.int64),
                    "n_known": (train_counts > 0).astype(np.int64),
                    "log_counts": np.log10(train_counts + SMOOTHING),
                    "gain": gains,
                }
            )

    return (
        partials.unionByName(model.shelves.drop("mass"), allowMissingColumns=True)
        .repartition(model.shelf_tasks, "shelf")
        .sortWithinPartitions(col("shelf") * 2 + col("tokens").isNull().cast("long"))
        .mapInArrow(score_partition, _PARTIAL_SCORES_SCHEMA)
    )


def _split_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts = np.flatnonzero(run_start_mask(batch["shelf"].to_numpy()))
        for start, length in zip(
            starts, np.diff(starts, append=len(batch)), strict=True
        ):
            yield batch.slice(start, length)
