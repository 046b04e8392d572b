"""Test corpus builders and pure Python reference implementations of the operators.

All text is synthetic.
"""

import random
import re
import string
from collections.abc import Callable, Iterable, Mapping
from itertools import combinations
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import frame

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that the operators create, used to test for collisions with input columns.
CONFLICTING_COLUMN_NAMES = (
    "id size count salt block bucket group fingerprint shared prefix token words start end key "
    "host score kept votes features component_id n_links n_tokens position epoch payload content "
    "original hit_words pieces length slot language"
).split()


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only, treating ``None`` as an empty string."""
    return (text or "").translate(_TO_LOWER)


def words_of(text: str | None) -> list[str]:
    """Apply ``ascii_lower`` and tokenize on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def generate_random_words(
    seed: int, num_words: int, vocab_size: int = 5000
) -> list[str]:
    """Generate a reproducible list of random words."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(num_words)]


def perturb_words(words: list[str], num_edits: int, seed: int) -> str:
    """Return the words as text after up to ``num_edits`` substitutions, deletions or insertions."""
    rng, words = random.Random(seed), list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randrange(2)] = generate_random_words(
            rng.random(), rng.randrange(2), 9
        )
    return " ".join(words)


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return frame(spark, enumerate(texts), "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a placeholder column for each name in ``CONFLICTING_COLUMN_NAMES``."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")))


def with_duplicate_and_null_ids(df: DataFrame) -> DataFrame:
    """Add a duplicate and a null-ID copy of each row, then apply ``with_conflicting_columns``."""
    null_id_df = df.withColumn(df.columns[0], lit(None).cast("long"))
    return with_conflicting_columns(df.union(df).union(null_id_df))


def collect_by_id(df: DataFrame) -> dict[int, Any]:
    """Collect rows into a dict keyed by the first column, asserting that keys are unique."""
    rows = df.collect()
    rows_by_id = {row[0]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def brute_force_connected_components(
    nodes: Mapping[int, Any], has_edge: Callable[[Any, Any], bool]
) -> list[tuple]:
    """Compare all pairs and return each node's ID, degree and the smallest ID in its component."""
    degrees, labels = dict.fromkeys(nodes, 0), {node: node for node in nodes}
    for left, right in combinations(nodes, 2):
        if has_edge(nodes[left], nodes[right]):
            degrees[left] += 1
            degrees[right] += 1
            low, high = sorted((labels[left], labels[right]))
            if low != high:
                labels = {
                    node: low if label == high else label
                    for node, label in labels.items()
                }
    return sorted((node, degrees[node], labels[node]) for node in nodes)
