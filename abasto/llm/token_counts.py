"""Incremental token counts for edited documents, without re-encoding the full text."""

import base64
import os
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, lit, sort_array, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from abasto.errors import ConfigurationError
from abasto.llm.batches import iter_text_slices
from abasto.llm.tables import deduplicate_by_key
from abasto.llm.token_trees import Edit, TokenCounter, TokenTree, splice

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
EDITS_TYPE = "array<struct<start long, end long, replacement string>>"
_TREE_TYPE = "struct<chars array<int>, tokens array<int>>"
_TOKEN_COUNTS_SCHEMA = (
    f"doc_id long, text string, token_tree {_TREE_TYPE}, n_tokens_before long, n_tokens long, "
    "n_edits long, reencoded_chars long"
)


def read_vocabulary(path: str | None = None) -> dict[bytes, int]:
    """Read ranks from a ``.tiktoken`` file, by default the 50k vocabulary in ``$TOKENIZER_DIR``."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ConfigurationError(
                "Give a vocabulary file, or set TOKENIZER_DIR to its folder"
            )
        path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


@dataclass(frozen=True)
class Tokenizer:
    """Counts byte-level BPE tokens in segments of about ``leaf_chars`` characters.

    Each method returns one row per document with ``doc_id``, the current ``text``, ``token_tree``
    and ``n_tokens``, plus ``n_tokens_before``, ``n_edits`` and ``reencoded_chars`` for the edits
    just applied. Save the result and pass it to ``recount`` to apply further edits.

    Edits are read from an ``edits`` column of ``EDITS_TYPE``, with code point offsets into the
    unedited text. Offsets are clamped to the text, and an edit that overlaps an earlier one starts
    where that one ends; edits at the same offset keep their order. An edit with a null start is
    ignored, a null end means an insertion, and a null replacement means a deletion.

    Null text is treated as empty, and special tokens are encoded as ordinary text. Rows with a null
    id are dropped, ids are deduplicated, and empty input produces empty output.
    """

    ranks: Mapping[bytes, int]
    leaf_chars: int = 256

    def count(self, docs: DataFrame) -> DataFrame:
        """Encode documents (``doc_id``, ``text``) and build their token trees."""
        return self._update(docs, lit(None), lit(None))

    def count_and_edit(self, docs: DataFrame) -> DataFrame:
        """Run ``count`` and ``recount`` in one pass over ``doc_id``, ``text`` and ``edits``."""
        return self._update(docs, lit(None), col("edits"))

    def recount(self, counted_docs: DataFrame) -> DataFrame:
        """Apply ``edits`` to previously counted documents, re-encoding only affected segments."""
        return self._update(counted_docs, col("token_tree"), col("edits"))

    def _update(self, docs: DataFrame, tree: Column, edits: Column) -> DataFrame:
        ranks, leaf_chars = self.ranks, self.leaf_chars
        schema = to_arrow_schema(StructType.fromDDL(_TOKEN_COUNTS_SCHEMA))

        def update_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counter = TokenCounter(ranks)
            for batch in iter_text_slices(batches):
                rows = [
                    _apply_row_edits(row, counter, leaf_chars)
                    for row in batch.to_pylist()
                ]
                yield pa.RecordBatch.from_pylist(rows, schema)

        state_columns = tree.cast(_TREE_TYPE).alias("token_tree"), edits.cast(
            EDITS_TYPE
        ).alias("edits")
        return deduplicate_by_key(docs, "doc_id", "text", *state_columns).mapInArrow(
            update_partition, _TOKEN_COUNTS_SCHEMA
        )


def attach_edits(docs: DataFrame, edits: DataFrame) -> DataFrame:
    """Populate ``edits`` from a table of ``doc_id``, ``start``, ``end`` and ``replacement``."""
    sorted_edits = sort_array(collect_list(struct("start", "end", "replacement")))
    edits_by_doc = edits.groupBy("doc_id").agg(sorted_edits.alias("edits"))
    return docs.drop("edits").join(edits_by_doc, "doc_id", "left")


def _apply_row_edits(row: dict, counter: TokenCounter, leaf_chars: int) -> dict:
    text = row["text"] or ""
    stored_tree = row["token_tree"]
    tree = (
        TokenTree(**stored_tree)
        if stored_tree
        else TokenTree.of(counter.segments(text, leaf_chars))
    )
    n_tokens_before = tree.tokens[1]
    edits = _select_disjoint_edits(row["edits"] or [], len(text))
    reencoded_chars = tree.edit(text, edits, counter, leaf_chars)
    return {
        "doc_id": row["doc_id"],
        "text": splice(text, edits, 0, len(text)),
        "token_tree": {"chars": tree.chars, "tokens": tree.tokens},
        "n_tokens_before": n_tokens_before,
        "n_tokens": tree.tokens[1],
        "n_edits": len(edits),
        "reencoded_chars": reencoded_chars,
    }


def _select_disjoint_edits(edits: list[dict | None], text_length: int) -> list[Edit]:
    valid_edits = [edit for edit in edits if edit and edit["start"] is not None]
    disjoint_edits, end = [], 0
    for edit in sorted(valid_edits, key=lambda edit: edit["start"]):
        start = min(max(edit["start"], end), text_length)
        end = min(max(edit["end"] or 0, start), text_length)
        disjoint_edits.append(Edit(start, end, edit["replacement"] or ""))
    return disjoint_edits
