"""Tests that incremental token counts match a full re-encoding of the edited text."""

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from abasto.llm.tables import read_table, materialize
from abasto.llm.token_counts import EDITS_TYPE, Tokenizer, attach_edits, read_vocabulary
from abasto.llm.token_trees import (
    PRE_TOKEN_PATTERN,
    Edit,
    TokenCounter,
    TokenTree,
    splice,
)
from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    generate_random_words,
    with_duplicate_and_null_ids,
)
from tests.support import get_data_dir, frame, collect_sorted_tuples

# Fragments whose pre-token boundaries change when concatenated.
FRAGMENT_STRATEGY = st.sampled_from(
    [*" \n\t\xa0\x1c'.7é日", "  ", "s", "ll", "the", "ing", "\r\n", "🙂"]
)
TEXT_STRATEGY = st.lists(FRAGMENT_STRATEGY, max_size=40).map("".join)


@pytest.fixture(scope="module")
def ranks():
    return read_vocabulary()


@pytest.fixture(scope="module")
def counter(ranks):
    return TokenCounter(ranks)


@pytest.fixture(scope="module")
def count_afresh(ranks):
    encoding = tiktoken.Encoding(
        "whole", pat_str=PRE_TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: len(encoding.encode_ordinary(text or ""))


@settings(deadline=None, max_examples=400)
@given(text=TEXT_STRATEGY, leaf_chars=st.integers(1, 9), data=st.data())
def test_tree_counts_stay_exact_after_repeated_edits(
    counter, count_afresh, text, leaf_chars, data
):
    tree = TokenTree.of(counter.segments(text, leaf_chars))
    for _ in range(4):
        offsets = sorted(data.draw(st.lists(st.integers(0, len(text)), max_size=6)))
        edits = [
            Edit(*span, data.draw(TEXT_STRATEGY))
            for span in zip(offsets[::2], offsets[1::2])
        ]
        tree.edit(text, edits, counter, leaf_chars)
        text = splice(text, edits, 0, len(text))
        assert (tree.chars[1], tree.tokens[1]) == (len(text), count_afresh(text))
        for sums in (tree.chars, tree.tokens):
            assert all(
                sums[i] == sums[2 * i] + sums[2 * i + 1]
                for i in range(1, len(sums) // 2)
            )


def test_stored_tree_avoids_full_reencoding(spark, ranks, count_afresh):
    tokenizer = Tokenizer(ranks)
    text = " ".join(generate_random_words(0, 100_000))
    counts_df = materialize(
        tokenizer.count(make_documents_df(spark, [text, "left alone"])), "counted"
    )
    edits = [
        (0, 500_000, 500_003, "'s "),
        (0, 3, 3, "X"),
        (7, 0, 1, "no such document"),
    ]
    edits = frame(
        spark, edits, "doc_id bigint, start bigint, end bigint, replacement string"
    )

    rows = collect_by_id(tokenizer.recount(attach_edits(counts_df, edits)))

    assert rows[0].text == f"{text[:3]}X{text[3:500_000]}'s {text[500_003:]}"
    assert rows[0].n_tokens_before == count_afresh(text)
    assert rows[0].n_tokens == count_afresh(rows[0].text)
    assert rows[0].reencoded_chars < 1200
    assert (rows[1].n_tokens, rows[1].n_edits, rows[1].reencoded_chars) == (2, 0, 0)


def test_edge_case_texts_and_edits(spark, ranks, count_afresh):
    cases = [
        (None, None, ""),
        (None, [(5, 9, "new")], "new"),
        ("gone", [(-3, 99, None)], ""),
        ("<|endoftext|>", [], "<|endoftext|>"),
        ("abcdef", [(2, 5, "Y"), (1, 4, "X")], "aXYf"),
        ("ab", [(1, None, "2"), (1, 0, "1"), (None, 1, "ignored"), None], "a21b"),
    ]
    rows = [(doc_id, text, edits) for doc_id, (text, edits, _) in enumerate(cases)]
    docs = with_duplicate_and_null_ids(
        frame(spark, rows, f"doc_id bigint, text string, edits {EDITS_TYPE}")
    )
    result = collect_sorted_tuples(
        Tokenizer(ranks).count_and_edit(docs), "doc_id", "text", "n_tokens"
    )
    assert result == [
        (doc_id, text, count_afresh(text)) for doc_id, (*_, text) in enumerate(cases)
    ]
    assert Tokenizer(ranks).count(make_documents_df(spark, [])).isEmpty()


def test_long_runs_without_pre_token_boundaries(counter, count_afresh):
    word = "ab" * 200_000
    assert TokenTree.of(counter.segments(word, 256)).tokens[1] == count_afresh(word)
    assert (
        TokenTree.of(counter.segments(" " * 1_200_000 + "a", 256)).tokens[1]
        == 1_200_000
    )


def test_counts_match_full_encoding_on_shared_dataset(spark, ranks, count_afresh):
    docs = read_table(spark, get_data_dir("sf0.001"), "documents")
    expected = [
        (doc_id, count_afresh(text))
        for doc_id, text in collect_sorted_tuples(docs, "doc_id", "text")
    ]
    assert (
        collect_sorted_tuples(Tokenizer(ranks).count(docs), "doc_id", "n_tokens")
        == expected
    )
