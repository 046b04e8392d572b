"""Segment trees of token counts, so that an edit re-encodes only the surrounding text."""

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import regex
import tiktoken

# Pre-tokenization pattern for byte-level BPE. Tokens never cross a pre-token boundary.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Characters with the Unicode White_Space property, equivalent to \s in the pattern above.
_WHITESPACE_CHARS = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# The start of a whitespace run is always a pre-token boundary, regardless of the wider context.
_BOUNDARY_PATTERN = re.compile(f"(?<=[^{_WHITESPACE_CHARS}])[{_WHITESPACE_CHARS}]")
_WORD_PATTERN = re.compile(
    f"[{_WHITESPACE_CHARS}]*+[^{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+"
)

_MAX_CACHED_WORDS = 500_000
_MAX_CACHED_WORD_LENGTH = 64


class Edit(NamedTuple):
    """An edit that replaces the code points in ``[start, end)`` with ``replacement``."""

    start: int
    end: int
    replacement: str


class TokenCounter(dict):
    """A cache of token counts, keyed by word including its leading whitespace."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        super().__init__()
        self._pre_tokens = regex.compile(PRE_TOKEN_PATTERN).findall
        self._encode = tiktoken.Encoding(
            "pre-token", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary

    def __missing__(self, word: str) -> int:
        count = sum(
            len(self._encode(pre_token)) for pre_token in self._pre_tokens(word)
        )
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            if len(self) == _MAX_CACHED_WORDS:
                self.clear()
            self[word] = count
        return count

    def segments(self, text: str, min_chars: int) -> Iterator[tuple[int, int]]:
        """Split text at pre-token boundaries; yield each segment's character and token counts."""
        start = 0
        while start < len(text):
            boundary = _BOUNDARY_PATTERN.search(text, start + min_chars)
            end = boundary.start() if boundary else len(text)
            words = _WORD_PATTERN.findall(text, start, end)
            yield end - start, sum(map(self.__getitem__, words))
            start = end


class TokenTree:
    """A segment tree of a text's character counts (``chars``) and token counts (``tokens``).

    Both lists are complete binary trees: node 1 is the root, node ``n`` sums nodes ``2n`` and
    ``2n + 1``, and the second half holds the leaves in text order. Leaves may be empty.
    """

    def __init__(self, chars: list[int], tokens: list[int]) -> None:
        self.chars, self.tokens = chars, tokens

    @classmethod
    def of(cls, segments: Iterable[tuple[int, int]]) -> "TokenTree":
        """Build a tree with ``segments`` as its leaves."""
        chars, tokens = zip(*list(segments) or [(0, 0)], strict=True)
        return cls(_build_sum_tree(chars), _build_sum_tree(tokens))

    def edit(
        self, text: str, edits: Sequence[Edit], counter: TokenCounter, leaf_chars: int
    ) -> int:
        """Update the tree for sorted, disjoint edits; return the number of characters re-encoded.

        An edit affects the leaves it overlaps and those of the adjacent character on each side,
        since a segment boundary depends only on the two characters around it.
        """
        regions: list[tuple[int, int, list[Edit]]] = []
        for edit in edits:
            first = self._leaf_at(edit.start - 1)
            last = self._leaf_at(edit.end)
            region_edits = []
            if regions and first <= regions[-1][1]:
                first, _, region_edits = regions.pop()
            region_edits.append(edit)
            regions.append((first, last, region_edits))

        reencoded_chars = 0
        for first, last, region_edits in reversed(regions):
            edited_text = splice(
                text,
                region_edits,
                self._chars_before(first),
                self._chars_before(last + 1),
            )
            # Let leaves grow to twice their target size before rebuilding the tree with more.
            chars_per_leaf = -(-len(edited_text) // (last - first + 1))
            min_chars = (
                max(chars_per_leaf, 1)
                if chars_per_leaf <= 2 * leaf_chars
                else leaf_chars
            )
            self._replace(
                first, last + 1, list(counter.segments(edited_text, min_chars))
            )
            reencoded_chars += len(edited_text)
        return reencoded_chars

    @property
    def _width(self) -> int:
        return len(self.chars) // 2

    def _leaf_at(self, position: int) -> int:
        """Return the index of the leaf containing ``position``, clamped to the text bounds."""
        position = max(0, min(position, self.chars[1] - 1))
        node = 1
        while node < self._width:
            node *= 2
            if position >= self.chars[node]:
                position -= self.chars[node]
                node += 1
        return node - self._width

    def _chars_before(self, leaf: int) -> int:
        if leaf == self._width:
            return self.chars[1]
        total, node = 0, leaf + self._width
        while node > 1:
            total += self.chars[node - 1] if node % 2 else 0
            node //= 2
        return total

    def _replace(self, start: int, end: int, segments: list[tuple[int, int]]) -> None:
        """Replace leaves ``[start, end)`` with ``segments``; earlier leaves keep their indices."""
        width = self._width
        spare_leaves = end - start - len(segments)
        if spare_leaves < 0:
            leaves = list(zip(self.chars[width:], self.tokens[width:], strict=True))
            rebuilt = self.of(
                leaves[:start] + segments + [leaf for leaf in leaves[end:] if leaf[0]]
            )
            self.chars, self.tokens = rebuilt.chars, rebuilt.tokens
            return
        for node, (chars, tokens) in enumerate(
            segments + [(0, 0)] * spare_leaves, start + width
        ):
            char_delta = chars - self.chars[node]
            token_delta = tokens - self.tokens[node]
            while node:
                self.chars[node] += char_delta
                self.tokens[node] += token_delta
                node //= 2


def splice(text: str, edits: Iterable[Edit], start: int, end: int) -> str:
    """Return ``text[start:end]`` after applying sorted, disjoint edits within that range."""
    pieces = []
    for edit in edits:
        pieces += text[start : edit.start], edit.replacement
        start = edit.end
    return "".join([*pieces, text[start:end]])


def _build_sum_tree(leaves: Sequence[int]) -> list[int]:
    width = 1 << (len(leaves) - 1).bit_length()
    nodes = [0] * width + list(leaves) + [0] * (width - len(leaves))
    for node in range(width - 1, 0, -1):
        nodes[node] = nodes[2 * node] + nodes[2 * node + 1]
    return nodes
