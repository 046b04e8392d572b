"""Main text extraction from web pages using tag-path ratios (Wu et al., 2013).

An article's paragraphs share a tag path with high text and punctuation counts, both in total and
per node. Scoring paths instead of individual nodes also retains the article's short paragraphs.
"""

import math
from collections import defaultdict
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, arrow_udf, col, length

from abasto.llm.markup import HEADING_TAGS, TEXT_TAGS, TextBlock, TagPath, parse_page
from abasto.llm.tables import deduplicate_by_key

DEFAULT_SCORE_THRESHOLD = 0.3

_PUNCTUATION = ".,;:!?。，、；：！？،।"
# Paths with a link density above this are treated as navigation menus.
_MENU_LINK_DENSITY = 0.6
# Weight of text outside article landmarks. Nonzero because the landmarks may only be teasers.
_OUTSIDE_ARTICLE_WEIGHT = 0.05
# Weight of text outside the title's parent element, when the page has no article landmark.
_AWAY_FROM_TITLE_WEIGHT = 0.15
# Decay factors for a score propagating to another page section, or into a nested container.
_CROSS_LAYOUT_DECAY = 0.2
_CONTAINER_ENTRY_DECAY = 0.6

_BLOCKS_TYPE = pa.list_(
    pa.struct({"tag": pa.string(), "text": pa.string(), "score": pa.float64()})
)


@dataclass(slots=True)
class _PathStats:
    nodes: int = 0
    chars: int = 0
    link_chars: int = 0
    punctuation: int = 0

    def add(self, block: TextBlock) -> None:
        self.nodes += 1
        self.chars += len(block.text)
        self.link_chars += block.link_chars
        self.punctuation += sum(map(block.text.count, _PUNCTUATION))

    @property
    def is_menu(self) -> bool:
        return self.link_chars > _MENU_LINK_DENSITY * self.chars

    @property
    def fused(self) -> float:
        """A score combining non-link text length and punctuation count, in total and per node."""
        text_len = self.chars - self.link_chars
        punct_count = self.punctuation
        return math.sqrt(
            text_len
            * (text_len / self.nodes)
            * (1 + punct_count)
            * (1 + punct_count / self.nodes)
        )


def extract_main_text(
    pages: DataFrame, threshold: float = DEFAULT_SCORE_THRESHOLD
) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` and its ``n_chars`` for each page's ``html``.

    The text consists of the blocks from ``score_blocks`` that score at least ``threshold``, in page
    order and separated by blank lines. It is empty if no block qualifies, e.g. for null HTML.
    Malformed markup is parsed on a best-effort basis. Rows with a null id are dropped, ids are
    deduplicated, and empty input gives an empty result. Pages are scored independently, so no text
    is shuffled.
    """
    pages = deduplicate_by_key(pages, "page_id", "url", "html")
    texts = pages.select(
        "page_id", "url", main_text(col("html"), threshold).alias("text")
    )
    return texts.withColumn("n_chars", length("text").cast("long"))


def main_text(html: Column, threshold: float = DEFAULT_SCORE_THRESHOLD) -> Column:
    """Extract the main text from an HTML column."""
    content = F.filter(score_blocks(html), lambda block: block["score"] >= threshold)
    return array_join(content.getField("text"), "\n\n")


def score_blocks(html: Column) -> Column:
    """Return a page's text blocks as an array of ``tag``, ``text`` and ``score`` (0 to 1)."""

    @arrow_udf("array<struct<tag string, text string, score double>>")
    def score_pages(pages: pa.Array) -> pa.Array:
        raw_pages = pages.cast(pa.large_binary()).fill_null(b"")
        scored_pages = (
            _score_page(page.as_py().decode(errors="replace")) for page in raw_pages
        )
        return pa.array(scored_pages, _BLOCKS_TYPE)

    return score_pages(html)


def _score_page(html: str) -> list[tuple[str, str, float]]:
    paths, blocks = parse_page(html)
    path_stats: dict[TagPath, _PathStats] = defaultdict(_PathStats)
    for block in blocks:
        path_stats[block.path].add(block)
    weights = _compute_landmark_weights(paths, list(path_stats))
    path_scores = {
        path: stats.fused * weights[path] for path, stats in path_stats.items()
    }
    max_score = max(path_scores.values(), default=0) or math.inf
    smoothed = _smooth_scores(
        paths, {path: score / max_score for path, score in path_scores.items()}
    )

    scored_blocks, carried_score = [], 0.0
    for block in reversed(blocks):
        path = block.path
        score = (
            0.0
            if path_stats[path].is_menu and path_scores[path] < max_score
            else smoothed[path]
        )
        # Headings are short and unpunctuated, so they inherit the next block's score if higher.
        carried_score = max(score, carried_score) if path.tag in HEADING_TAGS else score
        scored_blocks.append((path.tag, block.text, carried_score))
    return scored_blocks[::-1]


def _compute_landmark_weights(
    paths: list[TagPath], text_paths: list[TagPath]
) -> dict[TagPath, float]:
    """Weight each path by its position relative to the title and any article landmarks.

    If a landmark contains both the title and body text, all paths outside it get zero weight.
    """
    titles = [path for path in text_paths if path.tag == "h1"]
    if not any(path.in_article for path in text_paths):
        title_section_paths = _collect_subtrees(
            paths, {title.parent for title in titles}
        )
        return {
            path: 1 if path in title_section_paths else _AWAY_FROM_TITLE_WEIGHT
            for path in paths
        }

    article = next((title for title in titles if title.in_article), None)
    while article and article.tag != "article" and article.parent.in_article:
        article = article.parent
    article_paths = _collect_subtrees(paths, {article})
    if any(
        path in article_paths and path.tag not in HEADING_TAGS for path in text_paths
    ):
        return {path: float(path in article_paths) for path in paths}
    return {path: 1 if path.in_article else _OUTSIDE_ARTICLE_WEIGHT for path in paths}


def _collect_subtrees(paths: list[TagPath], roots: set[TagPath | None]) -> set[TagPath]:
    subtree_paths = set()
    for path in paths:
        if path in roots or path.parent in subtree_paths:
            subtree_paths.add(path)
    return subtree_paths


def _smooth_scores(
    paths: list[TagPath], scores: dict[TagPath, float]
) -> dict[TagPath, float]:
    """Propagate maximum scores up and down the tree, decaying them at layout boundaries.

    This retains the lists, quotes and tables between an article's paragraphs.
    """
    smoothed = {path: scores.get(path, 0.0) for path in paths}
    for path in reversed(paths[1:]):
        # In table-based layouts, the cells next to the main text are separate page columns.
        is_content = (
            path.tag in TEXT_TAGS and path.tag != "td"
        ) or path.parent.tag == "article"
        propagated = smoothed[path] * (1 if is_content else _CROSS_LAYOUT_DECAY)
        smoothed[path.parent] = max(smoothed[path.parent], propagated)
    for path in paths[1:]:
        decay = (
            _CROSS_LAYOUT_DECAY
            if path.parent.tag in ("html", "body")
            else _CONTAINER_ENTRY_DECAY
        )
        propagated = smoothed[path.parent] * (1 if path.tag in TEXT_TAGS else decay)
        smoothed[path] = max(smoothed[path], propagated)
    return smoothed
