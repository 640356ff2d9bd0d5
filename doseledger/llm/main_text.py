"""Main text extraction (boilerplate removal) for web pages using a minimum graph cut.

Each text block is a node. The classifier's log odds that the block is content set its source or sink capacity,
and smoothness edges penalise giving different labels to adjacent or sibling blocks. The minimum cut is the
labelling with the lowest total cost, so a low-confidence block tends to take the label of its neighbours.

Classification runs in two passes. The first scores each block independently to find an anchor: a long,
high-confidence content block. The second scores each block using its position relative to that anchor, which
distinguishes the article from comments with similar text.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import repeat

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from doseledger.llm.block_features import Features, PageFeatures, mark_of
from doseledger.llm.html_blocks import Block, Element, Page, common_ancestor, parse_page
from doseledger.llm.logistic import fit_logistic
from doseledger.llm.min_cut import min_cut_source_side
from doseledger.llm.runtime import map_texts, sanitize_text
from doseledger.sources.workspace import interim_tables, distribute_library

Weights = dict[str, float]

# Each training example is (space-separated features, log-odds offset, label).
Examples = Iterable[tuple[str, float, bool]]
_EXAMPLE_COLUMNS = ["features", "pull", "is_content"]

# Minimum number of sampled pages a tag or name token must appear in to enter the vocabulary.
MIN_PAGES = 3
PAGES_PER_TASK = 500

# Scale log odds to integer capacities so that flow arithmetic is exact.
_LOG_ODDS_SCALE = 1000


@dataclass(frozen=True)
class BlockClassifier:
    """Weights for both classification passes, and log-odds penalties for labelling two blocks differently.

    Attributes:
        adjacent_cost: Penalty for adjacent siblings. For other adjacent blocks it decays with tree distance.
        sibling_cost: Penalty for consecutive siblings, regardless of any blocks between them.
    """

    alone: Weights
    around: Weights
    adjacent_cost: float = 0.7
    sibling_cost: float = 0.3

    @cached_property
    def vocabulary(self) -> frozenset[str]:
        return frozenset(map(mark_of, self.alone))

    def features(self, page: Page) -> Iterable[Features]:
        if not page.blocks:
            return []
        features = PageFeatures(page, self.vocabulary)
        return features.around(_log_odds(self.alone, features.alone()))

    def main_text(self, html: str) -> str:
        page = parse_page(html)
        terminal_capacities = [
            round(_LOG_ODDS_SCALE * score)
            for score in _log_odds(self.around, self.features(page))
        ]
        content_mask = min_cut_source_side(
            terminal_capacities, self._smoothness_edges(page.blocks)
        )
        return "\n".join(
            block.text
            for block, is_content in zip(page.blocks, content_mask)
            if is_content
        )

    def main_texts(self, pages: pa.Array) -> pa.Array:
        return pa.array(map(self.main_text, pages.to_pylist()), pa.string())

    def examples(self, page: Page, labels: list[bool]) -> Examples:
        """Build examples with offsets from the neighbours' true labels, so training accounts for the edge costs."""
        offsets = [0] * len(labels)
        for a, b, cost in self._smoothness_edges(page.blocks):
            offsets[a] += cost if labels[b] else -cost
            offsets[b] += cost if labels[a] else -cost
        return zip(
            map(_serialize_features, self.features(page)),
            (round(offset / _LOG_ODDS_SCALE, 1) for offset in offsets),
            labels,
        )

    def _smoothness_edges(self, blocks: list[Block]) -> Iterator[tuple[int, int, int]]:
        last_child: dict[Element, int] = {}
        for index, block in enumerate(blocks):
            container = block.container
            if index:
                previous = blocks[index - 1].container
                distance = (
                    previous.depth
                    + container.depth
                    - 2 * common_ancestor(previous, container).depth
                )
                yield index - 1, index, round(
                    _LOG_ODDS_SCALE * self.adjacent_cost * 2 / (2 + distance)
                )
            if container in last_child:
                yield last_child[container], index, round(
                    _LOG_ODDS_SCALE * self.sibling_cost
                )
            last_child[container] = index


def fit_block_classifier(
    labelled_df: DataFrame,
    html: str = "html",
    main_text: str = "main_text",
    sample_pages: int = 6000,
) -> BlockClassifier:
    """Jointly fit weights for lexical, markup and text density features on pages with known main text.

    A block is labelled as content if it matches a line of ``main_text``. ``page_layouts.generate_pages`` generates
    training pages in many layouts, and you can add your own labelled pages. Training uses the ``sample_pages``
    distinct pages with the smallest hashes. Nulls are treated as empty strings. A classifier trained on no blocks
    classifies everything as boilerplate.
    """
    distribute_library(labelled_df.sparkSession)
    pages_df = labelled_df.select(
        sanitize_text(html).alias("html"), sanitize_text(main_text).alias("main_text")
    ).distinct()
    sample_df = pages_df.orderBy(xxhash64("html", "main_text")).limit(sample_pages)
    with interim_tables(labelled_df.sparkSession) as materialize:
        train_df = materialize(
            sample_df.repartition(-(-sample_pages // PAGES_PER_TASK))
        )
        markup_tokens = _count_examples(train_df, _markup_examples).filter(
            pc.field("count") >= MIN_PAGES
        )["features"]
        first_pass_weights = _fit_weights(
            _count_examples(
                train_df,
                partial(
                    _standalone_block_examples, frozenset(markup_tokens.to_pylist())
                ),
            )
        )
        return BlockClassifier(
            first_pass_weights,
            _fit_weights(
                _count_examples(
                    train_df, BlockClassifier(first_pass_weights, {}).examples
                )
            ),
        )


def extract_main_text(
    pages: DataFrame, classifier: BlockClassifier, html: str = "html"
) -> DataFrame:
    """Add a ``text`` column with each page's content blocks in document order, joined by newlines.

    Character references are decoded and whitespace within a block is collapsed to one space. A line break element
    ends a block. Malformed HTML is parsed on a best-effort basis. Null, empty and all-boilerplate pages produce an
    empty string, and ties in the cut resolve to boilerplate. Rows are processed independently, with no
    deduplication or shuffle, and empty input returns no rows. Very long pages are not truncated and use about
    two kilobytes of memory per element.
    """
    return pages.withColumn(
        "text", map_texts(pages.sparkSession, classifier.main_texts, html, "string")
    )


def _log_odds(weights: Weights, block_features: Iterable[Features]) -> list[float]:
    """Sum each block's feature weights, rounding so that the result does not depend on feature order."""
    return [
        round(sum(map(weights.get, features, repeat(0))), 6)
        for features in block_features
    ]


def _serialize_features(features: Features) -> str:
    return " ".join(sorted(features))


def _markup_examples(page: Page, _: list[bool]) -> Examples:
    return ((token, 0.0, False) for token in PageFeatures(page).marks())


def _standalone_block_examples(
    vocabulary: frozenset[str], page: Page, labels: list[bool]
) -> Examples:
    return zip(
        map(_serialize_features, PageFeatures(page, vocabulary).alone()),
        repeat(0.0),
        labels,
    )


def _count_examples(
    sample_df: DataFrame, build_examples: Callable[[Page, list[bool]], Examples]
) -> pa.Table:
    """Count occurrences of each distinct example in the sampled pages. Pages are parsed on the executors."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for row in (row for batch in batches for row in batch.to_pylist()):
            page, content_lines = parse_page(row["html"]), set(
                row["main_text"].split("\n")
            )
            counts.update(
                build_examples(
                    page, [block.text in content_lines for block in page.blocks]
                )
                if page.blocks
                else ()
            )
        if counts:
            yield pa.record_batch(
                [*map(list, zip(*counts)), list(counts.values())],
                [*_EXAMPLE_COLUMNS, "count"],
            )

    counts_df = sample_df.mapInArrow(
        count_partition, "features string, pull double, is_content boolean, count long"
    )
    totals = (
        counts_df.groupBy(_EXAMPLE_COLUMNS).agg(F.sum("count").alias("count")).toArrow()
    )
    return totals.sort_by([(name, "ascending") for name in _EXAMPLE_COLUMNS])


def _fit_weights(example_counts: pa.Table) -> Weights:
    if not len(example_counts):
        return {}
    features = pc.split_pattern(example_counts["features"].combine_chunks(), " ")
    return fit_logistic(
        features,
        *(example_counts[name].to_numpy() for name in ("pull", "is_content", "count"))
    )
