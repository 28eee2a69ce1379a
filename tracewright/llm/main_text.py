"""Main text extraction from web pages by minimum-cut labelling of their blocks.

A block's terminal capacity is its log odds of being content: a logistic classifier's logit for its text
plus a bias for its page region. Smoothness edges connect consecutive blocks and blocks that are
siblings in the element tree. The minimum cut keeps a single link or short line inside an article,
and drops link lists and isolated sentences outside it.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tracewright.llm.batches import Batches, Columns, add_computed_columns, map_batches
from tracewright.llm.columns import bounded_sample, as_text
from tracewright.llm.counts import collect_arrays
from tracewright.llm.html_blocks import HEADING_TAGS, Block, parse_page
from tracewright.llm.min_cut import min_cut_labels
from tracewright.llm.page_layout import (
    SENTENCE_ENDS,
    PageRegion,
    classify_block_regions,
)

# Prior classifier weights, in `extract_block_features` order, and their precision (L2 regularisation strength).
PRIOR_WEIGHTS = (-2.0, 1.0, -6.0, 1.0, 1.5)
_PRIOR_PRECISION = 20.0
_NEWTON_STEPS = 25

# Clipping bounds for the classifier's logit, and edge weights. All are in log odds, like `PageRegion` values.
_LEAST_VERDICT, _GREATEST_VERDICT = -7.0, 3.0
_ADJACENCY, _KINSHIP = 0.5, 1.0
_CAPACITY_UNITS = 100


def extract_block_features(block: Block) -> tuple[float, ...]:
    """Return the intercept, log of the estimated word count, link density, sentence-end flag and heading flag."""
    log_length = math.log1p(len(block.text) / 6)
    return (
        1.0,
        log_length,
        block.link_share,
        block.text.endswith(SENTENCE_ENDS),
        block.element.box.tag in HEADING_TAGS,
    )


def fit_block_classifier(
    pages: DataFrame,
    max_pages: int = 500,
    max_blocks_per_page: int = 100,
    html_column: str = "html",
) -> Sequence[float]:
    """Fit the classifier on weak labels from the markup: article prose is positive, blocks outside it negative.

    Training uses a deterministic sample of at most `max_pages` pages and `max_blocks_per_page` evenly
    spaced blocks per page. If there are no labelled blocks, the prior weights are returned.
    """

    def extract_examples(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for html in batch.column(0):
                elements, blocks = parse_page(html.as_py())
                examples = [
                    pair
                    for pair in zip(blocks, classify_block_regions(elements, blocks))
                    if _is_training_example(*pair)
                ]
                examples = examples[:: len(examples) // max_blocks_per_page + 1]
                features = [
                    list(map(float, extract_block_features(block)))
                    for block, _ in examples
                ]
                yield features, [region is PageRegion.ARTICLE for _, region in examples]

    sample_df = bounded_sample(
        pages.select(as_text(html_column).alias("html")).fillna(""), max_pages
    )
    feature_rows, labels = collect_arrays(
        map_batches(
            sample_df, extract_examples, "features array<double>, is_content boolean"
        )
    )
    design_matrix = np.array(list(feature_rows)).reshape(
        len(labels), len(PRIOR_WEIGHTS)
    )
    # The second derivative of the logistic loss is at most 1/4, so steps using this Hessian bound never overshoot.
    hessian_bound = design_matrix.T @ design_matrix / 4 + _PRIOR_PRECISION * np.eye(
        len(PRIOR_WEIGHTS)
    )
    weights = np.array(PRIOR_WEIGHTS)
    for _ in range(_NEWTON_STEPS):
        errors = 1 / (1 + np.exp(-design_matrix @ weights)) - labels
        weights -= np.linalg.solve(
            hessian_bound,
            design_matrix.T @ errors + _PRIOR_PRECISION * (weights - PRIOR_WEIGHTS),
        )
    return weights.tolist()


def extract_main_text(
    pages: DataFrame,
    weights: Sequence[float] | None = None,
    html_column: str = "html",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add each page's main `text` and its length `n_chars` in code points, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with
    line feeds; a `br` ends a block. Pages are parsed in full, even if long or malformed. Null pages and
    pages without content yield empty text, blocks whose two labels tie in cost are dropped, and
    duplicate rows are preserved. If `weights` is omitted, the classifier is fitted on `pages`.
    `keep` lists the passthrough columns (default: all); added columns replace those with the same name.
    """
    weights = weights or fit_block_classifier(pages, html_column=html_column)

    def extract_batch(html_batch: pa.Array) -> Columns:
        texts = [
            extract_page_text(html or "", weights) for html in html_batch.to_pylist()
        ]
        return texts, [len(text) for text in texts]

    return add_computed_columns(
        pages, [as_text(html_column)], extract_batch, "text string, n_chars long", keep
    )


def extract_page_text(html: str, weights: Sequence[float] = PRIOR_WEIGHTS) -> str:
    """Return the text of the page's blocks that the minimum cut labels as content."""
    elements, blocks = parse_page(html)
    regions = classify_block_regions(elements, blocks)
    gains = []
    for block, region in zip(blocks, regions):
        logit = sum(
            weight * value
            for weight, value in zip(weights, extract_block_features(block))
        )
        gains.append(
            round(
                (min(max(logit, _LEAST_VERDICT), _GREATEST_VERDICT) + region.value)
                * _CAPACITY_UNITS
            )
        )
    labels = min_cut_labels(gains, _smoothness_edges(blocks, regions))
    return "\n".join(
        block.text for block, is_content in zip(blocks, labels) if is_content
    )


def _is_training_example(block: Block, region: PageRegion) -> bool:
    return (
        block.link_share < 0.5
        if region is PageRegion.ARTICLE
        else region is not PageRegion.NEARBY
    )


def _smoothness_edges(
    blocks: list[Block], regions: list[PageRegion]
) -> Iterator[tuple[int, int, int]]:
    """Yield edges to the previous block and previous sibling, never linking boilerplate to other regions."""
    last_sibling = {}
    for index, (block, region) in enumerate(zip(blocks, regions)):
        is_boilerplate = region is PageRegion.FURNITURE
        if index and is_boilerplate == (regions[index - 1] is PageRegion.FURNITURE):
            yield index - 1, index, round(_ADJACENCY * _CAPACITY_UNITS)
        sibling_key = block.element.box.parent, is_boilerplate
        if sibling_key in last_sibling:
            yield last_sibling[sibling_key], index, round(_KINSHIP * _CAPACITY_UNITS)
        last_sibling[sibling_key] = index
