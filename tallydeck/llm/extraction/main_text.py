"""Train a main text extractor on labelled pages and apply it to any number of pages in a single scan.

Each node is classified as boilerplate (``FURNITURE``), an article wrapper or content. Parent-child potentials propagate
evidence through the tree: a one-word paragraph is content because its siblings identify their parent as the article,
while a long comment is not because its ancestors are boilerplate. A text node is kept if its marginal probability of
being content exceeds 0.5.
"""

from collections.abc import Iterator
from difflib import SequenceMatcher
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit, xxhash64

from tallydeck.llm.arrays import slice_by_bytes
from tallydeck.llm.extraction.dom import Page
from tallydeck.llm.extraction.features import node_features, subtree_sums
from tallydeck.llm.extraction.tree_model import Forest, TreeModel, fit_tree_model
from tallydeck.llm.tables import to_utf8_bytes

MAX_PAGES = 2_000
SAMPLE_BYTES = 16_000_000

FURNITURE, WRAPPER, CONTENT = _STATES = range(3)


def fit_extractor(
    labelled_df: DataFrame,
    max_pages: int = MAX_PAGES,
    sample_bytes: int = SAMPLE_BYTES,
    l2_penalty: float = 1.0,
    max_iter: int = 120,
) -> TreeModel:
    """Fit an extractor on a sample of ``html`` and ``main_text`` rows, where ``main_text`` has one line per block to keep.

    The sample has at most ``max_pages`` whole pages and exceeds ``sample_bytes`` of HTML by at most one page. Rows are
    deduplicated, and rows with a null in either column are dropped. If no rows remain, the result is an untrained
    model that extracts nothing.
    """
    pages_df = labelled_df.dropna(subset=["html", "main_text"]).select(
        to_utf8_bytes("html"), to_utf8_bytes("main_text")
    )
    schema = "features array<double>, parents array<long>, depths array<long>, states array<long>"
    tree_table = (
        _sample_pages(pages_df, max_pages, sample_bytes)
        .mapInArrow(_build_labelled_trees, schema)
        .toArrow()
    )
    if not len(tree_table):
        return TreeModel(
            np.zeros((node_features(Page("")).shape[1], len(_STATES))),
            np.zeros((len(_STATES),) * 2),
        )
    features, parents, depths, states = (
        column.to_numpy() for column in tree_table.columns
    )
    trees = [
        (flat_features.reshape(len(tree_parents), -1), tree_parents, tree_depths)
        for flat_features, tree_parents, tree_depths in zip(features, parents, depths)
    ]
    return fit_tree_model(
        Forest.of(trees), np.concatenate(states), len(_STATES), l2_penalty, max_iter
    )


def extract_main_text(pages_df: DataFrame, model: TreeModel) -> DataFrame:
    """Add a ``text`` column with the article blocks from the full ``html``, one per line in document order.

    Character references are decoded and whitespace within a block is collapsed. A page that is null, empty or has no
    article yields an empty string. Malformed or truncated markup is parsed on a best-effort basis. Each row is
    processed independently.
    """

    @arrow_udf("string")
    def extract_text_udf(html: pa.Array) -> pa.Array:
        return pa.array(
            [
                text
                for row_slice in slice_by_bytes(html)
                for text in _extract_main_texts(html[row_slice], model)
            ],
            pa.string(),
        )

    return pages_df.withColumn("text", extract_text_udf(to_utf8_bytes("html")))


def _sample_pages(pages_df: DataFrame, max_pages: int, sample_bytes: int) -> DataFrame:
    """Sample the first distinct pages in hash order. Only hashes and sizes are ranked, to avoid shuffling unsampled pages."""
    row_hash = xxhash64("html", "main_text")
    candidates = (
        pages_df.select(row_hash.alias("draw"), F.length("html"))
        .distinct()
        .orderBy("draw")
        .limit(max_pages)
        .collect()
    )
    hashes, sizes = np.array(candidates, np.int64).reshape(-1, 2).T
    max_hash = max(
        hashes[np.cumsum(sizes) - sizes < sample_bytes].tolist(), default=None
    )
    return pages_df.filter(row_hash <= lit(max_hash)).distinct().orderBy(row_hash)


def _to_tree_arrays(page: Page) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (
        node_features(page),
        *np.array([(node.parent, node.depth) for node in page.nodes]).T,
    )


def _extract_main_texts(html: pa.Array, model: TreeModel) -> Iterator[str]:
    pages = [
        Page(html_bytes.decode(errors="replace")) for html_bytes in html.to_pylist()
    ]
    marginals, _, _ = model.infer(Forest.of([_to_tree_arrays(page) for page in pages]))
    content_flags = iter((marginals[:, CONTENT] > 0.5).tolist())
    for page in pages:
        yield "\n".join(
            node.text for node in compress(page.nodes, content_flags) if node.text
        )


def _label_nodes(page: Page, main_text: str) -> np.ndarray:
    """Assign a state to each node by aligning the page's text blocks with the lines of ``main_text``.

    Matched blocks and their ancestors are content, except that ancestors with more text than the matches' lowest
    common ancestor are wrappers. All other nodes are boilerplate.
    """
    text_indices = [index for index, node in enumerate(page.nodes) if node.text]
    lines = [" ".join(line.split()) for line in main_text.split("\n")]
    matcher = SequenceMatcher(
        None, [page.nodes[index].text for index in text_indices], lines, autojunk=False
    )
    is_matched = np.zeros(len(page.nodes), int)
    for start, _, length in matcher.get_matching_blocks():
        is_matched[text_indices[start : start + length]] = 1
    match_counts = np.array(subtree_sums(page.nodes, is_matched.tolist()))
    block_counts = np.array(
        subtree_sums(page.nodes, [int(bool(node.text)) for node in page.nodes])
    )
    has_all_matches = match_counts == match_counts[0]
    is_wrapper = has_all_matches & (block_counts > block_counts[has_all_matches].min())
    return np.select([match_counts == 0, is_wrapper], [FURNITURE, WRAPPER], CONTENT)


def _build_labelled_trees(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        page = Page(row["html"].decode(errors="replace"))
        columns = (
            *_to_tree_arrays(page),
            _label_nodes(page, row["main_text"].decode(errors="replace")),
        )
        yield pa.record_batch(
            [[column.ravel()] for column in columns],
            ["features", "parents", "depths", "states"],
        )
