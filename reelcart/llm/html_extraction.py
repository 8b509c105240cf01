"""Extract the main text of web pages using shallow text features (Kohlschütter et al., 2010).

A decision tree classifies each block as content or boilerplate from the word count and link density
of the block, its two neighbours and their enclosing containers (see ``html_features``). Pages are
parsed and classified in the tasks that scan them, so blocks are never shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from reelcart.llm.batches import clean_text, with_computed_columns
from reelcart.llm.html_blocks import split_blocks
from reelcart.llm.html_features import BlockFeatures, block_features
from reelcart.operators.resources import map_rows
from reelcart.workspace import materialize

BLOCK_SEPARATOR = "\n\n"
# Spark does not sample for up to maxBins ** 2 blocks, so any cluster trains the same tree.
_MAX_BINS = 256
# Matches a node in the model's ``toDebugString``, which lists nodes in depth-first order.
_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


class TreeNode(NamedTuple):
    """A decision tree split. Leaves are ``True`` for content and ``False`` for boilerplate."""

    feature: str
    threshold: float
    at_most: TreeNode | bool
    above: TreeNode | bool


def train_block_tree(
    labelled_df: DataFrame,
    *,
    html: str = "html",
    main_text: str = "main_text",
    max_depth: int = 12,
    min_blocks_per_leaf: int = 8,
) -> TreeNode | bool:
    """Train on pages whose ``main_text`` holds their content blocks, separated by blank lines.

    Pages with a null ``main_text`` are ignored. If there are no labelled blocks, the returned tree
    classifies every block as content.
    """

    def build_training_rows(pages: Iterator[dict]) -> Iterator[tuple]:
        for page in pages:
            content_blocks = set(page["main_text"].split(BLOCK_SEPARATOR))
            for text, features in _extract_blocks_with_features(page["html"]):
                yield [*map(float, features)], float(text in content_blocks)

    pages_df = labelled_df.select(clean_text(html), make_valid_utf8(main_text))
    pages_df = pages_df.toDF("html", "main_text").dropna()
    blocks_df = materialize(
        map_rows(pages_df, build_training_rows, "features array<double>, label double")
    )
    if blocks_df.isEmpty():
        return True
    classifier = DecisionTreeClassifier(
        maxDepth=max_depth,
        minInstancesPerNode=min_blocks_per_leaf,
        maxBins=_MAX_BINS,
        seed=0,
    )
    model = classifier.fit(
        blocks_df.withColumn("features", array_to_vector("features"))
    )
    return _parse_tree(_NODE_PATTERN.finditer(model.toDebugString))


def extract_main_text(
    pages_df: DataFrame, tree: TreeNode | bool, *, html: str = "html"
) -> DataFrame:
    """Add ``text`` (content blocks in document order, separated by blank lines) and ``n_chars``.

    Character references are decoded and whitespace within a block is collapsed. Scripts, styles,
    comments, form controls and hidden elements are skipped. Null pages, empty pages and pages with
    no content yield an empty string. Rows are independent, so duplicates get the same result.
    """

    def extract_page_text(page_html: str) -> str:
        blocks = _extract_blocks_with_features(page_html)
        return BLOCK_SEPARATOR.join(
            text for text, features in blocks if _predict_is_content(tree, features)
        )

    def extract_chunk(chunk: pa.Array) -> tuple:
        texts = [*map(extract_page_text, chunk.to_pylist())]
        return texts, [*map(len, texts)]

    return with_computed_columns(
        pages_df, clean_text(html), extract_chunk, "text string, n_chars bigint"
    )


def _extract_blocks_with_features(
    page_html: str,
) -> Iterator[tuple[str, BlockFeatures]]:
    blocks, containers = split_blocks(page_html)
    return zip((block.text for block in blocks), block_features(blocks, containers))


def _predict_is_content(node: TreeNode | bool, features: BlockFeatures) -> bool:
    while isinstance(node, TreeNode):
        node = (
            node.at_most
            if getattr(features, node.feature) <= node.threshold
            else node.above
        )
    return node


def _parse_tree(node_matches: Iterator[re.Match]) -> TreeNode | bool:
    feature_idx, threshold, prediction = next(node_matches).groups()
    if prediction:
        return float(prediction) == 1
    children = _parse_tree(node_matches), _parse_tree(node_matches)
    return TreeNode(
        BlockFeatures._fields[int(feature_idx)], float(threshold), *children
    )
