"""Main text extraction from web pages, using a decision tree to classify each text block.

The features are the word count and link density of each block and its two neighbours, plus a few properties of the
enclosing elements. Extraction is a projection and needs no shuffle.
"""

import json
import re
from importlib.resources import files
from itertools import count

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, to_json, xxhash64

from visitcast.core.frames import create_local_df
from visitcast.llm.algorithms.decision_tree import predict_label, fit_decision_tree
from visitcast.llm.algorithms.text_blocks import extract_text_blocks
from visitcast.llm.tasks import map_texts, flat_map_texts
from visitcast.model.members import Leaf, Split

MAX_TRAINING_BLOCKS = 100_000
TREE_DEPTH = 7
MIN_LEAF_BLOCKS = 2

_WORD_PLACEHOLDER = re.compile(r"\[([+-])(\d+)\]")


def load_labelled_pages(spark: SparkSession) -> DataFrame:
    """Load the small bundled dataset of hand-labelled page layouts, with columns html and main_text."""
    word_ids = count()

    def expand_placeholder(match: re.Match) -> str:
        return " ".join(
            f"{'main' if match[1] == '+' else 'other'}{next(word_ids)}"
            for _ in range(int(match[2]))
        )

    _, *templates = (
        files("visitcast.llm")
        .joinpath("data/labelled_pages.txt")
        .read_text(encoding="utf-8")
        .split("\n\n")
    )
    pages = [
        _WORD_PLACEHOLDER.sub(expand_placeholder, template) for template in templates
    ]
    rows = [
        (
            html,
            "\n".join(
                text for text, _ in extract_text_blocks(html) if text.startswith("main")
            ),
        )
        for html in pages
    ]
    return create_local_df(spark, rows, "html string, main_text string").coalesce(1)


def fit_block_tree(
    labelled: DataFrame, max_blocks: int = MAX_TRAINING_BLOCKS, depth: int = TREE_DEPTH
) -> Split | Leaf:
    """Train the block classifier on html and main_text columns. A block is positive if it equals a main_text line.

    At most ``max_blocks`` blocks are sampled by hash. With no training blocks, the tree keeps every block.
    """
    pages = labelled.select(to_json(array("html", "main_text")).alias("text"))
    blocks = flat_map_texts(
        pages,
        _extract_labelled_blocks,
        "block string, features array<double>, is_main boolean",
        keep=[],
    )
    sample = (
        blocks.orderBy(xxhash64("block", "features"), "is_main")
        .limit(max_blocks)
        .drop("block")
        .collect()
    )
    if not sample:
        return Leaf(1.0)
    features, labels = map(np.array, zip(*sample))
    return fit_decision_tree(features, labels, depth, MIN_LEAF_BLOCKS)


def extract_main_text(pages: DataFrame, tree: Split | Leaf | None = None) -> DataFrame:
    """Return each row's page_id, url and text, where text is the main blocks in page order, joined by newlines.

    Null or empty html and boilerplate-only pages yield an empty string. Malformed markup is parsed leniently and
    never raises. If ``tree`` is omitted, one is trained on the pages from ``load_labelled_pages``.
    """
    tree = tree or fit_block_tree(load_labelled_pages(pages.sparkSession))

    def extract_page_text(html: bytes) -> tuple[str]:
        blocks = extract_text_blocks(html.decode(errors="replace"))
        return (
            "\n".join(
                text for text, features in blocks if predict_label(tree, features)
            ),
        )

    return map_texts(
        pages, extract_page_text, "text string", ["page_id", "url"], "html"
    )


def _extract_labelled_blocks(pages: list[bytes]) -> tuple:
    """Parse JSON ``[html, main_text]`` pairs into columns of each block's page index, text, features and label."""
    blocks = []
    for index, (html, main_text) in enumerate(map(json.loads, pages)):
        lines = set((main_text or "").split("\n"))
        blocks += (
            (index, text, [*map(float, features)], text in lines)
            for text, features in extract_text_blocks(html or "")
        )
    return tuple(zip(*blocks)) or ([], [], [], [])
