"""Extract the main text of web pages by classifying text blocks with a decision tree.

As in Kohlschütter et al., "Boilerplate Detection using Shallow Text Features" (2010), a page is a
flat list of blocks, each classified by the word count and link density of the block and its
neighbours. The tree also uses features from the enclosing markup when available.
"""

from collections.abc import Iterable
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillsight.llm.html_blocks import block_features, text_blocks
from tillsight.llm.html_examples import example_pages
from tillsight.llm.sampling import sample_by_hash
from tillsight.llm.trees import Forest, fit_decision_tree
from tillsight.llm.workers import with_computed_column


def fit_block_classifier(
    labelled_pages: DataFrame | None = None, max_pages: int = 1000, max_depth: int = 8
) -> Forest:
    """Train a block classifier on at most ``max_pages`` rows of ``html`` and ``main_text``.

    A block is labelled as content if it matches a line of the main text. Rows with a null in either
    column are ignored. Defaults to the synthetic pages in ``html_examples``.
    """
    pages: Iterable[tuple[str, str]] = example_pages()
    if labelled_pages is not None:
        distinct_pages = labelled_pages.select("html", "main_text").dropna().distinct()
        pages = sample_by_hash(distinct_pages, "html", max_pages).collect()
    features, labels = [block_features([])], []
    for html, main_text in pages:
        blocks, content_lines = text_blocks(html), set(main_text.split("\n"))
        features.append(block_features(blocks))
        labels.extend(block.text in content_lines for block in blocks)
    return fit_decision_tree(np.concatenate(features), np.array(labels), max_depth)


def with_main_text(
    pages: DataFrame, classifier: Forest, output_col: str = "text"
) -> DataFrame:
    """Add or replace a column with the content blocks of each row's full ``html``, one per line.

    Scripts, styles, comments and hidden elements are always excluded. Null pages and pages with no
    content blocks produce an empty string.
    """

    def extract_main_text(html_batch: pa.Array) -> pa.Array:
        parsed_pages = [text_blocks(html) for html in html_batch.tolist()]
        features = np.concatenate(
            [block_features(blocks) for blocks in ([], *parsed_pages)]
        )
        # The iterator is shared across pages; each page consumes one prediction per block.
        predictions = iter((classifier.predict(features) >= 0.5).tolist())
        texts = [
            "\n".join(block.text for block in compress(page, predictions))
            for page in parsed_pages
        ]
        return pa.array(texts, pa.string())

    return with_computed_column(pages, output_col, "string", extract_main_text, "html")
