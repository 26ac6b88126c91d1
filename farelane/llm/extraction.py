"""Main text extraction for web pages: a conditional random field labels each leaf block as article or boilerplate."""

from collections.abc import Iterator
from difflib import SequenceMatcher
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from farelane.llm.arrays import to_struct_array, lengths_to_offsets
from farelane.llm.batches import map_text_chunks, with_udf_columns
from farelane.llm.crf import ChainModel, Chains
from farelane.llm.html_blocks import parse_page
from farelane.llm.html_features import (
    BLOCK_FEATURES,
    EDGE_FEATURES,
    Layout,
    to_feature_matrix,
)
from farelane.llm.rows import bounded_sample
from farelane.llm.texts import TextBatch
from farelane.session import materialized_briefly

# Pages with more blocks than this are split into several chains for training. Extraction always decodes whole pages.
MAX_TRAINING_CHAIN_LENGTH = 128


def label_by_markup(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Return pages with exactly one ``<article>``, adding its text, excluding marked boilerplate, as ``main_text``.

    These labels need no manual annotation and can train a model to find articles on pages without such markup.
    """

    def extract_articles(texts: TextBatch) -> pa.Array:
        layouts = (Layout(parse_page(html)) for html in texts.strings())
        articles = [
            (
                _join_block_texts(layout, mask)
                if (mask := layout.marked_article())
                else None
            )
            for layout in layouts
        ]
        return to_struct_array(main_text=pa.array(articles, pa.string()))

    return with_udf_columns(
        pages, extract_articles, "main_text string", html_column
    ).filter(isnotnull("main_text"))


def fit_extractor(labelled_pages: DataFrame, max_chains: int = 2_500) -> ChainModel:
    """Train on pages with ``html`` and ``main_text`` columns. ``main_text`` has one line per block; null is unlabelled.

    Pages are parsed on the cluster, and at most ``max_chains`` distinct chains are sampled by hash. A model trained
    without any labelled blocks extracts nothing.
    """
    pages = labelled_pages.filter(isnotnull("main_text")).select(
        col("html").alias("text"), "main_text"
    )
    examples = map_text_chunks(
        pages, _build_training_chains, "items binary, edges binary, labels binary"
    )
    with materialized_briefly(examples, "labelled-blocks") as (examples, _):
        sample = bounded_sample(examples, max_chains, *examples.columns).toArrow()
    items, edges, labels = (
        TextBatch.of(column.combine_chunks()) for column in sample.columns
    )
    feature_matrices = items.octets.reshape(
        -1, len(BLOCK_FEATURES)
    ), edges.octets.reshape(-1, len(EDGE_FEATURES))
    return ChainModel.fit(Chains(*feature_matrices, labels.offsets), labels.octets)


def extract_main_text(
    pages: DataFrame, model: ChainModel, html_column: str = "html"
) -> DataFrame:
    """Add a ``text`` column with the blocks classified as article content, one per line. Requires no shuffle.

    Null pages, empty pages and pages without an article produce an empty string. Malformed HTML is tolerated.
    """

    def extract_batch(texts: TextBatch) -> pa.Array:
        layouts = [Layout(parse_page(html)) for html in texts.strings()]
        chains = _build_chains(layouts)
        labels = np.split(model.decode(chains), chains.offsets[1:-1])
        return to_struct_array(
            text=pa.array(map(_join_block_texts, layouts, labels), pa.string())
        )

    return with_udf_columns(pages, extract_batch, "text string", html_column)


def _join_block_texts(layout: Layout, kept: np.ndarray | list[bool]) -> str:
    return "\n".join(block.text for block in compress(layout.page.blocks, kept))


def _build_chains(layouts: list[Layout]) -> Chains:
    return Chains(
        to_feature_matrix(
            [*chain.from_iterable(layout.block_features() for layout in layouts)],
            len(BLOCK_FEATURES),
        ),
        to_feature_matrix(
            [*chain.from_iterable(layout.edge_features() for layout in layouts)],
            len(EDGE_FEATURES),
        ),
        lengths_to_offsets(np.array([len(layout.page.blocks) for layout in layouts])),
    )


def _build_training_chains(
    texts: TextBatch, rows: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    examples = []
    for html, main_text in zip(texts.strings(), rows["main_text"].to_pylist()):
        layout = Layout(parse_page(html))
        chains, labels = _build_chains([layout]), np.zeros(
            len(layout.page.blocks), np.uint8
        )
        # Sequence alignment distinguishes an article paragraph from a teaser or menu entry with the same text.
        block_texts = [block.text for block in layout.page.blocks]
        lines = [" ".join(line.split()) for line in main_text.split("\n")]
        for start, _, length in SequenceMatcher(
            None, block_texts, lines
        ).get_matching_blocks():
            labels[start : start + length] = 1
        chains.edges[::MAX_TRAINING_CHAIN_LENGTH] = 0
        for start in range(0, len(labels), MAX_TRAINING_CHAIN_LENGTH):
            chunks = (
                array[start : start + MAX_TRAINING_CHAIN_LENGTH]
                for array in (chains.items, chains.edges, labels)
            )
            examples.append(tuple(chunk.tobytes() for chunk in chunks))
    struct_type = pa.struct(dict.fromkeys(("items", "edges", "labels"), pa.binary()))
    yield pa.RecordBatch.from_struct_array(pa.array(examples, struct_type))
