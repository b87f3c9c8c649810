"""Article extraction from web pages using a recurrent block labeller.

A page is a sequence of text blocks, each encoded as a vector of tag path, hashed word and structural features
(see the `block_vectors` module). A bidirectional LSTM reads the whole sequence and classifies every block
with no additional heuristics. It is trained on a sample of pages, with labels derived from their markup. Most
examples are augmented to mimic other sites (see `page_variations`), to avoid overfitting to one site's naming.

Null or empty markup, or a page without an article, produces empty text. Long pages are not truncated. Every
row is processed, including duplicates, and pass-through columns may be null. A block whose logit is exactly 0
is dropped. A labeller trained on no blocks drops every block.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.llm.batches import split_list_array, map_chunks
from marginbook.llm.block_vectors import WIDTH, vectorize_blocks
from marginbook.llm.html_blocks import parse_page
from marginbook.llm.lstm import BiLstm
from marginbook.llm.page_regions import label_article_blocks
from marginbook.llm.page_variations import augment_window
from marginbook.llm.ragged import positions
from marginbook.llm.sampling import sample_per_class
from marginbook.llm.words import decode_texts

# Blocks per training window, and windows per mini-batch.
_WINDOW_BLOCKS, _BATCH_WINDOWS = 48, 24
_WINDOWS_PER_PAGE = 2


def fit_block_labeller(
    pages: DataFrame,
    sample_pages: int = 1000,
    n_hidden: int = 16,
    steps: int = 300,
    seed: int = 0,
) -> BiLstm:
    """Train a block labeller on the `html` of at most `sample_pages` pages, sampled by a hash of their markup."""
    html_docs = pages.filter(F.col("html") != "").selectExpr(
        "html AS text", "'page' AS kind"
    )
    sample = sample_per_class(html_docs, "kind", sample_pages)
    windows = map_chunks(
        sample,
        lambda chunk: {"window": _build_labelled_windows(chunk["text"])},
        "window array<float>",
    )
    sampled_windows = (
        windows.withColumn("draw", F.xxhash64("window"))
        .orderBy("draw")
        .limit(_WINDOWS_PER_PAGE * sample_pages)
    )
    examples = [
        values.reshape(-1, WIDTH + 1)
        for values in split_list_array(sampled_windows.toArrow()["window"])
    ]
    rng = np.random.default_rng(seed)
    model = BiLstm.random(WIDTH, n_hidden, rng)
    if not examples:
        return BiLstm(*map(np.zeros_like, model))
    return model.trained(_iter_training_batches(examples, steps, rng))


def extract_articles(
    pages: DataFrame, labeller: BiLstm, carry: Sequence[str] = ("page_id", "url")
) -> DataFrame:
    """Return the `carry` columns, `text` (one line per article block), `n_blocks` and `n_kept` for each input row."""

    def extract_chunk(chunk: pa.RecordBatch) -> dict:
        parsed_pages = list(map(parse_page, decode_texts(chunk["html"])))
        n_blocks = np.array([len(page.blocks) for page in parsed_pages])
        predictions = iter(
            labeller.logits(vectorize_blocks(parsed_pages), n_blocks) > 0
        )
        articles = [
            [block.text for block in page.blocks if next(predictions)]
            for page in parsed_pages
        ]
        return {
            "text": list(map("\n".join, articles)),
            "n_blocks": n_blocks,
            "n_kept": list(map(len, articles)),
        }

    input_df = pages.select(*dict.fromkeys([*carry, "html"]))
    return map_chunks(
        input_df,
        extract_chunk,
        "text string, n_blocks long, n_kept long",
        carry=carry,
        payload="html",
    )


def _build_labelled_windows(html_texts: pa.Array) -> list[np.ndarray]:
    """Split each page into flattened windows of blocks. Each block is its feature vector followed by its label."""
    pages = list(map(parse_page, decode_texts(html_texts)))
    labels = np.array(
        [label for page in pages for label in label_article_blocks(page)], np.float32
    )
    window_starts = np.flatnonzero(
        positions(np.array([len(page.blocks) for page in pages])) % _WINDOW_BLOCKS == 0
    )
    return [
        window.ravel()
        for window in np.split(
            np.column_stack([vectorize_blocks(pages), labels]), window_starts
        )[1:]
    ]


def _iter_training_batches(
    windows: list[np.ndarray], steps: int, rng: np.random.Generator
) -> Iterator[tuple]:
    for _ in range(steps):
        batch = [
            augment_window(windows[index], rng)
            for index in rng.integers(len(windows), size=_BATCH_WINDOWS)
        ]
        blocks = np.concatenate(batch)
        yield blocks[:, :-1], np.array([len(window) for window in batch]), blocks[
            :, -1
        ] > 0
