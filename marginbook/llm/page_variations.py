"""Data augmentation that simulates other site layouts, since a sample only covers a corpus's common ones.

A window is a sequence of consecutive blocks. Each row holds a block's feature vector followed by its label.
"""

import numpy as np

from marginbook.llm.block_vectors import (
    BULK,
    DECLARED,
    EMPHASIS,
    FURNITURE,
    HEADLINE,
    LINKS,
    PATH,
    SIZE,
    WIDTH,
    WORDS,
)
from marginbook.llm.page_regions import MENU_LINKS

_LABEL_INDEX = WIDTH
# Features that describe the block's container.
_CONTAINER = slice(BULK, WIDTH - 1)


def augment_window(window: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Return a copy with randomised path, word and markup features, or the original with probability 0.25."""
    if rng.random() < 0.25:
        return window
    window = rng.choice(
        [_mask_article_markers, _mask_boilerplate_markers, _shuffle_blocks]
    )(window.copy(), rng)
    window[:, PATH] = (rng.random(window[:, PATH].shape) < 0.15) / 2
    window[:, WORDS] = rng.permutation(window[:, WORDS], axis=1)
    return window


def _mask_article_markers(window: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Clear the article markers and, half the time, the headline's container features to simulate a detached one."""
    window[:, DECLARED] = 0
    if rng.random() < 0.5:
        window[window[:, HEADLINE] > 0, _CONTAINER] = 0
    return window


def _mask_boilerplate_markers(
    window: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Clear both boilerplate and article markers, so boilerplate text counts as prose."""
    window[window[:, FURNITURE] > 0, BULK] = EMPHASIS * rng.random() / 2
    window[:, FURNITURE] = 0
    return _mask_article_markers(window, rng)


def _shuffle_blocks(window: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Shuffle blocks and their features, and simulate boilerplate and links inside the article.

    This teaches the model that markers apply regardless of a block's size, container or position.
    """
    # Drop in-article links before shuffling, because their labels depend on neighbouring blocks.
    is_article_link = (window[:, [DECLARED, LINKS]] > 0).all(axis=1) & (
        window[:, FURNITURE] == 0
    )
    window = rng.permutation(window[~is_article_link])
    marked_rows = np.flatnonzero(window[:, [FURNITURE, DECLARED]].any(axis=1))
    window[marked_rows, SIZE] = rng.permutation(window[marked_rows, SIZE])
    window[marked_rows, _CONTAINER] = rng.permutation(window[marked_rows, _CONTAINER])
    boilerplate_rows = np.flatnonzero(window[:, FURNITURE])
    window[boilerplate_rows, DECLARED] = EMPHASIS * rng.integers(
        2, size=len(boilerplate_rows)
    )
    window[boilerplate_rows, HEADLINE] = EMPHASIS * (
        rng.random(len(boilerplate_rows)) < 0.2
    )

    paragraph_rows = np.flatnonzero(
        (window[:, [DECLARED, _LABEL_INDEX]] > 0).all(axis=1) & (window[:, LINKS] == 0)
    )
    if not len(paragraph_rows):
        return window
    anchor_row = rng.choice(paragraph_rows)
    n_links = rng.integers(1, MENU_LINKS + 2)
    new_blocks = window[[anchor_row] * (n_links + 1)]
    new_blocks[1:, [SIZE, LINKS, _LABEL_INDEX]] = (
        rng.random() / 2,
        EMPHASIS,
        n_links < MENU_LINKS,
    )
    return np.insert(window, anchor_row + rng.integers(2), new_blocks, axis=0)
