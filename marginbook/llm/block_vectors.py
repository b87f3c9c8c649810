"""Per-block feature vectors for the block labeller.

Each vector encodes a block's tag path, words and structure. No feature encodes the label itself: the labeller
must infer whether a block belongs to the article from the vectors of the whole page.
"""

import zlib
from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from marginbook.llm.html_blocks import Element, Page
from marginbook.llm.page_regions import (
    ARTICLE_TAGS,
    find_containers,
    find_boilerplate_elements,
)
from marginbook.llm.ragged import sequence_ids
from marginbook.llm.words import lower_word_hashes

_PATH_BITS, _WORD_BUCKETS = 64, 32
# Markup and structural features generalise across sites, so scale them up to be learned before the hashed ones.
EMPHASIS = 3.0

# Multi-hot encoding of the hashed tags and names on the path.
PATH = slice(0, _PATH_BITS)
# Fraction of the block's words in each hash bucket.
WORDS = slice(PATH.stop, PATH.stop + _WORD_BUCKETS)
# Flags for whether the path contains a boilerplate element, an article or main element, and an h1 heading.
FURNITURE, DECLARED, HEADLINE = range(WORDS.stop, WORDS.stop + 3)
# Block size, link density, the container's non-link text length relative to the page's largest, and whether the
# previous and next blocks share that container. The last feature is a constant bias term.
SIZE, LINKS, BULK, CONTINUES, IS_CONTINUED, _CONSTANT = range(
    HEADLINE + 1, HEADLINE + 7
)
WIDTH = _CONSTANT + 1


def vectorize_blocks(pages: Sequence[Page]) -> np.ndarray:
    """Build a feature matrix with one row per block, concatenated across pages."""
    texts = [block.text for page in pages for block in page.blocks]
    hashes, n_words = lower_word_hashes(pa.array([*texts, ""]))
    n_words = n_words[:-1]
    flat_indices = sequence_ids(n_words) * _WORD_BUCKETS + (
        hashes % _WORD_BUCKETS
    ).view(np.int64)
    word_counts = np.bincount(
        flat_indices, minlength=len(texts) * _WORD_BUCKETS
    ).reshape(-1, _WORD_BUCKETS)
    path_bits = np.array(
        [bits for page in pages for bits in _encode_path_bits(page)], np.uint64
    )
    structural_features = np.array(
        [features for page in pages for features in _places(page)]
    ).reshape(-1, 7)

    vectors = np.ones((len(texts), WIDTH), np.float32)
    vectors[:, PATH] = (
        np.unpackbits(path_bits.view(np.uint8)).reshape(-1, _PATH_BITS) / 2
    )
    vectors[:, WORDS] = word_counts / n_words[:, None]
    vectors[:, SIZE] = np.tanh(np.log(n_words) / 4)
    vectors[
        :, [FURNITURE, DECLARED, HEADLINE, LINKS, BULK, CONTINUES, IS_CONTINUED]
    ] = structural_features
    vectors[:, [FURNITURE, DECLARED, HEADLINE, LINKS, BULK]] *= EMPHASIS
    return vectors


def _encode_path_bits(page: Page) -> list[int]:
    bits_by_element = {None: 0}
    for element in page.elements:
        path_bits = bits_by_element[element.parent]
        for name in (element.tag, *element.names):
            path_bits |= 1 << zlib.crc32(name.encode()) % _PATH_BITS
        bits_by_element[element] = path_bits
    return [bits_by_element[block.element] for block in page.blocks]


def _places(page: Page) -> list[tuple[float, ...]]:
    boilerplate = find_boilerplate_elements(page)
    container_by_element = find_containers(page)
    article_elements = _find_elements_within(page, ARTICLE_TAGS)
    h1_elements = _find_elements_within(page, ("h1",))
    containers = [container_by_element[block.element] for block in page.blocks]
    text_lengths = Counter()
    for block, container in zip(page.blocks, containers, strict=True):
        if block.element not in boilerplate:
            text_lengths[container] += len(block.text) * (1 - block.link_share)
    max_text_length = max(text_lengths.values(), default=0) or 1
    neighbours = zip(
        page.blocks,
        containers,
        [None, *containers],
        [*containers[1:], None],
        strict=False,
    )
    return [
        (
            block.element in boilerplate,
            block.element in article_elements,
            block.element in h1_elements,
            block.link_share,
            text_lengths[container] / max_text_length,
            container is prev_container,
            container is next_container,
        )
        for block, container, prev_container, next_container in neighbours
    ]


def _find_elements_within(page: Page, tags: Sequence[str]) -> set[Element]:
    matches = set()
    for element in page.elements:
        if element.tag in tags or element.parent in matches:
            matches.add(element)
    return matches
