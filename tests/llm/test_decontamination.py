"""Test spaced-seed decontamination against a brute-force sliding-window search."""

import random
import re
from itertools import combinations

import pytest

from marginbook.llm.decontamination import (
    SpacedSeeds,
    find_benchmark_overlaps,
    flag_contamination,
)
from tests.builders import make_df_from_columns, sorted_rows
from tests.llm.texts import EDGE_CASE_ROWS, documents, sort_rows, generate_text, words


def overlaps_by_brute_force(doc_text, item_text):
    doc_words = re.findall(r"\w+", doc_text.lower())
    item_words = re.findall(r"\w+", item_text.lower())
    width = min(len(item_words), 13)
    for start in range(len(doc_words) - width + 1 if width >= 8 else 0):
        window = doc_words[start : start + width]
        min_distance = min(
            sum(map(str.__ne__, window, item_words[i:]))
            for i in range(len(item_words) - width + 1)
        )
        if min_distance <= (2 if width == 13 else 0):
            yield start, width, min_distance


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request):
    if request.param == "shuffled":
        request.getfixturevalue("as_if_large")


@pytest.mark.usefixtures("either_join")
def test_finds_all_overlaps_regardless_of_substitution_positions(spark):
    rng = random.Random(0)
    items = [words(rng, size, "south") for size in (13, 30, 9, 7)]
    cases = [(0, positions) for positions in combinations(range(13), 2)]
    cases += [
        (item_id, rng.sample(range(len(items[item_id])), rng.randint(0, 5)))
        for item_id in [0, 1, 1, 2, 3] * 20
    ]
    cases += [(2, [])] * 50
    texts = []
    for item_id, positions in cases:
        passage = [
            "other" if i in positions else word for i, word in enumerate(items[item_id])
        ]
        texts.append(
            " ".join(
                [
                    *words(rng, rng.randint(0, 3)),
                    *passage,
                    *words(rng, rng.randint(0, 3)),
                ]
            )
        )
    benchmark = [", ".join(item).upper() for item in items]

    docs = documents(spark, enumerate(texts))
    overlaps = find_benchmark_overlaps(
        docs, make_df_from_columns(spark, item_id=range(4), text=benchmark)
    )
    assert sorted_rows(
        overlaps, "doc_key.doc_id", "item_id", "first_word", "n_words", "n_substituted"
    ) == [
        (doc_id, item_id, *overlap)
        for doc_id, doc_text in enumerate(texts)
        for item_id, item_text in enumerate(benchmark)
        for overlap in overlaps_by_brute_force(doc_text, item_text)
    ]


@pytest.mark.usefixtures("either_join")
def test_handles_edge_cases_in_documents_and_benchmark(spark):
    rng = random.Random(1)
    passage = generate_text(rng, 20, "east")
    no_id_text = generate_text(rng, 15, "south")
    benchmark = make_df_from_columns(
        spark,
        item_id=[7, 7, 3, 4, 5, None],
        text=[passage] * 3 + [None, "", no_id_text],
    )
    contaminated = [
        (1, f"{generate_text(rng, 100_000)} {passage}"),
        (None, passage),
        (905, passage),
        (905, passage),
    ]
    flags = flag_contamination(
        documents(spark, [*contaminated, (2, no_id_text), *EDGE_CASE_ROWS]), benchmark
    )
    expected = [(doc_id, True, [3, 7], 20) for doc_id, _ in contaminated] + [
        (2, True, [], 15)
    ]
    assert sorted_rows(flags) == sort_rows(
        expected + [(doc_id, False, [], 0) for doc_id, _ in EDGE_CASE_ROWS]
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        SpacedSeeds(substitutions=3)
