"""Test that templated boilerplate lines are removed and all other text is preserved byte for byte."""

import random

import pytest

from marginbook.llm.line_templates import drop_lines, find_recurring_lines
from tests.builders import sorted_rows
from tests.llm.texts import EDGE_CASE_ROWS, documents, sort_rows, generate_text, words


@pytest.mark.usefixtures("as_if_large")
def test_drops_recurring_templates_and_preserves_other_lines(spark):
    rng = random.Random(0)
    corpus, expected = [], []
    for n in range(60):
        # The names and email addresses are synthetic.
        name = "".join(words(rng, 3, "south"))
        boilerplate = [
            f"Posted by {name} on 2025-06-{n} in the general news section",
            f" Write  to {name}@example.org\r",
            *["Just enough of these"] * (n < 3),
        ]
        content_lines = [
            f"Posted by {generate_text(rng, 8)}",
            "",
            f"{n} {n * n}",
            *["Too few of these"] * 5 * (n < 2),
            *[generate_text(rng, 30) for _ in range(1000 * (n == 7))],
        ]
        lines = [boilerplate[0], *content_lines, *boilerplate[1:]]
        corpus.append((n, "\n".join(lines)))
        expected.append((n, "\n".join(content_lines), len(lines), len(boilerplate)))
    unchanged_rows = [*EDGE_CASE_ROWS, (904, "said twice over")]
    corpus += [*unchanged_rows, (None, "Write to nobody@example.org")]
    expected += [
        (doc_id, text, 0 if text is None else text.count("\n") + 1, 0)
        for doc_id, text in unchanged_rows
    ]
    expected.append((None, "", 1, 1))

    docs = documents(spark, corpus)
    templates, lines = find_recurring_lines(docs, min_documents=3)
    assert sorted_rows(templates, "template", "n_documents") == [
        ("Just enough of these", 3),
        ("Posted by <*> on <*> in the general news section", 60),
        ("Write to <*>", 61),
    ]
    assert sorted_rows(drop_lines(docs, lines)) == sort_rows(expected)
