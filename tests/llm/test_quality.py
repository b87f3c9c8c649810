"""Test quality metrics against a Python reference, and the likelihood-ratio filter on synthetic low-quality text."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from marginbook.llm.corpus import WORD
from marginbook.llm.quality import fit_likelihood_ratios, evaluate_quality
from tests.builders import sorted_rows
from tests.llm.texts import EDGE_CASE_ROWS, documents, sort_rows, generate_text, words


def compute_expected_quality_metrics(text):
    tokens = re.findall(WORD, text)
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    trigrams = [tuple(tokens[i : i + 3]) for i in range(len(tokens) - 2)]
    trigram_counts = Counter(trigrams)
    n_repeated = len(
        {
            i + n
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for n in range(3)
        }
    )
    failed = len(tokens) < 50 or 2 * n_repeated > len(tokens)
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
        not failed,
    )


def test_applies_only_rule_based_filters_without_trusted_text(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "A",
        "дуб",
        "🙂",
        "<#>",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\x0b",
        "\xa0",
        "\x1c",
        "\x00",
        "long" * 5,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 400))) for _ in range(200)]
    vocabulary = [f"w{n}" for n in range(75)]
    # Both thresholds are inclusive: exactly 50 words passes, as does exactly 50% repetition.
    boundary_cases = [
        vocabulary[:49],
        vocabulary[:50],
        vocabulary + vocabulary[:25],
        vocabulary[:74] + vocabulary[:25],
    ]
    corpus = [
        *enumerate(
            [
                *texts,
                *map(" ".join, boundary_cases),
                generate_text(rng, 200_000),
                "x" * 100_000,
            ]
        ),
        *EDGE_CASE_ROWS,
    ]
    docs = documents(spark, corpus)
    result = evaluate_quality(
        docs,
        fit_likelihood_ratios(docs, trusted=F.lit(None).cast("boolean")),
        threshold=0,
    )
    expected = sort_rows(
        (doc_id, *compute_expected_quality_metrics(text or ""))
        for doc_id, text in corpus
    )
    assert sorted_rows(result.drop("log_ratio")) == expected


def test_drops_noisy_text_that_passes_rules_and_keeps_clean_untrusted_text(spark):
    rng = random.Random(1)
    clean_texts = [generate_text(rng, rng.randint(60, 900)) for _ in range(400)]
    noisy_texts = [
        separator.join(words(rng, 400)) for separator in ["| ", "### ", "!! "] * 20
    ]
    docs = documents(spark, enumerate(clean_texts + noisy_texts))
    result = evaluate_quality(
        docs, fit_likelihood_ratios(docs, trusted=F.col("doc_id") < 200)
    )
    assert sorted_rows(result, "doc_id", "base_failed", "kept") == [
        (n, False, n < 400) for n in range(460)
    ]
