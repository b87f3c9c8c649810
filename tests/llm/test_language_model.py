"""Test the hidden Markov model against brute-force path enumeration, and scores against Python token counts."""

import math
import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from marginbook.llm.hidden_markov import HiddenMarkov
from marginbook.llm.language_model import fit_language_model, score_texts
from tests.builders import rows
from tests.llm.texts import EDGE_CASE_ROWS, documents, generate_text

SEQUENCES = [[0, 3, 1], [2], [1, 1, 0, 3, 2], [3, 0, 0]]


@pytest.fixture
def chain():
    dirichlet = np.random.default_rng(0).dirichlet
    return HiddenMarkov(
        dirichlet([1] * 3), dirichlet([1] * 3, size=3), dirichlet([1] * 4, size=3)
    )


def enumerate_state_paths(hmm, symbols):
    for states in product(range(3), repeat=len(symbols)):
        transition_prob = math.prod(
            hmm.transition[state_pair] for state_pair in pairwise(states)
        )
        yield states, hmm.initial[states[0]] * transition_prob * hmm.emission[
            states, symbols
        ].prod()


def tokenize(text):
    return [*(text or "").encode().lower().split(), None]


def test_forward_backward_matches_sum_over_all_paths(chain):
    likelihoods = [
        sum(path_prob for _, path_prob in enumerate_state_paths(chain, symbols))
        for symbols in SEQUENCES
    ]
    expected = np.zeros(chain.counts_shape)
    for symbols, likelihood in zip(SEQUENCES, likelihoods, strict=True):
        for states, path_prob in enumerate_state_paths(chain, symbols):
            transitions = [
                (state, 1 + next_state) for state, next_state in pairwise(states)
            ]
            emissions = [
                (state, 4 + symbol)
                for state, symbol in zip(states, symbols, strict=True)
            ]
            for index in [(states[0], 0), *transitions, *emissions]:
                expected[index] += path_prob / likelihood

    batch = (np.concatenate(SEQUENCES), np.array([3, 1, 5, 3]))
    counts = np.zeros(chain.counts_shape)
    chain.add_expected_counts(*batch, counts)
    assert counts == pytest.approx(expected)
    assert chain.log10_likelihood(*batch) == pytest.approx(np.log10(likelihoods))


@pytest.mark.usefixtures("as_if_large")
def test_counts_are_exact_for_frequent_rare_and_unseen_words(spark):
    rng = random.Random(0)
    train_rows = [
        *[(n, generate_text(rng, 80)) for n in range(20)],
        *EDGE_CASE_ROWS,
        (30, "Hot hot\x0bHÖT " * 10_000),
    ]
    eval_rows = [*train_rows, (31, "unseen " * 500), (32, generate_text(rng, 300))]
    model = fit_language_model(
        documents(spark, train_rows), states=2, iterations=1, frequent_words=10
    )
    result = rows(
        score_texts(documents(spark, eval_rows), model, carry=["doc_id", "text"])
    )

    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    assert (model.n_tokens, model.n_distinct) == (counts.total(), len(counts))
    assert Counter(row[:2] for row in result) == Counter(eval_rows)
    for _, text, n_tokens, n_known, unigram_score, score, _ in result:
        freqs = [counts[token] for token in tokenize(text)]
        assert (n_tokens, n_known) == (len(freqs), np.count_nonzero(freqs))
        assert unigram_score == pytest.approx(
            np.log10(np.add(freqs, 1) / (counts.total() + len(counts) + 1)).sum()
        )
        assert -math.inf < score < 0


def test_states_learn_languages_and_rare_word_probabilities_are_normalized(spark):
    rng = random.Random(1)
    train_rows = [
        (n, generate_text(rng, 200, ["north", "south"][n % 2])) for n in range(100)
    ]
    model = fit_language_model(
        documents(spark, train_rows), states=4, frequent_words=100
    )
    north, south = (
        generate_text(rng, 100, language).split() for language in ("north", "south")
    )
    vocabulary = {word for _, text in train_rows for word in text.split()} | {"unseen"}
    texts = [
        " ".join(north + south),
        " ".join(rng.sample(north + south, 200)),
        *vocabulary,
    ]
    scores = dict(
        rows(score_texts(documents(spark, enumerate(texts)), model), "doc_id", "score")
    )
    assert scores.pop(0) > scores.pop(1) + 10

    initial, transition, emission = model.chain
    single_word_prob = (initial * (1 - emission[:, 0])) @ transition @ emission[:, 0]
    assert sum(10**score for score in scores.values()) == pytest.approx(
        single_word_prob
    )


def test_empty_model_treats_all_tokens_as_unknown(spark):
    model = fit_language_model(documents(spark, []), iterations=1)
    scores = score_texts(documents(spark, [(1, "two words")]), model)
    assert rows(scores, "n_tokens", "n_known", "unigram_score", "perplexity") == [
        (3, 0, 0.0, pytest.approx(2))
    ]
