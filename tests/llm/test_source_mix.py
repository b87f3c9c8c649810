"""Test source mixing against hand-computed targets and fair queueing invariants."""

import random
from collections import Counter
from itertools import accumulate

import pytest

from marginbook.llm.source_mix import (
    assign_round_robin_weights,
    mix_sources,
    apply_source_mix,
)
from tests.builders import make_df_from_columns, rows, sorted_rows
from tests.llm.texts import EDGE_CASE_ROWS, documents


@pytest.mark.usefixtures("as_if_large")
def test_mix_follows_weighted_fair_queueing_up_to_budget(spark, capsys):
    rng = random.Random(0)
    sources = ["hot"] * 300 + ["tiny"] * 4 + [None] * 60 + ["unweighted"] * 36
    corpus = [
        (n, "word " * rng.randint(1, 19), source) for n, source in enumerate(sources)
    ]
    weights = {"hot": 1.0, "tiny": 5.0, None: 0.5}
    weights_df = make_df_from_columns(
        spark, source=list(weights), weight=list(weights.values())
    )
    mix = mix_sources(documents(spark, corpus, "source"), weights_df, budget=3000)

    tiny_cap = 3 * sum(
        len(text.split()) for _, text, source in corpus if source == "tiny"
    )
    targets = {
        "hot": (3000 - tiny_cap) * 2 / 3,
        None: (3000 - tiny_cap) / 3,
        "tiny": tiny_cap,
        "unweighted": 0,
    }
    assert dict(rows(mix.sources, "source", "target")) == pytest.approx(targets)

    schedule = mix.schedule.orderBy("position").collect()
    size_by_source = Counter()
    for entry in schedule:
        size_by_source[entry.source] += entry.size
        assert entry.finish == size_by_source[entry.source] / weights[entry.source]
    assert [entry.finish for entry in schedule] == sorted(
        entry.finish for entry in schedule
    )
    assert [entry.position for entry in schedule] == [
        0,
        *accumulate(entry.size for entry in schedule[:-1]),
    ]
    assert 3000 - 19 < size_by_source.total() <= 3000
    assert all(
        abs(size_by_source[source] - target) <= 19 for source, target in targets.items()
    )
    assert +Counter(dict(rows(mix.documents, "doc_id", "n_copies"))) == Counter(
        e.doc_key.doc_id for e in schedule
    )

    shuffled = documents(spark, rng.sample(corpus, len(corpus)), "source")
    remixed = apply_source_mix(shuffled, mix_sources(shuffled, weights_df, budget=3000))
    remixed.explain()
    assert "hashpartitioning(cast(" not in capsys.readouterr().out
    assert remixed.columns == shuffled.columns
    assert rows(remixed, "doc_id") == [(entry.doc_key.doc_id,) for entry in schedule]


def test_single_source_includes_each_non_blank_edge_case_row_once(spark):
    corpus = [(*row, None) for row in [*EDGE_CASE_ROWS, (1, "long " * 100_000)]]
    docs = documents(spark, corpus, "source")
    actual = sorted_rows(
        mix_sources(docs, assign_round_robin_weights(docs, [5])).documents,
        "doc_id",
        "size",
        "n_copies",
    )
    blank_rows = [(doc_id, 0, 0) for doc_id in (901, 902, 903)]
    assert actual == [
        (1, 100_000, 1),
        *blank_rows,
        *[(904, 3, 1)] * 2,
        *[(905, 2, 1)] * 2,
        (None, 3, 1),
    ]


def test_tie_at_budget_is_broken_by_source_order(spark):
    docs = documents(spark, [(1, "x y", "b"), (2, "x y", "a")], "source")
    mix = mix_sources(docs, assign_round_robin_weights(docs, [1]), budget=3)
    assert sorted_rows(mix.documents, "doc_id", "taken") == [(1, 0), (2, 2)]


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    docs = documents(
        spark,
        [(1, "", source) for source in (None, "a", "B", "src10", "src2")],
        "source",
    )
    assert sorted_rows(assign_round_robin_weights(docs, [5, 2, 1])) == [
        ("B", 5),
        ("a", 2),
        ("src10", 1),
        ("src2", 5),
        (None, 2),
    ]
