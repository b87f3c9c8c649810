"""Helpers for building synthetic test corpora."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "north": "sk tr hol fj ek var sten ung".split(),
    "south": "la mio zza ci pe rro qui ba".split(),
    "east": "жи ло ств пра ка ный щу дро".split(),
    "west": "wy dd ach llw gw oe ydd ff".split(),
}

# Column names the operators use internally, added to test inputs to expose name collisions.
CLASHING_COLUMNS = """doc_key row row_id score size words tokens line label draw queue position count seed
    set_id component kept rejected weight n_tokens start held_out lines _salt _slice""".split()

# Null and blank texts, a null id, a duplicate row and an id shared by two different texts.
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\n"),
    (None, "no id here"),
    (904, "said twice over"),
    (904, "said twice over"),
    (905, "one thing"),
    (905, "quite another"),
]


def words(rng: random.Random, count: int, language: str = "north") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def generate_text(rng: random.Random, word_count: int, language: str = "north") -> str:
    return " ".join(words(rng, word_count, language))


def documents(
    spark: SparkSession, rows: Iterable[Sequence], *extra_columns: str
) -> DataFrame:
    """Build a DataFrame of `doc_id`, `text`, extra string columns and `CLASHING_COLUMNS`, in up to two partitions."""
    schema = pa.schema(
        [
            ("doc_id", pa.int64()),
            *[(name, pa.string()) for name in ("text", *extra_columns)],
        ]
    )
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    return (
        spark.createDataFrame(table)
        .coalesce(2)
        .withColumns(dict.fromkeys(CLASHING_COLUMNS, F.lit("extra")))
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples sorted with nulls last, matching `sorted_rows`."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )
