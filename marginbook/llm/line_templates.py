"""Boilerplate line removal based on template mining.

Lines are parsed like log messages (He et al., 2017), using a fixed-depth tree keyed on the token count
and the leading tokens. Tokens containing a digit, `@` or `://` are masked as variables up front. Within
a leaf, other tokens are masked if they are much less frequent at their position than most of the
line's tokens. This only requires counts, so the result is independent of line order and a skewed leaf
is not collected into a single task.

    Posted by alice on 2025-06-30 in general news  ->  Posted by <*> on <*> in general news

Lines are split on `\\n` and tokens on ASCII whitespace. Blank lines and null texts are preserved, and
texts and lines are never truncated. Rows with the same id and text count as one document, and null ids
are allowed. Duplicates with different ids count separately and lose all their lines if there are enough
of them, so deduplicate documents first. Empty input produces an empty result.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginbook.llm.corpus import WORD, doc_key, join_on_doc_key
from marginbook.llm.staging import join_lookup_table, materialise

WILDCARD = "<*>"
_VARIABLE_TOKEN_PATTERN = "[0-9@]|://"


class RecurringLines(NamedTuple):
    """Recurring `templates` (`template`, `n_documents`) and their matching `lines` (`doc_key`, `line_no`).

    Both DataFrames include the join key `template_id`.
    """

    templates: DataFrame
    lines: DataFrame


def find_recurring_lines(
    docs: DataFrame,
    min_documents: int = 5,
    leading_tokens: int = 2,
    similarity: float = 0.7,
) -> RecurringLines:
    """Find the templates that occur in at least `min_documents` documents.

    `similarity` is the minimum fraction of a line's tokens left unchanged when generalising within a leaf.
    """
    texts = docs.select(doc_key(), "text")
    all_lines = texts.select(
        "doc_key", F.posexplode(_split_lines()).alias("line_no", "line")
    )
    parsed = _with_tokens(all_lines.filter(F.col("line").rlike(WORD))).select(
        "doc_key",
        "line_no",
        F.xxhash64(F.size("tokens"), F.slice("tokens", 1, leading_tokens)).alias(
            "leaf"
        ),
        F.xxhash64("tokens").alias("shape"),
    )
    parsed = materialise(parsed, "parsed-lines")
    frequent_leaves = (
        parsed.groupBy("leaf")
        .count()
        .filter(F.col("count") >= min_documents)
        .select("leaf")
    )
    lines = materialise(
        join_lookup_table(
            parsed, materialise(frequent_leaves, "leaves"), "leaf", "left_semi"
        ),
        "leaf-lines",
    )

    templates = materialise(
        _derive_templates(_count_token_patterns(texts, lines), similarity),
        "line-templates",
    )
    templates = templates.withColumn("template_id", F.xxhash64("template"))
    matched = join_lookup_table(
        lines, templates.drop("template"), ["leaf", "shape"]
    ).select("doc_key", "line_no", "template_id")
    matched = materialise(matched, "matched-lines")
    doc_counts = matched.groupBy("template_id").agg(
        F.count_distinct("doc_key").alias("n_documents")
    )
    recurring = materialise(
        doc_counts.filter(F.col("n_documents") >= min_documents), "recurring-templates"
    )
    return RecurringLines(
        templates.select("template_id", "template")
        .distinct()
        .join(recurring, "template_id"),
        join_lookup_table(matched, recurring, "template_id", "left_semi"),
    )


def drop_lines(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Remove `lines` from `docs`, returning `doc_id`, `text`, the original `n_lines` and `n_dropped` per row."""
    lines_to_drop = materialise(
        lines.groupBy("doc_key").agg(F.collect_set("line_no").alias("dropped")),
        "doomed-lines",
    )
    joined = join_on_doc_key(
        docs.select(doc_key(), "text"), lines_to_drop, "left"
    ).select(
        "doc_key.doc_id",
        _split_lines().alias("lines"),
        F.expr("coalesce(dropped, array()) AS dropped"),
    )
    remaining_lines = F.expr(
        "transform(array_except(sequence(0, array_size(lines) - 1), dropped), n -> lines[n])"
    )
    return joined.select(
        "doc_id",
        F.array_join(remaining_lines, "\n").alias("text"),
        F.expr("CAST(coalesce(array_size(lines), 0) AS LONG) AS n_lines"),
        F.expr("CAST(size(dropped) AS LONG) AS n_dropped"),
    )


def _split_lines() -> Column:
    return F.split("text", "\n")


def _with_tokens(lines: DataFrame) -> DataFrame:
    """Add the masked `tokens` of each `line`. Lines with only variable tokens count as data and stay unmasked."""
    words = F.col("words")
    masked = F.transform(
        words,
        lambda word: F.when(word.rlike(_VARIABLE_TOKEN_PATTERN), WILDCARD).otherwise(
            word
        ),
    )
    is_mixed = F.col("line").rlike(_VARIABLE_TOKEN_PATTERN) & F.exists(
        words, lambda word: ~word.rlike(_VARIABLE_TOKEN_PATTERN)
    )
    tokenised = lines.withColumn("words", F.regexp_extract_all("line", F.lit(WORD), 0))
    return tokenised.withColumn(
        "tokens", F.when(is_mixed, masked).otherwise(words)
    ).drop("words")


def _count_token_patterns(texts: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each distinct token pattern in `lines` with its document count, reading `tokens` from one example."""
    patterns = lines.groupBy("leaf", "shape").agg(
        F.count_distinct("doc_key").alias("weight"),
        F.min(F.struct("doc_key", "line_no")).alias("example"),
    )
    examples_by_doc = patterns.groupBy("example.doc_key").agg(
        F.collect_list(F.struct("leaf", "shape", "weight", "example.line_no")).alias(
            "wanted"
        )
    )
    source_docs = join_on_doc_key(texts, materialise(examples_by_doc, "example-lines"))
    examples = source_docs.select(_split_lines().alias("lines"), "wanted").select(
        "lines", F.inline("wanted")
    )
    examples = examples.select(
        "leaf", "shape", "weight", F.expr("lines[line_no] AS line")
    ).distinct()
    return materialise(_with_tokens(examples).drop("line"), "line-shapes")


def _derive_templates(patterns: DataFrame, similarity: float) -> DataFrame:
    """Derive each pattern's `template` by masking tokens with at most half of the pattern's typical support."""
    tokens = patterns.select(
        "leaf", "shape", "weight", F.posexplode("tokens").alias("position", "token")
    )
    tokens = tokens.withColumn("node", F.xxhash64("leaf", "position", "token")).drop(
        "token"
    )
    token_support = materialise(
        tokens.groupBy("node").agg(F.sum("weight").alias("support")), "token-support"
    )
    pattern_supports = (
        join_lookup_table(tokens, token_support, "node")
        .groupBy("leaf", "shape")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(position, support))).support AS supports"
            )
        )
    )
    min_unchanged = F.greatest(F.ceil(F.size("supports") * similarity), F.lit(1)).cast(
        "int"
    )
    pattern_stats = pattern_supports.withColumn(
        "typical", F.element_at(F.sort_array("supports", asc=False), min_unchanged)
    )
    template = F.zip_with(
        "tokens",
        "supports",
        lambda token, support: F.when(2 * support > F.col("typical"), token).otherwise(
            WILDCARD
        ),
    )
    return patterns.join(pattern_stats, ["leaf", "shape"]).select(
        "leaf", "shape", F.array_join(template, " ").alias("template")
    )
