"""Column expressions for deriving labels and keys from text."""

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from marginbook.functions.columns import ColumnOrName

UNKNOWN_CATEGORY = "UNKNOWN"


def fill_null_label(text: ColumnOrName, label: str) -> Column:
    """Replace nulls in `text` with `label`."""
    return F.coalesce(text, F.lit(label))


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in the order given."""
    labels = [F.when(condition, label) for label, condition in conditions.items()]
    # Unlike array_compact, array_remove supports whole-stage codegen.
    return F.array_remove(F.array(*[label.otherwise("") for label in labels]), "")


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the first label whose condition is true, or null if none match."""
    return F.coalesce(
        *[F.when(condition, label) for label, condition in conditions.items()]
    )


def sku_category(sku: ColumnOrName) -> Column:
    """Extract the prefix before a SKU's first hyphen, trimmed and with ASCII letters uppercased."""
    prefix = F.when(F.instr(sku, "-") > 0, F.trim(F.substring_index(sku, "-", 1)))
    # upper is much faster than translate, but would also change non-ASCII letters.
    return (
        F.when(prefix.isNull() | (prefix == ""), UNKNOWN_CATEGORY)
        .when(F.length(prefix) == F.octet_length(prefix), F.upper(prefix))
        .otherwise(F.translate(prefix, ascii_lowercase, ascii_uppercase))
    )


def normalize_name(name: ColumnOrName) -> Column:
    """Convert a name to lowercase Unicode NFC, then collapse and trim its whitespace."""

    @F.pandas_udf("string")
    def normalize_nfc(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC")

    return F.trim(F.regexp_replace(F.lower(normalize_nfc(name)), r"[ \t\r\n]+", " "))
