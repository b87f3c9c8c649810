"""Table readers and document join keys for a text corpus."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marginbook.llm.staging import join_lookup_table
from marginbook.runtime.filesystem import literal

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Corpus:
    """A directory of Parquet tables, each named `<table>.parquet`."""

    spark: SparkSession
    folder: str

    @property
    def documents(self) -> DataFrame:
        return self._read(
            "documents",
            "doc_id long, text string, lang string, source string, n_chars long",
        )

    @property
    def labels(self) -> DataFrame:
        """Labels for a subset of documents: `quality` is 1 if good, and `toxic` is 1 if toxic."""
        return self._read("labels", "doc_id long, quality int, toxic int")

    @property
    def benchmark(self) -> DataFrame:
        """Evaluation items that must be excluded from training data."""
        return self._read("benchmark", "item_id long, text string")

    @property
    def pages(self) -> DataFrame:
        return self._read("pages", "page_id long, url string, html string")

    def _read(self, table_name: str, schema: str) -> DataFrame:
        df = self.spark.read.parquet(literal(f"{self.folder}/{table_name}.parquet"))
        return df.select(
            *[
                F.col(field.name).cast(field.dataType)
                for field in StructType.fromDDL(schema)
            ]
        )


def doc_key() -> Column:
    """Build a composite join key from `doc_id` and a hash of `text`, to handle null or duplicate IDs."""
    # Keep the hash nullable so its type matches the schema on read. A cast between the two would add a shuffle.
    text_hash = F.when(F.isnotnull("text"), F.xxhash64("text")).alias("text_hash")
    return F.struct(F.col("doc_id"), text_hash).alias("doc_key")


def with_doc_key(docs: DataFrame) -> DataFrame:
    """Return `doc_key` with the input columns nested in a `row` struct to avoid name collisions."""
    return docs.select(doc_key(), F.struct("*").alias("row"))


def join_on_doc_key(
    docs: DataFrame, doc_results: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join to a table with one row per `doc_key`. That table grows with the corpus, so it is never broadcast."""
    return docs.join(doc_results.hint("shuffle_hash"), "doc_key", how)


def with_labels(docs: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Return `doc_id`, `text` and each document's maximum `label`, which is null if it is unlabelled."""
    doc_labels = labels.groupBy("doc_id").agg(F.max(label_col).alias("label"))
    return join_lookup_table(
        docs.select("doc_id", "text"), doc_labels, "doc_id", "left"
    )
