"""Corpus table loading and document cleanup shared by all operators in this package."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    max_by,
    octet_length,
    struct,
    to_json,
)

from tallymill.sources.tables import table_path

# Word separators, for use inside a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``benchmark`` table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, keeping all columns.

    Rows with a null ID are dropped, since results could not reference them. Among rows that
    share an ID, the one whose text sorts last is kept. The duplicate check reads only the ID
    column; texts are shuffled only if duplicates exist.
    """
    docs = docs.where(col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().where(col("count") > 1).isEmpty():
        return docs
    sort_key = struct("text", to_json(struct("*")))
    return (
        docs.groupBy("doc_id")
        .agg(max_by(struct("*"), sort_key).alias("row"))
        .select("row.*")
    )


def readable(name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit(""))).alias(name)


def select_document_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``, applying ``deduplicate_by_id`` and ``readable``."""
    unique_docs = deduplicate_by_id(docs.select("doc_id", "text"))
    return unique_docs.select(
        col("doc_id").cast("long").alias("doc_id"), readable("text")
    )


def total_text_bytes(texts: DataFrame) -> int:
    """Return the total size of the ``text`` column in UTF-8 bytes."""
    return texts.agg(F.sum(octet_length("text"))).first()[0] or 0
