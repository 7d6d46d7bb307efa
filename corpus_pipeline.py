"""Pipeline that turns raw documents into a packed training sequence layout.

Each stage takes the Spark session, the previous stage's output, and the table directory. All stages
except the last preserve their input columns, regardless of name. Empty input produces empty output,
texts are never truncated, and nulls in columns other than ``doc_id`` and ``text`` pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct

from staylift.llm.decontamination import find_contamination
from staylift.llm.jaccard_join import drop_near_duplicates
from staylift.llm.line_templates import drop_recurring_lines
from staylift.llm.packing import pack_documents
from staylift.llm.quality import grade_documents
from staylift.llm.queries import READABLE, quality_model
from staylift.llm.tables import drop_documents, read_table
from staylift.llm.tokens import Tokenizer
from staylift.runtime import new_scratch_path
from staylift.sources.scratch import store


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the rows that the quality model selects. Null and empty texts have the lowest grade."""
    graded = grade_documents(_wrap_rows(docs), quality_model(spark, sf_dir), READABLE)
    return graded.filter("selected").select("row.*")


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring lines and recompute ``n_chars`` for modified texts. No rows are dropped."""
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars_expr = "if(size(dropped_lines) > 0, length(text), row.n_chars)"
        row = row.withField("n_chars", expr(n_chars_expr))
    return (
        drop_recurring_lines(_wrap_rows(docs)).select(row.alias("row")).select("row.*")
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate group, and deduplicate by id and text.

    Rows with no words or a null id belong to no group and are kept.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose own text contains a benchmark passage. Null and empty texts are kept."""
    contamination = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return drop_documents(docs, contamination.filter("contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's tokens into training sequences. A null or empty text is one end token."""
    return pack_documents(docs, Tokenizer(spark).count()).drop("key")


STAGES = [
    ("quality", drop_junk),
    ("line_dedup", drop_boilerplate),
    ("near_duplicates", drop_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final result.

    Each stage's output is written as Parquet under its name in ``output_dir`` and read back by the
    next stage. ``output_dir`` defaults to a new directory in the shared scratch location.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"{output_dir}/{name}.parquet")
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the operator input columns, preserving the original columns in a ``row`` struct."""
    return docs.select("doc_id", "text", struct("*").alias("row"))
