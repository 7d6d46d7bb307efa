"""Queries that run each corpus operator with standard settings on a directory of Parquet tables.

The tables are ``documents`` (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``), ``labels``
(``doc_id``, ``quality``, ``toxic``), ``benchmark`` (``item_id``, ``text``), ``embeddings``
(``vec_id``, ``embedding``, ``label``) and ``pages`` (``page_id``, ``url``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, length

from staylift.llm.class_ngrams import fit_and_score
from staylift.llm.decontamination import find_contamination
from staylift.llm.jaccard_join import link_similar_texts
from staylift.llm.line_templates import drop_recurring_lines
from staylift.llm.packing import pack_documents
from staylift.llm.projection_forest import find_near_duplicate_vectors
from staylift.llm.quality import OrdinalModel, fit_quality, grade_documents
from staylift.llm.sharding import assign_shards
from staylift.llm.tables import read_table
from staylift.llm.tokens import Tokenizer
from staylift.llm.toxicity import fit_toxicity, score_toxicity
from staylift.llm.url_filter import classify_urls
from staylift.llm.words import text_bytes
from staylift.sources.local import create_local_dataframe
from staylift.sources.scratch import scratch_tables

# Crawl policy: maps a host and path prefix to the action for matching pages.
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}

# Grades for labelled documents: low quality, well written but toxic, or well written and non-toxic.
JUNK, READABLE, GOOD = 0, 1, 2

N_FOLDS = 5
N_SHARDS = 8


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate from each document and report the removed line numbers."""
    return drop_recurring_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, blocklist_df: DataFrame | None = None
) -> DataFrame:
    """Classify each page as allowed or blocked by the crawl policy, then by ``blocklist_df``."""
    rules_df = create_local_dataframe(
        spark, URL_RULES.items(), "rule STRING, verdict STRING"
    )
    pages_df = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages_df, rules_df, blocklist_df).drop("url")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out the labels of one of five folds."""
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(0)
    model = fit_toxicity(
        docs_df, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return score_toxicity(docs_df.select("doc_id", "text"), model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        expr("int(score >= 0.5) AS predicted"),
        expr("if(score >= 0.5, worst_sentence, NULL) AS toxic_sentence"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's benchmark contamination and summarize the matching items."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return find_contamination(*tables).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate vectors and flag the one to keep in each group."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def sequence_layout(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Return the position of each document's tokens in the packed training sequences."""
    docs_df = read_table(spark, data_dir, "documents")
    return pack_documents(docs_df, Tokenizer(spark, vocabulary).count()).drop("key")


def quality_model(spark: SparkSession, data_dir: str) -> OrdinalModel:
    """Fit the quality model to grades derived from ``labels``, skipping ambiguous labels."""
    toxicity_grade_sql = f"CASE toxic WHEN 1 THEN {READABLE} WHEN 0 THEN {GOOD} END"
    ratings_df = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id",
        f"CASE quality WHEN 0 THEN {JUNK} WHEN 1 THEN {toxicity_grade_sql} END AS grade",
    )
    return fit_quality(read_table(spark, data_dir, "documents"), ratings_df)


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, and whether it is more likely readable than junk."""
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return grade_documents(docs_df, quality_model(spark, data_dir), READABLE).drop(
        "text"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model of the corpus, holding out one of five folds."""
    model, scores_df = fit_and_score(
        read_table(spark, data_dir, "documents"), _in_fold(1)
    )
    return scores_df.selectExpr(
        *["doc_id", "held_out", "n_tokens", "n_known"],
        f"{model.train_tokens}L AS train_tokens",
        *["base_score", "score", "perplexity"],
    )


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards of similar byte size, clustered by language, source and size.

    Shards are assigned by size rather than by id, so ``grown_shard`` is always null.
    """
    metadata_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "lang",
        "source",
        (length(text_bytes()).cast("bigint") + 1).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
    )
    with scratch_tables(spark) as materialize:
        sharded_df = assign_shards(
            materialize(metadata_df),
            ["lang", "source", "size"],
            N_SHARDS,
            weight=col("size"),
            identity=["doc_id", "text_crc32"],
        )
    return sharded_df.selectExpr(
        *["doc_id", "size", "text_crc32", "'bytes' AS law", "shard", "slot"],
        "int(NULL) AS grown_shard",
        "curve_index",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a group of exact and near duplicates."""
    return link_similar_texts(read_table(spark, data_dir, "documents")).drop("key")


def _in_fold(fold: int) -> Column:
    return expr(f"crc32(string(doc_id)) % {N_FOLDS} <=> {fold}")
