"""Queries that run each corpus operator with standard settings on a full table in ``data_dir``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from rentmill.llm.dedup.join import find_near_duplicate_groups
from rentmill.llm.html_text import extract_main_text
from rentmill.llm.mixing import Mix, assign_cyclic_weights, mix_sources
from rentmill.llm.packing.windows import pack_documents
from rentmill.llm.quality.additive import (
    MIN_SCORE,
    AdditiveModel,
    fit_additive_model,
    score_documents,
)
from rentmill.llm.quality.examples import Examples, collect_labelled_examples
from rentmill.llm.quality.rules import apply_quality_rules, fit_rules
from rentmill.llm.search.neighbours import (
    build_index,
    find_nearest_neighbours,
    estimate_probes_for_recall,
)
from rentmill.llm.tables import read_table
from rentmill.llm.url_filter import apply_url_rules
from rentmill.operators.bounded import create_small_dataframe

URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
SOURCE_WEIGHT_CYCLE = (5, 2, 1)
TOKENIZER_NAME = "byte_bpe_50k.json"
HOLDOUT_DIVISOR = 5
QUERY_ID_DIVISOR = 20
NUM_NEIGHBOURS = 20


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, and by which of ``URL_RULES``."""
    rules = create_small_dataframe(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, rules).drop("url")


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = _read_texts(spark, data_dir)
    return score_documents(docs, fit_quality_model(docs, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= MIN_SCORE).cast("int").alias("predicted"),
    )


def source_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words ``standard_mix`` takes from each document, with its source's target."""
    return standard_mix(read_table(spark, data_dir, "documents")).report()


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, without markup or boilerplate."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def packed_piece_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where ``standard_packing`` places each document chunk, omitting the token ids."""
    return standard_packing(_read_texts(spark, data_dir)).drop("ids")


def document_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group of exact and near duplicates, identified by its smallest id."""
    return find_near_duplicate_groups(_read_texts(spark, data_dir))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 inner-product neighbours of each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.where(col("vec_id") % QUERY_ID_DIVISOR == 0)
    index = build_index(embeddings)
    probes = estimate_probes_for_recall(index, queries, NUM_NEIGHBOURS)
    return find_nearest_neighbours(index, queries, NUM_NEIGHBOURS, probes).drop(
        "partition"
    )


def document_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and its heuristic and learned rule results."""
    docs = _read_texts(spark, data_dir)
    return apply_quality_rules(
        docs, fit_rules(_load_training_examples(docs, data_dir))
    ).drop("text")


def fit_quality_model(docs: DataFrame, data_dir: str) -> AdditiveModel:
    """Fit the classifier on ``docs`` and the labels in ``data_dir``, excluding the holdout set."""
    return fit_additive_model(_load_training_examples(docs, data_dir))


def standard_mix(docs: DataFrame) -> Mix:
    """Mix sources weighted 5, 2 and 1 to 1.5 times the corpus size, capped at two epochs."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE), 1.5, max_epochs=2
    )


def standard_packing(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 1,024-token sequences, with a checksum of each chunk's token ids.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_file = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{TOKENIZER_NAME}"
    checksum = crc32("ids").alias("ids_crc32")
    position_cols = ("sequence_id", "offset", "row_id")
    chunks = pack_documents(docs, tokenizer_file)
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", *position_cols, "ids"
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % HOLDOUT_DIVISOR).eqNullSafe(0)


def _load_training_examples(docs: DataFrame, data_dir: str) -> Examples:
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return collect_labelled_examples(docs, labels.where(~_is_held_out()))
