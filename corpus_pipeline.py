"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and gives the documents it keeps, in
the columns it got; the last one gives the pieces of the sequences. ``sf_dir`` is
the folder that holds ``documents`` and the ``labels`` to learn from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossmark.llm.language_id import fit_centroids, identify_language
from crossmark.llm.line_dedup import dedup_lines
from crossmark.llm.ngram_join import ngram_groups
from crossmark.llm.packing import pack_documents, read_tokenizer
from crossmark.llm.queries import TOXIC_FROM
from crossmark.llm.storage import Workspace
from crossmark.llm.toxicity import score_toxicity
from crossmark.sources.tables import read_table


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` but for those whose ``doc_id`` is in ``rejected``; only ids meet, texts stay where they are if few are."""
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents with a toxicity of at least 0.7."""
    scores = score_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return _without(docs, scores.where(F.col("score") >= TOXIC_FROM))


def drop_unknown_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that are unlike every language seen in the ``lang`` column."""
    return _without(docs, identify_language(docs, fit_centroids(docs)).where(~F.col("accepted")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out lines that occur in an earlier document; ``n_chars`` follows the text."""
    cut = dedup_lines(docs)
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in cut.columns else cut


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of documents that share 80 % of their five-word runs, keep the first."""
    groups = ngram_groups(docs, words=5, percent=80)
    return _without(docs, groups.where("component_id <> doc_id"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Arrange the documents' tokens in sequences of 4,096."""
    return pack_documents(docs, read_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("line_dedup", drop_repeated_lines),
    ("near_copies", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written and read again."""
    work = Workspace(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = work.store(stage(spark, docs, sf_dir))
    return docs
