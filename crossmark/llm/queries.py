"""Each text operator applied, with production parameters, to a whole stored table.

Every function takes ``(spark, base)``, where ``base`` is a folder that holds
``documents``, ``labels``, ``pages`` and ``embeddings`` as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crossmark.llm import byte_bpe
from crossmark.llm.ann_search import nearest_vectors
from crossmark.llm.exact_dedup import exact_dedup
from crossmark.llm.language_id import fit_centroids, identify_language
from crossmark.llm.line_dedup import dedup_lines
from crossmark.llm.ngram_join import ngram_groups
from crossmark.llm.packing import pack_documents, read_tokenizer
from crossmark.llm.simhash_groups import simhash_groups
from crossmark.llm.source_audit import audit_sources
from crossmark.llm.token_counts import section_token_counts
from crossmark.llm.toxicity import score_toxicity
from crossmark.llm.url_filter import judge_urls
from crossmark.sources.tables import read_table

#: Calibrated probability from which a document counts as toxic.
TOXIC_FROM = 0.7


def _fold(parts: int) -> Column:
    """A fixed fold of each document, by which some documents are held out of training."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def exact_copies(spark: SparkSession, base: str) -> DataFrame:
    """Each document with the one that stays for its text; the newer half of the ids is looked up in the older half."""
    documents = read_table(spark, base, "documents")
    ends = documents.agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).first()
    middle = 0 if ends["low"] is None else (ends["low"] + ends["high"]) // 2
    older = F.coalesce(F.col("doc_id") <= middle, F.lit(True))
    return exact_dedup(documents.where(older), documents.where(~older))


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether each page may be fetched, by its URL."""
    return judge_urls(read_table(spark, base, "pages"))


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """A toxicity score for every document; every third fold of the labels is held out."""
    documents = read_table(spark, base, "documents").select("doc_id", "text")
    labels = read_table(spark, base, "labels").where(_fold(3) != 1)
    return score_toxicity(documents, labels).select(
        "doc_id",
        (_fold(3) == 1).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document; every fourth fold is held out of training."""
    documents = read_table(spark, base, "documents").select("doc_id", "text", "lang")
    model = fit_centroids(documents.where(_fold(4) != 2))
    return identify_language(documents, model).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score", "accepted"
    )


def bpe_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Every document's token count, and digests of its token ids and of the bytes they decode to."""
    ranks = byte_bpe.read_ranks()
    documents = read_table(spark, base, "documents")
    encoded = documents.select("doc_id", byte_bpe.encode(F.col("text"), ranks).alias("ids"))
    decoded = encoded.select("doc_id", "ids", byte_bpe.decode(F.col("ids"), ranks).alias("bytes"))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )


def line_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Tokens of every line of every document, adding up to the document's tokens."""
    return section_token_counts(read_table(spark, base, "documents"), byte_bpe.read_ranks())


def ngram_components(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their three-word runs."""
    return ngram_groups(read_table(spark, base, "documents"))


def deduplicated_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the lines that occur elsewhere before."""
    return dedup_lines(read_table(spark, base, "documents").select("doc_id", "text"))


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """All documents as pieces of training sequences of 4,096 tokens."""
    return pack_documents(read_table(spark, base, "documents"), read_tokenizer())


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    return nearest_vectors(read_table(spark, base, "embeddings"), F.col("vec_id") % 50 == 0)


def source_differences(spark: SparkSession, base: str) -> DataFrame:
    """How far the words of each source differ from other sources of its language, and which words do."""
    return audit_sources(read_table(spark, base, "documents"))


def fingerprint_components(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most four bits."""
    return simhash_groups(read_table(spark, base, "documents"))
