"""The text preparation jobs over the tables of one folder.

Each function takes a session and the folder and returns one DataFrame with
a row per document, page or conversation; the operators that they call take
any DataFrame and return texts, spans and files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.llm import (
    bpe, chat, decontaminate, exact_dedup, licenses, ngram_scores, resampling, simhash, suffix_dedup, toxicity, unit_dedup, warc,
)
from tallyho.session import work_path
from tallyho.sources.tables import read_table


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document, encoded and decoded again."""
    return bpe.round_trip(read_table(spark, folder, "documents"))


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), words_per_shingle=3, radius=3)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the equal document that stays."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))


#: Score from which a text counts as toxic.
TOXIC_FROM = 0.3


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents, whose labels are kept for tests."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """The classifier trained on the labels that are not held out."""
    labels = read_table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    return toxicity.fit(read_table(spark, folder, "documents"), labels)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, and whether its label was held out."""
    scores = toxicity.toxicity_scores(read_table(spark, folder, "documents"), toxicity_model(spark, folder))
    return scores.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document holds, also with other numbers and names."""
    return decontaminate.leaked_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def repeated_units(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document that repeats a line or sentence of an earlier one."""
    return unit_dedup.cut_repeated_units(read_table(spark, folder, "documents"))


def web_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Every page, written to WARC archives and read back, with the capture that holds its payload."""
    archives = work_path(spark, "warc")
    warc.write_captures(read_table(spark, folder, "pages"), archives)
    captures = warc.read_captures(spark, archives, with_payload=False)
    return captures.select(
        "metadata.page_id", "response.payload_bytes", "response.payload_digest", F.col("response.type").alias("record_type"),
        F.col("metadata.revisited_page_id").alias("refers_to"),
    )


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every dialogue from the point of view of each of its participants."""
    return chat.perspectives(read_table(spark, folder, "conversations"))


def license_families(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices and families of every document."""
    documents = read_table(spark, folder, "documents")
    return licenses.license_notices(documents, licenses.fit(documents))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses when repeated strings of 100 bytes are removed."""
    return suffix_dedup.remove_repeated_passages(read_table(spark, folder, "documents")).drop("kept")


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Importance of every document for the benchmark's topics, and the tenth drawn by it."""
    return resampling.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model learnt from nine tenths of them."""
    documents = read_table(spark, folder, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    model = ngram_scores.fit(documents.where(~is_held_out))
    scores = ngram_scores.score(documents, model)
    return scores.select(
        "doc_id", is_held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score", "score",
    )
