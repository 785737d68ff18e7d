"""Exact duplicates through composable polynomial fingerprints.

A text's UTF-8 bytes are read as the digits of one number in base 256 and
reduced modulo a 128-bit prime.  Such fingerprints compose: the fingerprint of
``a + b`` is ``fingerprint(a) * 256 ** len(b) + fingerprint(b)``.  Huge texts
are therefore cut into chunks that many tasks hash at once, and the chunk
fingerprints are joined by shifting each by the length that follows it.

Texts with equal fingerprints and lengths are then compared chunk by chunk:
each task streams over its chunks and keeps only the smallest and largest
value of a (group, chunk number), so thousands of copies never meet in one
place.  A group whose smallest and largest chunk differ is no group of
copies and is divided by its texts' SHA-256.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyho.llm.workers import map_batches, text_or_empty
from tallyho.session import shared_dir

#: The largest prime below 2**128.
MODULUS = 2**128 - 159
#: Bytes of text that one task hashes or compares at once.
CHUNK_BYTES = 1 << 20


def fingerprint(data: bytes, modulus: int = MODULUS) -> int:
    """The base-256 number that ``data`` spells, modulo ``modulus``."""
    return int.from_bytes(data, "big") % modulus


def append_fingerprint(left: int, right: int, right_length: int, modulus: int = MODULUS) -> int:
    """The fingerprint of two byte strings joined, from those of the parts."""
    return (left * pow(256, right_length, modulus) + right) % modulus


def _chunks(chunk_bytes: int):
    """``array<struct<no, chunk>>`` of the binary column ``data``; one empty chunk for an empty text."""
    last = F.floor(F.greatest(F.octet_length("data") - 1, F.lit(0)) / chunk_bytes).cast("int")
    return F.transform(
        F.sequence(F.lit(0), last),
        lambda i: F.struct(i.alias("no"), F.substring(F.col("data"), i * chunk_bytes + 1, F.lit(chunk_bytes)).alias("chunk")),
    )


def text_fingerprints(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    chunk_bytes: int = CHUNK_BYTES, modulus: int = MODULUS,
) -> DataFrame:
    """``id_col, n_bytes, text_sha256, fingerprint`` (16 bytes) per row."""
    text = text_or_empty(text_col)
    rows = documents.select(
        F.col(id_col).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"),
        F.sha2(text, 256).alias("text_sha256"), text.cast("binary").alias("data"),
    )

    def hash_whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["fingerprint"] = [fingerprint(d, modulus).to_bytes(16, "big") for d in batch.pop("data")]
            yield batch

    def join_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            joined = []
            for parts in batch.pop("parts"):
                total = 0
                for part in parts:
                    total = append_fingerprint(total, int.from_bytes(part["fingerprint"], "big"), part["length"], modulus)
                joined.append(total.to_bytes(16, "big"))
            batch["fingerprint"] = joined
            yield batch

    kept = "id long, n_bytes long, text_sha256 string"
    short = map_batches(rows.where(F.col("n_bytes") <= chunk_bytes), hash_whole, f"{kept}, fingerprint binary")
    # The chunks of one huge text are dealt to many tasks; the list joined
    # afterwards has one small entry for each chunk of one text.
    chunks = rows.where(F.col("n_bytes") > chunk_bytes).select(
        "id", "n_bytes", "text_sha256", F.explode(_chunks(chunk_bytes)).alias("c")
    ).select("id", "n_bytes", "text_sha256", F.col("c.no").alias("no"), F.col("c.chunk").alias("data"),
             F.octet_length("c.chunk").alias("length"))
    hashed = map_batches(
        chunks.repartition("id", "no"), hash_whole, f"{kept}, no int, length int, fingerprint binary"
    )
    lists = hashed.groupBy("id", "n_bytes", "text_sha256").agg(
        F.array_sort(F.collect_list(F.struct("no", "length", "fingerprint"))).alias("parts")
    )
    long = map_batches(lists, join_chunks, f"{kept}, fingerprint binary")
    return short.unionByName(long).withColumnRenamed("id", id_col)


def exact_duplicates(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    chunk_bytes: int = CHUNK_BYTES, modulus: int = MODULUS,
) -> DataFrame:
    """The group of equal texts that each document belongs to.

    Returns ``id_col, keep_id, group_size, kept, text_sha256``, one row per
    input row.  Of equal texts the row with the largest id stays.  Texts are
    equal when every byte is; a null counts as the empty text, and all empty
    texts are copies of each other.  Rows that repeat an id count as rows of
    their group and share that id's decision.  Other columns are ignored; an
    empty table gives an empty result.
    """
    shared_dir(documents.sparkSession)
    marked = text_fingerprints(documents, id_col, text_col, chunk_bytes, modulus).withColumnRenamed(id_col, "id")
    marked = marked.checkpoint()
    key = ["fingerprint", "n_bytes"]
    groups = marked.groupBy(*key).agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    groups = groups.where(F.col("group_size") > 1)

    # Compare the texts of every group, chunk by chunk.
    members = marked.join(groups, key).select("id", F.col("keep_id").alias("group")).distinct()
    texts = documents.select(F.col(id_col).alias("id"), text_or_empty(text_col).cast("binary").alias("data"))
    chunks = texts.join(members, "id").select("group", F.explode(_chunks(chunk_bytes)).alias("c"))
    refuted = chunks.groupBy("group", F.col("c.no").alias("no")).agg(
        F.min("c.chunk").alias("least"), F.max("c.chunk").alias("most")
    ).where(F.col("least") != F.col("most")).select(F.col("group").alias("keep_id")).distinct()
    refuted = refuted.checkpoint()

    if not refuted.isEmpty():
        doubtful = groups.join(refuted, "keep_id", "left_semi").select(*key, F.lit(True).alias("doubtful"))
        marked = marked.join(doubtful, key, "left").withColumn(
            "fingerprint", F.when(F.col("doubtful"), F.unhex("text_sha256")).otherwise(F.col("fingerprint"))
        ).drop("doubtful")
        groups = marked.groupBy(*key).agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        groups = groups.where(F.col("group_size") > 1)
    return marked.join(groups, key, "left").select(
        F.col("id").alias(id_col),
        F.coalesce("keep_id", "id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.coalesce("keep_id", "id") == F.col("id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``documents`` whose text no row with a larger id repeats, all columns kept."""
    kept = exact_duplicates(documents, id_col, text_col).where("kept").select(id_col).distinct()
    return documents.join(kept, id_col, "left_semi")
