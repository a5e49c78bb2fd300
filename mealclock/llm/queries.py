"""Queries that run the corpus operators on a directory of tables with production settings.

Each query takes a Spark session and the data directory. Large outputs, such as token ids, are
returned as digests. Vocabulary files are read from ``tokenizer_dir`` (default ``$TOKENIZER_DIR``).
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mealclock.llm.bpe import BytePairEncoding
from mealclock.llm.decontamination import Decontaminator
from mealclock.llm.exact_dedup import find_exact_duplicates
from mealclock.llm.language_id import LanguageIdentifier
from mealclock.llm.language_model import NGramModel
from mealclock.llm.line_dedup import LineDeduplicator
from mealclock.llm.minhash import MinHash
from mealclock.llm.near_dedup import find_near_duplicates
from mealclock.llm.token_files import TextEncoder, read_token_files, write_token_files
from mealclock.llm.toxicity import train as train_toxicity
from mealclock.llm.url_filter import ALLOW, BLOCK, Rule, UrlFilter
from mealclock.llm.warc import WarcWriter, read_records
from mealclock.operators.lookup import Lookup
from mealclock.runtime import scratch_folder
from mealclock.sources.tables import table_path

BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the 75% that are not ``held_out``."""
    docs = read(spark, data_dir, "documents").withColumn("held_out", _in_fold(2, of=4))
    return LanguageIdentifier.fit(docs.where("NOT held_out")).predict(
        docs, ["doc_id", "held_out"]
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, training on labels not ``held_out``."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    labels = (
        read(spark, data_dir, "labels")
        .select("doc_id", "toxic")
        .where(~_in_fold(0, of=5))
    )
    training_docs = Lookup(labels.distinct(), ["doc_id"]).attach_to_few(
        docs, spread_by=None
    )
    model = train_toxicity(training_docs)
    scored = model.score(
        docs.withColumn("held_out", _in_fold(0, of=5)), ["doc_id", "held_out"]
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by log10 probability under a trigram model fit on those not ``held_out``."""
    scored = NGramModel().score(
        read(spark, data_dir, "documents"), trains=~_in_fold(2, of=7)
    )
    return scored.withColumn("trains", ~F.col("trains")).withColumnRenamed(
        "trains", "held_out"
    )


def token_files(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token shards, then read back each document's location, length and checksum."""
    vocabulary_path = resolve_vocabulary_path(WORD_VOCABULARY, tokenizer_dir)
    encoder = TextEncoder.load(vocabulary_path, END_OF_DOCUMENT_ID, by_word=True)
    output_dir = scratch_folder(spark, "token-files")
    write_token_files(read(spark, data_dir, "documents"), output_dir, encoder)
    token_records = read_token_files(spark, output_dir)
    return token_records.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove document lines that match an earlier line exactly or within edit distance 3."""
    return LineDeduplicator().deduplicate(read(spark, data_dir, "documents"))


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarise the matching items."""
    docs = read(spark, data_dir, "documents")
    benchmark = read(spark, data_dir, "benchmark")
    overlaps = Decontaminator().inspect(docs, benchmark)
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 0.85 Jaccard similarity on three-word shingles."""
    minhash = MinHash(shingle_words=3, similarity=0.85)
    return find_near_duplicates(read(spark, data_dir, "documents"), minhash).drop(
        "row_key"
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are exact duplicates after whitespace normalisation."""
    return find_exact_duplicates(read(spark, data_dir, "documents")).drop("row_key")


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by URL rule, falling back to its host's links."""
    return UrlFilter(URL_RULES).judge(read(spark, data_dir, "pages"))


def byte_bpe(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its ids and decoded text."""
    encoding = BytePairEncoding.load(
        resolve_vocabulary_path(BYTE_VOCABULARY, tokenizer_dir)
    )
    return encoding.encode(read(spark, data_dir, "documents"), decode=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def warc_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC files, then read back each record's type, size and digest."""
    output_dir = scratch_folder(spark, "warc")
    WarcWriter().write(read(spark, data_dir, "pages"), output_dir)
    return read_records(spark, output_dir, payloads=False).drop("url", "file", "offset")


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table, such as ``documents`` or ``pages``, from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, table))


def resolve_vocabulary_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return a vocabulary file's path in ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return Path(directory, name)


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``crc32(doc_id) % of`` equals ``fold``. NULL ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
