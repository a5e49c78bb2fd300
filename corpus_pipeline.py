"""From raw documents to token ids: filter by language, deduplicate, decontaminate, encode.

Each stage takes a Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve the input columns, regardless of their names, and every
stage accepts an empty DataFrame.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealclock.llm.bpe import BytePairEncoding
from mealclock.llm.decontamination import Decontaminator
from mealclock.llm.exact_dedup import drop_copies
from mealclock.llm.language_id import LanguageIdentifier
from mealclock.llm.minhash import MinHash
from mealclock.llm.near_dedup import drop_near_copies
from mealclock.llm.queries import BYTE_VOCABULARY, read, resolve_vocabulary_path
from mealclock.runtime import run_in_steps
from mealclock.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the languages labelled in the ``lang`` column.

    Texts that are NULL or contain no letters are dropped. Unlabelled rows are classified like any
    other, and duplicate rows get the same result. If no row is labelled, all texts containing a
    letter are kept. Long texts are not truncated.
    """
    identifier = LanguageIdentifier.fit(docs)
    if not identifier.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return identifier.filter(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ at most in whitespace, keeping the row with the smallest id.

    NULL text is treated as empty, and NULL ids sort last. Only one of any tied or duplicate rows
    is kept. Long texts are compared in full.
    """
    return drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates at 80% five-word shingle similarity and keep the smallest id of each.

    Texts without words are kept, and NULL ids sort last. Only one of any tied or duplicate rows
    is kept. Long texts are shingled in full.
    """
    return drop_near_copies(docs, MinHash(shingle_words=5, similarity=0.8))


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are at least 5% benchmark text, and strip matching spans from the rest.

    NULL and empty texts are kept, and duplicate rows get the same result. ``n_chars`` is updated
    when spans are removed. Long texts are scanned in full.
    """
    return Decontaminator().remove(docs, read(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``n_tokens``, ``token_ids`` and ``round_trip``.

    ``round_trip`` is true if the ids decode to the original text. NULL and empty texts produce no
    tokens, long texts are not truncated, and duplicate rows are each encoded.
    """
    encoding = BytePairEncoding.load(resolve_vocabulary_path(BYTE_VOCABULARY))
    encoded_df = encoding.encode(docs, ["doc_id", "text"], decode=True)
    round_trip = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return encoded_df.select(
        "doc_id", "n_tokens", "token_ids", round_trip.alias("round_trip")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_text),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``.

    Each stage's output is written to the shared directory as Parquet and read back. It is deleted,
    along with that stage's intermediate tables, once the next stage's output has been written.
    """
    steps = [(name, partial(stage, spark, sf_dir=sf_dir)) for name, stage in STAGES]
    return run_in_steps(read(spark, sf_dir, "documents"), steps)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder with documents and benchmark"
    )
    parser.add_argument("--output", required=True, help="new folder for the token ids")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
