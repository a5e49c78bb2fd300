"""Small test corpora and helpers. All texts are synthetic, including deliberate edge cases."""

from __future__ import annotations

import random
from collections.abc import Hashable, Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealclock.runtime import create_small_dataframe

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n",
    "x",
    "12 345 !!!",
    "Two\x0bWORDS",
    "no\xa0break\u2003space \x1c and\x85more",
    "İSTANBUL ΣΟΦΟΣ Straße e\u0301 É",
    "中文没有空格 🙂🙂 \x00 it's they'll <|endoftext|>",
    "a" * 300 + " " + "a" * 299 + "b",
)

# Column names that operators use internally or in their output.
CONFLICTING_COLUMN_NAMES = (
    "score kept row_key block first found accepted line key n_tokens label place component "
    "suspect number start host verdict _salt _key_hash _n_salts row"
).split()


def random_text(seed: int, n_words: int, letters: str = "abcdefghijklmnop") -> str:
    """Generate a text of random words in which short words repeat often."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(1, 6))) for _ in range(n_words)
    )


def documents(
    spark: SparkSession, rows: Iterable[Sequence], n_partitions: int = 3
) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame with extra columns to expose name collisions."""
    df = create_small_dataframe(spark, rows, "doc_id long, text string").repartition(
        n_partitions
    )
    return add_conflicting_columns(df)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with operator columns or need escaping."""
    extra_columns = (
        F.lit("mine").alias(name) for name in (*CONFLICTING_COLUMN_NAMES, "a.b `c`")
    )
    return df.select("*", *extra_columns)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return sort_rows(tuple(row) for row in df.select(*columns or "*").collect())


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in the same order as :func:`collect_sorted`."""
    return sorted(rows, key=repr)


def sample(sample_dir: str, table_name: str) -> list[dict]:
    """Read a sample table as a list of dicts."""
    return pq.read_table(f"{sample_dir}/{table_name}.parquet").to_pylist()


def brute_force_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, frozenset]:
    """Map each node to its connected component, including the node itself."""
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return components
