"""Deterministic holdout splits and cross-validation folds.

Each order is assigned using only a hash of its id. The assignment needs no shuffle and is stable
across task retries and when other orders are added, removed or reordered.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42
TEST_FRACTION = 0.2
VALIDATION_FRACTION = 0.2
N_FOLDS = 5


def uniform_hash(salt: str) -> Column:
    """Map the first 32 bits of the MD5 of ``<order_id>:<salt>`` to a uniform value in [0, 1)."""
    digest = F.md5(F.concat(F.col("order_id").cast("string"), F.lit(f":{salt}")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / 2**32


def holdout_split(test_fraction: float = TEST_FRACTION, seed: int = SEED) -> Column:
    """Assign about ``test_fraction`` of the orders to ``'test'`` and the rest to ``'train'``."""
    return F.when(uniform_hash(str(seed)) < test_fraction, "test").otherwise("train")


def fold(n_folds: int = N_FOLDS, seed: int = SEED) -> Column:
    """Return the zero-based cross-validation fold, independent of the holdout split."""
    return F.floor(uniform_hash(f"fold:{seed}") * n_folds).cast("int")


def is_validation(fraction: float = VALIDATION_FRACTION, seed: int = SEED) -> Column:
    """Return true for training orders in the validation set, which is independent of the folds."""
    return uniform_hash(f"validation:{seed}") < fraction


def is_train() -> Column:
    """Return true for the training rows of a table with a ``split`` column."""
    return F.col("split") == "train"
