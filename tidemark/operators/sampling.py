"""Row samples: repeatable by key hash, Bernoulli at random, and of a fixed size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import seeded_hash_bucket


def hash_sample_condition(keys: Sequence[Column | str], percent: float, seed: int) -> Column:
    """True when md5-bucket('<seed>:<keys>') modulo 10000 is below percent * 100."""
    return F.pmod(seeded_hash_bucket(seed, *keys), F.lit(10000)) < F.lit(int(round(percent * 100)))


def sample_seeded(df: DataFrame, keys: Sequence[str], percent: float, seed: int) -> DataFrame:
    """A repeatable sample: a row is kept by a hash of the seed and its key columns only.

    The choice never depends on partitioning or order, and being a plain filter it can be pushed
    below joins, so a cohort is cut down before any shuffle.
    """
    return df.filter(hash_sample_condition(keys, percent, seed))


def sample_fraction(df: DataFrame, percent: float, seed: int | None = None) -> DataFrame:
    """Bernoulli sample: each row, repeats included, is kept independently with p = percent/100."""
    if percent >= 100:
        return df
    return df.sample(withReplacement=False, fraction=percent / 100.0, seed=seed)


def sample_n(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """Exactly n rows (or all when fewer), ranked by the seeded key hash, ties by key.

    `orderBy(...).limit(n)` is planned as a per-partition top-n followed by a merge of at most
    n rows per partition, so it never sorts or gathers the whole table.
    """
    bucket = seeded_hash_bucket(seed, key)
    return (
        df.filter(F.col(key).isNotNull())
        .withColumn("__rank", bucket)
        .orderBy(F.col("__rank").asc(), F.col(key).asc())
        .limit(n)
        .drop("__rank")
    )
