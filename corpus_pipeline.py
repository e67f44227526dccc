"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept.  All but the last return documents
with the same columns; the last returns where each piece of each document lies in the sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import curriculum, near_duplicates, packing, repeated_passages, target_ratio
from tidemark.sources.tables import materialize, new_run_folder, read_source

STAGES = [
    ("quality", target_ratio.keep_good),
    ("near_duplicates", near_duplicates.keep_one_of_each),
    ("repeated_passages", repeated_passages.cut_repeats),
    ("mixing", curriculum.in_training_order),
    ("packing", packing.pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table `documents`; each one's result is written and read again."""
    docs, folder = read_source(spark, sf_dir, "documents"), new_run_folder(spark, "corpus")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs
