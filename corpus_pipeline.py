"""From crawled documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and works on what its predecessor kept.
All but the last return documents in the columns they came in. ``run`` applies them to
the ``documents`` table of a data folder and writes every stage's result to the shared
checkpoint folder, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.llm import decontamination, near_duplicates, packing, pii, quality
from tarmac.llm.queries import surrogate_key, tokenizer_file
from tarmac.llm.storage import saved
from tarmac.sources.tables import read_table


def select_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that look unlike those labelled good."""
    return quality.keep_good(docs, read_table(spark, data_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: four fifths of the five-word shingles shared."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut benchmark passages out of texts, and drop texts that consist mostly of them."""
    return decontamination.decontaminate(docs, read_table(spark, data_dir, "benchmark"))


def replace_private_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put surrogates in the place of personal data and secrets."""
    return pii.replace_private(docs, surrogate_key(spark))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize and pack into sequences of 1024 tokens; one row per piece, with its ids."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=2)


STAGES = [
    ("quality", select_quality),
    ("near duplicates", drop_copies),
    ("decontamination", remove_benchmark),
    ("private data", replace_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
