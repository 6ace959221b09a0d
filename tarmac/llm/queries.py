"""Training-data jobs over a data folder: each reads its tables, applies one operator and returns a DataFrame."""

from __future__ import annotations

import os
import secrets
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import (decontamination, language_model, near_duplicates, packing, pii, quality, ranked_search,
                        text_outliers, token_files, toxicity, url_filter, vector_search)
from tarmac.sources.tables import read_table

#: Session setting with the secret that surrogates for personal data depend on.
SURROGATE_KEY = "spark.tarmac.surrogateKey"
URL_RULES = [url_filter.Rule("net/", "block"), url_filter.Rule("example.net/en/", "allow"),
             url_filter.Rule("example.com/de/", "block"), url_filter.Rule("org/fr/", "allow")]


def tokenizer_file(name: str) -> str:
    """A public tokenizer file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def surrogate_key(spark: SparkSession) -> str:
    """The session's secret for surrogates; without one, a new one for this run alone."""
    return spark.conf.get(SURROGATE_KEY, None) or secrets.token_hex(16)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, by a recurrent network trained on four fifths of the labelled ones."""
    return toxicity.toxicity_report(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's pieces go when all are packed into sequences of 1024 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                  end_id=2, with_ids=False)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by sharing nine tenths of their three-word shingles."""
    return near_duplicates.near_duplicates(
        read_table(spark, data_dir, "documents"), near_duplicates.Similarity(3, Fraction(9, 10)))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector among all vectors."""
    vectors = read_table(spark, data_dir, "embeddings")
    return vector_search.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold ten-word passages of benchmark items, and of which items."""
    return decontamination.contamination_report(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's url is allowed: by a rule, or else by the record of its path template."""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of all documents under a model of four fifths of them."""
    return language_model.score_texts(read_table(spark, data_dir, "documents"),
                                      F.crc32(F.col("doc_id").cast("string")) % 5 == 1)


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's importance weight towards good text, and whether it was drawn."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return quality.select_documents(docs, read_table(spark, data_dir, "labels"), with_text=False)


def private_data_replaced(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data and secrets replaced by consistent surrogates."""
    return pii.replace_private(read_table(spark, data_dir, "documents"), surrogate_key(spark))


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as compressed token files and list what the files hold."""
    return token_files.token_round_trip(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=1)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of each document, and whether plain limits and its language and source let it pass."""
    return text_outliers.quality_report(read_table(spark, data_dir, "documents"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, by weighted terms."""
    return ranked_search.search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
