"""A corpus made ready for training: toxic documents, near-duplicates and benchmark leaks go, personal data is
masked, and what is left is tokenised.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; all but the last return the columns of the
documents.  ``run`` writes every stage's result to the shared checkpoint folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import byte_bpe, decontamination, near_duplicates, personal_data, queries, toxicity
from vitrine.sources.lake import checkpoint_table

LEAK_WORDS = 5


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    model = toxicity.train(queries.toxic_labels(docs, queries.read(spark, data_dir, "labels")))
    return toxicity.with_score(docs, model).where("toxicity < 0.5").drop("toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates (five-word shingles, similarity 0.8 or more)."""
    gone = near_duplicates.with_groups(docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item; items of fewer than ``LEAK_WORDS`` words are common phrases and no leak."""
    found = decontamination.find_items(docs, queries.read(spark, data_dir, "benchmark"))
    leaks = found.where(F.col("n_words") >= LEAK_WORDS).select("doc_id").distinct()
    return docs.join(checkpoint_table(leaks, "leaks"), "doc_id", "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind; ``n_chars`` follows the new text."""
    masked = personal_data.redact(personal_data.with_spans(docs))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with their token ids (little-endian unsigned 32-bit) in place of the text."""
    coded = byte_bpe.with_tokens(docs, queries.default_ranks())
    return coded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long")).drop("text", "decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("tokens", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = queries.read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint_table(stage(spark, docs, data_dir), name)
    return docs
