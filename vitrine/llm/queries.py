"""Reports over a folder of corpus tables: each applies one operator to its whole table.

The folder holds ``documents``, ``labels``, ``pages`` and ``benchmark`` as Parquet; every function takes the session
and the folder and returns one row per document or page unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import (byte_bpe, decontamination, infilling, main_text, near_duplicates, personal_data, quality_rules,
                         resampling, secrets, simhash, toxicity)


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def default_ranks() -> dict[bytes, int]:
    """Ranks of the multilingual vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document: four-word shingles, similarity 0.8 or more."""
    return near_duplicates.with_groups(read(spark, data_dir, "documents"), words=4)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every document's token ids and of the text decoded from them."""
    coded = byte_bpe.with_tokens(read(spark, data_dir, "documents").select("doc_id", "text"), default_ranks())
    return coded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents, by a checksum of the id, that no training sees."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(5)) == 0


def toxic_labels(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """A bounded sample of texts with their toxicity label, without the held-out fifth."""
    return toxicity.labelled_sample(documents, labels.where(~held_out(F.col("doc_id"))))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document from a model trained on the labelled ones outside the held-out fifth."""
    documents = read(spark, data_dir, "documents")
    model = toxicity.train(toxic_labels(documents, read(spark, data_dir, "labels")))
    scored = toxicity.with_score(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
                         F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def _listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _span_report(found: DataFrame, spans: str, base: Column, kinds: tuple[str, ...]) -> DataFrame:
    """Per document the number of base spans by kind, their digest, and all spans."""
    counted = found.select("doc_id", spans, base.alias("base"))
    numbers = [(F.size("base") - F.size(F.array_remove(F.transform("base", lambda s: s["kind"]), kind))).cast("long")
               .alias(f"n_{kind}") for kind in kinds]
    return counted.select("doc_id", *numbers, F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
                          _listed(F.col(spans)).alias("spans"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts of the strict patterns' spans, their digest, and all spans."""
    found = personal_data.with_spans(read(spark, data_dir, "documents").select("doc_id", "text"))
    return _span_report(found, "personal", F.filter("personal", lambda s: s["strict"]), personal_data.KINDS)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of those in plain sight, their digest, and all, also behind encodings."""
    found = secrets.with_secrets(read(spark, data_dir, "documents").select("doc_id", "text"))
    return _span_report(found, "secrets", F.filter("secrets", lambda s: s["encodings"] == ""), secrets.KINDS)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    found = main_text.with_main_text(read(spark, data_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the number of edits between them."""
    return decontamination.find_items(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the quality rules keep it."""
    judged = quality_rules.judge(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight, score and rank of every document for a draw of a tenth of them that resembles the benchmark."""
    return resampling.resample(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def similar_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group that near fingerprints make."""
    return simhash.with_groups(read(spark, data_dir, "documents"))


def infilling_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form and digest of every document's infilling text, and the digest of the text restored from it."""
    cut = infilling.with_infilling(read(spark, data_dir, "documents").select("doc_id", "text"))
    form, output = F.col("infilling.form"), F.col("infilling.output")
    return cut.select("doc_id", "infilling.n", "infilling.form", "infilling.prefix_chars", "infilling.middle_chars",
                      F.sha2(output, 256).alias("output_sha256"),
                      F.sha2(infilling.restored(form, output), 256).alias("restored_sha256"))
