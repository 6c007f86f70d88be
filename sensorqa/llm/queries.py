"""Named jobs over a folder of Parquet tables, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorqa.llm import chat, decontamination, exact_dedup, html_text, lm_scoring, mixing, packing, pii, quality, simhash, toxicity
from sensorqa.llm.common import broadcast_if_small
from sensorqa.tables import read_table

#: Toxic junk and toxic prose come first; the overall verdict is judged with both in view.
TOXIC_CATEGORIES = ("toxic_junk", "toxic_prose", "toxic")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of sources at weights 3, 1, 2 takes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return mixing.mark_mix(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in passages of the benchmark."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.mark_contaminated(docs, read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = simhash.group_fingerprints(simhash.with_fingerprints(docs).drop("text"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """A model trained on the labelled documents of the folder."""
    labels = read_table(spark, folder, "labels").groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    labelled = read_table(spark, folder, "documents").select("doc_id", "text").join(broadcast_if_small(labels), "doc_id").select(
        "text", (F.col("toxic") * (1 - F.col("quality"))).alias("toxic_junk"),
        (F.col("toxic") * F.col("quality")).alias("toxic_prose"), "toxic")
    return toxicity.train_toxicity(labelled, TOXIC_CATEGORIES)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity probabilities and verdict of each document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return toxicity.score_toxicity(docs, toxicity_model(spark, folder)).drop("text")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group of equal texts of each document; the largest identifier stays."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return exact_dedup.mark_exact_copies(docs, keep="largest").select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document; a quarter of the identifiers is held out from training."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label")).where(~held_out)
    scored = quality.score_quality(read_table(spark, folder, "documents").select("doc_id", "text"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def target_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """How much closer each document is to documents labelled as good than to all documents."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    good = (read_table(spark, folder, "labels").groupBy("doc_id").agg(F.min(F.expr("quality = 1 and toxic = 0")).alias("good")))
    return lm_scoring.score_documents(docs.join(broadcast_if_small(good), "doc_id", "left"), "good").drop("text", "good")


def chat_training_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Conversations rendered for training, without snapshots of longer ones."""
    return chat.maximal_conversations(read_table(spark, folder, "conversations"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Places of personal data in each document."""
    found = pii.mark_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", *[f"n_{k}" for k in pii.KINDS], F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each web page."""
    found = html_text.extract_main_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Pieces of all documents packed into training sequences of 4096 tokens.

    ``tokenizers`` is the folder of tokenizer files, ``TOKENIZER_DIR`` by default.
    """
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    return packing.pack_documents(read_table(spark, folder, "documents").select("doc_id", "text"), definition, end_id=2)
