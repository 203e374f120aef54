"""Each corpus operation applied to a whole source table: (spark, folder of tables) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affordability.llm import bpe, chat, language_id, licenses, mixing, passages, perplexity, simhash, vector_tree
from affordability.llm.tables import read_table

#: Documents whose checksum leaves this remainder are held out from training.
FOLDS, HELD_OUT = 3, 1


def vocabulary(folder: str | None = None) -> str:
    """The word-end BPE vocabulary of a tokenizer folder, by default ``$TOKENIZER_DIR``."""
    return bpe.read_definition(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def held_out() -> F.Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == HELD_OUT


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix weighted 5, 2, 1 by source takes of each document."""
    plan = mixing.mix_plan(read_table(spark, root, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source", "rounds", "parts")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document; a third of them is held out from training."""
    docs = read_table(spark, root, "documents").withColumn("held_out", held_out())
    network = language_id.train_from_documents(docs.where("not held_out"))
    return language_id.identify_languages(docs, network, keep=("doc_id", "held_out"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    definition = vocabulary()
    both = bpe.encode_and_decode(read_table(spark, root, "documents"), definition)
    return both.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages that a document shares with an earlier one, which keeps them."""
    return passages.repeated_passages(read_table(spark, root, "documents"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Every conversation in chat format, and what can be read back from it."""
    made = chat.format_paths(chat.threads(conversations))
    turns = chat.read_turns(F.col("formatted"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    made = made.withColumn("turns", turns).withColumn("loss", chat.read_learned(F.col("formatted"), F.col("learned")))
    digest = lambda text: F.sha2(F.encode(text, "UTF-8"), 256)
    return made.select(
        F.col("tree").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        digest(said).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        digest(F.col("loss")).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth one."""
    return vector_tree.nearest_neighbours(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Repetition and perplexity of every document, and whether it is kept."""
    found = perplexity.judge_quality(read_table(spark, root, "documents"))
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lang", "bits", "low", "high"
    )


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License labels of every document, by phrases and by license texts."""
    return licenses.find_licenses(read_table(spark, root, "documents"))
