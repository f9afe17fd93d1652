"""The operators of this subpackage applied to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadledger.llm import (bpe, chat_format, collocations, hamming_search, hard_negatives, language_model, ngram_join,
                            passage_dedup, quality, secret_scan, source_mix, token_counts, token_files)


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def secrets_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Places of all secrets in every document, with counts of the three common kinds."""
    found = _table(spark, base_dir, "documents").select("doc_id", secret_scan.find_secrets(F.col("text")).alias("spans"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    common = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(common), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def tokens_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the text decoded from them."""
    tokenizer = bpe.BpeTokenizer(spark, _vocabulary("byte_bpe_50k.json"))
    ids = _table(spark, base_dir, "documents").select("doc_id", tokenizer.encode(F.col("text")).alias("ids"))
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                      F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                      F.sha2(tokenizer.decode(F.col("ids")), 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 in 100 of their four-word windows."""
    return ngram_join.near_duplicates(_table(spark, base_dir, "documents"), width=4, percent=85)


def quality_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text measures of every document and whether the adaptive quality rules keep it."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text", "lang", "source")
    return quality.judge_quality(docs).select("doc_id", "quality.*")


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probabilities of every document by a model trained on about four in five of them."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1)
    model = language_model.train(docs.filter(~F.col("held_out")))
    return model.score(docs).select("doc_id", "held_out", "scores.*", F.lit(model.tokens).alias("train_tokens"))


def token_files_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place, length and checksum of every document's ids, read back from compressed token files."""
    path = token_files.write_tokens(_table(spark, base_dir, "documents"), _vocabulary("word_bpe_49k.json"), end_id=1)
    return token_files.read_tokens(spark, path).select(
        "doc_id", "start", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.crc32("tokens").alias("ids_crc32"))


def mix_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    drawn = source_mix.draw_mix(_table(spark, base_dir, "documents").select("doc_id", "text", "source"))
    return drawn.select("doc_id", "mix.size", "mix.source_size", "mix.target",
                        (F.col("mix.size") * F.size("mix.draws")).alias("taken"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest sign codes for every twentieth embedding, among all embeddings."""
    codes = _table(spark, base_dir, "embeddings").select(
        F.col("vec_id").alias("id"), hamming_search.sign_code(F.col("embedding")).alias("code"))
    return hamming_search.nearest_codes(codes, codes.filter(F.col("id") % 20 == 0))


def chats_of_messages(rows: DataFrame) -> DataFrame:
    """What the formatted chats of ``rows`` (conv_id, turn, role, text) hold, read back from the chats.

    Every row answers the one before it, by turn, role and text.
    """
    order = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    messages = rows.select(F.col("conv_id").alias("tree"), order.alias("node"), F.nullif(order - 1, F.lit(0)).alias(
        "parent"), F.lit(0.0).alias("score"), "role", "text")
    chats = chat_format.format_chats(chat_format.best_paths(messages)).withColumn(
        "turns", chat_format.read_chat(F.col("chat"))).withColumn(
        "learned", F.array_join(chat_format.learned_texts(F.col("chat"), F.col("loss_spans")), ""))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(F.col("tree").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
                        F.sha2(said, 256).alias("turns_sha256"),
                        F.char_length("learned").cast("long").alias("loss_chars"),
                        F.sha2("learned", 256).alias("loss_sha256"),
                        F.char_length("chat").cast("long").alias("formatted_chars"))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document without passages of 20 words or more that appear earlier."""
    return passage_dedup.remove_repeats(_table(spark, base_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def token_counts_of_documents(spark: SparkSession, base_dir: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more tokens than a model's context of ``limit``."""
    model = token_counts.read_model(spark, _vocabulary("piece_bpe_32k.model"))
    counted = _table(spark, base_dir, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_counts.count_tokens(F.col("text"), model).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def negatives_of_embeddings(embeddings: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth of the labelled embeddings (vec_id, embedding, label)."""
    return hard_negatives.mine_negatives(embeddings, F.col("id") % 100 == 0)


def collocations_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2000 strongest phrases of every language of the documents."""
    return collocations.mine_collocations(_table(spark, base_dir, "documents").select("text", "lang"))
