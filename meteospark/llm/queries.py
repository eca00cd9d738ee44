"""The operators applied to a folder of tables, each as ``query(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteospark.llm import (
    bpe, decontamination, exact_dedup, language, mixing, near_dedup, quality, scoring, token_files,
    vector_search, whitening,
)
from meteospark.session import fresh_folder

WORD_TOKENIZER, WORD_TOKENIZER_END = "word_bpe_49k.json", 1


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _remainder(of: int) -> Column:
    """A hash of the doc_id that deals documents into ``of`` parts."""
    return F.crc32(F.col("doc_id").cast("string")) % of


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every text, by profiles of three quarters of the documents."""
    held_out = _remainder(4) == 2
    docs = _documents(spark, data_dir)
    profiles = language.learn_profiles(docs.filter(~held_out))
    found = language.identify("text", profiles)
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every text, by the labels of two thirds of the documents."""
    held_out = _remainder(3) == 1
    docs = _documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(~held_out)
    model = quality.learn(docs, labels.select("doc_id", "quality"))
    return docs.select("doc_id", held_out.alias("held_out"),
                       quality.score("text", model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents have equal texts, and which of them stay."""
    return exact_dedup.duplicate_groups(_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of each document."""
    return mixing.document_copies(_documents(spark, data_dir)).select(
        "doc_id", "size", "source_size", "target",
        (F.col("copies") * F.col("size")).alias("taken"))


def token_round_trip(spark: SparkSession, data_dir: str,
                     tokenizer_file: str | None = None) -> DataFrame:
    """Every text as BPE ids and decoded again, as digests."""
    tokens = _documents(spark, data_dir).select(
        "doc_id", bpe.round_trip("text", tokenizer_file).alias("tokens"))
    return tokens.select("doc_id", "tokens.*").select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents have nearly equal fingerprints, directly or over others."""
    return near_dedup.near_groups(_documents(spark, data_dir))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return vector_search.top_k(vectors, F.col("vec_id") % 100 == 0, k=10)


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability of every text, by a model of six sevenths of the documents."""
    held_out = _remainder(7) == 2
    docs = _documents(spark, data_dir)
    model = scoring.learn(docs.filter(~held_out))
    return scoring.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score",
        "bits_per_byte")


def stored_tokens(spark: SparkSession, data_dir: str,
                  tokenizer_file: str | None = None) -> DataFrame:
    """Every text's place and checksum in token files that were written and read back."""
    folder = fresh_folder(spark, "token-files")
    written = token_files.write_tokens(
        _documents(spark, data_dir), f"{folder}/ids",
        tokenizer_file or bpe.default_file(WORD_TOKENIZER), WORD_TOKENIZER_END)
    written.write.parquet(f"{folder}/files")
    read = token_files.read_documents(spark, spark.read.parquet(f"{folder}/files"), as_bytes=True)
    return read.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.crc32("ids").alias("ids_crc32"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every text stand in passages of benchmark items, and of which items."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = decontamination.find_passages(_documents(spark, data_dir), items)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    names = F.array_sort(F.col("items").cast("array<string>"))
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector on the four strongest components of all of them."""
    return whitening.whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
