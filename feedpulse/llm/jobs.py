"""The corpus operators applied to whole tables, with the parameters used in production.

Each job takes (spark, tables_dir), reads its tables from Parquet under ``tables_dir``
and returns one row for each document, page, query or pair.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm import (chat_format, decontaminate, language_id, licenses, main_text, mixing, repeats, set_join, sharding,
                           token_alignment, token_counts, vector_search)
from feedpulse.plans import table_path

SHARDS = 8

#: The tree that sources are mixed by, as SQL over the columns of ``documents``.
MIX_LEVELS = {
    "domain": "case when source = 'src0' then 'crawl' when source is not null then 'curated' end",
    "lang": "lang",
    "source": "source",
}

#: Target weights among siblings; anything else has weight 1.
MIX_WEIGHTS = {"domain": {"crawl": 1.0, "curated": 3.0}, "lang": {"en": 3.0, "de": 1.0, "fr": 1.0, "es": 1.0}}


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _held_out() -> F.Column:
    """A quarter of the documents, by a checksum of the id, that language identification never learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def language_model(documents: DataFrame) -> language_id.Model:
    return language_id.train(documents.where(~_held_out()), language_id.vocabulary(_tokenizer("piece_bpe_32k.model")))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard, for shards of nearly equal bytes that keep equal texts together."""
    placed = sharding.assign_shards(read(spark, tables_dir, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's component of documents that share four fifths of their five-word shingles."""
    return set_join.link_documents(read(spark, tables_dir, "documents"))


def without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur elsewhere, as sizes and a checksum."""
    kept = repeats.remove_repeats(read(spark, tables_dir, "documents"), length=200)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's predicted language, learned from three quarters of the labelled documents."""
    documents = read(spark, tables_dir, "documents")
    found = language_id.identify(documents, language_model(documents))
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def document_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document is taken for a mix of the corpus's own size that meets the target weights."""
    documents = read(spark, tables_dir, "documents")
    return mixing.Mixture(documents, MIX_LEVELS, MIX_WEIGHTS, budget=1.0, max_epochs=4).copies(documents)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector, by exact inner product."""
    embeddings = read(spark, tables_dir, "embeddings")
    return vector_search.top_k(embeddings, embeddings.where("vec_id % 50 = 0"), k=5)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's exact token count, and whether it exceeds a context of 2,048 tokens."""
    return token_counts.count_tokens(read(spark, tables_dir, "documents"), _tokenizer("word_bpe_49k.json"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items whose text stands, at least to four fifths, inside a document."""
    return decontaminate.find_leaks(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.scan(read(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every web page's main text."""
    return main_text.extract(read(spark, tables_dir, "pages"))


def token_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers cover every document, and how common their links are in the corpus."""
    aligned = token_alignment.align(read(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    scored = token_alignment.with_link_counts(aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "links"))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def format_digests(examples: DataFrame) -> DataFrame:
    """Per formatted conversation, lengths and digests of its turns and of what is learned, read back from the text."""
    read_back = examples.select("conv_id", chat_format.formatted().alias("text"), chat_format.learned_text().alias("learned")).withColumn(
        "turns", chat_format.read_turns(F.col("text")))
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return read_back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                            F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                            F.length("text").cast("long").alias("formatted_chars"))
