"""The operators of this package applied to the standard tables, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vireo.llm.html_text import extract_text
from vireo.llm.language import fit_languages, identify_languages
from vireo.llm.mixing import mix_sources
from vireo.llm.packing import pack_pieces, token_pieces
from vireo.llm.periodic import word_runs
from vireo.llm.quality import fit_quality, score_quality
from vireo.llm.ranked_search import search
from vireo.llm.repeats import remove_repeats
from vireo.llm.sampling import held_out
from vireo.llm.sharding import hilbert_shards
from vireo.llm.simhash import simhash_groups
from vireo.llm.urls import judge_urls
from vireo.llm.vector_dedup import vector_groups
from vireo.llm.vector_search import top_products
from vireo.sources.tables import read_table

URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
MIX_WEIGHTS = (5, 2, 1)
MIX_VOLUME = 1.5
MAX_EPOCHS = 2
SHARDS = 24
# Bytes that a shard spends on each row beside its text.
ROW_BYTES = 8


def tokenizer_path() -> str:
    """The word-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from labels of documents outside the held-out third."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_quality(docs.where(~held_out()), read_table(spark, tables_dir, "labels"))
    scored = score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out().alias("held_out"), F.col("quality_score").alias("score"), F.col("good").cast("int").alias("predicted"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each crawled url may be used: by rule, else by the trust of its host."""
    return judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES).select("page_id", "host", "path", "rule", "verdict", "trust")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from documents outside the held-out third."""
    docs = read_table(spark, tables_dir, "documents")
    named = identify_languages(docs.select("doc_id", "text"), fit_languages(docs.where(~held_out())))
    return named.select("doc_id", held_out().alias("held_out"), F.col("language").alias("lang_pred"), F.col("confidence").alias("score"), "rejected")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash_groups(read_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of the sources takes."""
    mixed = mix_sources(read_table(spark, tables_dir, "documents"), MIX_WEIGHTS, MIX_VOLUME, MAX_EPOCHS)
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every crawled page."""
    return extract_text(read_table(spark, tables_dir, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A shard and a place in it for every document, alike documents close together."""
    docs = read_table(spark, tables_dir, "documents")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_BYTES
    facts = docs.select("doc_id", "source", "lang", size.alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    placed = hilbert_shards(facts, ["source", "lang", "size"], SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    return top_products(read_table(spark, tables_dir, "embeddings"), "vec_id % 50 = 0", k=5)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each tokenised document's pieces lie in training windows."""
    pieces = token_pieces(read_table(spark, tables_dir, "documents"), tokenizer_path(), keep_ids=False)
    return pack_pieces(pieces).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def vector_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of embeddings with the same label."""
    return vector_groups(read_table(spark, tables_dir, "embeddings"))


def run_digests(docs: DataFrame) -> DataFrame:
    """How many runs of periodic words each document has, the longest of them, and digests of all and of the text without repeats."""
    found = word_runs(docs.select("doc_id", "text"))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    # The longest run; of equal ones that which starts first, then that of the smallest period.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    best = found.withColumn("_best", longest)
    length, start, period = F.col("_best.length"), -F.col("_best.col2"), -F.col("_best.col3")
    return best.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).cast("long").alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def texts_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats earlier text, and a digest of the rest."""
    found = remove_repeats(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), k=10)
