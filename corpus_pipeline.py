"""From crawled documents to packed training windows, stage by stage.

Each stage reads the documents that the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vireo.llm.language import fit_languages, identify_languages
from vireo.llm.mixing import mix_sources, repeat_documents
from vireo.llm.packing import pack_pieces, token_pieces
from vireo.llm.quality import fit_quality, score_quality
from vireo.llm.queries import MAX_EPOCHS, MIX_VOLUME, MIX_WEIGHTS, tokenizer_path
from vireo.llm.sampling import held_out
from vireo.llm.simhash import simhash_groups
from vireo.sources.tables import read_table
from vireo.sources.workspace import materialize

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in none of the labelled languages, and those without a letter."""
    judged = identify_languages(docs, fit_languages(docs.where(~held_out())))
    return judged.where("NOT rejected").select(COLUMNS)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents below the quality threshold."""
    model = fit_quality(docs.where(~held_out()), read_table(spark, sf_dir, "labels"))
    return score_quality(docs, model).where("good").select(COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, that with the smallest id.

    A row with an id goes before one without; of rows with the same id the first stays.
    """
    # The key is written with the rows, so that it means the same row in every later read.
    docs = materialize(docs.select(COLUMNS).withColumn("_row", F.monotonically_increasing_id()), "numbered")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.col("_row").alias("row"))
    groups = simhash_groups(docs.select(order.alias("doc_id"), "text"))
    kept = groups.where("doc_id.row = component_id.row").select(F.col("doc_id.row").alias("_row"))
    return docs.join(kept, "_row", "left_semi").select(COLUMNS)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out documents until every source has its share of the words."""
    mixed = repeat_documents(mix_sources(docs, MIX_WEIGHTS, MIX_VOLUME, MAX_EPOCHS))
    return mixed.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the tokenised documents and place the pieces in training windows."""
    return pack_pieces(token_pieces(docs, tokenizer_path(), keep_ids=False))


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("source mix", mix_by_source),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a tables folder; each result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
