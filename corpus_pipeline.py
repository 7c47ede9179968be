"""From raw documents to token ids: filter by quality, drop near-duplicates and benchmark leaks, mask secrets, encode.

Each stage takes (spark, docs, data_dir) and works on all that the stage before
it kept. ``run`` writes the result of every stage as Parquet and reads it again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import stored
from tidewater.llm.decontamination import benchmark_matches
from tidewater.llm.line_quality import score_documents, train_line_model
from tidewater.llm.pieces import PieceVocabulary, encode_documents
from tidewater.llm.secrets import TRAINING_STRINGS, log_ratio, mask_secrets, ordinary_counts, pair_counts, random_strings
from tidewater.llm.simhash import near_duplicates
from tidewater.sources.tables import read_table


def _keyed(docs: DataFrame, label: str) -> tuple[DataFrame, str]:
    """``docs`` stored with a key of its own for every row, and that column's name; a doc_id may be missing or stand on several rows."""
    key = _free_name(docs, "row_id")
    return stored(docs.withColumn(key, F.monotonically_increasing_id()), label), key


def _free_name(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``docs`` has it."""
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    return name


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the line model takes for good; it is fitted on the labelled ones. Null and empty texts are scored as empty ones."""
    model = train_line_model(docs, read_table(spark, data_dir, "labels"))
    own = {c: f"own_{c}" for c in docs.columns if c != "text"}  # the score gets columns of its own
    good = score_documents(docs.withColumnsRenamed(own), model).where("predicted = 1")
    return good.select([F.col(own.get(c, c)).alias(c) for c in docs.columns])


def keep_first_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each near-duplicate group: one with the smallest id, or any if none has an id. Texts without words are one group.

    Only keys and fingerprints are compared; the texts meet the list of rows to drop.
    """
    rows, key = _keyed(docs, "rows-to-compare")
    groups = near_duplicates(rows.select(F.col(key).alias("doc_id"), "text")).select(F.col("doc_id").alias(key), "component_id")
    groups = stored(groups.join(rows.select(key, "doc_id"), key), "groups")
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", key)).alias("first")).select(f"first.{key}")
    copies = stored(groups.select(key).join(first, key, "left_anti"), "copies")
    return rows.join(copies, key, "left_anti").select(docs.columns)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Rows that hold no benchmark item; null and empty texts hold none."""
    rows, key = _keyed(docs, "rows-to-search")
    leaks = benchmark_matches(rows.select(F.col(key).alias("doc_id"), "text"), read_table(spark, data_dir, "benchmark"))
    return rows.join(stored(leaks.select(F.col("doc_id").alias(key)).distinct(), "leaks"), key, "left_anti").select(docs.columns)


def mask_all_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The same documents with every secret value masked and ``n_chars``, if there, counted anew; null texts stay null."""
    ratio = log_ratio(pair_counts(random_strings(TRAINING_STRINGS)), ordinary_counts(docs))
    masked = mask_secrets(docs, ratio)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids in place of the text, by the model in the folder that TOKENIZER_DIR names; null counts as empty."""
    return encode_documents(docs, PieceVocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_first_copies),
    ("benchmark decontamination", keep_uncontaminated),
    ("secret scan", mask_all_secrets),
    ("piece encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
