"""From raw documents to packed training sequences, in five stages.

Every stage is written as Parquet and read again, so a lost executor repeats
part of one stage only. Run all of them with :func:`run`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.llm import packing, privacy, quality_crf, quality_rules, simhash
from gaugeline.session import run_dir
from gaugeline.sources.tables import table_path


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the line classifier, fitted on labelled ones, finds good."""
    labelled = spark.read.parquet(table_path(sf_dir, "documents"))
    model = quality_crf.trained_model(labelled, spark.read.parquet(table_path(sf_dir, "labels")))
    return docs.where(quality_crf.quality_score(docs["text"], model) >= quality_crf.THRESHOLD)


def well_formed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the rules on length, repetition and fertility."""
    labelled = spark.read.parquet(table_path(sf_dir, "documents"))
    vocabulary = quality_rules.vocabulary_file()
    bands = quality_rules.fit_bands(labelled, spark.read.parquet(table_path(sf_dir, "labels")), vocabulary)
    return quality_rules.keep_good(docs, vocabulary, lang_col="lang", bands=bands)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest
    id, or without an id if none has one. Of repeated rows, one stays."""
    path = f"{run_dir(spark, 'distinct')}/rows"
    docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("key")).write.parquet(path)
    rows = spark.read.parquet(path)
    place = F.struct(F.isnull("row.doc_id").alias("unnamed"), F.col("row.doc_id").alias("doc_id"), "key")
    groups = simhash.near_duplicates(rows.select(place.alias("place"), F.col("row.text").alias("text")), "place")
    kept = groups.where(F.col("place.key") == F.col("component_id.key")).select("place.key")
    return rows.join(kept, "key", "left_semi").select("row.*")


def sanitised_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without personal data and the terms that disclose it."""
    found = privacy.find_private(docs)
    clean = privacy.sanitised(F.col("text"), F.col("spans"))
    columns = [F.col("row").getField(c).alias(c) for c in docs.columns if c not in ("text", "n_chars")]
    rows = found.select(*columns, clean.alias("text"))
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return rows.select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of fixed length, one row for each piece in them."""
    return packing.pack_documents(docs, packing.vocabulary_file())


STAGES = [
    ("quality_classifier", good_documents),
    ("quality_rules", well_formed_documents),
    ("near_duplicates", distinct_documents),
    ("personal_data", sanitised_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    root = run_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
