"""Prepares a document corpus for training: five stages from raw documents to packed sequences.

Every stage works on all documents that the one before it kept, written as a
table in the shared folder, so a lost executor costs one stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm import jobs, line_rules, mixing, packing, quality_model, simhash
from panelkit.llm.common import held_out, read_table
from panelkit.session import materialize


def clean_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes failing lines from the texts, and documents that the quality rules reject."""
    # The row travels in one column, so that no column of its own is taken for a measure.
    row = F.col("_row").withField("text", F.col("clean_text")).withField("n_chars", F.length("clean_text").cast("long"))
    judged = line_rules.judge_documents(docs.select(F.struct(*docs.columns).alias("_row"), "text")).select(row.alias("_row"), "kept")
    # Written before the filter: Spark would otherwise work out the measures once for it and once for the rows.
    kept = materialize(spark, judged, "judged-documents").where("kept").select("_row.*")
    return kept.select(docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes documents that the quality model finds bad; it learns from labelled documents."""
    labels = read_table(spark, sf_dir, "labels").where(~held_out())
    model = quality_model.fit_quality(read_table(spark, sf_dir, "documents"), labels)
    scored = quality_model.score_quality(docs, model, column="_good")
    return scored.where(F.col("_good") >= quality_model.GOOD_FROM).select(docs.columns)


def keep_one_of_each_kind(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes near duplicates of a document with a smaller id."""
    return simhash.drop_near_duplicates(docs, shingle=4, bits=4)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats and leaves out documents so that the sources reach their target weights."""
    return mixing.take_mix(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the mix into sequences of 2048 tokens."""
    return jobs.digest_pieces(packing.pack(docs, jobs.vocabulary()))


STAGES = [
    ("quality rules", clean_by_rules),
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each_kind),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
