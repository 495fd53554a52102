"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns what it keeps; the last
returns the pieces of the packed sequences. Stages are plain functions of (spark, docs, data_dir), so
a scheduler can store and restart each on its own, as ``run`` does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payguard.llm.boilerplate import drop_boilerplate_lines
from payguard.llm.near_text import near_duplicate_texts
from payguard.llm.packing import pack, word_encoder
from payguard.llm.quality import statistics
from payguard.llm.reports import GOOD_FROM, quality_model
from payguard.llm.storage import read_corpus, stored

# Documents that share this much of their wording, in hundredths, are copies of which one is enough.
COPY_PERCENT = 80


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier, learnt from the stored labels, accepts."""
    model = quality_model(docs, read_corpus(spark, data_dir, "labels"))
    return docs.withColumn("__s", statistics("text")).where(model.score("__s") >= GOOD_FROM).select(*docs.columns)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that their source repeats from page to page."""
    clean = drop_boilerplate_lines(docs, dropped_col=None)
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near duplicates; documents without a partner stay."""
    surplus = stored(near_duplicate_texts(docs, link_percent=COPY_PERCENT).where("not kept").select("doc_id"), "surplus-documents")
    return docs.join(surplus, "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, dealt into training sequences."""
    return pack(docs, word_encoder(spark))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", remove_boilerplate),
    ("near-duplicate removal", keep_one_of_each),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the stored documents through all stages, storing what each one keeps."""
    docs = read_corpus(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
