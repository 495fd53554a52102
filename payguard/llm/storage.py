"""Intermediate tables in the cluster's shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payguard.session import join_path, work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and return the stored table.

    A stored table is computed once however often it is read, survives lost executors,
    and has a known size, so that the planner broadcasts it only when it is small.
    """
    path = work_dir(df.sparkSession, "corpus", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the corpus tables: documents, pages, labels, embeddings or conversations."""
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))
