"""Flat token files: one long run of token ids, with a separator id after every document.

Nothing in such a file says where documents begin. Counting their tokens means finding the
separators: each block of a file is searched as one vector, and a running scan over the blocks'
last separators and counts stitches documents that cross from one block into the next.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payguard.session import join_path

BLOCK_TOKENS = 1 << 20
# Bounds a file's size, since a task reads one file at a time.
DOCS_PER_FILE = 20_000

_BLOCKS = "array<struct<block: int, ends: array<long>>>"


def _separator_text(separator: int, id_bytes: int) -> str:
    return separator.to_bytes(id_bytes, "little").decode("latin-1")


def write_token_files(docs: DataFrame, path: str, separator: int, id_bytes: int = 2, id_col: str = "doc_id", ids_col: str = "ids") -> None:
    """Write packed ids as flat token files in ``path/kind=tokens``.

    Spark's text writer puts the separator's bytes after each row's raw bytes, so the files commit
    like any other table and may lie in any store. Beside each file, one of the same name in
    ``path/kind=documents`` lists the document ids in order. Null ids and null token lists are
    written as empty.
    """
    row = lambda kind, value: F.struct(F.lit(kind).alias("kind"), value.cast("string").alias("value"))
    ids, doc = F.coalesce(F.col(ids_col), F.lit(b"")), F.col(id_col).cast("long")
    rows = docs.select(doc.alias("doc"), F.explode(F.array(row("documents", doc), row("tokens", ids))).alias("r"))
    (
        rows.select("r.kind", "doc", "r.value")
        .sortWithinPartitions("kind", "doc")
        .select("kind", "value")
        .write.partitionBy("kind")
        .option("maxRecordsPerFile", DOCS_PER_FILE)
        .option("lineSep", _separator_text(separator, id_bytes))
        .option("encoding", "ISO-8859-1")
        .text(path)
    )


def _name(path) -> F.Column:
    return F.regexp_extract(path, "([^/]*)$", 1)


def scan_token_files(spark: SparkSession, path: str, separator: int, id_bytes: int = 2, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Count the tokens of every document in the flat token files under ``path``.

    Returns (file, doc_no, start, n_tokens, closed): the document's position in its file from 0, the
    tokens before it there, and its own tokens without the separator. Two separators in a row
    enclose an empty document. Tokens after the last separator are a document with ``closed`` false.
    A file whose size is not a whole number of ids fails the job.
    """

    def search(contents: pa.Array) -> pa.Array:
        found = []
        for content in contents:
            ids, blocks = np.frombuffer(content.as_buffer(), f"<u{id_bytes}"), []
            for b, at in enumerate(range(0, len(ids), block_tokens)):
                ends = np.flatnonzero(ids[at : at + block_tokens] == separator) + at
                if at + block_tokens >= len(ids) and ids[-1] != separator:
                    ends = np.append(ends, len(ids))
                blocks.append({"block": b, "ends": ends})
            found.append(blocks)
        return pa.array(found, pa.list_(pa.struct([("block", pa.int32()), ("ends", pa.list_(pa.int64()))])))

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    blocks = files.select(
        _name(F.col("path")).alias("file"),
        (F.col("length") / id_bytes).cast("long").alias("total"),
        F.explode(F.arrow_udf(search, _BLOCKS)("content")).alias("b"),
    ).select("file", "total", "b.*")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    stitched = blocks.select(
        "file",
        "total",
        "ends",
        F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)).alias("docs_before"),
        F.coalesce(F.max(F.element_at(F.when(F.size("ends") > 0, F.col("ends")), -1)).over(before), F.lit(-1)).alias("last_end"),
    )
    each = stitched.select("file", "total", "docs_before", "last_end", "ends", F.posexplode("ends").alias("i", "end"))
    start = F.when(F.col("i") == 0, F.col("last_end")).otherwise(F.get("ends", F.col("i") - 1)) + 1
    return each.select(
        "file",
        (F.col("docs_before") + F.col("i")).alias("doc_no"),
        start.alias("start"),
        (F.col("end") - start).alias("n_tokens"),
        (F.col("end") < F.col("total")).alias("closed"),
    )


def document_tokens(spark: SparkSession, path: str, separator: int, id_bytes: int = 2) -> DataFrame:
    """Token counts of files written by :func:`write_token_files`, with the document ids from their lists.

    A table without documents leaves no files, and gives no rows.
    """
    if not spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "part-*").load(path).select("path").limit(1).count():
        return spark.createDataFrame([], "doc_id long, n_tokens long, file string, start long")
    reader = spark.read.option("lineSep", _separator_text(separator, id_bytes)).option("encoding", "ISO-8859-1")
    listed = reader.text(join_path(path, "kind=documents")).select(
        _name(F.input_file_name()).alias("file"), F.expr("try_cast(value as long)").alias("doc_id")
    )
    place = F.row_number().over(Window.partitionBy("file").orderBy(F.col("doc_id").asc_nulls_first())) - 1
    names = listed.withColumn("doc_no", place.cast("long"))
    counts = scan_token_files(spark, join_path(path, "kind=tokens"), separator, id_bytes)
    return names.join(counts, ["file", "doc_no"]).select("doc_id", "n_tokens", "file", "start")
