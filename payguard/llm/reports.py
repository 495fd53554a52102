"""The corpus operators applied to the stored tables, one function of (spark, data_dir) each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payguard.llm.boilerplate import drop_boilerplate_lines
from payguard.llm.byte_bpe import ByteBpe
from payguard.llm.contamination import find_contamination
from payguard.llm.lexical_search import index_documents, search
from payguard.llm.near_text import near_duplicate_texts
from payguard.llm.near_vectors import near_duplicate_vectors
from payguard.llm.packing import pack, word_encoder
from payguard.llm.page_text import extract_text
from payguard.llm.quality import QualityModel, fit_quality, statistics
from payguard.llm.storage import read_corpus

# Words that each worker remembers while it encodes all documents.
REMEMBERED_WORDS = 1_000_000
# Words that each worker remembers while it packs all documents, and texts that it looks up together.
PACKED_WORDS, PACKED_TEXTS = 300_000, 2048
# Texts scoring at least this are predicted to be good.
GOOD_FROM = 0.3


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """True for the fifth of the documents that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def boilerplate_free_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that its source repeats, and how many were dropped."""
    return drop_boilerplate_lines(read_corpus(spark, data_dir, "documents")).select("doc_id", "source", "text", "n_dropped")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share most of their wording, and the one of each group to keep."""
    return near_duplicate_texts(read_corpus(spark, data_dir, "documents"))


def quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """The quality classifier learnt from all labels outside the held-out fifth."""
    return fit_quality(docs, labels.where(~held_out()))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and whether it was held out from learning."""
    docs = read_corpus(spark, data_dir, "documents")
    model = quality_model(docs, read_corpus(spark, data_dir, "labels"))
    scored = docs.select("doc_id", held_out().alias("held_out"), statistics("text").alias("s")).withColumn("score", model.score("s"))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document under byte-level BPE, with digests of its ids and of the decoded text."""
    bpe = ByteBpe(spark, remember=REMEMBERED_WORDS)
    ids = read_corpus(spark, data_dir, "documents").select("doc_id", bpe.encode("text").alias("ids"))
    both = ids.withColumn("decoded", bpe.decode("ids"))
    return both.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every stored web page."""
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url", extract_text("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of nearly parallel embedding vectors of one label, and the one of each group to keep."""
    return near_duplicate_vectors(read_corpus(spark, data_dir, "embeddings"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in the packed training sequences, with a checksum of each piece's ids."""
    docs = read_corpus(spark, data_dir, "documents")
    pieces = pack(docs, word_encoder(spark, remember=PACKED_WORDS, at_once=PACKED_TEXTS))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words that lie in passages of the benchmark, with a digest of the items concerned."""
    found = find_contamination(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated",
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match the wording of each benchmark item best."""
    return search(index_documents(read_corpus(spark, data_dir, "documents")), read_corpus(spark, data_dir, "benchmark"))
