"""Queries that apply each operator to a whole table in a data directory, with production settings.

The directory holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic) and ``embeddings`` (vec_id, embedding).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm import quality, toxicity
from rollbook.llm.bpe import encode_and_decode
from rollbook.llm.jaccard import JaccardJoin
from rollbook.llm.labels import is_held_out
from rollbook.llm.licences import scan_licences
from rollbook.llm.lines import remove_boilerplate
from rollbook.llm.neighbours import nearest_neighbours
from rollbook.llm.packing import pack_chunks
from rollbook.llm.pieces import chunk_documents
from rollbook.llm.token_counts import count_tokens
from rollbook.llm.top_k import exact_top_k
from rollbook.llm.vocabulary import TOKEN_ID_DTYPE
from rollbook.sources.tables import table_path

TOKEN_LIMIT = 512


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence families, and the paragraphs that state them."""
    scanned = scan_licences(read(spark, data_dir, "documents"))
    return scanned.select("doc_id", "licence", "licences", "findings")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is toxic, and its most toxic clause."""
    docs = read(spark, data_dir, "documents")
    labels = read(spark, data_dir, "labels")
    scored = toxicity.ToxicityScorer.fit(docs, labels).score(docs)
    return _select_predictions(
        scored, toxicity.MIN_SCORE, "matched_clauses", "worst_clause"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is of good quality."""
    docs = read(spark, data_dir, "documents")
    labels = read(spark, data_dir, "labels")
    return _select_predictions(
        quality.QualityClassifier.fit(docs, labels).score(docs), quality.MIN_SCORE
    )


def _select_predictions(
    scored: DataFrame, min_score: float, *extra_cols: str
) -> DataFrame:
    predicted = (F.col("score") >= min_score).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, *extra_cols
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document chunk to a position in a 2,048-token sequence."""
    return packing_plan(read(spark, data_dir, "documents"))


def packing_plan(docs: DataFrame) -> DataFrame:
    """Chunk and pack documents, replacing each chunk's token ids with a checksum."""
    return pack_chunks(
        chunk_documents(docs).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def top_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five integer inner products for each vector whose id is a multiple of 50."""
    return exact_top_k(
        read(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and how many documents are 80% similar to it."""
    return JaccardJoin().classes(read(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the lines that five or more sources share."""
    cleaned = remove_boilerplate(read(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "removed_lines")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length in bytes and tokens, and whether it exceeds 512 tokens."""
    counts = count_tokens(read(spark, data_dir, "documents"))
    over_limit = (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and of the bytes they decode to."""
    return encode_and_decode(read(spark, data_dir, "documents")).select(
        "doc_id",
        (F.octet_length("ids") / TOKEN_ID_DTYPE.itemsize)
        .cast("long")
        .alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty nearest neighbours of each vector whose id is a multiple of 20."""
    return nearest_neighbours(
        read(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20
    )
