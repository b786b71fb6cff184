"""Queries that run the corpus operators on Parquet tables, replacing large outputs with hashes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2

from tillbook.llm import (
    bpe,
    extraction,
    jaccard,
    packing,
    quality,
    substrings,
    toxicity,
)
from tillbook.llm.embeddings import near_duplicate_vectors
from tillbook.llm.licenses import scan_licenses
from tillbook.llm.page_layouts import generate_synthetic_pages
from tillbook.llm.words import split_words


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate that selects the 25% of documents held out for model evaluation."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return toxicity.train(_read_texts(spark, data_dir), labels)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    return bpe.round_trip(_read_texts(spark, data_dir), bpe.BytePairCodec()).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk after packing into 1024-token sequences."""
    return build_packing_manifest(_read_texts(spark, data_dir))


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Tokenize, chunk and pack documents, replacing each chunk's token ids with a checksum."""
    chunks = packing.tokenize_and_chunk(docs, bpe.BytePairCodec())
    return packing.pack_sequences(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licences, their strictest terms, and the evidence."""
    return scan_licenses(_read_texts(spark, data_dir)).drop("text")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and return word counts and a hash of each document's remaining words."""
    deduplicated = substrings.remove_repeated_passages(_read_texts(spark, data_dir))
    text_hash = sha2(array_join(split_words(col("text")), " "), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", text_hash.alias("kept_sha256")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.8 over five-word shingles."""
    return jaccard.cluster_near_duplicates(_read_texts(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag those in the holdout set."""
    scored = toxicity.classify(
        _read_texts(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    labelled = generate_synthetic_pages(spark).union(
        extraction.label_pages_from_markup(pages)
    )
    return extraction.extract_main_text(pages, extraction.train(labelled))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics, too-short-or-repetitive flag, and filter result."""
    metric_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = quality.evaluate_quality(
        _read_texts(spark, data_dir), report=metric_names
    )
    metrics = {name: col(name) for name in metric_names}
    failed = quality.TOO_SHORT.rejects(metrics) | quality.REPETITIVE.rejects(metrics)
    return evaluated.select(
        "doc_id", *metric_names, failed.alias("base_failed"), "kept"
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links, cluster and keep flag at a cosine similarity threshold of 0.9."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
