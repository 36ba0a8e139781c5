"""Queries that run the operators with production settings on a directory of corpus tables.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding), each as ``<name>.parquet``.
"""

from __future__ import annotations

import os
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, when

from linklore.llm.jaccard import jaccard_components
from linklore.llm.labels import in_fold
from linklore.llm.licenses import scan_licenses
from linklore.llm.mixing import MixtureLevel, mix_sources
from linklore.llm.packing import pack_documents
from linklore.llm.quality import QualityModel, fit_quality, score_quality
from linklore.llm.substrings import deduplicate_substrings
from linklore.llm.top_k import quantize, top_k_inner_products
from linklore.llm.toxicity import fit_toxicity, score_toxicity
from linklore.llm.urls import declared_aliases, filter_urls
from linklore.plans.parallelism import spread
from linklore.sources.folders import Folder

# (held-out fold, number of folds) for each classifier.
QUALITY_FOLD, TOXICITY_FOLD = (2, 4), (0, 5)
MIN_QUALITY, MIN_TOXICITY = 0.7, 0.5
QUERY_SAMPLE_INTERVAL = 100
TOKENIZER_FILE = "word_bpe_49k.json"
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
# Target mixture. Unlisted sources default to the web domain.
DOMAIN_SOURCES = {
    "reference": ("src1", "src2", "src3", "src4"),
    "news": ("src5", "src6", "src7", "src8", "src9"),
}
DOMAIN_WEIGHTS = {"web": 0.5, "reference": 0.25, "news": 0.25}
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}
OTHER_LANGUAGE_WEIGHT = 0.02

NEAREST_EMBEDDINGS_SQL = (
    files(__package__).joinpath("nearest_embeddings.sql").read_text(encoding="utf-8")
)
NEAR_DUPLICATES_SQL = (
    files(__package__).joinpath("near_duplicates.sql").read_text(encoding="utf-8")
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table, repartitioning it across the available cores if it is small."""
    path = f"{data_dir}/{name}.parquet"
    return spread(spark.read.parquet(path), Folder(spark, path).size_bytes())


def get_tokenizer_path() -> str:
    """Return the path to the tokenizer file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def build_target_mixture() -> list[MixtureLevel]:
    """Build the domain/language/source hierarchy. Sources within a domain and language have equal weight."""
    domains = [
        when(col("source").isin(*sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    ]
    return [
        MixtureLevel(coalesce(*domains, lit("web")), DOMAIN_WEIGHTS),
        MixtureLevel("lang", LANGUAGE_WEIGHTS, default=OTHER_LANGUAGE_WEIGHT),
        MixtureLevel("source"),
    ]


def train_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train a quality model on ``docs`` using the labels outside the held-out fold."""
    return fit_quality(
        docs,
        _read_training_labels(docs.sparkSession, data_dir, "quality", QUALITY_FOLD),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long duplicate passages, keeping the first occurrence, and report the removed offsets."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return deduplicate_substrings(docs)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus to the target mixture at the same token count, using each document at most twice."""
    return mix_sources(
        read_table(spark, data_dir, "documents"), build_target_mixture(), max_epochs=2
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document, with the matching sentences."""
    return scan_licenses(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).drop("text")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked, either directly by a rule or through one of its aliases."""
    pages = read_table(spark, data_dir, "pages")
    rules = spark.createDataFrame(
        pa.table(list(zip(*URL_RULES, strict=True)), ["verdict", "host", "path"])
    )
    return filter_urls(
        pages.select("page_id", "url"), rules, declared_aliases(pages)
    ).drop("url")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is of good quality."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_quality(docs, train_quality_model(docs, data_dir)).select(
        *_prediction_columns(QUALITY_FOLD, MIN_QUALITY)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, with the most similar labelled examples."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(
        docs, _read_training_labels(spark, data_dir, "toxic", TOXICITY_FOLD)
    )
    return score_toxicity(docs, model).select(
        *_prediction_columns(TOXICITY_FOLD, MIN_TOXICITY), "evidence"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours by inner product for every vector whose id is a multiple of 100."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"))
    return top_k_inner_products(
        vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), vectors
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingles have a Jaccard similarity of at least 0.85."""
    return jaccard_components(
        read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token id checksum."""
    pieces = pack_documents(
        read_table(spark, data_dir, "documents"), get_tokenizer_path()
    )
    return with_checksums(pieces).drop("token_ids")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add ``ids_crc32`` to packed pieces so that readers can verify their token ids."""
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "piece",
        "start",
        "length",
        checksum,
        "sequence_id",
        "offset",
        "token_ids",
    )


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, fold: tuple[int, int]
) -> DataFrame:
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return labels.filter(~in_fold(*fold)).select(
        "doc_id", col(label_col).alias("label")
    )


def _prediction_columns(fold: tuple[int, int], threshold: float) -> list[Column | str]:
    predicted = (col("score") >= threshold).cast("int")
    return [
        "doc_id",
        in_fold(*fold).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]
