"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of corpus tables. Every stage
except the last preserves the document schema.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from linklore.llm import queries
from linklore.llm.jaccard import drop_near_duplicates
from linklore.llm.mixing import mix_sources
from linklore.llm.packing import pack_documents
from linklore.llm.quality import score_quality
from linklore.llm.rows import ROW_COLUMN, unwrap_rows, wrap_rows
from linklore.llm.substrings import deduplicate_substrings
from linklore.plans.materialize import materialize_step

# Fraction of the cleaned tokens to keep in the mixture. Sampling is capped at one epoch to avoid
# reintroducing duplicates after the deduplication stages.
MIXTURE_TOKEN_FRACTION = 0.9
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "3800k"


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects or that contain no words.

    If the labels lack positive or negative examples, the classifier cannot be trained and only documents
    with no words are dropped.
    """
    _set_default_arrow_batch_size(spark)
    model = queries.train_quality_model(docs, sf_dir)
    quality_filter = (
        col("score") >= queries.MIN_QUALITY if model.classes else col("score") > 0
    )
    return unwrap_rows(
        score_quality(_select_with_row_struct(docs, "text"), model).filter(
            quality_filter
        )
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate rows and near-duplicate documents, keeping the lowest id in each cluster.

    Near-duplicates are matched on five-word shingles with a Jaccard similarity threshold of 0.8.
    """
    _set_default_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen substrings, update ``n_chars``, and drop documents emptied as a result."""
    _set_default_arrow_batch_size(spark)
    deduplicated = deduplicate_substrings(
        _select_with_row_struct(docs, "doc_id", "text")
    )
    is_changed = col("n_removed_chars") > 0
    n_chars = when(is_changed, length("text")).otherwise(col(ROW_COLUMN).n_chars)
    updated_row = (
        col(ROW_COLUMN).withField("text", col("text")).withField("n_chars", n_chars)
    )
    return unwrap_rows(
        deduplicated.filter(~is_changed | (col("text") != "")).withColumn(
            ROW_COLUMN, updated_row
        )
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample domains, languages and sources above their target weight. Nulls form their own groups."""
    wrapped_docs = _select_with_row_struct(docs, "doc_id", "text", "lang", "source")
    return unwrap_rows(
        mix_sources(
            wrapped_docs,
            queries.build_target_mixture(),
            total_share=MIXTURE_TOKEN_FRACTION,
            max_epochs=1,
        )
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a 2,048-token sequence."""
    _set_default_arrow_batch_size(spark)
    return queries.with_checksums(pack_documents(docs, queries.get_tokenizer_path()))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("mixing", mix_to_target_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents. Each result is written as Parquet and read by the next stage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    previous = None
    for _, stage in STAGES:
        materialized = materialize_step(spark, partial(stage, spark, docs, sf_dir))
        if previous:
            previous.release()
        docs, previous = materialized.df, materialized
    return docs


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Use small Arrow batches unless the session already configures a batch size.

    Each task holds several off-heap copies of a batch. The setting is not restored, because a stage's
    result is evaluated lazily after the stage returns.
    """
    spark.conf.set(
        BATCH_BYTES_SETTING, spark.conf.get(BATCH_BYTES_SETTING, BATCH_BYTES)
    )


def _select_with_row_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus the full row as a struct, so columns added by an operator cannot overwrite it."""
    return wrap_rows(docs, **{name: col(name) for name in columns})
