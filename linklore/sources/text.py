"""Readers and writers for line-oriented text: titles, links, lookup lists and ``key<TAB>value`` files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    lit,
    monotonically_increasing_id,
    replace,
    split,
    url_decode,
    when,
)

from linklore.functions.text import format_tsv_line
from linklore.operators.links import IdType, parse_adjacency
from linklore.operators.words import WordRules
from linklore.sources.folders import Folder, SaveMode, publishing

SortOrder = Sequence[Column | str]

BYTE_ORDER_MARK = "\ufeff"
# Number of low bits in monotonically_increasing_id() that hold the row number within a partition.
ROW_NUMBER_BITS = 33
NO_FILE_SPLIT_OPTIONS = {"maxRecordsPerFile": 0}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, directory or glob into a DataFrame with one ``line`` per row.

    Supports plain and compressed files with LF, CRLF or CR line endings. Files whose names start
    with an underscore or a dot are skipped, and a leading byte-order mark (BOM) is stripped.
    """
    return spark.read.text(path).select(col("value").alias("line"))


def read_named_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines like ``read_lines``, adding each line's source ``file_name``.

    A file too large for one writer may be stored as part files in a ``file_name=<name>`` partition.
    """
    if Folder(spark, path).names("file_name=*"):
        raw_lines = spark.read.schema("value string, file_name string").text(path)
        # Spark reads an empty partition value back as null.
        file_name = coalesce("file_name", lit(""))
    else:
        raw_lines = spark.read.text(path)
        # The metadata file name is URI-encoded. Escape plus signs so they are not decoded as spaces.
        file_name = url_decode(
            replace(col("_metadata.file_name"), lit("+"), lit("%2B"))
        )
    return raw_lines.select(file_name.alias("file_name"), col("value").alias("line"))


def split_key_values(lines: DataFrame) -> DataFrame:
    """Add ``key`` and ``value`` by splitting at the first tab. The value is empty if there is no tab."""
    parts = split("line", "\t", 2)
    value = coalesce(get(parts, 1), lit(""))
    return lines.withColumns({"key": get(parts, 0), "value": value})


def read_key_values(spark: SparkSession, path: str) -> DataFrame:
    """Read tab-separated lines as ``(key, value)`` strings."""
    return split_key_values(read_lines(spark, path)).select("key", "value")


def read_list(spark: SparkSession, path: str) -> DataFrame:
    """Read the distinct lines of a lookup file as ``item``, without trimming or lowercasing."""
    return read_lines(spark, path).toDF("item").distinct()


def read_word_rules(
    spark: SparkSession, stopwords_path: str, delimiters_path: str
) -> WordRules:
    """Load tokenization rules from a stop-word file and a file in which each character is a delimiter."""
    return WordRules.from_lists(
        read_lines(spark, delimiters_path), read_list(spark, stopwords_path)
    )


def read_adjacency(
    spark: SparkSession, path: str, id_type: IdType = "long", strict: bool = True
) -> DataFrame:
    """Read adjacency lists as ``(page_id, links)``. If ``strict``, a malformed line fails the read."""
    return parse_adjacency(read_lines(spark, path), id_type, strict)


def write_key_values(
    df: DataFrame,
    key_col: str,
    value_col: str | None,
    path: str,
    mode: SaveMode = "error",
    order_by: SortOrder = (),
) -> None:
    """Write ``key<TAB>value`` lines without a header or quoting, one file per partition.

    Each file is sorted by ``order_by``. Unlike a global sort, this does not require a shuffle.
    """
    sorted_df = df.sortWithinPartitions(*order_by) if order_by else df
    is_first_line = monotonically_increasing_id() % (1 << ROW_NUMBER_BITS) == 0
    with publishing(df.sparkSession, path, mode) as staging_path:
        sorted_df.select(
            _escape_leading_bom(format_tsv_line(key_col, value_col), is_first_line)
        ).write.options(**NO_FILE_SPLIT_OPTIONS).text(staging_path)


def write_named_lines(lines: DataFrame, path: str) -> None:
    """Write lines partitioned by ``file_name`` for ``read_named_lines``. Nulls become blank lines."""
    filled_df = lines.fillna("", ["line"])
    starts_with_bom = col("line").startswith(BYTE_ORDER_MARK)
    # The rare lines starting with U+FEFF go to separate part files, where the first line can be identified.
    row_number = F.row_number().over(Window.partitionBy("file_name").orderBy("line"))
    no_bom_df = filled_df.filter(~starts_with_bom).withColumn("place", lit(0))
    combined_df = no_bom_df.union(
        filled_df.filter(starts_with_bom).withColumn("place", row_number)
    )
    sorted_df = combined_df.sortWithinPartitions("file_name", "place")
    with publishing(lines.sparkSession, path) as staging_path:
        escaped_df = sorted_df.select(
            "file_name", _escape_leading_bom(col("line"), col("place") == 1)
        )
        escaped_df.write.options(**NO_FILE_SPLIT_OPTIONS).partitionBy("file_name").text(
            staging_path
        )


def write_keys(
    df: DataFrame,
    key_col: str,
    path: str,
    mode: SaveMode = "error",
    order_by: SortOrder = (),
) -> None:
    """Write one key per line, with no trailing tab. Null keys become blank lines."""
    write_key_values(df, key_col, None, path, mode, order_by)


def _escape_leading_bom(line: Column, is_first_line: Column) -> Column:
    """Prepend a BOM if a file's first line starts with U+FEFF, so readers strip only the added one."""
    needs_bom = is_first_line & line.startswith(BYTE_ORDER_MARK)
    return (
        when(needs_bom, concat(lit(BYTE_ORDER_MARK), line))
        .otherwise(line)
        .alias("line")
    )
