"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections import Counter

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.helpers import make_df

# Names that the operators use for intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "_salt",
    "version",
    "rank",
    "label",
    "node",
    "found",
    "ids",
    "cut",
    "size",
    "a.b",
)


def documents(spark, records) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame with extra columns to expose name collisions."""
    return with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", records)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_preserved(rows) -> None:
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def words(rng: random.Random, count: int, vocab_size: int = 100_000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def prose(rng: random.Random, n_words: int) -> str:
    """Generate sentences of synthetic words mixed with about 30% stop words."""
    syllables = "ba co di fu ge ha jo ki lu me no pa ré si tu".split()

    def random_word() -> str:
        synthetic_word = "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        return (
            rng.choice(["the", "of", "and", "to", "in"])
            if rng.random() < 0.3
            else synthetic_word
        )

    sentences = [
        " ".join(random_word() for _ in range(rng.randint(6, 14)))
        for _ in range(n_words // 10)
    ]
    return "".join(
        sentence.capitalize() + "." + rng.choice("   \n") for sentence in sentences
    ).strip()


def junk(rng: random.Random, n_words: int) -> str:
    """Generate low-quality text: pipe-delimited, uppercase with exclamation marks, or repetitive."""
    tokens = prose(rng, n_words).split()
    return rng.choice(
        [
            " | ".join(tokens),
            "!! ".join(tokens).upper(),
            " ".join(tokens[:3] * (n_words // 3)),
        ]
    )


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(tuple(row) for row in df.select(*columns or df.columns).collect())


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings"):
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return conn.sql(sql).to_arrow_table()
