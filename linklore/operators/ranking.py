"""Top-N selection and ranking. Top-N operators break score ties in favour of the larger key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    lit,
    pmod,
    posexplode,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from linklore.operators.joins import lookup
from linklore.operators.sequences import with_window_columns
from linklore.plans.materialize import Materialized, ensure_materialized
from linklore.plans.settings import shuffle_partitions

DEFAULT_TOP_N = 10


def top_n(df: DataFrame, score: str, key: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the top ``n`` rows by ``(score, key)``, in ascending order.

    Ties never add extra rows, and ``n`` below 1 returns no rows. Each task keeps only its local top
    ``n`` rows, which avoids a full sort.
    """
    return df.orderBy(desc(score), desc(key)).limit(max(n, 0)).orderBy(score, key)


def numbered_top_n(
    df: DataFrame, score: str, key: str, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return ``top_n`` with a leading 1-based ``pos`` column; the top row has the highest number."""
    return add_row_numbers(top_n(df, score, key, n), [score, key])


def uniform_sample(table: Materialized, key: str, n: int) -> DataFrame:
    """Sample at most ``n`` rows deterministically by hashing their unique ``key``.

    A pre-filter keeps only a small multiple of ``n`` rows, so the final step stays small regardless
    of the number of tasks.
    """
    key_hash = xxhash64(key)
    fraction = (2 * n + 100) / max(table.rows, 1)
    return (
        table.df.filter(key_hash / 2.0**64 + 0.5 <= fraction).orderBy(key_hash).limit(n)
    )


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], ascending: bool = True
) -> DataFrame:
    """Prepend a 1-based ``pos`` ordered by ``order_by``. The input must be small, e.g. after a limit."""
    entry = struct(struct(*order_by).alias("place"), struct(*df.columns).alias("row"))
    return (
        df.agg(sort_array(collect_list(entry), ascending).alias("entries"))
        .select(posexplode("entries").alias("index", "entry"))
        .select((col("index") + 1).cast("long").alias("pos"), "entry.row.*")
    )


def top_n_per_group(
    df: DataFrame, by: str, score: str, key: str, n: int, *, best_first: bool = True
) -> DataFrame:
    """Keep the top ``n`` rows of each group by ``(score, key)`` and add a 1-based ``pos``.

    This avoids shuffling an entire large group to one task. Spark's window group limit keeps ``n`` rows
    per group in each task before the shuffle; if ``n`` exceeds that optimization's threshold, a salted
    first pass does the same.
    """
    spark = df.sparkSession
    sort_cols = [desc(score), desc(key)]
    if n > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salt = pmod(F.hash(score, key), lit(shuffle_partitions(spark)))
        salted_rank = row_number().over(
            Window.partitionBy(by, salt).orderBy(*sort_cols)
        )
        df = df.withColumn("pos", salted_rank).filter(col("pos") <= n).drop("pos")
    window = Window.partitionBy(by)
    top_rows = df.withColumn(
        "pos", row_number().over(window.orderBy(*sort_cols))
    ).filter(col("pos") <= n)
    pos = col("pos") if best_first else count("*").over(window) + 1 - col("pos")
    other_cols = [name for name in df.columns if name != by]
    return top_rows.select(by, pos.cast("long").alias("pos"), *other_cols)


def competition_rank(
    df: DataFrame | Materialized, score: str, out: str = "rnk", by: Sequence[str] = ()
) -> DataFrame:
    """Add the rank column ``out``: the number of rows in the same group with a strictly lower ``score``.

    The lowest score has rank 0. Ties share a rank and leave a gap after it. Null scores sort first.
    Large inputs are never sorted: ranks are computed from per-score counts and joined back.
    """
    table = ensure_materialized(df)
    if table.fits_one_task:
        rank = F.rank().over(Window.partitionBy(*by).orderBy(score))
        return table.df.withColumn(out, (rank - 1).cast("long"))
    # A struct key makes the equi-join null-safe, because structs compare null fields as equal.
    join_key = struct(*by, score).alias("_tie")
    ranks = score_ranks(table.df, score, out, by).select(join_key, out, "n_tied")
    ranked = lookup(
        table.df.select("*", join_key),
        ranks,
        "_tie",
        row_count="n_tied",
        summary_of=table,
    )
    return ranked.select(*table.df.columns, out)


def score_ranks(
    df: DataFrame, score: str, out: str, by: Sequence[str] = ()
) -> DataFrame:
    """For each group and score, count the rows with that score (``n_tied``) and a lower one (``out``)."""
    score_counts = df.groupBy(*by, score).agg(count("*").alias("n_tied"))
    running_totals = with_window_columns(
        score_counts, [score], by=by, running_sums={out: col("n_tied")}
    )
    return running_totals.withColumn(out, col(out) - col("n_tied"))
