"""Weighted data mixing that allocates a token budget over a hierarchy of domains, languages and sources."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count,
    count_if,
    desc,
    element_at,
    explode,
    floor,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    map_from_arrays,
    regexp_count,
    sequence,
    shiftright,
    try_element_at,
    when,
    xxhash64,
)

from linklore.llm.rows import doc_id, unwrap_rows, text_or_empty, wrap_rows
from linklore.operators.joins import lookup
from linklore.plans.materialize import materialize, materialize_step

BITS_PER_ROUND = 10


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the mixture tree: a column or expression that maps documents to nodes, and the node weights.

    Weights are relative among siblings. Keys of ``weights`` are node names or full paths such as
    ``web/en``, with full paths taking precedence. Unlisted nodes and null names use ``default``.
    """

    node: Column | str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < float("inf")
            for weight in [self.default, *self.weights.values()]
        ):
            raise ValueError("Weights must be finite and not negative.")

    @property
    def name(self) -> Column:
        """The document's node name, as a string column."""
        return (col(self.node) if isinstance(self.node, str) else self.node).cast(
            "string"
        )

    def weight(self, path: Column) -> Column:
        """Return the weight of the last node in ``path``."""
        names = list(self.weights)
        weights = [float(weight) for weight in self.weights.values()]
        weight_map = map_from_arrays(lit(names), lit(weights)).cast(
            "map<string, double>"
        )
        full_path = when(forall(path, isnotnull), array_join(path, "/"))
        candidates = [
            try_element_at(weight_map, key) for key in (full_path, element_at(path, -1))
        ]
        return coalesce(*candidates, lit(float(self.default)))


def word_count() -> Column:
    """Count the words in ``text``, splitting on ASCII whitespace."""
    return regexp_count(text_or_empty(), lit(r"\S+"))


def mix_sources(
    docs: DataFrame,
    levels: Sequence[MixtureLevel],
    *,
    total_tokens: int | None = None,
    total_share: float = 1.0,
    max_epochs: float = 1.0,
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Sample ``total_tokens`` tokens (by default ``total_share`` times the input total) in the target mix.

    Each leaf gets its budget from ``compute_leaf_budgets`` and is sampled in epochs until the budget is
    met, with a different order per epoch derived from ``seed``. Documents are never split, so the last
    one may exceed the budget. The result has one row per selected document and zero-based ``epoch``,
    with the leaf's ``path``, ``n_tokens``, and ``draw``, the sampling hash that orders each epoch.
    ``tokens`` is the per-document token count and defaults to the word count. Each leaf's cutoff is
    found from histograms of the hashes, which avoids sorting its documents.

    Documents without tokens, such as null and empty texts, are never selected. Rows in a leaf with the
    same id and text each count towards its budget and are selected together.
    """
    token_count = greatest(
        (word_count() if tokens is None else tokens).cast("long"), lit(0)
    )
    path = array(*(level.name for level in levels))
    rows = wrap_rows(
        docs,
        path=path,
        n_tokens=token_count,
        identity=xxhash64(doc_id(), text_or_empty()),
    )

    def build_sampling_plan() -> DataFrame:
        doc_sizes = materialize(rows.select("path", "n_tokens", "identity")).df.filter(
            "n_tokens > 0"
        )
        leaves = doc_sizes.groupBy("path").agg(
            F.sum("n_tokens").alias("supply"), count("*").alias("n_docs")
        )
        leaf_stats = materialize(leaves, supply=F.sum("supply"))
        total = (
            round(total_share * (leaf_stats.metrics["supply"] or 0))
            if total_tokens is None
            else total_tokens
        )
        return _find_sampling_cutoffs(
            doc_sizes,
            compute_leaf_budgets(leaf_stats.df, levels, total, max_epochs),
            seed,
        )

    with_plan = lookup(
        rows,
        materialize_step(docs.sparkSession, build_sampling_plan),
        "path",
        row_count="n_docs",
    )
    in_partial_epoch = coalesce(
        _sampling_hash(seed, "full_epochs") <= col("cut"), lit(False)
    )
    n_epochs = col("full_epochs") + in_partial_epoch.cast("long")
    epochs = when(col("n_tokens") > 0, sequence(lit(0).cast("long"), n_epochs - 1))
    sampled = with_plan.filter(n_epochs > 0).withColumn("epoch", explode(epochs))
    extra_columns = {name: col(name) for name in ("path", "epoch", "n_tokens")}
    return unwrap_rows(sampled, **extra_columns, draw=_sampling_hash(seed, "epoch"))


def compute_leaf_budgets(
    leaves: DataFrame, levels: Sequence[MixtureLevel], total: int, max_epochs: float
) -> DataFrame:
    """Add a token ``budget`` to each leaf, given its ``path`` of node names and available tokens (``supply``).

    A leaf's capacity is ``max_epochs`` times its supply, or zero if any weight on its path is 0. Each
    node splits its budget among its children by weight, redistributing anything above a child's capacity
    to its siblings. Only the excess over their combined capacity goes to the parent's siblings. The
    budgets sum to ``total``, unless the capacity of the whole tree is lower.
    """
    if not levels or total < 0 or max_epochs < 0:
        raise ValueError(
            "There must be a level, and neither the total nor max_epochs may be negative."
        )
    node_paths = [F.slice("path", 1, depth + 1) for depth in range(len(levels))]
    min_weight = least(lit(1.0), *map(MixtureLevel.weight, levels, node_paths))
    eligible_leaves = leaves.filter(min_weight > 0).withColumn(
        "capacity", floor(col("supply") * max_epochs)
    )
    budgets = None
    for depth, (level, node_path) in enumerate(zip(levels, node_paths, strict=True)):
        children = (
            eligible_leaves.groupBy(node_path.alias("path"))
            .agg(F.sum("capacity").alias("capacity"))
            .withColumns(
                {
                    "parent": F.slice("path", 1, depth),
                    "weight": level.weight(col("path")),
                }
            )
        )
        if budgets is None:
            budgets = _water_fill(children.withColumn("available", lit(total)))
        else:
            budgets = _water_fill(
                children.join(budgets.toDF("parent", "available"), "parent")
            )
    return leaves.join(budgets, "path", "left").fillna(0, ["budget"])


def _water_fill(children: DataFrame) -> DataFrame:
    """Return ``(path, budget)``, splitting each parent's ``available`` tokens by weight, capped at capacity."""
    capacity = col("capacity")
    weight = col("weight")
    sibling_window = Window.partitionBy("parent")
    preceding_window = sibling_window.orderBy(capacity / weight, "path").rowsBetween(
        Window.unboundedPreceding, -1
    )
    remaining_window = sibling_window.orderBy(desc(capacity / weight), desc("path"))

    def sum_preceding(value: Column) -> Column:
        return coalesce(F.sum(value).over(preceding_window), lit(0))

    # Tokens left per unit of weight if all preceding siblings are filled to capacity. This rises while they
    # really are saturated and falls afterwards, so its maximum is the rate for all unsaturated siblings.
    rate = (col("available") - sum_preceding(capacity)) / F.sum(weight).over(
        remaining_window
    )
    share = col("share")
    # Round the cumulative sums so that the integer budgets preserve the total.
    rounded_share = floor(sum_preceding(share) + share + 0.5) - floor(
        sum_preceding(share) + 0.5
    )
    return (
        children.withColumn("rate", rate)
        .withColumn(
            "share", least(capacity, weight * F.max("rate").over(sibling_window))
        )
        .select("path", least(capacity, rounded_share).alias("budget"))
    )


def _sampling_hash(seed: int, epoch_col: str) -> Column:
    return xxhash64(lit(seed).cast("long"), epoch_col, "identity")


def _find_sampling_cutoffs(
    doc_sizes: DataFrame, budgets: DataFrame, seed: int
) -> DataFrame:
    """Return each leaf's ``full_epochs`` and the inclusive hash cutoff (``cut``) for its final partial epoch."""
    leaves = materialize(
        budgets.selectExpr(
            "path",
            "n_docs",
            "budget div supply AS full_epochs",
            "budget % supply AS wanted",
        )
    )
    candidates = lookup(doc_sizes, leaves, "path", row_count="n_docs").filter(
        "wanted > 0"
    )
    remaining = candidates.select(
        "path", "wanted", "n_tokens", _sampling_hash(seed, "full_epochs").alias("draw")
    )
    shift = 64
    while True:
        shift = max(0, shift - BITS_PER_ROUND)
        binned = materialize(remaining.withColumn("bin", shiftright("draw", shift))).df
        cutoff_bins = materialize(
            _find_cutoff_bin(binned), undecided=count_if(col("low") < col("cut"))
        )
        if not cutoff_bins.metrics["undecided"]:
            return leaves.df.join(
                cutoff_bins.df.select("path", "cut"), "path", "left"
            ).drop("wanted")
        remaining = binned.drop("wanted").join(
            cutoff_bins.df.select("path", "bin", "wanted"), ["path", "bin"]
        )


def _find_cutoff_bin(binned: DataFrame) -> DataFrame:
    """Find the hash bin where each leaf's running token total reaches ``wanted``, and the tokens needed from it."""
    cumulative_window = (
        Window.partitionBy("path")
        .orderBy("bin")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        binned.groupBy("path", "wanted", "bin")
        .agg(
            F.sum("n_tokens").alias("held"),
            F.min("draw").alias("low"),
            F.max("draw").alias("cut"),
        )
        .withColumn(
            "wanted",
            col("wanted") - F.sum("held").over(cumulative_window) + col("held"),
        )
        .filter("wanted BETWEEN 1 AND held")
    )
