"""k-nearest-neighbour toxicity scoring that returns the nearest labelled examples as evidence."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    lit,
    log,
    size,
    when,
    xxhash64,
)

from linklore.llm import arrays
from linklore.llm.block_max import BlockMaxIndex, build_index, search_top_k
from linklore.llm.jaccard import jaccard_components
from linklore.llm.labels import get_valid_labels
from linklore.llm.rows import doc_id, text_or_empty, with_struct_fields
from linklore.operators.ranking import uniform_sample
from linklore.plans.materialize import Materialized, materialize, scratch_scope

PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~«»“”‘’¡¿"
STEM_LENGTHS = range(3, 8)
MIN_ODDS_RATIO = 10
# Weight of the single background term that represents a text's out-of-vocabulary words. Without it,
# cosine similarity could not distinguish one incidental toxic term from many.
BACKGROUND_WEIGHT = 10.0
NEWTON_STEPS = 50
# Weighted counts are rounded so that a full duplicate group sums to exactly 1 in any summation order.
COUNT_DECIMALS = 6

NEIGHBOUR_TYPE = pa.struct(
    [("example_id", pa.int64()), ("label", pa.int32()), ("similarity", pa.float64())]
)
PREDICTION_SCHEMA = "score double, evidence array<struct<example_id long, label int, similarity double>>"


class ToxicityModel(NamedTuple):
    """Sorted term hashes with their IDF weights, the indexed examples, and the calibration parameters."""

    terms: np.ndarray
    idf: np.ndarray
    index: BlockMaxIndex
    example_ids: np.ndarray
    example_labels: np.ndarray
    k: int
    intercept: float = 0.0
    slope: float = 1.0


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    k: int = 15,
    max_examples: int = 30_000,
    max_terms: int | None = None,
    max_postings: int = 4_000_000,
) -> ToxicityModel:
    """Fit a k-NN model on the documents that ``labels`` marks as toxic (``label`` 1) or harmless (0).

    A few words can make a long text toxic, so nearest neighbours over the full vocabulary would only
    match on topic. Features are therefore limited to the words and stems significantly associated with
    toxic examples, optionally capped at the top ``max_terms``. Each group of near-duplicates (see
    ``jaccard_components``) counts once per label in the significance test; otherwise its neutral words
    would be selected as features. Inverse document frequencies are computed over all of ``docs``.

    To bound the size of the broadcast model, the examples are a uniform sample of at most ``max_examples``
    labelled documents with at most ``max_postings`` postings of 16 to 40 bytes each. Identical texts are
    deduplicated. Null and conflicting labels are ignored. Votes are calibrated to probabilities by Platt
    scaling, fitted on leave-one-out votes.
    """
    with scratch_scope(docs.sparkSession):
        sample = _sample_examples(docs, labels, max_examples)
        terms = _select_toxic_terms(sample, max_terms)
        idf = _compute_idf(docs, terms)
        schema = "doc_id long, label int, draw long, terms array<long>, weights array<double>"
        vectors = materialize(
            sample.df.mapInArrow(
                partial(_vectorize_examples, terms=terms, idf=idf), schema
            )
        )
        examples = _limit_to_max_postings(vectors.df, max_postings)
        model = ToxicityModel(
            terms, idf, *_index_examples(examples.toArrow(), len(terms) + 1), k
        )
        model_broadcast = _broadcast_model(docs, model)
        compute_votes = partial(_compute_leave_one_out_votes, shared=model_broadcast)
        votes = examples.mapInArrow(compute_votes, "vote double, label int").toArrow()
        model_broadcast.destroy()
    intercept, slope = _fit_platt_scaling(
        votes["vote"].to_numpy(), votes["label"].to_numpy()
    )
    return model._replace(intercept=intercept, slope=slope)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the text as a whole is toxic, and the supporting ``evidence``.

    The evidence is the exact top ``k`` examples by TF-IDF cosine similarity, which also weights their votes.
    Ties are broken by example text, so scores do not depend on ids. A text with none of the model's terms,
    such as a null or empty one, has no evidence and gets the baseline probability for such examples, or
    one third if the model has no examples. Rows are scored independently, without a shuffle.
    """
    model_broadcast = _broadcast_model(docs, model)

    def predict(texts: pa.Array) -> pa.Array:
        return arrays.map_slices(
            texts, partial(_predict_batch, model=_load_broadcast_model(model_broadcast))
        )

    return with_struct_fields(
        docs, arrow_udf(predict, PREDICTION_SCHEMA)(text_or_empty())
    )


def _broadcast_model(docs: DataFrame, model: ToxicityModel) -> Broadcast:
    """Broadcast the model as plain tuples so executors can deserialize it without this package."""
    return docs.sparkSession.sparkContext.broadcast(
        tuple(model._replace(index=tuple(model.index)))
    )


def _load_broadcast_model(shared: Broadcast) -> ToxicityModel:
    model = ToxicityModel(*shared.value)
    return model._replace(index=BlockMaxIndex(*model.index))


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> Materialized:
    """Return ``(doc_id, label, draw, text)`` for a sample of examples, deduplicated by text and label."""
    texts = docs.select(doc_id().alias("doc_id"), text_or_empty().alias("text"))
    matched_labels = materialize(
        get_valid_labels(labels).join(texts.select("doc_id").distinct(), "doc_id")
    )
    sampled_labels = materialize(
        uniform_sample(matched_labels, "doc_id", max_examples)
    ).df
    deduplicated = (
        texts.join(broadcast(sampled_labels), "doc_id")
        .groupBy("text", "label")
        .agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id", "label", xxhash64("text", "label").alias("draw"), "text")
    )
    return materialize(deduplicated)


def _compute_example_weights(sample: Materialized) -> Materialized:
    """Return ``(draw, label, share)`` per example. Weights of near-duplicates with the same label sum to 1."""
    components = jaccard_components(sample.df.selectExpr("draw AS doc_id", "text"))
    groups = components.selectExpr("doc_id AS draw", "component_id")
    members = sample.df.select("draw", "label").join(broadcast(groups), "draw")
    weights = members.groupBy("component_id", "label").agg(
        (1 / F.count("*")).alias("share")
    )
    return materialize(
        members.join(broadcast(weights), ["component_id", "label"]).select(
            "draw", "label", "share"
        ),
        n_toxic=F.sum(col("share") * col("label")),
        n_harmless=F.sum(col("share") * (1 - col("label"))),
    )


def _extract_word_terms(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word codes and term hashes for each lowercased, punctuation-trimmed word and its stems."""
    normalized = pc.utf8_trim(pc.utf8_lower(vocabulary), PUNCTUATION)
    lengths = pc.utf8_length(normalized).to_numpy()
    codes = [np.arange(len(normalized))]
    hashes = [arrays.hash_strings(normalized)]
    for length in STEM_LENGTHS:
        codes.append(np.flatnonzero(lengths > length))
        stems = pc.utf8_slice_codeunits(
            normalized.take(codes[-1]), 0, length
        ).dictionary_encode()
        hashes.append(~arrays.hash_strings(stems.dictionary)[stems.indices.to_numpy()])
    return np.concatenate(codes), np.concatenate(hashes)


def _count_occurrences(
    words: arrays.TokenizedTexts, codes: np.ndarray, term_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct (text index, term id) pairs and their counts, given each word code's term ids."""
    terms_per_code = np.bincount(codes, minlength=len(words.vocabulary))
    matched_words = np.flatnonzero(terms_per_code[words.codes])
    n_terms = terms_per_code[words.codes[matched_words]]
    starts = arrays.lengths_to_offsets(terms_per_code)[words.codes[matched_words]]
    matched_terms = term_ids[np.argsort(codes)][arrays.concat_ranges(starts, n_terms)]
    keys, counts = np.unique(
        (words.owners[matched_words].repeat(n_terms) << 32) | matched_terms,
        return_counts=True,
    )
    return *np.divmod(keys, 1 << 32), counts


def _count_class_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.iter_batch_slices(batches):
        words = arrays.split_words(batch["text"])
        codes, hashes = _extract_word_terms(words.vocabulary)
        terms, term_ids = np.unique(hashes, return_inverse=True)
        rows, term_ids, _ = _count_occurrences(words, codes, term_ids)
        weights = batch["share"].to_numpy()[rows]
        is_toxic = batch["label"].to_numpy()[rows] == 1
        n_toxic = np.bincount(term_ids, weights * is_toxic, len(terms)).astype(float)
        n_harmless = np.bincount(term_ids, weights * ~is_toxic, len(terms)).astype(
            float
        )
        yield pa.record_batch(
            {"term": terms.view(np.int64), "toxic": n_toxic, "harmless": n_harmless}
        )


def _select_toxic_terms(sample: Materialized, max_terms: int | None) -> np.ndarray:
    """Select terms strongly associated with toxic examples, using a G-test corrected for multiple testing."""
    weights = _compute_example_weights(sample)
    weighted = sample.df.join(broadcast(weights.df), ["draw", "label"])
    partial_counts = weighted.mapInArrow(
        _count_class_frequencies, "term long, toxic double, harmless double"
    )
    sums = [
        F.round(F.sum(name), COUNT_DECIMALS).alias(name)
        for name in ("toxic", "harmless")
    ]
    candidates = materialize(
        partial_counts.groupBy("term").agg(*sums).filter("toxic > 1")
    )
    n_toxic, n_harmless = (
        round(weights.metrics[name] or 0) for name in ("n_toxic", "n_harmless")
    )
    toxic = col("toxic")
    harmless = col("harmless")

    def log_likelihood(*counts: Column) -> Column:
        return sum(
            when(count > 0, count * log(count / sum(counts))).otherwise(0)
            for count in counts
        )

    log_likelihood_ratio = (
        log_likelihood(toxic, harmless)
        + log_likelihood(n_toxic - toxic, n_harmless - harmless)
        - log_likelihood(lit(n_toxic), lit(n_harmless))
    )
    meets_odds_ratio = toxic * (n_harmless - harmless) >= MIN_ODDS_RATIO * harmless * (
        n_toxic - toxic
    )
    toxic_terms = candidates.df.filter(
        meets_odds_ratio & (log_likelihood_ratio > math.log(candidates.rows + 1))
    )
    if max_terms is not None:
        toxic_terms = toxic_terms.orderBy(log_likelihood_ratio.desc(), "term").limit(
            max_terms
        )
    return np.sort(
        toxic_terms.select("term").toArrow()["term"].to_numpy().view(np.uint64)
    )


def count_terms(
    texts: pa.Array, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse term frequencies as parallel arrays of text index, index into ``terms``, and count."""
    words = arrays.split_words(texts)
    codes, hashes = _extract_word_terms(words.vocabulary)
    term_ids = pc.index_in(pa.array(hashes), pa.array(terms)).fill_null(-1).to_numpy()
    return _count_occurrences(words, codes[term_ids >= 0], term_ids[term_ids >= 0])


def _compute_idf(docs: DataFrame, terms: np.ndarray) -> np.ndarray:
    def count_doc_freqs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra last element holds the total document count.
        counts = np.zeros(len(terms) + 1, np.int64)
        for batch in arrays.iter_batch_slices(batches):
            counts += np.bincount(
                count_terms(batch["text"], terms)[1], minlength=len(counts)
            )
            counts[-1] += batch.num_rows
        yield pa.record_batch(
            {"place": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = docs.select(text_or_empty().alias("text")).mapInArrow(
        count_doc_freqs, "place long, n long"
    )
    totals = np.zeros(len(terms) + 1)
    for term_id, n in partial_counts.groupBy("place").agg(F.sum("n")).collect():
        totals[term_id] = n
    return np.log((1 + totals[-1]) / (1 + totals[:-1])) + 1


def compute_tfidf_vectors(
    texts: pa.Array, terms: np.ndarray, idf: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return sparse, L2-normalized TF-IDF vectors as entry counts per text, term ids and weights.

    A text with none of the ``terms`` has no entries. All other vectors end with the background term.
    """
    rows, term_ids, counts = count_terms(texts, terms)
    matched_rows, n_entries = np.unique(rows, return_counts=True)
    ends = np.cumsum(n_entries)
    weights = np.insert((1 + np.log(counts)) * idf[term_ids], ends, BACKGROUND_WEIGHT)
    rows = np.insert(rows, ends, matched_rows)
    term_ids = np.insert(term_ids, ends, len(terms))
    norms = np.sqrt(np.bincount(rows, weights**2, len(texts)))
    return np.bincount(rows, minlength=len(texts)), term_ids, weights / norms[rows]


def _vectorize_examples(
    batches: Iterable[pa.RecordBatch], terms: np.ndarray, idf: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.iter_batch_slices(batches):
        lengths, term_ids, weights = compute_tfidf_vectors(batch["text"], terms, idf)
        with_terms = batch.drop_columns("text").append_column(
            "terms", arrays.to_list_array(term_ids, lengths)
        )
        yield with_terms.append_column(
            "weights", arrays.to_list_array(weights, lengths)
        )


def _limit_to_max_postings(vectors: DataFrame, max_postings: int) -> DataFrame:
    """Keep the first examples in ``draw`` order whose combined postings fit within ``max_postings``."""
    sizes = (
        vectors.select("draw", size("terms").alias("size")).toArrow().sort_by("draw")
    )
    over_limit = sizes["draw"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) > max_postings
    ]
    return (
        vectors.filter(col("draw") < int(over_limit[0])) if len(over_limit) else vectors
    )


def _index_examples(
    examples: pa.Table, n_terms: int
) -> tuple[BlockMaxIndex, np.ndarray, np.ndarray]:
    """Index the examples, ordered by their highest-weighted term to tighten the block-max bounds."""
    terms, lengths = arrays.flatten_lists(examples["terms"])
    weights = arrays.flatten_lists(examples["weights"])[0]
    rows = arrays.lengths_to_parent_indices(lengths)
    top_terms = np.full(len(lengths), n_terms)
    by_weight = np.lexsort((weights, rows))
    top_terms[lengths > 0] = terms[by_weight[np.cumsum(lengths)[lengths > 0] - 1]]
    order = np.lexsort((examples["draw"].to_numpy(), top_terms))
    index = build_index(np.argsort(order)[rows], terms, weights, n_terms)
    return (
        index,
        examples["doc_id"].to_numpy()[order],
        examples["label"].to_numpy()[order],
    )


def _find_neighbours(
    index: BlockMaxIndex,
    lengths: np.ndarray,
    terms: np.ndarray,
    weights: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the vectors' nearest neighbours as arrays of query index, example index and cosine similarity."""
    offsets = arrays.lengths_to_offsets(lengths)
    counts = np.zeros(len(lengths), np.int64)
    results = [(np.empty(0, np.int64), np.empty(0))]
    for row in np.flatnonzero(lengths):
        entries = slice(offsets[row], offsets[row + 1])
        results.append(search_top_k(index, terms[entries], weights[entries], k))
        counts[row] = len(results[-1][0])
    return arrays.lengths_to_parent_indices(counts), *map(
        np.concatenate, zip(*results, strict=True)
    )


def _compute_weighted_votes(
    model: ToxicityModel,
    rows: np.ndarray,
    examples: np.ndarray,
    similarities: np.ndarray,
    n_texts: int,
) -> np.ndarray:
    """Return each text's similarity-weighted fraction of toxic neighbours, smoothed with one harmless vote."""
    toxic_weight = np.bincount(
        rows, similarities * model.example_labels[examples], n_texts
    )
    return toxic_weight / (1 + np.bincount(rows, similarities, n_texts))


def _predict_batch(texts: pa.Array, model: ToxicityModel) -> pa.StructArray:
    vectors = compute_tfidf_vectors(texts, model.terms, model.idf)
    rows, examples, similarities = _find_neighbours(model.index, *vectors, model.k)
    votes = _compute_weighted_votes(model, rows, examples, similarities, len(texts))
    fields = [model.example_ids[examples], model.example_labels[examples], similarities]
    neighbours = pa.StructArray.from_arrays(fields, type=NEIGHBOUR_TYPE)
    evidence = arrays.to_list_array(neighbours, np.bincount(rows, minlength=len(texts)))
    scores = arrays.logistic(model.intercept + model.slope * votes)
    return pa.StructArray.from_arrays([scores, evidence], ["score", "evidence"])


def _compute_leave_one_out_votes(
    batches: Iterable[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    model = _load_broadcast_model(shared)
    for batch in batches:
        terms, lengths = arrays.flatten_lists(batch["terms"])
        weights = arrays.flatten_lists(batch["weights"])[0]
        rows, examples, similarities = _find_neighbours(
            model.index, lengths, terms, weights, model.k + 1
        )
        not_self = np.flatnonzero(
            model.example_ids[examples] != batch["doc_id"].to_numpy()[rows]
        )
        not_self = not_self[
            np.arange(len(not_self)) - np.searchsorted(rows[not_self], rows[not_self])
            < model.k
        ]
        votes = _compute_weighted_votes(
            model,
            rows[not_self],
            examples[not_self],
            similarities[not_self],
            batch.num_rows,
        )
        yield pa.record_batch({"vote": votes, "label": batch["label"]})


def _fit_platt_scaling(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression on smoothed labels (Platt, 1999) and return its intercept and slope.

    One harmless example with a zero vote is added so that lack of evidence alone never makes a text toxic.
    """
    votes = np.append(votes, 0.0)
    labels = np.append(labels, 0)
    n_toxic = labels.sum()
    targets = np.where(
        labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (len(labels) - n_toxic + 2)
    )
    features = np.column_stack([np.ones(len(votes)), votes])
    coefficients = np.zeros(2)
    for _ in range(NEWTON_STEPS):
        probabilities = arrays.logistic(features @ coefficients)
        hessian = (features.T * (probabilities * (1 - probabilities))) @ features
        coefficients -= np.linalg.solve(
            hessian + 1e-2 * np.eye(2), features.T @ (probabilities - targets)
        )
    return float(coefficients[0]), float(coefficients[1])
