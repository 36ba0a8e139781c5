"""Licence detection by sentence matching (German, Manabe and Inoue, 2010), in native Spark SQL."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_min,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    lit,
    lower,
    regexp_instr,
    regexp_like,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from linklore.llm.license_rules import (
    CATEGORIES,
    CUE_KEYWORDS,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)
from linklore.llm.rows import unwrap_rows, text_or_empty, wrap_rows

# Split sentences at terminal punctuation or at a line without words, but not at a single line break or
# the period in "v. 2.0".
SENTENCE_END_PATTERN = r"[.!?](?<!\bv\.)\s|\n[^\p{L}\p{N}\n]*+\n"
SPELLING_REPLACEMENTS = {"©": " copyright ", "licenc": "licens"}
LICENSE_MENTION_PATTERN = r"\blicense[ds]?\b"


def scan_licenses(
    docs: DataFrame,
    sentences: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
    cues: Sequence[str] = CUE_KEYWORDS,
) -> DataFrame:
    """Add the licences declared anywhere in each text, without a shuffle or Python UDFs.

    ``sentence_ids`` lists the ids of the ``sentences`` patterns found in the normalised sentences.
    ``licenses`` comes from applying ``rules`` to that sequence in order, with each rule consuming the ids
    it matches. ``license`` and ``category`` describe the most restrictive match, with ties broken by rule
    order; "all rights reserved" applies only if nothing is granted. If no rule matches, both are
    ``unknown`` when the text mentions a licence or contains known sentences, and ``none`` otherwise,
    including for null and empty texts. Each row is classified independently.
    """

    def has_cue(lowercase_text: Column) -> Column:
        return reduce(or_, (lowercase_text.contains(cue) for cue in cues))

    candidates = F.filter(split("lower_case", SENTENCE_END_PATTERN), has_cue)
    relevant = when(
        has_cue(col("lower_case")), transform(candidates, _normalise_sentence)
    ).otherwise(array())
    scanned = (
        wrap_rows(docs, lower_case=lower(text_or_empty()))
        .withColumn("relevant", relevant)
        .withColumn(
            "ids",
            flatten(
                transform("relevant", lambda text: _match_sentence_ids(text, sentences))
            ),
        )
        .withColumn("matched", _match_rules(col("ids"), rules))
    )
    strictest = array_min("matched")
    has_mention = (size("ids") > 0) | exists(
        "relevant", lambda sentence: sentence.rlike(LICENSE_MENTION_PATTERN)
    )
    fallback = when(has_mention, "unknown").otherwise("none")
    return unwrap_rows(
        scanned,
        license=coalesce(strictest.license, fallback),
        category=coalesce(strictest.category, fallback),
        licenses=array_distinct("matched.license"),
        sentence_ids=col("ids"),
    )


def _normalise_sentence(sentence: Column) -> Column:
    for variant, canonical in SPELLING_REPLACEMENTS.items():
        sentence = replace(sentence, lit(variant), lit(canonical))
    return trim(regexp_replace(sentence, r"[^\p{L}\p{N}]+", " "))


def _match_sentence_ids(sentence: Column, patterns: Mapping[str, str]) -> Column:
    """Return the ids of the patterns found in ``sentence``, by position. Unpunctuated notices can match several."""
    starts = {
        name: regexp_instr(sentence, lit(rf"\b(?:{pattern})\b"))
        for name, pattern in patterns.items()
    }
    positions = [
        struct(start.alias("place"), lit(name).alias("id"))
        for name, start in starts.items()
    ]
    return sort_array(F.filter(array(*positions), lambda match: match.place > 0))["id"]


def _match_rules(sentence_ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """Return the rules that match the ``sentence_ids`` sequence, as structs that sort by strictness."""
    rule_array = array(
        *(
            struct(
                *map(
                    lit,
                    (
                        CATEGORIES.index(rule.category),
                        index,
                        *rule[:2],
                        _rule_pattern(rule),
                    ),
                )
            )
            for index, rule in enumerate(rules)
        )
    ).cast(
        "array<struct<strictness int, place int, license string, category string, pattern string>>"
    )

    def apply_rule(state: Column, rule: Column) -> Column:
        is_match = regexp_like(state.rest, rule.pattern)
        next_state = struct(
            regexp_replace(state.rest, rule.pattern, "<>").alias("rest"),
            array_append(state.matched, rule).alias("matched"),
        )
        return when(is_match, next_state).otherwise(state)

    no_matches = F.slice(rule_array, 1, 0)
    sequence = concat(lit("<"), array_join(sentence_ids, "><"), lit(">"))
    initial = struct(sequence.alias("rest"), no_matches.alias("matched"))
    return when(
        size(sentence_ids) > 0, aggregate(rule_array, initial, apply_rule).matched
    ).otherwise(no_matches)


def _rule_pattern(rule: LicenseRule) -> str:
    parts = (name.partition("?") for name in rule.sentences.split())
    return "".join(
        f"(?:<{re.escape(name)}>){quantifier}" for name, quantifier, _ in parts
    )
