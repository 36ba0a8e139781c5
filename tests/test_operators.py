"""Example-based and property-based tests for the shared operators."""

import random
from fractions import Fraction
from itertools import accumulate, combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from linklore.leagues.ranks import popularity_league
from linklore.links.popularity import orphan_pages, top_popular_links
from linklore.links.similarity import find_similar_pages
from linklore.operators.joins import (
    MAX_INLINE_VALUES,
    drop_members,
    keep_members,
    lookup,
    salted_inner_join,
    find_unreferenced_keys,
)
from linklore.operators.links import in_degree, link_edges
from linklore.operators.ranking import competition_rank, top_n, top_n_per_group
from linklore.operators.reports import ordered_report, report_checksum
from linklore.operators.sequences import with_window_columns, sorted_blocks
from linklore.operators.statistics import (
    integer_statistics,
    integer_variance,
    summarize,
)
from linklore.operators.words import WordRules, normalize_words, tokenize
from linklore.titles.counts import title_count, top_title_statistics, top_titles
from tests.helpers import make_adjacency, collect_by_key, make_df, collect_tuples, rows

TITLES = [
    "The_Red_River",
    "Red_River_(film)",
    "Blue__River,_of_Gold",
    "RED_red",
    "Gold_Coast",
    "",
    "Blue-Coast",
    "of_the",
]
RULES = WordRules(" _(),\n", ["the", "of", "Film"])
LINKS = ["1: 2 3 3 10", "2: 3 9", "3:", "4: 4", "5: 2 9 10", "6:", "5: 3 7"]
LEAGUE = [1, 2, 3, 4, 9, 10, 99, 3]


@pytest.fixture(params=["small", "huge"])
def either_plan(request):
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


@pytest.fixture
def titles(spark):
    return make_df(spark, "line string", TITLES)


class TestWords:
    @pytest.mark.parametrize(
        ("text", "delimiters", "expected"),
        [
            ("a]b^c-d\\e&&f[g", "]^-\\&[", list("abcdefg")),
            ("a b\nc", "", ["a b\nc"]),
            ("a\U0001f600b\U0001f601", "\U0001f600", ["a", "b\U0001f601"]),
            ("__", "_", []),
            (None, "_", []),
        ],
    )
    def test_delimiters_are_matched_literally(self, spark, text, delimiters, expected):
        tokens = tokenize(
            make_df(spark, "line string", [text]), "line", delimiters, position="pos"
        )
        assert collect_tuples(tokens) == list(enumerate(expected, 1))

    def test_normalize_trims_padding_but_keeps_non_breaking_space(self, spark):
        tokens = tokenize(
            make_df(spark, "line string", ["A_ _\tB\x00_ C"]), "line", "_"
        )
        assert [row.word for row in normalize_words(tokens).collect()] == [
            "a",
            "",
            "b",
            " c",
        ]

    def test_word_counts(self, titles):
        expected = {
            "blue": 1,
            "blue-coast": 1,
            "coast": 1,
            "film": 1,
            "gold": 2,
            "red": 4,
            "river": 3,
        }
        assert collect_by_key(title_count(titles, RULES)) == expected
        assert collect_by_key(title_count(titles.repartition(5), RULES)) == expected

    def test_top_titles_sorts_ascending_and_prefers_greater_word_on_ties(self, titles):
        expected = [(1, "film", 1), (2, "gold", 2), (3, "river", 3), (4, "red", 4)]
        assert collect_tuples(top_titles(titles, RULES, 4)) == expected

    @pytest.mark.parametrize(
        ("n", "values"),
        [(4, [2, 10, 1, 4, 1]), (10, [1, 13, 1, 4, 2]), (0, []), (-1, [])],
    )
    def test_statistics_cover_only_top_n_words(self, titles, n, values):
        expected = list(zip(["Mean", "Sum", "Min", "Max", "Var"], values, strict=False))
        assert collect_tuples(top_title_statistics(titles, RULES, n)) == expected

    @pytest.mark.usefixtures("either_plan")
    def test_rule_lists_above_inline_limit_produce_same_words(self, spark):
        titles = make_df(
            spark, "page_id bigint, line string", enumerate([*TITLES, None])
        )
        extra_stopwords = [f"unused{i}" for i in range(MAX_INLINE_VALUES)]
        long_rules = WordRules.from_lists(
            make_df(spark, "line string", [" _", "(),", ""] * MAX_INLINE_VALUES),
            make_df(spark, "word string", [*RULES.stopwords, *extra_stopwords, None]),
        )
        assert rows(long_rules.words(titles)) == rows(RULES.words(titles))
        assert rows(long_rules.word_lists(titles)) == rows(RULES.word_lists(titles))


class TestLinks:
    def test_parsing_normalizes_separators_and_leading_zeros(self, spark):
        assert (
            collect_tuples(make_adjacency(spark, ["1 2 3", "1:2:3", "01: 2  3"]))
            == [(1, [2, 3])] * 3
        )

    def test_parses_very_long_line(self, spark):
        line = "1: " + " ".join(map(str, range(200_000)))
        assert link_edges(make_adjacency(spark, [line, line + " x"])).count() == 200_000

    def test_in_degree_counts_duplicates_and_self_links(self, spark):
        expected = {1: 0, 2: 2, 3: 4, 4: 1, 5: 0, 6: 0, 7: 1, 9: 2, 10: 2}
        assert collect_by_key(in_degree(make_adjacency(spark, LINKS))) == expected

    def test_orphans_are_unreferenced_sources(self, spark):
        adjacency = make_adjacency(spark, LINKS)
        assert rows(orphan_pages(adjacency)) == [(1,), (5,), (6,)]
        assert rows(
            find_unreferenced_keys(adjacency, "page_id", link_edges(adjacency), "dst")
        ) == [(1,), (5,), (6,)]

    def test_top_pages_break_ties_by_numeric_id_and_include_zero_in_degree(self, spark):
        adjacency = make_adjacency(spark, LINKS)
        assert collect_tuples(top_popular_links(adjacency, 2)) == [
            (1, 10, 2),
            (2, 3, 4),
        ]
        assert [row.page_id for row in top_popular_links(adjacency, 7).collect()] == [
            6,
            4,
            7,
            2,
            9,
            10,
            3,
        ]

    def test_league_excludes_unlinked_members_and_skips_ranks_after_ties(self, spark):
        ranks = popularity_league(make_adjacency(spark, LINKS), LEAGUE)
        assert collect_by_key(ranks) == {4: 0, 2: 1, 9: 1, 10: 1, 3: 4}

    @pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5)])
    def test_similar_pages_finds_every_pair_in_dense_cluster(self, spark, threshold):
        rng = random.Random(0)
        targets = {
            page: set(rng.sample(range(14), rng.randrange(3, 15)))
            for page in range(100, 220)
        }
        lines = [
            f"{page}: {target} {page}" for page in targets for target in targets[page]
        ]
        expected = [
            (a, b, len(x & y), len(x & y) / len(x | y))
            for (a, x), (b, y) in combinations(targets.items(), 2)
            if min(len(x), len(y)) >= 5 and len(x & y) >= threshold * len(x | y)
        ]
        assert (
            rows(find_similar_pages(make_adjacency(spark, lines), threshold))
            == expected
        )

    def test_string_ids_are_not_normalized(self, spark):
        adjacency = make_adjacency(spark, ["a: 7 7 007 n/a n/a n/a", "7:"], "string")
        ranks = popularity_league(adjacency, ["7", "007", "n/a", "a", "7 "])
        assert collect_by_key(ranks) == {"007": 0, "7": 1, "n/a": 2}


class TestStatistics:
    def test_variance_uses_truncated_mean(self, spark):
        values = make_df(spark, "x bigint", [1, 3, 4, None])
        assert collect_tuples(summarize(values, "x")) == [(2, 8, 1, 4)]
        assert collect_tuples(integer_variance(values, "x")) == [(2,)]

    @settings(max_examples=10, deadline=None, database=None)
    @given(
        st.integers(0, 10**15),
        st.lists(st.integers(0, 3 * 10**9), min_size=1, max_size=30),
    )
    def test_arithmetic_is_exact_beyond_32_bits(self, spark, base, offsets):
        values = [base + offset for offset in offsets]
        mean = sum(values) // len(values)
        variance = sum((value - mean) ** 2 for value in values) // len(values)
        expected = (len(values), mean, sum(values), min(values), max(values), variance)
        assert collect_tuples(
            integer_statistics(make_df(spark, "x bigint", values), "x")
        ) == [expected]


@pytest.mark.usefixtures("either_plan")
class TestJoinsAndOrder:
    @pytest.fixture
    def skewed(self):
        """Return ``(group, item, score)`` rows, about half in one group, with tied and null scores."""
        rng = random.Random(0)
        scores = [None, *range(12)]
        return [
            (rng.choice([0, rng.randrange(40)]), item, rng.choice(scores))
            for item in range(200)
        ]

    @pytest.fixture
    def table(self, spark, skewed):
        return make_df(spark, "grp bigint, item bigint, score bigint", skewed)

    @pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
    def test_lookup_matches_plain_join(self, spark, how):
        fact_df = make_df(
            spark,
            "k bigint, v bigint",
            [(1, 0)] * 30 + [(None, 1)] * 9 + [(2, 2), (3, 3)],
        )
        lookup_df = make_df(
            spark, "k bigint, w string", [(1, "a"), (1, "b"), (2, None), (None, "c")]
        )
        assert rows(lookup(fact_df, lookup_df, "k", how)) == rows(
            fact_df.join(lookup_df, "k", how)
        )

    def test_salted_join_matches_plain_join_with_skew_on_either_side(self, spark):
        left = make_df(
            spark, "v bigint, k bigint", enumerate([1, 2, None] * 20 + [3, 4, 5])
        )
        right = make_df(
            spark,
            "w bigint, k bigint",
            [*enumerate([1, 3, None] * 20 + [2, 4, 6]), (0, 1)],
        )
        assert rows(salted_inner_join(left, right, "k")) == rows(left.join(right, "k"))

    def test_lookup_matches_int_and_bigint_join_keys(self, spark):
        fact_df = make_df(spark, "k bigint", [1] * 30)
        lookup_df = make_df(spark, "k int", [1])
        assert lookup(fact_df, lookup_df, "k").count() == 30

    @pytest.mark.parametrize("padding", [0, MAX_INLINE_VALUES])
    def test_membership_ignores_duplicates_and_nulls(self, spark, padding):
        df = make_df(spark, "v bigint, k bigint", enumerate([1, 1, 2, None]))
        members = make_df(spark, "id bigint", [1, 1, None, *range(10, 10 + padding)])
        assert rows(keep_members(df, "k", members)) == [(0, 1), (1, 1)]
        assert rows(drop_members(df, "k", members)) == [(2, 2), (3, None)]

    @pytest.mark.parametrize("by", [[], ["grp"]])
    def test_rank_equals_count_of_lower_scores(self, table, skewed, by):
        def compute_rank(group, score):
            group_scores = [s for g, _, s in skewed if g == group or not by]
            return (
                0
                if score is None
                else sum(s is None or s < score for s in group_scores)
            )

        expected = sorted((*row, compute_rank(row[0], row[2])) for row in skewed)
        assert rows(competition_rank(table, "score", by=by)) == expected

    @pytest.mark.parametrize("descending", [False, True])
    def test_running_sums_and_next_values(self, table, skewed, descending):
        expected = []
        for group in {row[0] for row in skewed}:
            group_rows = sorted(
                (row for row in skewed if row[0] == group), reverse=descending
            )
            totals = accumulate(row[1] for row in group_rows)
            next_scores = [row[2] for row in group_rows[1:]] + [None]
            expected += [
                (*row, *added)
                for row, *added in zip(group_rows, totals, next_scores, strict=True)
            ]
        result = with_window_columns(
            table,
            ["item"],
            by=["grp"],
            descending=descending,
            running_sums={"total": col("item")},
            next_values={"next_score": col("score")},
        )
        assert rows(result) == sorted(expected)

    def test_only_last_block_is_partial(self, spark):
        pairs = make_df(
            spark,
            "k string, item bigint",
            [("a", n) for n in range(7, 0, -1)] + [("b", 9)],
        )
        expected = [
            ("a", 0, [1, 2, 3]),
            ("a", 1, [4, 5, 6]),
            ("a", 2, [7]),
            ("b", 0, [9]),
        ]
        assert rows(sorted_blocks(pairs, "k", "item", 3)) == expected

    @pytest.mark.parametrize("n", [3, 1001])
    def test_top_n_per_group_matches_top_n(self, spark, n):
        df = spark.range(2500).selectExpr("id % 2 AS grp", "id % 7 AS score", "id")
        top_df = top_n_per_group(df, "grp", "score", "id", n, best_first=False).filter(
            "grp = 0"
        )
        expected = collect_tuples(top_n(df.filter("grp = 0"), "score", "id", n))
        assert collect_tuples(top_df.orderBy("pos").drop("pos")) == expected


class TestReports:
    def test_ties_are_sorted_by_full_line_descending(self, spark):
        ranks = popularity_league(make_adjacency(spark, LINKS), LEAGUE)
        report = ordered_report(ranks, "page_id", "league_rank", "value_desc")
        assert collect_tuples(report) == list(
            enumerate(["3\t4", "9\t1", "2\t1", "10\t1", "4\t0"], 1)
        )

    @pytest.mark.parametrize(
        ("style", "lines"), [("key_asc", ["2", "9"]), ("line_asc", ["10", "2"])]
    )
    def test_ascending_styles(self, spark, style, lines):
        report = ordered_report(
            make_df(spark, "k bigint", [9, 10, 2]), "k", None, style, limit=2
        )
        assert collect_tuples(report) == list(enumerate(lines, 1))

    def test_checksums(self, titles):
        def compute_checksum(df):
            return (
                report_checksum(title_count(df, RULES), "word", "cnt", "value_desc")
                .first()
                .md5
            )

        assert compute_checksum(titles) == "de7a5cfae5a359e5919bc705223583ed"
        assert compute_checksum(titles.limit(0)) == "d41d8cd98f00b204e9800998ecf8427e"

    def test_unknown_style_raises(self, titles):
        with pytest.raises(ValueError, match="style"):
            ordered_report(titles, "line", None, "random")
