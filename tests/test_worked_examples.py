"""Check query results against hand-computed values for the ``crawls.make_tiny_tables`` dataset.

The word counts are red 7, river 6, film 1 and gold 1. The page in-degrees are:

    page        1  2  3  4  5  6  7  9  10
    in the dump 1  3  6  1  0  0  0  3  2
    after edits 1  3  6  0  2  0  0  1  2
"""

from hashlib import md5
from math import log
from statistics import correlation, linear_regression

import pyarrow as pa

from tests.crawls import HOUR, NEXT_DAY, START, TINY_TITLES
from tests.helpers import assert_same_table, runs

FIRST, SECOND = START.date(), NEXT_DAY.date()
ZIPF_POINTS = [log(rank) for rank in (1, 2, 3, 4)], [
    log(count) for count in (7, 6, 1, 1)
]
COMMON, RARE = log(5 / 4), log(5)


def completions(prefixes, *ranked_pages):
    return [
        (prefix, pos, page, TINY_TITLES[page], in_degree)
        for prefix in prefixes
        for pos, (page, in_degree) in enumerate(ranked_pages, 1)
    ]


def checksums(*reports):
    return [md5(report.encode()).hexdigest() for report in reports]


TITLES = {
    "title_tokens": [
        *[(1, 1, "Red", "red", False), (1, 2, "River", "river", False)],
        *[
            (2, 1, "red", "red", False),
            (2, 2, "river", "river", False),
            (2, 3, "film", "film", False),
        ],
        *[(3, 1, "River", "river", False), (3, 2, "of", "of", True)],
        *[(3, 3, "Red", "red", False), (3, 4, "Red", "red", False)],
        *[(5, 1, " Gold\t", "gold", False), (5, 2, "of", "of", True)],
        *[(6, pos, "Red", "red", False) for pos in (1, 3, 5)],
        *[(6, pos, "River", "river", False) for pos in (2, 4, 6)],
    ],
    "stop_word_audit": [("of", 2, 2, 2), ("Red", 1, 0, 0), ("gold ", 1, 0, 0)],
    "top_statistics_sweep": [(n, 4, 3, 15, 1, 7, 8) for n in (5, 10, 15, 20, 25)],
    "top_document_words": [
        *[("en", pos, word, 1) for pos, word in enumerate("cdefghijk", 1)],
        *[("en", 10, "l", 2), ("EN", 1, "l", 2)],
    ],
    "vocabulary_coverage": [
        *[("red", 7, 1, 7, 7 / 15), ("river", 6, 2, 13, 13 / 15)],
        *[("gold", 1, 3, 14, 14 / 15), ("film", 1, 4, 15, 1.0)],
    ],
    "word_zipf_fit": [
        (4, *linear_regression(*ZIPF_POINTS), correlation(*ZIPF_POINTS) ** 2)
    ],
    "word_count_drift": [
        *[
            ("red", 7, 5, (7 / 15) / (5 / 10)),
            ("Red", 0, 5, None),
            ("river", 6, 0, None),
        ],
        *[("gold", 1, 0, None), ("film", 1, 0, None)],
    ],
    "title_collocations": [("red", "river", 5, (5 / 10) / (7 / 15 * 6 / 15))],
    "frequent_word_sets": [("red\nriver", 2, 4)],
    "title_word_weights": [
        *[
            (page, "red", cnt, 4, cnt * COMMON)
            for page, cnt in [(1, 1), (2, 1), (3, 2), (6, 3)]
        ],
        *[
            (page, "river", cnt, 4, cnt * COMMON)
            for page, cnt in [(1, 1), (2, 1), (3, 1), (6, 3)]
        ],
        *[(2, "film", 1, 1, RARE), (5, "gold", 1, 1, RARE)],
    ],
    "title_word_index": [
        *[("red", 0, 4, "1 2 3 6"), ("river", 0, 4, "1 2 3 6")],
        *[("film", 0, 1, "2"), ("gold", 0, 1, "5")],
    ],
    "title_autocomplete": [
        *completions(["r"], (3, 6), (2, 3), (1, 1), (6, 0)),
        *completions(["re", "red", "red_", "red_r"], (2, 3), (1, 1), (6, 0)),
        *completions(["ri", "riv", "rive", "river"], (3, 6)),
        *completions(["g", "go", "gol", "gold", "gold\t"], (5, 0)),
        *completions(["_"], (10, 2)),
    ],
    "title_search": [
        (2, 1, 3, 6, 4),
        (2, 2, 2, 3, 4),
        (2, 3, 1, 1, 4),
        (2, 4, 6, 0, 4),
    ],
    "unlinked_titles": [
        (5, TINY_TITLES[5], True),
        (6, TINY_TITLES[6], True),
        (8, "", False),
    ],
    "top_pages_by_topic": [
        *[
            ("art", 1, 9, None, 3),
            ("art", 2, 2, TINY_TITLES[2], 3),
            ("art", 3, 1, TINY_TITLES[1], 1),
        ],
        *[("Art", 1, 3, TINY_TITLES[3], 6), ("Art", 2, 99, None, 0)],
    ],
    "link_weighted_words": [
        ("red", 4, 10, 1),
        ("river", 4, 10, 1),
        ("film", 1, 3, 0),
        ("gold", 1, 0, 1),
    ],
    "namesake_pages": [(1, "red_river", 1, 2, 2), (2, "red_river", 3, 2, 2)],
    "orphan_link_suggestions": [(6, "river", 3)],
}

LEAGUES = {
    "all_league_ranks": [
        (1, 1, 1, 0),
        (1, 2, 3, 1),
        (1, 9, 3, 1),
        (1, 3, 6, 3),
        (2, 2, 3, 0),
        (2, 9, 3, 0),
    ],
    "league_scorecard": [
        (1, 5, 1, 13, 13, 3),
        (2, 3, 1, 6, 0, 9),
        (3, 0, 0, 0, 0, None),
    ],
    "league_cocitation": [
        *[(2, 1, 9, 2), (2, 2, 10, 1), (2, 3, 3, 1), (4, 1, 10, 1)],
        *[(9, 1, 2, 2), (9, 2, 10, 1), (9, 3, 3, 1)],
    ],
    "league_top_words": [
        *[(1, 1, "red", 4), (1, 2, "river", 3), (1, 3, "gold", 1)],
        *[(2, 1, "river", 1), (2, 2, "red", 1), (2, 3, "film", 1)],
    ],
}

LINKS = {
    "link_dump_audit": [
        ("a", 3, 0, 0, 2, 10, 0, 4, 1),
        ("b", 6, 0, 1, 5, 6, 1, 3, 0),
        ("c", 1, 1, 0, 0, 0, 0, 0, 0),
    ],
    "crawl_progress": [(FIRST, 4, 1, 3), (SECOND, 5, 5, 3)],
    "in_degree_statistics": [
        ("Mean", 1),
        ("Sum", 16),
        ("Min", 0),
        ("Max", 6),
        ("Var", 4),
    ],
    "global_popularity_rank": [
        (1, 1, 0),
        (4, 1, 0),
        (10, 2, 2),
        (2, 3, 3),
        (9, 3, 3),
        (3, 6, 5),
    ],
    "degree_distribution": [
        *[
            ("in", 0, 3, 9),
            ("in", 1, 2, 6),
            ("in", 2, 1, 4),
            ("in", 3, 2, 3),
            ("in", 6, 1, 1),
        ],
        *[
            ("out", 0, 4, 9),
            ("out", 1, 1, 5),
            ("out", 2, 2, 4),
            ("out", 3, 1, 2),
            ("out", 8, 1, 1),
        ],
    ],
    "dead_end_pages": [
        *[(3, "self_only", 6), (4, "no_links", 1), (6, "no_links", 0)],
        *[(9, "no_line", 3), (10, "no_line", 2)],
    ],
    "wanted_pages": [(9, 3, 2, False)],
    "mutual_links": [(1, 2, 2, 1)],
    "top_referrers": [
        *[(1, 1, 2, 3), (2, 1, 1, 1), (2, 2, 5, 0), (3, 1, 2, 3), (3, 2, 1, 1)],
        *[(4, 1, 7, 0), (9, 1, 1, 1), (9, 2, 5, 0), (10, 1, 7, 0), (10, 2, 5, 0)],
    ],
    "topic_link_flows": [
        ("art", "art", 5, 0.5),
        ("art", "Art", 5, 0.5),
        ("Art", "Art", 1, 1.0),
    ],
}

EDITS = {
    "title_history": [
        (1, 1, "Red_River", None, START + HOUR),
        (1, 2, "A\nB", START + HOUR, START + HOUR),
        (1, 3, "River_Red", START + HOUR, None),
        (20, 1, "of\rX", START, None),
        *[(page, 1, TINY_TITLES[page], None, NEXT_DAY) for page in (2, 5)],
        *[(page, 1, TINY_TITLES[page], None, None) for page in (3, 4, 6, 8, 10)],
    ],
    "popularity_movers": [(4, 1, 0, 0, None), (5, 0, 2, None, 2), (9, 3, 1, 3, 0)],
    "orphan_changes": [(4, "orphaned", 1, 0), (5, "adopted", 0, 2)],
    "daily_league_ranks": [
        (FIRST, 2, 3, 0),
        (FIRST, 9, 3, 0),
        (SECOND, 2, 3, 1),
        (SECOND, 9, 1, 0),
    ],
    "deletion_impact": [(3, 2, NEXT_DAY, 3, 2, 1), (6, 5, NEXT_DAY, 2, 1, 1)],
    "publish_next_dump": [
        *[
            ("titles", 1, 0, "River_Red"),
            ("titles", 4, 0, ""),
            ("titles", 20, 0, "of X"),
        ],
        *[("titles", page, 0, TINY_TITLES[page]) for page in (3, 6, 8, 10)],
        *[
            ("links", int(line[0]), 0, line)
            for line in ("1: 3 3 3 3", "3: 3", "4:", "6:", "7: 10")
        ],
    ],
    "compare_runs": [
        (
            "top_titles",
            "b\t9",
            2,
            1,
            True,
            *checksums("a\t10\nb\t9\nb\t9\n", "a\t10\nb\t9\n"),
        ),
        ("popularity_league", "no tab", 0, 1, True, *checksums("", "no tab\n")),
        ("orphan_pages", "10", 1, 0, False, *checksums("9\n" * 100, "9\n" * 100)),
    ],
}

EXPECTED = TITLES | LEAGUES | LINKS | EDITS


@runs(*EXPECTED, on=["tiny"])
def test_result_matches_expected_rows(query):
    expected_columns = list(zip(*EXPECTED[query.name], strict=True))
    assert_same_table(
        query.result, pa.table(expected_columns, schema=query.result.schema)
    )
