"""Title search materializes neither non-matching candidates nor the full posting list of a single word."""

import pytest

from linklore.operators.words import WordRules
from linklore.plans.settings import overriding
from linklore.titles.search import title_search
from tests.conftest import LARGE_SCALE_SETTINGS
from tests.helpers import make_adjacency, make_df, rows

LONG_TITLE = "a b " + " ".join(f"w{number}" for number in range(20))


def test_multi_word_searches_materialize_only_true_matches(spark, stored_tables):
    long_title = "a b c d " + " ".join(f"w{number}" for number in range(20))
    lines = ["a b c d", long_title, "a b c", *["a b"] * 20, *["c d"] * 40]
    titles = make_df(spark, "page_id bigint, line string", list(enumerate(lines)))
    searches = make_df(
        spark,
        "search_id bigint, line string",
        [(1, "d c b a"), (2, "c"), (3, "a z"), (4, "")],
    )
    result = title_search(
        searches, titles, WordRules(" ", ["the"]), make_adjacency(spark, ["9: 0"]), 2
    )
    assert rows(result) == [
        (1, 1, 0, 1, 2),
        (1, 2, 1, 0, 2),
        (2, 1, 0, 1, 43),
        (2, 2, 62, 0, 43),
    ]
    pair_tables = [
        table
        for table in stored_tables
        if {"page_id", "words"} & {*table.df.columns} == {"page_id"}
    ]
    assert max(table.rows for table in pair_tables) <= 4


def test_titles_and_searches_are_materialized_once_and_split_by_length(
    spark, stored_tables
):
    lines = ["a", "b", "a b", "a b c", "b c", LONG_TITLE]
    titles = make_df(spark, "page_id bigint, line string", list(enumerate(lines)))
    searches = make_df(
        spark,
        "search_id bigint, line string",
        list(enumerate(["a", "a b", "b a", "b c"])),
    )
    title_search(
        searches, titles, WordRules(" ", ["the"]), make_adjacency(spark, ["9: 0"]), 2
    )
    key_tables = [
        table
        for table in stored_tables
        if {"key", "page_id"} & {*table.df.columns} == {"key"}
    ]
    assert [table.rows for table in stored_tables if "words" in table.df.columns] == [
        2,
        3,
        1,
    ]
    assert list({table.path: table.rows for table in key_tables}.values()) == [1, 2]


@pytest.mark.parametrize("settings", [{}, LARGE_SCALE_SETTINGS], ids=["small", "huge"])
def test_handles_null_empty_and_duplicate_rows(spark, settings):
    title_rows = [
        (1, "a b"),
        (1, "a b"),
        (None, "b a a"),
        (2, None),
        (3, ""),
        (4, "the"),
        (5, LONG_TITLE),
    ]
    search_rows = [
        (1, "b a"),
        (1, "b a"),
        (1, "w1"),
        (None, "w2 a"),
        (2, "A a"),
        (3, None),
        (4, "the"),
        (5, "a z"),
    ]
    titles = make_df(spark, "page_id bigint, line string", title_rows)
    searches = make_df(
        spark, "search_id bigint, line string", [*search_rows, (6, "a the b")]
    )
    with overriding(spark, settings):
        result = title_search(
            searches,
            titles,
            WordRules(" ", ["the"]),
            make_adjacency(spark, ["9: 1"]),
            3,
        )
        top_matches = [(1, 1, 1, 4), (2, 1, 1, 4), (3, 5, 0, 4)]
        shared_matches = [
            (search_id, *match) for search_id in (1, 2, 6) for match in top_matches
        ]
        assert rows(result) == [
            (None, 1, 5, 0, 1),
            *sorted([(1, 1, 5, 0, 1), *shared_matches]),
        ]
