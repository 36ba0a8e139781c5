"""Only pages with a potential match are hashed into LSH bands."""

from linklore.links.similarity import find_similar_pages
from linklore.plans.settings import overriding
from tests.helpers import make_adjacency, rows


def test_pages_without_candidates_are_pruned_before_banding(spark, stored_tables):
    size_pairs = [(5, 6), (8, 10), (40, 50), (41, 51), (60, 75)]
    link_sets = {page: range(100 * page, 100 * page + 6) for page in range(100, 400)}
    for pair_id, pair in enumerate(size_pairs):
        link_sets |= {
            2 * pair_id + i: range(100 * pair_id, 100 * pair_id + size)
            for i, size in enumerate(pair)
        }
    lines = [
        f"{page}: {' '.join(str(1000 + target) for target in link_sets[page])}"
        for page in link_sets
    ]
    with overriding(spark, {"spark.linklore.sliceBytes": "4k"}):
        result = rows(find_similar_pages(make_adjacency(spark, lines)))
    assert result == [
        (2 * i, 2 * i + 1, small, small / large)
        for i, (small, large) in enumerate(size_pairs)
    ]
    assert max(
        table.rows for table in stored_tables if "bucket" in table.df.columns
    ) < len(link_sets)
