"""Small synthetic crawl datasets for tests. All rows, including the malformed ones, are made up."""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from linklore.sources.crawl import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}
START = datetime(2025, 3, 15, tzinfo=UTC)
HOUR = timedelta(hours=1)
NEXT_DAY = START + timedelta(days=1)
HUB, GREATEST_ID = 7, 999_999_999_999_999_999

WORDS = [
    "Red",
    "red",
    "RIVER",
    "of",
    "Film",
    "é",
    "é",
    "Ωμέγα",
    "\U00010400",
    "Ａ",
    "\x01",
]
EDGE_CASE_TITLES = [
    None,
    "",
    "_",
    " ",
    "\t Gold_(a)\x02",
    "_(a)",
    "x_((a))",
    'say_"hi"',
    "a b",
    "x\ty",
]
EDGE_CASE_LINK_LINES = [
    *(
        None,
        "",
        " : ",
        "\t",
        "# comment",
        "1: n/a",
        "1: 2,3",
        "1: -2",
        "1: +2",
        "1: 2.0",
        "1:\t2\t3",
    ),
    *("1: 1234567890123456789", "1: ٣", "1: 2 \t", "1: 2\u0085", "1: 2\x7f"),
    *(
        "900:",
        "901",
        ":902: 007",
        "0: 0",
        "903: 903",
        "\t904\x00: \x1f7\t",
        "905::7  7 ",
    ),
    *(
        f"{GREATEST_ID}: 7",
        f"906: {GREATEST_ID}",
        "910: 911",
        "911: 912",
        "912: 910",
        "913: 910",
    ),
    *(
        f"{page}: 1 2 3 4 5 {extra}"
        for page, extra in enumerate(["", "", "", 6, 6, "6 8"], 920)
    ),
]
EDGE_CASE_COUNT_LINES = [
    None,
    "",
    "a",
    "a\t",
    "\t3",
    "a\tb\t2",
    "a\t1.5",
    "a\t007",
    "z\t0",
    '"q"\t1',
]
EDGE_CASE_COUNT_LINES += [
    "big\t999999999999",
    "big\t999999999999",
    "big\t1000000000000",
    "a\t1\u0085",
]

TINY_TITLES = {
    1: "Red_River",
    2: "red_river_(film)",
    3: "River_of_Red_Red",
    4: None,
    5: " Gold\t_of",
    6: "Red_River_Red_River_Red_River",
    8: "",
    10: "_",
}


def write_table(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write ``rows`` as a Parquet file with the schema of the crawl table ``table_name``."""
    fields = [field.split() for field in SCHEMAS[table_name].split(", ")]
    schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in fields])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_crawl(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every crawl table to ``output_dir``. Tables missing from ``tables`` are written empty."""
    for table_name in SCHEMAS:
        write_table(
            output_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(output_dir)


def make_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate low-cardinality tables so that ties, duplicates and boundary values are common."""
    rng = random.Random(seed)

    def maybe_null(value):
        return None if rng.random() < 0.06 else value

    def random_page():
        return HUB if rng.random() < 1 / 3 else rng.randrange(1, 140)

    def random_title():
        words = rng.choices(WORDS, k=rng.randrange(1, 5)) + [f"w{rng.randrange(40)}"]
        return rng.choice("_]^-\\&").join(words[: rng.randrange(1, 6)]) + rng.choice(
            ["", "_(a)"]
        )

    def random_timestamps():
        changed_at = START + timedelta(minutes=30 * rng.randrange(150))
        delay = timedelta(
            seconds=rng.choice([-1, 0, 60, 60, 7200, 86400, 86400.000001])
        )
        return maybe_null(changed_at), changed_at + delay

    def add_duplicates(rows):
        rows = rows + rng.choices(rows, k=10) + rows[:1] * (len(rows) // 2)
        return rng.sample(rows, len(rows))

    def to_dump_rows(lines):
        files = ["a", "a", "b c", "007", ""]
        return [
            (key, line, rng.choice(files), random_timestamps()[0])
            for key, line in enumerate(lines)
        ]

    def random_link_line():
        return f"{random_page()}: " + " ".join(
            str(random_page()) for _ in range(rng.choice([0, 1, 1, 2, 7]))
        )

    def random_link_change(change_id):
        src = random_page()
        dst = random_page()
        count = rng.choice([-1, 0, 0, 0, 1, 2, 2**31 - 1])
        return (
            change_id,
            maybe_null(src),
            maybe_null(dst),
            maybe_null(count),
            *random_timestamps(),
        )

    def random_title_change(change_id):
        change_type = rng.choice(["create", "rename", "rename", "delete", "DELETE"])
        return (
            change_id,
            maybe_null(random_page() * rng.choice([1, 1, 9])),
            maybe_null(change_type),
            maybe_null(random_title()),
            *random_timestamps(),
        )

    link_lines = [random_link_line() for _ in range(150)] + [
        f"{n}: {HUB}" for n in range(300, 420)
    ]
    count_lines = [
        f"{rng.choice(WORDS)}\t{rng.randrange(4)}" for _ in range(90)
    ] + EDGE_CASE_COUNT_LINES
    members = [
        (rng.choice([1, 1, 2, 3, n]), maybe_null(random_page())) for n in range(120)
    ]
    texts = [
        maybe_null(" ".join(rng.choices([*WORDS, "The", "a\rb", "\r\n"], k=30)))
        for _ in range(20)
    ]
    return {
        "link_lines": to_dump_rows(add_duplicates(link_lines + EDGE_CASE_LINK_LINES)),
        "title_lines": to_dump_rows(
            add_duplicates([random_title() for _ in range(220)] + EDGE_CASE_TITLES)
        ),
        "stop_words": list(enumerate(["of", "of", "Film", "red ", "w1", "never"])),
        "delimiter_lines": list(enumerate(["_()", "]^-\\&&", ""])),
        "league_lines": list(
            enumerate(["7", "7", "007", "5 ", "", "n/a", "5555", *"1234689"])
        ),
        "league_members": add_duplicates([*members, (500, None), (501, 5555)]),
        "link_changes": add_duplicates(
            [random_link_change(change_id) for change_id in range(600)]
        ),
        "title_changes": add_duplicates(
            [random_title_change(change_id) for change_id in range(200)]
        ),
        "count_lines": [
            (rng.choice(["a", "b/c d=%+", "007", ""]), line) for line in count_lines
        ],
        "page_topics": [
            (n, maybe_null(rng.choice(["x", "x", "X", ""]))) for n in range(1, 999, 2)
        ],
        "documents": [
            (n, text, maybe_null(rng.choice(["en", "EN"])))
            for n, text in enumerate(texts)
        ],
        "run_lines": [
            (
                rng.choice(["old", "new", "other"]),
                job,
                "file",
                rng.choice([*count_lines, *map(str, range(40))]),
            )
            for job in ["title_count", "orphan_pages", "top_title_statistics"] * 400
            + ["top_titles"]
        ],
    }


def make_tiny_tables() -> dict[str, list[tuple]]:
    """Build tables small enough to compute every expected result by hand."""
    link_lines = [
        *[
            ("1: 2 3 3 9", "a", START),
            ("1: 2 3 3 9", "a", START),
            ("02: 1 3", "a", NEXT_DAY),
        ],
        *[(line, "b", NEXT_DAY) for line in ("3: 3", "5: 2 10 9", "6:", "7: 4 10")],
        *[("4:", "b", None), ("8: x", "b", START), (None, "c", START)],
    ]
    end_of_day = NEXT_DAY - timedelta(microseconds=1)
    link_changes = [
        *[(1, 7, 4, 0, end_of_day), (2, 1, 5, 2, START), (2, 1, 5, 2, START)],
        *[(4, 1, 9, 0, NEXT_DAY), (3, 1, 9, 5, NEXT_DAY)],
        *[
            (5, 5, 2, -1, NEXT_DAY + 30 * HOUR),
            (6, None, 2, 1, START),
            (7, 7, 2, 1, None),
        ],
    ]
    title_changes = [
        *[
            (2, 1, "rename", "River_Red", START + HOUR),
            (1, 1, "rename", "A\nB", START + HOUR),
        ],
        *[
            (3, 2, "delete", None, NEXT_DAY),
            (3, 2, "delete", None, NEXT_DAY),
            (6, 5, "delete", None, NEXT_DAY),
        ],
        *[(4, 20, "create", "of\rX", START), (5, 3, "DELETE", "Red", START)],
    ]
    pages_by_league = {1: [1, 2, 2, 3, 5, 9, None], 2: [2, 9, 99], 3: [None]}
    run_outputs = {
        ("old", "top_titles"): ["b\t9", "a\t10", "b\t9", "", None],
        ("new", "top_titles"): ["b\t9", "a\t10"],
        ("old", "orphan_pages"): ["10", *["9"] * 101],
        ("new", "orphan_pages"): ["9"] * 101,
        ("new", "popularity_league"): ["no tab"],
        ("newer", "title_count"): ["a\t1"],
    }
    return {
        "link_lines": [
            (line_number, *line) for line_number, line in enumerate(link_lines)
        ],
        "title_lines": [
            (page, title, "a", START) for page, title in TINY_TITLES.items()
        ],
        "stop_words": list(enumerate(["of", "of", "Red", "gold "])),
        "delimiter_lines": list(enumerate(["_", "()"])),
        "league_lines": list(enumerate(["2", "002", "4", "9", "10 ", "x"])),
        "league_members": [
            (league, page)
            for league, pages in pages_by_league.items()
            for page in pages
        ],
        "link_changes": [(*change, START) for change in link_changes],
        "title_changes": [(*change, START) for change in title_changes],
        "count_lines": [
            ("a", line)
            for line in ("red\t3", "red\t02", "Red\t5", "gold\t0", "film\t1.5", None)
        ],
        "run_lines": [
            (run, job, "a", line)
            for (run, job), lines in run_outputs.items()
            for line in lines
        ],
        "page_topics": [
            (1, "art"),
            (2, "art"),
            (9, "art"),
            (3, "Art"),
            (99, "Art"),
            (5, None),
        ],
        "documents": [
            (1, "b c d e f g h i j k l l The", "en"),
            (2, "L-l", "EN"),
            (3, None, "en"),
            (4, "z", None),
        ],
    }
