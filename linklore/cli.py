"""Command-line interface for text jobs, named queries over crawl tables, and streaming jobs."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from linklore.catalog import discover_queries
from linklore.jobs import comparison, links, saved_counts, suite, titles
from linklore.session import build_session
from linklore.sources.crawl import Crawl
from linklore.sources.dump import export_dump
from linklore.sources.folders import SaveMode, publishing
from linklore.streaming.launch import STREAMS, follow_inbox

log = logging.getLogger("linklore")


def run_query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output_path: str,
    store_path: str | None = None,
    n: int | None = None,
    mode: SaveMode = "error",
) -> None:
    """Run a named query on the tables of a crawl and write its result as Parquet."""
    query = discover_queries().get(name)
    if query is None:
        raise ValueError(
            f"There is no query {name!r}; the list command shows those there are."
        )
    options = {
        key: value
        for key, value in (("store_path", store_path), ("n", n))
        if value is not None
    }
    if unsupported := options.keys() - inspect.signature(query).parameters.keys():
        raise ValueError(
            f"The query {name} does not take {ARGUMENTS[min(unsupported)][0]}."
        )
    with publishing(spark, output_path, mode) as staging_path:
        query(spark, data_dir, **options).write.parquet(staging_path)


def run_export(spark: SparkSession, data_dir: str, output_path: str) -> None:
    """Write the tables of a crawl as a text dump."""
    export_dump(Crawl(spark, data_dir), folder=output_path)


COMMANDS: dict[str, Callable[..., object]] = {
    "title-count": titles.run_title_count,
    "top-titles": titles.run_top_titles,
    "top-title-statistics": titles.run_top_title_statistics,
    "orphan-pages": links.run_orphan_pages,
    "top-popular-links": links.run_top_popular_links,
    "popularity-league": links.run_popularity_league,
    "run-all": suite.run_all_jobs,
    "compare-runs": comparison.run_compare_runs,
    "merge-counts": saved_counts.run_merge_saved_counts,
    "top-counts": saved_counts.run_top_saved_counts,
    "export": run_export,
    "query": run_query,
    "stream": follow_inbox,
}

# Maps each command parameter to its flag (or metavar, if positional) and its argparse options.
ARGUMENTS: dict[str, tuple[str, dict]] = {
    "input_path": ("INPUT", {"help": "folder of input files"}),
    "old_path": ("OLD", {"help": "output folder of an earlier run-all"}),
    "new_path": ("NEW", {"help": "output folder of a later run-all"}),
    "output_path": ("OUTPUT", {"help": "folder to write"}),
    "data_dir": ("TABLES", {"help": "folder with the Parquet tables of a crawl"}),
    "name": ("NAME", {"help": "a query shown by the list command"}),
    "stream": ("JOB", {"choices": list(STREAMS), "help": "one of: %(choices)s"}),
    "stopwords_path": ("--stopwords", {"help": "file with one stop word per line"}),
    "delimiters_path": (
        "--delimiters",
        {"help": "file whose characters separate words"},
    ),
    "league_path": ("--league", {"help": "file with one page id per line"}),
    "store_path": (
        "--store",
        {"help": "folder for the table or files that the query maintains"},
    ),
    "n": ("-n", {"type": int, "help": "how many to keep (default: 10)"}),
    "files_per_batch": (
        "--files-per-batch",
        {"type": int, "help": "most files in one batch"},
    ),
    "text": (
        "--text",
        {"action": "store_true", "help": "read lines of text instead of Parquet"},
    ),
    "once": (
        "--once",
        {"action": "store_true", "help": "stop after the files now present"},
    ),
    "mode": (
        "--if-exists",
        {
            "choices": ["error", "overwrite"],
            "help": "if OUTPUT exists (default: %(default)s)",
        },
    ),
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per ``COMMANDS`` entry, derived from that function's signature."""
    parser = argparse.ArgumentParser(prog="linklore", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="Show the named queries.")
    for name, job in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(job),
            description=_get_docstring_summary(job),
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            cli_name, options = ARGUMENTS[parameter.name]
            if not cli_name.startswith("-"):
                subparser.add_argument(parameter.name, metavar=cli_name, **options)
            elif parameter.default is parameter.empty:
                subparser.add_argument(
                    cli_name, dest=parameter.name, required=True, **options
                )
            else:
                default = parameter.default
                subparser.add_argument(
                    cli_name, dest=parameter.name, default=default, **options
                )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status: 0 on success and 1 on failure."""
    arguments = vars(build_parser().parse_args(argv))
    command = arguments.pop("command")
    if command == "list":
        for name, query in discover_queries().items():
            print(f"{name:28}{_get_docstring_summary(query)}")
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        COMMANDS[command](build_session(f"linklore {command}"), **arguments)
    except Exception:
        log.exception("%s failed", command)
        return 1
    return 0


def _get_docstring_summary(function: Callable[..., object]) -> str:
    return inspect.getdoc(function).partition("\n")[0]
