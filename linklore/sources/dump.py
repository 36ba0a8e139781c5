"""Export of crawl tables to the text dump format read by the file-to-file jobs."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from linklore.plans.parallelism import run_concurrently
from linklore.plans.scratch import scratch_path
from linklore.sources.crawl import Crawl
from linklore.sources.text import write_keys, write_named_lines


@dataclass(frozen=True)
class TextDump:
    """The directory layout of a text dump."""

    folder: str

    @property
    def titles(self) -> str:
        return f"{self.folder}/titles"

    @property
    def links(self) -> str:
        return f"{self.folder}/links"

    @property
    def counts(self) -> str:
        return f"{self.folder}/counts"

    @property
    def stopwords(self) -> str:
        return f"{self.folder}/misc/stopwords.txt"

    @property
    def delimiters(self) -> str:
        return f"{self.folder}/misc/delimiters.txt"

    @property
    def league(self) -> str:
        return f"{self.folder}/misc/league.txt"


# The source table and column for each part of a dump.
PARTS = {
    "titles": ("title_lines", "line"),
    "links": ("link_lines", "line"),
    "counts": ("count_lines", "line"),
    "stopwords": ("stop_words", "word"),
    "delimiters": ("delimiter_lines", "line"),
    "league": ("league_lines", "line"),
}


def export_dump(crawl: Crawl, *parts: str, folder: str | None = None) -> TextDump:
    """Export ``parts`` of a crawl (default: all) as text to ``folder`` (default: scratch space).

    Each row becomes one line, with nulls written as blank lines. Only the saved counts preserve their
    source file names, since no other job depends on them.
    """
    dump = TextDump(folder or scratch_path(crawl.spark, "dump"))
    run_concurrently(
        crawl.spark,
        *(partial(_export_part, crawl, dump, part) for part in parts or PARTS),
    )
    return dump


def _export_part(crawl: Crawl, dump: TextDump, part: str) -> None:
    table, column = PARTS[part]
    if part == "counts":
        write_named_lines(crawl.table(table), dump.counts)
    else:
        write_keys(crawl.text_table(table), column, getattr(dump, part))
