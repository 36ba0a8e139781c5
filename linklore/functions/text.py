"""Column expressions for tokenizing, normalizing and formatting text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
)

# U+0000 to U+0020: the ASCII control characters and the space, but not the no-break space.
PADDING = "".join(map(chr, range(0x21)))


def trim_padding(text: Column | str) -> Column:
    """Strip leading and trailing spaces and control characters from ``text``."""
    return btrim(text, lit(PADDING))


def normalized(text: Column | str) -> Column:
    """Trim and lowercase ``text``. No Unicode normalization (NFC/NFD) is applied."""
    return lower(trim_padding(text))


def tokens(text: Column | str, delimiters: str) -> Column:
    """Split ``text`` into non-empty tokens. ``delimiters`` is a set of literal characters, not a regex."""
    escaped = "".join(f"\\x{{{ord(char):x}}}" for char in sorted(set(delimiters)))
    pattern = f"[^{escaped}]+" if delimiters else "(?s).+"
    return regexp_extract_all(text, lit(pattern), 0)


def join_with_spaces(numbers: Column | str) -> Column:
    """Format an array of numbers as a space-separated string."""
    column = col(numbers) if isinstance(numbers, str) else numbers
    return array_join(column.cast("array<string>"), " ")


def format_tsv_line(key: str, value: str | None) -> Column:
    """Format an unquoted ``key<TAB>value`` line, or just the key if ``value`` is ``None``."""
    columns = [key] if value is None else [key, value]
    return concat_ws(
        "\t", *(coalesce(col(name).cast("string"), lit("")) for name in columns)
    )
