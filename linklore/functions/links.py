"""Column expressions for parsing link lines of the form ``source: target target ...``.

Colons and spaces are both delimiters, so ``1: 2 3``, ``1 2 3`` and ``1:2:3`` are equivalent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_remove, lit, replace, split, when

OK, BLANK, MALFORMED = "ok", "blank", "malformed"

# Eighteen digits always fit in a 64-bit integer.
_PAGE_ID = "[0-9]{1,18}+"
# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_WELL_FORMED = rf"\A[: ]*+(?:[\x00-\x1f]*+{_PAGE_ID}[\x00-\x1f]*+(?:[: ]++|\z))++\z"


def is_page_id(text: Column) -> Column:
    """Check whether ``text`` consists solely of 1 to 18 ASCII digits."""
    return text.rlike(rf"\A{_PAGE_ID}\z")


def has_tokens(line: Column) -> Column:
    """Check whether ``line`` contains any non-delimiter character."""
    return line.rlike("[^: ]")


def is_well_formed(line: Column) -> Column:
    """Check that ``line`` has tokens and each is a page id, ignoring surrounding control characters."""
    return line.rlike(_WELL_FORMED)


def line_status(line: Column) -> Column:
    """Classify ``line`` as ``ok``, ``blank`` (null or no tokens) or ``malformed``."""
    return (
        when(is_well_formed(line), OK)
        .when(has_tokens(line), MALFORMED)
        .otherwise(BLANK)
    )


def link_tokens(line: Column) -> Column:
    """Split ``line`` into raw tokens: the source followed by its targets."""
    return array_remove(split(replace(line, lit(":"), lit(" ")), " "), "")


def link_ids(line: Column) -> Column:
    """Parse a well-formed line into numeric page ids. The cast drops padding and leading zeros."""
    return link_tokens(line).try_cast("array<bigint>")
