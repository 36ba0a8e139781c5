"""Column expressions for building and slicing arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, collect_list, sort_array, struct


def array_tail(array: Column | str) -> Column:
    """Return ``array`` without its first element."""
    return F.slice(array, 2, array_size(array))


def collect_by_pos(value_column: str) -> Column:
    """Aggregate ``value_column`` into an array ordered by ``pos``. Use only for small groups."""
    return sort_array(collect_list(struct("pos", value_column)))[value_column]
