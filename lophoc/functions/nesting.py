"""Nested lists of child rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nest(key: str, *cols: str) -> Column:
    """Aggregate: sorted array of struct(key, *cols), skipping rows whose key is NULL.

    After a left join an unmatched parent brings one all-NULL child row; it
    is skipped, so the list is [] and never [null].  Sorting by the leading
    struct field makes the order independent of shuffle order.
    """
    item = F.struct(*[F.col(c) for c in (key, *cols)])
    return F.sort_array(F.collect_list(F.when(F.col(key).isNotNull(), item)))
