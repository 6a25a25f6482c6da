"""Grouping helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sort_prefix(series: str, date: str | None = None) -> Column:
    """A 64-bit hash of a group's series (and month of ``date``), named ``prefix``.

    Aggregates whose buffers are structs, such as ``max_by`` over a struct
    ordering, run as sort-based aggregates.  Grouping by this prefix first, then
    by the real keys, lets the sort order rows on a fixed-width key and reach the
    string keys only on hash ties; the groups themselves stay exact.
    """
    cols = [F.col(series)]
    if date is not None:
        cols += [F.year(date), F.month(date)]
    return F.xxhash64(*cols).alias("prefix")
