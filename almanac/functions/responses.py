"""Classification of API request attempts.

An attempt is ``ok`` when the status is 200 and the body is a complete JSON
array with elements, ``empty`` for a complete empty array, ``http_error`` for
any other status, ``invalid`` for a 200 whose body is not a complete JSON array
(an object, an HTML page, an empty body, an array cut short) and
``transport_error`` when no response arrived at all.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Attempt outcomes, in the order reports list them.
OUTCOMES = ("ok", "empty", "http_error", "invalid", "transport_error")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def array_length(body: Column | str) -> Column:
    """Number of top-level elements of a complete JSON array body, else NULL."""
    # The parser stops at the end of the first value.  Inside another array, text after it
    # makes that array invalid or longer.
    alone = F.json_array_length(F.concat(F.lit("["), _col(body), F.lit(",0]"))) == 2
    return F.when(alone, F.json_array_length(_col(body))).cast("bigint")


def attempt_outcome(status: Column | str, body: Column | str) -> Column:
    status, n = _col(status), array_length(body)
    return (
        F.when(status.isNull(), F.lit("transport_error"))
        .when(status != 200, F.lit("http_error"))
        .when(n.isNull(), F.lit("invalid"))
        .when(n == 0, F.lit("empty"))
        .otherwise(F.lit("ok"))
    )
