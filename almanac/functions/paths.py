"""Rules for the files of the raw folder.

A data file sits at ``<root>/series=<series>/year=<yyyy>/<name>.json`` and no
part of its path starts with ``_`` or ``.``.  Everything else in the folder is a
commit marker, a checksum, a leftover of an interrupted write or a partial file.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def data_file_pattern(root: str = "bronze", extensions: tuple[str, ...] = (".json",)) -> str:
    ext = "|".join(re.escape(e) for e in extensions)
    return rf"^{re.escape(root)}/series=([^/]+)/year=([0-9]{{4}})/([^/_.][^/]*({ext}))$"


def data_file_parts(
    path: Column | str, root: str = "bronze", extensions: tuple[str, ...] = (".json",)
) -> Column:
    """Struct ``(series, year)`` for a data file path, NULL for any other file."""
    path = F.col(path) if isinstance(path, str) else path
    pattern = data_file_pattern(root, extensions)
    return F.when(
        path.rlike(pattern),
        F.struct(
            F.regexp_extract(path, pattern, 1).alias("series"),
            F.regexp_extract(path, pattern, 2).cast("int").alias("year"),
        ),
    )


def stray_kind(path: Column | str) -> Column:
    """Kind of a non-data file: marker, checksum, temporary, partial or other."""
    path = F.col(path) if isinstance(path, str) else path
    last = F.regexp_extract(path, r"([^/]*)$", 1)
    return (
        F.when(last == "_SUCCESS", F.lit("marker"))
        .when(last.startswith(".") & last.endswith(".crc"), F.lit("checksum"))
        .when(path.rlike(r"(^|/)_temporary(/|$)"), F.lit("temporary"))
        .when(path.endswith(".tmp"), F.lit("partial"))
        .otherwise(F.lit("other"))
    )
