"""almanac: a PySpark engine for loading and curating dated economic series.

The raw ("bronze") layer holds one JSON array per series and calendar year, as the
statistics API returned it.  The engine plans and fetches the missing periods,
lands their bodies, types the observations, reduces daily series to month-end
values, keeps monthly series as they are, and publishes a curated Parquet layer
and per-series database tables.  Every step is a DataFrame operator that works
on any number of series at once: the series is a column, never a loop.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
