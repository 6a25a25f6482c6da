"""The parsing and classification rules as DuckDB SQL text.

The test queries of the operators are written for DuckDB over the
same tables; they share these expressions so that every query states the rules
the same way.
"""

from __future__ import annotations


def valid_date_sql(x: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({x}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({x}, '%d/%m/%Y') AS DATE) END)"
    )


def valid_value_sql(x: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({x}, "
        r"'\s*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?)\s*') "
        f"THEN TRY_CAST(regexp_replace(trim({x}), '[dDfF]$', '') AS DOUBLE) END)"
    )


def outcome_sql(status: str = "status", body: str = "body") -> str:
    return (
        f"(CASE WHEN {status} IS NULL THEN 'transport_error' "
        f"WHEN {status} <> 200 THEN 'http_error' "
        f"WHEN coalesce(json_valid({body}), false) AND json_type({body}) = 'ARRAY' "
        f"THEN CASE WHEN json_array_length({body}) = 0 THEN 'empty' ELSE 'ok' END "
        f"ELSE 'invalid' END)"
    )


def data_file_sql(path: str = "path") -> str:
    return f"regexp_full_match({path}, 'bronze/series=[^/]+/year=[0-9]{{4}}/[^/_.][^/]*\\.json')"


def file_series_sql(path: str = "path") -> str:
    return f"regexp_extract({path}, 'bronze/series=([^/]+)/', 1)"


def file_year_sql(path: str = "path") -> str:
    return f"CAST(regexp_extract({path}, '/year=([0-9]{{4}})/', 1) AS INTEGER)"


def grain_sql(g: str = "grain") -> str:
    return f"lower(trim({g}))"


# Distinct attempts with their outcome and element count.
ATTEMPTS_SQL = f"""
SELECT DISTINCT ON (request_id) request_id, series, year, requested_at, status, error,
       {outcome_sql()} AS outcome,
       CASE WHEN {outcome_sql()} IN ('ok', 'empty') THEN CAST(json_array_length(body) AS BIGINT) END
         AS n_records
FROM api_responses
"""

# Typed raw rows shared by the month-end queries.
TYPED_SQL = f"""
SELECT path, seq, series, year, data AS data_text, valor AS valor_text,
       {valid_date_sql('data')} AS d, {valid_value_sql('valor')} AS v
FROM raw_observations
"""

# Data files of the listing, with series and year from the folders.
DATA_FILES_SQL = f"""
SELECT {file_series_sql()} AS series, {file_year_sql()} AS year, path, bytes, modified_at
FROM landed_files WHERE {data_file_sql()}
"""

# The load plan: every catalog series for each year 2015 to 2026.
PLAN_SQL = """
SELECT series, CAST(unnest(range(2015, 2027)) AS INTEGER) AS year FROM series_catalog
"""

# Month-end values of the daily series.
DAILY_MONTH_END_SQL = f"""
SELECT CAST(year(d) AS INTEGER) AS ano, CAST(month(d) AS INTEGER) AS mes,
       arg_max_null(v, (d, path, seq)) AS valor_mensal, upper(series) AS indicador
FROM ({TYPED_SQL}) t
WHERE series IN (SELECT series FROM series_catalog WHERE {grain_sql()} = 'daily')
GROUP BY series, year(d), month(d)
"""
