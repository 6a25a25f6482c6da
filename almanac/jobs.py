"""Ready-made jobs over a folder of input tables.

Each job takes a session and a folder holding the tables ``series_catalog``,
``landed_files`` (the raw folder's listing), ``raw_observations`` (the content
of every raw data file), ``api_responses`` (the run's request log) and
``curated_prior`` (the curated table as last published), ``series_calendars``
and ``calendar_holidays`` (the working-day calendar of each series), one
``<name>.parquet`` each, and returns the job's result as a DataFrame.  Jobs that
write files put them in a fresh folder below the session's shared folder.

The load period of these tables runs from ``LOAD_FIRST_YEAR`` to
``CURRENT_YEAR``, the year the run happened in.
"""

from __future__ import annotations

import datetime
import logging

from pyspark.sql import DataFrame, SparkSession

from almanac.operators import adjustments, attempts, catalog as cat_ops, curated as cur_ops
from almanac.operators import estimates, monthly, observations as obs, periods, profiling, vintages, working_days
from almanac.operators.anomalies import detect_value_anomalies as _anomalies
from almanac.operators.forecast import forecast_next_month as _forecast
from almanac.plans import backfill, curate, full_load as load_plan, ingest, revisions, serve
from almanac.session import new_work_folder, read_table
from almanac.sources import jdbc
from almanac.sources.http import fetch_periods as _fetch

log = logging.getLogger(__name__)

# Load period of the input tables: 2015 to the year of the run.
LOAD_FIRST_YEAR = 2015
CURRENT_YEAR = 2026
AS_OF = datetime.date(2026, 12, 31)


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _plan(spark, folder):
    return periods.request_plan(_t(spark, folder, "series_catalog"), LOAD_FIRST_YEAR, CURRENT_YEAR)


def _files(spark, folder):
    return periods.data_files(_t(spark, folder, "landed_files"))


def _daily_months(spark, folder, sort=True, strict=False):
    return obs.daily_to_monthly(
        _t(spark, folder, "raw_observations"), _t(spark, folder, "series_catalog"), strict, sort
    )


def local_database(spark: SparkSession, label: str) -> tuple[str, dict[str, str]]:
    """An embedded Derby database in a fresh work folder, for runs without a database server."""
    path = new_work_folder(spark, label)
    return f"jdbc:derby:{path}/db;create=true", {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


# --- typing and month-end values -------------------------------------------------------

def daily_to_monthly(spark, folder):
    """Month-end value per daily series and month, sorted by label, year and month."""
    return _daily_months(spark, folder)


def monthly_passthrough(spark, folder):
    """Typed, labelled rows of the monthly series, one per raw row."""
    return obs.monthly_passthrough(_t(spark, folder, "raw_observations"), _t(spark, folder, "series_catalog"))


def month_end_with_as_of_date(spark, folder):
    """Month-end value per daily series and month, with the date of the observation it came from."""
    return obs.month_end_with_as_of_date(
        _t(spark, folder, "raw_observations"), _t(spark, folder, "series_catalog")
    )


def monthly_last(spark, folder):
    """Month-end value per series and month for every series in the raw layer, whatever its grain."""
    return obs.monthly_last(_t(spark, folder, "raw_observations"))


def sort_periods(spark, folder):
    """The daily series' month-end rows, ordered by label, year and month with NULLs first."""
    return _daily_months(spark, folder, sort=True)


def preview_rows(spark, folder, n: int = 20):
    """The first ``n`` month-end rows in period order, as a notebook shows them."""
    return obs.preview_rows(_daily_months(spark, folder, sort=False), n)


def typed_observations(spark, folder):
    """The whole raw layer as one typed table with calendar parts and label; bad text becomes NULL."""
    return obs.typed_observations(_t(spark, folder, "raw_observations"))


def parse_date(spark, folder):
    """Each raw date text parsed day-first; the lenient result, since the tables hold malformed dates."""
    return obs.parsed_dates(_t(spark, folder, "raw_observations"), strict=False)


def cast_value(spark, folder):
    """Each raw value text parsed as a double; the lenient result, since the tables hold malformed values."""
    return obs.parsed_values(_t(spark, folder, "raw_observations"), strict=False)


def calendar_parts(spark, folder):
    """Calendar year and month of each raw row's valid date."""
    return obs.calendar_parts(_t(spark, folder, "raw_observations"))


def rename_value(spark, folder, name: str = "valor_mensal"):
    """Typed observations with the value column renamed in place (``valor_mensal`` by default)."""
    return obs.rename_value(_t(spark, folder, "raw_observations"), name)


def tag_series(spark, folder):
    """Every raw row with its label, the upper-cased series name, as the last column."""
    return obs.tag_series(_t(spark, folder, "raw_observations"))


def route_by_grain(spark, folder):
    """Raw rows of series with a supported grain, tagged with it, so each goes to its reduction.

    The rejected series are reported with their grain text in a table of their own.
    """
    raw, catalog = _t(spark, folder, "raw_observations"), _t(spark, folder, "series_catalog")
    report = new_work_folder(spark, "rejected_series")
    cat_ops.rejected_series(raw, catalog).write.parquet(report)
    rejected = spark.read.parquet(report).count()
    if rejected:
        log.warning("%d series have no usable grain (report in %s)", rejected, report)
    return cat_ops.route_by_grain(raw, catalog)


def validate_catalog(spark, folder):
    """The checks a catalog entry must pass before any work: a supported grain and a table name."""
    return cat_ops.validate_catalog(_t(spark, folder, "series_catalog"))


# --- monthly statistics ---------------------------------------------------------------------

def month_end_average(spark, folder):
    """Mean of each daily series' valid values per month."""
    return monthly.month_end_average(_t(spark, folder, "raw_observations"), _t(spark, folder, "series_catalog"))


def accumulated_12_months(spark, folder):
    """Each monthly series of percent changes, compounded over the last twelve months."""
    return monthly.accumulated_12_months(_t(spark, folder, "raw_observations"), _t(spark, folder, "series_catalog"))


def real_monthly_returns(spark, folder):
    """What each daily interest rate earned per month, before and after inflation."""
    return adjustments.real_monthly_returns(_t(spark, folder, "raw_observations"), _t(spark, folder, "series_catalog"))


def seasonally_adjusted(spark, folder):
    """Each monthly series without its yearly pattern."""
    return adjustments.seasonally_adjusted(_t(spark, folder, "raw_observations"), _t(spark, folder, "series_catalog"))


def monthly_panel(spark, folder):
    """All series on one gapless monthly grid, the last known value carried over gaps."""
    return monthly.monthly_panel(_t(spark, folder, "raw_observations"), _t(spark, folder, "series_catalog"))


def month_end_history(spark, folder):
    """What each month-end value was known to be, and from when until when."""
    return monthly.month_end_history(
        _t(spark, folder, "raw_observations"), _t(spark, folder, "landed_files"), _t(spark, folder, "series_catalog")
    )


# --- request attempts ---------------------------------------------------------------------

def triage_responses(spark, folder):
    """Outcome and element count of each distinct request attempt."""
    return attempts.triage_responses(_t(spark, folder, "api_responses"))


def latest_attempt_per_period(spark, folder):
    """The most recent attempt of each series and year, with its outcome."""
    return attempts.latest_attempt_per_period(_t(spark, folder, "api_responses"))


def load_audit(spark, folder):
    """Attempts per series by outcome, records of ok bodies and periods requested."""
    return attempts.load_audit(_t(spark, folder, "api_responses"))


def response_outcome_summary(spark, folder):
    """Attempts and series per requested year and outcome."""
    return attempts.response_outcome_summary(_t(spark, folder, "api_responses"))


def retry_failed_periods(spark, folder):
    """Periods whose every attempt failed, with the latest failure, to request again."""
    return attempts.retry_failed_periods(_t(spark, folder, "api_responses"))


def retry_until_complete(spark, folder):
    """How many retry rounds each period needed, and how it was resolved."""
    return attempts.retry_until_complete(_t(spark, folder, "api_responses"))


def body_schema_check(spark, folder):
    """Per series, how the elements of ok bodies deviate from the expected two fields."""
    return attempts.body_schema_check(_t(spark, folder, "api_responses"))


def new_observations_from_responses(spark, folder):
    """The typed observations that this run's landed bodies carry."""
    return attempts.new_observations_from_responses(_t(spark, folder, "api_responses"))


def land_raw(spark, folder):
    """Land the latest ok body of each period into a fresh raw folder; returns the report."""
    from almanac.sources.raw_files import land_raw as _land

    root = new_work_folder(spark, "raw") + "/bronze"
    responses = _t(spark, folder, "api_responses")
    winners = attempts.latest_ok_winners(attempts.attempt_facts(responses)).checkpoint()
    _land(attempts.with_bodies(winners, responses), root)
    return winners.select("series", "year", "request_id", "n_records", "bytes")


# --- periods and the raw folder -------------------------------------------------------------

def request_plan(spark, folder):
    """One API request per catalog series and year of the load period."""
    return _plan(spark, folder)


def fetch_periods(spark, folder):
    """Send the plan's requests; every attempt, failed or not, is a row."""
    return _fetch(_plan(spark, folder), timeout=10.0)


def discover_landed(spark, folder):
    """The raw data files of the listing, with series and year from their folders."""
    return periods.discover_landed(_t(spark, folder, "landed_files"))


def stray_file_report(spark, folder):
    """Files of the listing that are not data files, by kind."""
    return periods.stray_file_report(_t(spark, folder, "landed_files"))


def files_per_period(spark, folder):
    """Periods with two or more data files."""
    return periods.files_per_period(_t(spark, folder, "landed_files"))


def detect_broken_files(spark, folder):
    """Data files that are empty or could not be read whole."""
    return periods.detect_broken_files(_t(spark, folder, "landed_files"), _t(spark, folder, "raw_observations"))


def missing_periods(spark, folder, refresh_from_year: int | None = None):
    """Planned periods without a data file, which a rerun fetches."""
    return periods.missing_periods(_plan(spark, folder), _files(spark, folder), refresh_from_year).select(
        "series", "year"
    )


def unattempted_periods(spark, folder):
    """Missing periods that the run never attempted, to fetch first on restart."""
    missing = periods.missing_periods(_plan(spark, folder), _files(spark, folder)).select("series", "year")
    return periods.unattempted_periods(missing, _t(spark, folder, "api_responses"))


def resume_ingest_after_stop(spark, folder):
    """Planned periods without a complete data file, and why."""
    return periods.resume_ingest_after_stop(
        _plan(spark, folder), _t(spark, folder, "landed_files"), _t(spark, folder, "raw_observations")
    )


def series_year_coverage(spark, folder):
    """Per catalog series, the years with data and the gaps between them."""
    return periods.series_year_coverage(
        _t(spark, folder, "series_catalog"), _files(spark, folder), LOAD_FIRST_YEAR, CURRENT_YEAR
    )


def completeness_gate(spark, folder):
    """Whether every catalog series has a data file; the load passes only if all do."""
    return periods.completeness_gate(_t(spark, folder, "series_catalog"), _files(spark, folder))


# --- profiles -----------------------------------------------------------------------------

def validate_observations(spark, folder):
    """Per series, NULL and malformed texts and whether a strict run would pass."""
    return profiling.validate_observations(_t(spark, folder, "raw_observations"))


def quarantine_bad_observations(spark, folder):
    """Write the quarantine and the month-end values of the clean rows; return the quarantine."""
    out = new_work_folder(spark, "quarantine")
    clean, quarantine = profiling.split_observations(_t(spark, folder, "raw_observations"))
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    obs.monthly_last(clean).write.mode("overwrite").parquet(f"{out}/month_end")
    return spark.read.parquet(f"{out}/quarantine")


def series_date_span(spark, folder):
    """Per series, rows, valid and distinct dates, and the first and last date."""
    return profiling.series_date_span(_t(spark, folder, "raw_observations"))


def raw_volume_by_series(spark, folder):
    """Per series, files, rows and share of all rows, to expose skew."""
    return profiling.raw_volume_by_series(_t(spark, folder, "raw_observations"))


def duplicate_date_report(spark, folder):
    """Dates held by two or more rows of a series, with their files and distinct values."""
    return profiling.duplicate_date_report(_t(spark, folder, "raw_observations"))


def out_of_period_rows(spark, folder):
    """Rows dated outside the year of their folder."""
    return profiling.out_of_period_rows(_t(spark, folder, "raw_observations"))


def missing_months(spark, folder):
    """Months inside each series' span of valid dates with no observation."""
    return profiling.missing_months(_t(spark, folder, "raw_observations"))


def series_gaps_by_working_day(spark, folder):
    """Working days inside a daily series' span on which it has no observation."""
    return working_days.series_gaps_by_working_day(
        *(_t(spark, folder, t) for t in ("raw_observations", "series_catalog", "series_calendars", "calendar_holidays"))
    )


def grain_mismatch_report(spark, folder):
    """Catalog series whose date spacing contradicts their declared grain."""
    return profiling.grain_mismatch_report(_t(spark, folder, "raw_observations"), _t(spark, folder, "series_catalog"))


def monthly_grain_conflicts(spark, folder):
    """Months of monthly series holding more than one observation."""
    return profiling.monthly_grain_conflicts(
        _t(spark, folder, "raw_observations"), _t(spark, folder, "series_catalog")
    )


def stale_current_year(spark, folder):
    """Series whose current-year data stops well before the as-of date."""
    return profiling.stale_current_year(
        _t(spark, folder, "raw_observations"), _t(spark, folder, "landed_files"), CURRENT_YEAR, AS_OF, 7
    )


def detect_value_anomalies(spark, folder):
    """Observations far from the values of the days before them: rescaled values and spikes."""
    return _anomalies(_t(spark, folder, "raw_observations"))


# --- vintages and the curated table ----------------------------------------------------------

def latest_vintage_observations(spark, folder):
    """Per series and date, the observation of the latest landed file."""
    return vintages.latest_vintage_observations(_t(spark, folder, "raw_observations"), _t(spark, folder, "landed_files"))


def vintage_revisions(spark, folder):
    """Values that changed between the first and the latest vintage of a series and date."""
    return vintages.vintage_revisions(_t(spark, folder, "raw_observations"), _t(spark, folder, "landed_files"))


def curated_vs_prior_diff(spark, folder):
    """Month-end values this run adds, removes or changes against the published table."""
    return cur_ops.curated_vs_prior_diff(_t(spark, folder, "curated_prior"), _daily_months(spark, folder, sort=False))


def catalog_curated_reconciliation(spark, folder):
    """Labels in the catalog or the published table, and where each is missing."""
    return cur_ops.catalog_curated_reconciliation(_t(spark, folder, "series_catalog"), _t(spark, folder, "curated_prior"))


def series_needing_rebuild(spark, folder):
    """Catalog series whose data files changed after their last publication."""
    return cur_ops.series_needing_rebuild(
        _t(spark, folder, "series_catalog"), _files(spark, folder), _t(spark, folder, "curated_prior")
    )


def publish_jdbc(spark, folder):
    """Replace a database table with the published curated table and read it back."""
    url, props = local_database(spark, "jdbc")
    rows = _t(spark, folder, "curated_prior")
    jdbc.publish_jdbc(rows, url, "CURATED_MONTHLY", props)
    return jdbc.read_jdbc(spark, url, "CURATED_MONTHLY", props, like=rows)


def curated_to_serving(spark, folder):
    """Publish each catalog series' curated rows to its own table; returns what the tables then hold."""
    url, props = local_database(spark, "serving")
    return serve.curated_to_serving(
        spark, _t(spark, folder, "curated_prior"), _t(spark, folder, "series_catalog"), url, props
    )


def publish_and_verify(spark, folder):
    """Publish the curated table to all serving tables, read them back and report whether each holds what it should."""
    url, props = local_database(spark, "serving")
    return serve.publish_and_verify(
        spark, _t(spark, folder, "curated_prior"), _t(spark, folder, "series_catalog"), url, props
    )


# --- estimates and models -----------------------------------------------------------------

def approx_distinct_dates_per_series(spark, folder):
    """HyperLogLog++ estimate of each series' distinct valid dates."""
    return estimates.approx_distinct_dates_per_series(_t(spark, folder, "raw_observations"))


def approx_value_quantiles(spark, folder):
    """Approximate 1st, 50th and 99th percentiles of each series' finite values."""
    return estimates.approx_value_quantiles(_t(spark, folder, "raw_observations"))


def sample_observations(spark, folder, fraction: float = 0.01, seed: int = 42):
    """A seeded Bernoulli sample of the raw rows."""
    return estimates.sample_observations(_t(spark, folder, "raw_observations"), fraction, seed)


def forecast_next_month(spark, folder):
    """One-step forecast of each daily series' next month-end value."""
    return _forecast(_daily_months(spark, folder, sort=False))


# --- composite loads ------------------------------------------------------------------------

def ingest_raw(spark, folder, refresh_from_year: int | None = None):
    """Backfill a fresh raw folder from the run's responses; returns the per-series audit."""
    work = new_work_folder(spark, "ingest")
    result = ingest.ingest_raw(
        _t(spark, folder, "series_catalog"),
        _t(spark, folder, "landed_files"),
        _t(spark, folder, "api_responses"),
        f"{work}/bronze",
        LOAD_FIRST_YEAR,
        CURRENT_YEAR,
        refresh_from_year,
        attempt_log=f"{work}/attempts",
    )
    return result.audit


def backfill_gaps(spark, folder):
    """Request the periods without a usable file, land the answers, repair broken files; the state of each period.

    The recorded request log answers in place of the live API.
    """
    work = new_work_folder(spark, "backfill")
    return backfill.backfill_gaps(
        _plan(spark, folder),
        _files(spark, folder),
        _t(spark, folder, "raw_observations"),
        backfill.recorded_answers(_t(spark, folder, "api_responses")),
        f"{work}/bronze",
        f"{work}/attempts",
    )


def refresh_changed_periods(spark, folder):
    """Land the answers that differ from the stored years into a fresh raw folder; what the source revised."""
    root = new_work_folder(spark, "refresh") + "/bronze"
    return revisions.refresh_changed_periods(_t(spark, folder, "api_responses"), _t(spark, folder, "raw_observations"), root)


def raw_to_curated(spark, folder):
    """Rebuild the curated layer from the raw observations; returns the curated rows.

    The run's report lies beside the layer: ``found`` lists the catalog series with and without
    raw files, ``rejected`` those without a usable grain.  Supported series without files are logged as a failure.
    """
    work = new_work_folder(spark, "curated")
    result = curate.raw_to_curated(
        _t(spark, folder, "raw_observations"),
        _t(spark, folder, "series_catalog"),
        _files(spark, folder),
        curated_path=f"{work}/layer",
    )
    result.found.write.parquet(f"{work}/found")
    result.rejected.write.parquet(f"{work}/rejected")
    try:
        result.check()
    except curate.MissingRawData as failure:
        log.error("the rebuild is incomplete: %s (report in %s)", failure, work)
    schema = "grain string, ano int, mes int, data date, valor_mensal double, indicador string"
    return spark.read.schema(schema).parquet(f"{work}/layer").select(*curate.CURATED_COLUMNS)


def full_load(spark, folder, policy: str = "all"):
    """Ingest, rebuild, gate and publish in one session; returns the per-series audit."""
    work = new_work_folder(spark, "load")
    url, props = local_database(spark, "load_db")
    paths = load_plan.LoadPaths(f"{work}/bronze", f"{work}/curated", f"{work}/attempts")
    return load_plan.full_load(
        spark,
        _t(spark, folder, "series_catalog"),
        _t(spark, folder, "landed_files"),
        _t(spark, folder, "api_responses"),
        _t(spark, folder, "raw_observations"),
        paths,
        url,
        props,
        LOAD_FIRST_YEAR,
        CURRENT_YEAR,
        policy,
    )
