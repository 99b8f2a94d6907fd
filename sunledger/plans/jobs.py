"""Ready-to-run jobs over a folder of input tables.

Each job takes a SparkSession and the folder holding the input tables
(`pv_pages.parquet`, `pv_system.parquet`, ...) and returns a lazy DataFrame.
Jobs that load tables write into a new store under the session's shared
checkpoint folder, seeded from the input folder, and return what they published.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger import schemas as S
from sunledger.operators import chains as CH
from sunledger.operators import extract as X
from sunledger.operators import lookup as L
from sunledger.operators import merge as M
from sunledger.operators import normalize as N
from sunledger.operators import relations as R
from sunledger.operators import requests as Q
from sunledger.operators.pages import latest_pages as _latest_pages
from sunledger.operators.spelling import suggest_names as _suggest_names
from sunledger.plans import comparisons as CO
from sunledger.plans import forecast as FC
from sunledger.plans import history as H
from sunledger.plans import monitoring as MO
from sunledger.plans import pipeline as P
from sunledger.plans import reports as RP
from sunledger.plans import yields as Y
from sunledger.session import cut_lineage, scratch_path
from sunledger.sources import files as FS
from sunledger.sources import jdbc as DB
from sunledger.sources.store import TableStore
from sunledger.sources.tables import read_source
from sunledger.functions.urls import GENERATION_KINDS, LIST_KINDS

SYSTEM_COLUMNS = S.column_names(S.SYSTEM)


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_source(spark, folder, name)


def _load(spark: SparkSession, folder: str, legacy: bool = False, materialize: bool = False,
          kinds: list[str] = LIST_KINDS) -> P.PageLoad:
    return P.PageLoad(_t(spark, folder, "pv_pages"), legacy=legacy, materialize=materialize, kinds=kinds)


def _store(spark: SparkSession, folder: str) -> TableStore:
    return TableStore(spark, scratch_path(spark, "store"), seed=folder)


def _names(spark: SparkSession, folder: str, load: P.PageLoad) -> DataFrame:
    return X.country_names(_t(spark, folder, "pv_country"), load.countries)


# -- page log ---------------------------------------------------------------

def latest_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Current copy of every page: its latest successful fetch."""
    return _latest_pages(_t(spark, folder, "pv_pages")).select("url", "fetch_id", "fetched_at", "html", "kind")


def next_page_links(spark: SparkSession, folder: str) -> DataFrame:
    """Each list page's link to the following page of its list."""
    return CH.next_page_links(_latest_pages(_t(spark, folder, "pv_pages"), kinds=LIST_KINDS))


def assemble_page_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Every page of every list with its list context, position and completeness."""
    return CH.assemble_page_chains(_t(spark, folder, "pv_pages")).pages


def incomplete_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Lists whose pages were not all fetched (missing page or cycle)."""
    return CH.incomplete_chains(CH.assemble_page_chains(_t(spark, folder, "pv_pages")))


# -- extraction -------------------------------------------------------------

def extract_countries(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder).countries.select("sid", "name")


def extract_systems(spark: SparkSession, folder: str) -> DataFrame:
    load = _load(spark, folder)
    return load.listings(_names(spark, folder, load))


def extract_systems_legacy(spark: SparkSession, folder: str) -> DataFrame:
    load = _load(spark, folder, legacy=True)
    return load.listings(_names(spark, folder, load))


def extract_system_specs(spark: SparkSession, folder: str) -> DataFrame:
    return X.extract_system_specs(_load(spark, folder).latest)


def extract_system_locations(spark: SparkSession, folder: str) -> DataFrame:
    return X.extract_system_locations(_load(spark, folder).latest)


def extract_daily_rows(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder).daily_rows


def extract_period_rows(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder).period_rows


# -- normalisation ----------------------------------------------------------

def normalize_energy(spark: SparkSession, folder: str) -> DataFrame:
    load = _load(spark, folder, materialize=True, kinds=GENERATION_KINDS)
    return N.normalize_energy(load.daily_rows, load.read_period_rows())


def normalize_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    load = _load(spark, folder, materialize=True, kinds=GENERATION_KINDS)
    return N.normalize_efficiency(load.daily_rows, load.read_period_rows())


def normalize_systems(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder).specs.drop("fetched_at")


def build_daily(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder).batch("daily")


def build_daily_legacy(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder, legacy=True).batch("daily")


def build_weekly(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder).batch("weekly")


def build_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder).batch("monthly")


def build_yearly(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder).batch("yearly")


def period_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return RP.period_key_collisions(_load(spark, folder, materialize=True, kinds=GENERATION_KINDS))


# -- loads ------------------------------------------------------------------

def ingest_countries(spark: SparkSession, folder: str) -> DataFrame:
    out = P.ingest_countries(_store(spark, folder), _load(spark, folder))
    return out.select("pk", "sid", "name", "action")


def _systems_job(spark: SparkSession, folder: str, parts: list[str]) -> DataFrame:
    out = P.ingest_systems(_store(spark, folder), _load(spark, folder), parts)
    return out.select(*SYSTEM_COLUMNS, "action")


def ingest_country_systems(spark: SparkSession, folder: str) -> DataFrame:
    return _systems_job(spark, folder, ["listing"])


def ingest_system_specs(spark: SparkSession, folder: str) -> DataFrame:
    return _systems_job(spark, folder, ["specs"])


def ingest_system_locations(spark: SparkSession, folder: str) -> DataFrame:
    return _systems_job(spark, folder, ["location"])


def _facts_job(spark: SparkSession, folder: str, table: str) -> DataFrame:
    out = P.ingest_facts(_store(spark, folder), _load(spark, folder), table)
    return out.select(*S.column_names(S.TABLES[table]), "action")


def ingest_daily_generation(spark: SparkSession, folder: str) -> DataFrame:
    return _facts_job(spark, folder, "daily")


def ingest_weekly_generation(spark: SparkSession, folder: str) -> DataFrame:
    return _facts_job(spark, folder, "weekly")


def ingest_monthly_generation(spark: SparkSession, folder: str) -> DataFrame:
    return _facts_job(spark, folder, "monthly")


def ingest_yearly_generation(spark: SparkSession, folder: str) -> DataFrame:
    return _facts_job(spark, folder, "yearly")


def ingest_all(spark: SparkSession, folder: str) -> DataFrame:
    return P.ingest_all(_store(spark, folder), _load(spark, folder, materialize=True))


def preview_load(spark: SparkSession, folder: str) -> DataFrame:
    """What `ingest_all` would change in the stored tables."""
    return P.preview_load(_store(spark, folder), _load(spark, folder, materialize=True))


# -- queries over stored tables ---------------------------------------------

def filter_equal(spark: SparkSession, folder: str) -> DataFrame:
    return L.filter_equal(_t(spark, folder, "pv_system"), country_sid=0, post_code=None)


def filter_compare(spark: SparkSession, folder: str) -> DataFrame:
    return L.filter_compare(_t(spark, folder, "pv_daily"), "date",
                            ge=dt.date(2026, 7, 1), lt=dt.date(2026, 10, 1))


WANTED_PKS = [0, 1, 2, 3, 5, 8, 13, 1000000001, 1000000002, 1000000002, None]


def lookup_by_pk(spark: SparkSession, folder: str) -> DataFrame:
    keys = spark.createDataFrame([(k,) for k in WANTED_PKS], "pk bigint")
    return L.lookup_by_pk(_t(spark, folder, "pv_system"), keys).select("pk", "sid", "country_sid", "id", "name")


def resolve_names(spark: SparkSession, folder: str) -> DataFrame:
    return L.resolve_names(
        _t(spark, folder, "pv_name_requests"),
        {"country": _t(spark, folder, "pv_country"), "system": _t(spark, folder, "pv_system")},
    )


def validate_rows(spark: SparkSession, folder: str) -> DataFrame:
    batch = _load(spark, folder).batch("daily")
    checked = L.validate_rows(batch, _t(spark, folder, "pv_system"), ["date"])
    return checked.select("url", "row_pos", "sid", "date", "accepted", "reason")


def _daily_with_names(daily: DataFrame, systems: DataFrame, countries: DataFrame) -> DataFrame:
    with_system = R.attach_parent(daily, systems, "sid", "sid",
                                  {"name": "system_name", "country_sid": "country_sid"})
    return R.attach_parent(with_system, countries, "country_sid", "sid", {"name": "country_name"})


def attach_parent(spark: SparkSession, folder: str) -> DataFrame:
    daily = _t(spark, folder, "pv_daily").select("pk", "sid", "date", "generated_kwh")
    out = _daily_with_names(daily, _t(spark, folder, "pv_system"), _t(spark, folder, "pv_country"))
    return out.select("pk", "sid", "date", "generated_kwh", "system_name", "country_sid", "country_name")


def attach_children(spark: SparkSession, folder: str) -> DataFrame:
    return R.attach_children(
        _t(spark, folder, "pv_country").select("pk", "sid", "name"),
        _t(spark, folder, "pv_system"), "sid", "country_sid",
        ["sid", "pk", "id", "name"], "systems", ["sid", "pk"],
    )


def system_daily_children(spark: SparkSession, folder: str) -> DataFrame:
    return R.attach_children(
        _t(spark, folder, "pv_system").select("pk", "sid", "name"),
        _t(spark, folder, "pv_daily"), "sid", "sid",
        ["date", "pk", "generated_kwh", "exported_kwh"], "daily", ["date", "pk"],
    )


def high_generation_days_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """System-days of at least 250 kWh after loading the pages, with system and country names."""
    load = _load(spark, folder)
    merged, _ = P.merge_facts("daily", _t(spark, folder, "pv_daily"), _t(spark, folder, "pv_system"), load)
    big = L.filter_compare(merged, "generated_kwh", ge=250)
    out = _daily_with_names(big.select("sid", "date", "generated_kwh"),
                            _t(spark, folder, "pv_system"), _t(spark, folder, "pv_country"))
    return out.select("sid", "date", "generated_kwh", "system_name", "country_name")


def systems_in_named_country(spark: SparkSession, folder: str) -> DataFrame:
    resolved = resolve_names(spark, folder).filter((F.col("target") == "country") & (F.col("status") == "ok"))
    systems = _t(spark, folder, "pv_system").select("pk", "sid", "name", "country_sid")
    return resolved.select("request_id", F.col("sid").alias("country_sid")).join(systems, "country_sid").select(
        "request_id", "country_sid", "pk", "sid", "name"
    )


def assign_radiation_db(spark: SparkSession, folder: str) -> DataFrame:
    return Q.assign_radiation_db(_t(spark, folder, "pv_system"))


def assign_radiation_db_legacy(spark: SparkSession, folder: str) -> DataFrame:
    return Q.assign_radiation_db(_t(spark, folder, "pv_system"), legacy=True)


# -- merges -----------------------------------------------------------------

def upsert_by_key(spark: SparkSession, folder: str) -> DataFrame:
    merged, _ = P.merge_facts("daily", _t(spark, folder, "pv_daily"), _t(spark, folder, "pv_system"),
                              _load(spark, folder))
    return merged


def patch_columns(spark: SparkSession, folder: str) -> DataFrame:
    load = _load(spark, folder)
    merged, _ = P.merge_systems(_t(spark, folder, "pv_system"), load, _names(spark, folder, load),
                                ["listing", "specs", "location"])
    return merged


def get_or_create(spark: SparkSession, folder: str) -> DataFrame:
    wanted = _load(spark, folder).countries.filter(F.col("sid").isNotNull())
    return M.get_or_create(_t(spark, folder, "pv_country"), wanted, ["sid"], ["name"]).select(
        "pk", "sid", "name", "created"
    )


def assign_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    found = extract_systems(spark, folder)
    return M.assign_surrogate_keys(_t(spark, folder, "pv_system"), found)


def append_daily_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The daily table with every version of a record: changed ones are added beside the earlier ones."""
    checked = L.validate_rows(_load(spark, folder).batch("daily"), _t(spark, folder, "pv_system"), ["date"])
    return M.append_versions(_t(spark, folder, "pv_daily"), checked.where("accepted"))


def dedupe_stored_facts(spark: SparkSession, folder: str) -> DataFrame:
    return M.dedupe_by_key(_t(spark, folder, "pv_daily"), ["sid", "date"])


def new_systems_discovered(spark: SparkSession, folder: str) -> DataFrame:
    return RP.new_systems_discovered(extract_systems(spark, folder), _t(spark, folder, "pv_system"))


# -- work lists -------------------------------------------------------------

def build_crawl_requests(spark: SparkSession, folder: str) -> DataFrame:
    return Q.build_crawl_requests(_t(spark, folder, "pv_country"), _t(spark, folder, "pv_system"))


def crawl_backlog(spark: SparkSession, folder: str) -> DataFrame:
    pages = _t(spark, folder, "pv_pages")
    load = P.PageLoad(pages)
    wanted = build_crawl_requests(spark, folder)
    latest = _latest_pages(pages, with_html=False)
    return Q.crawl_backlog(wanted, pages, latest, load.chains.chains)


def build_estimate_requests(spark: SparkSession, folder: str) -> DataFrame:
    return Q.build_estimate_requests(_t(spark, folder, "pv_system"))


# -- sources and sinks ------------------------------------------------------

def scan_table(spark: SparkSession, folder: str) -> DataFrame:
    return _store(spark, folder).scan_table("pv_weekly")


def write_table_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    store = TableStore(spark, scratch_path(spark, "store"))
    store.publish({"system": _t(spark, folder, "pv_system")})
    return store.scan_table("system")


def export_csv_tables(spark: SparkSession, folder: str) -> DataFrame:
    systems = _t(spark, folder, "pv_system")
    countries = _t(spark, folder, "pv_country").select(
        F.col("sid").alias("country_sid"), F.lower(F.col("name")).alias("country_dir")
    )
    tagged = systems.join(countries, "country_sid", "left").withColumn(
        "country_dir", F.coalesce(F.col("country_dir"), F.lit("unknown"))
    )
    base = scratch_path(spark, "csv")
    FS.export_csv(tagged.select("country_dir", *SYSTEM_COLUMNS), base, "country_dir")
    return FS.read_csv_folders(spark, base, S.SYSTEM, "country_dir")


def export_generation_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write all generation tables to CSV folders by country, table and year, and read them back."""
    names = M.dedupe_by_key(_t(spark, folder, "pv_country"), ["sid"]).select(
        F.col("sid").alias("country_sid"), F.lower("name").alias("country"))
    owners = M.dedupe_by_key(_t(spark, folder, "pv_system").select("pk", "sid", "country_sid"), ["sid"]).join(
        names, "country_sid").select("sid", "country")
    schemas = {name: S.TABLES[name] for name in ("daily", "weekly", "monthly", "yearly")}
    tables = {name: _t(spark, folder, f"pv_{name}").join(owners, "sid", "left").withColumns({
        "country": F.coalesce("country", F.lit("unknown")), "year_dir": F.year("date") if name == "daily" else F.col("year"),
    }).select("country", "year_dir", *S.column_names(schema)) for name, schema in schemas.items()}
    base = scratch_path(spark, "csv")
    FS.export_by_country(tables, base)
    return FS.read_by_country(spark, base, schemas).select(
        "country", "table", "year", "pk", "sid", "date", "week", "month", "generated_kwh", "efficiency_kwh_per_kw",
        "exported_kwh", "peak_power", "peak_time", "conditions", "fit_credit", "low_kwh", "high_kwh", "average_kwh")


def load_country_codes(spark: SparkSession, folder: str) -> DataFrame:
    return FS.country_codes(_t(spark, folder, "pv_country_lines"))


def export_database_tables(spark: SparkSession, folder: str) -> DataFrame:
    url = DB.embedded_url(scratch_path(spark, "db").rsplit("/", 1)[-1])
    tables = {name: _t(spark, folder, "pv_" + name) for name in S.TABLES}
    DB.write_tables(tables, url)
    return DB.read_table(spark, url, "daily", S.DAILY, partition_column="pk")


def read_store_database(spark: SparkSession, folder: str) -> DataFrame:
    url = DB.embedded_url(scratch_path(spark, "db").rsplit("/", 1)[-1])
    DB.write_tables({"system": _t(spark, folder, "pv_system")}, url)
    return DB.read_table(spark, url, "system", S.SYSTEM, partition_column="sid")


# -- model input and forecasts ----------------------------------------------

def system_history(spark: SparkSession, folder: str) -> DataFrame:
    return FC.system_history(
        _t(spark, folder, "pv_system"),
        {g: _t(spark, folder, "pv_" + g) for g in ("daily", "weekly", "monthly", "yearly")},
    )


def forecast_generation(spark: SparkSession, folder: str) -> DataFrame:
    return FC.forecast_daily(_t(spark, folder, "pv_daily"), _t(spark, folder, "pv_system"))


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out forecasts. The overall mean error is logged; `forecast_errors` lists those of all systems."""
    scored = cut_lineage(FC.backtest(_t(spark, folder, "pv_daily")))
    overall = FC.forecast_errors(scored).where("sid is null").first()
    if overall and overall.days:
        logging.getLogger(__name__).info("forecast error %.3f kWh, last reading's error %.3f kWh over %d days",
                                         overall.forecast_error, overall.naive_error, overall.days)
    return scored


def forecast_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Mean held-out errors of the forecast by system and overall, beside those of repeating the last reading."""
    return FC.forecast_errors(FC.backtest(_t(spark, folder, "pv_daily")))


def country_generation_report(spark: SparkSession, folder: str) -> DataFrame:
    return RP.country_generation(*(_t(spark, folder, t) for t in ("pv_daily", "pv_system", "pv_country")))


def estimate_yield_from_specs(spark: SparkSession, folder: str) -> DataFrame:
    return Y.estimate_yields(_t(spark, folder, "pv_system"), _t(spark, folder, "pv_daily"))


# -- checks of loaded data --------------------------------------------------

def _loaded(spark: SparkSession, folder: str, load: P.PageLoad, table: str, value: str) -> DataFrame:
    return P.loaded_facts(table, _t(spark, folder, f"pv_{table}"), _t(spark, folder, "pv_system"), load, [value])


def daily_from_periods_check(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly and monthly generation after a load beside the sums of their days."""
    load = _load(spark, folder, materialize=True, kinds=GENERATION_KINDS)
    return MO.compare_periods(*(_loaded(spark, folder, load, t, "generated_kwh") for t in ("daily", "weekly", "monthly")))


def underperforming_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days after a load on which a system yielded far less than those around it."""
    daily = cut_lineage(_loaded(spark, folder, _load(spark, folder), "daily", "efficiency_kwh_per_kw"))
    return MO.underperforming_days(daily, _t(spark, folder, "pv_system"))


# -- systems over time and beside each other --------------------------------

def daily_with_specs_in_force(spark: SparkSession, folder: str) -> DataFrame:
    return H.daily_with_specs(_t(spark, folder, "pv_daily"), _t(spark, folder, "pv_pages"))


def find_outages(spark: SparkSession, folder: str) -> DataFrame:
    return H.find_outages(_t(spark, folder, "pv_daily"), _t(spark, folder, "pv_system"))


def yield_change_points(spark: SparkSession, folder: str) -> DataFrame:
    return H.yield_levels(_t(spark, folder, "pv_daily"))


def complete_daily_series(spark: SparkSession, folder: str) -> DataFrame:
    return H.complete_series(_t(spark, folder, "pv_daily"))


def generation_cube(spark: SparkSession, folder: str) -> DataFrame:
    return CO.generation_cube(_t(spark, folder, "pv_daily"), _t(spark, folder, "pv_system"))


def best_systems_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return CO.best_systems(_t(spark, folder, "pv_daily"), _t(spark, folder, "pv_system"))


def suggest_names(spark: SparkSession, folder: str) -> DataFrame:
    """The likely meaning of every requested name that no record has exactly."""
    requests = _t(spark, folder, "pv_name_requests")
    missing = resolve_names(spark, folder).where("status = 'missing'").select("request_id")
    return _suggest_names(requests.join(missing, "request_id", "left_semi"),
                          {"country": _t(spark, folder, "pv_country"), "system": _t(spark, folder, "pv_system")})
