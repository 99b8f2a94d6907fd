"""Page extraction: countries, listed systems, specifications, locations and output rows.

Every extractor is a narrow projection or explode over latest pages; the only
shuffles are the joins that attach list context from chain assembly. Output rows
are exploded after that join, from the table cells of each page, which were read
from its HTML before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.functions import html as H
from sunledger.functions.urls import digits_after, has_param
from sunledger.operators.chains import next_url_of
from sunledger.operators.pages import successful_fetches

SPEC_FIELDS = [
    "number_of_panels",
    "panel_max_power",
    "size",
    "panel_brand",
    "orientation",
    "number_of_inverters",
    "inverter_brand",
    "inverter_size",
    "post_code",
    "installation_date",
    "shading",
    "tilt",
    "comments",
]

DAILY_CELLS = [
    "date",
    "generated",
    "efficiency",
    "exported",
    "peak_power",
    "peak_time",
    "conditions",
    "temperature",
    "comments",
]

PERIOD_CELLS = [
    "period",
    "generated",
    "efficiency",
    "exported",
    "fit_credit",
    "low",
    "high",
    "average",
    "comments",
]


def extract_countries(latest: DataFrame) -> DataFrame:
    """(sid, name) from every first ranking page that has at least one ranking row.

    name is the cleaned first text node of the fourth cell of the first ranking
    row, or 'country_<sid>' when that is empty or missing.
    """
    first = latest.filter((F.col("kind") == "ranking") & ~has_param(F.col("url"), "p"))
    rows = H.ranking_rows(F.col("html"))
    sid = digits_after(F.col("url"), "country=")
    name = H.cell_text(H.cells_of(F.get(rows, 0)), 4)
    return (
        first.select(sid.alias("sid"), rows.alias("_rows"), name.alias("_name"))
        .filter(F.size("_rows") > 0)
        .select("sid", F.coalesce("_name", F.concat(F.lit("country_"), F.col("sid").cast("string"))).alias("name"))
    )


def country_names(stored: DataFrame, extracted: DataFrame) -> DataFrame:
    """Country names per sid: stored names, replaced by extracted ones where present."""
    both = stored.select("sid", "name", F.lit(0).alias("_pri")).unionByName(
        extracted.select("sid", "name", F.lit(1).alias("_pri"))
    )
    return both.groupBy("sid").agg(F.max_by("name", "_pri").alias("name"))


def ranking_listings(latest: DataFrame, legacy: bool = False) -> DataFrame:
    """Every ranking row of every latest ranking page with the fields of its first link.

    Columns url, row_pos, sid, id, name and row_country (the fourth cell's text).
    `legacy=True` reads id as the digits after the first 'id=' anywhere in the
    raw href, which also matches inside 'sid=', as earlier loads read it.
    """
    ranking = latest.filter(F.col("kind") == "ranking")
    exploded = ranking.select(
        "url", "fetched_at", F.posexplode(H.ranking_rows(F.col("html"))).alias("row_pos", "row")
    )
    anchor = F.regexp_extract(F.col("row"), H.ANCHOR, 0)
    anchor = F.when(F.col("row").rlike(H.ANCHOR), anchor)
    raw_href = H.attr_value(anchor, H.HREF_ATTR)
    href = H.decode_entities(raw_href)
    sid = digits_after(href, "sid=")
    if legacy:
        id_ = digits_after(raw_href, "id=")
    else:
        id_ = F.when(href.rlike(r"[?&]id=\d"), F.regexp_extract(href, r"[?&]id=(\d+)", 1)).try_cast("bigint")
    return exploded.select(
        "url",
        "fetched_at",
        F.col("row_pos").cast("int").alias("row_pos"),
        sid.alias("sid"),
        id_.alias("id"),
        H.clean_text(H.first_text(H.inner_html(anchor))).alias("name"),
        F.get(H.cell_texts(F.col("row")), 3).alias("row_country"),
    )


def extract_systems(latest: DataFrame, chain_pages: DataFrame, names: DataFrame,
                    legacy: bool = False) -> DataFrame:
    """Systems listed on complete ranking chains whose row country is the chain's country.

    `names` maps country sid to name (see `country_names`). Rows whose link has no
    'sid=' are dropped.
    """
    listings = ranking_listings(latest, legacy=legacy).filter(F.col("sid").isNotNull())
    pages = chain_pages.filter((F.col("kind") == "ranking") & F.col("complete")).select(
        "url", "page_no", "country_sid"
    )
    named = pages.join(names.withColumnRenamed("sid", "country_sid")
                       .withColumnRenamed("name", "_country"), "country_sid")
    joined = listings.join(named, "url")
    same_country = _folded(F.col("row_country")) == _folded(F.col("_country"))
    return joined.filter(same_country).select(
        "country_sid", "sid", "id", "name", "url", "page_no", "row_pos", "fetched_at"
    )


def _folded(c: Column) -> Column:
    return F.lower(H.trim_unicode(c))


def _url_sid(url: Column) -> Column:
    return digits_after(url, "sid=")


def extract_system_specs(latest: DataFrame) -> DataFrame:
    """The thirteen specification values of every latest specs page, as text.

    Values are the value attributes of <input> tags in the second cell of the
    rows of the page's first table, in document order; pages with fewer than 13
    give no row.
    """
    specs = latest.filter(F.col("kind") == "specs")
    table = F.regexp_extract(F.col("html"), H.FIRST_TABLE, 1)
    values = F.flatten(
        F.transform(
            H.rows_of(table),
            lambda r: F.coalesce(H.input_values(F.get(H.cells_of(r), 1)), F.array().cast("array<string>")),
        )
    )
    staged = specs.select(_url_sid(F.col("url")).alias("sid"), "fetched_at", values.alias("_v"))
    return staged.filter(F.size("_v") >= 13).select(
        "sid", *[F.get("_v", i).alias(name) for i, name in enumerate(SPEC_FIELDS)], "fetched_at"
    )


CENTER = r"center\s*:\s*\[\s*([-+]?(?:\d+(?:\.\d*)?|\.\d+))\s*,\s*([-+]?(?:\d+(?:\.\d*)?|\.\d+))\s*\]"


def extract_system_locations(latest: DataFrame) -> DataFrame:
    """Map centre (latitude, longitude) of every latest map page that has one."""
    maps = latest.filter(F.col("kind") == "map")
    script = F.get(
        F.filter(H.extract_all(F.col("html"), H.SCRIPT),
                 lambda s: F.contains(H.inner_html(s), F.lit("var mymap = L.map"))),
        0,
    )
    found = script.rlike(CENTER)
    lat = F.when(found, F.regexp_extract(script, CENTER, 1)).try_cast("double")
    lon = F.when(found, F.regexp_extract(script, CENTER, 2)).try_cast("double")
    return (
        maps.select(_url_sid(F.col("url")).alias("sid"), lat.alias("latitude"),
                    lon.alias("longitude"), "fetched_at", found.alias("_found"))
        .filter(F.col("_found") & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .drop("_found")
    )


def read_generation_lists(pages: DataFrame, kinds: list[str]) -> DataFrame:
    """Every successful fetch of a generation list with its Next link and table cells in place of its HTML.

    Write the result before using it: then each page is parsed once, however many
    filters and columns are taken from its cells.
    """
    return successful_fetches(pages, kinds).select(
        "url", "fetch_id", "fetched_at", next_url_of(F.col("url"), F.col("html")).alias("next_url"),
        H.output_cells(F.col("html")).alias("cells"))


DAILY_ROW_COLUMNS = ["sid", "id", "chain_url", "complete", "url", "page_no", "row_pos", "fetched_at", *DAILY_CELLS]
PERIOD_ROW_COLUMNS = ["sid", "id", "grain", "chain_url", "complete", "url", "page_no", "row_pos", "fetched_at",
                      *PERIOD_CELLS]


def _generation_rows(latest: DataFrame, chain_pages: DataFrame, kind: str, names: list[str]) -> DataFrame:
    """The table rows of each page of every chain of a kind; `latest` has the cells of the latest fetch of every url."""
    listed = chain_pages.filter(F.col("kind") == kind).join(latest.select("url", "cells"), "url")
    rows = listed.select(*[c for c in listed.columns if c != "cells"], F.posexplode("cells").alias("row_pos", "_cells"))
    return rows.withColumns({name: F.get("_cells", F.lit(i)) for i, name in enumerate(names)})


def extract_daily_rows(latest: DataFrame, chain_pages: DataFrame) -> DataFrame:
    """Raw rows of every page of every daily chain, complete or not."""
    return _generation_rows(latest, chain_pages, "daily", DAILY_CELLS).select(*DAILY_ROW_COLUMNS)


def extract_period_rows(latest: DataFrame, chain_pages: DataFrame) -> DataFrame:
    """Raw rows of every page of every weekly, monthly and yearly chain, tagged by grain."""
    return _generation_rows(latest, chain_pages, "period", PERIOD_CELLS).select(*PERIOD_ROW_COLUMNS)
