"""Column expressions over page URLs: query parameters, endpoints and page kinds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Page kind of each site endpoint; any other endpoint is 'other'.
ENDPOINT_KINDS = [
    ("ladder.jsp", "ranking"),
    ("display.jsp", "specs"),
    ("listmap.jsp", "map"),
    ("list.jsp", "daily"),
    ("aggregate.jsp", "period"),
]

LIST_KINDS = ["ranking", "daily", "period"]
# Lists whose pages hold a table of generation.
GENERATION_KINDS = ["daily", "period"]


def endpoint(url: Column) -> Column:
    """Path after scheme and host, without query string or fragment."""
    return F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)?/?([^?#]*)", 1)


def page_kind(url: Column) -> Column:
    kinds = F.create_map(*[F.lit(text) for pair in ENDPOINT_KINDS for text in pair])
    return F.coalesce(F.try_element_at(kinds, endpoint(url)), F.lit("other"))


def query_param(url: Column, name: str) -> Column:
    """Raw value of the first query parameter with exactly this name, else NULL."""
    pattern = rf"[?&]{name}=([^&#]*)"
    return F.when(url.rlike(pattern), F.regexp_extract(url, pattern, 1))


def int_param(url: Column, name: str) -> Column:
    """Query parameter read as a BIGINT (NULL when absent or not a whole number)."""
    return query_param(url, name).try_cast("bigint")


def has_param(url: Column, name: str) -> Column:
    return url.rlike(rf"[?&]{name}=") | url.rlike(rf"[?&]{name}(&|#|$)")


def digits_after(text: Column, marker: str) -> Column:
    """Digits right after the first occurrence of `marker`, as BIGINT; NULL if none."""
    pattern = marker.replace("?", r"\?") + r"(\d+)"
    return F.when(text.rlike(pattern), F.regexp_extract(text, pattern, 1)).try_cast("bigint")


def url_base(url: Column) -> Column:
    """The url up to but excluding its first '?'."""
    return F.substring_index(url, "?", 1)
