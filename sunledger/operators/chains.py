"""Paged lists: Next links, chain assembly and broken-chain reports.

A list (a country ranking, a system's daily output or one of its period
outputs) is spread over pages linked by a 'Next' anchor. Each page only knows
its successor, so putting pages in order is a list-ranking problem over a
functional graph (every page has at most one successor). It is solved with
pointer doubling: round k extends every chain by 2^k pages by joining the known
chain prefix with a table of 2^k-step jumps, and squares the jump table. A chain
of L pages needs about log2(L) rounds of two shuffle joins, instead of one
round per page, and no chain is ever collected into one task. Every round is
checkpointed to the shared folder, which keeps the plan small and lets a lost
executor recompute only the current round.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunledger.functions.html import first_anchor_with_text, href_of
from sunledger.functions.urls import LIST_KINDS, has_param, int_param, query_param, url_base
from sunledger.operators.pages import latest_pages
from sunledger.session import cut_lineage


def next_page_links(latest: DataFrame) -> DataFrame:
    """(url, next_url) for every latest list page.

    next_url is the page url up to its first '?' followed by the decoded href of
    the first <a> whose text contains 'Next' (case-sensitive); NULL without one.
    """
    lists = latest.filter(F.col("kind").isin(LIST_KINDS))
    return lists.select("url", next_url_of(F.col("url"), F.col("html")).alias("next_url"))


def next_url_of(url, html):
    return F.concat(url_base(url), href_of(first_anchor_with_text(html, "Next")))


@dataclass
class Chains:
    """Result of chain assembly.

    pages: one row per (chain_url, url) with page_no and context.
    chains: one row per chain with its length, completeness and break.
    """

    pages: DataFrame
    chains: DataFrame


def list_nodes(pages: DataFrame, kinds: list[str]) -> DataFrame:
    """Latest list pages as (url, kind, fetched_at, next_url).

    The Next link is read from every fetch before the latest-per-url reduction,
    so page HTML never enters the shuffle of chain assembly.
    """
    latest = latest_pages(pages, kinds=kinds, with_html=False,
                          derived={"next_url": next_url_of(F.col("url"), F.col("html"))})
    return latest.select("url", "kind", "fetched_at", "next_url")


def assemble_page_chains(pages: DataFrame, kinds: list[str] = LIST_KINDS) -> Chains:
    """Follow Next links from every first page (a list url without a 'p' parameter).

    A chain ends at a page without a Next link (complete), at a link to a url that
    has no latest page (missing) or at a link back into the chain (cycle); the
    repeated page is not listed twice. Chains of any length are followed. A link
    never leads to a list of another kind, so `kinds` may leave out lists unseen.
    """
    return assemble_from_nodes(list_nodes(pages, kinds))


def assemble_from_nodes(nodes: DataFrame) -> Chains:
    """Chain assembly over latest list pages given as (url, kind, fetched_at, next_url).

    Only chains that are still growing take part in a round: a chain whose path
    ended, or that revisited a page, is set aside as soon as that is known.
    """
    nodes = cut_lineage(nodes)
    known = nodes.select(F.col("url").alias("next_url"), F.lit(True).alias("_exists"))
    step = (
        nodes.select("url", "next_url")
        .join(known, "next_url", "left")
        .filter(F.col("_exists"))
        .select(F.col("url").alias("u"), F.col("next_url").alias("v"))
    )
    starts = nodes.filter(~has_param(F.col("url"), "p")).select(
        F.col("url").alias("chain_url"), F.col("url").alias("u"), F.lit(0).cast("bigint").alias("d")
    )

    active, jump = _split_round(cut_lineage(_tagged(_mark(starts, 1), step)))[0:2]
    finished = []
    span = 1
    while True:
        # Positions [span, 2*span) are the known prefix [0, span) moved by one jump;
        # the jump table is squared in the same pass. Several rounds share one write.
        done = []
        for _ in range(ROUNDS_PER_WRITE):
            moved = active.join(jump, "u").select(
                "chain_url", F.col("v").alias("u"), (F.col("d") + F.lit(span)).alias("d")
            )
            two = jump.alias("a").join(jump.alias("b"), F.col("a.v") == F.col("b.u"))
            jump = two.select(F.col("a.u").alias("u"), F.col("b.v").alias("v"))
            span *= 2
            grown = _mark(active.unionByName(moved), span)
            active = grown.filter(~F.col("_done")).drop("_done")
            done.append(grown.filter(F.col("_done")))
        settled = done[0]
        for part in done[1:]:
            settled = settled.unionByName(part)
        written = cut_lineage(_tagged(active.withColumn("_done", F.lit(False)).unionByName(settled), jump))
        active, jump, settled = _split_round(written)
        finished.append(settled)
        if active.isEmpty():
            break

    prefix = finished[0]
    for part in finished[1:]:
        prefix = prefix.unionByName(part)

    # Cut every chain before the first page that repeats an earlier one.
    first_seen = Window.partitionBy("chain_url", "u")
    marked = prefix.withColumn("_first", F.min("d").over(first_seen))
    cut_at = (
        marked.filter(F.col("d") > F.col("_first"))
        .groupBy("chain_url")
        .agg(F.min("d").alias("_cut"))
    )
    kept = (
        prefix.join(cut_at, "chain_url", "left")
        .filter(F.col("_cut").isNull() | (F.col("d") < F.col("_cut")))
        .withColumn("_cycle", F.col("_cut").isNotNull())
        .drop("_cut")
    )
    with_nodes = kept.join(nodes.withColumnRenamed("url", "u"), "u")

    ends = with_nodes.groupBy("chain_url").agg(
        F.count("*").cast("int").alias("pages"),
        F.max_by(F.col("next_url"), F.col("d")).alias("last_next"),
        F.first("_cycle").alias("_cycle"),
    )
    reason = (
        F.when(F.col("_cycle"), F.lit("cycle"))
        .when(F.col("last_next").isNotNull(), F.lit("missing"))
    )
    chain_url = F.col("chain_url")
    chains = ends.select(
        "chain_url",
        "pages",
        reason.alias("reason"),
        F.when(reason.isNotNull(), F.col("last_next")).alias("missing_url"),
        reason.isNull().alias("complete"),
    )
    chains = chains.join(
        nodes.select(F.col("url").alias("chain_url"), F.col("kind")), "chain_url"
    ).select(
        "chain_url",
        "kind",
        int_param(chain_url, "country").alias("country_sid"),
        int_param(chain_url, "sid").alias("sid"),
        int_param(chain_url, "id").alias("id"),
        query_param(chain_url, "t").alias("grain"),
        "pages",
        "reason",
        "missing_url",
        "complete",
    )
    chains = cut_lineage(chains)

    page_rows = with_nodes.join(
        chains.select("chain_url", "country_sid", "sid", "id", "grain", "complete"), "chain_url"
    ).select(
        "chain_url",
        F.col("u").alias("url"),
        F.col("d").cast("int").alias("page_no"),
        "kind",
        "country_sid",
        "sid",
        "id",
        "grain",
        "fetched_at",
        "complete",
    )
    return Chains(pages=page_rows, chains=chains)


ROUNDS_PER_WRITE = 2


def _mark(prefix: DataFrame, span: int) -> DataFrame:
    """Flag chains that are finished once positions [0, span) are known.

    A chain is finished when it has no page at position span - 1 (its path ended)
    or when a page repeats (it entered a cycle); otherwise it keeps growing. Both
    facts come from aggregates keyed finer than or equal to the chain (with
    map-side combining) joined back on chain_url, so a very long chain is never
    held by one task the way a window over the chain would hold it.
    """
    per_page = prefix.groupBy("chain_url", "u").agg(
        F.count(F.lit(1)).alias("_n"), F.max((F.col("d") == F.lit(span - 1)).cast("int")).alias("_tail")
    )
    growing = per_page.groupBy("chain_url").agg(
        ((F.max("_tail") == 1) & (F.max("_n") == 1)).alias("_grows")
    )
    return prefix.join(growing, "chain_url").select("chain_url", "u", "d", (~F.col("_grows")).alias("_done"))


def _tagged(prefix: DataFrame, jump: DataFrame) -> DataFrame:
    """Prefix rows (chain_url, u, d, _done) and jump rows (u, v) in one frame, written together."""
    p = prefix.select(
        F.when(F.col("_done"), F.lit("done")).otherwise(F.lit("active")).alias("_t"),
        "chain_url", "u", F.col("d").cast("bigint").alias("d"), F.lit(None).cast("string").alias("v"),
    )
    j = jump.select(F.lit("jump").alias("_t"), F.lit(None).cast("string").alias("chain_url"), "u",
                    F.lit(None).cast("bigint").alias("d"), "v")
    return p.unionByName(j)


def _split_round(both: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    active = both.filter(F.col("_t") == "active").select("chain_url", "u", "d")
    jump = both.filter(F.col("_t") == "jump").select("u", "v")
    done = both.filter(F.col("_t") == "done").select("chain_url", "u", "d")
    return active, jump, done


def incomplete_chains(chains: Chains) -> DataFrame:
    """Chains whose pages were not all fetched: reason 'missing' or 'cycle'."""
    return chains.chains.filter(~F.col("complete")).select(
        "chain_url", "kind", "sid", "country_sid", "pages", "reason", "missing_url"
    )
