"""Chain assembly against a plain Python walk, on pages built here (all made up)."""

import datetime as dt

from sunledger.operators.chains import assemble_page_chains, incomplete_chains
from sunledger.schemas import PAGES

BASE = "https://pv.example/list.jsp"


def page(fetch_id, url, next_href=None, status=200, minute=0):
    link = f'<p><a href="{next_href}">Next &raquo;</a></p>' if next_href else "<p>&laquo; Previous</p>"
    html = f'<table id="tb"><tr><th>t</th></tr><tr><th>h</th></tr></table>{link}'
    return (fetch_id, url, dt.datetime(2026, 6, 1) + dt.timedelta(minutes=minute), status, html)


def q(sid, p=None):
    return f"?id={sid}&amp;sid={sid}" + (f"&amp;p={p}" if p is not None else "")


def url(sid, p=None):
    return f"{BASE}?id={sid}&sid={sid}" + (f"&p={p}" if p is not None else "")


def build_pages():
    rows, fid = [], 0

    def add(u, nxt=None, status=200):
        nonlocal fid
        fid += 1
        rows.append(page(fid, u, nxt, status, minute=fid))

    # A long complete chain (more pages than several doubling rounds cover).
    for p in range(0, 300):
        add(url(1, p or None), q(1, p + 1) if p < 299 else None)
    # A chain whose third page is missing.
    add(url(2), q(2, 1))
    add(url(2, 1), q(2, 2))
    # A chain that links back to its second page.
    add(url(3), q(3, 1))
    add(url(3, 1), q(3, 2))
    add(url(3, 2), q(3, 1))
    # A page linking to itself.
    add(url(4), q(4))
    # A failed fetch after a good one does not replace it; a later good one does.
    add(url(5), q(5, 1))
    add(url(5, 1), None, status=503)
    add(url(5, 1), None)
    # A single page without a Next link.
    add(url(6))
    return rows


def walk(rows):
    latest = {}
    for fid, u, at, status, html in rows:
        if status == 200 and (u not in latest or (at, fid) > latest[u][0]):
            latest[u] = ((at, fid), html)
    nxt = {}
    for u, (_, html) in latest.items():
        if "Next" in html:
            href = html.split('href="')[1].split('"')[0].replace("&amp;", "&")
            nxt[u] = u.split("?")[0] + href
        else:
            nxt[u] = None
    pages, chains = set(), {}
    for s in latest:
        if "&p=" in s:
            continue
        path = [s]
        while True:
            n = nxt[path[-1]]
            if n is None:
                reason = None
                break
            if n not in latest:
                reason = "missing"
                break
            if n in path:
                reason = "cycle"
                break
            path.append(n)
        pages |= {(s, u, i) for i, u in enumerate(path)}
        chains[s] = (len(path), reason)
    return pages, chains


def test_chains_match_a_plain_walk(spark):
    rows = build_pages()
    df = spark.createDataFrame(rows, PAGES)
    result = assemble_page_chains(df)
    got_pages = {(r.chain_url, r.url, r.page_no) for r in result.pages.collect()}
    got_chains = {r.chain_url: (r.pages, r.reason) for r in result.chains.collect()}
    want_pages, want_chains = walk(rows)
    assert got_pages == want_pages
    assert got_chains == want_chains
    assert got_chains[url(1)] == (300, None)
    assert got_chains[url(3)] == (3, "cycle")
    broken = {r.chain_url: r.reason for r in incomplete_chains(result).collect()}
    assert broken == {url(2): "missing", url(3): "cycle", url(4): "cycle"}
    complete = {r.url: r.complete for r in result.pages.collect() if r.chain_url == url(5)}
    assert complete == {url(5): True, url(5, 1): True}
