import re

import numpy as np
from pyspark.sql import functions as F

from lakeshore.llm import url_filter as urls


def plain(url):
    """Host, path, rule and its verdict by string search."""
    if not url or "://" not in url:
        return "", "", None, None
    rest = url.split("://", 1)[1]
    host = re.split(r"[/?#]", rest, maxsplit=1)[0]
    path = re.split(r"[?#]", rest[len(host):], maxsplit=1)[0]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [r for r in urls.CORPUS_RULES if ("." + host).endswith("." + r.host) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best and best.verdict


def test_rules_and_parts(spark):
    addresses = [None, "", "no scheme", "http://A.Example.NET/en/x?y#z", "http://example.net/en", "https://example.net/EN/", "x://net?/a", "x://net/",
                 "http://sub.example.com/de/", "http://badexample.com/de/", "http://a.org/fr/1://b/c", "http://a.org#/fr/", "http://a.org/fr", "//net/",
                 "http://É.Org/fr/\nx", "http://internet/", "://net/a"]
    pages = spark.createDataFrame([(i, u, None, "clash") for i, u in enumerate(addresses)] + [(3, addresses[3], "", "")],
                                  "page_id long, url string, html string, verdict string")
    got = urls.judge_urls(pages).collect()
    assert len(got) == len(addresses) + 1
    for r in got:
        host, path, rule, verdict = plain(addresses[r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict in (("allow", "block") if verdict is None else (verdict,))
    assert {r.verdict for r in got if not r.host} == {"allow"}
    assert urls.judge_urls(pages.where(F.lit(False))).count() == 0


def test_spread_matches_a_dense_solution(spark):
    rng = np.random.default_rng(3)
    n = 12
    moves = rng.random((n, n)) * (rng.random((n, n)) < 0.3)
    np.fill_diagonal(moves, 0)
    moves /= np.maximum(moves.sum(1, keepdims=True), 1e-12)
    marked, whole = rng.integers(0, 3, n).astype(float), np.full(n, 3.0)
    links = spark.createDataFrame([(f"h{i}", f"h{j}", float(moves[i, j])) for i in range(n) for j in range(n) if moves[i, j]], "source string, target string, share double")
    seeds = spark.createDataFrame([(f"h{i}", float(marked[i]), 3.0) for i in range(n)], "host string, marked double, whole double")
    got = {r.host: (r.marked, r.whole) for r in urls.spread(seeds, links, damping=0.5, tolerance=1e-4).collect()}
    want = [0.5 * np.linalg.solve(np.eye(n) - 0.5 * moves.T, v) for v in (marked, whole)]
    for i in range(n):
        np.testing.assert_allclose(got[f"h{i}"], [w[i] for w in want], atol=5e-3)


def test_hosts_that_link_to_blocked_ones_are_blocked(spark):
    """Made-up pages: one host lives from links to blocked hosts, one from those of a trusted host."""
    link = lambda *to: "".join(f'<a class="x" href="{t}">.</a>' for t in to)
    pages = [(1, "http://farm.com/a", link("http://bad.net/", "//worse.net/x", "/here")), (2, "http://bad.net/", ""), (3, "http://worse.net/", ""),
             *((i, "http://bad.net/p", None) for i in range(10, 30)), (4, "http://good.org/fr/", link("http://friend.com/")), (5, "http://friend.com/", "")]
    verdicts = {r.host: r.verdict for r in urls.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), margin=0.3).collect()}
    assert verdicts == {"farm.com": "block", "bad.net": "block", "worse.net": "block", "good.org": "allow", "friend.com": "allow"}


def test_verdicts_do_not_depend_on_unrelated_pages(spark):
    """Made-up pages: two links lead from one host to a large blocked one, beside many pages without links."""
    page = lambda host, to: (0, f"http://{host}/", f'<a href="http://{to}/">.</a>')
    pages = spark.createDataFrame([page("far.com", "near.com"), page("near.com", "bad.net")], "page_id long, url string, html string")
    many = lambda n, host: spark.range(n).selectExpr("id", f"'http://{host}/' as url", "'' as html")
    pages = pages.union(many(1000, "bad.net"))
    for others in (0, 100_000):
        verdicts = {r.host: r.verdict for r in urls.host_verdicts(pages.union(many(others, "other.com"))).collect()}
        assert verdicts == {"far.com": "block", "near.com": "block", "bad.net": "block"} | ({"other.com": "allow"} if others else {})
