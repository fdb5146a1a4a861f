"""URL rules against a plain reading, and learnt verdicts on held-out addresses. All
addresses are made up for the test."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from rillet.llm import queries, url_filter

ODD = [None, "", "example.net/en/x", "HTTPS://Sub.EXAMPLE.net/en/a?b=1#c", "http://example.net/EN/", "http://badexample.net/en/", "ftp://net",
       "x://org/fr/://net/", "http://a.org/fr", "http://org/fr/", "http://example.com?/de/", "http://www.example.com/de/1", "http://", "http://é.net/ü#x",
       "http://a.net\n/x", "http://user@a.net:80/x"]


def _plain(url: str | None) -> tuple:
    host, path = "", ""
    if "://" in (url or ""):
        rest = url.split("://", 1)[1]
        host = re.match("[^/?#]*", rest)[0]
        path = re.match("[^?#]*", rest[len(host):])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    fits = [r for r in rules if f".{host}".endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/"):])]
    rule = max(fits, key=len, default=None)
    return host, path, rule, rules.get(rule)


def test_rules_decide_first(spark, tmp_path):
    spark.createDataFrame(list(enumerate(ODD)), "page_id long, url string").write.parquet(str(tmp_path / "pages.parquet"))
    got = {r.page_id: r for r in queries.judged_urls(spark, str(tmp_path)).collect()}
    assert len(got) == len(ODD)
    for i, url in enumerate(ODD):
        host, path, rule, verdict = _plain(url)
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule), url
        assert got[i].verdict == verdict or rule is None and got[i].verdict in ("allow", "block")


def test_trees_on_held_out_addresses(spark):
    rng = random.Random(6)
    rows = []
    for i in range(1500):
        junk = i % 3 == 0
        path = "".join(rng.choice("0123456789abcdef") for _ in range(40)) + f"?id={i}&s=1" if junk else rng.choice(["news", "about", "team"])
        rows.append((i, f"https://site{rng.randrange(400)}.example/{path}", int(junk)))
    df = spark.createDataFrame(rows, "page_id long, url string, label int")
    score = url_filter.trained_filter(df.where("page_id % 5 > 0"))
    clashing = df.where("page_id % 5 = 0").withColumns({"features": F.lit("x"), "suffix1": F.lit("y"), "host": F.lit("z"), "a.b": F.lit(1)})
    got = score(clashing).collect()
    assert len(got) == 300 and got[0].features == "x" and got[0]["a.b"] == 1
    assert sum((r.block_score >= 0.5) == bool(r.label) for r in got) > 0.95 * len(got)


def test_labels_of_one_kind_or_none(spark):
    urls = spark.createDataFrame([("http://a.example/", 1), (None, 1), ("b", None)], "url string, label int")
    assert {r.block_score for r in url_filter.trained_filter(urls)(urls).collect()} == {1.0}
    assert {r.block_score for r in url_filter.trained_filter(urls.limit(0))(urls).collect()} == {0.0}
    assert url_filter.trained_filter(urls)(urls.limit(0)).count() == 0
