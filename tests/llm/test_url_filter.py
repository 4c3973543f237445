from pyspark.sql import functions as F

from mirrorkit.llm.url_filter import judge_urls, resolve

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def verdicts(spark, pages, redirects=None):
    table = spark.createDataFrame([(i, *p) for i, p in enumerate(pages)], "page_id int, url string, html string")
    table = table.selectExpr("*", "'x' as host", "1 as place", "2 as action", "3 as rule")
    rules = spark.createDataFrame(RULES, "host string, path string, action string")
    moves = redirects and spark.createDataFrame(redirects, "source string, target string")
    return [(r.host, r.path, r.rule, r.verdict) for r in judge_urls(table, rules, moves).orderBy("page_id").collect()]


def test_the_longest_rule_decides(spark):
    urls = ["http://WWW.Example.NET/en/1?q#f", "http://example.net/EN/1", "http://examplenet/", "ftp://a.net", "http://example.com/de/?x"]
    urls += ["http://example.com?u=http://b.net/", "http://b.org/fr/", None, "", "example.net/en/", "x://y://z.net/"]
    assert verdicts(spark, [(u, None) for u in urls]) == [
        ("www.example.net", "/en/1", "example.net/en/", "allow"),
        ("example.net", "/EN/1", "net/", "block"),
        ("examplenet", "/", None, "allow"),
        ("a.net", "", None, "allow"),
        ("example.com", "/de/", "example.com/de/", "block"),
        ("example.com", "", None, "allow"),
        ("b.org", "/fr/", "org/fr/", "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("y:", "//z.net/", None, "allow"),
    ]


def test_aliases_share_decisions(spark):
    pages = [
        ("http://a.com/1", "<link href='http://bad.net/1' rel=canonical>"),
        ("https://www.a.com/1/?utm_source=x", None),
        ("http://b.com/moved", None),
        ("http://c.com/", '<META http-equiv="refresh" content="0; url=/next.html">'),
        ("http://d.com/", "<link rel='canonical' href='//bad.net/2'>"),
        ("http://e.com/", "<link rel='stylesheet' href='http://bad.net/3'>"),
        ("http://bad.net/4", None),
    ]
    moves = [("http://b.com/moved", "http://b.com/2"), ("http://b.com/2", "http://bad.net/1"), ("http://c.com/next", "http://bad.net/9")]
    moves += [("http://d.com/", "http://good.org/fr/2"), ("http://bad.net/4", "http://good.org/fr/2"), (None, "http://bad.net/1")]
    assert [v[-1] for v in verdicts(spark, pages, moves)] == ["block", "block", "block", "block", "allow", "allow", "block"]


def test_links_relative_to_their_page(spark):
    page = "http://a.com/x/y/page?q=1#top"
    links = {
        "next.html": "http://a.com/x/y/next.html", "?id=2": "http://a.com/x/y/page?id=2", "../a": "http://a.com/x/a",
        "./b/../c?d=../e": "http://a.com/x/y/c?d=../e", "../../../../z": "http://a.com/z", "/r": "http://a.com/r",
        "//b.com/s": "http://b.com/s", "https://c.com/t": "https://c.com/t", "mailto:x@y": "mailto:x@y", "#end": "http://a.com/x/y/page#end",
    }
    rows = spark.createDataFrame([(page, link) for link in links] + [("http://a.com", "n")], "page string, link string")
    found = {r["link"]: r["url"] for r in rows.select("link", resolve(F.col("page"), F.col("link")).alias("url")).collect()}
    assert found == links | {"n": "http://a.com/n"}
    pages = [("http://a.com/x/1", "<link rel=canonical href='../bad'>"), ("http://a.com/ok", None)]
    assert [v[-1] for v in verdicts(spark, pages, [("http://a.com/bad", "http://bad.net/")])] == ["block", "allow"]


def test_no_pages(spark):
    assert verdicts(spark, []) == []
