"""Allow and block decisions for URLs, shared between addresses of one page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorkit.llm.components import connected_components

#: Prefixes of hosts that serve the same pages as the host without them, and parameters that only track visits.
SAME_SITE = r"^(www|m)\."
TRACKING = r"(?<=[?&])(utm_[a-z]+|ref|fbclid|gclid)=[^&]*(&|$)"
CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?\burl\s*=\s*["']?([^"'\s>]+)"""
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host(url: Column) -> Column:
    """What follows ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), LETTERS, LETTERS.lower())


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def address(url: Column) -> Column:
    """Host, path and query: what two links to one address have in common. Null without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1)
    return F.when(F.contains(url, F.lit("://")), F.concat(host(url), rest))


def plain_address(place: Column) -> Column:
    """An address without host variants, tracking parameters, closing slash and ``.html``."""
    untracked = F.regexp_replace(F.regexp_replace(place, TRACKING, ""), r"[?&]$", "")
    return F.regexp_replace(F.regexp_replace(untracked, SAME_SITE, ""), r"(/|\.html)(?=$|\?)", "")


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``source, target`` urls of redirects and canonical links that pages declare."""
    targets = F.array(
        *(
            F.when(F.contains(F.lower(html), F.lit(word)), F.regexp_extract(html, pattern, 1))
            for word, pattern in (("canonical", CANONICAL), ("http-equiv", REFRESH))
        )
    )
    found = pages.select(F.col(url).alias("source"), F.explode(targets).alias("target")).where("target != ''")
    return found.select("source", resolve(F.col("source"), F.col("target")).alias("target"))


def resolve(page: Column, link: Column) -> Column:
    """The whole url of a link on a page, which may leave out the scheme, the host, the folder or all but a query."""
    site = F.regexp_extract(page, r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.regexp_extract(page, r"(?s)^.*?://[^/?#]*([^?#]*/)", 1)
    parts = F.split(F.concat(F.when(folder == "", "/").otherwise(folder), F.regexp_extract(link, r"^([^?#]*)", 1)), "/")
    # The first part is the empty one before the first slash, which no ".." leaves.
    walked = F.aggregate(
        parts,
        F.array().cast("array<string>"),
        lambda kept, part: F.when(part == ".", kept).when(part == "..", F.slice(kept, F.lit(1), F.greatest(F.size(kept) - 1, F.lit(1)))).otherwise(F.concat(kept, F.array(part))),
    )
    return (
        F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(F.startswith(link, F.lit("//")), F.concat(F.lit("http:"), link))
        .when(F.startswith(link, F.lit("/")), F.concat(site, link))
        .when(link.rlike(r"^[?#]"), F.concat(F.regexp_extract(page, r"(?s)^([^?#]*)", 1), link))
        .otherwise(F.concat(site, F.array_join(walked, "/"), F.regexp_extract(link, r"^[^?#]*(.*)", 1)))
    )


def match_rules(places: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the ``rule`` that decides each row of ``places`` (``host, path, ...``) and its ``action``.

    ``rules`` has ``host, path, action``. A rule fits its host and all
    subdomains where the path starts with the rule's. The longest wins; of
    equally long ones, one that allows. Rules are matched once per distinct
    host, so a frequent host costs no more than others.
    """
    labels = F.split("host", r"\.")
    ends = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    given = rules.select(
        F.col("host").alias("end"),
        F.struct(
            (F.length("host") + F.length("path")).alias("length"),
            (F.col("action") == "allow").alias("allows"),
            F.concat("host", "path").alias("rule"),
            F.col("path").alias("start"),
            "action",
        ).alias("fit"),
    )
    by_host = (
        places.select("host").distinct().select("host", F.explode(ends).alias("end")).join(given, "end")
        .groupBy("host").agg(F.sort_array(F.collect_set("fit"), asc=False).alias("fits"))
    )
    fitting = F.filter("fits", lambda fit: F.startswith(F.col("path"), fit["start"]))
    found = places.join(by_host, "host", "left").withColumn("fit", F.try_element_at(fitting, F.lit(1)))
    return found.select(*places.columns, F.col("fit.rule").alias("rule"), F.col("fit.action").alias("action"))


def judge_urls(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None, url: str = "url", html: str | None = "html") -> DataFrame:
    """Judge every page by its url: adds ``host, path, rule, verdict`` to the input's columns.

    A rule that fits the url decides. Other pages share the decision of
    their aliases: the addresses that redirects (``source, target``),
    declared canonical links and refreshes, and spelling variants of one
    address connect, directly or through others. Among aliases one allowed
    by a rule outweighs any that are blocked; with neither, a page is
    allowed. A null url, or one without ``://``, has an empty host and path
    and no aliases.
    """
    # The input's columns travel under numbered names, so that none can clash with those made here.
    given = {f"given_{i}": c for i, c in enumerate(pages.columns) if c not in ("host", "path", "rule", "verdict")}
    known = pages.select(address(F.col(url)).alias("place")).where("place is not null").distinct()
    links = known.select("place", plain_address(F.col("place")).alias("other"))
    moves = [table for table in (html and page_links(pages, url, html), redirects) if table is not None]
    for table in moves:
        ends = table.select(address(F.col("source")).alias("place"), address(F.col("target")).alias("other"))
        links = links.union(ends.dropna()).union(ends.dropna().select("other", plain_address(F.col("other"))))
    groups = connected_components(links.distinct(), "place", "other")
    places = groups.withColumns({"host": host(F.concat(F.lit("://"), "node")), "path": path(F.concat(F.lit("://"), "node"))})
    shared = (
        match_rules(places, rules)
        .groupBy("component")
        .agg(F.min("action").alias("shared"))  # "allow" sorts before "block"
        .where("shared is not null")
    )
    aliases = groups.join(shared, "component").select(F.col("node").alias("place"), "shared")
    urls = pages.select(
        *(F.col(c).alias(n) for n, c in given.items()),
        host(F.col(url)).alias("host"),
        path(F.col(url)).alias("path"),
        address(F.col(url)).alias("place"),
    )
    judged = urls.join(aliases, "place", "left")
    return match_rules(judged, rules).select(
        *(F.col(n).alias(c) for n, c in given.items()),
        *("host", "path", "rule"),
        F.coalesce("action", "shared", F.lit("allow")).alias("verdict"),
    )
