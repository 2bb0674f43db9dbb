"""URL filter: host and path rules, with decisions carried over redirects and canonical links.

A page that redirects to a blocked address, or names one as its canonical address, is the same page under another name.  Such
links join addresses into groups; a block on one of them holds for all that no rule names, unless a rule
allows one of the group.

DataFrame functions do all the work.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.llm.components import components
from playlake.llm.storage import stored

ALLOW, BLOCK = "allow", "block"
#: Query parameters that say where a visitor came from, not which page is meant.
TRACKING = r"(?i)^(utm_[a-z_]+|gclid|fbclid|msclkid|ref)="


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """What lies between the first :// and the next /, ? or #, with A-Z in lower case; empty without ://."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ? or #; empty without ://."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def address(url: Column) -> Column:
    """The page that a URL means: host, path and query, without scheme, fragment and tracking parameters; null without a host."""
    query = F.regexp_extract(url, r"(?s)^.*?://[^?#]*\?([^#]*)", 1)
    asked = F.array_join(F.filter(F.split(query, "&"), lambda part: ~part.rlike(TRACKING) & (part != "")), "&")
    page = F.concat(url_host(url), F.when(url_path(url) == "", "/").otherwise(url_path(url)), F.when(asked != "", F.concat(F.lit("?"), asked)).otherwise(""))
    return F.when(url_host(url) != "", page)


def matching_rule(rules: Sequence[tuple[str, str]], host: Column, path: Column) -> Column:
    """rule and verdict of the longest rule that fits, null if none does.

    A rule is a host, a slash and the beginning of a path.  It fits the host and its subdomains.
    Every rule is a comparison for each page, so this is for lists kept by hand.
    """
    fits = []
    for rule, verdict in rules:
        at, slash, below = rule.partition("/")
        fit = F.concat(F.lit("."), host).endswith(f".{at}") & path.startswith(slash + below)
        fits.append(F.when(fit, F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.array_max(F.array(*fits))


def declared_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """a and b: the URL of each page, and the one that it redirects to or names as canonical.

    Reads ``<link rel="canonical">`` and ``<meta http-equiv="refresh">``.  An address without a host is resolved against the page's.
    """
    value = r"""\s*=\s*("[^"]*"|'[^']*'|[^\s>"']+)"""

    def attribute(tag: Column, name: str) -> Column:
        return F.btrim(F.regexp_extract(tag, rf"(?is)\s{name}{value}", 1), F.lit("\"' \t\r\n"))

    canonical = lambda tag: F.when(tag.rlike(r"(?i)^<link") & F.lower(attribute(tag, "rel")).eqNullSafe("canonical"), attribute(tag, "href"))
    refresh = lambda tag: F.when(tag.rlike(r"(?i)^<meta") & F.lower(attribute(tag, "http-equiv")).eqNullSafe("refresh"),
                                 F.btrim(F.regexp_extract(attribute(tag, "content"), r"(?is)^[\d.\s]*[;,]?\s*url\s*=\s*(.*)$", 1), F.lit("\"' ")))
    declaring = pages.where(F.col(html).rlike(r"(?i)canonical|http-equiv") & F.contains(F.col(url), F.lit("://")))
    tags = declaring.select(F.col(url).alias("a"), F.explode(F.regexp_extract_all(html, F.lit(r"(?is)<(?:link|meta)\s[^>]*>"), F.lit(0))).alias("tag"))
    links = tags.select("a", F.coalesce(canonical(F.col("tag")), refresh(F.col("tag"))).alias("to")).where("to != ''")
    to, a = F.col("to"), F.col("a")
    site = F.concat(F.lit("http://"), url_host(a))
    folder = F.regexp_replace(url_path(a), r"[^/]*$", "")
    whole = (F.when(to.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), to).when(to.startswith("//"), F.concat(F.lit("http:"), to))
             .when(to.startswith("/"), F.concat(site, to)).otherwise(F.concat(site, F.when(folder == "", "/").otherwise(folder), to)))
    return links.select("a", whole.alias("b"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], redirects: DataFrame | None = None, url: str = "url", html: str = "html") -> DataFrame:
    """``pages`` with host, path, rule and verdict (allow or block), without the html.

    ``rules`` are pairs such as ``("example.com/en/", "block")``; the longest that fits decides.  A page that no rule names is blocked if a
    page of its group is blocked and none is allowed by a rule; else it is allowed.  Groups come from links that the pages
    declare and from ``redirects`` (columns a and b, URLs), if given.  URLs that are null or without :// are in no group.
    Columns named host, path, rule or verdict are replaced; repeated rows stay.
    """
    links = declared_links(pages, url, html)
    if redirects is not None:
        links = links.unionByName(redirects.select("a", "b"))
    known = components(links.select(address(F.col("a")).alias("a"), address(F.col("b")).alias("b")).where("a IS NOT NULL AND b IS NOT NULL"))

    kept = [c for c in pages.columns if c not in (html, "host", "path", "rule", "verdict")]
    placed = pages.select(*kept, url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    ruled = placed.withColumn("fit", matching_rule(rules, F.col("host"), F.col("path")))
    named = ruled.select(*kept, "host", "path", F.col("fit.rule").alias("rule"), F.col("fit.verdict").alias("verdict"))

    # Links may lead to addresses that are no pages themselves; rules hold for those too.
    target = F.concat(F.lit("http://"), F.col("node"))
    ends = known.withColumn("fit", matching_rule(rules, url_host(target), url_path(target)))
    blocked = ends.groupBy("component").agg(F.max(F.when(F.col("fit.verdict") == ALLOW, 2).when(F.col("fit.verdict") == BLOCK, 1)).alias("most")).where("most = 1")
    aliases = stored(known.join(blocked, "component", "left_semi").select(F.col("node").alias("alias")), "blocked-aliases")
    open_pages = named.where("rule IS NULL").withColumn("alias", address(F.col(url)))
    with_alias, without = open_pages.where("alias IS NOT NULL"), open_pages.where("alias IS NULL").drop("alias")
    decided = with_alias.join(aliases.withColumn("verdict_of_group", F.lit(BLOCK)), "alias", "left")
    decided = decided.withColumn("verdict", F.coalesce("verdict_of_group", F.lit(ALLOW))).drop("alias", "verdict_of_group")
    return named.where("rule IS NOT NULL").unionByName(decided).unionByName(without.withColumn("verdict", F.lit(ALLOW)))
