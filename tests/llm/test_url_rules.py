"""URL rules, and blocks that reach a page's aliases."""

from __future__ import annotations

from playlake.llm import url_rules

RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("bad.org/", "block")]
SCHEMA = "page_id long, url string, html string, verdict string"


def _judge(spark, pages, **more):
    df = spark.createDataFrame([(i, url, html, "an older verdict") for i, (url, html) in enumerate(pages)], SCHEMA)
    return {r.page_id: r for r in url_rules.judge_urls(df, RULES, **more).collect()}


def test_longest_rule_of_host_and_path_decides(spark):
    got = _judge(spark, [
        ("http://A.Example.COM/en/1?x=/fr/", None), ("https://www.example.com/en/1", ""), ("http://example.com/EN/1", ""), ("http://example.com", ""),
        ("http://notexample.com/en/", ""), ("http://com/", ""), (None, None), ("example.com/en/", ""), ("http://x.org#a/b", ""), ("http://x.org#a/b", "")])
    assert [(r.host, r.path, r.rule, r.verdict) for _, r in sorted(got.items())] == [
        ("a.example.com", "/en/1", "example.com/en/", "block"), ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        ("example.com", "/EN/1", "com/", "allow"), ("example.com", "", None, "allow"), ("notexample.com", "/en/", "com/", "allow"),
        ("com", "/", "com/", "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("x.org", "", None, "allow"), ("x.org", "", None, "allow")]


def test_blocks_reach_aliases_but_not_allowed_groups(spark):
    # Made-up pages: a chain of declared addresses ends on a blocked host; another group also holds an allowed page.
    got = _judge(spark, [
        ("http://one.net/a", '<LINK href="http://two.net/b?utm_source=x" rel=canonical>'),
        ("https://two.net/b#top", """<meta content="0; URL='//bad.org/c'" http-equiv="Refresh">"""),
        ("http://one.net/a?page=2", "<p>canonical"),
        ("http://three.net/d/e", '<link rel="canonical" href="f">'),
        ("http://three.net/d/f", '<link rel="stylesheet" href="http://bad.org/">'),
        ("http://four.net/", ""),
    ], redirects=spark.createDataFrame([("http://three.net/d/f", "http://bad.org/x"), ("http://three.net/d/e", "http://fine.com/"), ("http://four.net", "http://bad.org/y")], "a string, b string"))
    assert [r.verdict for _, r in sorted(got.items())] == ["block", "block", "allow", "allow", "allow", "block"]


def test_no_pages(spark):
    assert url_rules.judge_urls(spark.createDataFrame([], SCHEMA), RULES).count() == 0
