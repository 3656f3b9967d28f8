"""Url verdicts: rules, aliases and odd urls."""

from roadcast.llm.url_filter import judge_urls, page_links

RULES = [("block", "bad.example/"), ("allow", "bad.example/ok/"), ("block", "bad.example/ok/no")]


def test_rules_and_aliases(spark):
    urls = ["http://BAD.example/x", "http://a.bad.example/ok/1", "http://bad.example/ok/no?q", "http://notbad.example/",
            "http://one.example/p#top", "http://two.example/p", "http://three.example/", None, "", "no scheme", "http://"]
    pages = spark.createDataFrame(list(enumerate(urls)) + [(0, urls[0])], "page_id long, url string")
    links = [("http://one.example/p", "http://bad.example/x"), ("https://two.example/p", "http://one.example/p"),
             ("http://two.example/p", "http://three.example/q"), ("http://three.example/", "http://bad.example/ok/"),
             ("http://three.example/", "http://bad.example/z"), (None, "x"), ("http://one.example/p", "http://one.example/p")]
    rows = judge_urls(pages, RULES, spark.createDataFrame(links, "from_url string, to_url string")).collect()
    assert len(rows) == 12
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict, r.by_alias) for r in rows}
    assert found[0] == ("bad.example", "/x", "bad.example/", "block", False)
    assert found[1][2:] == ("bad.example/ok/", "allow", False)
    assert found[2][1:] == ("/ok/no", "bad.example/ok/no", "block", False)
    assert found[3][2:] == (None, "allow", False)
    assert found[4][3:] == ("block", True) and found[5][3:] == ("block", True)
    assert found[6][3:] == ("allow", True)  # an alias is allowed by a rule, another one blocked
    assert all(found[k] == ("", "", None, "allow", False) for k in (7, 8, 9, 10))


def test_links_from_html(spark):
    html = ["<link href='http://a.example/c' rel=canonical>", '<META http-equiv="Refresh" content="0; url=http://b.example/">',
            "<link rel=canonical href=/relative>", None]
    pages = spark.createDataFrame([(f"http://p.example/{k}", h) for k, h in enumerate(html)], "url string, html string")
    assert {tuple(r) for r in page_links(pages).collect()} == {
        ("http://p.example/0", "http://a.example/c"), ("http://p.example/1", "http://b.example/"),
        ("http://p.example/2", "http://p.example/relative")}


def test_relative_links(spark):
    page = "https://p.example/a/b?q=http://z.example/#top"
    links = {"/en/page": "https://p.example/en/page", "//host.example/path": "https://host.example/path", "c?x=1": "https://p.example/a/c?x=1",
             "../d/./e/..": "https://p.example/d/", "../../../up": "https://p.example/up", "?y=2": "https://p.example/a/b?y=2", "#part": page,
             "/to?u=http://z.example/": "https://p.example/to?u=http://z.example/", "mailto:x": None}
    rows = [(page, f"<link rel=canonical href='{link}'>") for link in links]
    rows += [(page, "<meta http-equiv=refresh content='0; url=/new'>"), ("http://bare.example", "<link rel=canonical href=x>"),
             (page, "<base href='/deep/er/'><link rel=canonical href=x>"), ("no scheme", "<link rel=canonical href=/x>")]
    found = page_links(spark.createDataFrame(rows, "url string, html string")).collect()
    assert sorted(r.to_url for r in found) == sorted([u for u in links.values() if u] + [
        "https://p.example/new", "http://bare.example/x", "https://p.example/deep/er/x"])
