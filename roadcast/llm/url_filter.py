"""Allow and block decisions for urls, carried over to their aliases.

Rules judge a url by its host and path. Urls that redirect to each other, or name each other as canonical,
are aliases of one page, so a decision for one of them holds for all that no rule judges itself. Aliases are
the connected components of the links. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadcast.operators.components import connected_components
from roadcast.session import stored

_LOWER = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?\burl\s*=\s*([^"'\s>]+)"""

BASE = r"""(?is)<base\b[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)"""


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), *_LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _address(url: Column) -> Column:
    """A url without scheme and fragment, by which links and pages meet; null without ``://``."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1)
    return F.when(F.contains(url, F.lit("://")), F.concat(url_host(url), url_path(url), query))


def _resolve(link: Column, page: Column) -> Column:
    """The whole url that ``link`` means on a page with this url; an empty link means the page itself."""
    site = F.regexp_extract(page, r"(?s)^.*?://[^/?#]*", 0)
    link_path, after = F.regexp_extract(link, r"(?s)^[^?#]*", 0), F.regexp_extract(link, r"(?s)[?#].*$", 0)
    folder = F.regexp_replace(url_path(page), r"[^/]*$", "")
    path = (F.when(link_path == "", url_path(page)).when(F.startswith(link, F.lit("/")), link_path)
            .otherwise(F.concat(F.when(folder == "", "/").otherwise(folder), link_path)))
    # a step up drops the folder before it, but never the empty part before the first slash
    parts = F.aggregate(
        F.split(F.regexp_replace(path, r"/\.\.?$", "$0/"), "/"), F.array().cast("array<string>"),
        lambda kept, part: F.when(part == ".", kept).when(part == "..", F.slice(kept, 1, F.greatest(F.size(kept) - 1, F.lit(1))))
        .otherwise(F.concat(kept, F.array(part))))
    return (F.when(F.rlike(link, F.lit(r"^[A-Za-z][A-Za-z0-9+.-]*:")), link)
            .when(~F.contains(page, F.lit("://")), None)
            .when((link == "") | F.startswith(link, F.lit("#")), page)
            .when(F.startswith(link, F.lit("//")), F.concat(F.regexp_extract(page, r"(?s)^(.*?:)//", 1), link))
            .otherwise(F.concat(site, F.array_join(parts, "/"), after)))


def page_links(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """The canonical links and refresh redirects that pages name in their html: ``from_url``, ``to_url``.

    Relative ones are completed from the page's url, or from its ``base`` element. Links without ``://``, such as
    ``mailto:``, are left out, and so are relative ones on pages whose url has none.
    """
    url, html = F.col(f"`{url_column}`"), F.col(f"`{html_column}`")
    targets = F.array(F.regexp_extract(html, CANONICAL, 1), F.regexp_extract(html, REFRESH, 1))
    found = pages.select(url.alias("from_url"), F.regexp_extract(html, BASE, 1).alias("base"), F.explode(targets).alias("link"))
    whole = _resolve(F.col("link"), _resolve(F.col("base"), F.col("from_url")))
    return (found.where("from_url is not null and link != ''").select("from_url", whole.alias("to_url"))
            .where("contains(to_url, '://')"))


def _judged(urls: DataFrame, rules: Iterable[tuple[str, str]]) -> DataFrame:
    """Add ``rule`` and ``ruled`` (the rule's verdict) by the longest rule that fits ``host`` and ``path``."""
    rule, ruled = F.lit(None).cast("string"), F.lit(None).cast("string")
    for verdict, text in sorted(set(rules), key=lambda r: (len(r[1]), r[1], r[0])):
        host, slash, rest = text.partition("/")
        host = host.translate(str.maketrans(*_LOWER))
        fits = ((F.col("host") == host) | F.endswith("host", F.lit("." + host))) & F.startswith("path", F.lit(slash + rest))
        rule, ruled = F.when(fits, text).otherwise(rule), F.when(fits, verdict).otherwise(ruled)
    return urls.withColumn("rule", rule).withColumn("ruled", ruled)


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], links: DataFrame, default: str = "allow",
               id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """Judge every page's url: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``, ``by_alias``.

    ``rules`` are (``allow`` or ``block``, host and path) such as ``("block", "example.org/ads/")``; each fits
    its host and all subdomains where the path starts with the rule's, and the longest wins (an allow wins
    over a block of the same text). ``links`` are ``from_url`` and ``to_url`` of redirects and canonical links.
    A url without a rule takes its aliases' verdict: allow if a rule allows one of them, else block if a rule
    blocks one; without any, it gets ``default``. ``by_alias`` tells these apart. Null urls and urls without
    ``://`` have an empty host and path and no aliases. Every row is kept, repeated ones too.
    """
    rules = [(v, t) for v, t in rules]
    rules = [r for r in rules if r[0] == "allow" or ("allow", r[1]) not in rules]
    url = F.col(f"`{url_column}`")
    judged = _judged(pages.select(F.col(f"`{id_column}`").alias("page_id"), url_host(url).alias("host"),
                                  url_path(url).alias("path"), _address(url).alias("address")), rules)
    edges = links.select(_address(F.col("from_url")).alias("one"), _address(F.col("to_url")).alias("two"))
    groups = stored(connected_components(edges, "one", "two"), "aliases", "none")
    whole = F.concat(F.lit("x://"), F.col("node"))
    ends = _judged(groups.withColumn("host", url_host(whole)).withColumn("path", url_path(whole)), rules)
    verdicts = (ends.where("ruled is not null").groupBy("component")
                .agg(F.min("ruled").alias("alias_verdict")))  # "allow" sorts before "block"
    aliases = groups.join(verdicts, "component").select(F.col("node").alias("address"), "alias_verdict")
    return (judged.join(aliases, "address", "left")
            .select("page_id", "host", "path", "rule",
                    F.coalesce("ruled", "alias_verdict", F.lit(default)).alias("verdict"),
                    (F.col("ruled").isNull() & F.col("alias_verdict").isNotNull()).alias("by_alias")))
