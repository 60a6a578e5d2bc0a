"""Judge urls by allow and block rules, and carry blocks over to aliases.

A rule is written ``host/path``: it fits its host and all subdomains of it where
the url's path starts with the rule's path. The longest fitting rule decides.

A blocked site is often reached under other names. Pages declare such names as
canonical links and refresh redirects; spellings that differ only in scheme,
``www.``, tracking parameters or fragment are one address from the start. Over
these links connected components are formed, and one blocked member blocks every
member that no rule judges. An explicit allow always stands.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minery.llm.components import connected_components
from minery.llm.tables import ascii_lower, materialize

AUTHORITY = r"://([^/?#]*)([^?#]*)"
# Query parameters that name where a visitor came from, not what is shown.
TRACKING = r"(?i)(?<=[?&])(?:utm_[a-z]+|ref|gclid|fbclid)=[^&]*&?"
# The value of an html attribute, quoted or not.
VALUE = r"""\s*=\s*["']?((?<=")[^"]*|(?<=')[^']*|(?<!["'])[^\s"'>]+)"""
CANONICAL = r"""(?is)^<link\b.*\brel\s*=\s*["']?canonical\b"""
REFRESH = r"""(?is)^<meta\b.*\bhttp-equiv\s*=\s*["']?refresh\b"""
# Characters of links that pages write as entities; & comes last, so nothing is decoded twice.
ENTITIES = {"/": "sol", ":": "colon", "?": "quest", "=": "equals", "'": "apos", "&": "amp"}


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty for null or without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, AUTHORITY, i), F.lit(""))
    return ascii_lower(part(1)), part(2)


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict, both null if none fits; an allow wins a tie.

    ``rules`` holds (verdict, ``host/path``) pairs, a policy short enough to be part of the query.
    """
    found, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, rule in sorted(rules, key=lambda r: (len(r[1]), r[0] == "allow")):
        site, slash, start = rule.partition("/")
        fits = ((host == site) | host.endswith("." + site)) & path.startswith(slash + start)
        found, verdict = F.when(fits, rule).otherwise(found), F.when(fits, decision).otherwise(verdict)
    return found, verdict


def address(url: Column) -> Column:
    """One spelling for urls that always show the same page; null without ``://``."""
    host, path = host_and_path(url)
    query = F.regexp_replace(F.regexp_extract(url, r"^[^#]*?(\?[^#]*)", 1), TRACKING, "")
    return F.when(host != "", F.concat(F.regexp_replace(host, r"^www\.", ""), F.regexp_replace(path, "/$", ""),
                                       F.regexp_replace(query, r"[?&]$", "")))


def declared_targets(url: Column, html: Column) -> Column:
    """The urls that a page names as its canonical form or refreshes to, relative ones resolved."""
    # A tag that is still open at the next "<" is none, so no search runs past it.
    tags = F.regexp_extract_all(html, F.lit(r"(?i)<(?:link|meta)\b[^<>]*>"), 0)
    first = lambda fits: F.get(F.filter(tags, fits), 0)
    canonical = F.regexp_extract(first(lambda tag: tag.rlike(CANONICAL)), r"(?i)\bhref" + VALUE, 1)
    # Attributes come in any order; a refresh without url only reloads the page.
    meta = first(lambda tag: tag.rlike(REFRESH) & tag.rlike(r"(?i)\burl\s*="))
    refresh = F.regexp_extract(F.regexp_extract(meta, r"(?i)\bcontent" + VALUE, 1), r"""(?i)\burl\s*=\s*["']?([^"']+)""", 1)
    site = F.regexp_extract(url, r"^(.*?://[^/?#]*)", 1)
    folder = F.regexp_extract(url, r"^(.*?://[^/?#]*[^?#]*/)", 1)

    def decode(link: Column) -> Column:
        for char, name in ENTITIES.items():
            link = F.regexp_replace(link, f"&(?:{name}|#0*{ord(char)}|#[xX]0*(?i:{ord(char):x}));", char)
        return link

    def resolve(link: Column) -> Column:
        link = F.btrim(link)
        return (F.when(link == "", None).when(link.contains("://"), link).when(link.startswith("//"), F.concat(F.lit("http:"), link))
                .when(link.startswith("/"), F.concat(site, link))
                .otherwise(F.concat(F.when(folder == "", F.concat(site, F.lit("/"))).otherwise(folder), link)))

    return F.array_compact(F.transform(F.array(decode(canonical), decode(refresh)), resolve))


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str]], id_col: str = "page_id", url: str = "url",
                html: str = "html", default: str = "allow") -> DataFrame:
    """One row per page: its id, ``host``, ``path``, ``rule``, ``verdict`` and ``by_alias``.

    ``rule`` is null where no rule fits; then the page is blocked if an alias of it
    is, else gets ``default``. ``by_alias`` marks blocks that came from an alias.
    A url that is null or has no ``://`` has no aliases. Null html declares none.
    """
    host, path = host_and_path(F.col(url))
    rule, verdict = longest_rule(host, path, rules)
    judged = materialize(
        pages.select(F.col(id_col), host.alias("host"), path.alias("path"), rule.alias("rule"), verdict.alias("own"),
                     address(F.col(url)).alias("address"), declared_targets(F.col(url), F.col(html)).alias("targets")), "judged")
    linked = judged.select("address", F.explode("targets").alias("target"))
    target_verdict = longest_rule(*host_and_path(F.col("target")), rules)[1]
    targets = materialize(linked.select("address", address(F.col("target")).alias("target"), target_verdict.alias("own")), "links")
    groups = connected_components(targets.select(F.col("address").alias("a"), F.col("target").alias("b")))

    bad = (judged.where("own = 'block'").select("address")
           .unionByName(targets.where("own = 'block'").select(F.col("target").alias("address"))).distinct())
    name = F.coalesce("component", "address")
    blocked = materialize(bad.join(groups, bad.address == groups.node, "left").select(name.alias("blocked")).distinct(), "blocked")
    placed = judged.join(groups, judged.address == groups.node, "left").withColumn("member_of", name)
    spread = F.col("own").isNull() & F.col("blocked").isNotNull()
    return placed.join(blocked, F.col("member_of") == F.col("blocked"), "left").select(
        id_col, "host", "path", "rule",
        F.coalesce("own", F.when(spread, "block").otherwise(default)).alias("verdict"), spread.alias("by_alias"))
