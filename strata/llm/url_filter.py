"""Block and allow pages by URL rules, and carry decisions to other addresses of the same page.

A rule names a host with its subdomains and the start of a path. Redirects and canonical links say
that two addresses are one page; all addresses joined by them share a decision. An address that no
rule fits takes it from them: allow if any of them is allowed by a rule, else block if any is blocked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.columns import let, lower_ascii
from strata.llm.components import connected_components

_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


def _rest(url: Column) -> Column:
    """What follows the first ``://``; empty without one."""
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def host_of(url: Column) -> Column:
    """The host, with A-Z lower-cased; empty for null or without ``://``."""
    return lower_ascii(F.regexp_extract(_rest(url), "^[^/?#]*", 0))


def path_of(url: Column) -> Column:
    """The path up to ``?``, ``#`` or the end; empty for null or without ``://``."""
    return F.regexp_extract(_rest(url), "^[^/?#]*([^?#]*)", 1)


def address_of(url: Column) -> Column:
    """What addresses of one page have in common: no scheme, fragment or closing slash."""
    query = F.regexp_extract(_rest(url), r"(\?[^#]*)", 1)
    return F.concat(host_of(url), F.regexp_replace(path_of(url), "/$", ""), query)


def page_links(pages: DataFrame) -> DataFrame:
    """(url, target) for each canonical link and each redirect by ``refresh`` in a page's html."""
    target = F.explode(F.concat(F.regexp_extract_all("html", F.lit(_CANONICAL), 1), F.regexp_extract_all("html", F.lit(_REFRESH), 1)))
    links = pages.where("html IS NOT NULL AND instr(url, '://') > 0").select("url", target.alias("target"))
    scheme = F.substring_index("url", "://", 1)
    absolute = (F.when(F.col("target").startswith("//"), F.concat(scheme, F.lit(":"), "target"))
                .when(F.col("target").startswith("/"), F.concat(scheme, F.lit("://"), host_of(F.col("url")), "target"))
                .when(F.instr("target", "://") > 0, F.col("target")))
    return links.select("url", absolute.alias("target")).where("target IS NOT NULL")


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``urls`` (with host and path) with the rule that fits and its action, or null: the longest rule
    wins; of equal ones an allow. Rules: host, path (from ``/``), action. Hosts are matched once each."""
    hosts = urls.select("host").distinct()
    labels = F.split("host", r"\.")
    suffixes = let(labels, lambda x: F.transform(F.sequence(F.lit(1), F.size(x)), lambda i: F.array_join(F.slice(x, i, F.size(x)), ".")))
    rules = rules.select(F.col("host").alias("_rule_host"), F.struct(
        F.length(F.concat("host", "path")).alias("length"), (F.col("action") == "allow").alias("allowed"),
        F.concat("host", "path").alias("rule"), F.col("path").alias("path"), F.col("action").alias("action")).alias("_rule"))
    fitting = hosts.select("host", F.explode(suffixes).alias("_suffix")).join(
        rules, F.col("_suffix") == F.col("_rule_host")).groupBy(F.col("host").alias("_host")).agg(F.collect_list("_rule").alias("_rules"))
    best = F.array_max(F.filter("_rules", lambda r: F.col("path").startswith(r["path"])))
    return urls.join(fitting, F.col("host") == F.col("_host"), "left").withColumn("_best", best).withColumns(
        {"rule": F.col("_best.rule"), "action": F.col("_best.action")}).drop("_host", "_rules", "_best")


def filter_urls(pages: DataFrame, rules: DataFrame, links: DataFrame | None = None) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (allow or block).

    ``links`` (url, target) are redirects and canonical links; by default those in the pages' html. A
    page's own rule decides. Without one, an explicit allow of any address equivalent to the page's goes
    before a block, and a page that nothing decides is allowed. A url that is null or has no ``://`` has
    an empty host and path and is allowed. Repeated rows are judged alike; columns of the result's
    names are replaced; an empty table gives an empty table.
    """
    links = page_links(pages) if links is None else links
    parts = {"host": host_of(F.col("url")), "path": path_of(F.col("url"))}
    judged = match_rules(pages.drop("html", "rule", "action", "verdict").withColumns(parts), rules)

    known = links.select(F.explode(F.array("url", "target")).alias("url")).union(pages.select("url")).where("instr(url, '://') > 0")
    decided = match_rules(known.distinct().withColumns(parts), rules).where("action IS NOT NULL").select(
        address_of(F.col("url")).alias("node"), "action")
    edges = links.select(address_of(F.col("url")).alias("a"), address_of(F.col("target")).alias("b"))
    components = connected_components(edges)
    decided = decided.join(components, "node", "left").groupBy(F.coalesce("component", "node").alias("component")).agg(
        F.when(F.bool_or(F.col("action") == "allow"), "allow").otherwise("block").alias("inherited"))
    addresses = judged.where("action IS NULL AND host != ''").select(address_of(F.col("url")).alias("node")).distinct()
    inherited = addresses.join(components, "node", "left").withColumn("component", F.coalesce("component", "node")).join(
        decided, "component").select(F.col("node").alias("_node"), "inherited")
    out = judged.join(inherited, address_of(F.col("url")) == F.col("_node"), "left")
    return out.withColumn("verdict", F.coalesce("action", "inherited", F.lit("allow"))).drop("action", "inherited", "_node")
