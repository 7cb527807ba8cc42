"""URL filtering that follows redirects and canonical links.

Rules decide about the addresses they fit. A page that no rule fits shares the
fate of its aliases: addresses joined by redirects, by canonical links, or by
differing only in ways a web server redirects away. If a rule blocks any alias,
the page is blocked. An explicit rule for the page itself, allow or block,
comes first.

Everything runs as Spark SQL expressions, joins and aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_spark.llm.components import connected_components

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """Lower-cased host after the first ``://``; empty if there is none."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What stands between the host and the query or fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def alias_key(host: Column, path: Column) -> Column:
    """One name for the addresses that servers commonly redirect to each other.

    Drops ``www.`` and ``m.`` before the host, a port, a trailing slash, and a
    trailing ``index`` or ``.html``. Null for an address without a host.
    """
    site = F.regexp_replace(host, r"^(www|m)\.(?=[^.]+\.)|:\d*$|\.$", "")
    page = F.regexp_replace(path, r"(/index)?(\.html?)?/*$", "")
    return F.when(host != "", F.concat(site, page))


def resolved_path(link: Column, url: Column) -> Column:
    """The path that a link without a host leads to from a page, ``.`` and ``..`` followed."""
    link = F.regexp_replace(link, r"(?s)[?#].*", "")
    folder = F.regexp_replace(path_of(url), r"[^/]*$", "")
    path = F.when(link.startswith("/"), link).when(link == "", path_of(url)).otherwise(F.concat(F.when(folder == "", "/").otherwise(folder), link))
    parts = F.split(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), "/")
    up = lambda kept: F.slice(kept, 1, F.greatest(F.size(kept) - 1, F.lit(1)))
    step = lambda kept, part: F.when(part == "..", up(kept)).when(part == ".", kept).otherwise(F.concat(kept, F.array(part)))
    return F.array_join(F.aggregate(parts, F.array().cast("array<string>"), step), "/")


def declared_target(html: Column, url: Column) -> Column:
    """Addresses that a page names as its canonical form or redirects to."""
    html = F.coalesce(html, F.lit(""))
    canonical = F.regexp_extract(html, r"""(?is)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>""", 0)
    refresh = F.regexp_extract(html, r"""(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>""", 0)
    targets = F.array(
        F.regexp_extract(canonical, r"""(?is)\bhref\s*=\s*["']?\s*([^"'\s>]+)""", 1),
        F.regexp_extract(refresh, r"""(?is)\burl\s*=\s*["']?\s*([^"'\s>]+)""", 1),
    )
    absolute = lambda x: (
        F.when(x.contains("://"), x).when(x.startswith("//"), F.concat(F.lit("http:"), x)).when(x != "", F.concat(F.lit("http://"), host_of(url), resolved_path(x, url)))
    )
    return F.filter(F.transform(targets, absolute), lambda x: x.isNotNull())


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest of the rules (verdict, host, path start) that fit, as a struct.

    A rule fits its host and that host's subdomains. Null if none fits.
    """
    result = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, site, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(start)
        result = F.when(fits, F.struct(F.lit(site + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(result)
    return result


def judge_pages(
    pages: DataFrame,
    rules: list[tuple[str, str, str]],
    redirects: DataFrame | None = None,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Decide for every page whether its address is allowed or blocked.

    ``rules`` is a short list of (``allow`` or ``block``, host, path start).
    ``redirects`` may add known redirects as columns ``source`` and ``target``.
    Returns the page id, ``host``, ``path``, ``rule`` (the deciding rule, or
    null), and ``verdict``, one row per input row. Pages that neither a rule
    nor an alias decides are allowed, and so are null and malformed addresses.
    Other columns are ignored.
    """
    judged = pages.select(F.col(page_id).alias("id"), F.col(url).alias("url"), F.col(html).alias("html"))
    judged = judged.select("id", "url", "html", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = judged.withColumns({"key": alias_key(F.col("host"), F.col("path")), "found": matching_rule(F.col("host"), F.col("path"), rules)})

    links = judged.select("url", F.explode(declared_target(F.col("html"), F.col("url"))).alias("target"))
    if redirects is not None:
        links = links.union(redirects.select("source", "target"))
    ends = links.select(*(f(F.col(x)).alias(f"{x}_{n}") for x in links.columns for n, f in (("host", host_of), ("path", path_of))))
    source, target = (
        F.struct(alias_key(F.col(f"{x}_host"), F.col(f"{x}_path")).alias("key"), matching_rule(F.col(f"{x}_host"), F.col(f"{x}_path"), rules)["verdict"].alias("verdict"))
        for x in links.columns
    )
    ends = ends.select(source.alias("a"), target.alias("b"))
    components = connected_components(ends.select("a.key", F.col("b.key").alias("other")), "key", "other")

    named = judged.select("key", "found.verdict").union(ends.select("a.*")).union(ends.select("b.*"))
    blocked = named.where("verdict = 'block' and key is not null").select("key").distinct()
    groups = blocked.join(components, blocked["key"] == components["node"]).select("component").distinct()
    aliases = components.join(groups, "component").select(F.col("node").alias("key")).union(blocked).distinct()
    return (
        judged.drop("html", "url")
        .join(aliases.withColumn("alias_blocked", F.lit(True)), "key", "left")
        .select(
            F.col("id").alias(page_id),
            "host",
            "path",
            F.col("found.rule").alias("rule"),
            F.coalesce("found.verdict", F.when(F.col("alias_blocked"), "block"), F.lit("allow")).alias("verdict"),
        )
    )
