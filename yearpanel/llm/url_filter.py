"""Filter URLs by rules on host and path, and carry block decisions over to aliases.

A rule fits its host and all subdomains, for paths that start with the rule's path; the longest
fitting rule decides. URLs that no rule fits take the decision of their aliases: URLs tied
together by redirects and canonical links, directly or through others, form one component, and a
blocked member blocks the rest. A URL that an allow rule fits stays allowed whatever its aliases
are.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearpanel.llm.components import connected_components

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Where a page names the URL it stands for or leads to: a link or meta tag and its attribute.
ALIAS_TAGS = (
    (r"(?i)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>", r"(?i)\bhref\s*=\s*[\"']?([^\s\"'>]+)"),
    (r"(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>", r"(?i)\burl\s*=\s*[\"']?([^\s\"'>]+)"),
)
#: Parts of a page whose content is no markup: comments, and elements that hold plain text. Open ones reach to its end.
NOT_MARKUP = r"(?is)<!--.*?(?:-->|\z)|<(script|style|title|textarea|template)\b.*?(?:</\1\s*>|\z)"
#: Entities with a name that URLs in attributes hold; the ampersand comes last, so that nothing is decoded twice.
ENTITIES = (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "'"), ("&amp;", "&"))


def decoded(attribute: Column) -> Column:
    """An attribute's value with its entities replaced; numbers that name no character stay."""
    def character(entity: Column) -> Column:
        digits = F.regexp_extract(entity, "([0-9A-Fa-f]+);", 1)
        base = F.when(F.lower(F.substring(entity, 3, 1)) == "x", F.conv(digits, 16, 10)).otherwise(digits)
        code = base.cast("long")
        valid = code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF)
        return F.when(valid, F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")).otherwise(entity)

    numbers = F.array_distinct(F.regexp_extract_all(attribute, F.lit("(?i)&#(?:x[0-9a-f]{1,6}|[0-9]{1,7});"), F.lit(0)))
    # A decoded ampersand must not start another entity, so it waits as &amp; for the last step.
    value = F.aggregate(numbers, attribute, lambda text, entity: F.replace(
        text, entity, F.when(character(entity) == "&", "&amp;").otherwise(character(entity))))
    for name, meaning in ENTITIES:
        value = F.replace(value, F.lit(name), F.lit(meaning))
    return value


def host_of(url: Column) -> Column:
    """The host, A-Z in lower case; empty for null or a URL without ``://``."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """The path, from its ``/`` up to ``?``, ``#`` or the end; empty where there is none."""
    path = F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)
    return F.coalesce(path, F.lit(""))


def without_dots(path: Column) -> Column:
    """A path that starts with ``/`` without its ``.`` and ``..`` segments."""
    parts = F.slice(F.split(path, "/", -1), 2, F.size(F.split(path, "/", -1)))
    none = F.array().cast("array<string>")
    kept = F.aggregate(parts, none, lambda done, part: F.when(part == ".", done).when(
        part == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0)))
    ).otherwise(F.concat(done, F.array(part))))
    # A last segment of dots names a folder.
    ending = F.when(F.element_at(parts, -1).isin(".", "..") & (F.size(kept) > 0), "/").otherwise("")
    return F.when(path.rlike(r"/\.\.?(?:/|$)"), F.concat(F.lit("/"), F.array_join(kept, "/"), ending)).otherwise(path)


def resolved(target: Column, page: Column) -> Column:
    """The URL that ``target`` means on ``page`` (RFC 3986); as written if ``page`` is no URL.

    Fragments name places in a page, so they are left out of relative targets.
    """
    origin = F.regexp_extract(page, r"^([^:/?#]+://[^/?#]*)", 1)
    scheme = F.regexp_extract(page, r"^([^:/?#]+:)//", 1)
    path = F.when(path_of(page) == "", "/").otherwise(path_of(page))
    relative = F.regexp_replace(target, "#.*$", "")
    own, query = F.regexp_extract(relative, r"^([^?]*)", 1), F.regexp_extract(relative, r"(\?.*)$", 1)
    folder = F.regexp_extract(path, r"^(.*/)", 1)
    return (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:") | (origin == ""), target)
        .when(target.startswith("//"), F.concat(scheme, target))
        .when(relative == "", F.regexp_replace(page, "#.*$", ""))
        .when(own == "", F.concat(origin, path, query))
        .when(own.startswith("/"), F.concat(origin, without_dots(own), query))
        .otherwise(F.concat(origin, without_dots(F.concat(folder, own)), query))
    )


def page_links(pages: DataFrame) -> DataFrame:
    """Links (url, alias) from the canonical and refresh tags of ``pages`` (url, html).

    Tags in comments, scripts and other plain text don't count. Relative targets are resolved
    against the page's URL.
    """
    markup = F.regexp_replace("html", NOT_MARKUP, " ")
    targets = [
        decoded(F.regexp_extract(F.regexp_extract("markup", tag, 0), attribute, 1))
        for tag, attribute in ALIAS_TAGS
    ]
    named = F.filter(F.array(*targets), lambda target: target != "")
    tagged = pages.where(F.col("html").rlike("(?i)canonical|http-equiv")).select("url", markup.alias("markup"))
    return tagged.select("url", F.explode(F.transform(named, lambda t: resolved(t, F.col("url")))).alias("alias"))


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], links: DataFrame) -> DataFrame:
    """One row per page: page_id, url, host, path, rule and verdict (``allow`` or ``block``).

    ``rules`` are pairs of such a verdict and ``host/path``; of equally long ones, the first in
    the alphabet wins. ``links`` has two URL columns. Null URLs have an empty host and path, fit
    no rule and have no aliases, so they are allowed.
    """
    spark = pages.sparkSession
    table = [(r.split("/", 1)[0], "/" + r.split("/", 1)[1], r, verdict) for verdict, r in rules]
    known = spark.createDataFrame(
        table, "rule_host string, rule_path string, rule string, decision string"
    )
    # Hosts are few beside pages: find each one's rules once. Their number bounds the list.
    parts = F.split("host", r"\.")
    endings = F.transform(
        F.sequence(F.lit(1), F.size(parts)),
        lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."),
    )

    def ruled(urls: DataFrame) -> DataFrame:
        split = urls.select("*", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
        hosts = split.select("host").distinct().select("host", F.explode(endings).alias("rule_host"))
        by_host = hosts.join(known, "rule_host").groupBy("host").agg(
            F.sort_array(F.collect_list(F.struct(
                (-F.length("rule")).alias("order"), "rule", "rule_path", "decision"
            ))).alias("rules")
        )
        fits = F.element_at(F.filter("rules", lambda r: F.startswith(F.col("path"), r["rule_path"])), 1)
        return split.join(by_host, "host", "left").withColumn(
            "best", F.when(F.size(F.filter("rules", lambda r: F.startswith(F.col("path"), r["rule_path"]))) > 0, fits)
        ).drop("rules")

    members = connected_components(links)
    blocked = (
        ruled(members.select(F.col("node").alias("url"), "component"))
        .where(F.col("best.decision") == "block")
        .select("component").distinct()
        .join(members, "component")
        .select(F.col("node").alias("url"), F.lit("block").alias("by_alias"))
    )
    return (
        ruled(pages.select("page_id", "url"))
        .join(blocked, "url", "left")
        .select("page_id", "url", "host", "path", F.col("best.rule").alias("rule"),
                F.coalesce("best.decision", "by_alias", F.lit("allow")).alias("verdict"))
    )
