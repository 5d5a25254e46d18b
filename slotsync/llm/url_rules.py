"""Allow and block rules for web pages, carried over to every address of the same page.

A redirect or a canonical link says that two addresses are one page. All addresses tied in this way
share the decision that a rule makes for any of them; an allow rule outweighs a block rule, and a
rule that fits an address itself outweighs what its aliases say.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotsync.llm.components import connected_components

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
CANONICAL = r"""(?is)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>"""
REFRESH = r"""(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>"""
HREF = r"""(?is)\bhref\s*=\s*["']?\s*([^"'\s>]+)"""
TARGET = r"""(?is)\bcontent\s*=\s*["']?[^"'>]*?\burl\s*=\s*["']?\s*([^"'\s>]+)"""


def _rest(url: Column) -> Column:
    return F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)^.*?://", ""))


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in small letters; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(_rest(url), r"^[^/?#]*", 0), CAPITALS, SMALL), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(_rest(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """(rule, verdict) of the longest rule that fits, else null.

    A rule such as ``example.com/en/`` fits its host and all subdomains if the path starts with the
    rule's own. Of rules of one length, the one with the longer host wins. The list is a policy that
    people keep: it becomes part of the query, so it should have hundreds of rules, not millions."""
    found = []
    for verdict, rule in sorted(rules, key=lambda r: (-len(r[1]), -r[1].find("/"), r)):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*found, F.lit(None).cast("struct<rule:string,verdict:string>"))


def _without_dots(path: Column) -> Column:
    """A path that starts with ``/`` without its ``.`` and ``..`` parts, as RFC 3986 removes them."""
    parts = F.split(path, "/", -1)
    step = lambda kept, part: (F.when(part == "..", F.slice(kept, F.lit(1), F.greatest(F.size(kept) - 1, F.lit(0))))
                               .when(part == ".", kept).otherwise(F.concat(kept, F.array(part))))
    kept = F.aggregate(F.slice(parts, F.lit(2), F.size(parts)), F.array().cast("array<string>"), step)
    folder = F.when(path.rlike(r"/\.{1,2}\z"), F.array(F.lit(""))).otherwise(F.array().cast("array<string>"))
    return F.when(path.rlike(r"/\.{1,2}(/|\z)"), F.concat(F.lit("/"), F.array_join(F.concat(kept, folder), "/"))).otherwise(path)


def address(url: Column) -> Column:
    """What a server is asked for: the url without its fragment, with scheme and host in small letters, no default port,
    no dot parts, and ``/`` for an empty path."""
    scheme = F.translate(F.regexp_extract(url, r"(?s)^(.*?)://", 1), CAPITALS, SMALL)
    port = F.when(scheme == "http", r":(80)?\z").when(scheme == "https", r":(443)?\z").otherwise(r":\z")
    after = F.regexp_extract(_rest(url), r"(?s)^[^/?#]*[^?#]*([^#]*)", 1)
    path = F.when(path_of(url) == "", "/").otherwise(path_of(url))
    return F.when(F.instr(url, "://") > 0, F.concat(scheme, F.lit("://"), F.regexp_replace(host_of(url), port, F.lit("")), _without_dots(path), after))


def resolve(base: Column, link: Column) -> Column:
    """The url that a link on the page at address ``base`` means; null for links that aren't web addresses, such as mailto:."""
    part = lambda pattern: F.regexp_extract(base, pattern, 0)
    return (F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*://"), link)
            .when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*:"), F.lit(None).cast("string"))
            .when(link.startswith("//"), F.concat(part(r"^[^:]*:"), link))
            .when(link.startswith("/"), F.concat(part(r"^[^:]*://[^/?]*"), link))
            .when(link.startswith("?"), F.concat(part(r"^[^?]*"), link))
            .when(link.startswith("#"), base)
            .otherwise(F.concat(part(r"^[^:]*://[^/?]*/(?:[^?]*/)?"), link)))


def _target(page: Column, link: Column) -> Column:
    """The address a link leads to, in an array. Steps are lambdas, which Spark works out once each;
    as plain nested expressions they would be copied into one another and outgrow compiled code."""
    plain = F.array(F.regexp_replace(link, "&amp;", "&"))
    return F.transform(F.transform(plain, lambda x: resolve(page, x)), address)


def alias_links(pages: DataFrame, url: str, html: str) -> DataFrame:
    """(page, other): the pages' canonical links and immediate redirects, as addresses."""
    base, body = address(F.col(url)), F.coalesce(F.col(html), F.lit(""))
    links = F.array(F.regexp_extract(F.regexp_extract(body, CANONICAL, 0), HREF, 1),
                    F.regexp_extract(F.regexp_extract(body, REFRESH, 0), TARGET, 1))
    return (pages.select(base.alias("page"), F.explode(links).alias("link")).filter("link <> ''")
            .select("page", F.explode(_target(F.col("page"), F.col("link"))).alias("other")))


def judge_pages(pages: DataFrame, key: str, url: str, html: str, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """``key``, host, path, rule and verdict ('allow' or 'block') of every page.

    ``rules`` are (verdict, rule) pairs. Where no rule fits, the page takes the decision of its
    aliases, allow before block, and is allowed if they have none. A null url, or one without
    ``://``, has an empty host and path, no aliases, and is allowed. Repeated rows are judged alike.
    Other columns are left out."""
    links = connected_components(alias_links(pages, url, html))
    ruled = (links.select("root", host_of(F.col("node")).alias("host"), path_of(F.col("node")).alias("path"))
             .withColumn("own", fitting_rule(F.col("host"), F.col("path"), rules)["verdict"]))
    # 'allow' sorts before 'block', so the least verdict of a group is the one that counts.
    groups = ruled.groupBy("root").agg(F.min("own").alias("__aliases")).dropna()
    aliases = links.join(groups, "root").select(F.col("node").alias("__address"), "__aliases")
    judged = pages.select(F.col(key).alias("__key"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"),
                          address(F.col(url)).alias("__address"))
    judged = judged.withColumn("__own", fitting_rule(F.col("host"), F.col("path"), rules)).join(aliases, "__address", "left")
    return judged.select(F.col("__key").alias(key), "host", "path", "__own.rule",
                         F.coalesce("__own.verdict", "__aliases", F.lit("allow")).alias("verdict"))
