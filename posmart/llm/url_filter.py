"""Allow and block decisions for URLs that reach their aliases.

Rules name a host and the start of a path.  A URL that no rule fits takes the decision of
its aliases: the URLs that redirects and canonical links connect it with, however many
steps away.  Spellings that can't change the page count as one URL; a query string can.  An explicit allow anywhere among them outweighs blocks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from posmart.llm.components import connected_components
from posmart.llm.tables import written

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_TAG = r"""(?i)<(?:base|link|meta)\b(?:[^>"']++|"[^"]*+"|'[^']*+')*+>"""
_ATTRIBUTE = r"""([^\s"'<>/=]+)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)"""
# What follows the seconds in the content of a refresh redirect.
_TARGET = r"""(?i)^[\d.\s]*+[;,]?+\s*+(?:url\s*+=\s*+)?+["']?+([^"'\s]+)"""


def host_of(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def normal(url: Column) -> Column:
    """One spelling for all that name the same page: scheme and host in lower case, no
    default port, ``/`` for an empty path and no fragment."""
    origin = F.translate(F.regexp_extract(url, r"^[^:/?#]*://[^/?#]*", 0), UPPER, LOWER)
    origin = F.regexp_replace(origin, r"^(http://.*):80$|^(https://.*):443$", "$1$2")
    rest = F.regexp_replace(F.regexp_replace(url, r"^[^:/?#]*://[^/?#]*", ""), r"(?s)#.*$", "")
    return F.when(origin == "", url).otherwise(F.concat(origin, F.when(rest.startswith("/"), rest).otherwise(F.concat(F.lit("/"), rest))))


def rule_for(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """``rule`` and ``verdict`` of the longest fitting rule, or NULL.  Rules are pairs like
    ``("block", "example.com/en/")``; each also fits all subdomains of its host."""
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        out = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def resolve(base: Column, target: Column) -> Column:
    """The absolute URL that a link's target means on the page ``base``; empty for no target."""
    origin, path = F.regexp_extract(base, r"^[^:/?#]+://[^/?#]*", 0), path_of(base)
    place = (F.when(target.startswith("/"), target)
             .when(target.startswith("?"), F.concat(path, target))
             .otherwise(F.concat(F.regexp_replace(path, r"[^/]*$", ""), target)))
    place = F.when(place.startswith("/") | place.startswith("?"), place).otherwise(F.concat(F.lit("/"), place))
    # Steps such as ``..`` are taken in the path only.
    steps = F.split(F.regexp_extract(place, r"^[^?#]*", 0), "/")
    walked = F.aggregate(steps, F.expr("cast(array() as array<string>)"), lambda done, step: (
        F.when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1))))
        .when(step == ".", done).otherwise(F.concat(done, F.array(step)))))
    tidy = F.when(place.rlike(r"^[^?#]*/\.{1,2}(/|$|[?#])"), F.concat(F.array_join(walked, "/"), F.regexp_extract(place, r"[?#].*$", 0))).otherwise(place)
    return (F.when(target == "", "").when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target)
            .when(target.startswith("//"), F.concat(F.regexp_extract(base, r"^[^/?#]+:", 0), target))
            .when(target.startswith("#"), F.concat(F.regexp_extract(base, r"^[^#]*", 0), target))
            .otherwise(F.concat(origin, tidy)))


def _tags(html: Column) -> Column:
    """The base, link and meta tags of a page: ``tag``, and its attributes by lower-case name."""
    def read(tag: Column) -> Column:
        names = F.transform(F.regexp_extract_all(tag, F.lit(_ATTRIBUTE), F.lit(1)), F.lower)
        values = F.transform(F.regexp_extract_all(tag, F.lit(_ATTRIBUTE), F.lit(2)), lambda v: F.replace(
            F.trim(F.regexp_replace(v, r"""^["']|["']$""", "")), F.lit("&amp;"), F.lit("&")))

        def value(name: str) -> Column:
            return F.coalesce(F.get(values, F.array_position(names, name).cast("int") - 1), F.lit("")).alias(name.replace("-", "_"))

        return F.struct(F.lower(F.substring(tag, 2, 4)).alias("tag"), *map(value, ("href", "rel", "http-equiv", "content")))

    return F.transform(F.regexp_extract_all(html, F.lit(_TAG), F.lit(0)), read)


def page_links(pages: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of URLs for the same content: a page with its canonical link, and with
    the target of its refresh redirect."""
    known = pages.where(F.col("url").contains("://"))

    def first(fits: Callable[[Column], Column], value: str) -> Column:
        return F.coalesce(F.get(F.filter("tags", fits), F.lit(0))[value], F.lit(""))

    canonical = first(lambda t: (t["tag"] == "link") & t["rel"].rlike(r"(?i)(^|\s)canonical(\s|$)"), "href")
    refresh = F.regexp_extract(first(lambda t: (t["tag"] == "meta") & (F.lower(t["http_equiv"]) == "refresh"), "content"), _TARGET, 1)
    base = first(lambda t: (t["tag"] == "base") & (t["href"] != ""), "href")
    linked = (known.where(F.col("html").rlike(r"(?i)canonical|refresh")).select("url", _tags(F.col("html")).alias("tags"))
              .select("url", base.alias("base"), F.explode(F.array(canonical, refresh)).alias("target")).where("target != ''")
              .withColumn("base", F.when(F.col("base") == "", F.col("url")).otherwise(resolve(F.col("url"), F.col("base")))))
    return linked.select(F.col("url").alias("a"), resolve(F.col("base"), F.col("target")).alias("b")).where("b LIKE '%://%'")


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], links: DataFrame | None = None,
               id_column: str = "page_id", default: str = "allow") -> DataFrame:
    """``id, host, path, rule, verdict`` for every page.

    ``links`` adds pairs ``a, b`` of URLs, such as redirects seen while crawling.  URLs
    without ``://`` and NULLs have an empty host and path, no aliases and the default verdict.
    Repeated rows are each judged; an empty table gives no rows.
    """
    found = written(page_links(pages))
    found = found if links is None else found.unionByName(links.select("a", "b"))
    groups = connected_components(found.select(normal(F.col("a")).alias("a"), normal(F.col("b")).alias("b")))
    decided = groups.withColumn("own", rule_for(host_of(F.col("node")), path_of(F.col("node")), rules)["verdict"])
    # "allow" sorts before "block".
    verdicts = decided.groupBy("root").agg(F.min("own").alias("inherited")).where("inherited IS NOT NULL")
    inherited = written(groups.join(verdicts, "root").select(F.col("node").alias("page"), "inherited"))
    rows = pages.select(F.col(id_column).alias("id"), normal(F.col("url")).alias("page"), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    return (rows.withColumn("own", rule_for(F.col("host"), F.col("path"), rules)).join(inherited, "page", "left")
            .select("id", "host", "path", F.col("own.rule").alias("rule"),
                    F.coalesce("own.verdict", "inherited", F.lit(default)).alias("verdict")))
