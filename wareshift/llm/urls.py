"""URL filter rules, indexed by their rarest literal token.

A rule names a site (a host with its subdomains and the start of a path) or
gives a pattern in which ``*`` stands for anything and ``^`` for a sign that is
neither letter nor digit (or the end). Each rule is filed under the one of its
whole tokens that fewest URLs contain. A URL's tokens then fetch the rules that
may fit, and only those run as regular expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` (``allow`` or ``block``) for the URLs that ``text`` fits; ``site`` rules come before patterns."""

    text: str
    verdict: str
    site: bool = False

    def regex(self) -> str:
        """Expression over host and path (site rules) or over the whole lower-cased URL (patterns)."""
        if self.site:
            host, slash, path = self.text.partition("/")
            return rf"^(?:[^/]*\.)?{_quoted(host)}{_quoted(slash + path)}"
        parts = {"*": ".*", "^": "(?:[^a-z0-9]|$)"}
        return "".join(parts.get(c) or _quoted(c) for c in self.text)

    def tokens(self) -> list[str]:
        """Runs of letters and digits that are whole tokens of every URL the rule fits."""
        whole = self.text.lower()
        found = [m for m in re.finditer("[a-z0-9]+", whole)]
        if self.site:
            # A path is fixed at its start only, so its last run may go on in the URL.
            return [m[0] for m in found if m.end() < len(whole)]
        return [m[0] for m in found if m.start() > 0 and whole[m.start() - 1] != "*" and m.end() < len(whole) and whole[m.end()] != "*"]


def _quoted(text: str) -> str:
    return re.sub(r"([^A-Za-z0-9/])", r"\\\1", text)


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both '' without ``://`` and for NULL."""
    host = F.regexp_extract(url, r"://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1)
    return F.coalesce(_lower_ascii(host), F.lit("")), F.coalesce(path, F.lit(""))


def _tokens(text: Column) -> Column:
    return F.array_distinct(F.array_remove(F.split(_lower_ascii(text), "[^A-Za-z0-9]+"), ""))


def _index(urls: DataFrame, rules: list[UrlRule]) -> DataFrame:
    """Rules with their number, expression and rarest token; a rule without whole tokens has none and is tried on every URL."""
    spark = urls.sparkSession
    listed = spark.createDataFrame(
        [(i, r.text, r.verdict, r.site, len(r.text), r.regex(), t) for i, r in enumerate(rules) for t in (dict.fromkeys(r.tokens()) or [None])],
        "number int, rule string, rule_verdict string, site boolean, length int, regex string, token string",
    )
    tokens = listed.select("token").where("token is not null").distinct()
    seen = urls.select(F.explode(_tokens(F.col("url"))).alias("token")).join(F.broadcast(tokens), "token").groupBy("token").agg(F.count("*").alias("seen"))
    rarity = F.struct(F.coalesce("seen", F.lit(0)).alias("seen"), "token")
    return listed.join(seen, "token", "left").groupBy("number", "rule", "rule_verdict", "site", "length", "regex").agg(F.min(rarity)["token"].alias("token"))


def judged_urls(pages: DataFrame, rules: list[UrlRule], id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """One row per page: id, ``host``, ``path``, ``rule`` (the site rule that fits, or NULL), ``verdict`` and ``pattern``.

    The longest site rule that fits decides; without one the longest pattern
    does (``pattern`` names it); a URL that nothing fits is allowed. ``rules`` is
    a list that the caller's session holds, so its index is small enough to send
    to every task. Defined results: a URL that is NULL or lacks ``://`` has an
    empty host and path and no site rule; of equally long rules the one listed
    first decides; repeated rows each get a row; other columns are ignored.
    """
    pages = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"))
    urls = pages.where("url is not null").select("url").distinct()
    index = F.broadcast(_index(urls, rules))
    host, path = host_and_path(F.col("url"))
    parts = urls.select("url", F.concat(host, path).alias("place"), _lower_ascii(F.col("url")).alias("lower"), (F.instr("url", "://") > 0).alias("whole"))
    # The empty token fetches the rules that have no token.
    fetched = parts.withColumn("token", F.explode(F.concat(_tokens(F.col("url")), F.array(F.lit(""))))).join(index.withColumn("token", F.coalesce("token", F.lit(""))), "token")
    fits = F.when(F.col("site"), F.col("whole") & F.expr("place rlike regex")).otherwise(F.expr("lower rlike regex"))
    rank = F.struct("site", "length", (-F.col("number")).alias("first"), "rule", "rule_verdict")
    best = fetched.where(fits).groupBy("url").agg(F.max(rank).alias("best"))
    host, path = host_and_path(F.col("url"))
    return pages.join(best, "url", "left").select(
        F.col("id").alias(id_column),
        host.alias("host"),
        path.alias("path"),
        F.when(F.col("best.site"), F.col("best.rule")).alias("rule"),
        F.coalesce("best.rule_verdict", F.lit("allow")).alias("verdict"),
        F.when(~F.col("best.site"), F.col("best.rule")).alias("pattern"),
    )
