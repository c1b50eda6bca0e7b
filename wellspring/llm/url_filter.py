"""URL filter: judge addresses by host rules, and where no rule fits by path templates learned from them.

Each host's paths form a tree of segments. Rare values of a segment become a wildcard, and so do
frequent ones whose share of blocked pages doesn't differ from their siblings'. A template is
rejected if its smoothed share of blocked pages among those with a known verdict is too high. It
is all DataFrame operations: a pass over the addresses for each level of the tree.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspring.llm.batches import stored


@dataclass(frozen=True)
class Rule:
    """Allow or block the pages of a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @classmethod
    def parse(cls, text: str) -> Rule:
        """From text such as ``block example.org/en/``."""
        verdict, place = text.split(" ")
        host, slash, rest = place.partition("/")
        return cls(verdict, host, slash + rest)


def _judge(rules: list[Rule], host: Column, path: Column) -> Column:
    """The longest rule that fits as a struct of ``rule`` and ``verdict``, else NULL."""
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        out = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(out)
    return out


def _smoothed(blocked: Column, judged: Column, prior: Column | float, weight: float) -> Column:
    return (blocked + weight * (F.lit(prior) if isinstance(prior, float) else prior)) / (judged + weight)


def _templates(pages: DataFrame, min_pages: int, min_share: float) -> DataFrame:
    """Add ``template``: the path with variable and like-judged segments as wildcards.

    Each pass decides one level of the trees of all hosts and stores the pages with it. The walk ends
    where fewer than ``min_pages`` pages of a host share a template: all deeper segments are wildcards.
    """
    level, ended = 0, []
    pages = pages.withColumn("template", F.lit(""))
    while True:
        value = F.get("segments", F.lit(level))
        children = stored(
            pages.where(value.isNotNull())
            .groupBy("host", "template", value.alias("value"))
            .agg(F.count("*").alias("n"), F.count("blocked").alias("judged"), F.sum("blocked").alias("blocked")),
            "url_branches",
        )
        parents = children.groupBy("host", "template").agg(
            F.sum("n").alias("all_n"), F.sum("judged").alias("all_judged"), F.sum("blocked").alias("all_blocked")
        )
        if parents.where(F.col("all_n") >= min_pages).isEmpty():
            wildcards = F.repeat(F.lit("/*"), F.size("segments") - level)
            return reduce(DataFrame.unionByName, ended, pages.withColumn("template", F.concat("template", wildcards)))
        rate = F.col("all_blocked") / F.col("all_judged")
        spread = F.sqrt(rate * (1 - rate) / F.col("judged")) + 1 / F.col("judged")
        differs = F.abs(F.col("blocked") / F.col("judged") - rate) > 2 * spread
        fixed = (
            children.where(F.col("n") >= min_pages)
            .join(parents, ["host", "template"])
            .where((F.col("n") >= min_share * F.col("all_n")) & (differs | (F.col("judged") == 0) | (F.col("n") == F.col("all_n"))))
            .select("host", "template", "value", F.lit(True).alias("fixed"))
        )
        step = F.when(F.col("fixed"), F.col("value")).otherwise("*")
        pages = stored(
            pages.withColumn("value", value)
            .join(fixed, ["host", "template", "value"], "left")
            .withColumn("template", F.when(F.col("value").isNull(), F.col("template")).otherwise(F.concat("template", F.lit("/"), step)))
            .drop("value", "fixed"),
            "url_levels",
        )
        level += 1
        ended.append(pages.where(F.size("segments") <= level))
        pages = pages.where(F.size("segments") > level)


def judge_urls(
    pages: DataFrame,
    rules: list[str],
    id_column: str = "page_id",
    min_pages: int = 5,
    min_share: float = 0.02,
    weight: float = 4.0,
    most_blocked: float = 0.5,
) -> DataFrame:
    """Return the id, ``host``, ``path``, ``rule``, ``verdict`` and ``template`` of every page.

    The host is what stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with
    A-Z lower-cased; the path goes on to ``?``, ``#`` or the end. Both are empty for a NULL url
    or one without ``://``. The longest fitting rule decides; without one, a page is blocked if
    its template's share of blocked pages exceeds ``most_blocked``. That share is smoothed by
    ``weight`` pages of the same template on all hosts, and that again by all judged pages.

    A segment value stays apart in the tree if it holds ``min_pages`` pages and ``min_share`` of
    its siblings'. Repeated rows are judged alike.
    """
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(F.col("url"), F.lit(""))
    rows = pages.select(
        F.col(id_column),
        F.translate(F.regexp_extract(url, parts, 1), string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        F.regexp_extract(url, parts, 2).alias("path"),
    )
    found = _judge([Rule.parse(r) for r in rules], F.col("host"), F.col("path"))
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    rows = rows.select("*", found.alias("found"), segments.alias("segments")).withColumn(
        "blocked", (F.col("found.verdict") == "block").cast("int")
    )
    rows = stored(_templates(rows, min_pages, min_share), "url_templates")
    own = rows.groupBy("host", "template").agg(F.count("blocked").alias("judged"), F.coalesce(F.sum("blocked"), F.lit(0)).alias("blocked"))
    own = stored(own, "url_template_counts")
    total = own.agg(F.sum("blocked"), F.sum("judged")).first()
    overall = (total[0] or 0) / max(1, total[1] or 0)
    shared = own.groupBy("template").agg(_smoothed(F.sum("blocked"), F.sum("judged"), float(overall), weight).alias("prior"))
    shares = stored(
        own.join(shared, "template").select(
            "host", "template", _smoothed(F.col("blocked"), F.col("judged"), F.col("prior"), weight).alias("share")
        ),
        "url_template_shares",
    )
    learned = F.when(F.col("share") > most_blocked, "block").otherwise("allow")
    return rows.join(shares, ["host", "template"], "left").select(
        id_column, "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", learned).alias("verdict"), "template"
    )
