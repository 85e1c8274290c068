"""URL filter: explicit host rules, and a tree of path templates judged by labelled pages.

Paths of a host are generalised level by level, as long as there are pages
enough to split: a segment that only few pages share becomes a wildcard.  Each
template inherits the judgement of the branch above it unless its own labelled
pages differ from it beyond chance, so similar branches are judged as one.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideway.session import checkpoint_root

WILDCARD = "*"


def url_host(url: str) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A to Z in lower case."""
    host = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: str) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def match_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of rule and verdict, or null.

    A rule is a verdict and a text such as ``example.org/blog/``: it fits the
    host and all its subdomains if the path starts with the rule's.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def path_templates(pages: DataFrame, least_rows: int) -> DataFrame:
    """Templates of all paths: (host, _parts, template, _rows), one row for each host and path.

    ``pages`` has the columns host and path.  A segment stays as it is if at
    least ``least_rows`` pages below the same branch have it, however large
    the host is.  The tree grows while any branch has as many pages that go on.
    """
    pages = pages.withColumn("_parts", path_parts()).withColumn("template", F.array().cast("array<string>"))
    # Distinct paths with their counts: the tree is grown on these, not on pages.
    tree = pages.groupBy("host", "_parts", "template").agg(F.count("*").alias("_rows")).checkpoint()
    level = 0
    while True:
        level += 1
        here = tree.withColumn("_part", F.try_element_at("_parts", F.lit(level)))
        counts = here.filter("_part is not null").groupBy("host", "template", "_part").agg(F.sum("_rows").alias("_n"))
        if counts.groupBy("host", "template").agg(F.sum("_n").alias("_n")).filter(F.col("_n") >= least_rows).isEmpty():
            return tree
        common = counts.filter(F.col("_n") >= least_rows).select("host", "template", "_part", F.lit(True).alias("_common"))
        step = F.when(F.col("_part").isNull(), F.array().cast("array<string>")).otherwise(
            F.array(F.when(F.col("_common"), F.col("_part")).otherwise(F.lit(WILDCARD))))
        tree = (here.join(common, ["host", "template", "_part"], "left")
                .withColumn("template", F.concat("template", step)).drop("_part", "_common").checkpoint())


def path_parts() -> Column:
    """Segments of the column path."""
    return F.split(F.regexp_replace("path", "^/", ""), "/")


def judge_urls(pages: DataFrame, labels: DataFrame, rules: Sequence[tuple[str, str]] = (), key: str = "page_id",
               url: str = "url", most_bad: float = 0.5, prior_rows: float = 10.0, differs: float = 2.0,
               least_rows: int = 20) -> DataFrame:
    """A verdict for every page: (key, host, path, rule, verdict, template, purity).

    ``labels`` has the key and ``bad`` (0 or 1) of some pages.  The longest
    fitting rule decides.  Otherwise the page's template is blocked if its
    smoothed share of bad pages exceeds ``most_bad``.  A branch whose share
    lies within ``differs`` standard errors of its parent's is merged with it
    and takes its share.  Null urls and urls without a scheme have an empty
    host and path and are judged like the rest.  Repeated pages are judged
    alike and repeated labels count each time.
    """
    checkpoint_root(pages.sparkSession)
    found = pages.select(F.col(key), url_host(url).alias("host"), url_path(url).alias("path"))
    parts = path_parts()
    tree = path_templates(found, least_rows)
    marked = labels.filter("bad is not null").select(F.col(key).alias("_key"), F.col("bad").cast("double").alias("bad"))
    seen = (found.join(marked, F.col(key) == F.col("_key")).withColumn("_parts", parts)
            .groupBy("host", "_parts").agg(F.count("*").alias("n"), F.sum("bad").alias("bad")))
    known = (tree.join(seen, ["host", "_parts"], "left")
             .groupBy("host", "template").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).checkpoint())
    overall = known.agg((F.coalesce(F.sum("bad"), F.lit(0.0)) + 1) / (F.coalesce(F.sum("n"), F.lit(0)) + 2)).first()[0]
    branches = (known.withColumn("_level", F.explode(F.sequence(F.lit(0), F.size("template"))))
                .withColumn("branch", F.expr("slice(template, 1, _level)"))
                .groupBy("host", "branch").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
                                               F.coalesce(F.sum("bad"), F.lit(0.0)).alias("bad")).checkpoint())
    judged = known.select("host", "template").withColumn("purity", F.lit(overall))
    for level in range((branches.agg(F.max(F.size("branch"))).first()[0] or 0) + 1):  # from the host down to the whole template
        at = branches.filter(F.size("branch") == level)
        own = (F.col("bad") + prior_rows * F.col("purity")) / (F.col("n") + prior_rows)
        error = F.sqrt(F.col("purity") * (1 - F.col("purity")) / F.greatest(F.col("n"), F.lit(1)))
        apart = F.abs(F.col("bad") / F.greatest(F.col("n"), F.lit(1)) - F.col("purity")) > differs * error
        judged = (judged.withColumn("branch", F.when(F.size("template") >= level, F.slice("template", 1, level)))
                  .join(at, ["host", "branch"], "left")
                  .withColumn("purity", F.when((F.col("n") > 0) & apart, own).otherwise(F.col("purity")))
                  .select("host", "template", "purity"))
    by_path = tree.select("host", "_parts", "template").join(judged, ["host", "template"])
    verdict = F.when(F.col("purity") > most_bad, F.lit("block")).otherwise(F.lit("allow"))
    return (found.withColumn("_parts", parts).join(by_path, ["host", "_parts"], "left")
            .withColumn("_rule", match_rule(F.col("host"), F.col("path"), rules))
            .select(F.col(key), "host", "path", F.col("_rule.rule").alias("rule"),
                    F.coalesce(F.col("_rule.verdict"), verdict).alias("verdict"),
                    F.concat(F.lit("/"), F.array_join("template", "/")).alias("template"), "purity"))
