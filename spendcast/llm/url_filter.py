"""Web addresses judged by rules and, where none fits, by path templates.

A rule is a host and the start of a path, such as `example.org/es/`. It holds
for the host and its subdomains, and the longest rule that fits wins. The
addresses that rules judge are also the labels for the rest. The paths of each
host form a tree of full depth, in which segments with digits are wildcards.
A branch stands alone if its labelled share differs from that of its place
beyond chance; all others at that place become one wildcard. A template is
blocked if its share of allowed addresses, smoothed towards that of all
labels, is below one half.

A null address, or one without `://`, has an empty host and path, which no
rule fits. Repeated rows are judged alike and counted each time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.llm.tables import stored, table

#: Rule to verdict.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Standard errors by which a branch must differ from its siblings to stand alone.
DIFFERENT = 2.6
#: Labels of average purity added to each template.
SMOOTHING = 10.0


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, with A-Z in lower case, and the path up to `?` or `#`."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    return (F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""

    def fits(rule: str) -> Column:
        name, slash, start = rule.partition("/")
        return F.concat(F.lit("."), host).endswith("." + name) & path.startswith(slash + start)

    return F.coalesce(*[F.when(fits(r), F.lit(r)) for r in sorted(rules, key=lambda r: (-len(r), r))])


def shape(path: Column) -> Column:
    """The path's segments, each with a slash after it; one with a digit is `*`."""
    return F.regexp_replace(F.regexp_replace(F.concat(path, F.lit("/")), "^/+|(?<=/)/+", ""), "[^/]*[0-9][^/]*", "*")


def branches(shape: Column) -> Column:
    """(place, segment, depth) for each step down the tree. The last segment is
    empty, so that a path's end is a branch beside those that go on."""
    parts = F.split(shape, "/")
    return F.transform(parts, lambda s, k: F.struct(
        F.array_join(F.slice(parts, F.lit(1), k), "/").alias("place"), s.alias("segment"), k.alias("depth")))


def judge_templates(shapes: DataFrame) -> DataFrame:
    """shapes: host, shape and the numbers of allowed and blocked addresses.
    host and shape with `template` and `blocked`."""
    good, all_ = F.sum("allowed"), F.sum("allowed") + F.sum("denied")
    steps = shapes.select("*", F.explode(branches(F.col("shape"))).alias("b")).select("host", "shape", "allowed", "denied", "b.*")
    branch = steps.groupBy("host", "place", "segment").agg(good.alias("good"), all_.alias("all")).filter("all > 0")
    place = branch.groupBy("host", "place").agg(F.sum("good").alias("place_good"), F.sum("all").alias("place_all"))
    share = F.col("place_good") / F.col("place_all")
    gap = F.abs(F.col("good") / F.col("all") - share) * F.sqrt("all")
    alone = (branch.join(place, ["host", "place"]).filter(gap > DIFFERENT * F.sqrt(share * (1 - share)))
             .select("host", "place", "segment", F.lit(True).alias("alone")))
    named = steps.join(alone, ["host", "place", "segment"], "left").withColumn("name", F.when(F.col("alone"), F.col("segment")).otherwise("*"))
    path = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("depth", "name"))), lambda s: s["name"]), "/")
    merged = (named.groupBy("host", "shape").agg(path.alias("path"), F.first("allowed").alias("allowed"), F.first("denied").alias("denied"))
              .withColumn("template", F.concat_ws("/", "host", F.regexp_replace("path", r"(?<![^/])\*(/\*)+$", "*"))))
    labels = shapes.agg(F.coalesce(F.try_divide(good, all_), F.lit(1.0)).alias("share")).first()["share"]
    purity = (good + SMOOTHING * labels) / (all_ + SMOOTHING)
    verdicts = merged.groupBy("template").agg((purity < 0.5).alias("blocked"))
    return merged.join(verdicts, "template").select("host", "shape", "template", "blocked")


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES, url: str = "url") -> DataFrame:
    """pages with host, path, rule, verdict (allow or block) and, where no
    rule fits, the template that decided. Columns of pages with these names are
    replaced, all others stay."""
    host, path = host_and_path(F.col(url))
    verdict = reduce(lambda c, r: c.when(F.col("rule") == r[0], r[1]), rules.items(), F.when(F.lit(False), ""))
    split = (pages.select(F.struct("*").alias("page"), host.alias("host"), path.alias("path"))
             .withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
             .withColumn("ruled", verdict)
             .withColumn("shape", shape(F.col("path"))))
    place = ["host", "shape"]
    shapes = stored(split.groupBy(*place).agg(F.count_if(F.col("ruled") == "allow").alias("allowed"),
                                              F.count_if(F.col("ruled") == "block").alias("denied")), "url_shapes")
    judged = split.join(judge_templates(shapes), place)
    found = {"host": F.col("host"), "path": F.col("path"), "rule": F.col("rule"),
             "verdict": F.coalesce("ruled", F.when(F.col("blocked"), "block").otherwise("allow")),
             "template": F.when(F.col("rule").isNull(), F.col("template"))}
    return judged.select(*[F.col("page")[c].alias(c) for c in pages.columns if c not in found],
                         *[c.alias(name) for name, c in found.items()])


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """One row per page: its host and path, the rule that fits and the verdict."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "template")
