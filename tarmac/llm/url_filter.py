"""URL filtering by path templates.

Every host has a tree of path segments. Where a place in a tree has many different
segments, they are generalised into a wildcard, which leaves a few templates per host.
Rules and judged examples give some urls a label. Branches of one host with the same shape are merged
where both have labels and these don't differ significantly. A template is rejected if
the smoothed share of blocked urls in its branch is above a limit; the smoothing leans
on the host's domain, and that on all labelled urls. Labels say nothing about templates
that have none: those get the share over all labelled urls.

Edge cases: a null url, or one without ``://``, has an empty host and path; repeated
urls count each time; without any label everything is allowed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.storage import saved

#: Levels of the tree; deeper segments count as one.
DEPTH = 6
#: A place with more different segments than this, and than a twentieth of its urls, gets a wildcard.
MOST_SEGMENTS = 8
#: Labels that the smoothing adds.
PRIOR_WEIGHT = 5.0


@dataclass(frozen=True)
class Rule:
    """``place`` is a host and a path start; the rule holds for its subdomains too."""

    place: str
    verdict: str


def split_url(url) -> tuple:
    """Host (A-Z lower-cased) and path as columns."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(host, upper, lower), F.lit("")), F.coalesce(path, F.lit(""))


def _rule_fits(rule: Rule):
    host, slash, path = rule.place.partition("/")
    return ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(slash + path)


def templates(urls: DataFrame) -> DataFrame:
    """Distinct (host, path) of ``urls`` with ``template``, an array of segments or wildcards.

    Each level reads its predecessor twice, so every level is written once.
    """
    paths = urls.groupBy("host", "path").agg(F.count("*").alias("n"))
    parts = F.split(F.regexp_replace("path", "^/|/$", ""), "/", DEPTH)
    paths = paths.withColumn("parts", parts).withColumn("template", F.expr("cast(array() as array<string>)"))
    paths = saved(paths, "paths")
    for level in range(DEPTH):
        here = paths.where(F.size("parts") > level)
        sizes = here.groupBy("host", "template", F.col("parts")[level].alias("part")).agg(F.sum("n").alias("n")) \
            .groupBy("host", "template").agg(F.count("*").alias("different"), F.sum("n").alias("total"))
        wide = sizes.where((F.col("different") > MOST_SEGMENTS) & (F.col("different") * 20 > F.col("total"))) \
            .select("host", "template", F.lit(True).alias("wide"))
        part = F.when(F.col("wide"), F.lit("*")).otherwise(F.col("parts")[level])
        paths = saved(paths.join(wide, ["host", "template"], "left").withColumn("template", F.when(
            F.size("parts") > level, F.concat("template", F.array(part))).otherwise(F.col("template"))).drop("wide"), "paths")
    return paths.select("host", "path", "template")


def _purity(blocked, labelled, prior):
    return (blocked + PRIOR_WEIGHT * prior) / (labelled + PRIOR_WEIGHT)


def judge_urls(pages: DataFrame, rules: list[Rule], most_blocked: float = 0.5,
               labelled: DataFrame | None = None) -> DataFrame:
    """Per page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``blocked_share``.

    ``labelled`` holds judged examples, with ``url`` and ``verdict`` (allow or block). They
    count as evidence about their templates, as urls with a rule do.
    """
    host, path = split_url(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule = verdict = F.lit(None).cast("string")
    for each in sorted(rules, key=lambda r: (len(r.place), r.place)):  # the longest comes last and wins
        rule = F.when(_rule_fits(each), each.place).otherwise(rule)
        verdict = F.when(_rule_fits(each), each.verdict).otherwise(verdict)
    urls = urls.withColumn("rule", rule).withColumn("by_rule", verdict)

    evidence = urls.select("host", "path", F.col("by_rule").alias("label"))
    if labelled is not None:
        evidence = evidence.union(labelled.select(host, path, "verdict"))
    labels = evidence.groupBy("host", "path").agg(
        F.count("label").alias("labelled"), F.count(F.when(F.col("label") == "block", 1)).alias("blocked"))
    known = templates(evidence).join(labels, ["host", "path"])
    shape = F.concat_ws("/", F.slice("template", 2, DEPTH))
    known = known.withColumn("branch", F.coalesce(F.get("template", F.lit(0)), F.lit(""))).withColumn("shape", shape) \
        .withColumn("domain", F.substring_index("host", ".", -2))
    known = saved(known, "labels")
    total = lambda by, name: known.groupBy(*by).agg(
        F.sum("blocked").alias(f"blocked_{name}"), F.sum("labelled").alias(f"labelled_{name}"))
    branches = total(["domain", "host", "shape", "branch"], "own")
    branches = branches.join(total(["host", "shape"], "merged"), ["host", "shape"]) \
        .join(total(["domain"], "domain"), "domain").join(F.broadcast(total([], "all")))  # a single row
    # Two shares differ significantly beyond two standard errors of their difference.
    pooled = F.expr("try_divide(blocked_merged, labelled_merged)")
    error = F.sqrt(pooled * (1 - pooled) / F.col("labelled_own"))
    differs = (F.col("labelled_own") > 0) & (
        F.abs(F.expr("try_divide(blocked_own, labelled_own)") - pooled) > 2 * error)
    everywhere = F.coalesce(F.expr("try_divide(blocked_all, labelled_all)"), F.lit(0.0))
    of_domain = _purity(F.col("blocked_domain"), F.col("labelled_domain"), everywhere)
    share = F.when(F.col("labelled_own") == 0, everywhere).when(differs, _purity(F.col("blocked_own"), F.col("labelled_own"), of_domain)) \
        .otherwise(_purity(F.col("blocked_merged"), F.col("labelled_merged"), of_domain))
    branches = branches.select("host", "shape", "branch", share.alias("blocked_share"))
    judged = known.join(branches, ["host", "shape", "branch"]).select(
        "host", "path", F.concat(F.lit("/"), F.array_join("template", "/")).alias("template"), "blocked_share")
    by_template = F.when(F.col("blocked_share") > most_blocked, "block").otherwise("allow")
    return urls.join(judged, ["host", "path"]).select(
        "page_id", "host", "path", "rule", F.coalesce("by_rule", by_template).alias("verdict"), "template", "blocked_share")
