"""Judging web addresses by rules and by what their path templates have in common.

The addresses of a host form a tree of path segments. It is grown from the top
while a branch holds both blocked and allowed addresses. Among the branches
below one parent, segments that only a few addresses have, such as ids, become
one wildcard where there are many of them, and branches whose shares of blocked
addresses don't differ significantly are merged. A template is rejected when
the smoothed share of blocked ones among its labelled addresses is high. The
labels are the verdicts of the rules.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lightplan.llm.cluster import stored

ANY = "*"
# A segment with fewer addresses counts as rare; more rare siblings than this make a wildcard.
FEW_ADDRESSES = 5
MANY_SIBLINGS = 10
# Standard errors by which two shares must differ to count as different.
SIGNIFICANT = 1.96


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty for a null and for an address without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), ascii_uppercase, ascii_lowercase), part(2)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (``domain/path``) whose domain is the host's or above it and whose path begins the path; else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def smoothed(prior: Column | str, smoothing: float) -> Column:
    """Share of blocked among labelled addresses, drawn towards ``prior`` as if by ``smoothing`` further addresses."""
    return (F.col("blocked") + smoothing * (F.col(prior) if isinstance(prior, str) else prior)) / (F.col("labelled") + smoothing)


def counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("n", "labelled", "blocked")]


def grow_branches(rows: DataFrame, smoothing: float) -> DataFrame:
    """For each ``host``, ``template`` and next ``segment`` of ``rows``: the ``branch`` it belongs to, its ``share``, and whether it is ``mixed``."""
    parent = ["host", "template"]
    labels = [F.count("*").alias("n"), F.count("label").alias("labelled"), F.sum(F.coalesce("label", F.lit(0))).alias("blocked")]
    segments = rows.groupBy(*parent, "segment").agg(*labels, F.first("share").alias("prior"))
    few = F.col("n") < FEW_ADDRESSES
    rare = segments.where(few).groupBy(*parent).agg(F.count("*").alias("rare")).where(F.col("rare") > MANY_SIBLINGS)
    segments = segments.join(rare, parent, "left").withColumn("name", F.when(few & F.col("rare").isNotNull(), ANY).otherwise(F.col("segment")))
    branches = segments.groupBy(*parent, "name").agg(*counts(), F.first("prior").alias("prior"))
    # In the order of their shares, a branch joins the one before it unless the two differ. Those without labels are alike.
    ordered = Window.partitionBy(*parent, F.col("labelled") > 0).orderBy(F.col("blocked") / F.greatest("labelled", F.lit(1)), "name")
    last = lambda name: F.lag(name).over(ordered)
    both = (F.col("blocked") + last("blocked")) / (F.col("labelled") + last("labelled"))
    error = F.sqrt(both * (1 - both) * (1 / F.col("labelled") + 1 / last("labelled")))
    gap = F.col("blocked") / F.col("labelled") - last("blocked") / last("labelled")
    differs = F.when(F.col("labelled") > 0, F.coalesce((gap > SIGNIFICANT * error).cast("int"), F.lit(0))).otherwise(-1)
    branches = branches.withColumn("differs", differs).withColumn("alike", F.sum("differs").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    branches = branches.withColumn("alike", F.when(F.col("labelled") > 0, F.col("alike")).otherwise(-1))
    merged = branches.groupBy(*parent, "alike").agg(*counts(), F.first("prior").alias("prior"), F.min("name").alias("first"), F.count("*").alias("names"))
    name = F.concat("template", F.lit("/"), "first", F.when(F.col("names") > 1, "|..").otherwise(""))
    merged = merged.select(*parent, "alike", name.alias("branch"), smoothed("prior", smoothing).alias("new_share"), F.col("blocked").between(1, F.col("labelled") - 1).alias("mixed"))
    of_name = branches.select(*parent, "name", "alike").join(merged, [*parent, "alike"]).drop("alike")
    return segments.select(*parent, "segment", "name").join(of_name, [*parent, "name"]).drop("name")


def path_templates(judged: DataFrame, smoothing: float) -> DataFrame:
    """Adds ``template`` and ``share`` to rows with ``host``, ``path`` and ``label`` (1 blocked, 0 allowed, null unknown).

    Rows leave the tree where their branch is no longer mixed or their path ends, so
    deep paths cost further levels only where labels still disagree.
    """
    total = judged.agg(F.sum("label").alias("blocked"), F.count("label").alias("labelled")).first()
    overall = ((total.blocked or 0) + 0.5) / (total.labelled + 1)
    hosts = judged.groupBy("host").agg(F.count("label").alias("labelled"), F.sum(F.coalesce("label", F.lit(0))).alias("blocked"))
    hosts = hosts.select("host", smoothed(F.lit(overall), smoothing).alias("share"), F.col("blocked").between(1, F.col("labelled") - 1).alias("mixed"))
    rows = stored(judged.join(hosts, "host").withColumn("template", F.lit("")), "addresses")
    done, level = [], 1
    while True:
        # What stands before the first slash is no segment.
        segment = F.get(F.split("path", "/"), F.lit(level))
        grows = F.col("mixed") & segment.isNotNull()
        done.append(rows.where(~grows))
        rows = rows.where(grows).drop("mixed").withColumn("segment", segment)
        if rows.isEmpty():
            break
        found = rows.join(grow_branches(rows, smoothing), ["host", "template", "segment"])
        found = found.drop("template", "share", "segment").withColumnsRenamed({"branch": "template", "new_share": "share"})
        rows, level = stored(found, "addresses"), level + 1
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out.drop("mixed")


def judge_addresses(pages: DataFrame, key: str, url: str, rules: dict[str, str], smoothing: float = 5.0, reject_share: float = 0.7) -> DataFrame:
    """``key``, ``host``, ``path``, ``rule``, ``verdict`` (``allow`` or ``block``) and ``template`` of every address.

    ``rules`` maps ``domain/path`` to a verdict. Where none fits, an address is
    blocked when its template's smoothed share of blocked labels reaches
    ``reject_share``, so without any labels all are allowed. A null address has an
    empty host and path and is judged like any other. Repeated rows stay
    repeated. Other columns are not carried.
    """
    host, path = address_parts(F.col(url))
    parts = pages.select(F.col(key).alias("key"), host.alias("host"), path.alias("path"))
    verdict = F.lit(None).cast("string")
    for name, given in rules.items():
        verdict = F.when(F.col("rule") == name, given).otherwise(verdict)
    judged = parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules)).withColumn("given", verdict)
    found = path_templates(judged.withColumn("label", (F.col("given") == "block").cast("int")), smoothing)
    learned = F.when(F.col("share") >= reject_share, "block").otherwise("allow")
    return found.select(F.col("key").alias(key), "host", "path", "rule", F.coalesce("given", learned).alias("verdict"), "template")
