"""Judges web addresses by rules, and by what is known of addresses built alike.

The addresses of each host form a tree of path segments. Segments that few addresses have,
such as article numbers, become wildcards; branches whose known addresses are bad about
equally often are merged. What is left are templates such as `/en/*`. A template is
rejected if enough of its known addresses are bad.

The tree grows level by level. A level is one aggregation over all addresses and a join
with the branches that it keeps, of which a node has at most 1 / BRANCH_SHARE.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfprice.llm.tables import broadcast_if_small, stored

#: A segment is a branch if so many addresses, and this share of its siblings' addresses, have it.
BRANCH_URLS, BRANCH_SHARE = 5, 0.02
#: Levels of the tree. Whatever follows in a path counts as part of its last segment.
LEVELS = 8
#: Error rate at which two branches pass as different (Hoeffding's bound on both shares).
ALPHA = 0.05
#: Smoothing: every template starts with so many known addresses, of which this share is bad.
PRIOR_URLS, PRIOR_BAD = 10, 0.1
REJECT_FROM = 0.5
WILDCARD = "*"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address; both are empty if it is null or has no '://'."""
    def part(group: int) -> Column:
        return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))

    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def _host_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """For each host, the rules of its own and its parent domains, longest first."""
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    by_length = F.struct((-F.length("domain") - F.length("start")).alias("order"),
                         (F.col("verdict") != "block").alias("mild"), "domain", "start", "verdict")
    named = rules.select(F.col("host").alias("domain"), F.col("path").alias("start"), "verdict")
    return (hosts.select("host", F.explode(suffixes).alias("domain")).join(broadcast_if_small(named), "domain")
            .groupBy("host").agg(F.sort_array(F.collect_set(by_length)).alias("rules")))


def apply_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the longest rule that fits each address (like `example.com/de/`) and its verdict, or nulls.

    `urls` has host and path, `rules` has host, path and verdict (block or allow). A rule fits
    its host and all subdomains, if the path starts with its own. Of rules of equal length,
    one that blocks goes first.
    """
    known = broadcast_if_small(_host_rules(urls.select("host").distinct(), rules))
    fits = F.get(F.filter("rules", lambda r: F.startswith(F.col("path"), r["start"])), F.lit(0))
    return (urls.join(known, "host", "left").withColumn("_rule", fits)
            .select(*urls.columns, F.concat("_rule.domain", "_rule.start").alias("rule"),
                    F.col("_rule.verdict").alias("verdict")))


def _branches(urls: DataFrame) -> DataFrame:
    """The next segments that are branches of their node, with the name of the branch that they join.

    Siblings with known addresses are lined up by their share of bad ones. A new branch begins
    where the share differs from the one before by more than chance allows; siblings without
    known addresses stay alone, as nothing shows them to be alike.
    """
    node = Window.partitionBy("host", "template")
    segments = (urls.where("segment IS NOT NULL").groupBy("host", "template", "segment")
                .agg(F.count("*").alias("n"), F.count("bad").alias("known"), F.count_if("bad").alias("n_bad")))
    # A node has many segments when they are article numbers: sum them before any window.
    sizes = segments.groupBy("host", "template").agg(F.sum("n").alias("siblings"))
    kept = (segments.where(F.col("n") >= BRANCH_URLS).join(sizes, ["host", "template"])
            .where(F.col("n") >= BRANCH_SHARE * F.col("siblings")))
    share = F.try_divide("n_bad", "known")
    line = node.orderBy(F.col("known") == 0, share, "segment")
    spread = F.try_divide(F.lit(1.0), F.sqrt("known"))
    bound = math.sqrt(math.log(2 / ALPHA) / 2) * (spread + F.lag(spread).over(line))
    alike = (F.col("known") > 0) & (share - F.lag(share).over(line) <= bound)
    merged = (kept.withColumn("starts", F.when(F.coalesce(alike, F.lit(False)), 0).otherwise(1))
              .withColumn("branch", F.sum("starts").over(line)))
    names = F.sort_array(F.collect_list("segment").over(Window.partitionBy("host", "template", "branch")))
    return merged.select("host", "template", "segment", F.array_join(names, "|").alias("branch"))


def with_templates(urls: DataFrame) -> DataFrame:
    """Add the path template of each address, learned from all addresses of its host.

    `urls` has host, path and bad (true, false, or null if not known). Repeated addresses
    count as often as they occur.
    """
    state = (urls.withColumn("template", F.lit(""))
             .withColumn("rest", F.split(F.regexp_replace("path", "^/", ""), "/", LEVELS)))
    levels = state.agg(F.max(F.size("rest"))).first()[0] or 0
    for level in range(levels):
        state = stored(state.withColumn("segment", F.get("rest", F.lit(level))), "url_templates")
        branches = broadcast_if_small(_branches(state))
        further = F.concat("template", F.lit("/"), F.coalesce("branch", F.lit(WILDCARD)))
        state = (state.join(branches, ["host", "template", "segment"], "left")
                 .withColumn("template", F.when(F.col("segment").isNull(), F.col("template")).otherwise(further))
                 .drop("segment", "branch"))
    return state.drop("rest")


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """A verdict on every address: that of the longest rule that fits, else that of its template.

    Addresses that a rule decides are the known ones; the others learn from them. Returns
    page_id, host, path, rule (null if none fits), verdict (allow or block), template and
    bad_share, the smoothed share of bad addresses among the template's known ones. A
    template without known addresses is allowed. Null addresses have an empty host and path.
    Only page_id and url are read; repeated rows are judged alike.
    """
    host, path = split_url(F.col("url"))
    ruled = apply_rules(pages.select("page_id", host.alias("host"), path.alias("path")), rules)
    placed = stored(with_templates(ruled.withColumn("bad", F.col("verdict") == "block")), "url_templates")
    share = (F.count_if("bad") + PRIOR_URLS * PRIOR_BAD) / (F.count("bad") + PRIOR_URLS)
    templates = placed.groupBy("host", "template").agg(share.alias("bad_share"))
    learned = F.when(F.col("bad_share") >= REJECT_FROM, "block").otherwise("allow")
    return (placed.join(broadcast_if_small(templates), ["host", "template"])
            .select("page_id", "host", "path", "rule", F.coalesce("verdict", learned).alias("verdict"),
                    "template", "bad_share"))
