"""URL filters: host and path rules, and trust along links for everything else.

Hosts whose pages the rules allow are trusted, those whose pages they block are not.
Personalised PageRank carries trust along the links and distrust against them: who is
linked from good hosts is probably good, who links to bad hosts is probably bad.  A host
with more distrust than trust is blocked.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vireo.sources.workspace import materialize

DAMPING = 0.85
# A host has settled when a step adds at most this share to what it has received.
TOLERANCE = 1e-4
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?((?:https?:)?//[^"'\s>]+)"""


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule (a host and the start of a path, like ``net/en``) that fits the host or a parent of it."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def propagate(links: DataFrame, seeds: DataFrame, damping: float = DAMPING) -> DataFrame:
    """``host`` and ``mass``: how often walks along ``links`` from the seeds visit each host.

    ``links`` has ``from``, ``to`` and ``n``; ``seeds`` has ``host`` and ``seed``, the
    number of walks that start there.  A walk goes on with probability ``damping`` and ends
    where no link leads on, so hosts that no link connects have no effect on each other.
    """
    shares = links.join(links.groupBy("from").agg(F.sum("n").alias("all")), "from").select("from", "to", (F.col("n") / F.col("all")).alias("share"))
    shares = materialize(shares, "link-shares")
    start = F.col("seed").cast("double")
    visits = materialize(seeds.where("seed > 0").select("host", start.alias("mass"), start.alias("last")), "visits")
    # Without a newly reached host all are reached; each then has to settle by its own measure.
    while (visits.agg(F.max(F.col("last") / F.col("mass"))).first()[0] or 0.0) > TOLERANCE:
        walking = visits.where("last > 0").select(F.col("host").alias("from"), "last")
        moved = shares.join(walking, "from").groupBy(F.col("to").alias("host")).agg((damping * F.sum(F.col("share") * F.col("last"))).alias("moved"))
        last = F.coalesce("moved", F.lit(0.0))
        visits = visits.drop("last").join(moved, "host", "full").select("host", (F.coalesce("mass", F.lit(0.0)) + last).alias("mass"), last.alias("last"))
        visits = materialize(visits.where("mass > 0"), "visits")
    return visits.select("host", "mass")


def host_links(pages: DataFrame) -> DataFrame:
    """``from``, ``to`` and ``n``: how many links lead from one host to another."""
    targets = F.transform(F.regexp_extract_all("html", F.lit(LINK), F.lit(1)), lambda x: F.when(x.startswith("//"), F.concat(F.lit("http:"), x)).otherwise(x))
    links = pages.select(url_host(F.col("url")).alias("from"), F.explode(targets).alias("to")).withColumn("to", url_host(F.col("to")))
    return links.where("from <> to AND from <> '' AND to <> ''").groupBy("from", "to").agg(F.count(F.lit(1)).alias("n"))


def judge_urls(pages: DataFrame, rules: Mapping[str, str], min_trust: float = 0.5) -> DataFrame:
    """``page_id``, ``url``, ``host``, ``path``, ``rule``, ``verdict`` and ``trust`` of each page.

    ``rules`` maps rules to ``allow`` or ``block``.  Where none fits, a page is blocked if
    its host's share of trust in all it received is below ``min_trust``; a host that
    received nothing has the trust 1.  A null url or one without ``://`` has an empty host.
    """
    judged = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = judged.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    ruled = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        ruled = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(ruled)
    judged = judged.withColumn("ruled", ruled)
    seeds = materialize(judged.groupBy("host").agg(F.count_if(F.col("ruled") == "allow").alias("good"), F.count_if(F.col("ruled") == "block").alias("bad")), "host-seeds")
    links = materialize(host_links(pages), "host-links")
    good = propagate(links, seeds.select("host", F.col("good").alias("seed"))).withColumnRenamed("mass", "good")
    against = links.select(F.col("to").alias("from"), F.col("from").alias("to"), "n")
    bad = propagate(against, seeds.select("host", F.col("bad").alias("seed"))).withColumnRenamed("mass", "bad")
    both = good.join(bad, "host", "full").na.fill(0.0, ["good", "bad"]).where("good + bad > 0")
    trust = both.select("host", (F.col("good") / (F.col("good") + F.col("bad"))).alias("trust"))
    judged = judged.join(trust, "host", "left").na.fill(1.0, ["trust"])
    verdict = F.coalesce("ruled", F.when(F.col("trust") < min_trust, "block").otherwise("allow"))
    return judged.select("page_id", "url", "host", "path", "rule", verdict.alias("verdict"), "trust")
