"""Verdicts on page addresses from rules and, where none fits, from the host's reputation.

Reputation is learnt from labelled pages.  A host with few labels says little, so its
share of bad pages is shrunk towards that of its registered domain, that one towards its
suffix and that one towards the whole web.  Each level's prior is a beta distribution
whose strength is estimated from how much the level's members differ (method of
moments): if they all look alike the prior is strong, if they differ it is weak.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargolens.sinks.files import stored

# Prior strength, in pages, where a level has too few members to estimate it, and its bounds.
DEFAULT_STRENGTH, LEAST_STRENGTH, MOST_STRENGTH = 10.0, 1.0, 1000.0


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, with A-Z lowered."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark, hash or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (``host/path``) that covers the page, or null.

    A rule covers its host and all hosts below it, if the page's path starts with the
    rule's.  ``rules`` is configuration, compiled into one conditional expression.
    """
    fits = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        rule_host, slash, rule_path = rule.partition("/")
        covered = (host == rule_host) | host.endswith("." + rule_host)
        fits = F.when(covered & path.startswith(slash + rule_path), rule).otherwise(fits)
    return fits


def registered_domain(host: Column, level: int = 2) -> Column:
    """The last ``level`` labels of a host name, without a port; hosts with fewer keep theirs."""
    return F.substring_index(F.regexp_replace(host, ":[0-9]*$", ""), ".", -level)


def prior_strength(members: DataFrame) -> float:
    """How many pages the prior counts for, from members with ``n``, ``bad`` and ``prior``."""
    noise = F.col("prior") * (1 - F.col("prior"))
    seen = F.col("n") * F.pow(F.col("bad") / F.col("n") - F.col("prior"), 2)
    fit = members.where("n > 0").agg(
        F.count("*").alias("members"), F.sum(seen - noise).alias("excess"), F.sum((F.col("n") - 1) * noise).alias("scale"),
    ).first()
    if fit.members < 3:
        return DEFAULT_STRENGTH
    if fit.excess <= 0:
        return MOST_STRENGTH
    return min(max(fit.scale / fit.excess - 1, LEAST_STRENGTH), MOST_STRENGTH)


def host_reputation(pages: DataFrame, certainty: float = 1.645) -> DataFrame:
    """Estimated share of bad pages of every host, with a lower and an upper bound.

    ``pages`` has one row per page: its ``host`` and ``bad`` (0, 1, or null if nobody
    labelled it).  Returns ``(host, share, lower, upper)``, one row per host; the bounds
    lie ``certainty`` standard deviations of the posterior from the share.  Hosts without
    labels get what their domain, suffix or the whole web suggests; if no page at all has
    a label, every share is one half.  Repeated rows count as often as they occur.

    Pages are counted by host first, so later steps see one row per host however many
    pages it has; the driver only gets one row of sums per level.
    """
    hosts = pages.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
    hosts = hosts.select("host", registered_domain(F.col("host"), 1).alias("suffix"),
                         registered_domain(F.col("host"), 2).alias("domain"), "n", "bad")
    hosts = stored(hosts, "host-counts")
    n, bad = hosts.agg(F.sum("n"), F.sum("bad")).first()
    prior = F.lit((bad + 1) / (n + 2) if n else 0.5)
    above = None
    for level in ("suffix", "domain", "host"):
        parent = {"suffix": [], "domain": ["suffix"], "host": ["domain"]}[level]
        members = hosts.groupBy(level, *parent).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        members = members.withColumn("prior", prior) if above is None else members.join(above, parent)
        strength = prior_strength(members)
        total = F.col("n") + strength
        share = (F.col("bad") + F.col("prior") * strength) / total
        shrunk = members.select(level, share.alias("share"), F.sqrt(share * (1 - share) / (total + 1)).alias("deviation"))
        above = shrunk.select(level, F.col("share").alias("prior"))
    margin = certainty * F.col("deviation")
    return shrunk.select("host", "share", F.greatest(F.col("share") - margin, F.lit(0.0)).alias("lower"),
                         F.least(F.col("share") + margin, F.lit(1.0)).alias("upper"))


def judge_urls(pages: DataFrame, rules: dict[str, str], block_share: float = 0.5,
               id_col: str = "page_id", url_col: str = "url", bad_col: str = "bad") -> DataFrame:
    """Allow or block every page address.

    The longest fitting rule decides (``rules`` maps ``host/path`` to ``allow`` or
    ``block``).  Elsewhere the host is blocked if even the lower bound of its share of
    bad pages exceeds ``block_share``.  Returns the id, ``host``, ``path``, ``rule`` (null
    if none fits), ``verdict`` and the host's ``bad_share``, one row per row of ``pages``.
    Null addresses and those without ``://`` have an empty host, which is judged like any
    other.  Columns besides the three named are ignored.
    """
    url = F.col(url_col)
    parted = pages.select(F.col(id_col), url_host(url).alias("host"), url_path(url).alias("path"), F.col(bad_col).alias("bad"))
    judged = parted.join(host_reputation(parted), "host")
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    by_host = F.when(F.col("lower") > block_share, "block").otherwise("allow")
    by_rule = F.element_at(F.create_map(*(F.lit(x) for pair in rules.items() for x in pair)), F.col("rule")) if rules else F.lit(None)
    judged = judged.select(id_col, "host", "path", rule.alias("rule"), "share", by_host.alias("by_host"))
    return judged.select(id_col, "host", "path", "rule", F.coalesce(by_rule, "by_host").alias("verdict"),
                         F.col("share").alias("bad_share"))
