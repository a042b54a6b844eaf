"""URL filter: hand-kept rules, and the reputation of hosts where no rule applies.

Pages with a known outcome (good or not) count for their host, its registered
domain and its public suffix. Each level's share of good pages is shrunk
towards the level above with a beta-binomial prior, whose strength comes from
how much the groups of that level differ. So a host with many known pages
speaks for itself, one with few follows its domain, and an unknown one its
suffix. A page is blocked where even the upper bound of its host's share of
good pages is too low.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostat.llm.tables import free_name, saved

#: Labels that belong to the public suffix when a country code follows, as in co.uk.
SECOND_LEVEL = ["ac", "co", "com", "edu", "gov", "net", "org"]
#: A host is blocked if its share of good pages is below a half with 95 % certainty.
LEAST_GOOD, DEVIATIONS = 0.5, 1.645


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, in lower case, and path of a URL; both empty for null or without ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def rule_for(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest rule that fits, or null.

    A rule is a host and the beginning of a path, like ``example.org/en/``. It
    fits the host and all its subdomains. Rules are kept by hand: each one is
    a condition of the plan.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        site, slash, rest = rule.partition("/")
        fits = ((host == site) | F.endswith(host, F.lit("." + site))) & F.startswith(path, F.lit(slash + rest))
        found = F.when(fits, rule).otherwise(found)
    return found


def domain_and_suffix(host: Column) -> tuple[Column, Column]:
    """Registered domain and public suffix of a host; an IP address is its own domain and has no suffix."""
    name = F.regexp_replace(F.regexp_replace(host, r"^.*@", ""), r"\.?(:[0-9]*)?$", "")
    labels = F.split(name, r"\.")
    country = (F.length(F.get(labels, F.size(labels) - 1)) == 2) & F.get(labels, F.size(labels) - 2).isin(SECOND_LEVEL)
    size = F.when(country & (F.size(labels) > 2), 2).otherwise(1)
    domain, suffix = (F.array_join(F.slice(labels, F.greatest(F.size(labels) - n, F.lit(0)) + 1, n), ".") for n in (size + 1, size))
    address = F.rlike(name, F.lit(r"^[0-9.]+$")) | F.startswith(name, F.lit("["))
    return F.when(address, name).otherwise(domain), F.when(address, "").otherwise(suffix)


def _shrunk(groups: DataFrame) -> DataFrame:
    """Add ``share``, the posterior mean, and ``weight``, the posterior's size in pages, to groups with ``known`` and ``good`` pages and a ``prior`` share.

    In a beta-binomial model, good pages scatter around their expected number
    by more than chance; the excess gives the correlation within a group, and
    that the prior's strength, by the method of moments.
    """
    n, chance = F.col("known"), F.col("prior") * (1 - F.col("prior"))
    scatter = F.sum(F.pow(F.col("good") - n * F.col("prior"), 2) - n * chance)
    excess, pairs = groups.agg(scatter, F.sum(n * (n - 1) * chance)).first()
    alike = min(max(excess / pairs, 0.001), 0.9) if pairs else 0.5
    strength = 1 / alike - 1
    weight = n + F.lit(strength)
    return groups.withColumns({"share": (F.col("good") + strength * F.col("prior")) / weight, "weight": weight})


def reputations(pages: DataFrame, host: str = "host", good: str = "good") -> DataFrame:
    """(host, share, weight): the expected share of good pages of every host of ``pages``, and how many pages that is worth.

    ``good`` is true, false or, for pages without a known outcome, null. Only
    counts are gathered per host, so one host may have most of the pages. The
    host must not be null. Without any known outcome all shares are a half.
    """
    counts = [F.count("good").alias("known"), F.count_if("good").alias("good")]
    hosts = pages.select(F.col(host).alias("host"), F.col(good).alias("good")).groupBy("host").agg(*counts)
    domain, suffix = domain_and_suffix(F.col("host"))
    hosts = saved(hosts.withColumns({"domain": domain, "suffix": suffix}), "hosts")
    sums = [F.sum("known").alias("known"), F.sum("good").alias("good")]
    domains = hosts.groupBy("domain", "suffix").agg(*sums)
    suffixes = domains.groupBy("suffix").agg(*sums)
    known, all_good = suffixes.agg(*sums).first()
    level = _shrunk(suffixes.withColumn("prior", F.lit(((all_good or 0) + 1) / ((known or 0) + 2))))
    level = _shrunk(domains.join(level.select("suffix", F.col("share").alias("prior")), "suffix"))
    return _shrunk(hosts.join(level.select("domain", F.col("share").alias("prior")), "domain")).select("host", "share", "weight")


def judge(pages: DataFrame, rules: dict[str, bool], url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to ``pages``.

    ``rules`` tells for each rule whether it allows. Pages that a rule decides
    are the known outcomes from which the other pages' hosts are judged. All
    rows stay, repeated ones too; columns of ``pages`` with these names are
    replaced. A page without a host is judged like an unknown one.
    """
    own = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    host, path = host_and_path(F.col(url))
    placed = pages.withColumn(url_ := free_name(pages, "parts"), F.struct(host.alias("host"), path.alias("path")))
    placed = placed.select(*own, f"{url_}.*")
    placed = placed.withColumn("rule", rule_for(F.col("host"), F.col("path"), list(rules)))
    allows = F.col("rule").isin([r for r, allow in rules.items() if allow])
    known = reputations(placed.select("host", allows.alias("good")))
    doubt = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("weight") + 1))
    hosts = known.select("host", (F.col("share") + DEVIATIONS * doubt >= LEAST_GOOD).alias(trusted := free_name(placed, "trusted")))
    verdict = F.when(F.coalesce(allows, F.col(trusted)), "allow").otherwise("block")
    return placed.join(hosts, "host").select(*own, "host", "path", "rule", verdict.alias("verdict"))
