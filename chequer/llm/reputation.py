"""URL filtering by explicit rules and by the reputation of hosts.

A host's share of poor pages is estimated by empirical Bayes: hosts shrink towards
their registered domain, domains towards their suffix and suffixes towards the whole
crawl. How strongly each level shrinks is itself estimated from the spread between
its groups, so a host seen twice follows its neighbours and a host seen ten thousand
times speaks for itself. A host is blocked when even the lower credible bound of its
poor share is above the limit.

Only counts are shuffled: pages are summed up by host before anything meets, and the
levels above are sums of those sums. Nulls: a null url has an empty host and path; a
page without an outcome counts for nothing, but is judged like any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chequer.llm.text import whole_row

# Suffixes of two labels under which names are registered, as in name.co.uk.
TWO_LABEL_SUFFIXES = ["ac.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.ar", "com.au",
                      "com.br", "com.cn", "com.mx", "com.tr", "com.tw", "gov.uk", "net.au", "org.au", "org.uk"]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest rule (verdict, host, path) for a page, as its text and its verdict; null where none fits.

    A rule holds for its host and all subdomains where the path starts with the rule's.
    The list becomes one expression, which suits rules written by people (hundreds, not millions).
    """
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for said, h, p in sorted(rules, key=lambda r: (len(r[1] + r[2]), r[1] + r[2])):
        fits = ((host == h) | host.endswith(f".{h}")) & path.startswith(p)
        name, verdict = F.when(fits, h + p).otherwise(name), F.when(fits, said).otherwise(verdict)
    return name, verdict


def levels_of(host: Column) -> tuple[Column, Column]:
    """Registered domain and suffix of a host; a name without dots is its own domain, under no suffix."""
    labels = F.split(F.regexp_replace(host, r":\d*$", ""), r"\.")
    last_two = F.array_join(F.slice(labels, F.greatest(F.size(labels) - 1, F.lit(1)), F.lit(2)), ".")
    wide = last_two.isin(TWO_LABEL_SUFFIXES).cast("int")
    domain = F.array_join(F.slice(labels, F.greatest(F.size(labels) - 1 - wide, F.lit(1)), F.lit(3)), ".")
    suffix = F.when(wide == 1, last_two).when(F.size(labels) > 1, F.element_at(labels, -1)).otherwise("")
    return domain, suffix


def _shrunk(groups: DataFrame, parent_rate: Column, name: str) -> DataFrame:
    """Add the posterior ``{name}_a``/``{name}_b`` of each group under a beta prior around its parent's rate.

    The prior's strength is the method-of-moments estimate for beta-binomial counts over all groups.
    """
    prior = F.least(F.greatest(parent_rate, F.lit(1e-4)), F.lit(1 - 1e-4))
    groups = groups.withColumn("_p", prior)
    spread = groups.where("n > 0").agg(
        F.sum((F.col("bad") - F.col("n") * F.col("_p")) ** 2 / (F.col("_p") * (1 - F.col("_p")))).alias("seen"),
        F.sum("n").alias("n1"), F.sum(F.col("n").cast("double") ** 2).alias("n2"))
    # Under strength m, "seen" is n1 + (n2 - n1) / (m + 1) on average.
    inside = F.coalesce((F.col("seen") - F.col("n1")) / F.nullif(F.col("n2") - F.col("n1"), F.lit(0.0)), F.lit(0.0))
    strength = spread.select((1 / F.least(F.greatest(inside, F.lit(1e-3)), F.lit(0.5)) - 1).alias("_m"))
    return (groups.join(F.broadcast(strength))  # one row
            .withColumn(f"{name}_a", F.col("bad") + F.col("_m") * F.col("_p"))
            .withColumn(f"{name}_b", F.col("n") - F.col("bad") + F.col("_m") * (1 - F.col("_p")))
            .drop("_m", "_p"))


def host_reputation(pages: DataFrame, host: str = "host", poor: str = "poor") -> DataFrame:
    """One row per host: labelled pages ``n``, poor ones ``bad``, posterior ``mean`` and ``sd`` of its poor share."""
    domain, suffix = levels_of(F.col("host"))
    hosts = (pages.groupBy(F.coalesce(F.col(host), F.lit("")).alias("host"))
             .agg(F.count(poor).cast("double").alias("n"), F.coalesce(F.sum(F.col(poor).cast("double")), F.lit(0.0)).alias("bad"))
             .withColumns({"domain": domain, "suffix": suffix}))
    total = lambda *by: hosts.groupBy(*by).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    rate = lambda level: F.col(f"{level}_a") / (F.col(f"{level}_a") + F.col(f"{level}_b"))
    whole = total().select(((F.coalesce("bad", F.lit(0.0)) + 1) / (F.coalesce("n", F.lit(0.0)) + 2)).alias("all_rate"))
    suffixes = _shrunk(total("suffix").join(F.broadcast(whole)), F.col("all_rate"), "suffix")
    domains = _shrunk(total("suffix", "domain").join(suffixes.select("suffix", rate("suffix").alias("up")), "suffix"), F.col("up"), "domain")
    judged = _shrunk(hosts.join(domains.select("suffix", "domain", rate("domain").alias("up")), ["suffix", "domain"]), F.col("up"), "host")
    a, b = F.col("host_a"), F.col("host_b")
    return judged.select("host", "domain", "suffix", "n", "bad", (a / (a + b)).alias("mean"),
                         F.sqrt(a * b / ((a + b) ** 2 * (a + b + 1))).alias("sd"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], url: str = "url", poor: str = "poor",
               limit: float = 0.3, z: float = 1.645) -> DataFrame:
    """Add host, path, rule and verdict (``allow`` or ``block``) to every page.

    An explicit rule decides first. Without one, a host is blocked if the lower bound
    ``mean - z * sd`` of its poor share exceeds ``limit``. Columns of the input named
    host, path, rule or verdict are replaced; all others stay, whatever their names.
    """
    own = [F.col(f"page.`{c}`") for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    pages = pages.select(whole_row(pages).alias("page"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"), F.col(f"`{poor}`").alias("poor"))
    bad = host_reputation(pages).where(F.col("mean") - z * F.col("sd") > limit).select("host", F.lit("block").alias("_reputed"))
    rule, said = matching_rule(F.col("host"), F.col("path"), rules)
    return pages.join(bad, "host", "left").select(*own, "host", "path", rule.alias("rule"), F.coalesce(said, "_reputed", F.lit("allow")).alias("verdict"))


def decorated_pages(pages: DataFrame, html: str = "html", marks: int = 10) -> Column:
    """Label a page as poor when it holds ``marks`` or more runs of shouting or decoration (``!!``, ``###``, ``$$$``)."""
    return F.regexp_count(pages[html], F.lit(r"[#$%*]{3}|!!")) >= marks
