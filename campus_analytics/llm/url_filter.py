"""Filtering page addresses by rules and by the reputation of their hosts.

Rules name a host and a path prefix. Pages that no rule fits are judged by
their host's reputation. Outcomes of labelled pages (bad or not) are counted
per host, registered domain and suffix. Each level's share of bad pages is
shrunk towards the level above by a beta-binomial prior, whose strength is
estimated from how much the groups of that level really differ. A page is
blocked when the lower posterior bound of its host's bad share is above a limit:
a host with few labelled pages is judged by its domain and suffix.

Defined results for odd input: an address that is null or has no ``://`` has
an empty host and path, fits no rule and is judged as a page of the empty host;
without any outcome, pages that no rule fits are allowed; an empty table gives an empty result;
repeated rows each get a row; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campus_analytics.llm.tables import LABELS, PAGES, run_folder, stored
from campus_analytics.sources.tables import read_table

Rule = tuple[str, str, str]  # host, path prefix, verdict

# The address rules of the page corpus: host, path, verdict.
RULES: tuple[Rule, ...] = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)

# Common suffixes of two labels under which names are registered; pass a full table where it matters.
TWO_LABEL_SUFFIXES = (
    "ac.uk", "co.uk", "gov.uk", "org.uk", "com.au", "net.au", "org.au", "co.nz", "co.jp", "ne.jp", "or.jp",
    "co.kr", "com.br", "com.cn", "com.mx", "com.tr", "com.tw", "co.in", "co.za", "com.ar", "com.sg", "com.hk",
)

BLOCK_ABOVE = 0.5   # bad share beyond which a host is blocked
BOUND_SIGMAS = 1.64  # one-sided 95 % bound
LIKE_MOST = 0.2      # correlation taken at most, so that a single bad page blocks no host
LEVELS = ("suffix", "domain", "host")


def host_of(url: Column) -> Column:
    """Lower-cased host: after the first ``://`` up to ``/``, ``?``, ``#`` or the end."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """Path after the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def best_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits; null when none does."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule_host, prefix, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(prefix)
        found = F.when(fits, F.struct(F.lit(rule_host + prefix).alias("rule"), F.lit(verdict).alias("verdict"))
                       ).otherwise(found)
    return found


def with_levels(df: DataFrame, suffixes: Sequence[str] = TWO_LABEL_SUFFIXES) -> DataFrame:
    """Add the registered domain and the suffix of column ``host``."""
    two = F.substring_index("host", ".", -2)
    long_suffix = two.isin(*suffixes)
    return df.withColumns({
        "suffix": F.when(long_suffix, two).otherwise(F.substring_index("host", ".", -1)),
        "domain": F.when(long_suffix, F.substring_index("host", ".", -3)).otherwise(two),
    })


def _prior_strength(groups: DataFrame) -> float:
    """How many pages the level above counts for, by the method of moments.

    ``groups`` has n, bad and above, the share expected from the level above.
    The squared distance of a bad count from its expected value n*p is
    n*p*(1-p)*(1 + (n-1)*r) on average, where r is the correlation of outcomes
    within a group and (1-r)/r the strength of the beta prior.
    """
    n, p = F.col("n"), F.col("above")
    spread = n * p * (1 - p)
    sums = groups.agg(F.sum(F.pow(F.col("bad") - n * p, 2) - spread), F.sum((n - 1) * spread)).first()
    if not sums[1]:
        return 10.0
    r = min(max(sums[0] / sums[1], 0.001), LIKE_MOST)
    return (1 - r) / r


def labelled_outcomes(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows (host, bad) of the pages whose document is labelled.

    The number at the end of a page's address is the doc_id of the document it
    shows. A page is bad if its document is labelled as poor or toxic.
    """
    document = F.regexp_extract(path_of(F.col("url")), r"(\d+)(?:\.html)?/?\z", 1).try_cast("long")
    bad = (F.coalesce("quality", F.lit(1)) == 0) | (F.coalesce("toxic", F.lit(0)) == 1)
    shown = pages.select(host_of(F.col("url")).alias("host"), document.alias("shown"))
    return shown.join(labels.select(F.col("doc_id").alias("shown"), bad.alias("bad")), "shown").select("host", "bad")


def host_reputation(outcomes: DataFrame, suffixes: Sequence[str] = TWO_LABEL_SUFFIXES) -> DataFrame:
    """Posterior share of bad pages of every host: suffix, domain, host, n, share, low.

    ``outcomes`` has one row per labelled page: host and bad (boolean; null does not count). The
    first grouping leaves one row per host; all further steps work on those.
    Only four sums per level reach the driver.
    """
    hosts = with_levels(outcomes.groupBy("host").agg(
        F.count("bad").alias("n"), F.coalesce(F.sum(F.col("bad").cast("double")), F.lit(0.0)).alias("bad")), suffixes)
    hosts = stored(hosts, f"{run_folder(outcomes.sparkSession, 'host-reputation')}/hosts")
    bad, n = hosts.agg(F.sum("bad"), F.sum("n")).first()
    # The corpus-wide share starts from one page of each kind.
    above = hosts.select("suffix").distinct().withColumn("above", F.lit(((bad or 0.0) + 1) / ((n or 0) + 2)))
    keys: list[str] = []
    for level in LEVELS:
        joined_on = keys or [level]
        keys = [*keys, level]
        groups = hosts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).join(above, joined_on)
        strength = _prior_strength(groups)
        weight = F.col("n") + strength
        groups = groups.withColumn("share", (F.col("bad") + strength * F.col("above")) / weight).withColumn(
            "low", F.greatest(F.lit(0.0), F.col("share") - BOUND_SIGMAS * F.sqrt(
                F.col("share") * (1 - F.col("share")) / (weight + 1))))
        above = groups.select(*keys, F.col("share").alias("above"))
    return groups.select(*keys, "n", "share", "low")


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[Rule] = RULES,
               block_above: float = BLOCK_ABOVE, suffixes: Sequence[str] = TWO_LABEL_SUFFIXES) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict, bad_share, bad_share_low.

    ``outcomes`` has a row (host, bad) per labelled page. Pages without a label do
    not count. A host without any is judged by its domain or else by its suffix.
    """
    ruled = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    ruled = ruled.withColumn("best", best_rule(F.col("host"), F.col("path"), rules))
    # Hosts without a label take part with no pages, so that they inherit what is known above them.
    unlabelled = ruled.select("host", F.lit(None).cast("boolean").alias("bad")).distinct()
    reputation = host_reputation(outcomes.select("host", "bad").union(unlabelled), suffixes).select(
        "host", F.col("share").alias("bad_share"), F.col("low").alias("bad_share_low"))
    by_host = F.when(F.col("bad_share_low") > block_above, "block").otherwise("allow")
    return ruled.join(reputation, "host", "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", by_host).alias("verdict"), "bad_share", "bad_share_low")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page address of the page table."""
    pages = read_table(spark, data_dir, PAGES)
    return judge_urls(pages, labelled_outcomes(pages, read_table(spark, data_dir, LABELS)))
