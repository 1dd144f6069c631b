"""Allow or block page addresses by the reputation of their hosts.

A host's share of bad pages is uncertain when few of its pages have been judged. Its estimate is
therefore shrunk towards its registered domain, that towards the suffix (such as ``org``), and that
towards all pages, each time by a beta-binomial prior whose strength follows from how much the
groups differ. A host is blocked only if even the lower bound of its share is too high.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bramble.llm.tables import stored

#: (verdict, host, start of the path)
Rule = tuple[str, str, str]
#: Second-level names that belong to a country's suffix, as in ``co.uk``.
SECOND_LEVEL = "(?:ac|co|com|edu|gov|net|org)"


def host(url: str | Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    found = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
                      F.lit(""))


def path(url: str | Column) -> Column:
    """From the end of the host up to ``?``, ``#`` or the end; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def suffix(host: str | Column) -> Column:
    return F.regexp_extract(host, rf"((?:(?<=\.){SECOND_LEVEL}\.[a-z][a-z]|[^.]*))\.?$", 1)


def registered_domain(host: str | Column) -> Column:
    """The suffix and the one label before it."""
    return F.regexp_extract(host, rf"([^.]*\.(?:{SECOND_LEVEL}\.[a-z][a-z]|[^.]*)|[^.]*)\.?$", 1)


def matching_rule(rules: Sequence[Rule], host: str, path: str) -> Column:
    """The longest rule that fits, as a struct of rule and verdict, or NULL.

    A rule fits its host and all subdomains where the path starts as the rule's does.
    """
    fits = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, name, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = F.when(((F.col(host) == name) | F.col(host).endswith(f".{name}"))
                      & F.col(path).startswith(start),
                      F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))
                      ).otherwise(fits)
    return fits


def shrink(counts: DataFrame, group: str) -> DataFrame:
    """Posterior of each row's share of bad pages around the share ``prior`` of its parent.

    ``counts`` has n, bad, prior, parent and known, the strength of the parent's own share. The
    strength of the prior is estimated by moments from how much the shares differ inside their
    parents, and is never more than what is known of the parent. Adds share and strength (of the posterior).
    """
    spread = counts.groupBy("parent").agg(
        F.sum(F.expr("n * pow(bad / n - prior, 2)")).alias("seen"),
        F.first("prior").alias("prior"), F.count("*").alias("groups"), F.sum("n").alias("n"),
        F.sum(F.expr("double(n) * n")).alias("squares")).agg(
        F.sum("seen").alias("seen"), F.sum(F.expr("(groups - 1) * prior * (1 - prior)")).alias("chance"),
        F.sum(F.expr("n - squares / n")).alias("weight"),
        (F.sum(F.expr("n * prior * (1 - prior)")) / F.sum("n")).alias("variance"))
    between = F.expr("if(weight > 0, greatest((seen - chance) / weight, 0), 0)")
    strength = spread.select(F.greatest(F.lit(1.0), F.least(F.lit(1000.0), F.when(
        between > 0, F.col("variance") / between - 1).otherwise(1000.0))).alias("m"))
    return counts.join(F.broadcast(strength)).withColumn("m", F.least("m", "known")).select(
        F.col("name").alias(group), F.expr("(bad + m * prior) / (n + m)").alias("share"),
        (F.col("n") + F.col("m")).alias("strength"))


def host_reputation(outcomes: DataFrame, deviations: float) -> DataFrame:
    """Judged hosts with the lower bound of their share of bad pages: host, share, lowest.

    ``outcomes`` has host and bad (0 or 1) for each judged page; rows with a NULL do not count.
    """
    hosts = stored(outcomes.where("host is not null and bad is not null")
                   .groupBy("host").agg(F.count("*").alias("n"), F.sum("bad").alias("bad"))
                   .withColumns({"domain": registered_domain("host"), "suffix": suffix("host")}),
                   "judged-hosts")
    level = lambda *by: hosts.groupBy(*by).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    overall = level().select(((F.col("bad") + 1) / (F.col("n") + 2)).alias("prior"),
                              (F.col("n") + 2.0).alias("known"))
    suffixes = shrink(level("suffix").join(F.broadcast(overall)).select(
        F.col("suffix").alias("name"), "n", "bad", "prior", "known", F.lit("").alias("parent")), "suffix")
    domains = shrink(level("domain", "suffix").join(suffixes, "suffix").select(
        F.col("domain").alias("name"), "n", "bad", F.col("share").alias("prior"),
        F.col("strength").alias("known"),
        F.col("suffix").alias("parent")), "domain")
    posterior = shrink(hosts.join(domains, "domain").select(
        F.col("host").alias("name"), "n", "bad", F.col("share").alias("prior"),
        F.col("strength").alias("known"),
        F.col("domain").alias("parent")), "host")
    deviation = F.expr("sqrt(share * (1 - share) / (strength + 1))")
    return posterior.select("host", "share", (F.col("share") - deviations * deviation).alias("lowest"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[Rule], highest: float,
               deviations: float = 2.0, url: str = "url") -> DataFrame:
    """All pages as a struct ``page`` with host, path, rule and verdict (allow or block).

    The longest fitting rule decides. Without one, a host whose share of bad pages is above
    ``highest`` even at the lower bound is blocked. Hosts without judged pages are allowed, and so
    are addresses without a host. Repeated rows are judged alike.
    """
    reputation = stored(host_reputation(outcomes, deviations).where(F.col("lowest") > highest)
                        .select(F.col("host").alias("bad_host")), "blocked-hosts")
    named = (pages.select(F.struct("*").alias("page"), host(url).alias("host"), path(url).alias("path"))
             .withColumn("fits", matching_rule(rules, "host", "path")))
    return named.join(reputation, F.col("host") == F.col("bad_host"), "left").select(
        "page", "host", "path", "fits.rule", F.coalesce("fits.verdict", F.when(
            F.col("bad_host").isNotNull(), "block").otherwise("allow")).alias("verdict"))
