"""Judge URLs by rules, and where none fits by the reputation of their hosts.

A host's share of bad pages is estimated from labelled outcomes with beta-binomial priors: the host is shrunk towards its
registered domain, that towards its suffix, and that towards all pages.  How strongly is itself estimated, from how much
the shares differ at each level.  A host is blocked if even the lower bound of its share is too high.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .graph import saved

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty for null and for text without ``://``."""
    rest = F.when(F.locate("://", url) > 0, F.substr(url, F.locate("://", url) + 3)).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return (F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """Text and verdict of the longest of ``rules`` (verdict, host, path) that fits, or null.

    A rule fits its host and all subdomains if the path starts with the rule's.
    """
    text = verdict = F.lit(None).cast("string")
    for decision, name, start in sorted(rules, key=lambda r: (len(r[1] + r[2]), len(r[1]))):
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(start)
        text, verdict = F.when(fits, name + start).otherwise(text), F.when(fits, decision).otherwise(verdict)
    return text, verdict


def _strength(groups: DataFrame) -> float:
    """Prior observations that fit the spread of ``bad / n`` between ``groups`` (n, bad), by the method of moments."""
    seen = groups.where("n > 0")
    total, bad, squares, k = seen.agg(F.sum("n"), F.sum("bad"), F.sum(F.col("n") * F.col("n") / 1.0), F.count("*")).first()
    if not total or not 0 < bad < total or k < 2:
        return 1e3
    mean = bad / total
    spread = seen.agg(F.sum(F.col("n") * F.pow(F.col("bad") / F.col("n") - mean, F.lit(2)))).first()[0]
    noise = mean * (1 - mean)
    free = total - squares / total - (k - 1)
    correlation = (spread - noise * (k - 1)) / (noise * free) if free > 0 else 0
    return 1 / min(max(correlation, 1e-3), 0.999) - 1


def public_suffixes(spark: SparkSession) -> tuple[DataFrame, int]:
    """The public suffix list as (ending, labels, size), and the most labels of an ending.

    The longest ending (of ``labels`` labels) that fits a host tells how many labels the host's suffix has: ``size``.
    """
    sizes = {}
    for line in files(__package__).joinpath("public_suffix_list.txt").read_text("utf-8").splitlines():
        rule = line.split(" ")[0]
        if not rule or rule.startswith("//"):
            continue
        ending = rule.removeprefix("!").removeprefix("*.")
        size = ending.count(".") + 1 + rule.startswith("*.") - rule.startswith("!")
        for name in {ending, ending.encode("idna").decode()}:
            sizes[name] = max(size, sizes.get(name, 0))
    rows = [(name, name.count(".") + 1, size) for name, size in sizes.items()]
    return spark.createDataFrame(rows, "ending string, labels int, size int"), max(labels for _, labels, _ in rows)


def with_registered_domain(hosts: DataFrame) -> DataFrame:
    """Add ``suffix``, under which anyone can register names, and ``domain``, the registered one, to ``hosts`` (host, ...)."""
    endings, longest = public_suffixes(hosts.sparkSession)
    found = hosts
    for n in range(1, longest + 1):
        level = endings.where(F.col("labels") == n).select(F.col("ending").alias(f"_ending{n}"), F.col("size").alias(f"_size{n}"))
        found = found.join(F.broadcast(level), F.substring_index("host", ".", -n) == F.col(f"_ending{n}"), "left")
    size = F.coalesce(*[F.col(f"_size{n}") for n in range(longest, 0, -1)], F.lit(1))
    return (found.withColumn("_size", size)
            .select(*hosts.columns, F.expr("substring_index(host, '.', -_size - 1)").alias("domain"),
                    F.expr("substring_index(host, '.', -_size)").alias("suffix")))


def host_reputation(pages: DataFrame, z: float = 1.645) -> DataFrame:
    """Bad share of every host: ``pages`` (host, bad: 1, 0 or null if unlabelled) to (host, n, bad_share, lower_bound).

    Suffixes are those of the public suffix list, a registered domain has one label more.  ``z`` sets how many standard
    deviations of the posterior the bound lies below its mean.
    """
    counts = pages.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).cast("double").alias("bad"))
    hosts = saved(with_registered_domain(counts), "hosts")
    domains = hosts.groupBy("suffix", "domain").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    total, bad = suffixes.agg(F.sum("n"), F.sum("bad")).first()
    levels = [_strength(level) for level in (suffixes, domains, hosts)]

    def shrunk(prior: Column, strength: float) -> Column:
        return (F.col("bad") + strength * prior) / (F.col("n") + strength)

    by_suffix = suffixes.select("suffix", shrunk(F.lit(bad / total if total else 0.0), levels[0]).alias("suffix_share"))
    by_domain = domains.join(by_suffix, "suffix").select("domain", shrunk(F.col("suffix_share"), levels[1]).alias("domain_share"))
    share = hosts.join(by_domain, "domain").select("host", "n", shrunk(F.col("domain_share"), levels[2]).alias("bad_share"))
    deviation = F.sqrt(F.col("bad_share") * (1 - F.col("bad_share")) / (F.col("n") + levels[2] + 1))
    return share.withColumn("lower_bound", F.greatest(F.lit(0.0), F.col("bad_share") - z * deviation))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: list[tuple[str, str, str]], id_col: str = "page_id",
               url_col: str = "url", max_bad_share: float = 0.3) -> DataFrame:
    """Verdict on every page's URL: id_col, host, path, rule (null if none fits), verdict, bad_share and lower_bound.

    ``outcomes`` (id_col, bad: 1 or 0) are labelled pages.  Without a rule, a page is blocked if the lower bound of its
    host's share of bad pages is above ``max_bad_share``.  Null URLs and URLs without ``://`` share an empty host.
    Repeated rows are judged each and count once each as outcomes; null outcomes count as unlabelled.
    """
    host, path = host_and_path(F.col(url_col))
    rows = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
    known = outcomes.where("bad is not null").groupBy(id_col).agg(F.max("bad").alias("bad"))
    reputation = saved(host_reputation(rows.join(known, id_col, "left").select("host", "bad")), "reputation")
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    own = F.when(F.col("lower_bound") > max_bad_share, "block").otherwise("allow")
    return (rows.join(reputation, "host", "left")
            .select(id_col, "host", "path", rule.alias("rule"), F.coalesce(verdict, own).alias("verdict"), "bad_share", "lower_bound"))
