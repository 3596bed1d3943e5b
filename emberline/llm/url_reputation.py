"""Judging pages by their address: fixed host rules, then learned host reputation.

Reputation is an empirical-Bayes estimate of the share of good pages on a
host. The labelled pages of all hosts give a prior for each public suffix,
the suffix one for each registered domain, and the domain one for each host;
a host with few labelled pages thus leans on its relatives. A host is allowed
when even a low bound of its posterior is good enough.

Everything is built from column expressions and joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm.line_dedup import LOWER, UPPER
from emberline.session import materialize
from emberline.sources.tables import table_path

#: Rules that hold whatever a host's reputation: (verdict, host and path prefix).
RULES = (
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
)
#: Suffixes of several labels under which sites are registered, for the countries that use them most.
#: Every other host's suffix is its last label.
SUFFIXES = tuple(
    f"{kind}.{country}"
    for country, kinds in {
        "uk": "co org ac gov me ltd plc net sch nhs police", "au": "com net org edu gov id asn", "nz": "co net org ac govt geek school",
        "jp": "co ne or ac go ad ed gr lg", "kr": "co ne or re pe ac go", "cn": "com net org edu gov ac", "tw": "com net org edu gov idv",
        "hk": "com net org edu gov idv", "sg": "com net org edu gov", "my": "com net org edu gov", "in": "co net org ac gov edu res firm gen ind",
        "id": "co net or ac go sch web", "th": "co net or ac go in", "br": "com net org edu gov", "ar": "com net org edu gob", "mx": "com net org edu gob",
        "co": "com net org edu gov", "pe": "com net org edu gob", "za": "co net org ac gov web", "ng": "com net org edu gov", "ke": "co or ac go ne",
        "eg": "com net org edu gov", "il": "co net org ac gov muni", "tr": "com net org edu gov bel", "ua": "com net org edu gov", "pl": "com net org edu gov",
    }.items()
    for kind in kinds.split()
)


def url_host(url: Column) -> Column:
    """Host of an address with A-Z lower-cased; empty where there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """Path of an address, without its query and fragment; empty where there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]], value: int) -> Column:
    """Field `value` (0 verdict, 1 rule) of the longest rule that fits, else null.

    A rule fits its host and all subdomains where the path starts with the rule's path.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, rest = rule[1].partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule[value])).otherwise(found)
    return found


def _strength(level: DataFrame) -> float:
    """How many labelled pages a parent's mean is worth, from how much its children differ.

    The method of moments for a beta-binomial: `level` has each child's pages
    `n`, good pages `good` and the mean `prior` of its parent.
    """
    even = F.col("prior") * (1 - F.col("prior"))
    apart = F.pow(F.col("good") / F.col("n") - F.col("prior"), 2)
    row = level.agg(
        F.sum(F.col("n") * apart - even).alias("extra"), F.sum((F.col("n") - 1) * even).alias("most")
    ).first()
    share = (row["extra"] or 0.0) / row["most"] if row["most"] else 0.0
    share = min(max(share, 0.001), 0.5)
    return (1 - share) / share


def site_names(host: Column, suffixes: Sequence[str] = SUFFIXES) -> tuple[Column, Column]:
    """Registered domain and suffix of a host: the longest of `suffixes` that ends it, or its last label, and one label more."""
    domain, suffix = F.substring_index(host, ".", -2), F.substring_index(host, ".", -1)
    for labels in sorted({s.count(".") + 1 for s in suffixes}):
        end = F.substring_index(host, ".", -labels)
        fits = end.isin([s for s in suffixes if s.count(".") + 1 == labels])
        domain = F.when(fits, F.substring_index(host, ".", -labels - 1)).otherwise(domain)
        suffix = F.when(fits, end).otherwise(suffix)
    return domain, suffix


def host_reputation(hosts: DataFrame, z: float = 1.64, suffixes: Sequence[str] = SUFFIXES) -> DataFrame:
    """Posterior mean and low bound of the share of good pages for each host.

    `hosts` has one row per host with `n` labelled and `good` good pages.
    Returns host, mean and low: the bound lies `z` standard deviations of the
    posterior beta distribution under its mean. `suffixes` are those of several labels.
    """
    domain, suffix = site_names(F.col("host"), suffixes)
    named = hosts.withColumn("domain", domain).withColumn("suffix", suffix)
    total = named.agg(F.sum("n").alias("n"), F.sum("good").alias("good")).first()
    # One good and one bad page more keep the mean inside (0, 1).
    overall = ((total["good"] or 0) + 1) / ((total["n"] or 0) + 2)

    def posterior(level: DataFrame) -> tuple[DataFrame, float]:
        worth = _strength(level.where(F.col("n") > 0))
        mean = (F.col("prior") * worth + F.col("good")) / (worth + F.col("n"))
        return level.withColumn("mean", mean), worth

    suffixes = named.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    suffixes, _ = posterior(suffixes.withColumn("prior", F.lit(overall)))
    domains = named.groupBy("domain", "suffix").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    domains, _ = posterior(domains.join(suffixes.select("suffix", F.col("mean").alias("prior")), "suffix"))
    judged, worth = posterior(named.join(domains.select("domain", F.col("mean").alias("prior")), "domain"))
    spread = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.lit(worth) + F.col("n") + 1))
    return judged.select("host", "mean", (F.col("mean") - z * spread).alias("low"))


def judge_pages(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    good_col: str = "good",
    rules: Sequence[tuple[str, str]] = RULES,
    least: float = 0.7,
    z: float = 1.64,
    suffixes: Sequence[str] = SUFFIXES,
) -> DataFrame:
    """A verdict for every page: its longest fitting rule's, else its host's reputation.

    `good_col` is 1 for a page known to be good, 0 for a bad one and null for
    an unlabelled one. Without a rule, a page is allowed when the low bound of
    its host's posterior share of good pages is at least `least`. Returns one
    row per input row: the id, host, path, rule, verdict and reputation (the
    bound). Null addresses and those without '://' share the empty host;
    without any labels all hosts have the same prior. `suffixes` lists the public
    suffixes of several labels, such as co.uk. Other columns are ignored.
    """
    url = F.col(url_col)
    rows = pages.select(F.col(id_col).alias("_id"), url_host(url).alias("host"), url_path(url).alias("path"), F.col(good_col).cast("long").alias("_good"))
    # Stored, since every level of the reputation is summed from it.
    hosts = materialize(rows.groupBy("host").agg(F.count("_good").alias("n"), F.coalesce(F.sum("_good"), F.lit(0)).alias("good")))
    by_rule = matching_rule(F.col("host"), F.col("path"), rules, 0)
    by_host = F.when(F.col("low") >= least, "allow").otherwise("block")
    return rows.join(host_reputation(hosts, z, suffixes), "host").select(
        F.col("_id").alias(id_col),
        "host",
        "path",
        matching_rule(F.col("host"), F.col("path"), rules, 1).alias("rule"),
        F.coalesce(by_rule, by_host).alias("verdict"),
        F.col("low").alias("reputation"),
    )


def url_reputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts for all pages, learned from the quality labels of the documents made from them.

    The last number in a page's path names its document.
    """
    pages = spark.read.parquet(table_path(data_dir, "pages")).select("page_id", "url")
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    quality = labels.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("quality").alias("good"))
    number = F.regexp_extract(url_path(F.col("url")), r"([0-9]{1,18})[^0-9]*$", 1).try_cast("long")
    return judge_pages(pages.withColumn("doc_id", number).join(quality, "doc_id", "left"))


#: States the columns of url_reputation that rules and addresses fix; verdict is null where reputation decides.
URL_RULES_SQL = r"""
WITH parts AS (
  SELECT page_id,
         translate(coalesce(regexp_extract(url, '^.*?://([^/?#]*)', 1, 's'), ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         coalesce(regexp_extract(url, '^.*?://[^/?#]*([^?#]*)', 1, 's'), '') AS path
  FROM pages
), ruled AS (
  SELECT *, '.' || host AS h,
         CASE WHEN ends_with('.' || host, '.example.net') AND starts_with(path, '/en/') THEN 'example.net/en/'
              WHEN ends_with('.' || host, '.example.com') AND starts_with(path, '/de/') THEN 'example.com/de/'
              WHEN ends_with('.' || host, '.org') AND starts_with(path, '/fr/') THEN 'org/fr/'
              WHEN ends_with('.' || host, '.net') AND starts_with(path, '/') THEN 'net/' END AS rule
  FROM parts
)
SELECT page_id, host, path, rule,
       CASE WHEN rule IN ('example.net/en/', 'org/fr/') THEN 'allow' WHEN rule IS NOT NULL THEN 'block' END AS verdict
FROM ruled
"""
