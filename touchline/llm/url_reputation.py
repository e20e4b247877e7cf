"""URL filters: fixed host and path rules, and a host reputation learned from labelled pages.

Reputation is empirical Bayes. The share of bad pages of a host follows a beta distribution whose mean is that of
its registered domain, which in turn is drawn to the mean of its suffix, and that to the mean of all pages. A host
with few labelled pages thus stays near its domain, and one without any takes over the mean of the nearest level that
has some. A host is blocked only if the lower bound of its share of bad pages exceeds a limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

PRIOR_PAGES = 10.0
BLOCKED_SHARE = 0.5
BOUND_WIDTH = 1.64
# Second-level labels under which countries register domains, as in `example.co.uk`.
COUNTRY_SECOND_LEVELS = ["ac", "co", "com", "edu", "gov", "net", "org"]
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def url_part(url: str | Column, group: int) -> Column:
    """Host (1, A-Z lower-cased) or path (2) of a URL; empty if the URL is null or has no `://`."""
    url = F.col(url) if isinstance(url, str) else url
    part = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz") if group == 1 else part


def host_suffix(host: str) -> Column:
    """The last label of a host, or the last two where a country registers domains below the second level."""
    second = "|".join(COUNTRY_SECOND_LEVELS)
    return F.regexp_extract(host, rf"((?:(?:^|(?<=\.))(?:{second})\.[a-z]{{2}}|[^.]*))$", 1)


def registered_domain(host: str, suffix: str) -> Column:
    """The suffix and one label before it."""
    before = F.expr(f"left({host}, length({host}) - length({suffix}))")
    return F.concat(F.regexp_extract(before, r"([^.]+\.)$", 1), F.col(suffix))


def fitting_rule(host: str, path: str, rules: dict[str, str] = RULES) -> Column:
    """The longest rule for the host or a domain above it whose path starts the given path; else null."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        domain, slash, folder = rule.partition("/")
        inside = (F.col(host) == domain) | F.col(host).endswith("." + domain)
        fits.append(F.when(inside & F.col(path).startswith(slash + folder), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def host_reputation(outcomes: DataFrame, prior_pages: float = PRIOR_PAGES) -> DataFrame:
    """Per host: labelled pages, posterior mean share of bad pages and its lower bound.

    `outcomes` has a host and `bad` (boolean) for each page; `bad` is null for pages without a label, which only add
    their host. Rows without a host are ignored. The weight of the level above counts as `prior_pages` further pages.
    """
    hosts = outcomes.where("host IS NOT NULL").groupBy("host")
    hosts = hosts.agg(F.count("bad").alias("pages"), F.count_if("bad").alias("bad_pages"))
    hosts = hosts.withColumn("suffix", host_suffix("host")).withColumn("domain", registered_domain("host", "suffix"))
    counts = [F.sum("pages").alias("pages"), F.sum("bad_pages").alias("bad_pages")]
    domains = hosts.groupBy("suffix", "domain").agg(*counts)
    suffixes = domains.groupBy("suffix").agg(*counts)
    everything = suffixes.agg(*counts)

    def drawn_to(level: DataFrame, above: Column) -> Column:
        return (level["bad_pages"] + prior_pages * above) / (level["pages"] + prior_pages)

    overall = everything.select(((F.col("bad_pages") + 1) / (F.col("pages") + 2)).alias("mean")).first()["mean"]
    suffixes = suffixes.select("suffix", drawn_to(suffixes, F.lit(overall or 0.5)).alias("suffix_mean"))
    domains = domains.join(suffixes, "suffix")
    domains = domains.select("suffix", "domain", drawn_to(domains, F.col("suffix_mean")).alias("domain_mean"))
    hosts = hosts.join(domains, ["suffix", "domain"]).withColumn("mean", drawn_to(hosts, F.col("domain_mean")))
    deviation = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("pages") + prior_pages + 1))
    return hosts.select("host", "pages", "mean", F.greatest(F.lit(0.0), F.col("mean") - BOUND_WIDTH * deviation).alias("bound"))


def labelled_outcomes(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Outcomes of pages whose document is labelled. The document's id is the last part of the path; a page is bad
    if its document is of low quality or toxic."""
    number = F.regexp_extract(url_part("url", 2), r"/(\d{1,18})(?:\.html)?/?$", 1)
    hosts = pages.select(url_part("url", 1).alias("host"), number.try_cast("long").alias("page_doc_id"))
    bad = ((F.coalesce("quality", F.lit(1)) == 0) | (F.coalesce("toxic", F.lit(0)) == 1)).alias("bad")
    return hosts.join(labels.select(F.col("doc_id").alias("page_doc_id"), bad), "page_doc_id").select("host", "bad")


def judge_urls(pages: DataFrame, labels: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """Per page: host, path, the rule that fits and the verdict, allow or block.

    Without a rule the host's reputation decides. Hosts without labelled pages, the empty one included, have that of
    their domain, suffix or all pages.
    """
    split = pages.select("page_id", url_part("url", 1).alias("host"), url_part("url", 2).alias("path"))
    found = split.withColumn("rule", fitting_rule("host", "path", rules))
    outcomes = labelled_outcomes(pages, labels).unionByName(split.select("host", F.lit(None).cast("boolean").alias("bad")))
    blocked = host_reputation(outcomes).select("host", (F.col("bound") > BLOCKED_SHARE).alias("blocked"))
    by_rule = F.create_map(*(F.lit(each) for pair in rules.items() for each in pair))[F.col("rule")]
    by_host = F.when(F.coalesce("blocked", F.lit(False)), "block").otherwise("allow")
    judged = found.join(blocked, "host", "left").withColumn("verdict", F.coalesce(by_rule, by_host))
    return judged.select("page_id", "host", "path", "rule", "verdict")
