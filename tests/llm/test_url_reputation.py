import pytest
from pyspark.sql import functions as F

from touchline.llm.url_reputation import host_reputation, host_suffix, judge_urls, registered_domain


@pytest.fixture
def pages(spark):
    return lambda urls: spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")


def test_rules_take_the_longest_fit(pages, labels):
    urls = {
        "HTTP://WWW.Example.com/en/1": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://a.example.com/en/?q=/x": ("a.example.com", "/en/", "example.com/en/", "block"),
        "http://badexample.com/en/1": ("badexample.com", "/en/1", "com/", "allow"),
        "https://x.net/es/1#f": ("x.net", "/es/1", "net/es/", "block"),
        "https://x.com": ("x.com", "", None, "allow"),
        "x.com/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "a://b://c/d": ("b:", "//c/d", None, "allow"),
    }
    found = judge_urls(pages(list(urls)), labels([])).orderBy("page_id").collect()
    assert [tuple(row)[1:] for row in found] == list(urls.values())


def test_bad_host_is_blocked_only_with_enough_evidence(pages, labels):
    urls = [f"http://spam.org/{i}" for i in range(60)] + [f"http://fine.org/{i}.html" for i in range(60, 160)]
    urls += ["http://new.org/160", "http://once.org/161"]
    outcomes = labels([(i, int(i >= 60), 0) for i in range(160)] + [(161, 0, 0)])
    verdicts = {row["host"]: row["verdict"] for row in judge_urls(pages(urls), outcomes).collect()}
    assert verdicts == {"spam.org": "block", "fine.org": "allow", "new.org": "allow", "once.org": "allow"}


def test_host_without_labels_follows_its_domain_or_suffix(pages, labels):
    urls = [f"http://a.spam.org/{i}" for i in range(60)] + [f"http://a.fine.org/{i}" for i in range(60, 160)]
    urls += [f"http://s{i}.bad/{i}" for i in range(160, 260)]
    new = {"new.spam.org": "block", "new.fine.org": "allow", "other.org": "allow", "new.bad": "block", "new.info": "allow"}
    outcomes = labels([(i, int(60 <= i < 160), 0) for i in range(260)])
    judged = judge_urls(pages(urls + [f"http://{host}/x" for host in new]), outcomes).where("page_id >= 260")
    assert {row["host"]: row["verdict"] for row in judged.collect()} == new


def test_shrinking_follows_the_domain(spark):
    rows = [("a.bad.org", True)] * 50 + [("b.bad.org", True)] + [("a.good.org", False)] * 50 + [("b.good.org", True)]
    means = {row["host"]: row["mean"] for row in host_reputation(spark.createDataFrame(rows, "host string, bad boolean")).collect()}
    assert means["b.bad.org"] > 0.8 and means["b.good.org"] < 0.3


def test_domains(spark):
    hosts = spark.createDataFrame([("a.b.co.uk",), ("x.y.org",), ("localhost",), ("",), ("com.au",)], "host string")
    split = hosts.withColumn("suffix", host_suffix("host")).select(registered_domain("host", "suffix"), F.col("suffix"))
    assert [tuple(row) for row in split.collect()] == [("b.co.uk", "co.uk"), ("y.org", "org"), ("localhost", "localhost"), ("", ""), ("com.au", "com.au")]
