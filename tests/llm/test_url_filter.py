"""URL rules on odd addresses, and reputation of hosts with few and many outcomes."""

from hedonic.llm.url_filter import judge_urls, with_registered_domain

RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("allow", "com", "/fr/"), ("block", "com", "/de/")]


def test_rules_and_odd_urls(spark):
    urls = {1: ("http://A.Example.ORG/es/x?q=/en/1", "a.example.org", "/es/x", "example.org/es/", "block"),
            2: ("https://example.org/en/2#a", "example.org", "/en/2", "org/", "allow"),
            3: ("https://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
            4: ("x://a.com/de/y://b", "a.com", "/de/y://b", "com/de/", "block"),
            5: ("https://a.net?x=/1", "a.net", "", None, "allow"),
            6: (None, "", "", None, "allow"), 7: ("no address", "", "", None, "allow"), 8: ("http://org", "org", "", None, "allow")}
    pages = spark.createDataFrame([(i, u[0], "x") for i, u in urls.items()], "page_id long, url string, host string")
    got = judge_urls(pages, spark.createDataFrame([], "page_id long, bad int"), RULES)
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got.collect()} == {i: u[1:] for i, u in urls.items()}
    assert judge_urls(pages.limit(0), spark.createDataFrame([(1, 1)], "page_id long, bad int"), RULES).count() == 0


def test_bad_hosts_are_blocked_only_on_evidence(spark):
    rows, outcomes = [], []
    for host, n, bad in [("bad.one.net", 60, 55), ("good.one.net", 60, 1), ("new.one.net", 1, 1), ("none.one.net", 0, 0)] + [(f"h{i}.two.net", 30, i % 4) for i in range(40)]:
        for k in range(n + 1):
            rows.append((len(rows), f"http://{host}/{k}"))
            if k < n:
                outcomes.append((len(rows) - 1, int(k < bad)))
    got = judge_urls(spark.createDataFrame(rows, "page_id long, url string"), spark.createDataFrame(outcomes + [(0, None)], "page_id long, bad int"), [])
    verdicts = {r.host: r for r in got.collect()}
    assert [h for h, r in verdicts.items() if r.verdict == "block"] == ["bad.one.net"]
    assert verdicts["good.one.net"].bad_share < verdicts["none.one.net"].bad_share < verdicts["new.one.net"].bad_share


def test_registered_domains_under_long_suffixes(spark):
    domains = {"a.b.shop.co.uk": ("shop.co.uk", "co.uk"), "other.co.uk": ("other.co.uk", "co.uk"), "co.uk": ("co.uk", "co.uk"),
               "www.shop.com.au": ("shop.com.au", "com.au"), "a.example.org": ("example.org", "org"), "x.y.foo.ck": ("y.foo.ck", "foo.ck"),
               "a.www.ck": ("www.ck", "ck"), "a.b.unlisted": ("b.unlisted", "unlisted"), "": ("", "")}
    got = with_registered_domain(spark.createDataFrame([(h,) for h in domains], "host string")).collect()
    assert {r.host: (r.domain, r.suffix) for r in got} == domains and len(got) == len(domains)
