import random
import re

from vitalake.llm.url_filter import ALLOW, BLOCK, judge_urls

SCHEMA = "page_id long, url string, host string"


def judged(spark, urls, **options):
    rows = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], SCHEMA)
    return {r.page_id: r for r in judge_urls(rows, **options).collect()}


def parts(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    return (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")


def test_hosts_paths_and_rules(spark):
    rules = {"net/": BLOCK, "example.net/en/": ALLOW, "org/fr/": ALLOW}
    expected = {
        "http://a.Example.NET/en/1?x=1#y": "example.net/en/",
        "http://example.net/en": "net/",
        "http://notexample.net/en/1": "net/",
        "http://site.net": None,
        "http://site.net?u=http://b.net/": None,
        "https://a.org/fr/": "org/fr/",
        "https://a.org/FR/": None,
        "https://borg/fr/": None,
        "no scheme.net/": None,
        "x\n://\u00c4.net/a\nb": "net/",
        "": None,
        None: None,
    }
    rows = judged(spark, list(expected), rules=rules)
    for i, (url, rule) in enumerate(expected.items()):
        assert (rows[i].host, rows[i].path, rows[i].rule) == (*parts(url), rule)
        assert rule is None or rows[i].verdict == rules[rule]
        assert rows[i].verdict in (ALLOW, BLOCK)


def test_unlisted_addresses_follow_the_spelling_of_labelled_ones(spark):
    draw = random.Random(5)
    names = ["".join(draw.choice("abcdefgh") for _ in range(6)) for _ in range(400)]
    # made up for the test: bad addresses carry digits and parameters
    good = [f"https://{n}.good.test/{n}" for n in names]
    bad = [f"https://{n}{draw.randrange(10**9)}.bad.test/{draw.randrange(10**9)}?a=1&b=2" for n in names]
    new = [f"https://{n}.new.test/{n}" for n in names[:50]]
    new_bad = [f"https://{n}{draw.randrange(10**9)}.new.test/{draw.randrange(10**9)}?a=1&b=2" for n in names[:50]]
    rows = judged(spark, good + bad + new + new_bad, rules={"good.test/": ALLOW, "bad.test/": BLOCK}, training_urls=500)
    assert all(rows[i].rule is None for i in range(800, 900))
    right = sum(rows[i].verdict == (ALLOW if i < 850 else BLOCK) for i in range(800, 900))
    assert right >= 95


def test_without_labels_or_rows(spark):
    assert judged(spark, []) == {}
    assert judged(spark, ["http://a.test/"])[0].verdict == ALLOW
    assert judged(spark, ["http://a.test/", "http://b.net/"])[0].verdict == BLOCK
