import pytest

from handlog.llm.urls import merged_branches, url_verdicts

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
SCHEMA = "page_id long, url string"


def judged(spark, urls, rules=RULES):
    rows = url_verdicts(spark.createDataFrame(list(enumerate(urls)), SCHEMA), rules).orderBy("page_id").collect()
    return [(r.host, r.path, r.rule, r.verdict) for r in rows]


def test_hosts_paths_and_rules(spark):
    cases = {
        "http://A.Example.NET/en/1?x=/y": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "https://example.net/EN/1#top": ("example.net", "/EN/1", "net/", "block"),
        "https://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "https://b.example.com/de/2": ("b.example.com", "/de/2", "example.com/de/", "block"),
        "https://example.com/de": ("example.com", "/de", None, "allow"),
        "https://x.org/fr/": ("x.org", "/fr/", "org/fr/", "allow"),
        "https://x.net": ("x.net", "", None, "allow"),
        "https://x.net?a=http://y.net/": ("x.net", "", None, "allow"),
        "https://x.net:80/": ("x.net:80", "/", None, "allow"),
        "https://İÉ.NET/\n/": ("İÉ.net", "/\n/", "net/", "block"),
        "x.net/en": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "a://": ("", "", None, "allow"),
        "://net/://org/fr/": ("net", "/://org/fr/", "net/", "block"),
    }
    assert judged(spark, cases) == list(cases.values())


def test_very_long_and_repeated_urls(spark):
    long = "https://a.org/" + "b/" * 100_000 + "c" * 1_000_000
    assert judged(spark, [long, long, "https://" + "h" * 1_000_000]) == [
        ("a.org", long[13:], None, "allow"), ("a.org", long[13:], None, "allow"), ("h" * 1_000_000, "", None, "allow")
    ]
    assert judged(spark, []) == []


def test_labels_reach_the_pages_of_their_template(spark):
    """Half of the offers and of the articles are labelled; users' names vary, and their albums are labelled."""
    urls, labels = [], []
    for i in range(60):
        urls += [f"http://s.com/offer/{i}", f"http://s.com/article/{i}.html", f"http://s.com/user/name{chr(97 + i % 26)}{chr(97 + i // 26)}/album"]
        labels += [True, False, True] if i % 2 else [None] * 3
    rows = [(i, u, b, "x") for i, (u, b) in enumerate(zip(urls, labels))]
    pages = spark.createDataFrame(rows, "page_id long, url string, bad boolean, host string")
    found = url_verdicts(pages, {}, blocked="bad").orderBy("page_id").collect()
    assert [r.verdict for r in found] == ["block", "allow", "block"] * 60
    assert {r.template for r in found} == {"/offer/<n>", "/article/<n>.html", "/user/*/album"}


def test_a_rule_for_one_section_says_nothing_of_another(spark):
    urls = [f"http://example.com/{lang}/{i}" for i in range(40) for lang in ("de", "en", "fr")]
    assert [v for *_, v in judged(spark, urls)] == ["block", "allow", "allow"] * 40


def test_branches_that_look_alike_are_merged():
    counts = {"/": (300, 20, 0), "/a": (100, 10, 0), "/b": (100, 10, 0), "/c": (100, 0, 0)}
    counts |= {"/a/x": (100, 10, 0), "/b/x": (100, 10, 0), "/c/y": (100, 0, 0)}
    found = merged_branches(counts)
    assert found["/a/x"] == found["/b/x"] == ("/(a|b)/x", pytest.approx(21 / 22))
    assert found["/c/y"] == ("/c/y", 0.5)
