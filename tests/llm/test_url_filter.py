"""Test URL filter rules and their propagation through synthetic redirects and canonical links."""

from urllib.parse import urljoin

import pytest
from pyspark.sql import functions as F

from tallylake.llm.queries import URL_RULES
from tallylake.llm.url_filter import filter_urls, create_rule_table
from tallylake.llm.urls import resolve_url, reversed_host_key
from tests.llm.corpus import sort_rows, table, to_sorted_tuples


def make_pages_df(spark, rows):
    return table(spark, rows, page_id="int64", url="string", html="string")


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "https://A.Example.COM/en/1?x#y",
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "http://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("http://É.net/fr/a://b", "É.net", "/fr/a://b", "net/fr/", "block"),
        ("http://example.net/fr", "example.net", "/fr", None, "allow"),
        ("http://tie.example/", "tie.example", "/", "tie.example", "allow"),
        (
            f"x://{'a.' * 50_000}net/es/",
            f"{'a.' * 50_000}net",
            "/es/",
            "net/es/",
            "block",
        ),
        *((url, "", "", None, "allow") for url in (None, "", "example.com/en/", "://")),
    ]
    edge_case_rules = [
        ("block", "TIE.example", None),
        ("allow", "tie.example", ""),
        ("block", None, ""),
    ]
    cases_with_ids = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    pages_df = make_pages_df(
        spark, [(page_id, case[0], None) for page_id, case in cases_with_ids]
    )
    result_df = filter_urls(
        pages_df, create_rule_table(spark, [*URL_RULES, *URL_RULES, *edge_case_rules])
    )
    assert to_sorted_tuples(result_df) == sort_rows(
        [(page_id, *case[1:], None) for page_id, case in cases_with_ids]
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_block_propagates_to_aliases_unless_explicitly_allowed(spark, monkeypatch):
    monkeypatch.setattr("tallylake.llm.url_filter._MAX_BROADCAST_RULE_BYTES", 0)
    blocked_url = "example.net/fr/x"
    make_link = '<link href="{}" rel="canonical">'.format
    cases = [
        (f"http://{blocked_url}", make_link("//mirror.example.org/"), "block", None),
        ("https://MIRROR.example.org#top", "", "block", blocked_url),
        (
            "http://example.org/a/b",
            "x" * 200_000 + make_link("../hop/0"),
            "block",
            blocked_url,
        ),
        (
            "http://example.org/c",
            "<META HTTP-EQUIV=refresh content='0; URL=/a/b'>",
            "block",
            blocked_url,
        ),
        ("http://example.com/de/", make_link(f"http://{blocked_url}"), "allow", None),
        (
            "http://example.org/d",
            make_link("http://example.com/de/"),
            "block",
            blocked_url,
        ),
        (
            "http://example.org/e",
            f"<!-- {make_link('/c')} --><script>{make_link('/c')}</script>",
            "allow",
            None,
        ),
        ("http://example.org/f", make_link("/g"), "allow", None),
        ("http://example.org/c?other", None, "allow", None),
        (None, make_link(f"http://{blocked_url}"), "allow", None),
        *(
            (
                f"http://m.example.org/{n}",
                make_link("//example.org/c"),
                "block",
                blocked_url,
            )
            for n in range(99)
        ),
    ]
    redirects = [(f"http://example.org/hop/{n}", str(n + 1)) for n in range(20)]
    redirects += [
        ("http://example.org/hop/20", f"https://{blocked_url}"),
        (None, None),
        ("http://a.b/", None),
    ]
    result_df = filter_urls(
        make_pages_df(
            spark, [(page_id, *case[:2]) for page_id, case in enumerate(cases)]
        ),
        create_rule_table(spark, URL_RULES),
        table(spark, redirects, url="string", target="string"),
    )
    expected = [(page_id, *case[2:]) for page_id, case in enumerate(cases)]
    assert to_sorted_tuples(
        result_df.select("page_id", "verdict", "blocked_alias")
    ) == sort_rows(expected)


def test_resolve_url_matches_urljoin(spark):
    bases = [
        "https://example.org/a/b/c?q=1",
        "http://example.org",
        "http://example.org/a/",
    ]
    links = "d ./d ../d ../../../d /d //y.example/d ?x=1 d/./e/../f?y=../z .. . http://x.example/"
    rows = [(base, link) for base in bases for link in links.split()]
    links_df = table(spark, rows, page="string", link="string")
    links_df = links_df.select(
        "page", "link", resolve_url(F.col("page"), F.col("link"))
    )
    assert to_sorted_tuples(links_df) == sort_rows(
        [(*row, urljoin(*row)) for row in rows]
    )


def test_reversed_host_key_groups_urls_by_domain(spark):
    expected_keys = {
        "https://user@WWW.Example.org:443/a b?c#d": "org,example,www)/a%20b?c",
        "http://example.org:8080": "org,example:8080)/",
        None: ")/",
    }
    urls_df = table(spark, [(url,) for url in expected_keys], url="string")
    assert (
        dict(to_sorted_tuples(urls_df.select("url", reversed_host_key(F.col("url")))))
        == expected_keys
    )


def test_handles_empty_pages_and_rules(spark):
    assert filter_urls(make_pages_df(spark, []), create_rule_table(spark, [])).isEmpty()
