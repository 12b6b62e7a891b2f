"""Test URL filtering against a brute-force scan of every rule. All URLs are synthetic."""

from itertools import product

import pytest

from tests.building import make_dataframe
from tests.comparing import assert_same_rows
from tests.llm.brute_force import url_verdict
from tunetally.llm.queries import URL_RULES
from tunetally.llm.url_filter import RULES_SCHEMA, apply_url_rules

PAGES_SCHEMA = "page_id BIGINT, url STRING, host STRING, rule STRING"
MORE_RULES = [
    ("block", "a.example.org", "/fr/pri"),
    ("block", "b.test", ""),
    ("allow", "tie.test", "/"),
    ("block", "tie.test", "/"),
    *(("block", f"site{n}.test", f"/{n}/") for n in range(600)),
]


@pytest.mark.parametrize(("prefix_bytes", "large_list"), [(4, False), (1, True)])
def test_longest_matching_rule_takes_precedence(
    spark, request, prefix_bytes, large_list
):
    if large_list:
        request.getfixturevalue("no_broadcasts")
    hosts = [
        "net",
        "x.EXAMPLE.net",
        "badexample.net",
        "example.net:80",
        "example.net.",
        "",
        "É.net",
    ]
    hosts += [
        "a.example.org",
        "example.com",
        "x.b.test",
        "tie.test",
        "site7.test",
        "a." * 5000 + "net",
    ]
    paths = [
        "",
        "/",
        "/en",
        "/en/",
        "/EN/",
        "?/en/",
        "/de/x#y",
        "/fr/private",
        "/7/" * 5000,
        "//en/",
    ]
    urls = [None, "", "example.net/en/", "x?u=a://example.com/de/"]
    urls += [f"https://{host}{path}" for host, path in product(hosts, paths)]
    pages = [*enumerate(urls), (None, urls[5]), (None, urls[5])]
    pages += pages[:9] + [pages[7]] * 200
    rules = URL_RULES + MORE_RULES
    rules_df = make_dataframe(
        spark,
        RULES_SCHEMA,
        [*rules, *rules[:2], (None, "org", "/"), ("block", None, "/")],
    )
    result_df = apply_url_rules(
        make_dataframe(spark, PAGES_SCHEMA, pages), rules_df, prefix_bytes=prefix_bytes
    )
    assert_same_rows(
        result_df, [(*page, *url_verdict(page[1], rules)) for page in pages]
    )


def test_default_applies_when_rules_are_empty(spark):
    pages_df = make_dataframe(spark, PAGES_SCHEMA, [(1, "http://a.test/b")])
    result_df = apply_url_rules(
        pages_df, make_dataframe(spark, RULES_SCHEMA, []), default="block"
    )
    assert result_df.collect() == [
        (1, "http://a.test/b", "a.test", "/b", None, "block")
    ]
