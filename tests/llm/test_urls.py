from __future__ import annotations

import itertools
import re

from tests.helpers import values
from tests.llm.corpus import with_conflicting_columns
from tillbook.llm import jobs, urls

# All URLs in this file are made up.
CASES = {
    "https://WWW.Example.ORG/es/1?q#f": (
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
    "http://example.org/EN/1": ("example.org", "/EN/1", "org/", "allow"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "http://example.org": ("example.org", "", None, "allow"),
    "http://example.org?x=/es/": ("example.org", "", None, "allow"),
    "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
    "http://a.net/b.com/de/?u=http://c.com/de/": ("a.net", "/b.com/de/", None, "allow"),
    "x://É.com/de/\n": ("É.com", "/de/\n", "com/de/", "block"),
    "://com/fr/setup.exe": ("com", "/fr/setup.exe", "com/fr/", "allow"),
    "http://a.net/setup.exe": ("a.net", "/setup.exe", None, "block"),
    "example.org/es/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "page_id long, url string")
    )


def rules(spark, *rows):
    return spark.createDataFrame(list(rows), urls.RULE_COLUMNS)


def test_longest_matching_site_rule_takes_precedence(spark, tmp_path):
    make_pages_df(spark, enumerate(CASES)).write.parquet(f"{tmp_path}/pages.parquet")
    assert [row[1:] for row in values(jobs.url_verdicts(spark, str(tmp_path)))] == [
        *CASES.values()
    ]


def test_indexed_rule_lookup_matches_brute_force(spark):
    patterns = "||a.b^ ||b/x /x/*/y| ad ^k=1^ x.y ||ab.c/x*d/ (x) /ad/ y|".split()
    rule_rows = [(p, ("allow", "block")[n % 2], n % 3) for n, p in enumerate(patterns)]
    paths = ["", "/q" * 5000, *"/x /xy/y /x/ad/y /load?k=1 /x.y?k=12 /xzy /(x)".split()]
    page_urls = [
        host + path for host, path in itertools.product(["a.b", "w.a.b", "ab.c"], paths)
    ]

    def match_pattern(pattern, url):
        body = re.escape(pattern.removeprefix("||").removesuffix("|"))
        body = body.replace(r"\*", ".*").replace(r"\^", r"([^\w.%-]|$)")
        start_anchor = r"^([^/?]*\.)?" * pattern.startswith("||")
        end_anchor = "$" * pattern.endswith("|")
        return re.search(start_anchor + body + end_anchor, url)

    def find_best_match(url):
        matches = [
            (priority, len(p), verdict, p)
            for p, verdict, priority in rule_rows
            if match_pattern(p, url)
        ]
        return max(matches, default=(0, 0, "block", None))[2:]

    verdicts_df = urls.apply_url_rules(
        make_pages_df(spark, enumerate(f"http://{url}#top" for url in page_urls)),
        rules(
            spark,
            *rule_rows,
            rule_rows[0],
            (None, "block", 9),
            ("x", None, 9),
            ("", "block", 9),
        ),
        default="block",
    )
    assert [
        row[1:] for row in values(verdicts_df, "page_id", "verdict", "pattern")
    ] == [find_best_match(url) for url in page_urls]


def test_rule_is_indexed_by_its_rarest_complete_token(spark):
    tokens_df = spark.createDataFrame(
        ["com"] * 3 + ["ads"] * 2 + ["shop"], "string"
    ).toDF("token")
    rules_df = rules(spark, ("||shop.com/ads/ban", "block", 0), ("track*", "block", 0))
    actual = values(urls.index_rules(rules_df, tokens_df), "pattern", "token")
    assert actual == [("track*", ""), ("||shop.com/ads/ban", "shop")]


def test_url_rules_handle_duplicate_pages_null_ids_and_empty_inputs(spark):
    pages_df = make_pages_df(
        spark, [(1, "a://b/c"), (1, "a://b/c"), (None, "a://d/"), (None, "a://b/")]
    )
    verdicts_df = urls.apply_url_rules(pages_df, rules(spark, ("||b/", "block", None)))
    expected = [(None, "allow"), (None, "block"), (1, "block"), (1, "block")]
    assert values(verdicts_df, "page_id", "verdict") == expected
    assert (
        values(urls.apply_url_rules(pages_df, rules(spark)), "verdict")
        == [("allow",)] * 4
    )
    assert (
        urls.apply_url_rules(
            make_pages_df(spark, []), rules(spark, ("b", "block", 0))
        ).count()
        == 0
    )
