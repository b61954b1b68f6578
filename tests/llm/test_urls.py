"""Test URL rules against SQL and hand-written cases, and the template tree on synthetic sites."""

import re
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from seriesmill.llm import jobs, jobs_sql
from seriesmill.llm.urls import Rule, TemplateTreeConfig, classify_urls, is_spam_page
from tests.llm.support import get_physical_plan, generate_text
from tests.support import assert_same_rows

PAGE_SCHEMA = "page_id long, url string, label boolean"


def collect_url_decisions(spark, rows, rules=(), tree_config=TemplateTreeConfig()):
    pages = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(rows)], PAGE_SCHEMA
    )
    conflicting_df = pages.selectExpr(
        "*", "1 as host", "2 as template", "3 as is_bad", "4 as verdict"
    )
    return sorted(
        classify_urls(conflicting_df, rules, F.col("label"), tree_config).collect()
    )


def test_sample_rule_results_match_sql(spark, tables, sql):
    verdicts = jobs.url_verdicts(spark, tables)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop|ExistingRDD",
        get_physical_plan(verdicts),
    )
    result = verdicts.toArrow()
    assert_same_rows(result.select(range(4)), sql(jobs_sql.LONGEST_URL_RULES_SQL))
    verdict_by_rule = {host + path: verdict for verdict, host, path in jobs.URL_RULES}
    for row in result.to_pylist():
        assert row["verdict"] == verdict_by_rule.get(
            row["rule"], "block" if row["purity"] >= 0.75 else "allow"
        )


def test_parses_and_classifies_edge_case_urls(spark):
    cases = {
        None: ("", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "http://EXAMPLE.com/en/a?x=/b#c": (
            "example.com",
            "/en/a",
            "example.com/en/",
            "block",
        ),
        "x://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://a.com?u=http://b.net/es/": ("a.com", "", None, "allow"),
        "http://É.net:80/es/\n": ("É.net:80", "/es/\n", None, "allow"),
        "http://net/fr" + "/a" * 9000: ("net", "/fr" + "/a" * 9000, "net/fr/", "block"),
    }
    rows = collect_url_decisions(
        spark,
        [(url, None) for url in cases] * 2,
        jobs.URL_RULES,
        TemplateTreeConfig(max_depth=1),
    )
    assert [row[1:5] for row in rows] == list(cases.values()) * 2
    assert rows[-1].template == "/*/**" and rows[0].purity is None
    assert collect_url_decisions(spark, []) == []
    with pytest.raises(ValueError, match="allow or block"):
        collect_url_decisions(spark, [], [Rule("ignore", "com", "/")])


def test_template_tree_generalises_merges_and_blocks_paths(spark):
    names = generate_text(0, 600).replace(".", "").split()[::3]
    labelled = [
        *(
            (f"http://shop.test/{section}/{n}", n % 20 != 0)
            for section in ("tag", "search")
            for n in range(40)
        ),
        *(
            (f"http://shop.test/{section}/{name}", False)
            for section, name in zip(("blog", "news") * 100, names)
        ),
        *((f"http://other.test/tag/{n}", False) for n in range(10)),
    ]
    unlabelled = [
        "shop.test/tag/999",
        "shop.test/news/unseen",
        "other.test/tag/999",
        "unknown.test/tag/1",
    ]
    rows = collect_url_decisions(
        spark,
        [
            *((f"http://{url}", None) for url in unlabelled),
            ("http://tiny.test/tag/1", True),
            *labelled,
        ],
    )
    assert [(row.template, row.verdict) for row in rows[:5]] == [
        ("/(search|tag)/{n}", "block"),
        ("/(blog|news)/*", "allow"),
        ("/tag/{n}", "allow"),
        ("/*/*", "allow"),
        ("/*/*", "allow"),
    ]
    prior = 5 * 77 / 291
    assert [rows[0].purity, rows[4].purity] == pytest.approx(
        [(76 + prior) / 85, (1 + prior) / 6]
    )


def test_blocks_small_spam_section_of_large_host(spark):
    section = "case when id < 40 then 'casino' when id < 440 then repeat(char(103 + id % 20), 3) else 'news' end"
    pages = spark.range(50_000).selectExpr(
        "id as page_id", f"concat('http://big.test/', {section}, '/', id) as url"
    )
    verdicts = (
        classify_urls(pages, (), F.col("page_id") < 40)
        .groupBy("template", "verdict")
        .count()
    )
    assert sorted(verdicts.collect()) == [
        ("/(ggg|hhh|iii|jjj|...)/{n}", "allow", 49_960),
        ("/casino/{n}", "block", 40),
    ]


def test_compares_all_equal_sized_sections_on_high_cardinality_host(spark):
    names = ["".join(letters) for letters in product("ghijklmnopqrs", repeat=3)]
    labelled = [(f"http://wide.test/{name}", name.endswith("s")) for name in names]
    rows = collect_url_decisions(
        spark, [*labelled, ("http://wide.test/unlabelled", None)] * 5
    )
    assert Counter((row.template, row.verdict) for row in rows) == {
        ("/(ggg|ggh|ggi|ggj|...)", "allow"): 5 * 12 * 169,
        ("/(ggs|ghs|gis|gjs|...)", "block"): 5 * 169,
        ("/unlabelled", "allow"): 5,
    }


def test_distinguishes_spam_pages_from_prose(spark):
    pages = spark.createDataFrame(
        [(generate_text(0, 90) + " Wow!!",), ("buy!! now | here",), (None,)],
        "html string",
    )
    assert [row[0] for row in pages.select(is_spam_page(F.col("html"))).collect()] == [
        False,
        True,
        None,
    ]
