import random
import re

import pytest

from filingworks.llm.queries import URL_RULES, url_verdicts
from filingworks.llm.url_filter import apply_url_rules, create_rule_table
from tests.compare import (
    assert_matches_spec,
    get_final_plan,
    records,
    read_table_records,
)
from tests.llm.texts import collect_sorted_by_id, documents


def brute_force_url_verdict(url, rules):
    host, path = (
        match.groups()
        if (match := re.search("://([^/?#]*)([^?#]*)", url or ""))
        else ("", "")
    )
    host = host.encode().lower().decode()
    matching_rules = [
        (len(domain + path_prefix), len(domain), verdict, domain + path_prefix)
        for verdict, domain, path_prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


def run_url_filter(spark, urls, rules, **options):
    rows = collect_sorted_by_id(
        apply_url_rules(
            documents(spark, urls, HOST="clash", digest="kept", row="kept"),
            create_rule_table(spark, rules),
            "text",
            **options,
        )
    )
    assert all(
        (row["digest"], row["row"], "HOST" in row) == ("kept", "kept", False)
        for row in rows
    )
    return [(row["host"], row["path"], row["rule"], row["verdict"]) for row in rows]


def test_verdicts_match_known_examples(spark):
    cases = {
        "https://A.Example.NET/en/1?x=/de/": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "https://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://example.net?to=/": ("example.net", "", None, "allow"),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "http://example.com:80/de/#x": ("example.com:80", "/de/", None, "allow"),
        "a://É.org/fr/\nb://c.net/": ("É.org", "/fr/\nb://c.net/", "org/fr/", "allow"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert run_url_filter(spark, list(cases), URL_RULES) == list(cases.values())


@pytest.mark.parametrize("prefix_bytes, broadcast_cells", [(4, 10**6), (1, 0)])
def test_verdicts_match_brute_force_even_when_hash_prefixes_collide(
    spark, cluster_plans, monkeypatch, prefix_bytes, broadcast_cells
):
    monkeypatch.setattr("filingworks.llm.joins.BROADCAST_CELLS", broadcast_cells)
    rng = random.Random(0)

    def generate_host_and_path():
        return ".".join(
            rng.choices(["a", "b", "ab"], k=rng.randint(1, 4))
        ), "/" + "".join(rng.choices("xy/", k=rng.randint(0, 5)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(80)
    ]
    urls = [
        *("http://" + "".join(generate_host_and_path()) for _ in range(600)),
        *["http://a.b/x"] * 300,
        f"http://{'a.' * 20_000}b{'/x' * 50_000}",
    ]
    assert run_url_filter(spark, urls, rules, prefix_bytes=prefix_bytes) == [
        brute_force_url_verdict(url, rules) for url in urls
    ]


def test_handles_conflicting_rules_and_null_fields(spark):
    rules = [
        ("allow", "a.test", "/"),
        ("block", "A.test", "/"),
        ("allow", "b.test", None),
        (None, "c.test", "/"),
        ("allow", None, ""),
    ]
    verdicts = run_url_filter(
        spark,
        ["http://a.test/", "http://b.test", "http://c.test/", None],
        rules,
        default="review",
    )
    assert [verdict for *_, verdict in verdicts] == [
        "block",
        "allow",
        "review",
        "review",
    ]


def test_empty_tables(spark):
    assert run_url_filter(spark, ["http://a.test/"], []) == [
        ("a.test", "/", None, "allow")
    ]
    assert (
        records(
            apply_url_rules(
                documents(spark, []), create_rule_table(spark, URL_RULES), "text"
            )
        )
        == []
    )


def test_report_matches_brute_force_and_sql_spec_without_python_udfs(spark, sample_dir):
    report_df = url_verdicts(spark, sample_dir)
    expected = [
        (page["page_id"], *brute_force_url_verdict(page["url"], URL_RULES))
        for page in read_table_records(sample_dir, "pages")
    ]
    assert [
        tuple(row.values()) for row in collect_sorted_by_id(report_df, "page_id")
    ] == expected
    assert not re.search(
        "Python|Arrow|ExistingRDD|NestedLoop", get_final_plan(report_df)
    )
    assert_matches_spec(report_df, sample_dir, "url_verdicts")
