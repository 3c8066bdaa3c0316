import re

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support.compare import collect_as_dicts
from tripstats.llm.jobs import URL_RULES, url_verdicts
from tripstats.llm.url_filter import extract_alias_links, apply_url_rules

PAGES_SCHEMA = "page_id long, url string, html string"
RULES_SCHEMA = "host string, path string, verdict string"
LINKS_SCHEMA = "a string, b string"


def reference_verdict(url):
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        (rule_host + path_prefix, verdict)
        for rule_host, path_prefix, verdict in URL_RULES
        if (host == rule_host or host.endswith(f".{rule_host}"))
        and path.startswith(path_prefix)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")),
    )


def test_sample_verdicts_use_longest_matching_rule(spark, sample_dir):
    expected = [
        (page["page_id"], *reference_verdict(page["url"]))
        for page in read_sample_rows(sample_dir, "pages")
    ]
    assert sorted(
        tuple(row)[:5] for row in url_verdicts(spark, sample_dir).collect()
    ) == sorted(expected)


def test_handles_edge_case_urls(frame):
    urls = [
        None,
        "",
        "example.com/en/",
        "://",
        "http://com",
        "http://com/",
        "HTTP://WWW.Example.COM/en/É?q=/x#y",
        "http://notexample.com/en/",
        "http://a.b.example.com/en/",
        "http://example.com/EN/",
        "http://example.com?/en/",
        "http://É.net/es/\nx",
        "http://x.org/?u=http://a.net/fr/",
        "http://a.net/fr/",
        "http://a.net/fr/",
        "http://" + "a." * 50_000 + "net/es/",
    ]
    pages_df = with_conflicting_columns(
        frame([(None, url, None) for url in urls], PAGES_SCHEMA)
    )
    rows = collect_as_dicts(
        apply_url_rules(
            pages_df, frame(URL_RULES, RULES_SCHEMA), extract_alias_links(pages_df)
        )
    )
    actual = [
        tuple(row[column] for column in ("url", "host", "path", "rule", "verdict"))
        for row in rows
    ]
    assert sorted(actual, key=repr) == sorted(
        ((url, *reference_verdict(url)) for url in urls), key=repr
    )
    assert_conflicting_columns_preserved(rows)


def test_extracts_alias_links_from_html_as_absolute_urls(frame):
    target_by_html = {
        '<link rel="canonical" href="https://b.test/x?a=1&amp;b=2">': "https://b.test/x?a=1&b=2",
        "<LINK data-href=no HREF='//c.test/y' REL=canonical>": "http://c.test/y",
        '<meta http-equiv="Refresh" content="0; URL=/top">': "http://a.test/top",
        "<meta content='5;url=../up/./z#part' http-equiv=refresh>": "http://a.test/one/up/z#part",
        '<link rel="canonical" href="?page=1">': "http://a.test/one/two/page?page=1",
        '<link rel="stylesheet" href="/s.css"><!-- <link rel="canonical" href="/old"> -->': None,
        "": None,
    }
    pages_df = frame(
        [(0, "http://a.test/one/two/page?x=1", html) for html in target_by_html],
        PAGES_SCHEMA,
    )
    assert [row.target for row in extract_alias_links(pages_df).collect()] == [
        target for target in target_by_html.values() if target
    ]


def test_block_propagates_to_aliases_unless_explicitly_allowed(frame):
    rules = [
        ("Bad.test", None, "block"),
        ("good.test", "/", "allow"),
        ("tie.test", "/", "block"),
        ("tie.test", "/", "allow"),
        (None, "/", "block"),
        ("free.test", "/", "perhaps"),
    ]
    alias_chain = [f"http://hop{n}.test/" for n in (3, 1, 4, 2)]
    links = [
        *zip(alias_chain, alias_chain[1:]),
        (alias_chain[-1], "http://bad.test/uncrawled"),
        ("http://good.test/a", alias_chain[0]),
        ("http://free.test/1", "http://free.test/2"),
        ("http://free.test/2", "http://free.test/1"),
        (None, alias_chain[0]),
    ]
    expected = {
        **dict.fromkeys(
            [*alias_chain, "https://HOP1.test:443?utm_source=x#top"],
            ("block", "http://bad.test/uncrawled"),
        ),
        "http://hop1.test/?page=2": ("allow", None),
        "http://good.test/a": ("allow", None),
        "http://free.test/1": ("allow", None),
        "http://tie.test/": ("allow", None),
        "http://bad.test": ("block", None),
        None: ("allow", None),
    }
    verdicts_df = apply_url_rules(
        frame([(0, url, "") for url in expected], PAGES_SCHEMA),
        frame(rules, RULES_SCHEMA),
        frame(links, LINKS_SCHEMA),
    )
    assert {
        row.url: (row.verdict, row.blocked_by) for row in verdicts_df.collect()
    } == expected


def test_empty_input_returns_no_rows(frame):
    assert (
        apply_url_rules(
            frame([], PAGES_SCHEMA), frame([], RULES_SCHEMA), frame([], LINKS_SCHEMA)
        ).collect()
        == []
    )
