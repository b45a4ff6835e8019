"""Test URL filtering and alias resolution. All URLs and pages are synthetic."""

import random
import re
from urllib.parse import urljoin

from pyspark.sql import functions as F

from rankfolio.llm.documents import read_corpus
from rankfolio.llm.queries import URL_RULES, url_verdicts
from rankfolio.llm.url_filter import ALLOW, BLOCK, UrlRule, judge_urls, create_rules_df
from rankfolio.llm.urls import url_key, extract_alias_links, parse_url, resolve_link
from tests.llm.corpus import EDGE_CASE_PAGES, SCHEMAS
from tests.support import assert_rows, create_df

RULES = [UrlRule(BLOCK, "bad.test"), UrlRule(ALLOW, "good.test")]


def reference_classify_url(url: str | None) -> tuple:
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        rule
        for rule in URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    longest_rule = max(
        matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
    )
    return (
        (host, path, longest_rule.host + longest_rule.path, longest_rule.action)
        if longest_rule
        else (host, path, None, ALLOW)
    )


def make_pages_df(spark, html_by_url: dict):
    return create_df(
        spark,
        [(page_id, *page) for page_id, page in enumerate(html_by_url.items())],
        SCHEMAS["pages"],
    )


def make_canonical_link_html(url: str) -> str:
    return f'<head><link rel="canonical" href="{url}"></head>'


def test_pages_without_links_use_longest_matching_rule(spark, any_corpus):
    pages = read_corpus(spark, any_corpus, "pages").collect()
    assert_rows(
        url_verdicts(spark, any_corpus),
        [(page.page_id, *reference_classify_url(page.url), None) for page in pages],
    )


def test_edge_case_urls_match_reference(spark):
    urls = """
        http://org/ http://org http://xorg/ http://myexample.org/es/ HTTP://A.EXAMPLE.Org/en/12?x=/es/ ://com/de/
        http://example.org/EN/1 http://example.org?/es/ http://example.org#/es/ http://example.org:80/es/ http:///de/
        http://É.example.com/de/a://b.org/ x?y=http://a.com/fr/#z http://.com/de/ http://a.com./de/ example.com/de/
    """.split() + ["http://a.com/de/\nb", "http://" + "a." * 50_000 + "com/de/"]
    verdicts_df = judge_urls(
        make_pages_df(spark, dict.fromkeys(urls)), create_rules_df(spark, URL_RULES)
    )
    assert_rows(
        verdicts_df.select("url", "host", "path", "rule", "verdict"),
        [(url, *reference_classify_url(url)) for url in urls],
    )


def test_allow_takes_precedence_on_tie_and_invalid_rules_are_ignored(spark):
    rules = [
        (BLOCK, "A.test", "/x"),
        (ALLOW, "a.test", "/x"),
        (BLOCK, None, None),
        ("flag", "a.test", "/xy"),
    ]
    verdicts_df = judge_urls(
        make_pages_df(spark, {"http://a.test/xy": None, None: None}),
        create_rules_df(spark, rules),
    )
    assert_rows(
        verdicts_df.select("rule", "verdict"), [("a.test/x", ALLOW), (None, ALLOW)]
    )


def test_resolve_link_matches_urljoin(spark):
    base_url = "http://a.test/b/c/d?q"
    links = "g ./g g/ /g //g.test ?y g?y#s #s . .. ../g ../../../g /./g g/../h .g https://o.test?z tel:1".split()
    resolved_key = url_key(resolve_link(parse_url(F.lit(base_url)), F.col("link")))
    links_df = create_df(
        spark,
        [(link, urljoin(base_url, link)) for link in links],
        "link string, url string",
    )
    assert not links_df.filter(
        ~resolved_key.eqNullSafe(url_key(parse_url("url")))
    ).collect()


def test_extracts_only_active_canonical_links_and_meta_refreshes(spark):
    html = f"""
        <LINK HREF='/one?a=1&amp;b=2' REL=canonical /> <link rel="stylesheet" href="/style.css">
        <meta content="0; URL='/two'" http-equiv="Refresh"> <meta http-equiv="refresh" content="30">
        <!-- {make_canonical_link_html("/comment")} --> <script>write('{make_canonical_link_html("/script")}')</script> <a href="/anchor">
    """
    assert spark.range(1).select(extract_alias_links(F.lit(html))).first()[0] == [
        "/one?a=1&b=2",
        "/two",
    ]


def test_block_propagates_to_aliases_unless_allowlisted(either_spark):
    blocked_pages = {
        "http://a.test/start": '<meta http-equiv="refresh" content="0;url=hop">',
        "https://A.test/hop#top": make_canonical_link_html("http://good.test/"),
        "http://b.test/": None,
        **{
            f"http://chain.test/{n}": make_canonical_link_html(f"/{n + 1}")
            for n in range(20)
        },
    }
    allowed_pages = {
        "http://good.test": make_canonical_link_html("//www.bad.test/never-crawled"),
        "http://a.test/hop?other": make_canonical_link_html("http://c.test/"),
        "http://c.test/": make_canonical_link_html("http://c.test/"),
        "not a url": make_canonical_link_html("http://bad.test/"),
        None: make_canonical_link_html("http://bad.test/"),
    }
    redirect_rows = [
        ("http://b.test/", "http://chain.test/20"),
        ("http://chain.test/0", "http://a.test/start"),
        (None, None),
    ]
    redirects_df = create_df(either_spark, redirect_rows, "url string, target string")
    verdicts_df = judge_urls(
        make_pages_df(either_spark, blocked_pages | allowed_pages),
        create_rules_df(either_spark, RULES),
        redirects_df,
    )
    expected = [(url, BLOCK, "www.bad.test/never-crawled") for url in blocked_pages] + [
        (url, ALLOW, None) for url in allowed_pages
    ]
    assert_rows(verdicts_df.select("url", "verdict", "blocked_by"), expected)


def test_empty_rules_allow_all_pages_regardless_of_input_columns(spark, odd_pages):
    verdicts_df = judge_urls(odd_pages, create_rules_df(spark, []))
    assert_rows(
        verdicts_df.select("rule", "verdict"), [(None, ALLOW)] * len(EDGE_CASE_PAGES)
    )


def test_block_propagation_matches_union_find_on_random_graph(either_spark):
    rng = random.Random(5)
    nodes = [
        f"{rng.choices(['bad', 'good', 'other'], [1, 2, 17])[0]}.test/{n}"
        for n in range(400)
    ]
    edges = [rng.choices(nodes, k=2) for _ in range(210)]
    parent = {node: node for node in nodes}

    def find_root(node: str) -> str:
        return node if parent[node] == node else find_root(parent[node])

    for src, dst in edges:
        parent[find_root(src)] = find_root(dst)
    blocked_by_root = {
        find_root(node): node
        for node in sorted(nodes, reverse=True)
        if node.startswith("bad")
    }
    rule_verdicts = {"bad": (BLOCK, None), "good": (ALLOW, None)}
    expected = []
    for node in nodes[:300]:
        blocked_by = blocked_by_root.get(find_root(node))
        expected.append(
            (
                f"http://{node}",
                *rule_verdicts.get(
                    node.split(".")[0], (BLOCK if blocked_by else ALLOW, blocked_by)
                ),
            )
        )

    pages_df = make_pages_df(either_spark, {url: None for url, _, _ in expected})
    redirects_df = create_df(
        either_spark,
        [(f"http://{src}", f"https://{dst}") for src, dst in edges],
        "url string, target string",
    )
    verdicts_df = judge_urls(
        pages_df, create_rules_df(either_spark, RULES), redirects_df
    )
    assert_rows(verdicts_df.select("url", "verdict", "blocked_by"), expected)
    assert sum(blocked_by is not None for _, _, blocked_by in expected) > 20
