"""Tests for URL filtering. All URLs and pages defined here are synthetic."""

import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from tests.llm.support import generate_text, add_conflicting_columns
from tests.support import assert_same_rows, apply_column_function, create_df
from wattloom.llm.page_labels import is_junk_page
from wattloom.llm.queries import URL_RULES, url_verdicts
from wattloom.llm.tables import read_corpus_table
from wattloom.llm.url_filter import UrlRule, classify_urls

PAGES_SCHEMA = "page_id long, url string, bad boolean"


def test_applies_longest_rule_matching_host_or_parent_domain(spark):
    cases = {
        "https://WWW.Example.NET/en/A?x=/de/#y": (
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net?q=/": ("example.net", "", None, "allow"),
        "http://internet/": ("internet", "/", None, "allow"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
        "x?y=a://Æ.example.com/de/\nb://c": (
            "Æ.example.com",
            "/de/\nb://c",
            "example.com/de/",
            "block",
        ),
        "ftp://a.org/fr/"
        + "a/" * 100_000: ("a.org", "/fr/" + "a/" * 100_000, "org/fr/", "allow"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(page_id or None, url, None) for page_id, url in enumerate(cases)] * 2
    pages_df = add_conflicting_columns(
        create_df(spark, PAGES_SCHEMA, rows), "host path shape rule verdict is_bad"
    )
    classified_df = classify_urls(pages_df, F.col("bad"), URL_RULES).drop(
        "template", "purity"
    )
    assert_same_rows(
        classified_df, [(page_id, *cases[url]) for page_id, url, _ in rows]
    )
    assert classify_urls(pages_df.limit(0), F.col("bad"), URL_RULES).collect() == []


def test_templates_are_generalised_merged_and_blocked_by_purity(spark):
    slugs = [
        "".join(chr(ord("g") + int(digit)) for digit in str(i)) for i in range(100, 160)
    ]
    labelled = []
    for i, slug in enumerate(slugs):
        is_bad = i % 20 == 0
        labelled += [
            (f"a.test/{section}/{i}/{slug}.html", is_bad)
            for section in ("news", "sport", "arts")
        ]
        labelled += [(f"a.test/{section}/{i}", True) for section in ("casino", "pills")]
        labelled += [
            (f"b.test/user/{slug}/posts", False),
            (f"b.test/user/{slug}/login", True),
        ]
        labelled += [(f"c.test/casino/{i:06}ab-cd", False)]
    labelled += [("d.test/one/bad/page/deep/down", True)]
    unlabelled = {
        "a.test/sport/7777/unseen.html": ("/{arts,...}/{n}/*", "allow"),
        "a.test/pills/9999?x=1": ("/{casino,...}/{n}", "block"),
        "b.test/user/newcomer/login": ("/user/*/login", "block"),
        "b.test/user/newcomer/posts/": ("/user/*/posts", "allow"),
        "c.test/casino/12345678ff": ("/casino/{id}", "allow"),
        "d.test/one/bad/page/deep/down": ("/*/*/*/*/*", "allow"),
        "e.test": ("/", "allow"),
    }
    rows = [(-1, f"http://{url}", label) for url, label in labelled]
    rows += [(page_id, f"http://{url}", None) for page_id, url in enumerate(unlabelled)]
    classified_df = classify_urls(
        create_df(spark, PAGES_SCHEMA, rows), F.col("bad")
    ).filter("page_id >= 0")
    expected = [
        (page_id, *classification)
        for page_id, classification in enumerate(unlabelled.values())
    ]
    assert_same_rows(classified_df.select("page_id", "template", "verdict"), expected)


def test_equal_length_rules_resolve_to_first_listed(spark):
    rules = [UrlRule("allow", "a.test", "/"), UrlRule("block", "test", "/b/")]
    pages_df = create_df(spark, PAGES_SCHEMA, [(1, "http://a.test/b/", None)])
    assert classify_urls(pages_df, F.col("bad"), rules[::-1]).first().verdict == "block"


def test_distinguishes_deep_paths_by_last_segment(spark):
    kinds = {"spam": (300, "block"), "news": (200, "allow")}
    kind_by_url = {
        f"http://{depth}.test/{'a/' * (depth - 1)}{kind}": kind
        for depth in (7, 20, 500)
        for kind in kinds
    }
    rows = [
        (0, url, kind == "spam")
        for url, kind in kind_by_url.items()
        for _ in range(kinds[kind][0])
    ]
    classified_df = classify_urls(
        create_df(spark, PAGES_SCHEMA, rows), F.col("bad")
    ).selectExpr("'http://' || host || template", "verdict")
    assert_same_rows(
        classified_df.distinct(),
        [(url, kinds[kind][1]) for url, kind in kind_by_url.items()],
    )


def brute_force_purities(
    pages: list[tuple], prior: float, level: int = 0
) -> dict[int, float]:
    """Return purity by page ID for one node's (id, segments, label) tuples, recursing one path level at a time."""

    def smoothed_purity(subset: list[tuple]) -> float:
        return (sum(is_bad for *_, is_bad in subset) + 10 * prior) / (len(subset) + 10)

    branches = defaultdict(list)
    groups = defaultdict(list)
    for page in pages:
        if level <= len(page[1]):
            branches[page[1][level : level + 1]].append(page)
    for segment, child_pages in branches.items():
        other_pages = [page for page in pages if page not in child_pages]
        bad_count = sum(page[2] for page in child_pages)
        variance = (
            len(child_pages)
            * smoothed_purity(pages)
            * (1 - smoothed_purity(pages))
            * (1 + len(child_pages) / (len(other_pages) + 10))
        )
        is_significant = (
            len(child_pages) >= 5
            and other_pages
            and abs(bad_count - len(child_pages) * smoothed_purity(other_pages))
            > 3 * variance**0.5
        )
        groups[
            min(4 * bad_count // len(child_pages), 3) if is_significant else None,
            not segment,
        ] += child_pages

    purities = dict.fromkeys((page[0] for page in pages), smoothed_purity(pages))
    if all(band is None for band, _ in groups):
        return brute_force_purities(pages, prior, level + 1) if groups else purities
    for child_pages in groups.values():
        purities |= brute_force_purities(
            child_pages,
            smoothed_purity([page for page in pages if page not in child_pages]),
            level + 1,
        )
    return purities


def test_purities_match_brute_force_for_tree_with_multiple_splits(spark):
    rng = random.Random(4)
    paths = [tuple(rng.choices("abc", k=rng.randrange(5))) for _ in range(700)]
    bad_rates = (
        0.9 if path[:1] == ("a",) and len(path) > 1 or path[2:3] == ("b",) else 0.1
        for path in paths
    )
    pages = [
        (page_id, path, rng.random() < bad_rate)
        for page_id, (path, bad_rate) in enumerate(zip(paths, bad_rates))
    ]
    expected = brute_force_purities(
        pages, sum(page[2] for page in pages) / (len(pages) + 10)
    )
    rows = [
        (page_id, f"http://a.test/{'/'.join(path)}", is_bad)
        for page_id, path, is_bad in pages
    ]
    assert len(set(expected.values())) > 4
    assert_same_rows(
        classify_urls(create_df(spark, PAGES_SCHEMA, rows), F.col("bad")).select(
            "page_id", "purity"
        ),
        expected.items(),
    )


def test_is_junk_page_labels_by_main_content(spark):
    html_template = "<head><title>A TITLE</title></head><script>a|b|c '</p>'</script><!-- ### --><nav>HOME</nav><p>{}</p>"
    texts = [
        generate_text(1),
        generate_text(1).upper(),
        generate_text(1).replace(" ", " | "),
        "buy now " * 50,
        "&nbsp;",
    ]
    assert apply_column_function(
        spark, is_junk_page, [*map(html_template.format, texts), None]
    ) == [False, True, True, True, True, None]


def test_url_verdicts_classifies_every_sample_page(spark, sample_dir):
    classified_df = url_verdicts(spark, sample_dir)
    expected = []
    for page_id, url in (
        read_corpus_table(spark, sample_dir, "pages").select("page_id", "url").collect()
    ):
        host, path = re.match(
            "([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
        ).groups()
        host = host.encode().lower().decode()
        matching_rules = [
            rule
            for rule in URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        expected.append(
            (
                page_id,
                host,
                path,
                max(
                    (rule.host + rule.path for rule in matching_rules),
                    key=len,
                    default=None,
                ),
            )
        )
    assert_same_rows(classified_df.select("page_id", "host", "path", "rule"), expected)
    rule_verdicts_df = (
        classified_df.filter("rule is not null").select("rule", "verdict").distinct()
    )
    assert_same_rows(
        rule_verdicts_df, [(host + path, verdict) for verdict, host, path in URL_RULES]
    )
