import pytest

from aerostrata.llm.queries import URL_RULES
from aerostrata.llm.url_filter import classify_urls
from tests.llm.corpus import table

SCHEMA = "page_id long, url string, is_good boolean"
SHOP = "https://shop.example.org"
FARM = "https://farm.example.org"
DEEP = "/a" * 5000
EXPECTED_BY_URL = {
    "http://example.com/": ("example.com", "/", "com/", "allow"),
    "http://EXAMPLE.com/en/1?x=/y#z": (
        "example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    "http://a.b.example.com/en/": (
        "a.b.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    "http://m.www.example.com/en/": (
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://example.com?/en/": ("example.com", "", None, "allow"),
    "x://example.net/fr/a://b/": ("example.net", "/fr/a://b/", "net/fr/", "block"),
    "http://example.net/es": ("example.net", "/es", None, "allow"),
    "http://É.example.net:80/es/": ("É.example.net:80", "/es/", None, "allow"),
    f"http://deep.example.org{DEEP}": ("deep.example.org", DEEP, None, "allow"),
    "example.com/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def slug(number: int) -> str:
    return "".join("ghijklmnop"[int(digit)] for digit in str(number))


LABELLED = [
    *(
        (f"{SHOP}/{lang}/item/{n}.html", n > 0)
        for lang in ("en", "de")
        for n in range(15)
    ),
    *(
        (f"{SHOP}/{lang}/tag/{slug(n)}", n < 1)
        for lang in ("en", "de")
        for n in range(15)
    ),
    *((f"{SHOP}/fr/tag/{slug(n)}", None) for n in range(100, 104)),
    *((f"{FARM}/win/{n}", False) for n in range(20)),
    *((f"https://blog.example.org/post/{n}", True) for n in range(60)),
    (f"{SHOP}/about", False),
    (f"{FARM}/about", None),
    (f"{SHOP}/en/item/123e4567-e89b-12d3-a456-426614174000", None),
    *((f"http://spam.example.com/de/{n}", False) for n in range(10)),
]


@pytest.fixture(scope="module")
def judged(spark) -> dict:
    rows = [
        (n, *row)
        for n, row in enumerate([*LABELLED, *((url, None) for url in EXPECTED_BY_URL)])
    ]
    pages_df = table(spark, [*rows, rows[-1], (None, f"{FARM}/win/99")], SCHEMA)
    results = classify_urls(pages_df, URL_RULES).collect()
    assert len(results) == len(rows) + 2
    return {
        "no id" if row.page_id is None else rows[row.page_id][1]: row for row in results
    }


def test_longest_matching_rule_takes_precedence(judged):
    assert {url: tuple(judged[url])[1:5] for url in EXPECTED_BY_URL} == EXPECTED_BY_URL


def test_rule_overrides_template_verdict(judged):
    row = judged["http://spam.example.com/de/1"]
    assert row.verdict == "allow" and row.purity < 0.2


def test_merges_only_similar_path_branches(judged):
    item = judged[f"{SHOP}/en/item/0.html"]
    tag = judged[f"{SHOP}/de/tag/{slug(0)}"]
    assert (item.template, item.verdict) == ("/*/item/{n}.html", "allow")
    assert (tag.template, tag.verdict) == ("/*/tag/*", "block")


def test_unlabelled_branch_inherits_sibling_verdict(judged):
    assert judged[f"{SHOP}/fr/tag/{slug(100)}"].verdict == "block"
    assert judged["no id"].verdict == "block"


def test_purity_with_few_labels_is_smoothed_towards_host_prior(judged):
    labels = [is_good for _, is_good in LABELLED if is_good is not None]
    host_purity = 5 * (sum(labels) + 1) / (len(labels) + 1) / 25
    assert judged[f"{FARM}/about"].purity == pytest.approx(host_purity)
    assert judged[f"{FARM}/win/0"].purity == pytest.approx(5 * host_purity / 25)
    assert judged[f"{SHOP}/about"].verdict == "allow"


@pytest.mark.usefixtures("any_size")
def test_blocks_small_low_quality_branch_of_large_host(spark):
    section_expr = "translate(string(id DIV 20), '0123456789', 'ghijklmnop')"
    url_expr = f"concat('{SHOP}/', if(id < 20, 'casino', {section_expr}), '/', id)"
    pages_df = spark.range(210_000).selectExpr(
        "id AS page_id", f"{url_expr} AS url", "id >= 20 AS is_good"
    )
    actual = classify_urls(pages_df).groupBy("template", "verdict").count().collect()
    assert sorted(map(tuple, actual)) == [
        ("/*/{n}", "allow", 209_980),
        ("/casino/{n}", "block", 20),
    ]


def test_distinguishes_and_merges_deeply_nested_path_segments(spark):
    prefix = "/a/b/c/d/e/f/g/h/i"
    sections = ["spam", "news", "sport"] * 12
    rows = [
        (n, f"{SHOP}{prefix}/{section}/{slug(n)}", section != "spam")
        for n, section in enumerate(sections)
    ]
    rows += [
        (100 + n, f"{FARM}{prefix}/{section}/{slug(n)}", True)
        for n, section in enumerate(sections)
    ]
    actual = {
        row.page_id: row for row in classify_urls(table(spark, rows, SCHEMA)).collect()
    }
    assert [(actual[n].template, actual[n].verdict) for n in (0, 1, 100)] == [
        (f"{prefix}/spam/*", "block"),
        (f"{prefix}/news/*", "allow"),
        (f"{prefix}/*/*", "allow"),
    ]
