"""Edge cases of HTML and JSON extraction, outcomes and retry rules. Pages,
bodies and keys below are made up for the tests."""

from catalog_analytics.plans.fetches import (discover_csv_links, parse_product_pages, pending_review_retries,
                                             review_entries, review_fetch_outcomes)
from catalog_analytics.sources.tables import RESPONSE_SCHEMA


def _responses(spark, rows):
    return spark.createDataFrame([(k, a, s, e, b, None) for k, a, s, e, b in rows],
                                 RESPONSE_SCHEMA.replace("fetched_at TIMESTAMP", "fetched_at TIMESTAMP"))


def test_script_rating_cases(spark):
    pages = [
        ("a", '<script>{"rating":4.5,"n":2}</script><meta property="product:price:amount" content="1">'
              '<meta property="product:price:currency" content="EUR">'),
        ("b", '<script>{"rating":4.5}</script>'),
        ("c", '<script>{"rating":null}</script>'),
        ("d", '<script>var rating = 4;</script><script>{"rating":4.0}</script>'),
        ("e", '<!-- <script>{"rating":1.0}</script> --><script>{"rating": 3.5 }</script>'),
    ]
    got = {r.key: r for r in parse_product_pages(_responses(spark, [(k, 1, 200, None, b) for k, b in pages])).collect()}
    assert got["a"].rating == "4.5" and got["a"].complete
    assert got["b"].rating == "4.5" and not got["b"].complete
    assert got["c"].rating is None
    assert got["d"].rating is None
    assert got["e"].rating == "3.5"


def test_meta_tag_attribute_order_quotes_case_and_comments(spark):
    pages = [
        ("a", '<META CONTENT="9.99" Property="product:price:amount">'),
        ("b", "<meta property='product:price:amount'\n content='12.50'>"),
        ("c", '<meta property="og:price:amount" content="1"><meta name="product:price:amount" content="2">'),
        ("d", '<!-- <meta property="product:price:amount" content="0.00"> -->'
              '<meta property="product:price:amount" content="5.00">'),
    ]
    got = {r.key: r.price for r in parse_product_pages(_responses(spark, [(k, 1, 200, None, b) for k, b in pages])).collect()}
    assert got == {"a": "9.99", "b": "12.50", "c": None, "d": "5.00"}


def test_scripts_are_plain_text(spark):
    price = '<meta property="product:price:amount" content="9.99"><meta property="product:price:currency" content="EUR">'
    link = '<a href="/real">sets.csv.gz</a>'
    pages = {
        "old": '<script><!-- {"rating":4.5} //--></script>' + price,
        "open": '<script>var start = "<!--";</script>' + price + '<script>{"rating":3.5}</script>',
        "tag": '<SCRIPT type="x">\'<meta property="product:price:amount" content="0">\'</SCRIPT>' + price + '<script>{"rating":2}</script>',
        "commented": '<!-- <script> -->' + price + '<script>{"rating":1}</script><!-- </script> -->',
        "downloads": '<script>"<!-- <a href=\\"/no\\">sets.csv.gz</a>"</script>' + link,
    }
    responses = _responses(spark, [(k, 1, 200, None, b) for k, b in pages.items()])
    got = {r.key: (r.price, r.currency, r.rating) for r in parse_product_pages(responses).collect()}
    assert got == {"old": ("9.99", "EUR", "4.5"), "open": ("9.99", "EUR", "3.5"), "tag": ("9.99", "EUR", "2"),
                   "commented": ("9.99", "EUR", "1"), "downloads": (None, None, None)}
    assert discover_csv_links(responses, ["sets"]).first().href == "/real"


def test_page_error_reasons(spark):
    rows = [("a", 1, 404, None, "x"), ("b", 1, 503, None, "x"), ("c", 1, None, "timeout", None),
            ("d", 1, None, "client", None), ("e", 1, 200, None, "<html></html>")]
    got = {r.key: r.error_reason for r in parse_product_pages(_responses(spark, rows)).collect()}
    assert got == {"a": "Page not found", "b": "Unknown error", "c": "Page took too long to load",
                   "d": "Client error", "e": None}


def test_review_outcomes_and_entries(spark):
    rows = [("ok", 1, 200, None, '{"reviews":[{"review_url":"u","snippet":"s"},{"rating_converted":"1"}]}'),
            ("nf", 1, 200, None, '{"error": "Set not found"}'),
            ("rl", 1, 429, None, "slow down"),
            ("se", 1, 500, None, "oops"),
            ("to", 1, None, "timeout", None),
            ("empty", 1, 200, None, '{"reviews": []}'),
            ("null", 1, 200, None, '{"reviews": null}'),
            ("absent", 1, 200, None, '{"id": 1}')]
    df = _responses(spark, rows)
    got = {r.key: (r.outcome, r.review_entries) for r in review_fetch_outcomes(df).collect()}
    assert got == {"ok": ("ok", 2), "nf": ("not_found", None), "rl": ("rate_limited", None),
                   "se": ("failed", None), "to": ("failed", None), "empty": ("ok", 0), "null": ("ok", 0),
                   "absent": ("ok", 0)}
    entries = review_entries(df.select("key", "fetched_at", "body")).collect()
    got_entries = {(e.key, e.review_url, e.rating_converted) for e in entries}
    assert got_entries == {("ok", None, "1"), ("ok", "u", None)}
    assert len(entries) == 2


def test_review_retry_policy(spark):
    rows = [("one429", 1, 429, None, "x"),
            ("then_ok", 1, 429, None, "x"), ("then_ok", 2, 200, None, "{}"),
            *[("four429", a, 429, None, "x") for a in range(1, 5)],
            ("server", 1, 500, None, "x")]
    got = [(r.key, r.attempts_made, r.next_attempt) for r in pending_review_retries(_responses(spark, rows)).collect()]
    assert got == [("one429", 1, 2)]


def test_csv_link_discovery_matches_whole_text(spark):
    page = ('<a href="/x/inventory_parts.csv.gz">inventory_parts.csv.gz</a>'
            '<a href="/x/parts.csv.zip">parts.csv.zip</a>'
            '<a href="/x/parts.csv.gz?a=1&amp;b=2"> PARTS.CSV.GZ </a>')
    got = {r.file_name: r.href for r in discover_csv_links(_responses(spark, [("downloads", 1, 200, None, page)]),
                                                           names=["parts", "inventory_parts", "themes"]).collect()}
    assert got == {"parts": "/x/parts.csv.gz?a=1&b=2", "inventory_parts": "/x/inventory_parts.csv.gz",
                   "themes": None}


def test_loose_link_rule_takes_the_first_containing_anchor(spark):
    page = ('<a href="/x/inventory_parts.csv.gz">inventory_parts.csv.gz</a>'
            '<a href="/x/parts.csv.gz">parts.csv.gz</a>')
    got = {r.file_name: r.href for r in discover_csv_links(_responses(spark, [("downloads", 1, 200, None, page)]),
                                                           names=["parts"], exact=False).collect()}
    assert got == {"parts": "/x/inventory_parts.csv.gz"}


def test_request_urls_use_full_or_base_numbers(spark):
    from catalog_analytics.plans.fetches import build_requests
    keys = spark.createDataFrame([("10312-1",)], "key string")
    assert build_requests(keys, "https://example.test/sets/%s").first().url == "https://example.test/sets/10312-1"
    assert build_requests(keys, "https://example.test/p/%s", strip_variant=True).first().url == \
        "https://example.test/p/10312"


def test_offer_history_keeps_one_row_per_accepting_round(spark, scratch):
    from catalog_analytics.plans.ingest import offers_history_append
    page = ('<meta property="product:price:amount" content="{p}"><meta property="product:price:currency" '
            'content="EUR"><script>{{"rating":4}}</script>')
    rows = [("100", 1, 200, None, page.format(p="9.99")), ("100", 2, 200, None, page.format(p="8.99")),
            ("200", 1, 404, None, "gone"), ("200", 2, 200, None, page.format(p="5.00"))]
    sets = spark.createDataFrame([("100-1", 2023), ("100-2", 2023), ("200-1", 2023), ("300-1", 2023)],
                                 "set_num string, year long")
    got = offers_history_append(spark, sets, _responses(spark, rows), f"{scratch}/lake", years=[2023])
    assert sorted((r.original_set_num, r.round, r.price) for r in got.collect()) == [
        ("100-1", 1, "9.99"), ("100-1", 2, "8.99"), ("100-2", 1, "9.99"), ("100-2", 2, "8.99"), ("200-1", 2, "5.00")]
