"""Captured calls to the review service and product pages: outcomes,
extraction, retry bookkeeping and link discovery.

Responses are one row per attempt: ``key, attempt, status, error_kind, body,
fetched_at``. All extraction runs in the JVM on the stored bodies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.html import anchors, meta_content, script_rating, strip_comments, strip_scripts
from ..functions.keys import base_set_number
from ..functions.responses import NOT_FOUND, OK, RATE_LIMITED, page_error_reason, review_outcome

# Fields of one review entry in a review-service document, all kept as text.
REVIEW_ENTRY_FIELDS = ["review_url", "snippet", "review_amount", "rating_original",
                       "rating_converted", "author_name"]
REVIEW_DOCUMENT_SCHEMA = ("reviews ARRAY<STRUCT<" +
                          ", ".join(f"{f}: STRING" for f in REVIEW_ENTRY_FIELDS) + ">>")

# Attempts beyond this number are never made.
MAX_ATTEMPTS = 4

# Catalog exports listed on the download page, by base file name.
CATALOG_EXPORTS = ["themes", "colors", "part_categories", "parts", "part_relationships", "elements",
                   "sets", "minifigs", "inventories", "inventory_parts", "inventory_sets",
                   "inventory_minifigs"]

INCOMPLETE = "Incomplete"


def with_review_outcome(responses: DataFrame) -> DataFrame:
    return responses.withColumn("outcome", review_outcome())


def review_fetch_outcomes(responses: DataFrame) -> DataFrame:
    """Every captured review-service call with its outcome and, for ``ok``
    calls, the number of entries in the body's ``reviews`` array."""
    entries = F.coalesce(F.json_array_length(F.get_json_object("body", "$.reviews")), F.lit(0))
    return (with_review_outcome(responses)
            .select("key", "attempt", "outcome",
                    F.when(F.col("outcome") == OK, entries).cast("int").alias("review_entries")))


def review_entries(responses: DataFrame, with_position: bool = False) -> DataFrame:
    """One row per element of each response body's ``reviews`` array, with the
    six entry fields as text (NULL when absent or JSON null). Bodies without
    the array, with a null or empty one, or that are not JSON give no rows."""
    doc = F.from_json("body", REVIEW_DOCUMENT_SCHEMA)
    rest = [c for c in responses.columns if c != "body"]
    parsed = responses.select(*rest, doc.getField("reviews").alias("_reviews"))
    if with_position:
        exploded = parsed.select(*rest, F.posexplode("_reviews").alias("element_index", "_e"))
        extra = [F.col("element_index").cast("int").alias("element_index")]
    else:
        exploded = parsed.select(*rest, F.explode("_reviews").alias("_e"))
        extra = []
    return exploded.select(*rest, *extra, *[F.col("_e").getField(f).alias(f) for f in REVIEW_ENTRY_FIELDS])


def flatten_review_responses(responses: DataFrame) -> DataFrame:
    """Every ``ok`` response's review entries, all attempts and repeats kept."""
    ok = with_review_outcome(responses).where(F.col("outcome") == OK)
    return review_entries(ok.select("key", "attempt", "fetched_at", "body"), with_position=True)


def pending_review_retries(responses: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Keys still owed an attempt: no ``ok`` or ``not_found`` yet, fewer than
    ``max_attempts`` attempts, and the latest attempt was rate limited."""
    o = with_review_outcome(responses)
    per_key = (o.groupBy("key")
               .agg(F.max(F.col("outcome").isin(OK, NOT_FOUND)).alias("settled"),
                    F.max(F.struct("attempt", (F.col("outcome") == RATE_LIMITED).alias("limited"))).alias("last"),
                    F.countDistinct("attempt").alias("attempts_made")))
    return (per_key.where(~F.col("settled") & (F.col("last.attempt") < max_attempts) & F.col("last.limited"))
            .select("key", F.col("attempts_made").cast("int").alias("attempts_made"),
                    (F.col("last.attempt") + 1).cast("int").alias("next_attempt")))


def parse_pages(responses: DataFrame) -> DataFrame:
    """Price, currency and rating of every captured product page (only status
    200 pages are parsed), its error reason and whether the offer is complete."""
    page = strip_comments(F.col("body"))
    ok = F.col("status") == 200
    parsed = responses.withColumn("_page", F.when(ok, page)).withColumn("_markup", strip_scripts("_page")).select(
        *responses.columns,
        meta_content("_markup", "product:price:amount").alias("price"),
        meta_content("_markup", "product:price:currency").alias("currency"),
        script_rating("_page").alias("rating"),
        page_error_reason().alias("error_reason"))
    return parsed.withColumn(
        "complete", F.col("price").isNotNull() & F.col("currency").isNotNull() & F.col("rating").isNotNull())


def parse_product_pages(responses: DataFrame) -> DataFrame:
    return parse_pages(responses).select("key", "attempt", "price", "currency", "rating",
                                         "error_reason", "complete")


def pending_page_retries(responses: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Page keys without any complete offer and with fewer than ``max_attempts``
    attempts, with the reason of the latest attempt (``Incomplete`` for a
    parsed page that lacked a field)."""
    p = parse_pages(responses).withColumn(
        "reason", F.coalesce(F.col("error_reason"),
                             F.when(F.col("status") == 200, F.lit(INCOMPLETE)), F.lit("Unknown error")))
    per_key = (p.groupBy("key")
               .agg(F.max("complete").alias("done"),
                    F.min(F.struct((-F.col("attempt")).alias("neg_attempt"), "reason")).alias("last"),
                    F.countDistinct("attempt").alias("attempts_made")))
    return (per_key.where(~F.col("done") & (-F.col("last.neg_attempt") < max_attempts))
            .select("key", F.col("attempts_made").cast("int").alias("attempts_made"),
                    (-F.col("last.neg_attempt") + 1).cast("int").alias("next_attempt"),
                    F.col("last.reason").alias("last_reason")))


def discover_csv_links(responses: DataFrame, names: list[str] | None = None,
                       page_key: str = "downloads", exact: bool = True) -> DataFrame:
    """For each captured download page and each export name, the ``href`` of
    the first anchor whose trimmed, case-folded text is ``<name>.csv.gz``;
    NULL when no anchor matches. ``exact=False`` accepts any anchor text that
    contains the file name, so ``parts`` can take an earlier
    ``inventory_parts`` link."""
    names = names or CATALOG_EXPORTS
    pages = responses.where((F.col("key") == page_key) & (F.col("status") == 200))
    links = anchors(strip_scripts(strip_comments(F.col("body"))))
    return (pages.select("attempt", "fetched_at", links.alias("_links"),
                         F.explode(F.array(*[F.lit(n) for n in names])).alias("file_name"))
            .select("attempt", "fetched_at", "file_name",
                    F.get(F.filter("_links", lambda a: _matches(a["text"], F.concat(F.col("file_name"),
                                                                                         F.lit(".csv.gz")), exact)),
                          0).getField("href").alias("href")))


def _matches(text, wanted, exact: bool):
    return text == wanted if exact else text.contains(wanted)


def build_requests(keys: DataFrame, template: str, key: str = "key", strip_variant: bool = False) -> DataFrame:
    """One request URL per key from a ``%s`` template; ``strip_variant``
    requests the base set number (review requests use the full number,
    product pages the base)."""
    k = base_set_number(key) if strip_variant else F.col(key)
    return keys.select(F.col(key), F.format_string(template, k).alias("url"))


REVIEW_REQUEST = "https://reviews.example.test/api/sets/%s"
PAGE_REQUEST = "https://shop.example.test/en-us/product/%s"


def plan_crawl_requests(catalog_sets: DataFrame, review_responses: DataFrame, page_responses: DataFrame,
                        review_years: list[int] | None = None, page_years: list[int] | None = None,
                        review_template: str = REVIEW_REQUEST, page_template: str = PAGE_REQUEST) -> DataFrame:
    """The requests of the next crawl round, one per service and catalog set.

    Sets of ``review_years`` (default 1949 to 2024) are looked up at the review
    service by their full number, sets of ``page_years`` (default 2023) at the
    product site by their base number. A key that was never requested is due
    its first attempt, one still owed a retry its next; all others are done.
    """
    def due(service: str, years: list[int], key, responses: DataFrame, retries: DataFrame, template: str) -> DataFrame:
        wanted = catalog_sets.where(F.col("year").isin(years)).select("set_num", key.alias("key"))
        attempts = (responses.select("key").distinct().join(retries.select("key", "next_attempt"), "key", "left")
                    .withColumn("captured", F.lit(True)))
        open_ = (wanted.join(attempts, "key", "left")
                 .where(F.col("captured").isNull() | F.col("next_attempt").isNotNull())
                 .withColumn("attempt", F.coalesce("next_attempt", F.lit(1)).cast("int")))
        return open_.select(F.lit(service).alias("service"), "set_num", F.col("key").alias("request_key"), "attempt",
                            F.format_string(template, "key").alias("url"))

    reviews = due("review", list(range(1949, 2025)) if review_years is None else list(review_years), F.col("set_num"),
                  review_responses, pending_review_retries(review_responses), review_template)
    pages = due("page", [2023] if page_years is None else list(page_years), base_set_number("set_num"),
                page_responses, pending_page_retries(page_responses), page_template)
    return reviews.unionByName(pages)


def fetch_success_rates(review_responses: DataFrame, page_responses: DataFrame) -> DataFrame:
    """Daily attempts, successes, rate limits and timeouts of both crawls."""
    reviews = with_review_outcome(review_responses).select(
        F.lit("review").alias("source"), "fetched_at", "status", "error_kind",
        (F.col("outcome") == OK).alias("success"))
    pages = parse_pages(page_responses).select(
        F.lit("page").alias("source"), "fetched_at", "status", "error_kind", F.col("complete").alias("success"))
    both = reviews.unionByName(pages)
    return (both.groupBy("source", F.to_date("fetched_at").alias("day"))
            .agg(F.count("*").alias("attempts"),
                 F.count(F.when(F.col("success"), 1)).alias("successes"),
                 F.count(F.when(F.col("status") == 429, 1)).alias("rate_limited"),
                 F.count(F.when(F.col("error_kind") == "timeout", 1)).alias("timeouts"))
            .withColumn("success_rate", F.col("successes") / F.col("attempts")))


def set_keys_for_years(catalog_sets: DataFrame, years: list[int] | None = None) -> DataFrame:
    """Set numbers of catalog sets released in ``years`` (default 1949 to 2024)."""
    years = list(range(1949, 2025)) if years is None else list(years)
    if not years:
        return catalog_sets.where(F.lit(False)).select(F.col("set_num").alias("set_number"))
    return catalog_sets.where(F.col("year").isin(years)).select(F.col("set_num").alias("set_number"))
