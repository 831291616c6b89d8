"""From stored pages to listing links and listing records.

Every step is a narrow projection over the page tables except the pairing of
links with detail pages, which is one equi-join on the URL. Detail pages are
analysed before that join, so only the twenty extracted fields and a reject
reason cross the shuffle, never the HTML.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellspark.functions import html as H
from dwellspark.functions import payload as P
from dwellspark.schema import FIELDS, LISTING_COLUMNS

PAYLOAD_INDEX = 11


def barrier(df: DataFrame, keep: list[str], **computed) -> DataFrame:
    """Compute expensive columns once per row.

    The columns are computed in a projection and then passed through a
    one-element ``inline``. Filters on them cannot be pushed below the
    generator, which would copy the expressions into the filter and evaluate
    them twice.
    """
    projected = df.select(*keep, *[expr.alias(name) for name, expr in computed.items()])
    names = keep + list(computed)
    return projected.select(F.inline(F.array(F.struct(*names))))


# ---------------------------------------------------------------- search pages


def extract_links(search_pages: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per anchor with an href on each search page, in page order.

    Columns: search_page_id, category, position (0-based among anchors that
    carry an href), href, then the page columns named in ``carry``. Duplicates
    are kept; relative links stay relative.
    """
    return search_pages.select(
        "search_page_id",
        "category",
        F.posexplode(H.anchor_hrefs(F.col("html"))).alias("position", "href"),
        *carry,
    ).select("search_page_id", "category", F.col("position").cast("int"), "href", *carry)


def filter_listing_links(links: DataFrame, categories: DataFrame) -> DataFrame:
    """Keep links whose href contains the link needle of their page's category.

    The test is a case-sensitive substring test. Pages of a category without a
    configuration row keep nothing. The categories table is a small
    configuration table, so the join is planned as a broadcast from its
    measured size.
    """
    needles = categories.select("category", "link_needle")
    return (
        links.join(needles, "category", "inner")
        .where(F.col("href").contains(F.col("link_needle")))
        .select(*links.columns)
    )


def kept_links(search_pages: DataFrame, categories: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    return filter_listing_links(extract_links(search_pages, carry), categories)


# ---------------------------------------------------------------- detail pages


def extract_payload_script(pages: DataFrame, index: int = PAYLOAD_INDEX) -> DataFrame:
    """Text of the script element at ``index`` for each page with status 200."""
    ok = pages.where(F.col("status") == 200)
    return ok.select("page_id", H.script_at(F.col("html"), index).alias("script"))


def unwrap_payload(scripts: DataFrame, prefix: str = P.PAYLOAD_PREFIX) -> DataFrame:
    """JSON text of each non-null payload script."""
    return scripts.where(F.col("script").isNotNull()).select(
        "page_id", P.unwrap(F.col("script"), prefix).alias("payload")
    )


def parse_payload(payloads: DataFrame) -> DataFrame:
    """Classify each payload as ``ok``, ``bad_json`` or ``missing_key``, with its id."""
    parsed = barrier(payloads, ["page_id"], parsed=P.parse(F.col("payload")))
    return parsed.select(
        "page_id",
        P.outcome(F.col("parsed")).alias("outcome"),
        F.when(P.outcome(F.col("parsed")) == "ok", P.payload_listing_id(F.col("parsed")))
        .alias("listing_id"),
    )


def parsed_pages(pages: DataFrame, index: int = PAYLOAD_INDEX,
                 prefix: str = P.PAYLOAD_PREFIX) -> DataFrame:
    """Page metadata with the payload script and its parsed VARIANT; script, payload and VARIANT are each computed once."""
    meta = ["page_id", "url", "status", "fetched_at"]
    with_script = barrier(
        pages, meta,
        script=F.when(F.col("status") == 200, H.script_at(F.col("html"), index)),
    )
    # Parsing reads the payload several times.
    with_payload = barrier(with_script, meta + ["script"], payload=P.unwrap(F.col("script"), prefix))
    return barrier(with_payload, meta + ["script"], parsed=P.parse(F.col("payload")))


def _reason(parsed: F.Column) -> F.Column:
    return (
        F.when(F.col("status").isNull() | (F.col("status") != 200), F.lit("http_status"))
        .when(F.col("script").isNull(), F.lit("no_script"))
        .when(P.outcome(parsed) != "ok", P.outcome(parsed))
    )


def analyze_pages(pages: DataFrame, index: int = PAYLOAD_INDEX, prefix: str = P.PAYLOAD_PREFIX,
                  falsy_as_null: bool = True) -> DataFrame:
    """Every detail page with its reject reason (null when accepted) and its fields.

    Columns: page_id, url, status, fetched_at, reason, then the twenty
    listing fields (null for rejected pages). The reason is the first that
    applies: ``http_status``, ``no_script``, ``bad_json``, ``missing_key``.
    The HTML is scanned once and the payload parsed once per page.
    """
    meta = ["page_id", "url", "status", "fetched_at"]
    with_parsed = parsed_pages(pages, index, prefix)
    parsed = F.col("parsed")
    reason = _reason(parsed)
    fields = [F.when(reason.isNull(), c).alias(f.name)
              for f, c in zip(FIELDS, P.listing_fields(parsed, FIELDS, falsy_as_null))]
    return with_parsed.select(*meta, reason.alias("reason"), *fields)


def usable_payloads(pages: DataFrame, **options) -> DataFrame:
    """page_id and parsed payload of every accepted page."""
    with_parsed = parsed_pages(pages, **options)
    return with_parsed.where(_reason(F.col("parsed")).isNull()).select("page_id", "parsed")


def extract_listings(pages: DataFrame, **options) -> DataFrame:
    """One typed listing record per accepted page: page_id and the twenty fields."""
    return (
        analyze_pages(pages, **options)
        .where(F.col("reason").isNull())
        .select("page_id", *LISTING_COLUMNS)
    )


def accepted_records(pages: DataFrame, **options) -> DataFrame:
    """Accepted records with the fetch time of their page."""
    return (
        analyze_pages(pages, **options)
        .where(F.col("reason").isNull())
        .select("page_id", "url", "fetched_at", *LISTING_COLUMNS)
    )


def page_rejects(pages: DataFrame, **options) -> DataFrame:
    """One row per page that yields no record: page_id, url, status, reason."""
    return (
        analyze_pages(pages, **options)
        .where(F.col("reason").isNotNull())
        .select("page_id", "url", "status", "reason")
    )


def recover_rejected_pages(pages: DataFrame, index: int = PAYLOAD_INDEX, prefix: str = P.PAYLOAD_PREFIX) -> DataFrame:
    """Listing records of rejected pages whose payload is intact but not where or how it is expected.

    Searches all scripts of pages with status 200 that yield no record. A script
    holds a payload if its text without white space is ``prefix``, taken
    literally, and a usable JSON payload, with or without a final semicolon; the
    first such script counts. Returns page_id, reason (why the page was
    rejected) and the twenty fields. Pages without such a script give no row.
    The HTML is scanned once.
    """
    found = barrier(pages.where(F.col("status") == 200), ["page_id", "status"], scripts=H.scripts(F.col("html")))
    found = found.withColumn("script", F.get("scripts", F.lit(index)))
    parsed = barrier(found, ["page_id", "status", "scripts", "script"], parsed=P.parse(P.unwrap(F.col("script"), prefix)))
    rejected = barrier(parsed, ["page_id", "scripts"], reason=_reason(F.col("parsed"))).where("reason is not null")
    squeezed = F.transform("scripts", lambda s: F.translate(s, P.WHITE_SPACE, ""))
    texts = F.transform(F.filter(squeezed, lambda s: s.startswith(prefix)),
                        lambda s: F.regexp_replace(F.substring(s, F.lit(len(prefix) + 1), F.length(s)), r";\z", ""))
    payloads = barrier(rejected, ["page_id", "reason"], texts=texts).where(F.size("texts") > 0)
    usable = F.filter(F.transform("texts", P.parse), lambda v: P.outcome(v) == "ok")
    recovered = barrier(payloads, ["page_id", "reason"], parsed=F.get(usable, F.lit(0))).where("parsed is not null")
    return recovered.select("page_id", "reason", *P.listing_fields(F.col("parsed"), FIELDS))


# ---------------------------------------------------------------- links to pages


def complete_url(href: F.Column, page_url: F.Column) -> F.Column:
    """A link that starts with exactly one slash, with the scheme and host of its page; others as they are."""
    on_host = href.startswith("/") & ~href.startswith("//")
    return F.when(on_host, F.concat(F.regexp_extract(page_url, r"^[^:/?#]+://[^/?#]*", 0), href)).otherwise(href)


#: Statuses that say that a page is gone for good.
GONE = (404, 410)


def plan_gap_crawl(search_pages: DataFrame, categories: DataFrame, pages: DataFrame, **options) -> DataFrame:
    """Listing URLs that search pages link to and that still need a good fetch.

    Returns url, reason, last_fetched_at and links (how many links lead there).
    The reason is ``new`` for a URL without a stored fetch, and ``retry`` if its
    latest fetch yielded no record, unless that fetch found the page gone. Links
    are counted and fetches reduced to the latest before both are joined, so a
    promoted URL is one row. Each page table is scanned once.
    """
    links = kept_links(search_pages, categories, carry=("url",)).select(complete_url(F.col("href"), F.col("url")).alias("url"))
    linked = links.groupBy("url").agg(F.count("*").alias("links"))
    latest = analyze_pages(pages, **options).groupBy("url").agg(
        F.max("fetched_at").alias("last_fetched_at"),
        F.max_by(F.struct("status", "reason"), F.struct("fetched_at", "page_id")).alias("last"))
    owed = F.when(F.col("last").isNull(), "new").when(
        F.col("last.reason").isNotNull() & ~F.coalesce(F.col("last.status").isin(*GONE), F.lit(False)), "retry")
    planned = linked.join(latest, "url", "left").withColumn("reason", owed)
    return planned.where("reason is not null").select("url", "reason", "last_fetched_at", "links")


def resolve_links(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Pair each kept link with every stored fetch whose url equals its href.

    A link without a stored fetch gives one row with reason ``not_fetched``.
    Only page metadata is shuffled; a promoted link repeated on many pages is
    a hot key that adaptive execution splits.
    """
    fetches = pages.select(F.col("url").alias("href"), "page_id", "status", "fetched_at")
    return links.join(fetches, "href", "left").select(
        "search_page_id",
        "position",
        "href",
        "page_id",
        "status",
        "fetched_at",
        F.when(F.col("page_id").isNull(), F.lit("not_fetched")).alias("reason"),
    )


def resolve_and_analyze(links: DataFrame, pages: DataFrame, **options) -> DataFrame:
    """Kept links paired with analysed fetches: one row per pair.

    Columns: the link columns, page_id, status, fetched_at, reason (null when
    accepted, ``not_fetched`` when no fetch matched) and the twenty fields.
    """
    return resolve_analyzed(links, analyze_pages(pages, **options))


def resolve_analyzed(links: DataFrame, analyzed: DataFrame) -> DataFrame:
    """As ``resolve_and_analyze``, for pages that ``analyze_pages`` has already read."""
    paired = links.join(analyzed.withColumnRenamed("url", "href"), "href", "left")
    return paired.withColumn(
        "reason",
        F.when(F.col("page_id").isNull(), F.lit("not_fetched")).otherwise(F.col("reason")),
    )
