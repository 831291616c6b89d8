"""Crawl-level operators: search URLs, funnels and page health reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwellspark.operators.extract import filter_listing_links
from dwellspark.schema import FIELDS, LISTING_COLUMNS, REJECT_REASONS
from dwellspark.sources.storage import materialize, write_table

OUTCOMES = ("accepted", *REJECT_REASONS)


def search_urls(categories: DataFrame) -> DataFrame:
    """One search URL per category and page in ``first_page..last_page``.

    ``{page}`` in the template is replaced by the page number; a range whose
    last page is below its first gives no row.
    """
    pages = F.when(
        F.col("last_page") >= F.col("first_page"),
        F.sequence(F.col("first_page"), F.col("last_page")),
    )
    return categories.select(
        "category", "url_template", "link_needle", F.explode(pages).alias("page")
    ).select(
        "category",
        F.col("page").cast("int"),
        F.replace(F.col("url_template"), F.lit("{page}"), F.col("page").cast("string")).alias("url"),
        "link_needle",
    )


def url_outcomes(analyzed: DataFrame) -> DataFrame:
    """Fetches of every URL by outcome: href, accepted and one column per reject reason."""
    outcome = F.when(F.col("page_id").isNull(), "not_fetched").otherwise(F.coalesce("reason", F.lit("accepted")))
    return analyzed.groupBy(F.col("url").alias("href")).agg(*[F.count_if(outcome == name).alias(name) for name in OUTCOMES])


def funnel_counts(kept: DataFrame, analyzed: DataFrame, categories: DataFrame) -> DataFrame:
    """Per category: kept links, distinct links, and their pairs with fetches by outcome.

    Links and analysed fetches are counted per URL before they meet, so a
    promoted listing is one row and no pairs are formed. A link without a fetch
    counts as one pair, ``not_fetched``. Categories without pages give zeros.
    """
    per_href = kept.groupBy("category", "href").agg(F.count("*").alias("links"))
    met = per_href.join(url_outcomes(analyzed).withColumn("stored", F.lit(True)), "href", "left")
    missing = {"not_fetched": F.when(F.col("stored").isNull(), 1)}
    counts = met.groupBy("category").agg(
        F.sum("links").alias("links"), F.count("*").alias("distinct_links"),
        *[F.sum(F.col("links") * F.coalesce(missing.get(name, F.lit(None)), name)).alias(name) for name in OUTCOMES],
    )
    names = ["links", "distinct_links", *OUTCOMES]
    return categories.select("category").join(counts, "category", "left").select(
        "category", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in names])


def reject_reasons_by_day(analyzed: DataFrame) -> DataFrame:
    """Fetches per UTC day of fetch and outcome, with the share of the day."""
    day = F.to_date(F.col("fetched_at"))
    counts = analyzed.groupBy(day.alias("day"), F.coalesce("reason", F.lit("accepted")).alias("outcome")).agg(
        F.count(F.lit(1)).alias("pages")
    )
    per_day = Window.partitionBy("day")
    return counts.select(
        "day", "outcome", F.col("pages").cast("bigint"),
        (F.col("pages") / F.sum("pages").over(per_day)).alias("share"),
    )


def search_page_coverage(search_pages: DataFrame, links: DataFrame, categories: DataFrame,
                         analyzed: DataFrame) -> DataFrame:
    """Per search page: anchors, kept links, distinct kept links, fetched and accepted.

    The links of each page are counted per URL and stored, so the HTML is read once.
    """
    counted = write_table(links.groupBy("search_page_id", "category", "href").agg(F.count("*").alias("links")))
    anchors = counted.groupBy("search_page_id").agg(F.sum("links").alias("anchors"))
    fetches = sum((F.col(name) for name in OUTCOMES if name != "not_fetched"), F.lit(0))
    reached = filter_listing_links(counted, categories).join(url_outcomes(analyzed), "href", "left").groupBy("search_page_id").agg(
        F.sum("links").alias("listing_links"), F.count_distinct("href").alias("distinct_listing_links"),
        F.count_distinct(F.when(fetches > 0, F.col("href"))).alias("fetched"),
        F.count_distinct(F.when(F.col("accepted") > 0, F.col("href"))).alias("accepted"),
    )
    names = ["anchors", "listing_links", "distinct_listing_links", "fetched", "accepted"]
    return (
        search_pages.select("search_page_id", "category", "page")
        .join(anchors, "search_page_id", "left").join(reached, "search_page_id", "left")
        .select("search_page_id", "category", "page",
                *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in names])
    )


def top_linked_listings(kept: DataFrame, k: int = 20) -> DataFrame:
    """Kept hrefs ranked by distinct pages holding them, then occurrences, then href.

    A top-k report: the per-href counts are a map-side combined aggregate and
    the ranking keeps ``k`` rows.
    """
    per_href = kept.groupBy("href").agg(
        F.count_distinct("search_page_id").alias("pages"), F.count(F.lit(1)).alias("occurrences")
    )
    order = [F.col("pages").desc(), F.col("occurrences").desc(), F.col("href").asc()]
    top = per_href.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "href", F.col("pages").cast("bigint"), F.col("occurrences").cast("bigint"),
    )


def field_fill_rates(records: DataFrame) -> DataFrame:
    """Per category (lower-case type, else ``unknown``) and field: records, filled, rate."""
    category = (
        F.when(F.lower(F.col("type")) == "apartment", "apartment")
        .when(F.lower(F.col("type")) == "house", "house")
        .otherwise("unknown")
    )
    counts = records.groupBy(category.alias("category")).agg(
        F.count(F.lit(1)).alias("records"),
        *[F.count(F.col(c)).alias(c) for c in LISTING_COLUMNS],
    )
    long = counts.unpivot(["category", "records"], LISTING_COLUMNS, "field", "filled")
    return long.select(
        "category", "field", F.col("records").cast("bigint"), F.col("filled").cast("bigint"),
        (F.col("filled") / F.col("records")).alias("fill_rate"),
    )


def payload_key_inventory(parsed_ok: DataFrame) -> DataFrame:
    """Object paths found in usable payloads: pages holding each, nulls and falsy values.

    ``parsed_ok`` has one ``parsed`` VARIANT per accepted page. Paths are
    found level by level by exploding each object as a map (never arrays) until
    no object is left, so the number of passes is the nesting depth of the
    payloads. Only child objects are stored for the next level. A key occurs
    once per object, so each (path, page) pair is counted once.
    """
    members = F.try_variant_get("child", "$", "map<string,variant>")
    items = F.try_variant_get("child", "$", "array<variant>")
    # Only scalars are written as text to be compared.
    scalar = F.to_json("child")
    zero = ~scalar.startswith('"') & (F.try_variant_get("child", "$", "double") == 0)
    falsy = (
        F.when(members.isNotNull(), F.size(members) == 0).when(items.isNotNull(), F.size(items) == 0)
        .otherwise(scalar.isin("false", '""') | F.coalesce(zero, F.lit(False)))
    )
    level = parsed_ok.select(F.lit(None).cast("string").alias("prefix"), F.col("parsed").alias("value"))
    result = parsed_ok.sparkSession.createDataFrame([], "path string, pages bigint, nulls bigint, falsy bigint")
    while True:
        entries = level.select(
            "prefix", F.explode(F.try_variant_get("value", "$", "map<string,variant>")).alias("key", "child")
        ).select(F.concat_ws(".", "prefix", "key").alias("path"), "child")
        counts = materialize(entries.groupBy("path").agg(
            F.count(F.lit(1)).cast("bigint").alias("pages"),
            F.count_if(F.is_variant_null("child")).cast("bigint").alias("nulls"),
            F.count_if(falsy).cast("bigint").alias("falsy"),
        ))
        if counts.isEmpty():
            return result
        result = result.unionByName(counts)
        level = materialize(entries.where(members.isNotNull() & (F.size(members) > 0))
                            .select(F.col("path").alias("prefix"), F.col("child").alias("value")))


__all__ = [
    "search_urls", "funnel_counts", "reject_reasons_by_day", "search_page_coverage",
    "top_linked_listings", "field_fill_rates", "payload_key_inventory", "FIELDS",
]
