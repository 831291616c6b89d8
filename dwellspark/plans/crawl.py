"""Jobs over the stored crawl: search pages, detail pages and listing extraction.

Each job takes a session and the folder holding the tables and returns a
DataFrame. Jobs that must also write outputs (listing CSVs, reject tables)
write them to a fresh run folder under the session's shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellspark.operators import crawl as C
from dwellspark.operators import extract as E
from dwellspark.schema import LISTING_COLUMNS
from dwellspark.session import new_run_dir, work_dir
from dwellspark.sources import listing_csv
from dwellspark.sources.storage import write_table
from dwellspark.sources.tables import (
    read_search_categories,
    read_search_pages,
    read_stored_pages,
)

CATEGORIES = ("apartment", "house")


def search_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search result URLs to crawl: one per category and page of its range."""
    return C.search_urls(read_search_categories(spark, tables_dir))


def extract_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every anchor href on the stored search pages, as a bag."""
    return E.extract_links(read_search_pages(spark, tables_dir))


def filter_listing_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links of each search page that point to a listing of the page's category."""
    return E.kept_links(read_search_pages(spark, tables_dir), read_search_categories(spark, tables_dir))


def resolve_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept links paired with every stored fetch of their URL; unmatched marked."""
    kept = E.kept_links(read_search_pages(spark, tables_dir), read_search_categories(spark, tables_dir))
    return E.resolve_links(kept, read_stored_pages(spark, tables_dir))


def read_stored_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored detail page fetches, scanned with the declared schema."""
    return read_stored_pages(spark, tables_dir)


def extract_payload_script(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload script text of each detail page fetched with status 200."""
    return E.extract_payload_script(read_stored_pages(spark, tables_dir))


def unwrap_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON text of each payload script."""
    return E.unwrap_payload(E.extract_payload_script(read_stored_pages(spark, tables_dir)))


def parse_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each payload classified as ok, bad_json or missing_key, with its listing id."""
    scripts = E.extract_payload_script(read_stored_pages(spark, tables_dir))
    return E.parse_payload(E.unwrap_payload(scripts))


def extract_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed listing records, one per accepted detail page."""
    return E.extract_listings(read_stored_pages(spark, tables_dir))


def page_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detail pages that yield no record, with the first reason that applies."""
    return E.page_rejects(read_stored_pages(spark, tables_dir))


def recover_rejected_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of rejected detail pages whose payload is intact but misplaced or unfinished."""
    return E.recover_rejected_pages(read_stored_pages(spark, tables_dir))


def plan_gap_crawl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linked listing URLs that the next crawl should fetch, new or again."""
    return E.plan_gap_crawl(read_search_pages(spark, tables_dir), read_search_categories(spark, tables_dir),
                            read_stored_pages(spark, tables_dir))


def _category_pairs(spark: SparkSession, tables_dir: str, category: str | None = None,
                    analyzed: DataFrame | None = None) -> DataFrame:
    search = read_search_pages(spark, tables_dir)
    categories = read_search_categories(spark, tables_dir)
    if category is not None:
        search = search.where(F.col("category") == category)
        categories = categories.where(F.col("category") == category)
    kept = E.kept_links(search, categories)
    if analyzed is not None:
        return E.resolve_analyzed(kept, analyzed)
    return E.resolve_and_analyze(kept, read_stored_pages(spark, tables_dir))


def ingest_category(spark: SparkSession, tables_dir: str, category: str, out_dir: str, csv_dir: str, run: str,
                    analyzed: DataFrame | None = None) -> DataFrame:
    """Whole ingest of one category as the batch ``run``.

    The analysed link/page pairs are written once as a Parquet table, which
    cuts the lineage so that the listing CSV, the reject table, the reject
    report and the returned rows all read the same materialised pairs.
    The records are appended to the headed CSV dataset ``listings_<category>``
    in ``csv_dir``, where a repeated run replaces only its own batch. The tables
    ``pairs_``, ``rejects_`` and ``reject_counts_<category>`` go to ``out_dir``.
    ``analyzed`` holds the analysed detail pages if they are at hand.
    """
    pairs_path = f"{out_dir}/pairs_{category}"
    _category_pairs(spark, tables_dir, category, analyzed).write.mode("overwrite").parquet(pairs_path)
    pairs = spark.read.parquet(pairs_path)
    accepted = pairs.where(F.col("reason").isNull()).select("href", "page_id", *LISTING_COLUMNS)
    _append_run(accepted, f"{csv_dir}/listings_{category}", run)
    rejects = pairs.where(F.col("reason").isNotNull()).select("search_page_id", "position", "href",
                                                              "page_id", "status", "reason")
    rejects.write.mode("overwrite").parquet(f"{out_dir}/rejects_{category}")
    rejects.groupBy("reason").count().write.mode("overwrite").parquet(f"{out_dir}/reject_counts_{category}")
    return accepted


def _append_run(records: DataFrame, path: str, run: str) -> None:
    listing_csv.append_batches(records.select(*LISTING_COLUMNS, F.lit(run).alias("run")), path, by="run")


def ingest_listings(spark: SparkSession, tables_dir: str, category: str = "apartment") -> DataFrame:
    """Search pages to links to stored detail pages to raw records for one category, appended to its listing CSV."""
    out_dir = new_run_dir(spark, "ingest_listings")
    return ingest_category(spark, tables_dir, category, out_dir, f"{work_dir(spark)}/listing_csv", out_dir.rsplit("/", 1)[1])


def combine_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both categories' raw records in one table, appended to the combined listing CSV."""
    out_dir = new_run_dir(spark, "combine_listings")
    return combine_run(spark, tables_dir, out_dir, f"{work_dir(spark)}/listing_csv", out_dir.rsplit("/", 1)[1])


def combine_run(spark: SparkSession, tables_dir: str, out_dir: str, csv_dir: str, run: str) -> DataFrame:
    """Ingest both categories as the batch ``run`` and append their union, too; a repeated run replaces its own.

    The detail pages are analysed once and stored for both.
    """
    analyzed = write_table(E.analyze_pages(read_stored_pages(spark, tables_dir)))
    parts = []
    for category in CATEGORIES:
        rows = ingest_category(spark, tables_dir, category, out_dir, csv_dir, run, analyzed)
        parts.append(rows.select(F.lit(category).alias("category"), *LISTING_COLUMNS))
    combined = parts[0].unionByName(parts[1], allowMissingColumns=True)
    _append_run(combined, f"{csv_dir}/listings_combined", run)
    return combined


def crawl_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: links found, distinct, accepted and rejected by reason."""
    search = read_search_pages(spark, tables_dir)
    categories = read_search_categories(spark, tables_dir)
    kept = E.kept_links(search, categories)
    return C.funnel_counts(kept, E.analyze_pages(read_stored_pages(spark, tables_dir)), categories)


def reject_reasons_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detail page fetches per UTC day and outcome, with the day's share."""
    return C.reject_reasons_by_day(E.analyze_pages(read_stored_pages(spark, tables_dir)))


def search_page_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored search page: anchors, listing links and how many reach a stored page."""
    search = read_search_pages(spark, tables_dir)
    categories = read_search_categories(spark, tables_dir)
    analyzed = E.analyze_pages(read_stored_pages(spark, tables_dir))
    return C.search_page_coverage(search, E.extract_links(search), categories, analyzed)


def top_linked_listings(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The listing links found on the most search pages."""
    kept = E.kept_links(read_search_pages(spark, tables_dir), read_search_categories(spark, tables_dir))
    return C.top_linked_listings(kept, k)


def field_fill_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often extraction fills each field, per category."""
    return C.field_fill_rates(E.extract_listings(read_stored_pages(spark, tables_dir)))


def payload_key_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Object paths present in usable payloads, with null and falsy counts."""
    return C.payload_key_inventory(E.usable_payloads(read_stored_pages(spark, tables_dir)))
