"""Listing history: latest states, price versions, refreshes, merges and groups.

Per-listing "latest" and "first" choices use ``max_by``/``min_by`` aggregates
over a struct ordering, which Spark combines map-side, so a listing with a
huge number of rows never lands whole in one task. Only the price history,
which needs each listing's records in order, uses a window per listing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwellspark.operators.components import connected_components
from dwellspark.schema import LISTING_COLUMNS
from dwellspark.sources.storage import materialize

RECORD_FIELDS = [c for c in LISTING_COLUMNS if c != "listing_id"]


def null_safe_match(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in columns])


def rows_not_in(batch: DataFrame, history: DataFrame, columns: list[str] = LISTING_COLUMNS) -> DataFrame:
    """Distinct rows of ``batch`` that ``history`` lacks, compared null-safely."""
    distinct_batch = batch.select(*columns).dropDuplicates(columns)
    hist = history.select(*columns)
    return distinct_batch.join(hist, null_safe_match(distinct_batch, hist, columns), "left_anti")


def latest_listing_state(records: DataFrame) -> DataFrame:
    """Newest accepted record per listing id by (fetched_at, page_id)."""
    order = F.struct("fetched_at", "page_id")
    record = F.struct("page_id", "fetched_at", *RECORD_FIELDS)
    latest = records.where(F.col("listing_id").isNotNull()).groupBy("listing_id").agg(
        F.max_by(record, order).alias("__r")
    )
    return latest.select("listing_id", *[F.col(f"__r.{c}").alias(c) for c in ["page_id", "fetched_at", *RECORD_FIELDS]])


def first_seen_listings(records: DataFrame) -> DataFrame:
    """Earliest accepted record per listing id by (fetched_at, page_id)."""
    order = F.struct("fetched_at", "page_id")
    first = records.where(F.col("listing_id").isNotNull()).groupBy("listing_id").agg(
        F.min_by(F.struct("fetched_at", "page_id", "price", "postcode"), order).alias("__r")
    )
    return first.select(
        "listing_id", F.col("__r.fetched_at").alias("first_fetched_at"),
        F.col("__r.page_id").alias("page_id"), F.col("__r.price").alias("price"),
        F.col("__r.postcode").alias("postcode"),
    )


def price_drops(records: DataFrame) -> DataFrame:
    """Listings whose latest price is below their first, by (fetched_at, page_id)."""
    order = F.struct("fetched_at", "page_id")
    rows = records.where(F.col("listing_id").isNotNull() & F.col("price").isNotNull())
    per = rows.groupBy("listing_id").agg(
        F.min_by("price", order).alias("first_price"),
        F.max_by("price", order).alias("last_price"),
        F.count(F.lit(1)).cast("bigint").alias("fetches"),
    )
    return per.where(F.col("last_price") < F.col("first_price")).select(
        "listing_id", "first_price", "last_price",
        (F.lit(100.0) * (F.col("first_price") - F.col("last_price")) / F.col("first_price")).alias("drop_pct"),
        "fetches",
    )


def listing_price_history(records: DataFrame) -> DataFrame:
    """Price versions per listing with validity intervals; null price equals null."""
    rows = records.where(F.col("listing_id").isNotNull()).select("listing_id", "page_id", "fetched_at", "price")
    w = Window.partitionBy("listing_id").orderBy("fetched_at", "page_id")
    prev = F.lag("price").over(w)
    first = F.row_number().over(w) == 1
    starts = rows.withColumn("__new", (first | ~F.col("price").eqNullSafe(prev)).cast("int"))
    versioned = starts.withColumn("version", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    per_version = versioned.groupBy("listing_id", "version").agg(
        F.min_by("price", F.struct("fetched_at", "page_id")).alias("price"),
        F.min("fetched_at").alias("valid_from"),
        F.count(F.lit(1)).cast("bigint").alias("fetches"),
    )
    v = Window.partitionBy("listing_id").orderBy("version")
    return per_version.select(
        "listing_id", F.col("version").cast("int"), "price", "valid_from",
        F.lead("valid_from").over(v).alias("valid_to"), "fetches",
    )


def priced_fetches(records: DataFrame) -> DataFrame:
    """The priced fetches of every listing as one array: listing_id, fetches."""
    rows = records.where(F.col("listing_id").isNotNull() & F.col("price").isNotNull())
    return rows.groupBy("listing_id").agg(F.collect_list(F.struct("fetched_at", "page_id", "price")).alias("fetches"))


def drops_between(fetches: Column) -> Column:
    """Consecutive fetches, in the order of time, of which the later has a lower price.

    An array of page_id and fetched_at of the later fetch, old_price and new_price.
    """
    ordered = F.array_sort(fetches)
    n = F.size(fetches)
    pairs = F.zip_with(F.slice(ordered, 1, n - 1), F.slice(ordered, 2, n), lambda a, b: F.struct(
        b["page_id"].alias("page_id"), b["fetched_at"].alias("fetched_at"), a["price"].alias("old_price"), b["price"].alias("new_price")))
    return F.filter(pairs, lambda p: p["new_price"] < p["old_price"])


def price_drop_alerts(records: DataFrame) -> DataFrame:
    """Consecutive record pairs of a listing where the later price is lower."""
    return priced_fetches(records).select("listing_id", F.inline(drops_between(F.col("fetches"))))


def delisted_listings(store: DataFrame, analyzed: DataFrame, days: int = 7) -> DataFrame:
    """Store listings with no accepted fetch in the last ``days`` UTC days of the crawl.

    ``analyzed`` holds every fetch with its reason. The newest accepted fetch
    of a listing tells both when it was last seen and whether that lies in the
    window, so one pass over the fetches answers all; fetches without a listing
    only contribute the end of the window.
    """
    accepted = F.col("reason").isNull() & F.col("listing_id").isNotNull()
    last = materialize(
        analyzed.groupBy(F.when(accepted, F.col("listing_id")).alias("listing_id"))
        .agg(F.max("fetched_at").alias("last_fetched_at"))
    )
    last_day = last.agg(F.to_date(F.max("last_fetched_at")).alias("d")).first()["d"]
    stored = store.where(F.col("listing_id").isNotNull()).groupBy("listing_id").agg(
        F.max("loaded_at").alias("last_loaded_at")
    )
    both = stored.join(last, "listing_id", "left").select("listing_id", "last_loaded_at", "last_fetched_at")
    if last_day is None:
        return both
    start = F.date_sub(F.lit(last_day), days - 1)
    return both.where(F.col("last_fetched_at").isNull() | (F.to_date("last_fetched_at") < start))


def failed_latest_fetch(analyzed: DataFrame) -> DataFrame:
    """URLs whose latest fetch was rejected although an earlier one was accepted."""
    order = F.struct("fetched_at", "page_id")
    per_url = analyzed.groupBy("url").agg(
        F.max_by(F.struct("page_id", "status", "reason"), order).alias("__last"),
        F.max(F.when(F.col("reason").isNull(), F.col("fetched_at"))).alias("last_ok_at"),
    )
    return per_url.where(F.col("__last.reason").isNotNull() & F.col("last_ok_at").isNotNull()).select(
        "url", F.col("__last.page_id").alias("page_id"), F.col("__last.status").alias("status"),
        F.col("__last.reason").alias("reason"), "last_ok_at",
    )


def store_vs_crawl_mismatch(store: DataFrame, latest_state: DataFrame) -> DataFrame:
    """Listings whose latest stored price differs from the latest crawled price."""
    stored = store.where(F.col("listing_id").isNotNull()).groupBy("listing_id").agg(
        F.max_by("price", F.struct("loaded_at", "price")).alias("store_price")
    )
    crawl = latest_state.select("listing_id", F.col("price").alias("crawl_price"))
    both = stored.join(crawl, "listing_id", "inner")
    return both.where(~F.col("store_price").eqNullSafe(F.col("crawl_price"))).select(
        "listing_id", "store_price", "crawl_price", (F.col("crawl_price") - F.col("store_price")).alias("diff")
    )


def consolidate(sources: dict[str, DataFrame]) -> DataFrame:
    """One row per listing id with the newest value that any source has for each field.

    ``sources`` maps the name of a table to its listing rows with the time at
    which they held, ``at``; at equal times the table named first wins, then the
    greatest value. Null, NaN and empty text are no value, so a newer gap hides
    nothing. Adds sources, the names of the tables that hold the listing.
    """
    def usable(c: str, kind: str) -> Column:
        return F.col(c).isNotNull() & (F.col(c) != "" if kind == "string" else ~F.isnan(c) if kind == "double" else F.lit(True))

    ranked = [rows.select(*LISTING_COLUMNS, F.col("at").cast("timestamp").alias("at"), F.lit(name).alias("source"), F.lit(-i).alias("place"))
              for i, (name, rows) in enumerate(sources.items())]
    rows = reduce(DataFrame.unionByName, ranked).where("listing_id is not null")
    kinds = dict(rows.dtypes)
    newest = [F.max(F.when(usable(c, kinds[c]), F.struct("at", "place", F.col(c).alias("value")))).alias(c) for c in RECORD_FIELDS]
    merged = rows.groupBy("listing_id").agg(*newest, F.array_sort(F.collect_set("source")).alias("sources"))
    return merged.select("listing_id", *[F.col(f"{c}.value").alias(c) for c in RECORD_FIELDS], "sources")


def merge_listings(store: DataFrame, batch: DataFrame) -> DataFrame:
    """One row per listing id: the batch row when the batch has the id, else the newest store row.

    Among candidates the greatest price wins, nulls last. The choice is one
    ``max_by`` over (source, load time, price present, price).
    """
    far_future = F.lit("9999-12-31 00:00:00").cast("timestamp")
    b = batch.where(F.col("listing_id").isNotNull()).select(
        *LISTING_COLUMNS, F.lit("batch").alias("source"), F.lit(1).alias("__src"), far_future.alias("__at")
    )
    s = store.where(F.col("listing_id").isNotNull()).select(
        *LISTING_COLUMNS, F.lit("store").alias("source"), F.lit(0).alias("__src"), F.col("loaded_at").alias("__at")
    )
    both = b.unionByName(s)
    order = F.struct("__src", "__at", F.col("price").isNotNull(), "price")
    chosen = both.groupBy("listing_id").agg(
        F.max_by(F.struct(*[c for c in LISTING_COLUMNS if c != "listing_id"], "source"), order).alias("__r")
    )
    return chosen.select(
        *[F.col(f"__r.{c}").alias(c) if c != "listing_id" else F.col("listing_id") for c in LISTING_COLUMNS],
        F.col("__r.source").alias("source"),
    )


def relisted_property_groups(cleaned: DataFrame, max_area_gap: float = 1.0) -> DataFrame:
    """Connected groups of listing ids linked through near-identical attributes.

    Two ids are linked when rows of each share postcode, type and bedrooms
    and their areas differ by at most ``max_area_gap``. Within such a block,
    areas are bucketed by ``floor(area / gap)``: rows of one bucket are always
    linked, and only neighbouring buckets can link, when the smallest area of
    the upper one is within the gap of the largest of the lower one. Chains
    of linked buckets form segments, found with a window over the bucket
    summary (one row per bucket, not per listing). Every id of a segment is
    linked to the segment's smallest, and the groups are the connected
    components of those links. No pair of rows is ever formed.
    """
    rows = materialize(cleaned.where(
        F.col("listing_id").isNotNull() & F.col("postcode").isNotNull() & F.col("type").isNotNull()
        & F.col("bedrooms").isNotNull() & F.col("area").isNotNull()
    ).select("listing_id", "postcode", "type", "bedrooms", "area",
             F.floor(F.col("area") / max_area_gap).alias("bucket")).distinct())
    block = ["postcode", "type", "bedrooms"]
    buckets = rows.groupBy(*block, "bucket").agg(F.min("area").alias("lo"), F.max("area").alias("hi"))
    w = Window.partitionBy(*block).orderBy("bucket")
    linked_to_prev = (
        (F.col("bucket") - F.lag("bucket").over(w) == 1)
        & (F.col("lo") - F.lag("hi").over(w) <= max_area_gap)
    )
    starts = buckets.withColumn("__start", F.when(linked_to_prev, 0).otherwise(1))
    segments = starts.withColumn("segment", F.sum("__start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    members = materialize(rows.join(segments.select(*block, "bucket", "segment"), [*block, "bucket"])
                          .select("listing_id", *block, "segment").distinct())
    first = members.groupBy(*block, "segment").agg(F.min("listing_id").alias("b"))
    links = members.join(first, [*block, "segment"]).select(F.col("listing_id").alias("a"), "b")
    roots = connected_components(links)
    sizes = roots.groupBy("root").agg(F.count(F.lit(1)).cast("bigint").alias("group_size"))
    return roots.join(sizes, "root").select(
        F.col("node").alias("listing_id"), F.col("root").alias("group_id"), "group_size"
    )
