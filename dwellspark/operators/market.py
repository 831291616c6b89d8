"""What listings tell of the market: values from comparable homes and time on the market."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwellspark.operators.reports import value_range
from dwellspark.sources.storage import write_table

PLACE = ["postcode", "type"]
#: Distinct pairs of area and price that a task handles at once; larger groups are split by price.
POINTS = 10_000
_SPLITS = 1000
# Room for rounding at the ends of a range of areas.
_SLACK = 1e-12


def _in_ranges(points: pd.DataFrame, asked: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
    """Points in the order of place, bin and area, and the first and the end of those in each range asked for."""
    keys = [*PLACE, "bin"]
    group = pd.concat([points[keys], asked[keys], asked[keys]]).groupby(keys).ngroup().to_numpy()
    value = np.concatenate([points["area"], asked["low"], asked["high"]])
    # At equal areas a range starts before the points and ends after them.
    kind = np.repeat([1, 0, 2], [len(points), len(asked), len(asked)])
    order = np.lexsort((kind, value, group))
    seen = np.empty(len(order), np.int64)
    seen[order] = np.cumsum(kind[order] == 1)
    ends = seen[len(points):]
    return points.iloc[order[kind[order] == 1]], ends[: len(asked)], ends[len(asked):]


def _count_in_ranges(_: tuple, points: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
    points, first, end = _in_ranges(points, asked)
    counts = np.concatenate([[0], np.cumsum(points["n"].to_numpy())])
    return asked[[*PLACE, "bin", "area"]].assign(n=counts[end] - counts[first])


def _select_in_ranges(_: tuple, points: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
    points, first, end = _in_ranges(points, asked)
    price, n = points["sqm_price"].to_numpy(), points["n"].to_numpy()
    found = []
    for a, b, places in zip(first, end, asked["places"], strict=True):
        order = np.argsort(price[a:b], kind="stable")
        found.append(price[a:b][order][np.searchsorted(np.cumsum(n[a:b][order]), places)].tolist())
    return asked[[*PLACE, "area", "ranks"]].assign(prices=pd.Series(found, asked.index, object))


def _without_own(own: Column, total: Column, prices: Column) -> Column:
    """Median of ``total`` sorted prices less one's own, from the three around their middle (two, if even)."""
    a, b, c = (F.get(prices, F.lit(i)) for i in range(3))
    odd = F.when(own <= a, (b + c) / 2).when(own <= b, (a + c) / 2).otherwise((a + b) / 2)
    return F.when(total % 2 == 1, odd).when(own <= a, b).otherwise(a)


def value_by_comparables(listings: DataFrame, tolerance: float = 0.2) -> DataFrame:
    """Each listing's price against what similar homes nearby ask per square metre.

    Comparables of a listing are all others of its postcode and type whose area
    differs from its own by at most the share ``tolerance`` of its own. Returns
    listing_id, postcode, type, price, area, comparables (how many), sqm_price
    (the exact median of their price per square metre), value (sqm_price for
    the listing's area) and gap_pct (how far the price lies above value, per
    cent), for listings with a comparable. Rows without postcode or type, or
    without a positive price and area, take no part.

    Listings of equal place and area ask for the same range, so ranges are
    looked up once per area. No pairs are formed: a first pass counts the prices
    in each range, a second picks those in its middle. Large groups are split by
    price, so that no task holds a whole one.
    """
    rows = listings.where("postcode is not null and type is not null and price > 0 and area > 0").select(
        "listing_id", *PLACE, F.col("price").cast("double").alias("price"), F.col("area").cast("double").alias("area"))
    # Stored, as the listings may come from a long scan and are read again at the end.
    rows = write_table(rows.withColumn("own", F.col("price") / F.col("area")))
    points = write_table(rows.groupBy(*PLACE, "area", F.col("own").alias("sqm_price")).agg(F.count("*").alias("n")))

    large = points.groupBy(*PLACE).agg(F.count("*").alias("size")).where(F.col("size") > POINTS)
    bins = F.least(F.ceil(F.col("size") / POINTS), F.lit(_SPLITS)).cast("int")
    even = points.join(large, PLACE).groupBy(*PLACE, "size").agg(
        F.percentile_approx("sqm_price", [i / _SPLITS for i in range(_SPLITS)], 10 * _SPLITS).alias("at"))
    cuts = write_table(even.select(*PLACE, F.array_distinct(F.transform(
        F.sequence(F.lit(1), bins - 1), lambda i: F.get("at", F.floor(i * _SPLITS / bins).cast("int")))).alias("cuts")))
    n_packs = max(points.count() // POINTS, 1) + points.sparkSession.sparkContext.defaultParallelism

    def packed(df: DataFrame):
        pack = F.pmod(F.xxhash64(*PLACE, "bin"), F.lit(n_packs)).alias("pack")
        return df.select(pack, "*").groupBy("pack")

    no_cuts = F.coalesce("cuts", F.array().cast("array<double>"))
    binned = points.join(cuts, PLACE, "left").withColumn("bin", F.size(F.filter(no_cuts, lambda c: c < F.col("sqm_price"))))
    binned = write_table(binned.select(*PLACE, "bin", "area", "sqm_price", "n"))
    ranges = points.select(*PLACE, "area").distinct().join(cuts, PLACE, "left").select(
        *PLACE, "area", F.explode(F.sequence(F.lit(0), F.size(no_cuts))).alias("bin"),
        (F.col("area") * (1 - tolerance) * (1 - _SLACK)).alias("low"), (F.col("area") * (1 + tolerance) * (1 + _SLACK)).alias("high"))
    counts = packed(binned).cogroup(packed(ranges)).applyInPandas(
        _count_in_ranges, "postcode string, type string, bin int, area double, n long")

    bin_order = Window.partitionBy(*PLACE, "area").orderBy("bin")
    counts = write_table(counts).withColumns({
        "total": F.sum("n").over(Window.partitionBy(*PLACE, "area")),
        "before": F.coalesce(F.sum("n").over(bin_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    })
    middle = F.floor(F.col("total") / 2)
    ranks = F.filter(F.sequence(middle, F.least(middle + 2, "total")),
                     lambda r: (r > F.col("before")) & (r <= F.col("before") + F.col("n")))
    wanted = write_table(counts.where("total > 1").withColumn("ranks", ranks).where(F.size("ranks") > 0))
    asked = wanted.select(*PLACE, "bin", "area", "ranks", F.transform("ranks", lambda r: r - F.col("before")).alias("places"))
    asked = asked.join(ranges, [*PLACE, "bin", "area"])
    picked = packed(binned).cogroup(packed(asked)).applyInPandas(
        _select_in_ranges, "postcode string, type string, area double, ranks array<long>, prices array<double>")
    totals = wanted.groupBy(*PLACE, "area").agg(F.max("total").alias("total"))
    # Ranges that reach over several bins get their prices from each; ranks put them in order.
    medians = picked.groupBy(*PLACE, "area").agg(F.flatten(F.array_sort(F.collect_list(F.struct("ranks", "prices"))).getField("prices")).alias("prices"))
    valued = rows.join(medians.join(totals, [*PLACE, "area"]), [*PLACE, "area"]).withColumn(
        "sqm_price", _without_own(F.col("own"), F.col("total"), F.col("prices")))
    return valued.withColumn("value", F.col("sqm_price") * F.col("area")).select(
        "listing_id", *PLACE, "price", "area", (F.col("total") - 1).alias("comparables"), "sqm_price", "value",
        (100 * (F.col("price") - F.col("value")) / F.col("value")).alias("gap_pct"))


# DuckDB statement of the same over the view ``listings``, by comparing all pairs.
VALUE_BY_COMPARABLES_SQL = """
WITH usable AS (SELECT * FROM listings WHERE postcode IS NOT NULL AND type IS NOT NULL AND price > 0 AND area > 0),
medians AS (
    SELECT a.listing_id, count(*) AS comparables, median(b.price / b.area) AS sqm_price
    FROM usable a JOIN usable b ON a.postcode = b.postcode AND a.type = b.type
        AND a.listing_id <> b.listing_id AND 5 * abs(a.area - b.area) <= a.area
    GROUP BY a.listing_id)
SELECT listing_id, postcode, type, price, area, comparables, sqm_price, sqm_price * area AS value,
    100 * (price - sqm_price * area) / (sqm_price * area) AS gap_pct
FROM usable JOIN medians USING (listing_id)
"""


def time_on_market(analyzed: DataFrame, days: int = 7) -> DataFrame:
    """Share of the listings of each type that are still online after some days.

    ``analyzed`` holds every page fetch with its reject reason. A listing lasts
    from the UTC day of its first accepted fetch to that of its last, and has
    ended if that lies before the last ``days`` days of the crawl. Listings
    that haven't ended count as online for as long as they were seen, which
    keeps the estimate free of their bias (a product-limit estimate). Returns
    type, days, at_risk, ended and listed_share for each duration with an ended
    listing. A listing has the type of its latest accepted fetch.
    """
    accepted = F.col("reason").isNull() & F.col("listing_id").isNotNull()
    spans = write_table(analyzed.groupBy(F.when(accepted, F.col("listing_id")).alias("listing_id")).agg(
        F.to_date(F.min("fetched_at")).alias("first_day"), F.to_date(F.max("fetched_at")).alias("last_day"),
        F.max_by("type", F.struct("fetched_at", "page_id")).alias("type")))
    crawl_end = F.lit(spans.agg(F.max("last_day")).first()[0]).cast("date")
    ended = F.col("last_day") < F.date_sub(crawl_end, days - 1)
    lasted = spans.where("listing_id is not null").groupBy("type", F.datediff("last_day", "first_day").alias("days")).agg(
        F.count("*").alias("n"), F.count_if(ended).alias("ended"))
    # One row per day that listings can last, whatever their number.
    of_type = Window.partitionBy("type")
    risk = lasted.withColumn("at_risk", F.sum("n").over(of_type.orderBy(F.desc("days"))))
    share = F.product(1 - F.col("ended") / F.col("at_risk")).over(of_type.orderBy("days"))
    return risk.withColumn("listed_share", share).where("ended > 0").select("type", "days", "at_risk", "ended", "listed_share")


# DuckDB statement of the same over the view ``fetches``, for a crawl that looks back seven days.
TIME_ON_MARKET_SQL = """
WITH spans AS (
    SELECT listing_id, arg_max(coalesce(type, '?'), (fetched_at, page_id)) AS type, max(fetched_at)::DATE AS last_day,
        max(fetched_at)::DATE - min(fetched_at)::DATE AS days
    FROM fetches WHERE reason IS NULL AND listing_id IS NOT NULL GROUP BY listing_id),
marked AS (SELECT *, last_day < (SELECT max(fetched_at)::DATE - 6 FROM fetches) AS has_ended FROM spans),
steps AS (
    SELECT type, days, count(*) FILTER (has_ended) AS ended,
        (SELECT count(*) FROM marked m WHERE m.type = marked.type AND m.days >= marked.days) AS at_risk
    FROM marked GROUP BY type, days)
SELECT nullif(type, '?') AS type, days, at_risk, ended,
    (SELECT product(1 - s.ended / s.at_risk) FROM steps s WHERE s.type = steps.type AND s.days <= steps.days) AS listed_share
FROM steps WHERE ended > 0
"""


def asking_price_index(records: DataFrame) -> DataFrame:
    """Weekly index of asking prices per type, from how the prices of the same listings move.

    ``records`` are accepted fetches. A listing is on offer from the week of its
    first priced fetch to that of its last, at the price of its latest fetch so
    far. Returns type, week (its Monday), listings (on offer then and the week
    before), change (the geometric mean of their price over that of the week
    before) and index (100 times all changes so far). Listings of a single week
    affect nothing, and neither does the mix of homes on offer.
    """
    rows = records.where("listing_id is not null and price > 0")
    week = F.to_date(F.date_trunc("week", "fetched_at"))
    latest = F.struct("fetched_at", "page_id")
    weekly = rows.groupBy("listing_id", week.alias("week")).agg(F.log(F.max_by("price", latest)).alias("log"))
    kinds = records.where("listing_id is not null").groupBy("listing_id").agg(F.max_by("type", latest).alias("type"))
    # A price holds until the next week with a fetch, so the logarithm moves in that week alone.
    before = Window.partitionBy("listing_id").orderBy("week")
    moves = write_table(weekly.withColumn("log_before", F.lag("log").over(before)).join(kinds, "listing_id"))
    changed = moves.where("log_before is not null").groupBy("type", "week").agg(F.sum(F.col("log") - F.col("log_before")).alias("moved"))
    spans = moves.groupBy("listing_id", "type").agg(F.min("week").alias("first"), F.max("week").alias("last")).where("first < last")
    # Listings on offer in a week and the one before, from where they begin and end.
    steps = spans.select("type", F.inline(F.array(F.struct(F.date_add("first", 7).alias("week"), F.lit(1).alias("step")),
                                                  F.struct(F.date_add("last", 7).alias("week"), F.lit(-1).alias("step")))))
    steps = write_table(steps.groupBy("type", "week").agg(F.sum("step").alias("step")))
    of_type = Window.partitionBy("type")
    ends = steps.groupBy("type").agg(F.min("week").alias("first"), F.max("week").alias("last"))
    weeks = ends.select("type", F.explode(F.sequence("first", F.date_sub("last", 7), F.expr("interval 7 days"))).alias("week"))
    counted = _null_safe_left(_null_safe_left(weeks, steps), changed).select(
        "type", "week", F.sum(F.coalesce("step", F.lit(0))).over(of_type.orderBy("week")).alias("listings"), F.coalesce("moved", F.lit(0.0)).alias("moved"))
    present = counted.where("listings > 0").withColumn("mean", F.col("moved") / F.col("listings"))
    return present.select("type", "week", "listings", F.exp("mean").alias("change"),
                          (100 * F.exp(F.sum("mean").over(of_type.orderBy("week")))).alias("index"))


def _null_safe_left(weeks: DataFrame, more: DataFrame) -> DataFrame:
    """Left join by type, null included, and week."""
    more = more.withColumnsRenamed({"type": "other_type", "week": "other_week"})
    same = F.col("type").eqNullSafe(F.col("other_type")) & (F.col("week") == F.col("other_week"))
    return weeks.join(more, same, "left").drop("other_type", "other_week")


# DuckDB statement of the same over the view ``fetches`` of accepted records, by listing every week of every listing.
ASKING_PRICE_INDEX_SQL = """
WITH priced AS (SELECT *, date_trunc('week', fetched_at)::DATE AS week FROM fetches WHERE listing_id IS NOT NULL AND price > 0),
kinds AS (SELECT listing_id, arg_max(coalesce(type, '?'), (fetched_at, page_id)) AS type FROM fetches GROUP BY listing_id),
offers AS (SELECT listing_id, unnest(generate_series(min(week), max(week), INTERVAL 7 DAY))::DATE AS week FROM priced GROUP BY listing_id),
prices AS (
    SELECT o.listing_id, o.week, arg_max(p.price, (p.fetched_at, p.page_id)) AS price
    FROM offers o JOIN priced p ON p.listing_id = o.listing_id AND p.week <= o.week GROUP BY ALL),
changes AS (
    SELECT type, b.week, count(*) AS listings, exp(avg(ln(b.price / a.price))) AS change
    FROM prices a JOIN prices b ON a.listing_id = b.listing_id AND b.week = a.week + 7 JOIN kinds k ON k.listing_id = b.listing_id
    GROUP BY ALL)
SELECT nullif(type, '?') AS type, week, listings, change,
    (SELECT 100 * product(c.change) FROM changes c WHERE c.type = changes.type AND c.week <= changes.week) AS index
FROM changes
"""


def feature_drift(new: DataFrame, old: DataFrame, text: tuple[str, ...], numbers: tuple[str, ...]) -> DataFrame:
    """How far the values of two tables differ, per column: column_name and drift, from 0 to 1.

    For text it is half the sum of the differences between the shares of each
    value, null included. For numbers it is the greatest difference between the
    shares of values up to any number, nulls left out. Drift is null where
    either table has nothing to compare. Both tables are reduced to counts per
    value first.
    """
    def values(rows: DataFrame, side: int) -> DataFrame:
        as_text = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("text"), F.lit(None).cast("double").alias("number"),
                            F.lit(True).alias("counts")) for c in text]
        as_number = [F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("string").alias("text"), F.col(c).cast("double").alias("number"),
                              F.col(c).isNotNull().alias("counts")) for c in numbers]
        return rows.select(F.inline(F.array(*as_text, *as_number)), F.lit(side).alias("side"))

    kinds = F.col("column_name").isin(list(text))
    both = values(new, 1).unionByName(values(old, 0)).where("counts")
    # Narrow ranges of numbers keep running sums short; see ``value_range``.
    counts = write_table(both.groupBy("column_name", "text", "number").agg(
        F.sum("side").alias("new"), F.sum(1 - F.col("side")).alias("old")).withColumn("range", value_range(F.col("number"))))
    totals = counts.groupBy("column_name").agg(F.sum("new").alias("all_new"), F.sum("old").alias("all_old"))

    def gap(new_rows: Column, old_rows: Column) -> Column:
        return F.abs(F.try_divide(new_rows, F.col("all_new")) - F.try_divide(old_rows, F.col("all_old")))

    texts = counts.where(kinds).join(totals, "column_name").groupBy("column_name").agg((F.sum(gap(F.col("new"), F.col("old"))) / 2).alias("drift"))
    ranges = counts.where(~kinds).groupBy("column_name", "range").agg(F.sum("new").alias("new"), F.sum("old").alias("old"))
    upto = Window.partitionBy("column_name").orderBy("range")
    before = ranges.select("column_name", "range", *[(F.sum(c).over(upto) - F.col(c)).alias(f"{c}_before") for c in ("new", "old")])
    within = Window.partitionBy("column_name", "range").orderBy("number")
    steps = counts.where(~kinds).select("column_name", "range", *[F.sum(c).over(within).alias(c) for c in ("new", "old")])
    steps = steps.join(before, ["column_name", "range"]).join(totals, "column_name")
    numeric = steps.groupBy("column_name").agg(
        F.max(gap(F.col("new") + F.col("new_before"), F.col("old") + F.col("old_before"))).alias("drift"))
    names = new.sparkSession.createDataFrame([(c,) for c in (*text, *numbers)], "column_name string")
    found = texts.unionByName(numeric).select("column_name", F.when(F.col("drift") > 1, 1.0).otherwise(F.col("drift")).alias("drift"))
    return names.join(found, "column_name", "left")
