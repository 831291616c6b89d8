"""Reports over listing tables: price summaries, quantiles, samples and profiles.

Aggregations are declarative so that Spark combines them map-side before the
shuffle. Where a group can be very large (one postcode holds about a tenth of
all rows, and any key may hold far more), exact order statistics are computed
from counts per distinct value rather than from the rows of the group, and
per-group top-k lists are first cut within salted sub-groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwellspark.functions import text as X
from dwellspark.operators.clean import has_ascii_letter
from dwellspark.schema import FIELDS, LISTING_COLUMNS
from dwellspark.sources.storage import write_table

TOP_K_SALTS = 64


# ----------------------------------------------------------- building blocks


def value_range(value: Column) -> Column:
    """Number of the narrow range that a value lies in, ascending with the value.

    A range spans about a thousandth of its values, so their number depends on
    the digits of the data and not on how many rows there are.
    """
    size = F.least(F.abs(value), F.lit(1.7e308))
    octave = F.floor(F.log2(size))
    step = octave * 1024 + F.floor(size / F.pow(F.lit(2.0), octave) * 1024) + 1_200_000
    return F.when(value == 0, F.lit(0).cast("bigint")).otherwise((F.sign(value) * step).cast("bigint"))


def exact_quantiles(df: DataFrame, groups: list[str], value: str, ps: list[float]) -> DataFrame:
    """Exact p-quantiles by linear interpolation at 0-based position ``p * (n - 1)``.

    Rows are reduced to counts per distinct value, and those to counts per narrow
    range of values. Running sums over the ranges tell which of them hold the
    order statistics around each position, and only the values of these ranges
    are ranked. So no task sorts the values of a whole group.
    """
    counts = write_table(
        df.where(F.col(value).isNotNull()).groupBy(F.struct(*groups).alias("of"), F.col(value).cast("double").alias("value"))
        .agg(F.count(F.lit(1)).alias("n")).withColumn("range", value_range(F.col("value"))))
    ranges = counts.groupBy("of", "range").agg(F.sum("n").alias("n"))
    upto = F.sum("n").over(Window.partitionBy("of").orderBy("range"))
    position = F.col("p") * (F.col("total") - 1)
    places = F.explode(F.array_distinct(F.array(F.floor(position), F.ceil(position)))).alias("place")
    targets = F.explode(F.array(*[F.lit(float(p)) for p in ps])).alias("p")
    wanted = (
        ranges.select("of", "range", "n", (upto - F.col("n")).alias("before"), F.sum("n").over(Window.partitionBy("of")).alias("total"))
        .select("*", targets).select("*", places).where((F.col("before") <= F.col("place")) & (F.col("place") < F.col("before") + F.col("n")))
        .select("of", "range", "before", "total", "p", "place")
    )
    held = wanted.select("of", "range", "before").distinct()
    last = F.sum("n").over(Window.partitionBy("of", "range").orderBy("value")) + F.col("before")
    ranked = counts.join(held, ["of", "range"]).select("of", "range", "value", (last - F.col("n")).alias("first"), last.alias("end"))
    found = wanted.join(ranked, ["of", "range"]).where((F.col("first") <= F.col("place")) & (F.col("place") < F.col("end")))
    both = found.groupBy("of", "p", "total").agg(F.min("value").alias("low"), F.max("value").alias("high"))
    part = position - F.floor(position)
    return both.select("of.*", "p", (F.col("low") + part * (F.col("high") - F.col("low"))).alias(value), F.col("total").alias("n"))


def top_k_per_group(df: DataFrame, groups: list[str], order: list[Column], k: int,
                    salt_key: str, salts: int = TOP_K_SALTS) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, with a ``rank`` column.

    Each group is split into ``salts`` sub-groups by a hash of ``salt_key``;
    the top ``k`` of every sub-group are the only candidates ranked for the
    group, so no task sorts more than ``k * salts`` rows of one group.
    """
    salted = df.withColumn("__salt", F.pmod(F.xxhash64(F.col(salt_key)), F.lit(salts)))
    sub = Window.partitionBy(*groups, "__salt").orderBy(*order)
    candidates = salted.withColumn("__r", F.row_number().over(sub)).where(F.col("__r") <= k)
    whole = Window.partitionBy(*groups).orderBy(*order)
    return (
        candidates.withColumn("rank", F.row_number().over(whole).cast("int"))
        .where(F.col("rank") <= k)
        .drop("__salt", "__r")
    )


def unit_hash(seed: int, cols: list[str]) -> Column:
    """A value in [0, 1) fixed by the seed and the row's contents."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return (F.shiftright(h, 11).bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / float(1 << 53)


# ----------------------------------------------------------- cleaned table reports


def price_stats_by_postcode(cleaned: DataFrame) -> DataFrame:
    return cleaned.groupBy("postcode").agg(
        F.count(F.lit(1)).cast("bigint").alias("listings"),
        F.count_distinct("listing_id").cast("bigint").alias("distinct_ids"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("avg_price"),
        F.avg("area").alias("avg_area"),
    )


def price_per_sqm_by_subtype(cleaned: DataFrame) -> DataFrame:
    rows = cleaned.where(F.col("area") > 0)
    return rows.groupBy("type", "subtype").agg(
        F.count(F.lit(1)).cast("bigint").alias("listings"),
        (F.sum("price") / F.sum("area")).alias("price_per_sqm"),
        F.avg(F.col("price") / F.col("area")).alias("mean_ratio"),
    )


def median_price_by_postcode(cleaned: DataFrame, min_listings: int = 5) -> DataFrame:
    medians = exact_quantiles(cleaned, ["postcode"], "price", [0.5])
    return medians.where(F.col("n") >= min_listings).select(
        "postcode", F.col("n").alias("listings"), F.col("price").alias("median_price")
    )


def top_priced_per_postcode(cleaned: DataFrame, k: int = 3) -> DataFrame:
    per_listing = cleaned.where(F.col("listing_id").isNotNull()).groupBy("postcode", "listing_id").agg(
        F.max("price").alias("price")
    )
    top = top_k_per_group(
        per_listing, ["postcode"], [F.col("price").desc(), F.col("listing_id").asc()], k, "listing_id"
    )
    return top.select("postcode", "rank", "listing_id", "price")


def conflicting_listing_ids(cleaned: DataFrame) -> DataFrame:
    """Listing ids held by two or more rows, with the columns whose values differ.

    A column differs when its non-null values are not all equal, or when it
    mixes nulls and values; both tests need only min, max and counts.
    """
    aggs = [
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("price").alias("prices"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    ]
    for c in LISTING_COLUMNS:
        aggs += [F.min(c).alias(f"__min_{c}"), F.max(c).alias(f"__max_{c}"), F.count(c).alias(f"__cnt_{c}")]
    grouped = cleaned.where(F.col("listing_id").isNotNull()).groupBy("listing_id").agg(*aggs)
    flags = []
    for c in LISTING_COLUMNS:
        cnt = F.col(f"__cnt_{c}")
        differs = (F.col(f"__min_{c}") != F.col(f"__max_{c}")) | ((cnt > 0) & (cnt < F.col("versions")))
        flags.append(F.when(differs, F.lit(c)))
    return grouped.where(F.col("versions") >= 2).select(
        "listing_id",
        F.col("versions").cast("bigint"),
        F.col("prices").cast("bigint"),
        "min_price",
        "max_price",
        F.filter(F.array(*flags), lambda x: x.isNotNull()).alias("differing"),
    )


def approx_price_quantiles_by_type(cleaned: DataFrame, ps: tuple[float, ...] = (0.1, 0.25, 0.5, 0.75, 0.9),
                                   accuracy: int = 10000) -> DataFrame:
    """Price quantiles per type from a bounded-memory sketch (rank error 1/accuracy)."""
    q = cleaned.groupBy("type").agg(
        F.percentile_approx("price", list(ps), accuracy).alias("__q"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
    )
    return q.select(
        "type",
        F.posexplode("__q").alias("__i", "price"),
        "rows",
    ).select("type", F.element_at(F.array(*[F.lit(p) for p in ps]), F.col("__i") + 1).alias("p"),
             "price", "rows")


def sample_listings(cleaned: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each row kept with probability ``fraction``, decided by a seeded hash of the row.

    Unlike ``DataFrame.sample`` the choice does not depend on partitioning.
    """
    return cleaned.where(unit_hash(seed, cleaned.columns) < fraction)


def price_outliers(cleaned: DataFrame) -> DataFrame:
    """Rows priced outside the interquartile fences of their type."""
    cleaned = write_table(cleaned.select("type", "listing_id", "price"))
    q = exact_quantiles(cleaned, ["type"], "price", [0.25, 0.75])
    fences = q.groupBy("type").agg(
        F.max(F.when(F.col("p") == 0.25, F.col("price"))).alias("q1"),
        F.max(F.when(F.col("p") == 0.75, F.col("price"))).alias("q3"),
    )
    iqr = F.col("q3") - F.col("q1")
    joined = cleaned.join(fences, cleaned["type"].eqNullSafe(fences["type"]), "inner").drop(fences["type"])
    return joined.where(
        (F.col("price") < F.col("q1") - 1.5 * iqr) | (F.col("price") > F.col("q3") + 1.5 * iqr)
    ).select("type", "listing_id", "price", "q1", "q3")


# ----------------------------------------------------------- listing CSV reports


def new_listings_by_day(typed: DataFrame) -> DataFrame:
    seen = typed.where(F.col("listing_id").isNotNull()).select("listing_id", "run_day", "type").distinct()
    first = seen.groupBy("listing_id").agg(F.min("run_day").alias("run_day"))
    on_first = seen.join(first, ["listing_id", "run_day"], "inner")
    return on_first.groupBy("run_day", "type").agg(F.count(F.lit(1)).cast("bigint").alias("new_listings"))


def approx_distinct_listings_by_day(typed: DataFrame, log_entries: int = 14) -> DataFrame:
    """Distinct listing ids per run day from theta sketches.

    A sketch keeps up to ``2**log_entries`` hashes, so it is exact for small
    days and within about one per cent for large ones.
    """
    return typed.where(F.col("listing_id").isNotNull()).groupBy("run_day").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("listing_id", log_entries)).cast("bigint").alias("listings"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
    )


def approx_top_postcodes(rows: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Postcodes holding at least ``min_share`` of the non-missing rows.

    Missing are null, empty text, ``nan`` and ``None``. Counts per postcode are
    combined map-side, so the shuffle carries one row per postcode and
    partition; the counts are exact.
    """
    given = rows.where(F.col("postcode").isNotNull() & ~F.col("postcode").isin("", "nan", "None"))
    counts = given.groupBy(F.regexp_replace("postcode", r"\.0\z", "").alias("postcode")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    total = counts.agg(F.sum("rows")).first()[0] or 0
    return counts.where(F.col("rows") >= F.lit(total * min_share)).select(
        "postcode", F.col("rows").cast("bigint")
    )


def column_profile(rows: DataFrame) -> DataFrame:
    """Per text column: rows, missing markers, distinct values, unparsable values, max length.

    The twenty columns are unpivoted to (column, value) pairs and reduced to
    one row per distinct value before the per-column aggregate.
    """
    long = rows.unpivot([], LISTING_COLUMNS, "column_name", "value")
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("__c"))
    unparsable = F.lit(False)
    for f in FIELDS:
        unparsable = F.when(F.col("column_name") == f.name, X.is_unparsable(F.col("value"), f)).otherwise(unparsable)
    missing = X.is_missing(F.col("value"))
    profile = per_value.groupBy("column_name").agg(
        F.sum("__c").cast("bigint").alias("rows"),
        F.sum(F.when(missing, F.col("__c")).otherwise(0)).cast("bigint").alias("missing"),
        F.count_if(~missing).cast("bigint").alias("distinct"),
        F.sum(F.when(unparsable, F.col("__c")).otherwise(0)).cast("bigint").alias("unparsable"),
        F.max(F.when(~missing, F.length("value"))).cast("int").alias("max_length"),
    )
    return profile


def quarantine_bad_values(rows: DataFrame) -> DataFrame:
    """Rows holding a present value that typing turns into null, naming the columns."""
    bad = F.filter(
        F.array(*[F.when(X.is_unparsable(F.col(f.name), f), F.lit(f.name)) for f in FIELDS]),
        lambda x: x.isNotNull(),
    )
    return rows.withColumn("bad_columns", bad).where(F.size("bad_columns") > 0)


VALIDATION_RULES = ("no_price", "no_area", "no_bedrooms", "postcode_letters", "no_postcode", "no_id")


def validate_listing_rows(typed: DataFrame) -> DataFrame:
    """Typed rows breaking at least one cleaning rule, with the rules broken."""
    checks = {
        "no_price": F.col("price").isNull(),
        "no_area": F.col("area").isNull(),
        "no_bedrooms": F.col("bedrooms").isNull(),
        "postcode_letters": F.coalesce(has_ascii_letter(F.col("postcode")), F.lit(False)),
        "no_postcode": F.col("postcode").isNull(),
        "no_id": F.col("listing_id").isNull(),
    }
    failed = F.filter(F.array(*[F.when(checks[r], F.lit(r)) for r in VALIDATION_RULES]), lambda x: x.isNotNull())
    return typed.select("run_day", "listing_id", failed.alias("failed")).where(F.size("failed") > 0)


def postcode_shape(value: Column) -> Column:
    """Digits to 9, ASCII letters to A, white space to _; missing markers to ``missing``."""
    shape = F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[0-9]", "9"), "[A-Za-z]", "A"),
                             r"(?U)\s", "_")
    missing = value.isNull() | value.isin("", "nan", "None")
    return F.when(missing, F.lit("missing")).otherwise(shape)


def postcode_format_report(rows: DataFrame) -> DataFrame:
    typed = X.to_postcode(F.col("postcode"))
    kept = typed.isNotNull() & ~has_ascii_letter(typed)
    return rows.groupBy(postcode_shape(F.col("postcode")).alias("shape")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), F.max(kept).alias("kept")
    )


def first_seen_rows(typed: DataFrame) -> DataFrame:
    per_run = typed.select(*LISTING_COLUMNS, "run_day").distinct()
    return per_run.groupBy(*LISTING_COLUMNS).agg(
        F.min("run_day").alias("first_run_day"), F.count(F.lit(1)).cast("bigint").alias("run_count")
    )


# DuckDB statements over a ``cleaned`` relation (the cleaned listing table);
# tests compare the Spark reports with them.
PRICE_STATS_BY_POSTCODE_SQL = """
SELECT postcode, count(*)::BIGINT AS listings, count(DISTINCT listing_id)::BIGINT AS distinct_ids,
       min(price) AS min_price, max(price) AS max_price, avg(price) AS avg_price, avg(area) AS avg_area
FROM cleaned GROUP BY postcode
"""

PRICE_PER_SQM_BY_SUBTYPE_SQL = """
SELECT type, subtype, count(*)::BIGINT AS listings, sum(price) / sum(area) AS price_per_sqm,
       avg(price / area) AS mean_ratio
FROM cleaned WHERE area > 0 GROUP BY type, subtype
"""

MEDIAN_PRICE_BY_POSTCODE_SQL = """
SELECT postcode, count(*)::BIGINT AS listings, quantile_cont(price, 0.5) AS median_price
FROM cleaned GROUP BY postcode HAVING count(*) >= 5
"""

TOP_PRICED_PER_POSTCODE_SQL = """
SELECT postcode, rank, listing_id, price FROM (
  SELECT postcode, listing_id, price,
         row_number() OVER (PARTITION BY postcode ORDER BY price DESC, listing_id ASC)::INTEGER AS rank
  FROM (SELECT postcode, listing_id, max(price) AS price FROM cleaned
        WHERE listing_id IS NOT NULL GROUP BY postcode, listing_id)
) WHERE rank <= 3
"""

PRICE_OUTLIERS_SQL = """
SELECT c.type, c.listing_id, c.price, q.q1, q.q3
FROM cleaned c JOIN (SELECT type, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3
                     FROM cleaned GROUP BY type) q ON c.type IS NOT DISTINCT FROM q.type
WHERE c.price < q.q1 - 1.5 * (q.q3 - q.q1) OR c.price > q.q3 + 1.5 * (q.q3 - q.q1)
"""
