"""Schemas and the field specification of a listing record.

One specification drives extraction (payload paths), typing of the listing
CSV, cleaning defaults and model roles, so that every step agrees on the
twenty listing columns and their order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Field:
    name: str
    kind: str  # "text", "double", "int", "bigint" or "flag"
    path: str  # dot-separated object keys inside the page payload
    csv_title: str  # column title written in the header line of the listing CSV
    default: object = None  # fill value of the cleaning step, None when not filled
    role: str = "numeric"  # "numeric", "categorical" or "label" in the price model


# The twenty listing columns in table order, with the payload path each comes
# from, the title used in the header lines of the appended listing CSV, the
# cleaning default and the role in the price model.
FIELDS: tuple[Field, ...] = (
    Field("postcode", "text", "property.location.postalCode", "Postcode"),
    Field("type", "text", "property.type", "Type", role="categorical"),
    Field("subtype", "text", "property.subtype", "Subtype", role="categorical"),
    Field("price", "double", "price.mainValue", "Price", role="label"),
    Field("bedrooms", "int", "property.bedroomCount", "Bedrooms"),
    Field("area", "double", "property.netHabitableSurface", "Area"),
    Field("kitchen", "text", "property.kitchen.type", "Kitchen", "NO_INFO", "categorical"),
    Field("fireplace", "flag", "property.fireplaceExists", "Fireplace", 0),
    Field("frontages", "double", "property.building.facadeCount", "Frontages", 0.0),
    Field("garden", "flag", "property.hasGarden", "Garden", 0),
    Field("garden_surface", "double", "property.gardenSurface", "Garden_surface", 0.0),
    Field("terrace", "flag", "property.hasTerrace", "Terrace", 0),
    Field("terrace_surface", "double", "property.terraceSurface", "Terrace_Surface", 0.0),
    Field("furnished", "flag", "transaction.sale.isFurnished", "Furnished", 0),
    Field("type_of_sale", "text", "transaction.subtype", "Type_of_sale", role="categorical"),
    Field(
        "state_of_building", "text", "property.building.condition", "State_of_building",
        "NO_INFO", "categorical",
    ),
    Field("swimmingpool", "flag", "property.hasSwimmingPool", "Swimmingpool", 0),
    Field("listing_id", "bigint", "id", "Listing_ID"),
    Field("cadastral_income", "double", "transaction.sale.cadastralIncome", "Cadastral_income", 0.0),
    Field("plot_surface", "double", "property.land.surface", "Plot_surface", 0.0),
)

FIELD_BY_NAME = {f.name: f for f in FIELDS}
LISTING_COLUMNS: list[str] = [f.name for f in FIELDS]
CATEGORICAL_COLUMNS: list[str] = [f.name for f in FIELDS if f.role == "categorical"]
NUMERIC_FEATURES: list[str] = [f.name for f in FIELDS if f.role == "numeric"]
FLAG_COLUMNS: list[str] = [f.name for f in FIELDS if f.kind == "flag"]
LABEL = "price"

_SPARK_TYPE = {
    "text": T.StringType(),
    "double": T.DoubleType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "flag": T.BooleanType(),
}


def spark_type(kind: str) -> T.DataType:
    return _SPARK_TYPE[kind]


# Typed listing record (flags as booleans), as extracted or read from the CSV.
LISTING_SCHEMA = T.StructType([T.StructField(f.name, spark_type(f.kind)) for f in FIELDS])

# Cleaned listing record: flags become 0/1 integers.
CLEAN_SCHEMA = T.StructType(
    [
        T.StructField(f.name, T.IntegerType() if f.kind == "flag" else spark_type(f.kind))
        for f in FIELDS
    ]
)

# The appended listing CSV read as text: the run folder plus twenty text columns.
LISTING_ROWS_SCHEMA = T.StructType(
    [T.StructField("run_day", T.DateType())]
    + [T.StructField(f.name, T.StringType()) for f in FIELDS]
)

# Typed rows of the listing CSV, keeping the run folder.
TYPED_ROWS_SCHEMA = T.StructType([T.StructField("run_day", T.DateType())] + LISTING_SCHEMA.fields)

# The listing database table.
LISTING_STORE_SCHEMA = T.StructType(
    LISTING_SCHEMA.fields + [T.StructField("loaded_at", T.TimestampType())]
)

DETAIL_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("html", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

SEARCH_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("search_page_id", T.LongType()),
        T.StructField("category", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("url", T.StringType()),
        T.StructField("html", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

SEARCH_CATEGORIES_SCHEMA = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("url_template", T.StringType()),
        T.StructField("link_needle", T.StringType()),
        T.StructField("first_page", T.IntegerType()),
        T.StructField("last_page", T.IntegerType()),
    ]
)

# Text values of the listing CSV that mean "missing".
MISSING_TOKENS: tuple[str, ...] = ("", "nan", "NaN", "NA", "N/A", "NULL", "null", "None", "<NA>")

# Reasons a detail page or a listing link yields no listing record, in the
# order they are tested.
REJECT_REASONS: tuple[str, ...] = ("not_fetched", "http_status", "no_script", "bad_json", "missing_key")
