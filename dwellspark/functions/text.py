"""Column expressions that type the text values of the listing CSV.

The CSV is read as text so that repeated header lines can be recognised
before any cast. Each value is then typed once: missing markers become null,
numbers parse from decimal text, flags from ``True``/``False``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dwellspark.schema import FIELDS, MISSING_TOKENS, Field

# Decimal text: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
# Integer text, optionally followed by a zero fraction (``2`` or ``2.0``).
WHOLE_TEXT = r"^\s*[+-]?\d+(\.0*)?\s*$"
# Largest magnitude a double holds exactly as an integer.
_EXACT_DOUBLE_INT = 2**53


def is_missing(value: Column) -> Column:
    """True for null and the text markers pandas-style writers use for missing values."""
    return value.isNull() | value.isin(*MISSING_TOKENS)


def present(value: Column) -> Column:
    """The value, or null when it is a missing marker."""
    return F.when(~is_missing(value), value)


def to_double(value: Column) -> Column:
    """Decimal text only, which no missing marker is."""
    return F.when(value.rlike(DECIMAL_TEXT), value.try_cast("double"))


def to_bigint(value: Column) -> Column:
    """Whole numbers only; ``2.0`` gives 2, ``2.5`` gives null.

    A failed ``try_cast`` costs far more than a match, so the usual text is
    recognised first and the other forms are tried on what is left.
    """
    whole = F.when(value.rlike(WHOLE_TEXT), F.regexp_extract(value, r"^\s*([+-]?\d+)", 1).try_cast("bigint"))
    d = to_double(value)
    from_exponent = F.when(
        (F.floor(d) == d) & (F.abs(d) < _EXACT_DOUBLE_INT), d.cast("bigint")
    )
    return F.when(~is_missing(value), F.coalesce(whole, value.try_cast("bigint"), from_exponent))


def to_int(value: Column) -> Column:
    return to_bigint(value).try_cast("int")


def to_flag(value: Column) -> Column:
    """``True`` gives true, ``False`` false, anything else null."""
    return F.when(value == "True", F.lit(True)).when(value == "False", F.lit(False))


def to_postcode(value: Column) -> Column:
    """Postcode text with one final ``.0`` removed; other text unchanged."""
    without = value.substr(F.lit(1), F.length(value) - 2)
    return F.when(~is_missing(value), F.when(value.endswith(".0"), without).otherwise(value))


def typed(value: Column, field: Field) -> Column:
    """Type one text value of the listing CSV as the field's column type."""
    if field.name == "postcode":
        return to_postcode(value)
    if field.kind == "text":
        return present(value)
    if field.kind == "double":
        return to_double(value)
    if field.kind == "int":
        return to_int(value)
    if field.kind == "bigint":
        return to_bigint(value)
    if field.kind == "flag":
        return to_flag(value)
    raise ValueError(f"unknown field kind {field.kind}")


def is_unparsable(value: Column, field: Field) -> Column:
    """True when a value is present but typing turns it into null."""
    return (~is_missing(value)) & typed(value, field).isNull()


def typed_columns(fields: tuple[Field, ...] = FIELDS) -> list[Column]:
    return [typed(F.col(f.name), f).alias(f.name) for f in fields]
