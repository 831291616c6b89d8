"""Column expressions for the JSON payload embedded in a detail page.

The payload script is ``window.classified = {...};``. It is unwrapped with
two regular-expression replacements, parsed once into a VARIANT value and
read with path lookups, all inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dwellspark.schema import FIELDS, Field

# The white space characters deleted from the payload script: tab, line feed,
# vertical tab, form feed, carriage return, the separators U+001C to U+001F,
# space, next line, no-break space, Ogham space mark, the spaces U+2000 to
# U+200A, line separator, paragraph separator, narrow no-break space, medium
# mathematical space and ideographic space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
# The JavaScript assignment in front of the payload; the dot matches any character.
PAYLOAD_PREFIX = "window.classified="


def unwrap(script: Column, prefix: str = PAYLOAD_PREFIX) -> Column:
    """Delete all white space, delete every match of ``prefix``, drop the last character."""
    # translate() with an empty replacement deletes every listed character.
    squeezed = F.regexp_replace(F.translate(script, WHITE_SPACE, ""), prefix, "")
    return _drop_last(squeezed)


def _drop_last(text: Column) -> Column:
    # One regular expression so that ``text`` is evaluated once.
    return F.regexp_replace(text, r"(?s).\z", "")


def parse(payload: Column) -> Column:
    """Parse strict JSON text into a VARIANT; null when the text is not one JSON value.

    ``try_parse_json`` rejects NaN and single quotes but accepts text after the
    first value. Such text can close an array or an object that is put around
    the payload, but not both, so the text must be one value inside either.
    """
    in_array = F.json_array_length(F.concat(F.lit("["), payload, F.lit("]"))) == 1
    in_object = F.size(F.json_object_keys(F.concat(F.lit('{"value":'), payload, F.lit("}")))) == 1
    return F.when(in_array & in_object, F.try_parse_json(payload))


def outcome(parsed: Column) -> Column:
    """``ok``, ``bad_json`` or ``missing_key`` for a parsed payload.

    A payload is usable when it is an object with a top-level ``property``
    key; a key holding JSON null passes.
    """
    has_property = F.try_variant_get(parsed, "$.property", "variant").isNotNull()
    return (
        F.when(parsed.isNull(), F.lit("bad_json"))
        .when(~has_property, F.lit("missing_key"))
        .otherwise(F.lit("ok"))
    )


def _json_path(path: str) -> str:
    return "$." + path


def _leaf(parsed: Column, path: str) -> Column:
    return F.try_variant_get(parsed, _json_path(path), "variant")


def _is_falsy(leaf: Column, text: Column) -> Column:
    """True for a missing leaf, JSON null, false, 0, "", [] and {}."""
    number_zero = (~text.startswith('"')) & (F.try_variant_get(leaf, "$", "double") == 0)
    return (
        leaf.isNull()
        | F.is_variant_null(leaf)
        | text.isin("false", '""', "[]", "{}")
        | number_zero
    )


def typed_leaf(parsed: Column, field: Field, falsy_as_null: bool = True) -> Column:
    """Value at a field's payload path converted to the field's column type.

    Null when a key is missing, a non-object lies on the path, the leaf is
    falsy (unless ``falsy_as_null`` is False) or the leaf does not convert:
    objects and arrays never convert, booleans only to flags, fractions never
    to integer columns. A numeric postal code gives its decimal digits.
    """
    leaf = _leaf(parsed, field.path)
    text = F.to_json(leaf)
    container = text.startswith("{") | text.startswith("[")
    boolean = text.isin("true", "false")
    string = text.startswith('"')
    as_double = F.try_variant_get(leaf, "$", "double")
    as_bigint = F.try_variant_get(leaf, "$", "bigint")
    integral = as_bigint.isNotNull() & (as_double == as_bigint.cast("double"))

    if field.kind == "text":
        value = (
            F.when(container | boolean, F.lit(None).cast("string"))
            .when(string, F.try_variant_get(leaf, "$", "string"))
            .when(integral, as_bigint.cast("string"))
            .otherwise(F.try_variant_get(leaf, "$", "string"))
        )
    elif field.kind == "double":
        value = F.when(~(container | boolean), as_double)
    elif field.kind in ("int", "bigint"):
        whole = F.when(~(container | boolean) & integral, as_bigint)
        value = whole if field.kind == "bigint" else _to_int(whole)
    elif field.kind == "flag":
        value = (
            F.when(text == "true", F.lit(True))
            .when(text == "false", F.lit(False))
            .when(string & F.lower(F.try_variant_get(leaf, "$", "string")).isin("true", "false"),
                  F.lower(F.try_variant_get(leaf, "$", "string")) == "true")
        )
    else:
        raise ValueError(f"unknown field kind {field.kind}")

    if falsy_as_null:
        value = F.when(~_is_falsy(leaf, text), value)
    return value


def _to_int(value: Column) -> Column:
    in_range = value.between(-(2**31), 2**31 - 1)
    return F.when(in_range, value.cast("int"))


def listing_fields(parsed: Column, fields: tuple[Field, ...] = FIELDS,
                   falsy_as_null: bool = True) -> list[Column]:
    """One typed column per listing field, named after the field."""
    return [typed_leaf(parsed, f, falsy_as_null).alias(f.name) for f in fields]


def payload_listing_id(parsed: Column) -> Column:
    """Top-level ``id`` when it is an integral JSON number other than 0."""
    leaf = _leaf(parsed, "id")
    text = F.to_json(leaf)
    numeric = ~(text.startswith('"') | text.startswith("{") | text.startswith("[")
                | text.isin("true", "false", "null"))
    as_bigint = F.try_variant_get(leaf, "$", "bigint")
    integral = as_bigint.cast("double") == F.try_variant_get(leaf, "$", "double")
    return F.when(numeric & integral & (as_bigint != 0), as_bigint)
