"""Helpers for saved API responses.

A saved response is ``(resource, collected_at, http_status, body)``.  Bodies
are parsed once into a ``VARIANT`` with ``try_parse_json``: unparsable text
gives NULL, while a literal JSON ``null`` gives a variant null, which the
helpers below treat like a missing value.  Field types are checked with
``schema_of_variant`` so that, for instance, a quoted number is not taken for
a number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def is_one_value(body: Column) -> Column:
    """Whether the text is exactly one JSON value, with nothing after it.

    Spark's parsers stop after the first complete value.  Inside an array the
    rest is read too; a stray ``]`` would end both arrays at the same length.
    """
    def length(end: str) -> Column:
        return F.json_array_length(F.concat(F.lit("["), body, F.lit(end)))

    return (length("]") == 1) & (length(",0]") == 2)


def parse_body(body: Column) -> Column:
    """The body as a variant; NULL if it is not valid JSON text."""
    return F.when(is_one_value(body), F.try_parse_json(body))


def counts(status: Column, parsed: Column) -> Column:
    """A response counts when its status is 200 and its body parses."""
    return (status == 200) & parsed.isNotNull()


def is_empty_object(parsed: Column) -> Column:
    return F.coalesce(F.to_json(parsed) == "{}", F.lit(False))


def field_type(v: Column, path: str) -> Column:
    """Variant type name of a field, NULL when the field is missing."""
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def string_field(v: Column, path: str) -> Column:
    """A field's value when it is a JSON string, else NULL."""
    return F.when(field_type(v, path) == "STRING", F.try_variant_get(v, path, "string"))


def number_field(v: Column, path: str, dtype: str = "decimal(38,10)") -> Column:
    """A field's value when it is a JSON number, else NULL."""
    t = field_type(v, path)
    is_number = t.isin(*NUMBER_TYPES) | t.startswith("DECIMAL")
    return F.when(is_number, F.try_variant_get(v, path, dtype))


def array_field(v: Column, path: str) -> Column:
    """A field's elements (as variants) when it is a JSON array, else NULL."""
    return F.try_variant_get(v, path, "array<variant>")


def resource_asn(resource: Column) -> Column:
    """The ASN of a resource written ``AS<n>`` (decimal digits), else NULL."""
    digits = F.regexp_extract(resource, r"^AS([0-9]+)\z", 1)
    return F.when(digits != "", digits.try_cast("long"))
