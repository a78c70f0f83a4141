"""Column functions for JSON page bodies and raw objects.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation on the executors; nothing here is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The sixteen fields of a brewery record, in the order the listing API serves them.
RECORD_FIELDS = [
    "id",
    "name",
    "brewery_type",
    "address_1",
    "address_2",
    "address_3",
    "city",
    "state_province",
    "postal_code",
    "country",
    "longitude",
    "latitude",
    "phone",
    "website_url",
    "state",
    "street",
]

COORDINATE_FIELDS = ("longitude", "latitude")

# Every record field read as text; numbers come back as their JSON text.
TEXT_RECORD = T.StructType([T.StructField(f, T.StringType()) for f in RECORD_FIELDS])

# Typed record: text fields, coordinates as doubles.
TYPED_RECORD = T.StructType(
    [
        T.StructField(f, T.DoubleType() if f in COORDINATE_FIELDS else T.StringType())
        for f in RECORD_FIELDS
    ]
)

WHITE_SPACE = " \t\r\n"

_OBJECT_ARRAY = T.ArrayType(T.MapType(T.StringType(), T.StringType()))


def object_array(text: Column) -> Column:
    """Parse ``text`` as a JSON array of objects; null unless every element is an object."""
    parsed = F.from_json(text, _OBJECT_ARRAY)
    return F.when(
        F.ltrim(text, F.lit(WHITE_SPACE)).startswith("[") & ~F.exists(parsed, lambda x: x.isNull()),
        parsed,
    )


def is_object_array(text: Column, allow_empty: bool = True) -> Column:
    """True when ``text`` is a JSON array whose elements are all objects."""
    arr = object_array(text)
    ok = arr.isNotNull()
    if not allow_empty:
        ok = ok & (F.size(arr) > 0)
    return F.coalesce(ok, F.lit(False))


def object_count(text: Column) -> Column:
    """Number of elements of a JSON array of objects, else null."""
    return F.size(object_array(text))


def body_problem(text: Column) -> Column:
    """Why a page body or raw object cannot be loaded, or null when it can.

    The parser that reads the records decides what loads, so neither size nor
    repeated keys matter.  Of the rest, ``not_array`` is other JSON and
    ``invalid_json`` is null or does not parse.
    """
    other = F.when(F.try_parse_json(text).isNotNull(), F.lit("not_array")).otherwise(F.lit("invalid_json"))
    return F.when(object_array(text).isNull(), other)


def record_array(text: Column) -> Column:
    """Parse a JSON array of objects into ``array<struct>`` of text record fields."""
    return F.from_json(text, T.ArrayType(TEXT_RECORD))


def element_texts(text: Column) -> Column:
    """Parse a JSON array into the JSON text of each element."""
    return F.from_json(text, T.ArrayType(T.StringType()))


def typed_fields(record: Column) -> list[Column]:
    """Record fields of a parsed text record, with coordinates as doubles.

    A coordinate becomes a double when it is a JSON number or a numeric
    string, and null otherwise.
    """
    out = []
    for f in RECORD_FIELDS:
        c = record.getField(f)
        if f in COORDINATE_FIELDS:
            c = c.try_cast("double")
        out.append(c.alias(f))
    return out


def text_fields(record: Column) -> list[Column]:
    """Record fields of a parsed text record, all as text."""
    return [record.getField(f).alias(f) for f in RECORD_FIELDS]


def json_kind(value: Column) -> Column:
    """JSON kind of a variant value: string, number, boolean, null, object or array."""
    t = F.schema_of_variant(value)
    return (
        F.when(t == "STRING", "string")
        .when(t == "BOOLEAN", "boolean")
        .when(t == "VOID", "null")
        .when(t.startswith("OBJECT"), "object")
        .when(t.startswith("ARRAY"), "array")
        .otherwise("number")
    )
