"""JSON helpers over Spark's VARIANT type.

Bodies arrive as text; they are parsed once into VARIANT and the fields are
read with ``try_variant_get`` so that a value of the wrong type gives null
instead of failing the task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def one_document(text: Column) -> Column:
    """VARIANT of ``text`` when it is exactly one JSON document, else null.

    ``try_parse_json`` alone accepts trailing text after the first
    document, so the text is put into an array together with a hash of
    itself.  The array must have exactly these two elements: text that
    closes the array early, or holds more than one document, loses the hash
    or moves it.  The parsed array is bound once through a lambda, so each
    text is parsed a single time.  A JSON ``null`` document gives a VARIANT
    null, which is not SQL NULL.
    """
    mark = F.xxhash64(text)
    wrapped = F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]"))
    items = F.try_variant_get(F.try_parse_json(wrapped), "$", "array<variant>")
    marked = lambda a: F.coalesce(F.try_variant_get(F.get(a, 1), "$", "bigint") == mark, F.lit(False))
    whole = F.filter(F.array(items), lambda a: (F.array_size(a) == 2) & marked(a))
    return F.get(whole, 0).getItem(0)


def is_object(v: Column) -> Column:
    """True when the VARIANT holds a JSON object (false for null)."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def json_string(v: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON string, else null."""
    field = F.try_variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(field) == "STRING", F.try_variant_get(field, "$", "string"))


def string_field(v: Column, path: str) -> Column:
    """The value at ``path`` cast to text (numbers become text), else null."""
    return F.try_variant_get(v, path, "string")


def array_items(v: Column, path: str = "$") -> Column:
    """The array at ``path`` as ARRAY<VARIANT>, or null when it is not an array."""
    return F.try_variant_get(v, path, "array<variant>")


def page_items(body: Column) -> Column:
    """Items of an exported API page.

    The elements of ``value`` when it is an array, else of ``values`` when
    it is an array, else of the body itself when the body is an array.  An
    unreadable body gives null.
    """
    return document_items(one_document(body))


def document_items(doc: Column) -> Column:
    """:func:`page_items` of an already parsed page document."""
    return F.coalesce(array_items(doc, "$.value"), array_items(doc, "$.values"), array_items(doc, "$"))
