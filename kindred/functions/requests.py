"""Parsing of related-products request bodies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def request_sku(body: Column) -> Column:
    """The top-level ``sku`` member of a JSON body when it is a JSON string.

    JSON escapes are decoded; the text is not trimmed or re-cased. Null for a null,
    empty or malformed body, a body that is not an object, a missing member or a
    member of another JSON type (a number, for instance).
    """
    # The parser stops at the end of the first value. As the first of two elements
    # the body must end where its value does, or the second would not be the mark.
    mark = F.xxhash64(body).cast("string")
    parsed = F.try_parse_json(F.concat(F.lit("["), body, F.lit(',"'), mark, F.lit('"]')))
    alone = (F.try_variant_get(parsed, "$[1]", "string") == mark) & F.try_variant_get(parsed, "$[2]", "variant").isNull()
    member = F.try_variant_get(parsed, "$[0].sku", "variant")
    return F.when(
        alone & (F.schema_of_variant(member) == F.lit("STRING")),
        F.try_variant_get(member, "$", "string"),
    )
