"""Decoding of ERP relation fields.

The ERP exports a many-to-one field as JSON text in one of several shapes:
``[id, "Name"]``, ``[id]``, a bare ``id``, ``[]`` or ``false``. Only the first
shape carries a name. The text is parsed once into a VARIANT and inspected with
typed accessors, so ``[7.5, "x"]``, ``"7"`` or ``false`` never pass for an id.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _parsed(text: Column) -> Column:
    return F.try_parse_json(text)


def _type_of(value: Column) -> Column:
    return F.schema_of_variant(value)


def relation_id(text: Column | str) -> Column:
    """The related record's id, or NULL when the relation is empty or malformed.

    The id is the first array element when it is a JSON integer, or the whole
    value when it is a bare JSON integer.
    """
    text = F.col(text) if isinstance(text, str) else text
    parsed = _parsed(text)
    first = F.variant_get(parsed, "$[0]", "variant")
    from_array = F.when(
        _type_of(first) == F.lit("BIGINT"), F.try_variant_get(first, "$", "bigint")
    )
    bare = F.when(_type_of(parsed) == F.lit("BIGINT"), F.try_variant_get(parsed, "$", "bigint"))
    return F.when(_type_of(parsed).startswith("ARRAY"), from_array).otherwise(bare)


def relation_name(text: Column | str) -> Column:
    """The related record's display name: the second array element when it is a
    JSON string. Escapes are resolved; an empty name is NULL."""
    text = F.col(text) if isinstance(text, str) else text
    parsed = _parsed(text)
    second = F.variant_get(parsed, "$[1]", "variant")
    name = F.when(
        _type_of(parsed).startswith("ARRAY") & (_type_of(second) == F.lit("STRING")),
        F.try_variant_get(second, "$", "string"),
    )
    return F.nullif(name, F.lit(""))
