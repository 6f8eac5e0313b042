"""Access to loosely typed provider JSON through Spark's VARIANT type.

Documents are parsed once with ``try_parse_json`` (NULL for text that is not
JSON).  Repeated member names keep the last value because ``config.prepare``
enables ``spark.sql.variant.allowDuplicateKeys``.  Member values keep their
JSON type, so a string, a number and ``null`` can be told apart.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(text: Column) -> Column:
    """VARIANT of a JSON text, NULL when the text is NULL or not valid JSON."""
    return F.try_parse_json(text)


def is_object_text(text: Column) -> Column:
    """True when the (valid) JSON text is an object: its first token is ``{``."""
    return F.coalesce(text.rlike(r"^[ \t\r\n]*\{"), F.lit(False))


def member(doc: Column, name: str) -> Column:
    """Member ``name`` of an object as VARIANT: SQL NULL when absent, VARIANT null for ``null``."""
    return F.try_variant_get(doc, f"$.{name}", "variant")


def kind(value: Column) -> Column:
    """JSON type of a VARIANT value: 'string', 'number', 'object', 'array', 'null', 'boolean'."""
    s = F.schema_of_variant(value)
    return (
        F.when(value.isNull(), F.lit(None))
        .when(s == "STRING", "string")
        .when(s == "VOID", "null")
        .when(s == "BOOLEAN", "boolean")
        .when(s.startswith("OBJECT"), "object")
        .when(s.startswith("ARRAY"), "array")
        .otherwise("number")
    )


def string_member(doc: Column, name: str) -> Column:
    """Member ``name`` when it is a JSON string, else NULL (absent, null or another type)."""
    value = member(doc, name)
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def text_member(doc: Column, name: str) -> Column:
    """Member ``name`` rendered as text: string content, or the JSON of other values; NULL when absent or null."""
    return F.try_variant_get(doc, f"$.{name}", "string")


def as_array(value: Column) -> Column:
    """``array<variant>`` when the VARIANT is an array, else NULL."""
    return F.try_variant_get(value, "$", "array<variant>")


def as_object(value: Column) -> Column:
    """``map<string,variant>`` when the VARIANT is an object, else NULL."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def to_text(value: Column) -> Column:
    """Compact JSON text of a VARIANT value."""
    return F.to_json(value)


def array_size(arr: Column) -> Column:
    """Number of elements, NULL for a NULL array (independent of legacy size settings)."""
    return F.when(arr.isNotNull(), F.size(arr))
