"""JSON handling for app log bodies.

Typed fields are read with one streaming pass (``read_fields``). Stamping the receipt time
appends a member to the text when the body has no ``ts`` of its own and otherwise parses the
fields into VARIANT, so nested and unknown ones always survive untouched.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


END = "end of body"


def read_fields(body: Column, names: list[str]) -> Column:
    """Struct of the named top-level fields as text; null when the body is not one JSON object.

    Strings stay as they are, numbers become their decimal text, nested values their JSON
    text, and JSON null or an absent field gives null. Names match case-sensitively. The body is
    read in one streaming pass as the first of two elements of an array. So text or a second object
    behind it, which a parser would overlook at the end of its input, makes the body invalid.
    """
    schema = "array<struct<" + ",".join(f"`{n}`:string" for n in [*names, END]) + ">>"
    options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    read = F.from_json(F.concat(F.lit("["), body, F.lit(f',{{"{END}":"1"}}]')), schema, options)
    return F.when((F.size(read) == 2) & (F.get(read, F.lit(1))[END] == F.lit("1")), F.get(read, F.lit(0)))


def is_object_fields(fields: Column) -> Column:
    """True when the body read by ``read_fields`` was a JSON object."""
    return fields.isNotNull()


def stamp_body(body: Column, own_ts: Column, ts_millis: Column) -> Column:
    """The JSON object ``body`` as text with its top-level ``ts`` set to ``ts_millis``.

    The member is appended before the closing brace, leaving the rest of the text as it is. Where
    ``own_ts`` is true the body may carry ``ts`` itself, once or more; it is then written anew
    without it, every other field keeping its name and value.
    """
    fields = F.from_json(body, "map<string,variant>")
    others = F.to_json(F.map_filter(fields, lambda name, value: name != F.lit("ts")))
    text = F.when(own_ts, others).otherwise(body)
    comma = F.when(text.rlike(r"^\s*\{\s*\}\s*$"), F.lit("")).otherwise(F.lit(","))
    return F.concat(F.regexp_replace(text, r"\}\s*$", ""), comma, F.lit('"ts":'), ts_millis.cast("string"), F.lit("}"))
