"""Columns from a column of JSON text whose fields are not known beforehand.

Texts are parsed once into variants.  Nothing is lost on the way: what is no
JSON object stays as the text it was.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: SQL types that a field's values can share; any other field stays JSON text.
SCALARS = ("BIGINT", "DOUBLE", "DECIMAL", "STRING", "BOOLEAN")
#: What a field's value can be, and what a text without fields can be.
TYPES = ("number", "string", "boolean", "null", "object", "array", "missing", "broken", "not_object", "empty")


def parse_json_strictly(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add the text as a variant called ``name``, NULL if it isn't one whole JSON value.

    Spark's parser ends with the first value and ignores what follows, so the
    text is read inside a list.  Only a text with a closing bracket can end that
    list early; it is also read inside an object, and whatever could follow it
    breaks at least one of them.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), F.col(text), F.lit("\n]")))
    named = F.try_parse_json(F.concat(F.lit('{"x":'), F.col(text), F.lit("\n}")))
    alone = F.try_variant_get("_listed", "$[1]", "variant").isNull()
    whole = alone & (~F.contains(F.col(text), F.lit("]")) | named.isNotNull())
    value = F.when(whole, F.try_variant_get("_listed", "$[0]", "variant"))
    return df.withColumn("_listed", listed).withColumn(name, value).drop("_listed")


def kind_of(value: Column | str) -> Column:
    """The JSON type of a variant: number, string, boolean, null, object or array."""
    name = F.substring_index(F.substring_index(F.schema_of_variant(value), "<", 1), "(", 1)
    known = {"OBJECT": "object", "ARRAY": "array", "STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}
    kinds = F.create_map(*(F.lit(word) for pair in known.items() for word in pair))
    return F.coalesce(F.try_element_at(kinds, name), F.lit("number"))


def parse_objects(df: DataFrame, text: str) -> DataFrame:
    """Add ``fields``, a map from field name to variant, and ``odd``, what a text without fields is.

    ``odd`` is ``missing`` (NULL), ``broken`` (no JSON), ``not_object``, ``empty``, or
    NULL where there are fields.
    """
    parsed = parse_json_strictly(df, text, "_value")
    fields = F.try_variant_get("_value", "$", "map<string, variant>")
    odd = (
        F.when(F.col(text).isNull(), "missing").when(F.col("_value").isNull(), "broken")
        .when(F.col("fields").isNull(), "not_object").when(F.size("fields") == 0, "empty")
    )
    return parsed.withColumn("fields", fields).withColumn("odd", odd).drop("_value")


def field_types(parsed: DataFrame) -> DataFrame:
    """Rows of :func:`parse_objects` by field and JSON type: ``field, type, n, sql_type``.

    Rows without any field are counted under field NULL, their ``odd`` as the type.
    ``sql_type`` is the SQL type that all the field's values share, whatever their JSON type.
    """
    # A plain explode, or a filter on ``odd``, would make Spark parse every text again in a filter at the scan.
    values = parsed.select("odd", F.explode_outer("fields").alias("field", "value"))
    values = values.select("field", "value", F.coalesce("odd", kind_of("value")).alias("type"))
    counts = [F.count_if(F.col("type") == name).alias(name) for name in TYPES]
    found = values.groupBy("field").agg(F.schema_of_variant_agg("value").alias("sql_type"), *counts)
    return found.unpivot(["field", "sql_type"], list(TYPES), "type", "n").where("n > 0").select("field", "type", "n", "sql_type")


def spread_fields(parsed: DataFrame, text: str, types: DataFrame | None = None) -> DataFrame:
    """One column per field found in rows of :func:`parse_objects`, after the others.

    A column is called after ``text`` and the field, in letters, digits and
    underscores, with a number where names would clash; its comment holds the
    field's exact name.  It has the SQL type that all the field's values share, or
    holds JSON text.  ``text`` itself is kept only where there are no fields.  There
    are as many columns as field names, so the names must fit into a table.
    ``types`` is the result of :func:`field_types` for the same rows, if it is at hand.
    """
    types = field_types(parsed) if types is None else types
    found = {r.field: r.sql_type for r in types.where("field IS NOT NULL").collect()}
    taken = {c.lower() for c in parsed.columns}
    columns = []
    for field, kind in sorted(found.items()):
        plain = name = f"{text}_{re.sub(r'[^0-9A-Za-z_]', '_', field)}"
        number = 2
        while name.lower() in taken:
            name, number = f"{plain}_{number}", number + 1
        taken.add(name.lower())
        value = F.try_element_at("fields", F.lit(field))
        value = value.cast(kind) if kind.startswith(SCALARS) else F.to_json(value)
        columns.append(value.alias(name, metadata={"comment": field}))
    rest = [F.when(F.col("odd").isNotNull(), F.col(c)).alias(c) if c == text else F.col(c) for c in parsed.columns if c not in ("fields", "odd")]
    return parsed.select(*rest, *columns)
