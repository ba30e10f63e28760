"""JSON helpers that stay inside Spark's own expression engine.

Raw values are parsed with ``from_json`` (partial results: a field of the
wrong JSON type becomes NULL on its own) and inspected with the VARIANT
functions, so no row ever leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, DataType, DoubleType, FloatType, IntegerType, LongType, MapType,
    StringType, StructField, StructType, BooleanType, DecimalType, VariantType,
)


def _wrapped(text: Column) -> Column:
    """The text as field ``v`` of an object that goes on after it."""
    return F.concat(F.lit('{"v":'), text, F.lit(',"end":1}'))


def is_one_value(text: Column) -> Column:
    """True when ``text`` is one JSON value; false for anything after it, and for null."""
    # text after the value breaks the JSON around it or adds fields to it
    return F.coalesce(F.json_object_keys(_wrapped(text)) == F.array(F.lit("v"), F.lit("end")), F.lit(False))


def is_json_object(text: Column) -> Column:
    """True when the whole ``text`` is one JSON object; false for anything after it, and for null."""
    return F.json_object_keys(text).isNotNull() & is_one_value(text)


def _text_fields(dtype: DataType) -> set[str]:
    if isinstance(dtype, ArrayType):
        return _text_fields(dtype.elementType)
    if not isinstance(dtype, StructType):
        return set()
    return {f.name for f in dtype.fields if isinstance(f.dataType, StringType)}.union(*(_text_fields(f.dataType) for f in dtype.fields))


def _any_for_text(dtype: DataType) -> DataType:
    """The type with VARIANT in place of every STRING."""
    if isinstance(dtype, StringType):
        return VariantType()
    if isinstance(dtype, ArrayType):
        return ArrayType(_any_for_text(dtype.elementType))
    if isinstance(dtype, StructType):
        return StructType([StructField(f.name, _any_for_text(f.dataType)) for f in dtype.fields])
    return dtype


def _only_text(value: Column, dtype: DataType) -> Column:
    """Back from :func:`_any_for_text`: values that are not JSON strings become NULL."""
    if isinstance(dtype, StringType):
        return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
    if isinstance(dtype, ArrayType):
        return F.transform(value, lambda x: _only_text(x, dtype.elementType))
    if isinstance(dtype, StructType):
        return F.when(value.isNotNull(), F.struct(*[_only_text(value[f.name], f.dataType).alias(f.name) for f in dtype.fields]))
    return value


def parse_object(text: Column, schema: StructType) -> Column:
    """The parsed object, of a text that :func:`is_one_value`; null if it is another value.

    A field of the wrong JSON type is NULL on its own. Spark's parser would
    take numbers and objects for text, so the few documents that may hold such
    a value in a text field are parsed with a check of every text.
    """
    whole = _wrapped(text)
    wrap = lambda dtype: StructType([StructField("v", dtype)])
    plain = F.from_json(whole, wrap(schema))
    names = "|".join(sorted(_text_fields(schema)))
    if not names:
        return plain
    checked = _only_text(F.from_json(whole, wrap(_any_for_text(schema))), wrap(schema))
    return F.when(text.rlike(rf'"(?:{names})"\s*:\s*[^"\sn]'), checked).otherwise(plain)


def json_path(text: Column, path: str) -> Column:
    """Value at ``a.b.c`` inside a JSON string, as text (subtrees come back as JSON)."""
    return F.get_json_object(text, "$." + path)


def _accepted_variant_types(dtype: DataType) -> list[str]:
    """Prefixes of ``schema_of_variant`` results that fit a declared type."""
    if isinstance(dtype, StringType):
        return ["STRING"]
    if isinstance(dtype, (LongType, IntegerType)):
        return ["BIGINT", "INT", "SMALLINT", "TINYINT"]
    if isinstance(dtype, (DoubleType, FloatType, DecimalType)):
        return ["BIGINT", "INT", "SMALLINT", "TINYINT", "DECIMAL", "DOUBLE", "FLOAT"]
    if isinstance(dtype, BooleanType):
        return ["BOOLEAN"]
    if isinstance(dtype, (StructType, MapType)):
        return ["OBJECT"]
    if isinstance(dtype, ArrayType):
        return ["ARRAY"]
    return []


def rescued_fields(text: Column, schema: StructType) -> Column:
    """JSON object text of the top-level fields that do not fit ``schema``.

    A field is rescued when its name is not declared, or when its JSON type
    cannot hold the declared type (a quoted number where a number is
    declared, say). JSON null fits every type. The result is NULL when no
    field is rescued or ``text`` is not a JSON object.
    """
    entries = F.from_json(text, "map<string,variant>")

    def misfit(key: Column, value: Column) -> Column:
        kind = F.schema_of_variant(value)
        cond = ~key.isin([f.name for f in schema.fields])
        for field in schema.fields:
            fits = kind == F.lit("VOID")
            for prefix in _accepted_variant_types(field.dataType):
                fits = fits | kind.startswith(prefix)
            cond = cond | ((key == F.lit(field.name)) & ~fits)
        return cond

    kept = F.map_filter(entries, misfit)
    return F.when(F.size(kept) > 0, F.to_json(kept))
