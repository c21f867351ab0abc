"""Reading JSON payloads with one schema that is inferred from all of them.

The schema is an aggregate over all payloads, so only its text reaches the
driver. It is then widened to types that hold every value: whole numbers,
decimals, truth values, lists and nested records stay typed, and keys whose
values are of several kinds are read as text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pacepark.functions import payload

# Names that reports give the types.
BIGINT, DOUBLE, BOOLEAN, ARRAY, OBJECT, STRING = "bigint", "double", "boolean", "array", "object", "string"
_KINDS = {T.LongType: BIGINT, T.DoubleType: DOUBLE, T.BooleanType: BOOLEAN, T.ArrayType: ARRAY, T.StructType: OBJECT, T.MapType: OBJECT}


def _struct_ddl(schema_text: str) -> str:
    """The schema text of variants as a Spark type: OBJECT is STRUCT, and every field name is quoted."""
    tokens = re.compile(r"(?P<quoted>`(?:``|[^`])*`)|(?P<name>\w+)(?=: )|OBJECT<")
    return tokens.sub(lambda m: m["quoted"] or (f"`{m['name']}`" if m["name"] else "STRUCT<"), schema_text)


def _widened(found: T.DataType) -> T.DataType:
    if isinstance(found, T.StructType):
        fields = [T.StructField(f.name, _widened(f.dataType)) for f in found.fields]
        # Files can't hold a record without fields.
        return T.StructType(fields) if fields else T.MapType(T.StringType(), T.StringType())
    if isinstance(found, T.ArrayType):
        return T.ArrayType(T.StringType())
    if isinstance(found, (T.LongType, T.BooleanType)):
        return found
    return T.DoubleType() if isinstance(found, T.NumericType) else T.StringType()


def infer_schema(payloads: DataFrame, variant: str) -> T.StructType:
    """One schema that reads the objects in column ``variant`` without losing a key or a value.

    Keys that differ in case are different keys. No objects give no fields.
    """
    found = payloads.agg(F.schema_of_variant_agg(variant)).first()[0]
    if not found or not found.startswith("OBJECT<"):
        return T.StructType([])
    wrapped = T.StructType.fromDDL(f"all_keys {_struct_ddl(found)}")
    widened = _widened(wrapped["all_keys"].dataType)
    return widened if isinstance(widened, T.StructType) else T.StructType([])


def _storable(schema: T.DataType) -> T.DataType:
    """``schema`` with names that tables accept: none empty, none equal but for case."""
    if not isinstance(schema, T.StructType):
        return schema
    taken: set[str] = set()
    fields = []
    for f in schema.fields:
        name, n = f.name or "_", 1
        while name.lower() in taken:
            n += 1
            name = f"{f.name or '_'}_{n}"
        taken.add(name.lower())
        fields.append(T.StructField(name, _storable(f.dataType)))
    return T.StructType(fields)


def parse_payloads(landing: DataFrame, text_col: str) -> tuple[DataFrame, T.StructType]:
    """All JSON objects of ``text_col`` as typed rows with a column per top-level key, and their schema.

    Rows that aren't JSON objects are left out; repeated rows stay. Of column
    names that differ only in case, later ones get a number, as table formats
    need; the schema has the keys as written.
    """
    objects = landing.where(payload.is_object_text(text_col)).select(payload.parse(text_col).alias("_v")).where("_v IS NOT NULL")
    schema = infer_schema(objects, "_v")
    if not schema.fields:
        return objects.select(F.lit(None).cast("string").alias("_")).limit(0), schema
    read = F.try_variant_get("_v", "$", _ddl(schema))
    return objects.select(read.cast(_storable(schema)).alias("_row")).select("_row.*"), schema


def _ddl(found: T.DataType) -> str:
    if isinstance(found, T.StructType):
        quoted = (f"`{f.name.replace('`', '``')}`: {_ddl(f.dataType)}" for f in found.fields)
        return f"STRUCT<{', '.join(quoted)}>"
    return found.simpleString()


def _paths(schema: T.StructType, stored: T.StructType, prefix: str = "", parent: Column | None = None) -> Iterator[tuple[str, str, Column]]:
    """(dotted path, type, stored column) of every key, nested ones included."""
    for field, held in zip(schema.fields, stored.fields, strict=True):
        column = F.col(f"`{held.name.replace('`', '``')}`") if parent is None else parent.getField(held.name)
        yield prefix + field.name, _KINDS.get(type(field.dataType), STRING), column
        if isinstance(field.dataType, T.StructType):
            yield from _paths(field.dataType, held.dataType, f"{prefix}{field.name}.", column)


def _common(kinds: set[str]) -> str:
    if len(kinds) == 1:
        return next(iter(kinds))
    return DOUBLE if kinds == {BIGINT, DOUBLE} else STRING


def filled_paths(table: DataFrame, schema: T.StructType) -> DataFrame:
    """Every key path of ``schema`` with its type and the number of rows of ``table`` that fill it.

    A key with a dot in its name counts with the nested path that reads the same.
    """
    by_path: dict[str, list[tuple[str, Column]]] = {}
    for path, kind, column in _paths(schema, _storable(schema)):
        by_path.setdefault(path, []).append((kind, column))
    if not by_path:
        return table.sparkSession.createDataFrame([], "path string, type string, filled bigint")
    counts = []
    for i, columns in enumerate(by_path.values()):
        filled = columns[0][1].isNotNull()
        for _, column in columns[1:]:
            filled = filled | column.isNotNull()
        counts.append(F.count_if(filled).alias(f"_{i}"))
    rows = [
        F.struct(F.lit(path).alias("path"), F.lit(_common({k for k, _ in columns})).alias("type"), F.col(f"_{i}").alias("filled"))
        for i, (path, columns) in enumerate(by_path.items())
    ]
    return table.agg(*counts).select(F.inline(F.array(*rows)))
