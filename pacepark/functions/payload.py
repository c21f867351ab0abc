"""Column expressions over raw JSON payloads.

Payloads are parsed once into Spark's VARIANT type and every field is read
with ``try_variant_get``: a missing key, a JSON null or a value that does not
convert gives NULL instead of failing the job, and numeric text such as
``"5015.3"`` converts to a number. All of it runs inside the JVM, so the
extraction stays in whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacepark.schemas import Field

# Why a landed payload cannot become a row, in the order the checks apply.
UNPARSABLE = "unparsable"
NOT_OBJECT = "not_object"
NO_ID = "no_id"

# JSON whitespace before the first token; an object's text starts with '{'.
_OBJECT_TEXT = r"^[ \t\n\r]*\{"
_ARRAY_TEXT = r"^[ \t\n\r]*\["
# schema_of_variant names of integral JSON numbers.
_INTEGRAL_SCHEMA = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\(\d+,0\))$"


def parse(text: Column | str) -> Column:
    """Parse JSON text to VARIANT; NULL when the text is not valid JSON."""
    return F.try_parse_json(_col(text))


def parsed(rows: DataFrame, text: str, name: str) -> DataFrame:
    """``rows`` with the text column parsed to VARIANT as column ``name``.

    Behind explode the parse can't be copied into every expression that reads it.
    """
    return rows.select("*", F.explode(F.array(parse(text))).alias(name))


def is_object_text(text: Column | str) -> Column:
    """True when valid JSON text holds an object (checked on the text, no parse)."""
    return _col(text).rlike(_OBJECT_TEXT)


def is_array_text(text: Column | str) -> Column:
    return _col(text).rlike(_ARRAY_TEXT)


def integral(variant: Column, path: str) -> Column:
    """The BIGINT at ``path`` when it is an integral JSON number, else NULL.

    Text and fractional numbers do not count as integral ids.
    """
    value = F.try_variant_get(variant, path, "bigint")
    kind = F.schema_of_variant(F.try_variant_get(variant, path, "variant"))
    return F.when(kind.rlike(_INTEGRAL_SCHEMA), value)


def reject_reason(text: Column | str, variant: Column, id_path: str = "$.id") -> Column:
    """Why a payload is refused, or NULL for a usable one.

    ``unparsable`` for invalid JSON, ``not_object`` for valid JSON that is not
    an object, ``no_id`` for an object without an integral id.
    """
    return (
        F.when(variant.isNull(), F.lit(UNPARSABLE))
        .when(~is_object_text(text), F.lit(NOT_OBJECT))
        .when(integral(variant, id_path).isNull(), F.lit(NO_ID))
    )


def extract(variant: Column, field: Field) -> Column:
    """Read one typed field, applying its unit change."""
    if field.name == "id":
        value = integral(variant, field.path).try_cast(field.sql_type)
    else:
        value = F.try_variant_get(variant, field.path, field.sql_type)
    if field.convert == "km":
        value = F.round(value / 1000.0, 2)
    elif field.convert == "minutes":
        value = F.round(value / 60.0, 2)
    elif field.convert == "trim":
        value = F.trim(value)
    return value.alias(field.name)


def extract_all(variant: Column, fields: Iterable[Field]) -> list[Column]:
    return [extract(variant, f) for f in fields]


def number_text(value: Column) -> Column:
    """A double as its shortest decimal text with at least one fractional digit.

    Spark prints doubles of 1e7 and above, or below 1e-3, in scientific
    notation; the text of those is built from the same digits and exponent, so
    none are lost at any size.
    """
    plain = value.cast("string")
    # A function of the text, so that generated code holds it once and not once per use.
    spelled_out = F.element_at(F.transform(F.array(plain), _positional), 1)
    return F.when(plain.contains("E"), spelled_out).otherwise(plain)


def _positional(text: Column) -> Column:
    """``-1.25E-5`` as ``-0.0000125``."""
    sign = F.when(text.startswith("-"), "-").otherwise("")
    digits = F.regexp_replace(F.regexp_replace(F.substring_index(text, "E", 1), "[-.]", ""), "(?<=.)0+$", "")
    exponent = F.substring_index(text, "E", -1).try_cast("int")
    whole = F.rpad(F.substring(digits, F.lit(1), exponent + 1), exponent + 1, "0")
    rest = F.substring(digits, exponent + 2, F.length(digits))
    large = F.concat(sign, whole, F.lit("."), F.when(rest == "", "0").otherwise(rest))
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    return F.when(exponent >= 0, large).otherwise(small)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
