"""Strict JSON parsing in the JVM.

Fields are read as variants, which distinguish between a missing key (SQL null), a JSON null and each value type.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def parse_object(
    line: Column, keys: Collection[str], string_keys: Collection[str] = ()
) -> Column:
    """Parse the given top-level keys into a struct, or return null if the line is not exactly one JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the line is parsed as the first
    element of an array, followed by a sentinel holding the line's hash. The sentinel is only read back as the second
    element if the line has no trailing content.

    A variant cannot hold an object with duplicate keys, so non-null values of the additional ``string_keys`` are read
    as strings. To distinguish missing from null, each of these keys is prepended with the hash as a default value.

    The result is a generator expression that yields exactly one row and must be used at the top level of a ``select``.
    It blocks predicate pushdown, so the line is parsed only once regardless of how many fields are filtered on.
    """
    line_hash = F.xxhash64(line)
    hash_str = line_hash.cast("string")
    for key in string_keys:
        default_member = F.concat(
            F.lit(f'"{key}":'), hash_str, F.when(line.contains('"'), ",").otherwise("")
        )
        line = F.overlay(line, default_member, F.instr(line, "{") + 1, 0)
    wrapped_json = F.concat(
        F.lit("["), line, F.lit(',{"_seal":'), hash_str, F.lit("}]")
    )
    fields = ", ".join(
        [
            *(f"`{key}` variant" for key in (*keys, "_seal")),
            *(f"`{key}` string" for key in string_keys),
        ]
    )

    def extract_record(parsed: Column) -> Column:
        record = F.get(parsed, 0)
        for key in string_keys:
            text = F.get(parsed, 0)[key]
            value = F.when(text.isNull(), F.parse_json(F.lit("null"))).when(
                text != hash_str, text.cast("variant")
            )
            record = record.withField(key, value)
        return F.when(
            F.try_variant_get(F.get(parsed, 1)["_seal"], "$", "bigint") == line_hash,
            record,
        )

    return F.explode(
        F.transform(
            F.array(
                F.from_json(
                    wrapped_json, f"array<struct<{fields}>>", _STRICT_JSON_OPTIONS
                )
            ),
            extract_record,
        )
    )


def is_json_null(value: Column) -> Column:
    """Return whether the value is a JSON null, or SQL null if its key is missing."""
    return F.when(value.isNotNull(), F.is_variant_null(value))


def as_type(value: Column, data_type: str) -> Column:
    """Cast a variant to string, double, int or bigint, returning null on a type mismatch.

    Quoted numbers are accepted, and ``12.0`` counts as an integer.
    """
    text = value.cast("string")
    if data_type == "string":
        return F.when(F.schema_of_variant(value) == "STRING", text)
    numeric_text = F.regexp_extract(text, _NUMBER_PATTERN, 0)
    if data_type == "double":
        return numeric_text.try_cast(data_type)
    decimal_value = numeric_text.try_cast("decimal(38,18)")
    return F.when(
        decimal_value == F.floor(decimal_value), decimal_value.try_cast(data_type)
    )
