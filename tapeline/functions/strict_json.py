"""Strict JSON parsing with Spark's VARIANT type, and JSON serialization.

`from_json` coerces any value to a string if the schema asks for one, ignores trailing content and
discards a whole array if one element has the wrong type. The feed instead needs a mistyped value
to become null without affecting other values. VARIANT preserves each value's JSON type, so the
`as_*` functions can validate it.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maps the prefix of a parsed value's Spark type name to its JSON type.
_JSON_TYPES = {
    "VOI": "null",
    "BOO": "boolean",
    "BIG": "number",
    "DEC": "number",
    "DOU": "number",
    "STR": "string",
    "ARR": "array",
    "OBJ": "object",
}

# Regexes, by Spark type, for JSON values that `from_json` and the strict parser decode identically.
PLAIN_VALUES = {
    "string": r'(?:"[^"\\\x00-\x1f]*+"|null)',
    "bigint": r"(?:[1-9]\d{0,17}|null)",
    "double": r"(?:-?(?:0|[1-9]\d{0,17})(?:\.\d{1,20})?(?:[eE]-?\d{1,2})?|null)",
}


def decode_json(
    df: DataFrame,
    json_col: str,
    schema: str,
    extract_columns: Callable[[Column], Mapping[str, Column]],
    fast_path: Column | None = None,
) -> DataFrame:
    """Parse `json_col` once per row and add the columns derived from it.

    `schema` is a struct or map type with `variant` leaves. `extract_columns` receives the document with
    that schema, or null if the input is not exactly one JSON object. A missing field is SQL null,
    while an explicit JSON null is a variant. Duplicate keys resolve to the last value, which
    requires a session config that this function enables.

    `fast_path` is a cheaper expression for a struct of the same columns, and is null for inputs it cannot parse.
    """
    wrapped_json, is_single_value = _parse_with_sentinel(df, F.col(json_col))

    def extract_document(pair: Column) -> Column:
        return F.when(is_single_value(pair), F.try_variant_get(pair, "$[0]", schema))

    # The single-element array and generator prevent the optimizer from inlining the parse
    # expression into every column and filter that references it.
    decoded = F.transform(
        F.transform(F.array(wrapped_json), extract_document),
        _as_struct(extract_columns),
    )
    return df.select(
        "*",
        F.inline(
            decoded if fast_path is None else F.array(F.coalesce(fast_path, decoded[0]))
        ),
    )


def is_json(df: DataFrame, json_col: str) -> Column:
    """Check whether `json_col` contains exactly one JSON value of any type. The result is never null."""
    wrapped_json, is_single_value = _parse_with_sentinel(df, F.col(json_col))
    return F.coalesce(is_single_value(wrapped_json), F.lit(False))


def _parse_with_sentinel(
    df: DataFrame, raw_json: Column
) -> tuple[Column, Callable[[Column], Column]]:
    """Return the input parsed as `[value, sentinel]` and a predicate that checks it was exactly one JSON value.

    Spark stops parsing after the first value, so a sentinel is appended and must appear as the second
    element. The sentinel is a hash of the input, so the input itself cannot contain it.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    sentinel = F.md5(raw_json)
    wrapped_json = F.try_parse_json(
        F.concat(F.lit("["), raw_json, F.lit(',"'), sentinel, F.lit('"]'))
    )
    return (
        wrapped_json,
        lambda pair: F.try_variant_get(pair, "$[1]", "string") == sentinel,
    )


def parse_fast_path(
    raw_json: Column,
    pattern: str,
    schema: str,
    extract_columns: Callable[[Column], Mapping[str, Column]],
) -> Column:
    """Build a fast path for `decode_json` that halves parse time for well-typed inputs matching `pattern`."""
    parsed = F.transform(
        F.array(F.from_json(raw_json, schema)), _as_struct(extract_columns)
    )[0]
    return F.when(raw_json.rlike(rf"\A{pattern}\z"), parsed)


def object_pattern(field_patterns: Mapping[str, str]) -> str:
    """Build a regex for a JSON object with the given fields and value patterns, in order and without whitespace."""
    return (
        r"\{"
        + ",".join(f'"{name}":{pattern}' for name, pattern in field_patterns.items())
        + r"\}"
    )


def array_pattern(element_pattern: str) -> str:
    """Build a regex for null or a JSON array, without whitespace, whose elements match `element_pattern`."""
    return rf"(?:\[(?:{element_pattern}(?:,{element_pattern})*+)?\]|null)"


def _as_struct(
    extract_columns: Callable[[Column], Mapping[str, Column]],
) -> Callable[[Column], Column]:
    return lambda document: F.struct(
        *[value.alias(name) for name, value in extract_columns(document).items()]
    )


def variant_struct(field_names: Sequence[str]) -> str:
    """Build the DDL schema for a struct with the given fields, all of type variant."""
    return f"struct<{', '.join(f'{name}: variant' for name in field_names)}>"


def _type_code(value: Column) -> Column:
    return F.schema_of_variant(value).substr(1, 3)


def _is_number(value: Column) -> Column:
    return _type_code(value).isin(
        [code for code, name in _JSON_TYPES.items() if name == "number"]
    )


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: null, boolean, number, string, array or object."""
    type_names = F.map_from_arrays(
        F.lit(list(_JSON_TYPES)), F.lit(list(_JSON_TYPES.values()))
    )
    return F.element_at(type_names, _type_code(value))


def as_text(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def as_number(value: Column) -> Column:
    """Cast a JSON number to double. Return null for any other type, including quoted numbers."""
    return F.when(_is_number(value), value.cast("double"))


def as_integer(value: Column) -> Column:
    """Cast a JSON integer of up to 64 bits to bigint. Return null for any other value."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.cast("bigint"))


def as_floor(value: Column) -> Column:
    """Round a JSON number down to a bigint. Return null on overflow or for any other type."""
    floor = F.floor(value.try_cast("decimal(38, 18)")).try_cast("bigint")
    return F.coalesce(as_integer(value), F.when(_is_number(value), floor))


# The strict reader for each Spark type.
READERS = {"string": as_text, "double": as_number, "bigint": as_integer}


def encode_json(*columns: Column | str) -> Column:
    """Serialize the columns as a JSON object, including null fields."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
