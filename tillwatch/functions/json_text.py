"""Strict parsing of one JSON object per string, built on Spark's lenient ``from_json``."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

UNLIMITED = str(2**31 - 1)
JSON_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    # Terminals send member IDs zero-padded and unquoted.
    "allowNumericLeadingZeros": "true",
    "columnNameOfCorruptRecord": "error",
    "maxNestingDepth": UNLIMITED,
    "maxNumLen": UNLIMITED,
    "maxStringLen": UNLIMITED,
}

STRING_TOKEN_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
ZERO_PADDED_FLOAT_PATTERN = r"[:,\[]\s*+-?0[0-9]++[.eE]"

# The parser limits the length of keys, but not of values. Inputs up to this size can't reach that limit, and
# neither can keys up to this length in larger inputs.
SAFE_BYTES = 10_000

# Prepended to every string's content so that the first character of a parsed value identifies its JSON type.
STRING_MARKER = "s"
TYPE_BY_FIRST_CHARACTER = {
    STRING_MARKER: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def parse_json_fields(text: Column, field_names: Sequence[str]) -> Column:
    """Parse the given top-level fields into a struct of strings; null unless ``text`` is exactly one JSON object.

    Field names are case-sensitive, duplicate keys keep their last value and other keys are ignored.
    """
    text = F.when(
        F.octet_length(text) > SAFE_BYTES, _rewrite_keys_as_values(text, SAFE_BYTES)
    ).otherwise(text)
    return _parse_strict_object(
        text,
        f"struct<{', '.join(f'{name}: string' for name in field_names)}>",
        field_names[0],
    )


def infer_json_field_types(text: Column) -> Column:
    """Return an array of (field_name, json_type) for the top-level keys in input order, including duplicates.

    The result is null unless ``text`` is exactly one JSON object.
    """
    marked = _rewrite_keys_as_values(
        F.regexp_replace(text, STRING_TOKEN_PATTERN, f'"{STRING_MARKER}$1"'), shortest=0
    )
    type_lookup = F.create_map(
        *(F.lit(item) for pair in TYPE_BY_FIRST_CHARACTER.items() for item in pair)
    )

    def describe_field(key: Column, value: Column) -> Column:
        matched_type = F.try_element_at(type_lookup, value.substr(1, 1))
        json_type = F.when(value.isNull(), "null").otherwise(
            F.coalesce(matched_type, F.lit("number"))
        )
        return F.struct(
            F.substr(key, F.lit(2)).alias("field_name"), json_type.alias("json_type")
        )

    def zip_fields(items: Column) -> Column:
        keys = F.filter(items, lambda _, i: i % 2 == 0)
        values = F.filter(items, lambda _, i: i % 2 == 1)
        return F.zip_with(keys, values, describe_field)

    return _evaluate_once(
        F.map_values(_parse_strict_object(marked, "map<string, string>", "guard")),
        zip_fields,
    )


def _rewrite_keys_as_values(text: Column, shortest: int) -> Column:
    """Rewrite ``"key": value`` as ``"": "key", "": value`` for keys of at least ``shortest`` characters.

    The result is valid JSON if and only if the input is. Each match starts where the previous one ended
    and consumes complete string tokens.
    """
    key_pattern = rf'"(?:[^"\\]|\\.){{{shortest},}}+"(?=\s*+:)'
    return F.regexp_replace(
        text,
        rf'\G((?:[^"]++|(?!{key_pattern}){STRING_TOKEN_PATTERN})*+)({key_pattern})',
        '$1"":$3,""',
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def _parse_strict_object(text: Column, object_type: str, sentinel_key: str) -> Column:
    """Parse ``text`` as ``object_type``, returning null for malformed input that ``from_json`` would accept.

    ``from_json`` ignores anything after the first value. The input is therefore parsed as the middle of a
    three-element array, between sentinels that contain its hash and so can't appear in the input itself.
    """
    digest = F.xxhash64(text).cast("string")
    sentinel = F.concat(F.lit(f'{{"{sentinel_key}":"'), digest, F.lit('"}'))
    wrapped = F.concat(
        F.lit('{"items":['),
        sentinel,
        F.lit(","),
        text,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    parsed = F.from_json(
        wrapped, f"items array<{object_type}>, error string", JSON_PARSER_OPTIONS
    )
    has_padded_float = text.rlike(ZERO_PADDED_FLOAT_PATTERN) & F.regexp_replace(
        text, STRING_TOKEN_PATTERN, ""
    ).rlike(ZERO_PADDED_FLOAT_PATTERN)

    def unwrap(envelope: Column) -> Column:
        items = envelope["items"]
        sentinels_match = (F.get(items, 0)[sentinel_key] == digest) & (
            F.get(items, 2)[sentinel_key] == digest
        )
        return F.when(
            envelope["error"].isNull() & sentinels_match & ~has_padded_float,
            F.get(items, 1),
        )

    return _evaluate_once(parsed, unwrap)
