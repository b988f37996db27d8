"""Tests for message decoding. The payloads are synthetic, and most are deliberately corrupted."""

import json
import random
import re
from datetime import datetime

import pytest

from tillwatch.analytics.quality import profile_json_fields
from tillwatch.operators.decode import validate_messages
from tillwatch.schemas import MESSAGES_SCHEMA, PAYMENT_FIELDS

VALID_PAYLOAD = (
    '{"card_id": 9000000000000001, "member_id": 22, "amount": 333, "pos_id": 4, "postcode": 55,'
    ' "transaction_dt": "11-02-2024 00:00:00"}'
)

CASES = {
    "plain": (VALID_PAYLOAD, None),
    "white space around": (f" \t{VALID_PAYLOAD}\r\n", None),
    "quoted and signed": (VALID_PAYLOAD.replace("333", '"+0333"'), None),
    "bare leading zeros": (VALID_PAYLOAD.replace(": 22", ": 00022"), None),
    "last of a repeated key": (VALID_PAYLOAD.replace("{", '{"amount": "junk", '), None),
    "same key nested": (VALID_PAYLOAD.replace("}", ', "tip": {"amount": 1}}'), None),
    "number-like text in a string": (
        VALID_PAYLOAD.replace("}", ', "memo": "\\": 01.5"}'),
        None,
    ),
    "huge extra values": (
        VALID_PAYLOAD.replace("}", f', "a": "{"x\\t" * 200_000}", "b": {"9" * 2000}}}'),
        None,
    ),
    "null": (None, "bad_json"),
    "blank": (" ", "bad_json"),
    "array": (f"[{VALID_PAYLOAD}]", "bad_json"),
    "cut off": (VALID_PAYLOAD[:-1], "bad_json"),
    "two objects": (f"{VALID_PAYLOAD},{VALID_PAYLOAD}", "bad_json"),
    "text after the object": (VALID_PAYLOAD + " x", "bad_json"),
    "closes its own frame": (VALID_PAYLOAD + ",{}]}", "bad_json"),
    "opens a second frame": (
        VALID_PAYLOAD + '],"items":[{},' + VALID_PAYLOAD,
        "bad_json",
    ),
    "broken inside a value": (VALID_PAYLOAD.replace("333", "[1 2]"), "bad_json"),
    "padded fraction": (VALID_PAYLOAD.replace("333", "01.5"), "bad_json"),
    "single quotes": (VALID_PAYLOAD.replace('"', "'"), "bad_json"),
    "typographic quotes": (VALID_PAYLOAD.replace('"', "”"), "bad_json"),
    "key in another case": (
        VALID_PAYLOAD.replace("card_id", "Card_ID"),
        "missing_field",
    ),
    "repeated key ends null": (
        VALID_PAYLOAD.replace("}", ', "amount": null}'),
        "missing_field",
    ),
    "missing goes before bad": (
        VALID_PAYLOAD.replace("333", "null").replace("55", "5.5"),
        "missing_field",
    ),
    "fraction": (VALID_PAYLOAD.replace("333", "333.0"), "bad_number"),
    "exponent": (VALID_PAYLOAD.replace("333", "3e2"), "bad_number"),
    "beyond 32 bits": (VALID_PAYLOAD.replace("333", "2147483648"), "bad_number"),
    "beyond 64 bits": (
        VALID_PAYLOAD.replace(": 22", ": 9223372036854775808"),
        "bad_number",
    ),
    "no such day": (VALID_PAYLOAD.replace("11-02", "30-02"), "bad_date"),
    "date as a number": (
        VALID_PAYLOAD.replace('"11-02-2024 00:00:00"', "1707609600"),
        "bad_date",
    ),
}


def create_messages_df(spark, payloads):
    return spark.createDataFrame(
        [(seq, datetime(2024, 4, 1, 12), text) for seq, text in enumerate(payloads)],
        MESSAGES_SCHEMA,
    )


@pytest.fixture(scope="module")
def checked(spark):
    validated_df = validate_messages(
        create_messages_df(spark, [payload for payload, _ in CASES.values()])
    )
    return dict(zip(CASES, validated_df.orderBy("seq").collect()))


@pytest.mark.parametrize("case", CASES)
def test_accepts_or_rejects_message_with_expected_reason(checked, case):
    payload, reason = CASES[case]
    assert (checked[case].payload, checked[case].reject_reason) == (payload, reason)
    if reason is None:
        assert {name: checked[case][name] for name in PAYMENT_FIELDS} == json.loads(
            VALID_PAYLOAD
        )


def is_one_object(text: str) -> bool:
    unpadded = re.sub(
        r'("(?:[^"\\]|\\.)*")|(?<=[\s:,\[-])0+(?=\d+(?![\d.eE]))',
        lambda match: match[1] or "",
        text,
    )
    try:
        return isinstance(json.loads(unpadded), dict)
    except ValueError:
        return False


def test_bad_json_detection_matches_python_parser_on_fuzzed_payloads(spark):
    rng = random.Random(0)
    seed_payloads = [
        VALID_PAYLOAD,
        '{"amount": [1, {"a": null}], "z": {"b": [true, -0.5e3, 10]}, "card_id": "a\\u0041\\n"}',
    ]
    payloads = []
    for _ in range(5000):
        text = rng.choice(seed_payloads)
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice([*'{}[]",:\\ \n0.e-+/', "", ""])
                + text[position + rng.randrange(3) :]
            )
        payloads.append(text)
    rows = (
        validate_messages(create_messages_df(spark, payloads))
        .select("payload", "reject_reason")
        .collect()
    )
    assert [
        text for text, reason in rows if (reason != "bad_json") != is_one_object(text)
    ] == []
    field_count = (
        profile_json_fields(create_messages_df(spark, payloads))
        .groupBy()
        .sum("n_messages")
        .first()[0]
    )
    unpadded = (
        re.sub(r"(?<=[:,\[\s-])0+(?=[0-9])", "", text)
        for text in filter(is_one_object, payloads)
    )
    assert field_count == sum(len(json.loads(text)) for text in unpadded)


def test_field_profile_distinguishes_json_types_and_counts_duplicate_keys_once(spark):
    payload = '{"a":"1", "b":007, "c":"null", "d":null, "e":[], "f":{"g":1}, "\\u0068 ":false, "i":1, "i":"{}"}'
    field_profile = profile_json_fields(
        create_messages_df(spark, [payload, "[]", None])
    ).collect()
    assert {row.n_messages for row in field_profile} == {1}
    assert {(row.field_name, row.json_type) for row in field_profile} == {
        ("a", "string"),
        ("b", "number"),
        ("c", "string"),
        ("d", "null"),
        ("e", "array"),
        ("f", "object"),
        ("h ", "boolean"),
        ("i", "string"),
    }


@pytest.mark.parametrize(
    "key", ["k" * 60_000, 'é"\n' * 30_000], ids=["plain", "escaped"]
)
def test_decoding_and_profiling_handle_very_long_keys(spark, key):
    quoted_key = json.dumps(key, ensure_ascii=False)
    valid_payloads = [
        VALID_PAYLOAD.replace("{", f"{{{quoted_key} : {{{quoted_key}: 1}}, ", 1),
        VALID_PAYLOAD.replace("}", f", {quoted_key}: {quoted_key}}}"),
    ]
    invalid_payloads = [
        VALID_PAYLOAD.replace("}", f", {quoted_key}}}"),
        VALID_PAYLOAD.replace("}", f', "a": [{quoted_key}: 1]}}'),
    ]
    messages_df = create_messages_df(spark, valid_payloads + invalid_payloads)
    validated_rows = sorted(
        validate_messages(messages_df)
        .select("seq", "amount", "reject_reason")
        .collect()
    )
    assert [row[1:] for row in validated_rows] == [(333, None)] * 2 + [
        (None, "bad_json")
    ] * 2
    unexpected_fields = (
        profile_json_fields(messages_df)
        .filter("NOT is_expected")
        .select("field_name", "json_type")
        .collect()
    )
    assert sorted(unexpected_fields) == [(key, "object"), (key, "string")]
