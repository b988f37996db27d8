"""Small input tables with a high density of edge cases.

All data is synthetic, including the IDs, locations and deliberately corrupted text. Keys are skewed: one hot
card and one hot terminal account for over a third of the rows. Timestamps lie on a fixed grid so that ties and
exact window boundaries occur often.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillwatch.schemas import PAYMENT_FIELDS
from tillwatch.sources.dataset import TABLE_SCHEMAS

START = datetime(2024, 3, 9)
INT_MAX, LONG_MAX = 2**31 - 1, 2**63 - 1
HOT_CARD = 9_999_999_999_999_999

POSTCODE_LINES = [
    "postcode,lat,lon,city,state,id",
    "1,50,50,Superseded,Nowhere,1",
    "0001,0,0,Origin,Equator,1",
    "2,0.0,1.0,One East,Equator,2",
    "+3,0,10,Ten East,Equator,3,spare field",
    "4,0,0,,equator,",
    '5,0.1,0.1,"Quoted",Equator,5',
    "6,0,180,Antipode,Date Line,6",
    "7,0.05,-179.9,Übersee,Date Line,7",
    "8,90,0,Pole,(unknown),8",
    "0,0.2,0.2,Zero,Equator,0",
    "2,NaN,1,Broken,Equator,2",
    "3,91,1,Broken,Equator,3",
    "9,1e1,1,Broken,Equator,9",
    " 9,1,1,Broken,Equator,9",
    "9,1.,1,Broken,Equator,9",
    "9,1,1,Short",
    "2147483648,1,1,Broken,Equator,9",
    "",
]
BAD_DATES = [
    "",
    "31-02-2024 00:00:00",
    "29-02-2023 00:00:00",
    "1-3-2024 0:0:0",
    "09-03-2024 24:00:00",
    "09-03-2024 23:59:60",
    "09-03-0000 00:00:00",
    "09-03-2024 00:00:00\n",
    " 09-03-2024 00:00:00",
    "09-03-2024 00:00:0٣",
    "2024-03-09 00:00:00",
]
EXTREME_DATES = [
    "02-01-0001 00:00:00",
    "10-10-1582 12:00:00",
    "31-12-1969 23:59:59",
    "30-12-9999 23:59:59",
]
BAD_NUMBERS = ["", " 12", "12\n", "12.0", "1e3", "n/a", "--1", "١٢", "9" * 20]
RECENT = "08-03-2024 12:00:00"
CARDS = {
    HOT_CARD: ("700", "5000", "1", RECENT),
    HOT_CARD - 1: ("+0200", "01000", "0002", RECENT),
    LONG_MAX: ("900", str(INT_MAX), "6", RECENT),
    -5: ("220", "3000", "3", RECENT),
    1: ("0", "0", "0", None),
    2: ("0", "-0", "00", "junk"),
    3: ("199", "5000", "1", RECENT),
    4: ("500", None, "1", RECENT),
    5: ("500", "5000", "9", RECENT),
    6: ("500", "5000", "1", BAD_DATES[1]),
    7: (None, None, None, None),
    8: ("500 ", "2147483648", "1.0", RECENT),
    9: ("500", "-1", "0", EXTREME_DATES[0]),
    10: ("500", "900", "5", RECENT),
}
UNUSED_CARD, UNKNOWN_CARDS = 11, [12, 13]


def build(seed: int) -> dict[str, list[dict]]:
    """Generate the rows of all eight tables, keyed by table name."""
    rng = random.Random(seed)
    backlog = [
        {"seq": seq, "arrived_at": _random_arrival_time(rng)}
        | _inject_nulls(rng, payment, PAYMENT_FIELDS)
        for seq, payment in zip(
            rng.sample(range(-2000, 2000), 700), _random_payments(rng, 700)
        )
    ]
    messages = [
        {
            "seq": seq,
            "arrived_at": _random_arrival_time(rng),
            "payload": _random_payload(rng, payment),
        }
        for seq, payment in zip(
            rng.sample(range(-2000, 2000), 600), _random_payments(rng, 600)
        )
    ]
    card_profiles = CARDS | {UNUSED_CARD: CARDS[10]}
    return {
        "card_txns": backlog,
        "pos_messages": messages,
        "card_lookup": [
            dict(zip(TABLE_SCHEMAS["card_lookup"].names, (card_id, *cells)))
            for card_id, cells in card_profiles.items()
        ],
        "lookup_puts": _inject_duplicates(
            rng, [_random_put(rng, put_id) for put_id in range(-40, 80)]
        ),
        "txn_ledger": _random_ledger(
            rng, [*_random_payments(rng, 500), *rng.sample(backlog, 40)]
        ),
        "chargebacks": _inject_duplicates(
            rng,
            [_random_chargeback(rng, report_id, backlog) for report_id in range(45)],
        ),
        "topic_records": _inject_duplicates(
            rng, [_random_record(rng, message) for message in messages]
        ),
        "postcode_lines": [
            {"line_no": 3 * n, "line_text": text}
            for n, text in enumerate(POSTCODE_LINES)
        ][::-1],
    }


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all eight tables to ``output_dir`` as Parquet; any missing from ``tables`` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(schema, timestamp_utc=False)
        )
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)


def format_timestamp(timestamp: datetime) -> str:
    return timestamp.strftime("%d-%m-%Y %H:%M:%S")


def make_payment_fields(
    card_id: int, amount: int, postcode: int, event_time: datetime, pos_id: int = 1
) -> dict:
    return dict(
        zip(
            PAYMENT_FIELDS,
            (card_id, 1, amount, pos_id, postcode, format_timestamp(event_time)),
        )
    )


def payload(card_id: int, amount: int, postcode: int, event_time: datetime) -> str:
    return json.dumps(make_payment_fields(card_id, amount, postcode, event_time))


def _random_timestamp(rng: random.Random) -> datetime:
    seconds = rng.choice([0, 0, 1, 300, 445])
    return START + timedelta(
        days=rng.randrange(3), minutes=30 * rng.randrange(20), seconds=seconds
    )


def _random_arrival_time(rng: random.Random) -> datetime:
    return _random_timestamp(rng) + timedelta(
        days=rng.choice([0, 0, 6]), microseconds=rng.choice([0, 0, 999_999])
    )


def _random_date_string(rng: random.Random) -> str:
    return (
        rng.choice(BAD_DATES + EXTREME_DATES)
        if rng.random() < 0.08
        else format_timestamp(_random_timestamp(rng))
    )


def _random_card_id(rng: random.Random) -> int:
    return HOT_CARD if rng.random() < 0.4 else rng.choice([*CARDS, *UNKNOWN_CARDS])


def _random_payments(rng: random.Random, count: int) -> list[dict]:
    payments = []
    for _ in range(count):
        boundary_amount = rng.choice(
            [0, -1, -INT_MAX - 1, INT_MAX, 1000, 1001, 5000, 99, 100]
        )
        payment = {
            "card_id": _random_card_id(rng),
            "member_id": rng.choice([1, 1, 1, 2, -3]),
            "amount": (
                boundary_amount
                if rng.random() < 0.15
                else round(rng.lognormvariate(6, 1))
            ),
            "pos_id": 1 if rng.random() < 0.35 else rng.randrange(2, 60),
            "postcode": rng.choice([1, 1, 1, 2, 2, 3, 4, 5, 6, 7, 8, 9, 0, 0, -1]),
            "transaction_dt": _random_date_string(rng),
        }
        if payments and rng.random() < 0.15:
            payment = rng.choice(payments) | rng.choice(
                [{}, {"card_id": _random_card_id(rng)}]
            )
        payments.append(payment)
    return payments


def _inject_nulls(rng: random.Random, row: dict, nullable_columns) -> dict:
    return row | {name: None for name in nullable_columns if rng.random() < 0.03}


def _inject_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=10) + rows[:1] * (len(rows) // 2)


def _random_payload(rng: random.Random, payment: dict) -> str | None:
    text = json.dumps(payment)
    field = rng.choice(list(payment))
    if rng.random() < 0.6:
        return text
    valid_variants = [
        json.dumps(
            {name: str(value) for name, value in reversed(payment.items())}, indent=2
        )
        + "\r\n",
        text.replace('"pos_id": ', '"pos_id": 000'),
        text.replace(
            "{",
            '{"amount": null, "memo": "\\"amount\\":007.5}", "tip": {"amount": [1, true]}, ',
            1,
        ),
        text.replace(
            "{", '{"": 1.5e3, "Ü ": false, "receipt": "%s", ' % ("x\\n" * 5000), 1
        ),
        text.replace("card_id", "c\\u0061rd_id"),
    ]
    invalid_variants = [
        *(
            None,
            "",
            "null",
            "12",
            "{}",
            f"[{text}]",
            text[:-1],
            text + text,
            text + "]",
            f"{text}, 1",
        ),
        text.replace('"', "'"),
        text.replace("}", ",}"),
        text.replace("}", ', "tip": NaN}'),
        text.replace("}", ', "tip": 01.5}'),
        text.replace("}", f', "{field}": null}}'),
        text.replace(field, field.upper()),
        json.dumps(
            payment | {field: rng.choice([*BAD_NUMBERS, 1.0, True, [1], {}, 2**63])}
        ),
        json.dumps(payment | {"amount": rng.choice([*BAD_NUMBERS, INT_MAX + 1])}),
    ]
    return rng.choice(rng.choice([valid_variants, invalid_variants]))


def _random_record(rng: random.Random, message: dict) -> dict:
    """Build a topic record in a random partition, with a timestamp that mostly increases with the offset."""
    partition = rng.randrange(3)
    value = message["payload"] and message["payload"].encode()
    return {
        "topic": "payments" if rng.random() < 0.95 else "payments-test",
        "partition_no": partition,
        "msg_offset": 2000 + message["seq"] + (2**40 if partition == 1 else 0),
        "msg_ts": START
        + timedelta(minutes=message["seq"] // 20 + rng.choice([0, 0, 0, 3, -600])),
        "msg_value": (
            value.replace(b"{", b'{"memo": "\xff", ', 1)
            if value and rng.random() < 0.05
            else value
        ),
    }


def _random_put(rng: random.Random, put_id: int) -> dict:
    family, qualifier, value = rng.choice(
        [
            ("cf1", "score", rng.choice(["0", "150", "400", "600", "800"])),
            ("cf1", "ucl", rng.choice(["0", "700", "9000", "9000"])),
            ("cf2", "postcode", rng.choice(["0", "1", "02", "3", "9"])),
            ("cf2", "transactiondt", _random_date_string(rng)),
            rng.choice(
                [
                    ("cf2", "score", "1"),
                    ("cf1", "UCL", "1"),
                    ("cf1", "ucl ", "1"),
                    ("cf1", "note", "é"),
                ]
            ),
        ]
    )
    return {
        "put_id": put_id,
        "card_id": (
            _random_card_id(rng) if rng.random() < 0.9 else rng.randrange(100, 110)
        ),
        "col_family": family,
        "qualifier": qualifier,
        "cell_value": (
            value if rng.random() < 0.85 else rng.choice([None, None, *BAD_NUMBERS[:3]])
        ),
        "written_at": _random_timestamp(rng),
    }


def _random_ledger(rng: random.Random, payments: list[dict]) -> list[dict]:
    entries = {}
    for payment in payments:
        key_parts = [
            payment[name] for name in ("member_id", "transaction_dt", "amount")
        ]
        fraud_rate = 0.5 if payment["postcode"] in (0, 4, 5, 6, 7) else 0.1
        if payment["card_id"] in (HOT_CARD, LONG_MAX, 1, 5):
            fraud_rate = 0
        status = (
            "FRAUD"
            if rng.random() < fraud_rate
            else rng.choice(["GENUINE"] * 20 + ["genuine", "FRAUD "])
        )
        if None not in key_parts:
            key = "\x02".join(map(str, key_parts))
            entry = payment | {"ledger_key": key, "status": status}
            entries[key] = _inject_nulls(
                rng, entry, ["card_id", "pos_id", "postcode", "status"]
            )
    return list(entries.values())


def _random_chargeback(rng: random.Random, report_id: int, backlog: list[dict]) -> dict:
    payment = rng.choice(backlog)
    delay = timedelta(
        days=rng.choice([0, 3, 30]), microseconds=rng.choice([-1, 0, 0, 1])
    )
    txn_seq = payment["seq"] if rng.random() < 0.9 else rng.choice([None, LONG_MAX])
    return {
        "report_id": report_id,
        "txn_seq": txn_seq,
        "reported_at": payment["arrived_at"] + delay,
    }
