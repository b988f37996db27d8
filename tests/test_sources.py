"""The postcode file and the broker topic. Host names and records are made up for the tests."""

from datetime import datetime

from tests.compare import assert_matches_sql
from tests.odd_tables import POSTCODE_LINES
from tillwatch.sources.broker import Topic, extract_payload
from tillwatch.sources.postcodes import (
    get_invalid_postcode_lines,
    get_known_postcodes,
    read_postcode_lines,
)


def test_postcode_line_numbers_are_preserved_across_partitions(
    strained, odd_dir, tmp_path
):
    strained.conf.set("spark.sql.files.maxPartitionBytes", "64")
    csv_path = tmp_path / "postcodes.csv"
    csv_path.write_text("\r\n".join(POSTCODE_LINES) + "\r\n", encoding="utf-8")
    lines_df = read_postcode_lines(strained, str(csv_path))
    assert sorted(map(tuple, lines_df.collect())) == list(
        enumerate(POSTCODE_LINES, start=1)
    )
    assert_matches_sql(get_known_postcodes(lines_df), odd_dir, "load_postcodes")
    errors = {
        row.line_no: row.reason
        for row in get_invalid_postcode_lines(lines_df).collect()
    }
    assert set(errors) == {1, *range(12, 20)}
    assert (errors[1], errors[12], errors[17]) == (
        "bad_postcode",
        "bad_coordinates",
        "too_few_fields",
    )


def test_topic_reader_uses_consumer_group_and_earliest_offsets():
    options = Topic.parse(
        "kafka://a.example:9092,b.example:9092/payments"
    ).reader_options("tills")
    assert options["kafka.bootstrap.servers"] == "a.example:9092,b.example:9092"
    assert (options["subscribe"], options["kafka.group.id"]) == ("payments", "tills")
    assert options["startingOffsets"] == "earliest"


def test_records_preserve_partition_order_regardless_of_timestamp(spark):
    records = [
        (1, 7, 3, "é".encode()),
        (1, 8, 1, None),
        (0, 8, 2, b"{}"),
        (0, 2**40, 1, b"\xff"),
    ]
    rows = [
        (partition, offset, datetime(2024, 4, day), value)
        for partition, offset, day, value in records
    ]
    schema = "partition int, offset long, timestamp timestamp, value binary"
    messages_df = extract_payload(spark.createDataFrame(rows, schema))
    seqs, payloads = zip(*messages_df.select("seq", "payload").collect())
    assert len(set(seqs)) == 4 and seqs[0] < seqs[1] and seqs[2] < seqs[3]
    assert payloads == ("é", None, "{}", "�")
