"""The postcode file: no header, and six comma-separated fields per line."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.text import parse_decimal, parse_integer
from tillwatch.operators.keyed import latest_per_key
from tillwatch.operators.ordered import sum_before, with_running_aggregates
from tillwatch.operators.projection import compute_once
from tillwatch.schemas import POSTCODE_LINES_SCHEMA
from tillwatch.storage.files import Location
from tillwatch.storage.scratch import materialize

# Field names, in the order they appear on a line.
FIELDS = ("postcode", "lat", "lon", "city", "state_name", "post_id")

TEXT_SUFFIXES = (".csv", ".txt")
MAX_BROADCAST_BYTES = 16 * 2**20


def read_postcode_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with their line numbers from a single text file (``.csv`` or ``.txt``) or a Parquet table of lines."""
    if not path.lower().endswith(TEXT_SUFFIXES):
        return spark.read.schema(POSTCODE_LINES_SCHEMA).parquet(path)
    lines = spark.read.text(path).select(
        F.col("value").alias("line_text"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("position"),
    )
    numbered_df = with_running_aggregates(
        lines, "file", ["block", "position"], lines_before=sum_before(F.lit(1))
    )
    return numbered_df.select((F.col("lines_before") + 1).alias("line_no"), "line_text")


def parse_postcode_lines(lines: DataFrame) -> DataFrame:
    """Add the typed fields and a ``reject_reason``, which is null for valid lines.

    Lines are split on every comma: quoting is not supported, whitespace is not trimmed and extra fields are ignored.
    """
    split_df = compute_once(lines, parts=F.split("line_text", ","))
    raw_fields = {
        name: F.get("parts", position) for position, name in enumerate(FIELDS)
    }
    numeric_fields = {
        "postcode": parse_integer(raw_fields["postcode"]),
        "lat": _parse_coordinate(raw_fields["lat"], 90),
        "lon": _parse_coordinate(raw_fields["lon"], 180),
    }
    reason = (
        F.when(F.isnull("post_id"), "too_few_fields")
        .when(F.isnull("postcode"), "bad_postcode")
        .when(F.isnull("lat") | F.isnull("lon"), "bad_coordinates")
    )
    return (
        compute_once(split_df, **(raw_fields | numeric_fields))
        .withColumn("reject_reason", reason)
        .drop("parts")
    )


def get_known_postcodes(lines: DataFrame) -> DataFrame:
    """Return locations deduplicated by numeric postcode, keeping the last valid line for each."""
    valid_df = (
        parse_postcode_lines(lines)
        .filter(F.isnull("reject_reason"))
        .select("line_no", *FIELDS)
    )
    return latest_per_key(valid_df, ["postcode"], ["line_no"]).drop("line_no")


def get_invalid_postcode_lines(lines: DataFrame) -> DataFrame:
    """Return the invalid lines with their line number and rejection reason."""
    invalid_df = parse_postcode_lines(lines).filter(F.isnotnull("reject_reason"))
    return invalid_df.select(
        "line_no", F.col("reject_reason").alias("reason"), "line_text"
    )


def read_postcodes(spark: SparkSession, path: str, load_now: bool = False) -> DataFrame:
    """Read the postcode lookup table, with a broadcast hint if the file is small. Larger files use a shuffle join.

    ``load_now`` materializes the parsed table, for jobs that join it repeatedly.
    """
    postcodes = get_known_postcodes(read_postcode_lines(spark, path))
    if load_now:
        postcodes = materialize(postcodes)
    return (
        F.broadcast(postcodes)
        if Location(spark, path).size() <= MAX_BROADCAST_BYTES
        else postcodes
    )


def _parse_coordinate(text: Column, max_degrees: int) -> Column:
    degrees = parse_decimal(text)
    return F.when(F.abs(degrees) <= max_degrees, degrees)
