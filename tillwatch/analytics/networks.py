"""Graph analysis of fraud across cards, terminals and locations."""

import math
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.analytics.exposure import aggregate_fraud_by_postcode
from tillwatch.functions.geo import KM_PER_DEGREE, km_between, unit_vector
from tillwatch.functions.times import DAY_S, seconds_between
from tillwatch.operators.components import connected_components
from tillwatch.operators.ledger import get_genuine_history
from tillwatch.operators.payments import filter_charged_back, filter_valid_payments
from tillwatch.operators.skew import salted_lookup_join, repeated_join
from tillwatch.storage.scratch import checkpoint, materialize


def find_common_purchase_points(
    backlog: DataFrame,
    chargebacks: DataFrame,
    ledger: DataFrame,
    lookback_days: int = 90,
    min_victims: int = 2,
) -> DataFrame:
    """Find terminals where several defrauded cards made genuine payments shortly before their first fraud.

    Cards are counted per terminal, which avoids a pairwise self-join.
    """
    frauds = filter_valid_payments(filter_charged_back(backlog, chargebacks))
    victims = frauds.groupBy("card_id").agg(F.min("event_ts").alias("fraud_ts"))
    visits = salted_lookup_join(
        get_genuine_history(ledger.filter(F.isnotnull("pos_id"))),
        victims,
        "card_id",
        row_id="ledger_key",
    )
    in_lookback_window = seconds_between("event_ts", "fraud_ts").between(
        1, lookback_days * DAY_S
    )
    return (
        visits.groupBy("pos_id", "card_id")
        .agg(F.bool_or(in_lookback_window).alias("is_victim"))
        .groupBy("pos_id")
        .agg(F.count("*").alias("n_cards"), F.count_if("is_victim").alias("n_victims"))
        .filter(F.col("n_victims") >= min_victims)
        .withColumn("victim_share", F.col("n_victims") / F.col("n_cards"))
    )


def find_fraud_rings(backlog: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Group cards into connected components, linked by the terminals of their charged-back payments."""
    frauds = filter_charged_back(_drop_null_card_or_terminal(backlog), chargebacks)
    pairs = materialize(frauds.select("card_id", "pos_id").distinct())
    # Use each terminal's lowest card ID as a hub, so connecting its cards takes only one edge per card.
    hubs = pairs.groupBy("pos_id").agg(F.min("card_id").alias("dst"))
    pairs_with_hub = salted_lookup_join(
        pairs, hubs, "pos_id", "inner", row_id="card_id"
    )
    edges = pairs_with_hub.select(F.col("card_id").alias("src"), "dst")
    terminals_per_hub = hubs.groupBy(F.col("dst").alias("card_id")).agg(
        F.count("*").alias("n_terminals")
    )
    components = connected_components(edges).withColumnRenamed("node", "card_id")
    ring_sizes = (
        components.join(terminals_per_hub, "card_id", "left")
        .groupBy("component")
        .agg(
            F.min("card_id").alias("ring_id"),
            F.count("*").alias("ring_cards"),
            F.sum("n_terminals").alias("ring_terminals"),
        )
    )
    return salted_lookup_join(
        components, ring_sizes, "component", "inner", row_id="card_id"
    ).drop("component")


def propagate_risk(
    backlog: DataFrame,
    chargebacks: DataFrame,
    iterations: int = 10,
    restart_prob: float = 0.15,
) -> DataFrame:
    """Propagate risk from defrauded cards over the card-terminal graph using a random walk with restart.

    In each iteration, a terminal's risk is the mean of its cards' risk. A card's risk is the mean of its
    terminals' risk, blended with its initial risk (1 for a victim, otherwise 0) at weight ``restart_prob``.
    """
    payments = _drop_null_card_or_terminal(backlog)
    victims = (
        filter_charged_back(payments, chargebacks)
        .select("card_id")
        .distinct()
        .withColumn("is_victim", F.lit(True))
    )
    pairs = salted_lookup_join(
        payments.select("card_id", "pos_id").distinct(),
        victims,
        "card_id",
        row_id="pos_id",
    )
    edges = materialize(pairs.withColumn("is_victim", F.isnotnull("is_victim")))

    initial_risk = F.col("is_victim").cast("double")
    updated_risk = (
        restart_prob * initial_risk + (1 - restart_prob) * F.avg("risk")
    ).alias("risk")
    card_risk = (
        edges.select("card_id", "is_victim").distinct().withColumn("risk", initial_risk)
    )
    with (
        repeated_join(edges, "card_id", row_id="pos_id") as join_on_card,
        repeated_join(edges, "pos_id", row_id="card_id") as join_on_terminal,
    ):
        for _ in range(iterations):
            terminal_risk = (
                join_on_card(card_risk.drop("is_victim"))
                .groupBy("pos_id")
                .agg(F.avg("risk").alias("risk"))
            )
            card_risk = checkpoint(
                join_on_terminal(terminal_risk)
                .groupBy("card_id", "is_victim")
                .agg(updated_risk)
            )
    return card_risk


def find_fraud_hotspots(
    ledger: DataFrame,
    postcodes: DataFrame,
    radius_km: float = 25.0,
    min_frauds: int = 2,
) -> DataFrame:
    """Cluster postcodes with an above-average fraud rate by transitively linking neighbours within ``radius_km``.

    The ledger is pre-aggregated to one row per known postcode, so the spatial join doesn't grow with ledger size.
    """
    postcode_stats = materialize(
        aggregate_fraud_by_postcode(ledger).join(
            postcodes.select("postcode", "lat", "lon"), "postcode"
        )
    )
    total_frauds, total_entries = postcode_stats.agg(
        F.sum("n_fraud"), F.sum("n_entries")
    ).first()
    n_fraud = F.col("n_fraud").cast("decimal(19,0)")
    n_entries = F.col("n_entries").cast("decimal(19,0)")
    high_fraud = postcode_stats.filter(
        (n_fraud >= min_frauds) & (n_fraud * total_entries > n_entries * total_frauds)
    )

    edges = build_proximity_edges(
        high_fraud.select(F.col("postcode").alias("id"), "lat", "lon"), radius_km
    )
    clustered = high_fraud.join(
        connected_components(materialize(edges)), F.col("postcode") == F.col("node")
    )
    totals = clustered.groupBy("component").agg(
        F.min("postcode").alias("hotspot_id"),
        F.count("*").alias("hotspot_postcodes"),
        F.sum("n_fraud").alias("hotspot_fraud"),
    )
    joined = salted_lookup_join(
        clustered.select("postcode", "n_fraud", "component"),
        totals,
        "component",
        "inner",
        "postcode",
    )
    return joined.drop("component")


def build_proximity_edges(points: DataFrame, radius_km: float) -> DataFrame:
    """Build a sparse edge list with the same connected components as linking all points within ``radius_km``.

    ``points`` (``id``, ``lat``, ``lon``) are bucketed into a 3D grid of cubes small enough that all points in
    a cube are neighbours. Each point is linked to its cube's lowest ID instead of to every other point in it.
    Distances are computed only between nearby cubes, and each pair of cubes gets at most one edge.
    """
    chord = 2 * math.sin(math.radians(radius_km / KM_PER_DEGREE) / 2)
    side_length = (
        chord / 1.8
    )  # The diagonal (1.74 side lengths) is within the radius; two side lengths exceed it.
    axes = ["x", "y", "z"]
    position = unit_vector(F.col("lat"), F.col("lon"))
    cube = F.struct(
        *(
            F.floor(coordinate / side_length).alias(axis)
            for coordinate, axis in zip(position, axes)
        )
    )
    bucketed = points.withColumn("cube", cube)
    points_with_leader = bucketed.join(
        bucketed.groupBy("cube").agg(F.min("id").alias("leader")), "cube"
    )

    locations = points_with_leader.select("cube", "leader", "lat", "lon").distinct()
    forward_offsets = [
        list(offset) for offset in product(range(-2, 3), repeat=3) if offset > (0, 0, 0)
    ]
    neighbour_cube = F.struct(
        *(
            (F.col("cube")[axis] + F.col("offset")[index]).alias(axis)
            for index, axis in enumerate(axes)
        )
    )
    candidates = locations.withColumn(
        "offset", F.explode(F.lit(forward_offsets))
    ).select(
        neighbour_cube.alias("cube"),
        F.col("leader").alias("src"),
        F.col("lat").alias("src_lat"),
        F.col("lon").alias("src_lon"),
    )
    cross_cube_edges = (
        candidates.join(locations, "cube")
        .filter(km_between("src_") <= radius_km)
        .select("src", "leader")
        .distinct()
    )
    return cross_cube_edges.union(points_with_leader.select("id", "leader")).toDF(
        "src", "dst"
    )


def _drop_null_card_or_terminal(backlog: DataFrame) -> DataFrame:
    return backlog.filter(F.isnotnull("card_id") & F.isnotnull("pos_id"))
