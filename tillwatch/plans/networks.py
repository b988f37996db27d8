"""Graph analysis jobs that link fraud across cards, terminals and locations."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.analytics import networks
from tillwatch.sources.dataset import Dataset


def common_purchase_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible skimming points: terminals that defrauded cards had in common before the fraud."""
    data = Dataset(spark, data_dir)
    return networks.find_common_purchase_points(
        data.backlog, data.chargebacks, data.ledger
    )


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group defrauded cards into fraud rings, connected by the terminals where the fraud occurred."""
    data = Dataset(spark, data_dir)
    return networks.find_fraud_rings(data.backlog, data.chargebacks)


def propagate_fraud_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate risk from defrauded cards through shared terminals to identify at-risk cards."""
    data = Dataset(spark, data_dir)
    return networks.propagate_risk(data.backlog, data.chargebacks)


def fraud_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster postcodes with above-average fraud into hotspots by transitively linking neighbours within 25 km."""
    data = Dataset(spark, data_dir)
    return networks.find_fraud_hotspots(data.ledger, data.postcodes)
