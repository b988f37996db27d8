"""Scoring live payments with a stored model."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillwatch.learning.features import with_base_features
from tillwatch.learning.scorecard import Scorecard
from tillwatch.schemas import DOUBLE, LONG, build_schema
from tillwatch.storage.scratch import cached
from tillwatch.storage.tables import Table
from tillwatch.streaming.sinks import EVERY_SECOND, create_stream_writer

RISK_SCORES_SCHEMA = build_schema(seq=LONG, card_id=LONG, risk=DOUBLE)


def start_risk_scoring(
    payments: DataFrame,
    model: Scorecard,
    profiles: DataFrame,
    postcodes: DataFrame,
    risk_table: Table,
    interval: str | None = EVERY_SECOND,
) -> StreamingQuery:
    """Append each payment's risk score to ``risk_table``. A score depends only on the payment and the given tables.

    Profiles are joined per micro-batch, so that hot cards can be detected and salted.
    """

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as cached_df:
            scored = with_base_features(cached_df, profiles, postcodes).withColumn(
                "risk", model.probability()
            )
            risk_table.append(scored, f"batch.{batch_id}")

    return (
        create_stream_writer(payments, risk_table.checkpoint(), interval)
        .foreachBatch(score_batch)
        .start()
    )
