"""Streaming predictions for submitted matchups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from courtcast.operators.scoring import (
    PREDICTED_PROB,
    Scorer,
    predict_matchups,
    unscored_matchups,
)
from courtcast.sources.scratch import cached
from courtcast.sources.tables import VersionedTable
from courtcast.streaming.triggers import start


def start_prediction_stream(
    matchups: DataFrame,
    profiles: DataFrame,
    scorer: Scorer,
    output_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each matchup to `<output>/predictions`, or to `<output>/rejects` if a team is unknown.

    Every batch reads `profiles`, so they should come from a stored table.
    """

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        predictions, rejects = (
            VersionedTable(batch_df.sparkSession, f"{output_path}/{name}")
            for name in ("predictions", "rejects")
        )
        with cached(predict_matchups(batch_df, profiles, scorer)) as scored_df:
            predictions.append(
                scored_df.filter(F.col(PREDICTED_PROB).isNotNull()), batch=batch_id
            )
            rejects.append(unscored_matchups(scored_df), batch=batch_id)

    return start(matchups.writeStream.foreachBatch(score_batch), output_path, interval)
