"""Alerts for accounts whose ad reports stop arriving, from the fetch log read as a stream.

A silence longer than the scheduled lookback leaves dates that no later fetch
makes good. The stream's clock is the latest ``until`` date of any fetch. Each
account keeps the date of its last arrived fetch and a timer for the day on
which the next one is overdue. Alerts are appended to a Parquet table together
with the stream's progress, so a restart neither repeats nor loses one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from adlens.streaming.tables import ROCKSDB_STATE_STORE, use_state_store

ALERTS = "account_id string, last_until date, due_date date"
DAY_MS = 86_400_000
EPOCH = dt.date(1970, 1, 1)


def missing_fetches(fetch_runs: DataFrame, days: int = 7) -> DataFrame:
    """One row for each silence of more than ``days`` days after an account's arrived ad fetch.

    Takes the streamed fetch log in order of ``until``; accounts without an
    arrived ad fetch raise none.
    """
    def watch(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last = state.get[0] if state.exists else None
        untils = {int(u) for batch in batches for u in batch.loc[batch["arrived"], "day"]}
        alerts = []
        for until in sorted(untils):
            if last is not None and until > last + days:
                alerts.append(last)
            last = until if last is None else max(last, until)
        if last is None:
            return
        # The clock stands a second before the latest date. The timer is set to noon of the last day in time.
        due = (last + days) * DAY_MS + DAY_MS // 2
        if state.hasTimedOut or due <= state.getCurrentWatermarkMs():
            alerts.append(last)
            state.remove()
        else:
            state.update((last,))
            state.setTimeoutTimestamp(due)
        if alerts:
            dates = [EPOCH + dt.timedelta(days=d) for d in alerts]
            yield pd.DataFrame({"account_id": key[0], "last_until": dates, "due_date": [d + dt.timedelta(days=days) for d in dates]})

    # Every row moves the clock, so rows are marked, not filtered.
    marked = fetch_runs.withColumn("at", F.col("until").cast("timestamp")).withWatermark("at", "1 second").select(
        "account_id", "at", F.unix_date("until").alias("day"), ((F.col("level") == "ad") & (F.col("status") == "succeeded")).alias("arrived"))
    return marked.groupBy("account_id").applyInPandasWithState(watch, ALERTS, "last int", "append", GroupStateTimeout.EventTimeTimeout)


def start_missing_fetch_alerts(fetch_runs: DataFrame, path: str, checkpoint: str, days: int = 7, trigger: str = "available_now") -> StreamingQuery:
    """Start the stream that appends alerts to the Parquet table at ``path``."""
    use_state_store(fetch_runs.sparkSession, ROCKSDB_STATE_STORE)
    writer = (missing_fetches(fetch_runs, days).writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if trigger == "available_now" else writer.trigger(processingTime=trigger)).start()
