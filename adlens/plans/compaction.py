"""Compaction of landed ad reports to the deliveries that still decide a stored row."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens import schemas as S
from adlens.sources.landed import Landed, accepted


def deciding_rows(landed: Landed, before: dt.datetime) -> DataFrame:
    """Accepted rows, as landed, without those that later deliveries made irrelevant.

    Of a report key's deliveries before the given time, the first dates the
    stored row and the last gives its values; those between go. Later
    deliveries all stay, so the ad table can still be rebuilt as of any time
    from then on. Copies of a row count once.

    Rows are dealt by ranges of their date, which serves the window and leaves
    files whose row groups month reads can skip.
    """
    rows = accepted(landed.ad_reports, landed.fetch_runs, dedupe=False, keys=S.AD_KEY, what="ad report")
    key = ["date_start", "ad_id", "date_stop"]
    place = F.struct(*S.DELIVERY_ORDER)
    deliveries = Window.partitionBy(*key).orderBy(*S.DELIVERY_ORDER)
    recent = F.lit(before)
    placed = rows.repartitionByRange(*key).withColumns({"_place": place, "_first": F.first(place).over(deliveries), "_next": F.lead(place).over(deliveries)})
    decides = ((F.col("fetched_at") >= recent) | (F.col("_place") == F.col("_first"))
               | F.col("_next").isNull() | (F.col("_next.fetched_at") >= recent))
    return placed.where(~F.col("_place").eqNullSafe(F.col("_next")) & decides).select(*landed.ad_reports.columns)


def compact_ad_reports(landed: Landed, before: dt.datetime, path: str) -> None:
    """Write the deciding rows to a new dataset at ``path``, which must not exist.

    The landed reports stay as they are, so a job that stops part-way loses
    nothing. Point readers at the new dataset once the write has finished.
    """
    deciding_rows(landed, before).write.parquet(path)
