"""Scans of landed report tables under declared schemas, and accepted rows.

A landing folder holds one Parquet dataset per table (``<root>/<name>.parquet``).
Rows of a fetch count only when the fetch committed (status ``succeeded``);
a failed fetch landed its first pages but committed nothing. Rows equal in
(fetch_id, page, pos) are verbatim re-deliveries of a page and count once.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens import schemas as S
from adlens.functions.numbers import DATE_TEXT, checked


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed table under its declared schema (never inferred)."""
    return spark.read.schema(S.LANDED[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass
class Landed:
    """The landed report tables of one landing folder."""

    fetch_runs: DataFrame
    ad_reports: DataFrame
    account_reports: DataFrame
    ad_report_pages: DataFrame
    creator_roster: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "Landed":
        return cls(**{name: read_table(spark, root, name) for name in S.LANDED})

    def of_month(self, month: str) -> "Landed":
        """The same landing with only the report rows of one 'yyyy-MM' month.

        The landed date text is compared before it is parsed, so the Parquet
        scan can skip the row groups of other months.
        """
        def rows(reports: DataFrame) -> DataFrame:
            return reports.where(F.col("date_start").startswith(month))
        return replace(self, ad_reports=rows(self.ad_reports), account_reports=rows(self.account_reports))


def succeeded_fetches(fetch_runs: DataFrame, level: str | None = None) -> DataFrame:
    """Committed fetches, optionally of one report level."""
    ok = fetch_runs.filter(F.col("status") == "succeeded")
    if level is not None:
        ok = ok.filter(F.col("level") == level)
    return ok


def typed_dates(df: DataFrame) -> DataFrame:
    """Parse the report's 'YYYY-MM-DD' dates; any other text fails the job."""
    return df.withColumns({c: checked(F.col(c), DATE_TEXT).cast("date") for c in ("date_start", "date_stop")})


def require_keys(df: DataFrame, keys: list[str], what: str) -> DataFrame:
    """Fail the job on a row of a succeeded fetch that misses a required key, before any filter can hide it.

    Expects the fetch's ``_status``. As the test needs it, Spark can't apply the test before the join with the fetches.
    """
    missing = F.lit(False)
    for k in keys:
        missing = missing | F.col(k).isNull()
    return df.filter(F.when(missing & (F.col("_status") == "succeeded"), F.raise_error(F.lit(f"{what}: row without a required key")))
                     .otherwise(F.lit(True)))


def accepted(reports: DataFrame, fetch_runs: DataFrame, dedupe: bool = True,
             fetch_columns: dict[str, str] | None = None, keys: list[str] | None = None, what: str = "report") -> DataFrame:
    """Report rows of committed fetches.

    The fetch table is joined on fetch_id; Spark broadcasts it when its
    statistics fit the broadcast threshold and shuffles otherwise.
    ``dedupe`` drops verbatim re-deliveries; callers that reduce per key
    with an order that ties only on copies can skip it and save a shuffle.
    A row without one of ``keys`` fails the job.
    """
    ok = succeeded_fetches(fetch_runs)
    if fetch_columns or keys:
        ok = ok.select("fetch_id", F.col("status").alias("_status"), *[F.col(src).alias(dst) for dst, src in (fetch_columns or {}).items()])
        rows = require_keys(reports.join(ok, "fetch_id", "inner"), keys or [], what).drop("_status")
    else:
        rows = reports.join(ok.select("fetch_id"), "fetch_id", "left_semi")
    if dedupe:
        rows = rows.dropDuplicates(["fetch_id", "page", "pos"])
    return rows


def accepted_ad_rows(landed: Landed, dedupe: bool = True, fetch_columns: dict[str, str] | None = None) -> DataFrame:
    """Accepted ad report rows with typed dates."""
    return typed_dates(accepted(landed.ad_reports, landed.fetch_runs, dedupe, fetch_columns,
                                keys=["ad_id", "date_start", "date_stop"], what="ad report"))


def accepted_account_rows(landed: Landed, dedupe: bool = True) -> DataFrame:
    """Accepted account report rows, typed dates, with the fetch's configured account."""
    return typed_dates(accepted(landed.account_reports, landed.fetch_runs, dedupe, {"configured_account": "account_id"},
                                keys=["date_start", "date_stop"], what="account report"))
