"""Named reports: each takes a Spark session and a landing folder and returns a DataFrame.

A landing folder holds the landed tables (``fetch_runs``, ``ad_reports``,
``account_reports``, ``ad_report_pages``, ``creator_roster``) as Parquet.
Reports that store tables write them into a fresh folder under the
session's checkpoint root and return what they read back.
"""
