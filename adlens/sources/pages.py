"""Raw ad-report pages as received from the API: parsing, validation and landing.

A page body is a JSON object ``{"data": [items], "paging": {...}}``. Each
item is parsed under a declared schema in which every scalar field is text,
so a value sent as a JSON number keeps its decimal text exactly as sent.
Bodies cut off mid-JSON are caught by the parser's corrupt-record column and
quarantined with their reason rather than failing the load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens import schemas as S
from adlens.functions.numbers import DATE_TEXT, INTEGER_TEXT

PAGE_SCHEMA = T.StructType([
    T.StructField("data", T.ArrayType(T.StringType())),
    T.StructField("_corrupt", T.StringType()),
])

#: Item fields read as text; list fields are kept as raw JSON text and parsed below.
ITEM_SCHEMA = T.StructType([T.StructField(f.name, T.StringType()) for f in S.AD_REPORT_FIELDS])
LIST_FIELDS = [f.name for f in S.AD_REPORT_FIELDS if isinstance(f.dataType, T.ArrayType)]



def parse_pages(pages: DataFrame) -> DataFrame:
    """Add ``doc`` (parsed body) and ``bad_json`` (body is not exactly one complete JSON object)."""
    doc = F.from_json("body", PAGE_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"})
    # The parser stops after the first object; as the only element of a list, nothing may follow it.
    alone = F.coalesce(F.json_array_length(F.concat(F.lit("["), F.col("body"), F.lit("]"))) == 1, F.lit(False))
    return pages.withColumn("doc", doc).withColumn("bad_json", F.col("doc").isNull() | F.col("doc._corrupt").isNotNull() | ~alone)


def distinct_pages(pages: DataFrame) -> DataFrame:
    """Verbatim re-delivered pages (same fetch_id and page) counted once."""
    return pages.dropDuplicates(["fetch_id", "page"])


def _list(text: Column) -> Column:
    """A list field's raw text as a typed action list; null when it is not a JSON list."""
    return F.when(F.ltrim(text).startswith("["), F.from_json(text, S.ACTION_LIST))


def items(parsed: DataFrame) -> DataFrame:
    """One row per item of every parsable page, with its 0-based position and text fields."""
    ok = parsed.filter(~F.col("bad_json"))
    exploded = ok.select("fetch_id", "page", "fetched_at", *[c for c in ("delivery",) if c in parsed.columns],
                         F.posexplode("doc.data").alias("pos", "_item"))
    fields = F.from_json("_item", ITEM_SCHEMA)
    return exploded.withColumn("_f", fields).select("*", *[F.col(f"_f.{c}").alias(c) for c in ITEM_SCHEMA.names]) \
        .drop("_f")


def typed_lists(rows: DataFrame) -> DataFrame:
    """Items with their list fields parsed."""
    return rows.withColumns({c: _list(F.col(c)) for c in LIST_FIELDS})


def item_reason(c_ad_id="ad_id") -> Column:
    """First failing item rule, or null when the item is valid."""
    def bad_count(c: str) -> Column:
        v = F.col(c)
        return v.isNotNull() & (v != "") & ~v.rlike(INTEGER_TEXT)

    def bad_date(c: str) -> Column:
        v = F.col(c)
        return ~v.rlike(DATE_TEXT) | F.try_to_date(v, "yyyy-MM-dd").isNull()

    return (F.when(F.col(c_ad_id).isNull(), "missing_ad_id")
            .when(F.col("date_start").isNull() | F.col("date_stop").isNull(), "missing_date")
            .when(bad_date("date_start") | bad_date("date_stop"), "bad_date")
            .when(bad_count("impressions") | bad_count("clicks"), "bad_count"))


def quarantine(pages: DataFrame) -> DataFrame:
    """Rejected pages and items with the first failing reason (pos null for a bad page)."""
    parsed = parse_pages(distinct_pages(pages))
    bad_pages = parsed.filter("bad_json").select(
        "fetch_id", "page", F.lit(None).cast("int").alias("pos"), F.lit(None).cast("string").alias("ad_id"),
        F.lit("bad_json").alias("reason"))
    it = items(parsed).withColumn("reason", item_reason())
    bad_items = it.filter(F.col("reason").isNotNull()).select("fetch_id", "page", "pos", "ad_id", "reason")
    return bad_pages.unionByName(bad_items)


def land(pages: DataFrame) -> DataFrame:
    """Valid items as typed report rows in the ad_reports layout (lists parsed, dates typed).

    ``outbound_ctr_first`` carries the value of the first CTR element when the
    field is a list, else null.
    """
    it = typed_lists(items(parse_pages(distinct_pages(pages))).filter(item_reason().isNull()))
    return it.withColumn("outbound_ctr_first", F.get(F.col("outbound_clicks_ctr"), 0)["value"])


def flatten(pages: DataFrame) -> DataFrame:
    """Every item of every parsable delivery, copies kept and numbered by ``delivery``."""
    w = Window.partitionBy("fetch_id", "page").orderBy("fetched_at", "body")
    numbered = pages.withColumn("delivery", F.row_number().over(w))
    return items(parse_pages(numbered)).select("fetch_id", "page", "delivery", "pos", "fetched_at", "ad_id",
                                               "date_start")
