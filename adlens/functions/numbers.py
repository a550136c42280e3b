"""Number handling for report text: coercion, exact rounding and safe ratios.

All helpers return native column expressions, so they run inside Spark's
generated code on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Veltkamp splitter for doubles (2^27 + 1): splits x into a 26-bit high part.
_SPLITTER = 134217729.0


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


#: What counts as readable text of each kind; loads refuse anything else.
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
INTEGER_TEXT = r"^-?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def checked(c: Column, pattern: str) -> Column:
    """``c`` where it is null or matches ``pattern``; any other text fails the job."""
    bad = F.raise_error(F.concat(F.lit("unreadable text in a report: "), c)).cast("string")
    return F.when(c.isNull() | c.rlike(pattern), c).otherwise(bad)


def cast(c: Column, dtype: str, tolerant: bool = False) -> Column:
    """ANSI cast (bad values fail the job), or a null-on-failure cast when ``tolerant``."""
    return c.try_cast(dtype) if tolerant else c.cast(dtype)


def count_text(c, dtype: str = "bigint", tolerant: bool = False) -> Column:
    """Integer text as a number; null or empty text is 0, bad text fails (ANSI)."""
    text = F.coalesce(F.nullif(_c(c), F.lit("")), F.lit("0"))
    return cast(text if tolerant else checked(text, INTEGER_TEXT), dtype, tolerant)


def decimal_text(c, tolerant: bool = False) -> Column:
    """Decimal text as a double; null or empty text is 0, bad text fails (ANSI)."""
    text = F.coalesce(F.nullif(_c(c), F.lit("")), F.lit("0"))
    return cast(text if tolerant else checked(text, DECIMAL_TEXT), "double", tolerant)


def with_rounded(df, specs: dict[str, tuple[str, int]]):
    """Add ``name = col`` rounded to ``places`` decimals by its exact binary value, for each spec.

    Matches correctly rounded decimal rounding of the binary double, ties to
    even, as the report source does. ``x * 10^n`` is usually inexact; its
    rounding error is recovered exactly with Dekker's product so that a
    product landing on .5 is resolved by the sign of the lost error. Each
    intermediate (scaled value, high part, error, floor) is its own column,
    so the optimizer evaluates it once and the generated code stays small.
    """
    tmp = []
    stage1, stage2, final = {}, {}, {}
    for name, (q, places) in specs.items():
        k = F.lit(float(10 ** places))
        x = F.col(q)
        p, hi, err, fl = (f"_r_{name}_{t}" for t in ("p", "hi", "err", "fl"))
        tmp += [p, hi, err, fl]
        stage1[p] = x * k
        stage1[hi] = (x * F.lit(_SPLITTER)) - ((x * F.lit(_SPLITTER)) - x)
        stage2[err] = (F.col(hi) * k - F.col(p)) + (x - F.col(hi)) * k
        stage2[fl] = F.floor(F.col(p)).cast("double")
        tie = (F.col(p) - F.col(fl)) == F.lit(0.5)
        final[name] = (F.when(tie & (F.col(err) > 0), F.col(fl) + F.lit(1.0))
                       .when(tie & (F.col(err) < 0), F.col(fl))
                       .otherwise(F.rint(F.col(p)))) / k
    return df.withColumns(stage1).withColumns(stage2).withColumns(final).drop(*tmp)


def double_ratio(num, den) -> Column:
    """Unrounded num / den as a double; null when den is 0 or null."""
    den = _c(den)
    return F.when(den != 0, _c(num).cast("double") / den.cast("double"))


def decimal_ratio(num, den, scale_up: int = 1) -> Column:
    """Exact num * scale_up / den as a wide decimal; null when den is 0 or null.

    Inputs are narrowed to decimal(24,4) and decimal(20,0)-ish widths so the
    quotient keeps at least 14 places, and a later cast to a column scale
    rounds once, half away from zero.
    """
    den = _c(den)
    n = _c(num).cast("decimal(24,4)")
    if scale_up != 1:
        n = (n * F.lit(scale_up)).cast("decimal(28,4)")
    d = den.cast("decimal(24,4)")
    return F.when(den != 0, n / d)


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / F.lit(86_400_000_000)).cast("int"))


def month_key(date_col) -> Column:
    """'yyyy-MM' month of a date."""
    return F.date_format(_c(date_col), "yyyy-MM")


def stable_id(*cols) -> Column:
    """UUID-shaped text derived from a natural key; equal on every rerun."""
    parts = []
    for c in cols:
        s = _c(c).cast("string")
        parts += [F.coalesce(F.length(s), F.lit(-1)).cast("string"), F.lit(":"), F.coalesce(s, F.lit("")), F.lit("|")]
    h = F.md5(F.concat(*parts))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))
