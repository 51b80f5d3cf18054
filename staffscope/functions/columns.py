"""Column expressions: status tests, rates, labels and display formats.

All are native Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from staffscope import schema as S


def col_or_name(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_departed(status="status") -> Column:
    """True when the status is exactly 'departed'; false for NULL or other spellings."""
    return F.coalesce(col_or_name(status) == F.lit(S.DEPARTED), F.lit(False))


def is_active(status="status") -> Column:
    return F.coalesce(col_or_name(status) == F.lit(S.ACTIVE), F.lit(False))


def is_true(flag) -> Column:
    """True only for a true flag; NULL counts as false."""
    return F.coalesce(col_or_name(flag), F.lit(False))


def attrition_counts(status="status") -> list[Column]:
    """Row count and departed count of a group: every row stays in the denominator."""
    return [F.count(F.lit(1)).alias("n_employees"),
            F.count_if(is_departed(status)).alias("n_departed")]


def percent(part, whole) -> Column:
    """100 * part / whole as a double; NULL when whole is 0 or NULL."""
    return F.try_divide(F.lit(100) * col_or_name(part), col_or_name(whole)).cast("double")


def ratio(part, whole) -> Column:
    """part / whole as a double; NULL when whole is 0 or NULL."""
    return F.try_divide(col_or_name(part), col_or_name(whole)).cast("double")


def attrition_pct(n_departed="n_departed", n_employees="n_employees") -> Column:
    return percent(n_departed, n_employees)


def tenure_years(months="tenure_months") -> Column:
    """Tenure in years, without truncation."""
    return col_or_name(months) / F.lit(12)


def flag_share_pct(flag) -> Column:
    """Percentage of true among non-null flags; NULL when no flag is set."""
    return percent(F.count_if(is_true(flag)), F.count(col_or_name(flag)))


def as_label(c) -> Column:
    """Any value as display text: booleans as 'True'/'False', NULL as 'nan'."""
    c = col_or_name(c)
    return F.coalesce(c.cast("string"), F.lit("nan"))


def bool_label(c) -> Column:
    c = col_or_name(c)
    return (F.when(c, F.lit("True"))
            .when(~c, F.lit("False"))
            .otherwise(F.lit("nan")))


def title_label(c) -> Column:
    """'confidence_in_role_future' -> 'Confidence In Role Future'."""
    return F.initcap(F.translate(col_or_name(c), "_", " "))


def responder_label(flag="low_responder") -> Column:
    c = col_or_name(flag)
    return (F.when(c, F.lit(S.LOW_RESPONDER_LABEL))
            .when(~c, F.lit(S.REGULAR_RESPONDER_LABEL))
            .otherwise(as_label(c)))


def round_metric(value, digits: int = 1) -> Column:
    """Round for display, halves to even (rates to 1 digit, compa-ratios to 3)."""
    return F.bround(col_or_name(value), digits)


def fixed(value, decimals: int, suffix: str = "") -> Column:
    """Fixed decimals, halves to even on the exact binary value; NULL as 'nan'.

    The pattern has no grouping, so 1234.5 stays '1234.5'.
    """
    v = col_or_name(value)
    pattern = "0." + "0" * decimals if decimals else "0"
    text = F.call_function("format_number", v, F.lit(pattern))
    return F.concat(F.coalesce(text, F.lit("nan")), F.lit(suffix))


def thousands(value, suffix: str = "") -> Column:
    """Integer with ',' thousands separators ('12,345')."""
    v = col_or_name(value)
    return F.concat(F.coalesce(F.format_number(v, 0), F.lit("nan")), F.lit(suffix))


def latest_review_key(date="review_date", seq="review_seq") -> Column:
    """Ordering key of reviews: undated first-class latest, then date, then entry order."""
    d = col_or_name(date)
    return F.struct(d.isNull().alias("undated"), d.alias("date"),
                    col_or_name(seq).alias("seq"))
