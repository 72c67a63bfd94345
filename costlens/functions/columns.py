"""Column expressions shared by the reports.

All of these are built-in Spark expressions (no Python UDFs), so they stay
inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = dt.timezone.utc


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def over_known(aggregate: str, name: str) -> Column:
    """``sum`` or ``max`` of a column over the rows that have a value in it.

    The result is that of the plain aggregate, which skips NULL too but writes
    its running decimal anew for every row.  That is most of the work where few
    rows have a value, as on a calendar filled with days without facts.
    """
    return F.expr(f"{aggregate}(`{name}`) FILTER (WHERE `{name}` IS NOT NULL)")


def email_domain(email) -> Column:
    """Text after the first ``@`` exactly as stored (case and spaces kept).

    An address without ``@`` (or NULL) has no domain, so it can never make a
    customer external.  ``regexp_extract`` would return ``''`` instead, which
    would wrongly pass as a non-house domain.
    """
    e = col(email)
    pos = F.instr(e, "@")
    return F.when(pos > 0, e.substr(pos + 1, F.length(e) + 1))


def unknown_if_null(c, label: str = "unknown") -> Column:
    return F.coalesce(col(c), F.lit(label))


def blank(c) -> Column:
    """NULL or the empty string (white space is not blank)."""
    x = col(c)
    return x.isNull() | (x == F.lit(""))


def ts_lit(value: dt.datetime) -> Column:
    """Timestamp literal for an instant, independent of the session zone."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=UTC)
    text = value.astimezone(UTC).strftime("%Y-%m-%d %H:%M:%S.%f") + "+00:00"
    return F.lit(text).cast("timestamp")


def date_lit(value: dt.date) -> Column:
    return F.lit(value.isoformat()).cast("date")


def json_text_key(json_col, key: str) -> Column:
    """Text of a top-level JSON key (``json ->> key``); NULL when absent."""
    return F.get_json_object(col(json_col), f"$.{key}")


def canonical_json(json_col) -> Column:
    """Canonical JSON text: key order and white space no longer matter.

    Two texts that hold the same JSON value map to the same string, so the
    result can serve as a grouping key (a VARIANT column cannot).
    """
    return F.to_json(F.try_parse_json(col(json_col)))


def is_json_array(json_col) -> Column:
    return F.json_array_length(col(json_col)).isNotNull()


def json_array_has_object_key(json_col, key: str) -> Column:
    """True when the text is a JSON array with an object element holding ``key``.

    A key whose value is JSON ``null`` still counts as present, which is why
    the keys are listed rather than the value extracted.
    """
    elements = F.from_json(col(json_col), "array<string>")
    found = F.exists(
        elements, lambda e: F.coalesce(F.array_contains(F.json_object_keys(e), key), F.lit(False))
    )
    return is_json_array(json_col) & F.coalesce(found, F.lit(False))


def is_empty_json_object(json_col) -> Column:
    return canonical_json(json_col) == F.lit("{}")


def cents(c) -> Column:
    """Round half away from zero to two places, as stored in staging tables."""
    return col(c).cast("decimal(33,2)")


def month_label(date_col) -> Column:
    return F.date_format(col(date_col), "yyyy-MM")


def days_in_month(date_col) -> Column:
    return F.dayofmonth(F.last_day(col(date_col)))


def to_money(c) -> Column:
    """Narrow a decimal sum back to (24,9) before division so the quotient
    keeps 17 decimal places instead of Spark's 6-7 for wide operands."""
    return col(c).cast("decimal(24,9)")
