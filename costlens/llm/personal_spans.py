"""Spans of e-mail addresses, IP addresses, card and phone numbers in a text.

Per kind, matches are the leftmost ones that don't overlap; one that fails its
check (parts of an address over 255, a wrong check digit, too few or too many
digits) is dropped and its characters are not tried again.  Positions are code
points, the end exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

# Possessive loops, and starts only where an earlier start would not have
# matched as well, keep the search linear in long runs.
_LOCAL = "A-Za-z0-9._%+-"
PATTERNS = {
    "email": rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){15,}+",  # shorter runs fail anyway
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_HINTS = {"email": "@", "ip": ".", "card": None, "phone": "+"}

SPAN = "struct<kind: string, start: int, end: int, value: string>"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _append_sums(totals: Column, first: Column) -> Column:
    """``first`` and its sums with the running total of ``totals``."""
    return F.aggregate(totals, F.array(first), lambda sums, n: F.concat(sums, F.array(F.element_at(sums, -1) + n)))


def running_sums(lengths: Column, block: int = 256) -> Column:
    """Sum of each element and all before it.

    Sums run within blocks and over the blocks, as appending to one array for
    every element would take quadratic time.
    """
    total = lambda part: F.aggregate(part, F.lit(0), lambda a, n: a + n)
    inner = lambda part, start: F.slice(_append_sums(part, start), F.lit(2), F.size(part))
    cut = lambda all_: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(all_) - 1) / block).cast("int")), lambda b: F.slice(all_, b * block + 1, F.lit(block)))
    sums = _with(_with(lengths, cut), lambda parts: F.flatten(F.zip_with(
        parts, F.slice(_append_sums(F.transform(parts, total), F.lit(0)), F.lit(1), F.size(parts)), inner)))
    return F.when(F.size(lengths) > 0, sums).otherwise(F.array().cast("array<int>"))


def matches(text: Column, pattern: Column, kind: Column) -> Column:
    """All matches of a pattern as ``(kind, start, end, value)``, in order.

    The text between matches gives their positions.
    """
    pairs = F.zip_with(F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, pattern, -1),
                       lambda value, gap: F.struct(value.alias("value"), (F.length(gap) + F.length(value)).alias("length")))
    found = lambda p: F.filter(p, lambda x: x["value"].isNotNull())  # the last gap has no match after it
    return _with(found(pairs), lambda p: F.zip_with(p, running_sums(F.transform(p, lambda x: x["length"])), lambda x, end: F.struct(
        kind.alias("kind"), (end - F.length(x["value"])).alias("start"), end.alias("end"), x["value"].alias("value"))))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _check_digit_fits(digits: Column) -> Column:
    """The Luhn sum: from the right, every second digit doubled, digits of ten and more added up."""
    places = F.split(F.reverse(digits), "")
    worth = F.transform(places, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        F.get(F.array(*[F.lit(x) for x in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)]), d.cast("int"))))
    return F.aggregate(worth, F.lit(0), lambda a, x: a + x) % 10 == 0


def _check(kind: str) -> Callable[[Column], Column]:
    return lambda span: _valid(kind, span["value"])


def _valid(kind: str, value: Column) -> Column:
    n = F.length(_digits(value))
    if kind == "ip":
        small = lambda part: (F.length(F.ltrim(part, F.lit("0"))) <= 3) & (
            F.coalesce(F.substring(F.ltrim(part, F.lit("0")), 1, 3).try_cast("int"), F.lit(0)) <= 255)
        return F.forall(F.split(value, r"\."), small)
    if kind == "card":
        return F.when(n.between(16, 19), _check_digit_fits(_digits(value))).otherwise(False)
    if kind == "phone":
        return n.between(8, 15)
    return F.lit(True)


def personal_spans(text: Column) -> Column:
    """Valid spans of every kind, by kind as listed and then by start."""
    none = F.array().cast(f"array<{SPAN}>")
    found = []
    for kind in KINDS:
        hint = F.contains(text, F.lit(_HINTS[kind])) if _HINTS[kind] else F.lit(True)
        spans = matches(text, F.lit(PATTERNS[kind]), F.lit(kind))
        if kind != "email":
            hint = hint & F.rlike(text, F.lit("[0-9]"))
        found.append(F.when(hint, F.filter(spans, _check(kind))).otherwise(none))
    return F.concat(*found)


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets.

    Where spans overlap, the first one's kind stands for what they cover.
    """
    placed = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    empty = F.array().cast("array<struct<start: int, end: int, kind: string>>")

    def join(done: Column, s: Column) -> Column:
        last = F.element_at(done, -1)
        grown = F.struct(last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"), last["kind"].alias("kind"))
        return F.when((F.size(done) > 0) & (s["start"] < F.get(done, F.size(done) - 1)["end"]),
                      F.concat(F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(0))), F.array(grown))).otherwise(F.concat(done, F.array(s)))

    merged = F.aggregate(placed, empty, join)
    cut = F.concat(merged, F.array(F.struct(F.length(text).alias("start"), F.length(text).alias("end"), F.lit(None).cast("string").alias("kind"))))
    before = F.concat(F.array(F.lit(0)), F.transform(merged, lambda s: s["end"]))
    parts = F.zip_with(cut, before, lambda s, at: F.concat(
        F.substring(text, at + 1, s["start"] - at), F.coalesce(F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")), F.lit(""))))
    return F.when(F.size(spans) == 0, text).otherwise(F.array_join(parts, ""))
