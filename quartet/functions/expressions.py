"""Column expressions shared by the jobs.

All of these are built from Spark's own functions, so they stay inside whole-stage
code generation; none of them needs a Python worker.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
LOCAL_ZONE = "Europe/Berlin"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def from_epoch_ms(c: str | Column) -> Column:
    """Epoch milliseconds to a UTC wall time, independent of the session time zone."""
    return F.timestamp_add("MILLISECOND", col_(c).cast("long"), F.expr(EPOCH_NTZ))


def to_local(ts: str | Column, zone: str = LOCAL_ZONE) -> Column:
    """A UTC wall time (TIMESTAMP_NTZ) as wall time in ``zone``.

    Two UTC hours map to the same local hour when clocks fall back, and one local
    hour never occurs when they spring forward.
    """
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), col_(ts))


def null_safe_sum(cols: list[str | Column]) -> Column:
    """Row sum with null counted as 0 (never null)."""
    return reduce(lambda a, b: a + b, [F.coalesce(col_(c), F.lit(0.0)) for c in cols])


def safe_ratio(a: str | Column, b: str | Column) -> Column:
    """a / b, null when b is 0 or null."""
    return F.when(col_(b) != 0, col_(a) / col_(b))


def round_half_even(x: str | Column, digits: int) -> Column:
    """Scale, round half to even, unscale: 1.015 at 2 places gives 1.01.

    Spark's ``round`` and ``bround`` work on the decimal value and give 1.02; this
    follows the binary double the way array libraries do.
    """
    scale = float(10 ** digits)
    return F.rint(col_(x) * F.lit(scale)) / F.lit(scale)


def clip(x: str | Column, lo: Column, hi: Column) -> Column:
    """Bound x to [lo, hi]; null stays null."""
    x = col_(x)
    return F.when(x < lo, lo).when(x > hi, hi).otherwise(x)


def season(d: str | Column) -> Column:
    """Meteorological season of a date: December to February is Winter."""
    m = F.month(col_(d))
    return (F.when(m.isin(12, 1, 2), "Winter")
            .when(m.isin(3, 4, 5), "Spring")
            .when(m.isin(6, 7, 8), "Summer")
            .otherwise("Autumn"))


def leading_int(s: str | Column) -> Column:
    """The leading run of digits of a text as an integer ('93 min' -> 93), else null."""
    digits = F.regexp_extract(col_(s), r"^(\d+)", 1)
    return F.when(digits != "", digits.try_cast("long"))


def parse_long_date(s: str | Column) -> Column:
    """'September 9, 2021' (any case, one- or two-digit day, padded) to a date, else null."""
    t = F.trim(col_(s))
    ok = t.rlike(r"^[A-Za-z]+ \d{1,2}, \d{4}$")
    return F.when(ok, F.try_to_date(t, "MMMM d, yyyy"))


def years_before(as_of: str, years: int) -> Column:
    """The date ``years`` before ``as_of`` (29 February clamps to the 28th)."""
    return F.add_months(F.to_date(F.lit(as_of)), -12 * years)


def parse_measurement_time(s: str | Column) -> Column:
    """Trimmed 'YYYY-MM-DD HH:MM:SS' (space or T) to a timestamp; anything else null."""
    t = F.trim(col_(s))
    ok = t.rlike(r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$")
    return F.when(ok, F.regexp_replace(t, "T", " ").try_cast("timestamp_ntz"))


def nan_to_null(c: str | Column) -> Column:
    x = col_(c)
    return F.when(~F.isnan(x), x)


def split_int_list(s: str | Column) -> Column:
    """'4,2', '4, 2' or '[4, 2]' to [4, 2]; null when null or not a list of 32-bit integers."""
    t = F.trim(col_(s))
    body = F.regexp_replace(t, r"^\[(.*)\]$", "$1")
    ok = body.rlike(r"^\s*[+-]?\d+\s*(,\s*[+-]?\d+\s*)*$")
    numbers = F.transform(F.split(body, ","), lambda x: F.trim(x).try_cast("int"))
    return F.when(ok & F.forall(numbers, lambda n: n.isNotNull()), numbers)


def split_list(s: str | Column) -> Column:
    """A comma list of names, each part trimmed, empty parts dropped."""
    return F.filter(F.transform(F.split(col_(s), ","), lambda x: F.trim(x)),
                    lambda x: x != "")


def is_valid_ranking(ranking: str | Column, m: str | Column) -> Column:
    """True when the ranking holds each of 1..m exactly once and nothing else."""
    r, m = col_(ranking), col_(m)
    return F.coalesce(
        (F.size(r) == m) & (m >= 1) & (F.array_sort(r) == F.sequence(F.lit(1), m)),
        F.lit(False))


def invert_ranking(ranking: str | Column, m: str | Column | int | None = None) -> Column:
    """Order form (candidate at each position) to rank form (position of each candidate).

    ``ranks[c]`` is the 1-based position of candidate c, null when c is absent.
    """
    r = col_(ranking)
    size = F.size(r) if m is None else (F.lit(m) if isinstance(m, int) else col_(m))
    return F.transform(
        F.sequence(F.lit(1), size),
        lambda c: F.when(F.array_position(r, c) > 0, F.array_position(r, c).cast("int")))


def scores_to_order(scores: str | Column, candidates: str | Column) -> Column:
    """Candidates listed by falling score; ties go to the smaller candidate id.

    ``scores`` is an array aligned with ``candidates``; candidates with a null score
    (not seen in training) come last, by id.
    """
    pairs = F.arrays_zip(col_(scores).alias("s"), col_(candidates).alias("c"))
    keyed = F.transform(
        pairs,
        lambda p: F.struct(
            F.when(p["s"].isNull(), 1).otherwise(0).alias("missing"),
            (-F.coalesce(p["s"], F.lit(0.0))).alias("neg"),
            p["c"].alias("c")))
    return F.transform(F.array_sort(keyed), lambda p: p["c"])


def average_rank(values: str | Column) -> Column:
    """Rank each entry among its array ascending, 1-based; ties share the mean rank."""
    v = col_(values)
    return F.transform(
        v,
        lambda x: (F.size(F.filter(v, lambda y: y < x))
                   + (F.size(F.filter(v, lambda y: y == x)) + 1) / 2.0).cast("double"))


def position_accuracy(truth: str | Column, predicted: str | Column) -> Column:
    """100 x share of positions where both arrays hold the same value."""
    t, p = col_(truth), col_(predicted)
    same = F.zip_with(t, p, lambda a, b: F.when(a == b, 1).otherwise(0))
    return F.aggregate(same, F.lit(0), lambda acc, x: acc + x) * 100.0 / F.size(t)
