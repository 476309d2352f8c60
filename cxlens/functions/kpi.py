"""KPI building blocks as Spark Column expressions.

Each KPI is defined once as additive integer parts plus a final ratio, so partial aggregates
can be combined map-side, across facts and across grains:

* NPS  = 100 x (promoters - detractors) / answers. A promoter scores >= 9, a detractor < 7;
  a NULL score counts as a detractor (it falls to the last branch of the classification).
* CSAT = 100 x mean(non-NULL score) / 5, i.e. 20 x sum / count. It runs from 20 to 100 and
  is not a top-two-box share.
* FCR  = 100 x contacts resolved on first contact / contacts; NULL flags stay in the
  denominator.

Rounded outputs use ``round_ratio``: exact integer arithmetic, halves away from zero, so the
result never depends on how a double happens to land near a tie.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

PROMOTER, PASSIVE, DETRACTOR = "promoter", "passive", "detractor"


def classify_nps(score: Column) -> Column:
    """'promoter' for score >= 9, 'passive' for >= 7, 'detractor' otherwise (NULL included)."""
    return (
        F.when(score >= 9, F.lit(PROMOTER))
        .when(score >= 7, F.lit(PASSIVE))
        .otherwise(F.lit(DETRACTOR))
    )


def is_promoter(score: Column) -> Column:
    return F.coalesce(score >= 9, F.lit(False))


def is_detractor(score: Column) -> Column:
    return F.coalesce(score < 7, F.lit(True))


def nps_parts(score: Column | None = None, prefix: str = "") -> list[Column]:
    """Aggregates ``answers``, ``promoters``, ``detractors`` of a group of NPS rows."""
    score = F.col("nps_score") if score is None else score
    return [
        F.count(F.lit(1)).alias(f"{prefix}answers"),
        F.count_if(is_promoter(score)).alias(f"{prefix}promoters"),
        F.count_if(is_detractor(score)).alias(f"{prefix}detractors"),
    ]


def csat_parts(score: Column | None = None, prefix: str = "") -> list[Column]:
    """Aggregates ``csat_rows``, ``csat_sum``, ``csat_n`` (non-NULL scores) of CSAT rows."""
    score = F.col("csat_score") if score is None else score
    return [
        F.count(F.lit(1)).alias(f"{prefix}csat_rows"),
        F.sum(score.cast("long")).alias(f"{prefix}csat_sum"),
        F.count(score).alias(f"{prefix}csat_n"),
    ]


def fcr_parts(flag: Column | None = None, prefix: str = "") -> list[Column]:
    """Aggregates ``contacts``, ``resolved``, ``flags`` (non-NULL flags) of contact rows."""
    flag = F.col("resolved_first") if flag is None else flag
    return [
        F.count(F.lit(1)).alias(f"{prefix}contacts"),
        F.count_if(flag).alias(f"{prefix}resolved"),
        F.count(flag).alias(f"{prefix}flags"),
    ]


def sum_parts(names: list[str]) -> list[Column]:
    """Re-aggregate additive parts (sum of NULL-only input stays NULL)."""
    return [F.sum(n).alias(n) for n in names]


def pct(num: Column, den: Column) -> Column:
    """100 x num / den as a double; NULL when den is 0 or NULL."""
    return F.try_divide(num.cast("double") * F.lit(100.0), den.cast("double"))


def nps_value(promoters: Column, detractors: Column, answers: Column) -> Column:
    """Unrounded NPS from its parts; 0 for rows without hits, NULL for no rows."""
    return pct(promoters - detractors, answers)


def csat_value(total: Column, n: Column) -> Column:
    """Unrounded CSAT percent = 100 x (total / n) / 5; NULL without scores."""
    return F.try_divide(total.cast("double") * F.lit(20.0), n.cast("double"))


def mean(total: Column, n: Column) -> Column:
    return F.try_divide(total.cast("double"), n.cast("double"))


def round_units(num: Column, den: Column, scale: int) -> Column:
    """Exact num/den scaled by 10^scale and rounded half away from zero, as a bigint.

    Integer inputs only; NULL when den is 0 or NULL. Operands are widened to decimal(38,0) so
    products stay exact, and SQL ``div`` gives the exact integral quotient:
    units = sign(num) x ((2 x |num| x 10^scale + den) div (2 x den)).
    """
    p = 10 ** scale
    n = num.cast("decimal(38,0)")
    d = F.when(den != 0, den).cast("decimal(38,0)")
    twice = F.abs(n) * F.lit(2 * p).cast("decimal(38,0)") + d
    q = F.call_function("div", twice, d * F.lit(2).cast("decimal(38,0)"))
    return F.signum(n).cast("long") * q


def round_ratio(num: Column, den: Column, scale: int) -> Column:
    """num/den rounded half away from zero to ``scale`` decimals, as a double."""
    return round_units(num, den, scale).cast("double") / F.lit(float(10 ** scale))


def units_to_value(units: Column, scale: int) -> Column:
    return units.cast("double") / F.lit(float(10 ** scale))


def ts_literal(value: str | datetime) -> Column:
    """A TIMESTAMP_NTZ literal, independent of the session time zone."""
    text = value if isinstance(value, str) else value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(text).cast("timestamp_ntz")


def parse_clock(value: str | datetime) -> datetime:
    if isinstance(value, datetime):
        return value
    return datetime.fromisoformat(value)


def parse_day(value: str | date) -> date:
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    return date.fromisoformat(value)


def add_months(ts: datetime, months: int) -> datetime:
    """Calendar month shift keeping the time of day; the day is clamped to the month's end."""
    idx = ts.year * 12 + ts.month - 1 + months
    year, month = divmod(idx, 12)
    month += 1
    last = (date(year + (month == 12), month % 12 + 1, 1) - timedelta(days=1)).day
    return ts.replace(year=year, month=month, day=min(ts.day, last))


def first_day_on_or_after(ts: datetime) -> date:
    """Earliest date whose midnight is at or after ``ts``."""
    d = ts.date()
    return d if ts == datetime(d.year, d.month, d.day) else d + timedelta(days=1)


def date_key(d: date) -> int:
    """The yyyyMMdd integer key of a day."""
    return d.year * 10000 + d.month * 100 + d.day


def date_key_of(ts: Column) -> Column:
    """yyyyMMdd key of a date or timestamp column, as a bigint."""
    return (F.year(ts) * 10000 + F.month(ts) * 100 + F.dayofmonth(ts)).cast("long")


def month_index(year: Column, month: Column) -> Column:
    """Months since year 0, so consecutive months differ by one across years."""
    return year * 12 + month - 1



def sorted_by(*cols):
    """Ordering for a result whose size is bounded by its keys (months, channels, reasons).

    Returns a transform for ``DataFrame.transform``: one exchange into a single partition and a
    local sort, with no sampling pass, which a range-partitioned global sort would need. Results
    that grow with the data use ``orderBy`` instead.
    """
    def order(df):
        return df.repartition(1).sortWithinPartitions(*cols)
    return order


def pick_per_group(df, keys: list[str], order: list[str], latest: bool = True):
    """One whole row per group of ``keys``: the row with the greatest (or least) ``order`` values.

    Ordering compares ``order`` left to right, NULL below any value; remaining columns break
    exact ties so the pick is deterministic. It is a grouped max (or min) over the row packed as
    a struct, not a ranking window: the aggregate is combined map-side, so a group holding a
    third of all rows reaches the shuffle as one row per task instead of being sorted whole in
    one task. NULL key values form one group.
    """
    rest = [c for c in df.columns if c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    best = F.max(packed) if latest else F.min(packed)
    picked = df.groupBy(*[F.col(k) for k in keys]).agg(best.alias("_row"))
    return picked.select(*[F.col(f"_row.{c}").alias(c) for c in df.columns])
