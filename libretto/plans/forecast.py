"""How many exam sign-ups to expect, from the same months of earlier years."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from libretto.operators.prepare import dated_sessions
from libretto.session import shared_dir
from libretto.sources.tables import StarTables

#: How many earlier years a forecast may look at.
YEARS = 5
RESULT = "program_id long, month date, actual_signups long, expected_signups double"


def _expected(month: str, years: int) -> str:
    """The median of a month's counts in so many years before it, or of those there are."""
    past = (f"array_sort(transform(filter(sequence(1, {years}), y -> {month} >= 12 * y), "
            f"y -> counts[{month} - 12 * y]))")
    middle = "(p[(size(p) - 1) div 2] + p[size(p) div 2]) / 2"
    return f"transform(array({past}), p -> if(size(p) = 0, 0D, {middle}))[0]"


def _best_years(series: DataFrame, start: int) -> int:
    """How many years would have given the best forecast of the year before month ``start``."""
    months = f"sequence({max(start - 12, 0)}, {start - 1})"
    errors = series.select(*[
        F.sum(F.expr(f"aggregate({months}, 0D, (e, m) -> e + pow({_expected('m', n)} - counts[m], 2))")).alias(str(n))
        for n in range(1, YEARS + 1)]).first()
    return min(range(1, YEARS + 1), key=lambda n: (errors[n - 1] or 0.0, n))


def signup_forecast(star: StarTables) -> DataFrame:
    """Sign-ups per program for the last twelve months, forecast and real, and the next twelve.

    A month is expected to bring the median of the same month in earlier years, which a
    single mass sitting doesn't move. How many years it takes is chosen by how well each
    number would have done in the year before. The forecast of the past year uses nothing
    recorded later. The calendar has a fixed length, so each program is one short row.
    """
    spark = star.enrollments.sparkSession
    shared_dir(spark)
    sittings = dated_sessions(star.sessions).select("session_id", "program_id",
                                                    F.trunc("exam_date", "month").alias("month"))
    monthly = (star.enrollments.groupBy("session_id").agg(F.count(F.lit(1)).alias("signups"))
               .join(sittings.where("month is not null"), "session_id")
               .groupBy("program_id", "month").agg(F.sum("signups").alias("signups")).checkpoint())
    first, last = monthly.agg(F.min("month"), F.max("month")).first()
    if first is None:
        return spark.createDataFrame([], RESULT)
    n = 12 * (last.year - first.year) + last.month - first.month + 1
    test = n - 12
    at = F.months_between("month", F.lit(first)).cast("int")
    series = (monthly.groupBy("program_id")
              .agg(F.map_from_entries(F.collect_list(F.struct(at, "signups"))).alias("seen"), F.min(at).alias("begin"))
              .where(F.col("begin") < test)
              .select("program_id", F.expr(f"transform(sequence(0, {n - 1}), m -> coalesce(seen[m], 0L))")
                      .alias("counts")))
    past, coming = (_best_years(series, start) if start > 0 else 1 for start in (test, n))
    return (series.withColumn("m", F.explode(F.sequence(F.lit(test), F.lit(n + 11))))
            .select("program_id", F.add_months(F.lit(first), F.col("m")).alias("month"),
                    F.expr(f"if(m < {n}, counts[m], null)").alias("actual_signups"),
                    F.expr(f"if(m < {n}, {_expected('m', past)}, {_expected('m', coming)})").alias("expected_signups")))
