"""The whole reporting run: clean, persist, compute every report, write each one."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from libretto.operators.measures import sitting_outcomes
from libretto.operators.prepare import clean_session_dates, clean_wide_dates
from libretto.plans.reports import SITTING_REPORTS, STAR_REPORTS, WIDE_REPORTS
from libretto.sources.sinks import publish, publish_and_read
from libretto.sources.tables import load_star, load_wide

# Reports are independent Spark jobs; submitting a few at once lets small
# ones fill the cluster while large ones run.
CONCURRENT_REPORTS = 8


def run_exam_reports(spark: SparkSession, data_dir: str, output_root: str) -> DataFrame:
    """Clean both date columns, persist the cleaned tables, then compute the
    eighteen reports from them and publish each as its own table. Sign-ups are
    summed up once for all reports that need only the outcomes of each sitting.

    Every table is published as a new snapshot and committed only when
    complete, so a rerun after a failure replaces each output whole. The
    result lists each report with the row count read back from its table.
    """
    root = output_root.rstrip("/")
    star = load_star(spark, data_dir)
    sessions = publish_and_read(clean_session_dates(star.sessions), f"{root}/exam_sessions_clean")
    facts = publish_and_read(clean_wide_dates(load_wide(spark, data_dir)),
                             f"{root}/exam_facts_clean")
    star = star.with_sessions(sessions)
    # Opening a table checks all its files. Reports that start together would each do so.
    for table in star.FILES:
        getattr(star, table)
    outcomes = publish_and_read(sitting_outcomes(star.enrollments), f"{root}/sitting_outcomes")
    by_sitting = star.with_enrollments(outcomes)

    def run(item: tuple[str, object]) -> tuple[str, int]:
        name, report = item
        source = by_sitting if name in SITTING_REPORTS else star if name in STAR_REPORTS else facts
        path = publish(report(source), f"{root}/reports/{name}")
        return name, spark.read.parquet(path).count()

    work = list(STAR_REPORTS.items()) + list(WIDE_REPORTS.items())
    with ThreadPoolExecutor(max_workers=CONCURRENT_REPORTS) as pool:
        counts = list(pool.map(run, work))
    return spark.createDataFrame(counts, "report_name string, n_rows bigint")
