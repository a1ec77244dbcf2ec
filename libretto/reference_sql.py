"""All reference SQL by result name, gathered from the modules beside the code."""

from __future__ import annotations


def reference_sql() -> dict[str, str]:
    """Result name -> DuckDB SQL over the exam tables registered as views."""
    from libretto.operators import measures_sql
    from libretto.plans import analytics_sql, quality_sql, reports_sql, students_sql
    from libretto.streaming import registrations_sql

    merged: dict[str, str] = {}
    for module in (measures_sql, reports_sql, analytics_sql, quality_sql,
                   students_sql, registrations_sql):
        merged.update(module.REFERENCE_SQL)
    return merged
