"""libretto: exam-record analytics on Spark.

The library cleans university exam records (sittings, sign-ups, students,
programs and courses), builds the wide sign-up table and computes the
reporting suite over either the normalized star tables or the wide table.

Layout:

- ``sources``   reading tables with declared schemas, publishing outputs
- ``functions`` column expressions: date parsing, exact rounding, predicates
- ``operators`` reusable DataFrame steps: cleaning, joins, rankings, measures
- ``plans``     the reports and analyses, one function per result
- ``streaming`` continuously maintained tables over arriving registrations
- ``jobs``      one ``(spark, data_dir)`` entry point per result
"""

__version__ = "0.1.0"
