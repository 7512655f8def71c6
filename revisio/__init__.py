"""revisio: forecast-revision and policy-shock event-study analytics on Spark.

The package turns raw announcement, term-structure, monthly macro, daily rate-feed, staff
forecast, survey, consensus-export and text-review tables into the cleaned tables, factors,
revision statistics, local-projection responses and review reports a research team publishes.
Every job is a lazy DataFrame plan keyed by entity columns (``area``, ``respondent_id``,
``run_id``), so many economies or a large panel run at once.

Layout:

- ``functions``: column expressions (cleaning, dates, vectors).
- ``sources``: table loading, landed feed parsing and JSON snapshot sinks.
- ``operators``: reusable DataFrame operators (dedupe, roll-ups, lags, factors, regression, diffs).
- ``plans``: the named jobs, each a function of ``(spark, base_dir)``.
- ``streaming``: incremental and streaming versions of the jobs that keep state.
"""

__version__ = "0.1.0"
