"""splitscope: experiment and cohort analytics as lazy Spark DataFrame jobs.

The package turns the tables of an online shop that runs A/B experiments
(users, group assignments, transactions, click-stream events and a raw order
feed) into experiment statistics, cohort retention and revenue, funnels,
segment breakdowns, data-quality checks and rollout decisions.

Layout:

- ``sources``   declared table schemas, readers for the stored tables and the
                raw order feed, and sinks that write results.
- ``functions`` column-level helpers: rounding, normal and Student-t tails,
                sample-size algebra.
- ``operators`` DataFrame -> DataFrame building blocks (members, user metrics,
                tests, cohorts, funnels, segments, quality, decisions, loading).
- ``plans``     ready-to-run jobs of ``(spark, data_dir)`` that read the stored
                tables and compose operators.
- ``streaming`` Structured Streaming jobs that keep results current.
"""

__version__ = "0.1.0"
