"""revlens: customer-review analytics as composable Spark DataFrame jobs.

Landed store payloads, CSV uploads and mailboxes are ingested into one review
table; reviews are cleaned, de-duplicated and labelled; and trends, spikes,
forecasts, ranked issues, segments, competitor comparisons, ROI estimates and
report tables are computed per app for any number of apps in one job.

Sub-packages:

* ``functions`` -- column expressions (text cleaning, keywords, sentiment rules,
  language rules, segments, rounding, dates).
* ``sources`` -- readers for landed tables and the review store, and sinks.
* ``operators`` -- ``DataFrame -> DataFrame`` operators.
* ``plans`` -- runnable queries and whole jobs over a folder of tables.
* ``streaming`` -- Structured Streaming versions of ingestion and daily alerts.
"""

__version__ = "0.1.0"
