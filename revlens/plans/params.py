"""Parameters the bundled queries run with; every operator also takes them as arguments."""

import datetime as dt

# Reporting date used wherever an analysis needs "today".
AS_OF = "2026-06-30"
# Date range of the bundled range report.
REPORT_FROM, REPORT_TO = "2026-04-01", "2026-06-30"
# Bundled filter: first quarter of 2026, store reviews, negative or neutral, 2+ stars.
FILTER_FROM, FILTER_TO = "2026-01-01", "2026-03-31"
FILTER_SOURCES = ["Google Play", "App Store"]
FILTER_SENTIMENTS = ["negative", "neutral"]
FILTER_MIN_RATING = 2
SEARCH_QUERY = "crash"
RECENT_DAYS = 30
# Labels given from this moment on measure the sentiment classifier; earlier ones train it.
HELD_OUT_FROM = dt.datetime(2026, 7, 22, tzinfo=dt.timezone.utc)
