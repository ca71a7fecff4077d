"""Expected-result SQL for DuckDB that states what several store queries return.

Each constant is written against views named after the tables
(``stored_reviews``, ``model_outputs``); the tests run them in DuckDB and
compare with the Spark results of the query of the same name.
"""

RATING_SENTIMENT_SQL = """
SELECT id,
       CASE WHEN rating >= 4 THEN 'positive' WHEN rating = 3 THEN 'neutral' ELSE 'negative' END AS sentiment_label,
       CASE WHEN rating >= 4 THEN 0.85 WHEN rating = 3 THEN 0.70 ELSE 0.85 END::DOUBLE AS sentiment_score,
       'rating' AS sentiment_method
FROM stored_reviews
"""

SEGMENT_REVIEWS_SQL = """
SELECT id,
       CASE WHEN rating = 5 THEN 'Champions'
            WHEN rating = 1 THEN 'Churned Users'
            WHEN rating = 4 AND sentiment_label = 'positive' THEN 'Loyal Advocates'
            WHEN rating = 2 AND sentiment_label = 'negative' THEN 'At-Risk Users'
            ELSE 'Neutral Users' END AS segment
FROM stored_reviews
"""

SENTIMENT_DISTRIBUTION_SQL = """
SELECT app_id, sentiment_label, count(*)::BIGINT AS reviews FROM stored_reviews GROUP BY ALL
"""

RATING_DISTRIBUTION_SQL = """
SELECT app_id, rating, count(*)::BIGINT AS reviews FROM stored_reviews GROUP BY ALL
"""

SOURCE_SENTIMENT_SQL = """
SELECT app_id, source, sentiment_label, count(*)::BIGINT AS reviews FROM stored_reviews GROUP BY ALL
"""

STORE_STATS_SQL = """
SELECT 'total' AS kind, NULL::VARCHAR AS value, count(*)::BIGINT AS reviews FROM stored_reviews
UNION ALL
SELECT 'source', source, count(*)::BIGINT FROM stored_reviews GROUP BY source
UNION ALL
SELECT 'sentiment', sentiment_label, count(*)::BIGINT FROM stored_reviews GROUP BY sentiment_label
"""

DAILY_SENTIMENT_SQL = """
WITH d AS (
  SELECT app_id, date,
         avg(CASE sentiment_label WHEN 'positive' THEN 1.0 WHEN 'negative' THEN -1.0 ELSE 0.0 END) AS avg_sentiment,
         avg(rating::DOUBLE) AS avg_rating,
         count(*)::BIGINT AS review_count,
         count(*) FILTER (WHERE sentiment_label = 'positive')::BIGINT AS positive_count,
         count(*) FILTER (WHERE sentiment_label = 'negative')::BIGINT AS negative_count,
         count(*) FILTER (WHERE sentiment_label = 'neutral')::BIGINT AS neutral_count
  FROM stored_reviews GROUP BY app_id, date)
SELECT *, avg(avg_sentiment) OVER (PARTITION BY app_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
          AS rolling_sentiment
FROM d
"""

RECENT_DAILY_SENTIMENT_SQL = DAILY_SENTIMENT_SQL.replace(
    "FROM stored_reviews GROUP BY app_id, date",
    "FROM stored_reviews WHERE date >= DATE '2026-06-30' - INTERVAL 30 DAY GROUP BY app_id, date",
)

WEEKLY_BREAKDOWN_SQL = """
WITH w AS (
  SELECT app_id,
         strftime(date_trunc('week', date), '%Y-%m-%d') || '/' ||
         strftime(date_trunc('week', date) + INTERVAL 6 DAY, '%Y-%m-%d') AS week,
         rating, sentiment_label
  FROM stored_reviews)
SELECT app_id, week, count(*)::BIGINT AS total, round(avg(rating::DOUBLE), 2) AS avg_rating,
       count(*) FILTER (WHERE sentiment_label = 'positive')::BIGINT AS positive,
       count(*) FILTER (WHERE sentiment_label = 'negative')::BIGINT AS negative,
       round(100.0 * count(*) FILTER (WHERE sentiment_label = 'positive') / count(*), 1) AS pos_pct,
       round(100.0 * count(*) FILTER (WHERE sentiment_label = 'negative') / count(*), 1) AS neg_pct
FROM w GROUP BY app_id, week
"""

SENTIMENT_SUMMARY_SQL = """
SELECT app_id, count(*)::BIGINT AS total,
       count(*) FILTER (WHERE sentiment_label = 'positive')::BIGINT AS positive,
       count(*) FILTER (WHERE sentiment_label = 'neutral')::BIGINT AS neutral,
       count(*) FILTER (WHERE sentiment_label = 'negative')::BIGINT AS negative,
       round(100.0 * count(*) FILTER (WHERE sentiment_label = 'positive') / count(*), 1) AS positive_pct,
       round(100.0 * count(*) FILTER (WHERE sentiment_label = 'neutral') / count(*), 1) AS neutral_pct,
       round(100.0 * count(*) FILTER (WHERE sentiment_label = 'negative') / count(*), 1) AS negative_pct,
       round(avg(rating::DOUBLE), 2) AS avg_rating,
       array_to_string(list_sort(list_distinct(list(source))), '|') AS sources,
       count(DISTINCT source)::INTEGER AS source_count,
       min(date) AS first_date, max(date) AS last_date
FROM stored_reviews GROUP BY app_id
"""

FILTER_REVIEWS_SQL = """
SELECT id, review_id, app_id, source, date, rating, sentiment_label FROM stored_reviews
WHERE date BETWEEN DATE '2026-01-01' AND DATE '2026-03-31'
  AND source IN ('Google Play', 'App Store')
  AND sentiment_label IN ('negative', 'neutral')
  AND rating >= 2
"""

SEARCH_REVIEWS_SQL = """
SELECT id, review_id, app_id, date, text FROM stored_reviews WHERE instr(lower(text), 'crash') > 0
"""

RECENT_REVIEWS_SQL = """
SELECT * FROM (
  SELECT app_id, row_number() OVER (PARTITION BY app_id ORDER BY date DESC, id DESC)::INTEGER AS position,
         id, date, source, rating, sentiment_label, text
  FROM stored_reviews) WHERE position <= 5
"""

BROWSE_REVIEWS_SQL = """
SELECT * FROM (
  SELECT app_id,
         row_number() OVER (PARTITION BY app_id ORDER BY sentiment_score DESC NULLS LAST, id)::INTEGER AS position,
         id, date, rating, sentiment_label, sentiment_score, text
  FROM stored_reviews) WHERE position <= 500
"""

LIST_REVIEWS_SQL = """
SELECT row_number() OVER (ORDER BY date DESC, id DESC)::INTEGER AS position,
       id, review_id, app_id, date, rating, text, sentiment_label
FROM stored_reviews
WHERE source = 'Google Play' AND sentiment_label = 'negative' AND rating >= 1
ORDER BY date DESC, id DESC LIMIT 500
"""

SEGMENT_SAMPLES_SQL = """
WITH s AS (
  SELECT *, CASE WHEN rating = 5 THEN 'Champions' WHEN rating = 1 THEN 'Churned Users'
                 WHEN rating = 4 AND sentiment_label = 'positive' THEN 'Loyal Advocates'
                 WHEN rating = 2 AND sentiment_label = 'negative' THEN 'At-Risk Users'
                 ELSE 'Neutral Users' END AS segment
  FROM stored_reviews)
SELECT * FROM (
  SELECT app_id, segment, row_number() OVER (PARTITION BY app_id, segment ORDER BY id)::INTEGER AS sample_no,
         id, text, rating, date, source
  FROM s) WHERE sample_no <= 3
"""

DEDUPE_REVIEWS_SQL = """
SELECT id, review_id, app_id, source, date, text FROM (
  SELECT *, row_number() OVER (PARTITION BY app_id, text ORDER BY id) AS rn FROM stored_reviews) WHERE rn = 1
"""

NORMALIZE_SENTIMENT_LABELS_SQL = """
SELECT review_id, model, scored_at,
       CASE WHEN label IS NULL OR score IS NULL THEN 'neutral'
            WHEN upper(label) IN ('POSITIVE', 'LABEL_2') THEN 'positive'
            WHEN upper(label) IN ('NEGATIVE', 'LABEL_0') THEN 'negative'
            ELSE 'neutral' END AS sentiment_label,
       CASE WHEN label IS NULL OR score IS NULL THEN 0.5 ELSE round(score, 3) END AS sentiment_score,
       CASE WHEN label IS NULL OR score IS NULL THEN 'error' ELSE 'model' END AS sentiment_method
FROM model_outputs
"""

NEGATIVE_SPIKES_SQL = """
WITH d AS (
  SELECT app_id, date, count(*) FILTER (WHERE sentiment_label = 'negative')::BIGINT AS negative_count
  FROM stored_reviews GROUP BY app_id, date),
s AS (
  SELECT *, count(*) OVER (PARTITION BY app_id) AS n, avg(negative_count) OVER (PARTITION BY app_id) AS m,
         stddev_samp(negative_count) OVER (PARTITION BY app_id) AS sd
  FROM d)
SELECT app_id, date, negative_count, round((negative_count - m) / sd, 2) AS z_score
FROM s WHERE n >= 7 AND sd > 0 AND negative_count > m + 2.0 * sd
"""

REVIEW_BY_ID_SQL = """
SELECT id AS ingest_seq, review_id, app_id, source, date, rating, text, sentiment_label, sentiment_score
FROM stored_reviews WHERE review_id IN (SELECT review_id FROM model_outputs)
"""

_DAILY_MEANS = """
WITH d AS (
  SELECT app_id, date,
         avg(CASE sentiment_label WHEN 'positive' THEN 1.0 WHEN 'negative' THEN -1.0 ELSE 0.0 END) AS s,
         count(*) FILTER (WHERE sentiment_label = 'negative') AS negative_count
  FROM stored_reviews GROUP BY app_id, date),
r AS (
  SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY date) AS i,
         row_number() OVER (PARTITION BY app_id ORDER BY date DESC) AS back,
         count(*) OVER (PARTITION BY app_id) AS n,
         avg(negative_count) OVER (PARTITION BY app_id) AS mean_negative
  FROM d)
"""

PERIOD_TREND_SQL = _DAILY_MEANS + """,
h AS (
  SELECT app_id, any_value(n) AS n, greatest(1, any_value(n) // 2) AS h,
         avg(s) FILTER (WHERE i <= greatest(1, n // 2)) AS prev_mean,
         avg(s) FILTER (WHERE i > n - greatest(1, n // 2)) AS last_mean
  FROM r GROUP BY app_id),
c AS (
  SELECT *, (last_mean - prev_mean) / greatest(abs(prev_mean), 1e-9) * 100 AS raw,
         CASE WHEN n >= 14 THEN 'week' ELSE h || '-day period' END AS period
  FROM h)
SELECT app_id, n::BIGINT AS days,
       CASE WHEN n >= 2 THEN prev_mean END AS prev_mean,
       CASE WHEN n >= 2 THEN last_mean END AS last_mean,
       CASE WHEN n >= 2 THEN round(raw, 2) ELSE 0.0 END AS change,
       CASE WHEN n < 2 THEN 'stable' WHEN raw > 10 THEN 'improving' WHEN raw < -10 THEN 'declining'
            ELSE 'stable' END AS direction,
       CASE WHEN n < 2 THEN 'Need more data for trend comparison'
            WHEN raw > 10 THEN 'Sentiment improving by ' || printf('%.1f', round(abs(raw), 1)) || '% vs previous ' || period
            WHEN raw < -10 THEN 'Sentiment declining by ' || printf('%.1f', round(abs(raw), 1)) || '% vs previous ' || period
            ELSE 'Sentiment stable (+-' || printf('%.1f', round(abs(raw), 1)) || '% vs previous ' || period || ')'
       END AS message
FROM c
"""

SENTIMENT_ALERTS_SQL = _DAILY_MEANS + """,
m AS (SELECT app_id, avg(s) FILTER (WHERE back <= 3) AS m FROM r GROUP BY app_id)
SELECT app_id, 'sentiment' AS kind,
       CASE WHEN m < -0.3 THEN 'CRITICAL' ELSE 'WARNING' END AS level,
       CASE WHEN m < -0.3
            THEN 'Sentiment critically low (' || printf('%.2f', round(m, 2)) || ') over last 3 days. Immediate review needed.'
            ELSE 'Sentiment negative (' || printf('%.2f', round(m, 2)) || ') over last 3 days. Monitor closely.'
       END AS message,
       round(m, 3) AS value
FROM m WHERE m < 0
UNION ALL
SELECT app_id, 'spike', 'WARNING',
       'Negative review spike detected on ' || count(*) || ' day(s). Check Issues tab.',
       max(negative_count)::DOUBLE
FROM r WHERE negative_count > mean_negative * 2 GROUP BY app_id
"""

SEGMENT_SUMMARY_SQL = """
WITH s AS (
  SELECT app_id, rating,
         CASE WHEN rating = 5 THEN 'Champions' WHEN rating = 1 THEN 'Churned Users'
              WHEN rating = 4 AND sentiment_label = 'positive' THEN 'Loyal Advocates'
              WHEN rating = 2 AND sentiment_label = 'negative' THEN 'At-Risk Users'
              ELSE 'Neutral Users' END AS segment
  FROM stored_reviews),
g AS (SELECT app_id, segment, count(*) AS reviews, avg(rating::DOUBLE) AS a FROM s GROUP BY app_id, segment)
SELECT app_id, segment, reviews::BIGINT AS reviews,
       round(100.0 * reviews / sum(reviews) OVER (PARTITION BY app_id), 1) AS pct,
       round(a, 2) AS avg_rating,
       CASE segment
         WHEN 'Champions' THEN 'Ask for App Store reviews. Offer beta access. They are your best advocates.'
         WHEN 'Loyal Advocates' THEN 'Send thank-you messages. Offer loyalty rewards.'
         WHEN 'Neutral Users' THEN 'Survey them. Find what would make them love the app.'
         WHEN 'At-Risk Users' THEN 'Proactive outreach. Offer support. Address their complaint.'
         ELSE 'Win-back campaign. Fix their reported issue. Direct support contact.' END AS action
FROM g
"""

INGEST_PLAY_REVIEWS_SQL = """
SELECT reviewId AS review_id, app_id, 'Google Play' AS source,
       coalesce(CAST(timezone('UTC', "at") AS DATE), DATE '2026-06-30') AS date,
       coalesce(score, 3) AS rating, coalesce(content, '') AS text, coalesce(thumbsUpCount, 0) AS thumbs_up,
       fetch_id, position, fetched_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY reviewId
                               ORDER BY "at" DESC NULLS LAST, fetched_at DESC, fetch_id, position) AS rn
  FROM play_records WHERE reviewId IS NOT NULL)
WHERE rn = 1
"""

_WS = r"\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}"
_CLEAN = (
    "trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(coalesce(text, ''), "
    "'<[^>]+>', ' ', 'g'), "
    f"'(?:http|www)[^{_WS}]+', '', 'g'), "
    f"'[^\\p{{L}}\\p{{N}}_{_WS}.,!?''-]', ' ', 'g'), "
    f"'[{_WS}]+', ' ', 'g'))"
)

CLEAN_REVIEW_TEXT_SQL = f"SELECT id, {_CLEAN} AS clean_text FROM stored_reviews"

KEYWORDS_SIMPLE_SQL = """
SELECT id, list_filter(regexp_extract_all(lower(text), '[\\p{L}\\p{N}_]+'),
                       lambda w: regexp_full_match(w, '[a-z]{4,}') AND NOT list_contains(
                         ['this', 'that', 'with', 'have', 'from', 'they', 'will', 'been', 'were', 'when', 'what',
                          'your', 'more', 'some', 'than', 'just', 'also', 'very', 'there', 'their', 'which',
                          'about', 'would', 'could', 'should', 'after'], w))[1:5] AS keywords
FROM stored_reviews
"""

KEYWORDS_LEADING_SQL = f"""
SELECT id, regexp_extract_all(lower(coalesce(text, '')), '[^{_WS}]+')[1:4] AS keywords FROM stored_reviews
"""

TERM_FREQUENCIES_SQL = """
WITH w AS (
  SELECT app_id, unnest(list_filter(regexp_extract_all(lower(text), '[\\p{L}\\p{N}]+'),
         lambda t: length(t) >= 2 AND NOT list_contains(
           ['the', 'and', 'is', 'it', 'this', 'that', 'with', 'have', 'from', 'they', 'will', 'been', 'were',
            'when', 'what', 'your', 'more', 'some', 'app', 'just'], t))) AS word
  FROM stored_reviews WHERE sentiment_label = 'negative'),
c AS (SELECT app_id, word, count(*)::BIGINT AS occurrences FROM w GROUP BY app_id, word)
SELECT * FROM (
  SELECT app_id, word, occurrences,
         row_number() OVER (PARTITION BY app_id ORDER BY occurrences DESC, word COLLATE "binary")::INTEGER AS rank
  FROM c) WHERE rank <= 100
"""

_ISSUE_CANDIDATES = f"""
neg AS (
  SELECT app_id, id, date, sentiment_score, {_CLEAN} AS ct FROM stored_reviews WHERE sentiment_label = 'negative'),
words AS (SELECT app_id, id, regexp_extract_all(lower(ct), '[\\p{{L}}\\p{{N}}_]+') AS ws FROM neg),
kw AS (
  SELECT app_id, id,
         list_filter(ws, lambda w: regexp_full_match(w, '[a-z]{{4,}}') AND NOT list_contains(
           ['this', 'that', 'with', 'have', 'from', 'they', 'will', 'been', 'were', 'when', 'what', 'your', 'more',
            'some', 'than', 'just', 'also', 'very', 'there', 'their', 'which', 'about', 'would', 'could', 'should',
            'after'], w))[1:5] AS k,
         list_filter(ws, lambda w: regexp_full_match(w, '[a-z]{{4,}}'))[1:3] AS f
  FROM words),
ex AS (
  SELECT app_id, id, 0 AS kind, unnest(k) AS issue, unnest(generate_series(0, len(k) - 1)) AS pos FROM kw
  UNION ALL
  SELECT app_id, id, 1 AS kind, unnest(f) AS issue, unnest(generate_series(0, len(f) - 1)) AS pos FROM kw),
counted AS (
  SELECT app_id, kind, issue, count(*) AS frequency, min(id * 16 + pos) AS first_seen FROM ex GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY app_id, kind ORDER BY frequency DESC, first_seen) AS rank,
         min(kind) OVER (PARTITION BY app_id) AS use_kind
  FROM counted),
cand AS (SELECT app_id, issue, frequency, rank FROM ranked WHERE rank <= 20 AND kind = use_kind)
"""

ISSUE_CANDIDATES_SQL = "WITH " + _ISSUE_CANDIDATES + """
SELECT app_id, issue, frequency::BIGINT AS frequency, rank::INTEGER AS rank FROM cand
"""

SCORE_ISSUES_SQL = "WITH " + _ISSUE_CANDIDATES + """,
m AS (
  SELECT c.app_id, c.issue, c.frequency, n.id, n.date, n.sentiment_score, n.ct
  FROM neg n JOIN cand c ON n.app_id IS NOT DISTINCT FROM c.app_id AND instr(lower(n.ct), c.issue) > 0),
g AS (
  SELECT app_id, issue, any_value(frequency) AS frequency, count(*) AS total_reviews,
         count(*) FILTER (WHERE date >= DATE '2026-06-30' - INTERVAL 7 DAY) AS recent_count,
         avg(sentiment_score::DECIMAL(18, 10))::DOUBLE AS a, arg_min(ct, id) AS q
  FROM m GROUP BY app_id, issue)
SELECT app_id, issue, frequency::BIGINT AS frequency, total_reviews::BIGINT AS total_reviews,
       recent_count::BIGINT AS recent_count, round(a, 3) AS avg_sentiment_score,
       CASE WHEN length(q) > 150 THEN substr(q, 1, 150) || '…' ELSE q END AS sample_quote
FROM g
"""

_SCORED = _ISSUE_CANDIDATES + """,
m AS (
  SELECT c.app_id, c.issue, c.frequency, c.rank, n.id, n.date, n.sentiment_score, n.ct
  FROM neg n JOIN cand c ON n.app_id IS NOT DISTINCT FROM c.app_id AND instr(lower(n.ct), c.issue) > 0),
scored AS (
  SELECT app_id, issue, any_value(frequency) AS frequency, any_value(rank) AS rank, count(*) AS total_reviews,
         count(*) FILTER (WHERE date >= DATE '2026-06-30' - INTERVAL 7 DAY) AS recent_count,
         round(avg(sentiment_score::DECIMAL(18, 10))::DOUBLE, 3) AS avg_sentiment_score, arg_min(ct, id) AS q
  FROM m GROUP BY app_id, issue),
prio AS (
  SELECT *, round(0.4 * frequency / greatest(max(frequency) OVER w, 1)
                  + 0.4 * coalesce(avg_sentiment_score, 0)
                  + 0.2 * recent_count / greatest(max(recent_count) OVER w, 1), 6) AS priority_score
  FROM scored WINDOW w AS (PARTITION BY app_id)),
tiered AS (
  SELECT *, CASE WHEN priority_score >= 0.65 THEN 'Critical' WHEN priority_score >= 0.35 THEN 'Moderate'
                 ELSE 'Low' END AS priority,
         row_number() OVER (PARTITION BY app_id ORDER BY priority_score DESC, frequency DESC, rank) AS priority_rank
  FROM prio)
"""

PRIORITIZE_ISSUES_SQL = "WITH " + _SCORED + """
SELECT app_id, issue, frequency::BIGINT AS frequency, total_reviews::BIGINT AS total_reviews,
       recent_count::BIGINT AS recent_count, avg_sentiment_score,
       CASE WHEN length(q) > 150 THEN substr(q, 1, 150) || '…' ELSE q END AS sample_quote,
       priority_score, priority
FROM tiered
"""

_ROI = _SCORED + """,
totals AS (
  SELECT app_id, count(*) AS n, count(*) FILTER (WHERE sentiment_label = 'negative') AS neg,
         avg(rating::DOUBLE) AS avg_rating
  FROM stored_reviews GROUP BY app_id),
crit AS (
  SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY priority_rank) AS p
  FROM tiered WHERE priority = 'Critical'),
roi AS (
  SELECT c.app_id, c.issue, c.frequency / t.n AS share,
         trunc(coalesce(a.monthly_active_users, 100000) * (t.neg / t.n) * (c.frequency / t.n))::BIGINT
           AS users_affected,
         coalesce(a.revenue_per_user, 9.99) AS arpu
  FROM crit c JOIN totals t ON c.app_id IS NOT DISTINCT FROM t.app_id
  LEFT JOIN apps a ON a.app_id = c.app_id
  WHERE c.p <= 5),
roi2 AS (
  SELECT *, trunc(users_affected * 0.3)::BIGINT AS users_converted FROM roi),
roi3 AS (
  SELECT *, round(users_converted * arpu, 2) AS revenue_gain FROM roi2)
"""

ISSUE_ROI_SQL = "WITH " + _ROI + """
SELECT app_id, issue, users_affected, users_converted, revenue_gain, 5000.0::DOUBLE AS fix_cost,
       round(revenue_gain - 5000.0, 2) AS net_roi, round(round(revenue_gain - 5000.0, 2) / 5000.0 * 100, 1) AS roi_pct,
       round(share * 0.5, 3) AS rating_improvement
FROM roi3
"""

ROI_TOTALS_SQL = "WITH " + _ROI + """,
sums AS (
  SELECT app_id, sum(revenue_gain::DECIMAL(30, 2)) AS g, sum(round(revenue_gain - 5000.0, 2)::DECIMAL(30, 2)) AS r
  FROM roi3 GROUP BY app_id),
apps_with_issues AS (SELECT DISTINCT app_id FROM tiered)
SELECT i.app_id, coalesce(s.g::DOUBLE, 0.0) AS total_revenue_gain, coalesce(s.r::DOUBLE, 0.0) AS total_net_roi,
       round(t.avg_rating, 2) AS current_rating
FROM apps_with_issues i
LEFT JOIN sums s ON s.app_id IS NOT DISTINCT FROM i.app_id
LEFT JOIN totals t ON t.app_id IS NOT DISTINCT FROM i.app_id
"""

_FORECAST = """
d AS (
  SELECT app_id, date,
         avg(CASE sentiment_label WHEN 'positive' THEN 1.0 WHEN 'negative' THEN -1.0 ELSE 0.0 END) AS s,
         avg(rating::DOUBLE) AS r
  FROM stored_reviews GROUP BY app_id, date),
roll AS (
  SELECT *, avg(s) OVER (PARTITION BY app_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling,
         row_number() OVER (PARTITION BY app_id ORDER BY date) - 1 AS x
  FROM d),
fit AS (
  SELECT app_id, count(*) AS n, regr_slope(rolling, x) AS slope, regr_intercept(rolling, x) AS intercept,
         max(date) AS last_date, arg_max(rolling, date) AS last_rolling, avg(rolling) AS mean_rolling,
         avg(r) AS mean_rating
  FROM roll GROUP BY app_id),
steps AS (
  SELECT f.*, st.step,
         least(greatest(intercept + slope * (n - 1 + st.step), -1.0), 1.0) AS pred,
         least(greatest(intercept + slope * (n - 1 + 14), -1.0), 1.0) AS final
  FROM fit f, range(1, 15) st(step) WHERE n >= 7)
"""

SENTIMENT_FORECAST_SQL = "WITH " + _FORECAST + """
SELECT app_id, step::INTEGER AS step, (last_date + step::INTEGER) AS date, pred AS predicted_sentiment,
       least(greatest(pred - 0.1, -1.0), 1.0) AS lower, least(greatest(pred + 0.1, -1.0), 1.0) AS upper,
       CASE WHEN round(pred, 3) > 0.1 THEN 'Positive' WHEN round(pred, 3) < -0.1 THEN 'Negative' ELSE 'Neutral' END
         AS outlook,
       CASE WHEN final > last_rolling THEN 'improving' ELSE 'declining' END AS direction
FROM steps
"""

RATING_FORECAST_SQL = "WITH " + _FORECAST + """,
fc AS (SELECT app_id, avg(pred) AS mean_pred FROM steps GROUP BY app_id),
base AS (
  SELECT f.*, CASE WHEN fc.mean_pred IS NULL THEN 0.0 ELSE fc.mean_pred - f.mean_rolling END AS shift
  FROM fit f LEFT JOIN fc ON fc.app_id IS NOT DISTINCT FROM f.app_id WHERE f.n >= 3)
SELECT app_id, round(mean_rating, 2) AS current_rating,
       round(least(greatest(mean_rating + shift, 1.0), 5.0), 2) AS projected_rating,
       round(round(least(greatest(mean_rating + shift, 1.0), 5.0), 2) - mean_rating, 2) AS change,
       CASE WHEN n >= 14 THEN 'Medium' ELSE 'Low' END AS confidence
FROM base
"""

ROLLING_SENTIMENT_SQL = f"SELECT app_id, date, rolling_sentiment FROM ({DAILY_SENTIMENT_SQL})"

PRIORITY_COUNTS_SQL = "WITH " + _SCORED + """
SELECT app_id, priority, count(*)::BIGINT AS issues FROM tiered GROUP BY app_id, priority
"""

TOP_ISSUES_SQL = "WITH " + _SCORED + """
SELECT * FROM (
  SELECT app_id, row_number() OVER (PARTITION BY app_id ORDER BY priority_rank)::INTEGER AS position,
         issue, frequency::BIGINT AS frequency, priority_score, priority
  FROM tiered WHERE priority = 'Critical') WHERE position <= 10
"""

ISSUE_QUOTES_SQL = "WITH " + _SCORED + """,
q AS (
  SELECT s.app_id, s.issue, n.id, n.ct, n.date,
         row_number() OVER (PARTITION BY s.app_id, s.issue ORDER BY n.id) AS quote_no
  FROM scored s JOIN neg n ON n.app_id IS NOT DISTINCT FROM s.app_id AND instr(lower(n.ct), s.issue) > 0)
SELECT q.app_id, q.issue, q.quote_no::INTEGER AS quote_no, q.id, substr(q.ct, 1, 200) AS quote, q.date,
       r.source, r.rating
FROM q JOIN stored_reviews r ON r.id = q.id WHERE q.quote_no <= 3
"""

TRENDS_SNAPSHOT_SQL = f"""
WITH t AS ({PERIOD_TREND_SQL}),
s AS ({NEGATIVE_SPIKES_SQL}),
c AS (
  SELECT app_id, count(*) AS k, list_sort(list(date))[1:5] AS dates FROM s GROUP BY app_id)
SELECT t.app_id, t.direction, t.change, t.message, coalesce(c.k, 0)::BIGINT AS spike_count,
       coalesce(c.dates, []::DATE[]) AS spike_dates
FROM t LEFT JOIN c ON c.app_id IS NOT DISTINCT FROM t.app_id
"""

_TOKENS = "regexp_extract_all({text}, '[\\p{{L}}\\p{{N}}_]+')"


def _language_case(words, scripts, first: bool, text: str) -> str:
    tokens = _TOKENS.format(text=text if not first else f"lower({text})")
    tests = [(name, f"list_has_any({tokens}, {sorted(set(w.split()))})") for name, w in words]
    tests += [(name, f"regexp_matches({text}, '[{rng}]')") for name, rng in scripts]
    if not first:
        tests = list(reversed(tests))
    return "CASE " + " ".join(f"WHEN {cond} THEN '{name}'" for name, cond in tests) + " ELSE 'English' END"


_FIRST = _language_case(
    [("Spanish", "que el la de en es por con no se"), ("French", "le la les de et en que pour dans est"),
     ("German", "die der das und ist ich nicht ein mit von")],
    [("Hindi", "\\x{0900}-\\x{097F}"), ("Japanese", "\\x{3040}-\\x{30FF}"), ("Korean", "\\x{AC00}-\\x{D7AF}"),
     ("Chinese", "\\x{4E00}-\\x{9FFF}"), ("Arabic", "\\x{0600}-\\x{06FF}"), ("Russian", "\\x{0400}-\\x{04FF}")],
    True, "coalesce(text, '')")
_LAST = _language_case(
    [("Spanish", "que el la de en es"), ("French", "le la les de et en"), ("German", "die der das und ist")],
    [("Hindi", "\\x{0900}-\\x{097F}"), ("Japanese", "\\x{3040}-\\x{309F}"), ("Korean", "\\x{AC00}-\\x{D7AF}"),
     ("Chinese", "\\x{4E00}-\\x{9FFF}")],
    False, "coalesce(text, '')")

TAG_LANGUAGE_FIRST_MATCH_SQL = f"SELECT id, {_FIRST} AS language FROM stored_reviews"
TAG_LANGUAGE_LAST_MATCH_SQL = f"SELECT id, {_LAST} AS language FROM stored_reviews"

LANGUAGE_DISTRIBUTION_SQL = f"""
WITH c AS (SELECT app_id, {_FIRST} AS language, count(*) AS reviews FROM stored_reviews GROUP BY ALL),
e AS (SELECT DISTINCT app_id, 'English' AS language, 0 AS reviews FROM c)
SELECT app_id, language, sum(reviews)::BIGINT AS reviews FROM (SELECT * FROM c UNION ALL SELECT * FROM e) GROUP BY ALL
"""

LANGUAGE_SENTIMENT_SQL = f"""
SELECT app_id, {_LAST} AS language, sentiment_label, count(*)::BIGINT AS reviews FROM stored_reviews GROUP BY ALL
"""

_PLAY_ROWS = f"""
play AS ({INGEST_PLAY_REVIEWS_SQL}),
cleaned AS (
  SELECT review_id, app_id, date, rating, fetched_at, fetch_id, position, {_CLEAN} AS ct
  FROM play),
kept AS (
  SELECT *, row_number() OVER (PARTITION BY app_id, ct ORDER BY fetched_at, fetch_id, position) AS rn
  FROM cleaned WHERE length(ct) > 10),
rows AS (
  SELECT review_id, app_id, date, least(greatest(rating, 1), 5) AS rating, ct AS text,
         CASE WHEN least(greatest(rating, 1), 5) >= 4 THEN 'positive'
              WHEN least(greatest(rating, 1), 5) = 3 THEN 'neutral' ELSE 'negative' END AS sentiment_label
  FROM kept WHERE rn = 1)
"""

COMPETITOR_METRICS_SQL = "WITH " + _PLAY_ROWS + """
SELECT r.app_id, a.name, a.role, count(*)::BIGINT AS total, round(avg(r.rating::DOUBLE), 2) AS avg_rating,
       round(100.0 * count(*) FILTER (WHERE sentiment_label = 'positive') / count(*), 1) AS positive_pct,
       round(100.0 * count(*) FILTER (WHERE sentiment_label = 'neutral') / count(*), 1) AS neutral_pct,
       round(100.0 * count(*) FILTER (WHERE sentiment_label = 'negative') / count(*), 1) AS negative_pct
FROM rows r LEFT JOIN apps a ON a.app_id = r.app_id GROUP BY r.app_id, a.name, a.role
"""

COMPETITOR_RATING_DISTRIBUTION_SQL = "WITH " + _PLAY_ROWS + """
SELECT r.app_id, a.name, r.rating, count(*)::BIGINT AS reviews
FROM rows r LEFT JOIN apps a ON a.app_id = r.app_id GROUP BY r.app_id, a.name, r.rating
"""

COMPETITOR_HEAD_TO_HEAD_SQL = f"""
WITH m AS ({COMPETITOR_METRICS_SQL})
SELECT o.app_id, c.app_id AS competitor_app_id, round(o.avg_rating - c.avg_rating, 2) AS rating_diff,
       round(o.positive_pct - c.positive_pct, 1) AS positive_pct_diff,
       CASE WHEN o.avg_rating > c.avg_rating THEN o.name WHEN o.avg_rating < c.avg_rating THEN c.name
            ELSE 'Tie' END AS leader
FROM apps a JOIN m c ON c.app_id = a.app_id JOIN m o ON o.app_id = a.rival_of AND o.role = 'own'
WHERE a.role = 'competitor'
"""

INGEST_COMPETITOR_REVIEWS_SQL = "WITH " + _PLAY_ROWS + """
SELECT r.review_id, r.app_id, a.name AS competitor_name, a.rival_of, 'Competitor' AS source, r.date, r.rating,
       r.text, r.sentiment_label, CASE WHEN r.rating = 3 THEN 0.70 ELSE 0.85 END::DOUBLE AS sentiment_score
FROM rows r JOIN apps a ON a.app_id = r.app_id WHERE a.role = 'competitor'
"""

_SCOPE = "(SELECT * FROM stored_reviews WHERE date BETWEEN DATE '2026-04-01' AND DATE '2026-06-30')"

REPORT_SUMMARY_SQL = f"""
WITH head AS (
  SELECT app_id, count(*)::BIGINT AS total,
         round(100.0 * count(*) FILTER (WHERE sentiment_label = 'positive') / count(*), 1) AS positive_pct,
         round(100.0 * count(*) FILTER (WHERE sentiment_label = 'negative') / count(*), 1) AS negative_pct,
         round(avg(rating::DOUBLE), 2) AS avg_rating, count(DISTINCT source)::BIGINT AS source_count
  FROM {_SCOPE} GROUP BY app_id),
t AS ({PERIOD_TREND_SQL.replace("FROM stored_reviews", "FROM " + _SCOPE)}),
s AS (SELECT app_id, count(*) AS k FROM ({NEGATIVE_SPIKES_SQL.replace("FROM stored_reviews", "FROM " + _SCOPE)})
      GROUP BY app_id)
SELECT h.*, t.message AS trend_message, t.direction, coalesce(s.k, 0)::BIGINT AS spike_count
FROM head h LEFT JOIN t ON t.app_id IS NOT DISTINCT FROM h.app_id LEFT JOIN s ON s.app_id IS NOT DISTINCT FROM h.app_id
"""

REPORT_ISSUE_TABLE_SQL = "WITH " + _SCORED.replace("FROM stored_reviews", "FROM " + _SCOPE) + """
SELECT * FROM (
  SELECT app_id, priority,
         row_number() OVER (PARTITION BY app_id, priority ORDER BY priority_rank)::INTEGER AS position,
         issue, frequency::BIGINT AS frequency, recent_count::BIGINT AS recent_count, priority_score,
         substr(CASE WHEN length(q) > 150 THEN substr(q, 1, 150) || '…' ELSE q END, 1, 55) AS quote
  FROM tiered WHERE priority IN ('Critical', 'Moderate')) WHERE position <= 5
"""

REPORT_RECOMMENDATIONS_SQL = f"""
WITH summary AS ({REPORT_SUMMARY_SQL}),
issues AS ({REPORT_ISSUE_TABLE_SQL}),
items AS (
  SELECT app_id, position AS k,
         'Immediately investigate reports related to ' || chr(39) || issue || chr(39) || ' - flagged critical.' AS rec
  FROM issues WHERE priority = 'Critical' AND position <= 3
  UNION ALL
  SELECT app_id, 10, 'High negative sentiment (>40%). Consider an emergency bug-review cycle.' FROM summary
  WHERE negative_pct > 40
  UNION ALL
  SELECT app_id, 11, 'Review ' || spike_count || ' spike(s) for root-cause analysis.' FROM summary WHERE spike_count > 0
  UNION ALL
  SELECT app_id, 12, 'Sentiment declining WoW. Prioritise user-feedback review in sprint planning.' FROM summary
  WHERE direction = 'declining'),
fallback AS (
  SELECT s.app_id, f.k, f.rec FROM summary s,
    (VALUES (1, 'Continue monitoring feedback trends.'), (2, 'Maintain current support response times.'),
            (3, 'Consider proactive outreach to low-rating reviewers.')) f(k, rec)
  WHERE NOT EXISTS (SELECT 1 FROM items i WHERE i.app_id IS NOT DISTINCT FROM s.app_id)),
allrec AS (SELECT * FROM items UNION ALL SELECT * FROM fallback)
SELECT app_id, row_number() OVER (PARTITION BY app_id ORDER BY k)::INTEGER AS rec_no, rec AS recommendation FROM allrec
"""

ISSUE_SNAPSHOT_JOB_SQL = PRIORITIZE_ISSUES_SQL

REPLACE_ISSUE_SNAPSHOT_SQL = f"""
SELECT app_id, issue AS issue_keyword, priority, frequency, recent_count, avg_sentiment_score,
       substr(sample_quote, 1, 500) AS sample_quote
FROM ({PRIORITIZE_ISSUES_SQL})
"""

RANGE_REPORT_JOB_SQL = REPORT_SUMMARY_SQL

COMPETITOR_BENCHMARK_JOB_SQL = COMPETITOR_HEAD_TO_HEAD_SQL

APPEND_NEW_REVIEWS_SQL = f"""
SELECT review_id, app_id, source, date, rating, text, thumbs_up FROM ({INGEST_PLAY_REVIEWS_SQL}) p
WHERE NOT EXISTS (SELECT 1 FROM stored_reviews s WHERE s.review_id = p.review_id)
"""

EXPORT_REVIEWS_CSV_SQL = """
SELECT date, source, rating, sentiment_label, sentiment_score, text FROM stored_reviews
"""

ENRICH_WITH_MODEL_OUTPUTS_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id
                                 ORDER BY scored_at DESC, model, score DESC NULLS LAST) AS rn
    FROM model_outputs) WHERE rn = 1)
SELECT s.id, s.review_id,
       CASE WHEN l.review_id IS NULL THEN
              CASE WHEN s.rating >= 4 THEN 'positive' WHEN s.rating = 3 THEN 'neutral' ELSE 'negative' END
            WHEN l.label IS NULL OR l.score IS NULL THEN 'neutral'
            WHEN upper(l.label) IN ('POSITIVE', 'LABEL_2') THEN 'positive'
            WHEN upper(l.label) IN ('NEGATIVE', 'LABEL_0') THEN 'negative'
            ELSE 'neutral' END AS sentiment_label,
       CASE WHEN l.review_id IS NULL THEN CASE WHEN s.rating = 3 THEN 0.70 ELSE 0.85 END
            WHEN l.label IS NULL OR l.score IS NULL THEN 0.5
            ELSE round(l.score, 3) END::DOUBLE AS sentiment_score,
       CASE WHEN l.review_id IS NULL THEN 'rating'
            WHEN l.label IS NULL OR l.score IS NULL THEN 'error' ELSE 'model' END AS sentiment_method
FROM stored_reviews s LEFT JOIN latest l ON l.review_id = s.review_id
"""

STREAM_DAILY_ALERTS_SQL = DAILY_SENTIMENT_SQL

READ_REVIEW_STORE_SQL = """
SELECT id AS ingest_seq, review_id, app_id, source, date, rating, text, coalesce(thumbs_up, 0) AS thumbs_up,
       sentiment_label, sentiment_score,
       CASE WHEN keywords IS NOT NULL AND json_valid(keywords) AND json_type(keywords::JSON) = 'ARRAY'
                 AND coalesce(list_bool_and(list_transform(json_extract(keywords, '$[*]'),
                                                           lambda x: json_type(x) = 'VARCHAR')), true)
            THEN json_extract_string(keywords, '$[*]') ELSE []::VARCHAR[] END AS keywords,
       coalesce(is_flagged, false) AS is_flagged, coalesce(is_urgent, false) AS is_urgent,
       coalesce(category, 'uncategorized') AS category, coalesce(language, 'English') AS language, created_at
FROM stored_reviews
"""

INGEST_APP_STORE_FEED_SQL = """
WITH pages AS (SELECT * FROM appstore_pages WHERE json_valid(body)),
e AS (
  SELECT page_id, fetched_at, store_app_id,
         CASE json_type(body, '$.feed.entry')
           WHEN 'ARRAY' THEN json_extract(body, '$.feed.entry[*]')
           WHEN 'OBJECT' THEN [json_extract(body, '$.feed.entry')]
           ELSE []::JSON[] END AS entries
  FROM pages),
x AS (
  SELECT page_id, fetched_at, store_app_id, unnest(entries) AS entry,
         unnest(generate_series(1, len(entries))) AS entry_no
  FROM e),
c AS (
  SELECT page_id, fetched_at, store_app_id, entry_no,
         json_extract_string(entry, '$.id.label') AS review_id,
         json_extract_string(entry, '$."im:rating".label') AS label,
         json_extract_string(entry, '$.updated.label') AS updated,
         json_extract_string(entry, '$.content.label') AS content,
         json_type(entry, '$."im:name"') AS name_type
  FROM x WHERE json_type(entry) = 'OBJECT'),
v AS (
  SELECT *, CASE WHEN label IS NULL THEN 3 ELSE TRY_CAST(label AS INTEGER) END AS rating
  FROM c
  WHERE (name_type IS NULL OR name_type = 'NULL') AND review_id IS NOT NULL
    AND (label IS NULL OR regexp_full_match(label, '[+-]?[0-9]+'))),
k AS (
  SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY fetched_at DESC, page_id DESC, entry_no) AS rn
  FROM v WHERE rating IS NOT NULL)
SELECT k.review_id, a.app_id, 'App Store' AS source,
       coalesce(CASE WHEN regexp_full_match(substr(updated, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     THEN TRY_CAST(substr(updated, 1, 10) AS DATE) END, DATE '2026-06-30') AS date,
       rating::INTEGER AS rating, coalesce(content, '') AS text, 0 AS thumbs_up, page_id,
       entry_no::INTEGER AS entry_no
FROM k LEFT JOIN apps a ON a.store_app_id = k.store_app_id WHERE rn = 1
"""

ISSUE_WEEKLY_COUNTS_SQL = "WITH " + _SCORED + """
SELECT s.app_id, s.issue,
       strftime(date_trunc('week', n.date), '%Y-%m-%d') || '/' ||
       strftime(date_trunc('week', n.date) + INTERVAL 6 DAY, '%Y-%m-%d') AS week,
       count(*)::BIGINT AS reviews
FROM scored s JOIN neg n ON n.app_id IS NOT DISTINCT FROM s.app_id AND instr(lower(n.ct), s.issue) > 0
GROUP BY ALL
"""

ORACLE_SQL = {
    "issue_weekly_counts": ISSUE_WEEKLY_COUNTS_SQL,
    "ingest_app_store_feed": INGEST_APP_STORE_FEED_SQL,
    "stream_daily_alerts": STREAM_DAILY_ALERTS_SQL,
    "read_review_store": READ_REVIEW_STORE_SQL,
    "issue_snapshot_job": ISSUE_SNAPSHOT_JOB_SQL,
    "replace_issue_snapshot": REPLACE_ISSUE_SNAPSHOT_SQL,
    "range_report_job": RANGE_REPORT_JOB_SQL,
    "competitor_benchmark_job": COMPETITOR_BENCHMARK_JOB_SQL,
    "append_new_reviews": APPEND_NEW_REVIEWS_SQL,
    "export_reviews_csv": EXPORT_REVIEWS_CSV_SQL,
    "enrich_with_model_outputs": ENRICH_WITH_MODEL_OUTPUTS_SQL,
    "competitor_metrics": COMPETITOR_METRICS_SQL,
    "competitor_rating_distribution": COMPETITOR_RATING_DISTRIBUTION_SQL,
    "competitor_head_to_head": COMPETITOR_HEAD_TO_HEAD_SQL,
    "ingest_competitor_reviews": INGEST_COMPETITOR_REVIEWS_SQL,
    "report_summary": REPORT_SUMMARY_SQL,
    "report_issue_table": REPORT_ISSUE_TABLE_SQL,
    "report_recommendations": REPORT_RECOMMENDATIONS_SQL,
    "rolling_sentiment": ROLLING_SENTIMENT_SQL,
    "priority_counts": PRIORITY_COUNTS_SQL,
    "top_issues": TOP_ISSUES_SQL,
    "issue_quotes": ISSUE_QUOTES_SQL,
    "trends_snapshot": TRENDS_SNAPSHOT_SQL,
    "tag_language_first_match": TAG_LANGUAGE_FIRST_MATCH_SQL,
    "tag_language_last_match": TAG_LANGUAGE_LAST_MATCH_SQL,
    "language_distribution": LANGUAGE_DISTRIBUTION_SQL,
    "language_sentiment": LANGUAGE_SENTIMENT_SQL,
    "prioritize_issues": PRIORITIZE_ISSUES_SQL,
    "issue_roi": ISSUE_ROI_SQL,
    "roi_totals": ROI_TOTALS_SQL,
    "sentiment_forecast": SENTIMENT_FORECAST_SQL,
    "rating_forecast": RATING_FORECAST_SQL,
    "issue_candidates": ISSUE_CANDIDATES_SQL,
    "score_issues": SCORE_ISSUES_SQL,
    "clean_review_text": CLEAN_REVIEW_TEXT_SQL,
    "keywords_simple": KEYWORDS_SIMPLE_SQL,
    "keywords_leading": KEYWORDS_LEADING_SQL,
    "term_frequencies": TERM_FREQUENCIES_SQL,
    "ingest_play_reviews": INGEST_PLAY_REVIEWS_SQL,
    "period_trend": PERIOD_TREND_SQL,
    "sentiment_alerts": SENTIMENT_ALERTS_SQL,
    "segment_summary": SEGMENT_SUMMARY_SQL,
    "rating_sentiment": RATING_SENTIMENT_SQL,
    "segment_reviews": SEGMENT_REVIEWS_SQL,
    "sentiment_distribution": SENTIMENT_DISTRIBUTION_SQL,
    "rating_distribution": RATING_DISTRIBUTION_SQL,
    "source_sentiment": SOURCE_SENTIMENT_SQL,
    "store_stats": STORE_STATS_SQL,
    "daily_sentiment": DAILY_SENTIMENT_SQL,
    "recent_daily_sentiment": RECENT_DAILY_SENTIMENT_SQL,
    "weekly_breakdown": WEEKLY_BREAKDOWN_SQL,
    "sentiment_summary": SENTIMENT_SUMMARY_SQL,
    "filter_reviews": FILTER_REVIEWS_SQL,
    "search_reviews": SEARCH_REVIEWS_SQL,
    "recent_reviews": RECENT_REVIEWS_SQL,
    "browse_reviews": BROWSE_REVIEWS_SQL,
    "list_reviews": LIST_REVIEWS_SQL,
    "segment_samples": SEGMENT_SAMPLES_SQL,
    "dedupe_reviews": DEDUPE_REVIEWS_SQL,
    "normalize_sentiment_labels": NORMALIZE_SENTIMENT_LABELS_SQL,
    "negative_spikes": NEGATIVE_SPIKES_SQL,
    "review_by_id": REVIEW_BY_ID_SQL,
}
