"""DuckDB SQL equivalents of the results in ``queries`` once all available data has been processed."""

from starlex.plans.common_sql import (
    CURRENT_REVIEWS,
    EVENTS,
    LATEST_EVENTS,
    PAIRS,
    class_metrics_ctes,
    scoring_ctes,
    tfidf_ctes,
)

_WITH_TEXT = "SELECT event_id AS doc, * FROM events WHERE review_body IS NOT NULL"

STREAM_SCORE_REVIEWS = f"""WITH {EVENTS}, {scoring_ctes(_WITH_TEXT, "model_name = 'stars_wide'")}
SELECT event_id, review_id, label, prediction, probability FROM scores JOIN documents USING (doc)"""

STREAM_UPSERT_REVIEWS = f"WITH {CURRENT_REVIEWS} SELECT * FROM current_reviews"

STREAM_PRODUCT_RATINGS = f"""WITH {LATEST_EVENTS}
SELECT product_id, count(*) AS n_reviews, count(*) FILTER (label >= 4) AS n_positive, avg(label) AS mean_label
FROM latest_events WHERE product_id IS NOT NULL AND review_body IS NOT NULL AND label BETWEEN 1 AND 5
GROUP BY product_id"""

STREAM_DAILY_LABEL_COUNTS = f"""WITH {EVENTS}
SELECT written_at::DATE AS day, label, count(*) AS n,
    count(*) FILTER (received_at > written_at + INTERVAL 24 HOURS) AS n_late
FROM events WHERE review_body IS NOT NULL AND written_at IS NOT NULL AND label BETWEEN 1 AND 5 GROUP BY ALL"""

STREAM_DOCUMENT_FREQUENCY = (
    f"WITH {EVENTS}, {tfidf_ctes(_WITH_TEXT)} SELECT * FROM idf WHERE doc_freq > 0"
)

_WINDOWED = "SELECT *, scored_at::DATE - days_back::INTEGER AS window_start FROM pairs, range(7) offsets(days_back)"

STREAM_ROLLING_METRICS = f"""WITH {PAIRS}, {class_metrics_ctes(_WINDOWED, "model_name, window_start")}
SELECT model_name, window_start, n, accuracy, weighted_f1 FROM weighted"""
