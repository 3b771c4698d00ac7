"""DuckDB reference SQL that defines the expected results of the ``scoring`` queries."""

from starlex.plans.common_sql import (
    ARCHIVE,
    CURRENT_REVIEWS,
    SENTIMENT,
    bucket,
    class_metrics_ctes,
    hashed_terms_ctes,
    scoring_ctes,
)

_ALL = "SELECT review_id AS doc, * FROM archive"
_RATED = "SELECT review_id AS doc, * FROM rated"
_STARS_WIDE = "model_name = 'stars_wide'"
_CLASS_PROBABILITIES = ", ".join(
    f"sum(exp(class_margin - top_margin) * probability) FILTER (class = {label}) AS p{label}"
    for label in range(6)
)

PREDICT_RATINGS = f"""WITH {ARCHIVE}, {scoring_ctes(_ALL, _STARS_WIDE)}
SELECT doc AS review_id, prediction, top_margin AS margin, probability, {_CLASS_PROBABILITIES}
FROM scores JOIN (SELECT doc, class, margin AS class_margin FROM margins) USING (doc) GROUP BY ALL"""

_SENTIMENTS = f"""{ARCHIVE}, {scoring_ctes(_ALL, "model_name = 'sentiment'")},
sentiments AS (
    SELECT doc AS review_id, margin, 1 / (1 + exp(-margin)) AS p_positive, (margin > 0)::INTEGER AS prediction
    FROM margins WHERE class = 1)"""

PREDICT_SENTIMENT = f"WITH {_SENTIMENTS} SELECT * FROM sentiments"

SENTIMENT_ROC_CURVE = f"""WITH {_SENTIMENTS},
judged AS (
    SELECT round(margin, 9) AS margin, p_positive, label >= 4 AS positive
    FROM sentiments JOIN archive USING (review_id) WHERE label BETWEEN 1 AND 5),
ranked AS (
    SELECT positive, rank() OVER (ORDER BY margin) + (count(*) OVER (PARTITION BY margin) - 1) / 2 AS place
    FROM judged),
sides AS (
    SELECT count(*) FILTER (positive) AS p, count(*) FILTER (NOT positive) AS n, sum(place) FILTER (positive) AS places
    FROM ranked),
called AS (
    SELECT percent::INTEGER AS percent, count(*) FILTER (positive) AS tp, count(*) FILTER (NOT positive) AS fp
    FROM range(1, 100) percents(percent) LEFT JOIN judged ON p_positive > percent / 100 GROUP BY ALL)
SELECT percent, tp, fp, p - tp AS fn, n - fp AS tn, coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
    tp / nullif(p, 0) AS tpr, fp / nullif(n, 0) AS fpr, (places - p * (p + 1) / 2) / nullif(p * n, 0) AS auc
FROM called, sides"""

PRODUCT_SENTIMENT_ROLLUP = f"""WITH {_SENTIMENTS}
SELECT product_id, count(*) AS n_reviews, count(*) FILTER (prediction = 1) AS n_positive,
    avg(p_positive) AS mean_p_positive, count(*) FILTER (label BETWEEN 1 AND 5) AS n_rated,
    count(*) FILTER (label BETWEEN 1 AND 5 AND prediction = {SENTIMENT}) AS n_agree
FROM sentiments JOIN archive USING (review_id) WHERE product_id IS NOT NULL GROUP BY product_id"""

STORED_MODEL_REPORT = f"""WITH {ARCHIVE}, {scoring_ctes(_RATED, "true")},
judged AS (
    SELECT model_name, split, class AS label, prediction, top_margin - margin - ln(probability) AS loss
    FROM scores JOIN documents USING (doc) JOIN models USING (model_name) JOIN margins USING (model_name, doc)
    WHERE class = IF(family = 'binomial', {SENTIMENT}, label)),
{class_metrics_ctes("FROM judged", "model_name, split")}
SELECT model_name, split, n, accuracy, weighted_f1, log_loss
FROM weighted
JOIN (SELECT model_name, split, avg(loss) AS log_loss FROM judged GROUP BY ALL) USING (model_name, split)"""

TOP_WEIGHTED_TERMS = f"""WITH {ARCHIVE}, {hashed_terms_ctes(_ALL)},
strongest AS (
    SELECT label, row_number() OVER (PARTITION BY label ORDER BY weight DESC, bucket)::INTEGER AS rank, bucket, weight
    FROM stored_weights WHERE {_STARS_WIDE} AND weight > 0 QUALIFY rank <= 20),
words AS (
    SELECT {bucket("num_features")} AS bucket, term, count(*) AS uses
    FROM occurrences JOIN term_hashes USING (term) JOIN stored_models ON {_STARS_WIDE} GROUP BY ALL)
SELECT label, rank, bucket, weight, first(term ORDER BY uses DESC, term) AS term,
    coalesce(max(uses), 0) AS occurrences, count(term) AS n_terms
FROM strongest LEFT JOIN words USING (bucket) GROUP BY label, rank, bucket, weight"""

EXPLAIN_PREDICTIONS = f"""WITH {ARCHIVE}, {scoring_ctes(_ALL, _STARS_WIDE)}
SELECT doc AS review_id, row_number() OVER (PARTITION BY doc ORDER BY contribution DESC, bucket)::INTEGER AS rank,
    prediction, bucket, term, contribution
FROM scores JOIN contributions USING (doc) WHERE class = prediction AND contribution > 0 QUALIFY rank <= 3"""

LARGE_PREDICTION_ERRORS = f"""WITH {ARCHIVE}, {scoring_ctes(_RATED, _STARS_WIDE)}
SELECT review_id, label, prediction, probability, top_margin - margin AS margin_gap, review_body
FROM scores JOIN documents USING (doc) LEFT JOIN margins ON margins.doc = scores.doc AND class = label
WHERE abs(prediction - label) >= 3"""

UPSERT_REVIEW_SCORES = f"""WITH {CURRENT_REVIEWS},
{scoring_ctes("SELECT review_id AS doc, * FROM current_reviews", _STARS_WIDE)}
SELECT review_id, event_id, prediction, probability FROM scores JOIN documents USING (doc)"""
