"""DuckDB reference SQL that defines the expected results of the ``evaluation`` queries."""

from starlex.plans.common_sql import PAIRS, class_metrics_ctes

_PER_MODEL = f"{PAIRS}, {class_metrics_ctes('FROM pairs', 'model_name')}"

PREDICTION_PAIRS = (
    f"WITH {PAIRS} SELECT model_name, review_id, label, prediction FROM pairs"
)

CONFUSION_MATRIX = f"WITH {_PER_MODEL} SELECT * FROM cells"

METRICS_BY_LABEL = f"WITH {_PER_MODEL} SELECT * FROM per_class"

WEIGHTED_METRICS = f"WITH {_PER_MODEL} SELECT * FROM weighted"

METRICS_BY_CATEGORY = f"""WITH {PAIRS},
{class_metrics_ctes("FROM pairs LEFT JOIN product_reviews USING (review_id)", "model_name, product_category")}
SELECT model_name, product_category, n, accuracy, weighted_f1 FROM weighted"""

SENTIMENT_METRICS = """WITH outcomes AS (
    SELECT model_name,
        count(*) FILTER (label >= 4 AND prediction >= 4) AS tp, count(*) FILTER (label < 4 AND prediction >= 4) AS fp,
        count(*) FILTER (label >= 4 AND prediction < 4) AS fn, count(*) FILTER (label < 4 AND prediction < 4) AS tn
    FROM prediction_log
    WHERE starts_with(model_name, 'stars_') AND label IN (1, 2, 3, 4, 5) AND prediction IN (1, 2, 3, 4, 5)
    GROUP BY model_name)
SELECT *, (tp + tn) / (tp + fp + fn + tn) AS accuracy, coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM outcomes"""

COMPARE_MODELS = f"""WITH {PAIRS},
answers AS (
    SELECT model_name, review_id, prediction = label AS is_right FROM pairs
    QUALIFY row_number() OVER (
        PARTITION BY model_name, review_id ORDER BY scored_at DESC, prediction DESC, label DESC) = 1)
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS n_shared,
    count(*) FILTER (a.is_right AND b.is_right) AS both_right,
    count(*) FILTER (a.is_right AND NOT b.is_right) AS only_a_right,
    count(*) FILTER (NOT a.is_right AND b.is_right) AS only_b_right,
    count(*) FILTER (NOT a.is_right AND NOT b.is_right) AS both_wrong
FROM answers a JOIN answers b ON a.review_id = b.review_id AND a.model_name < b.model_name GROUP BY ALL"""
