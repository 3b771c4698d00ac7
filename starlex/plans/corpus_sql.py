"""DuckDB reference SQL that defines the expected results of the ``corpus`` queries."""

from starlex.plans.common_sql import ARCHIVE, SENTIMENT, slot, split

FILTER_NULL_TEXT = "SELECT * FROM product_reviews WHERE review_body IS NOT NULL"

PROJECT_LABELLED = (
    f"SELECT review_id, review_body, star_rating AS label FROM ({FILTER_NULL_TEXT})"
)

CAST_LABEL = f"WITH {ARCHIVE} SELECT review_id, label, review_body FROM archive"

RECODE_LABEL = (
    f"WITH {ARCHIVE} SELECT review_id, label, {SENTIMENT} AS sentiment FROM archive"
)

PREVIEW_ROWS = f"{CAST_LABEL} ORDER BY review_id LIMIT 5"

REJECTED_RATING_VALUES = f"""WITH {ARCHIVE}
SELECT star_rating,
    CASE WHEN star_rating IS NULL THEN 'missing' WHEN label IS NULL THEN 'unreadable' ELSE 'out_of_range' END AS reason,
    count(*) AS n, min(review_id) AS first_review_id
FROM archive WHERE label IS NULL OR label NOT BETWEEN 1 AND 5 GROUP BY ALL"""

SPLIT_KEYED = f"WITH {ARCHIVE} SELECT review_id, {slot('review_id', '11:', 100)} AS slot, split FROM archive"

SPLIT_BY_TEXT = (
    f"SELECT review_id, {split('review_body')} AS split FROM ({FILTER_NULL_TEXT})"
)

KFOLD_ASSIGN = (
    f"WITH {ARCHIVE} SELECT review_id, label, fold FROM rated WHERE split = 'train'"
)

SPLIT_CLASS_BALANCE = f"""WITH {ARCHIVE},
members AS (SELECT IF(split = 'test', 'test', 'fold_' || fold) AS subset, label, review_id FROM rated),
grid AS (
    SELECT * FROM unnest(['fold_0', 'fold_1', 'fold_2', 'test']) subsets(subset), unnest([1, 2, 3, 4, 5]) stars(label))
SELECT subset, label, count(review_id) AS n, n / nullif(sum(n) OVER (PARTITION BY subset), 0) AS share
FROM grid LEFT JOIN members USING (subset, label) GROUP BY subset, label"""

MAJORITY_BASELINE = f"""WITH {ARCHIVE},
classed AS (
    SELECT 'stars' AS task, split, label AS class FROM rated
    UNION ALL SELECT 'sentiment', split, {SENTIMENT} FROM rated),
majority AS (
    SELECT task, class AS majority_class FROM classed WHERE split = 'train' GROUP BY task, class
    QUALIFY row_number() OVER (PARTITION BY task ORDER BY count(*) DESC, class) = 1)
SELECT task, majority_class,
    count(*) FILTER (split = 'train') AS train_rows, count(*) FILTER (split = 'test') AS test_rows,
    avg((class = majority_class)::INTEGER) FILTER (split = 'test') AS test_accuracy
FROM unnest(['stars', 'sentiment']) tasks(task) LEFT JOIN majority USING (task) LEFT JOIN classed USING (task)
GROUP BY task, majority_class"""

LABEL_DISTRIBUTION = f"""WITH {ARCHIVE}
SELECT product_category, star AS label, count(*) FILTER (archive.label = star) AS n,
    n / nullif(count(*) FILTER (archive.label BETWEEN 1 AND 5), 0) AS share, avg(archive.label) AS mean_label
FROM archive, unnest([1, 2, 3, 4, 5]) stars(star) GROUP BY product_category, star"""

LABEL_MEAN = f"WITH {ARCHIVE} SELECT avg(label) AS mean_label FROM archive"

SQL_LABEL_COUNT = f"WITH {ARCHIVE} SELECT 5 AS label, count(*) AS n FROM archive WHERE archive.label = 5"

RATING_STATS_BY_PRODUCT = f"""WITH {ARCHIVE}
SELECT product_id, count(*) AS n_reviews,
    count(*) FILTER (label = 1) AS n_1, count(*) FILTER (label = 2) AS n_2, count(*) FILTER (label = 3) AS n_3,
    count(*) FILTER (label = 4) AS n_4, count(*) FILTER (label = 5) AS n_5, avg(label) AS mean_label
FROM rated WHERE product_id IS NOT NULL GROUP BY product_id"""
