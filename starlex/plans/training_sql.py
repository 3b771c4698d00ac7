"""DuckDB SQL equivalents of the ``training`` queries whose results do not depend on model fitting."""

from starlex.plans.common_sql import CURRENT_REVIEWS, scoring_ctes

ROLLBACK_PROMOTION = f"""WITH {CURRENT_REVIEWS},
{scoring_ctes("SELECT review_id AS doc, * FROM current_reviews", "family = 'multinomial'")}
SELECT model_name, review_id, label, 'stored' AS served_by, prediction, probability
FROM scores JOIN documents USING (doc)"""
