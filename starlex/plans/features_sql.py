"""DuckDB reference SQL that defines the expected results of the ``features`` queries."""

from starlex.plans.common_sql import (
    ARCHIVE,
    CURRENT_REVIEWS,
    TERMS,
    TOKENS,
    bucket,
    hashed_terms_ctes,
    lower,
    tfidf_ctes,
)

_ARCHIVE_TERMS = (
    f"{ARCHIVE}, {tfidf_ctes('SELECT review_id AS doc, review_body FROM archive')}"
)

TOKENIZE = f"""WITH {ARCHIVE}
SELECT review_id, (generate_subscripts(words, 1) - 1)::INTEGER AS position, unnest(words) AS token
FROM (SELECT review_id, {TOKENS} AS words FROM archive)"""

REMOVE_STOP_WORDS = f"""WITH {ARCHIVE}
SELECT review_id, (generate_subscripts(words, 1) - 1)::INTEGER AS position, unnest(words) AS term
FROM (SELECT review_id, {TERMS} AS words FROM archive)"""

REMOVE_CUSTOM_STOP_WORDS = f"""WITH {ARCHIVE},
lists AS (SELECT list_name, list({lower("word")}) AS listed FROM stop_lists GROUP BY list_name),
cleaned AS (
    SELECT list_name, review_id, words, list_filter(words, lambda token: NOT list_contains(listed, token)) AS kept
    FROM (SELECT review_id, {TOKENS} AS words FROM archive), lists)
SELECT list_name, review_id, len(words)::INTEGER AS n_tokens, len(kept)::INTEGER AS n_kept,
    coalesce(array_to_string(kept, ' '), '') AS kept_text
FROM cleaned"""

HASHING_TF = f"WITH {_ARCHIVE_TERMS} SELECT doc AS review_id, bucket, tf FROM counts"

IDF_FIT = f"WITH {_ARCHIVE_TERMS} SELECT * FROM idf"

TFIDF_TRANSFORM = f"""WITH {_ARCHIVE_TERMS}
SELECT doc AS review_id, bucket, tf * idf.idf AS tfidf FROM counts JOIN idf USING (bucket)"""

TFIDF_HOLDOUT = f"""WITH {ARCHIVE},
{tfidf_ctes("SELECT review_id AS doc, * FROM rated", fitted_where="split = 'train'")}
SELECT review_id, bucket, split, label, tf * idf.idf AS tfidf
FROM counts JOIN idf USING (bucket) JOIN documents USING (doc)"""

IDF_BY_FOLD_AND_WIDTH = f"""WITH {ARCHIVE},
{hashed_terms_ctes("SELECT review_id AS doc, * FROM rated WHERE split = 'train'")},
fitted AS (
    SELECT doc, held_out_fold FROM documents JOIN unnest([0, 1, 2]) folds(held_out_fold) ON fold <> held_out_fold),
sizes AS (SELECT held_out_fold, count(*) AS num_docs FROM fitted GROUP BY ALL),
frequencies AS (
    SELECT num_features, held_out_fold, {bucket("num_features")} AS bucket, count(DISTINCT doc) AS doc_freq
    FROM fitted JOIN occurrences USING (doc) JOIN term_hashes USING (term),
        unnest([100, 10000, 100000]) widths(num_features)
    GROUP BY ALL)
SELECT *, ln((num_docs + 1) / (doc_freq + 1)) AS idf FROM frequencies JOIN sizes USING (held_out_fold)"""

IDF_INCREMENTAL_UPDATE = f"""WITH {CURRENT_REVIEWS},
{tfidf_ctes("SELECT review_id AS doc, review_body FROM current_reviews")}
SELECT * FROM idf WHERE doc_freq > 0"""
