"""DuckDB SQL equivalents of the exact (non-approximate) queries in ``vocabulary``."""

from starlex.plans.common_sql import ARCHIVE, EVENTS, bucket, hashed_terms_ctes


def _top_terms_sql(source_table: str, group: str, count: int) -> str:
    return f"""WITH {ARCHIVE}, {hashed_terms_ctes(f"SELECT review_id AS doc, * FROM {source_table}")},
frequencies AS (SELECT term, count(DISTINCT doc) AS doc_freq FROM occurrences GROUP BY term),
uses AS (
    SELECT {group}, term, count(*) AS occurrences FROM occurrences JOIN documents USING (doc)
    WHERE term <> '' AND {group} IS NOT NULL GROUP BY ALL),
scores AS (
    SELECT *, uses.occurrences * ln(((SELECT count(*) FROM documents) + 1) / (doc_freq + 1)) AS score
    FROM uses JOIN frequencies USING (term))
SELECT {group}, row_number() OVER (PARTITION BY {group} ORDER BY score DESC, term)::INTEGER AS rank,
    term, scores.occurrences, doc_freq, score
FROM scores QUALIFY rank <= {count}"""


TOP_TERMS_BY_RATING = _top_terms_sql("rated", "label", 20)

PRODUCT_KEYWORDS = (
    f"SELECT * EXCLUDE (doc_freq) FROM ({_top_terms_sql('archive', 'product_id', 5)})"
)

HASH_COLLISION_REPORT = f"""WITH {ARCHIVE}, {hashed_terms_ctes("SELECT review_id AS doc, review_body FROM archive")},
widths AS (SELECT unnest([100, 10000, 100000]) AS num_features),
loads AS (
    SELECT num_features, {bucket("num_features")} AS bucket, count(DISTINCT term) AS terms, count(*) AS uses
    FROM occurrences JOIN term_hashes USING (term), widths GROUP BY ALL)
SELECT num_features, coalesce(sum(terms), 0)::BIGINT AS n_terms, count(bucket) AS used_buckets,
    count(*) FILTER (terms > 1) AS shared_buckets, coalesce(max(terms), 0) AS max_terms,
    sum(IF(terms > 1, uses, 0)) / sum(uses) AS shared_share
FROM widths LEFT JOIN loads USING (num_features) GROUP BY num_features"""

_ARCHIVE_AND_FEED = """SELECT ['review', review_id::VARCHAR] AS doc, NULL::DATE AS day, review_body FROM archive
    UNION ALL SELECT ['event', event_id::VARCHAR], received_at::DATE, review_body FROM events
    WHERE review_body IS NOT NULL"""

VOCABULARY_DRIFT = f"""WITH {ARCHIVE}, {EVENTS}, {hashed_terms_ctes(_ARCHIVE_AND_FEED)},
uses AS (
    SELECT doc, day, term, {bucket(100_000)} AS bucket
    FROM documents LEFT JOIN occurrences USING (doc) LEFT JOIN term_hashes USING (term)),
known AS (SELECT DISTINCT term, bucket FROM uses WHERE day IS NULL AND term IS NOT NULL)
SELECT day, count(DISTINCT doc) AS n_events, count(term) AS n_terms,
    count(term) FILTER (term NOT IN (SELECT term FROM known)) AS n_new_terms,
    count(term) FILTER (bucket NOT IN (SELECT bucket FROM known)) AS n_new_bucket_terms
FROM uses WHERE day IS NOT NULL GROUP BY day"""
