"""Check each exact batch query against its DuckDB reference SQL and validate its physical plan."""

import pytest

from starlex.plans import (
    corpus,
    corpus_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    scoring,
    scoring_sql,
    vocabulary,
    vocabulary_sql,
)
from tests.comparing import assert_matches_sql, get_executed_plan

SQL_MODULE_BY_QUERY_MODULE = {
    corpus: corpus_sql,
    evaluation: evaluation_sql,
    features: features_sql,
    scoring: scoring_sql,
    vocabulary: vocabulary_sql,
}

# Each SQL constant is named after its query function, in uppercase.
QUERY_CASES = [
    pytest.param(getattr(query_module, name.lower()), statement, id=name.lower())
    for query_module, sql_module in SQL_MODULE_BY_QUERY_MODULE.items()
    for name, statement in vars(sql_module).items()
    if name[0].isupper() and statement.startswith(("WITH", "SELECT"))
]

FORBIDDEN_PLAN_OPERATORS = (
    "EvalPython",
    "InPandas",
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
)


def test_all_sql_statements_are_discovered():
    assert len(QUERY_CASES) == 44


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize(("query", "statement"), QUERY_CASES)
def test_query_matches_reference_sql(spark, request, tables, query, statement):
    tables_dir = request.getfixturevalue(tables)
    result_df = query(spark, tables_dir)
    assert not [
        operator
        for operator in FORBIDDEN_PLAN_OPERATORS
        if operator in get_executed_plan(result_df)
    ]
    assert_matches_sql(result_df, tables_dir, statement)


@pytest.mark.parametrize(
    "query",
    [
        corpus.cast_label,
        corpus.split_by_text,
        corpus.kfold_assign,
        features.remove_custom_stop_words,
        features.hashing_tf,
        scoring.predict_ratings,
        scoring.large_prediction_errors,
        scoring.explain_predictions,
    ],
)
def test_row_wise_queries_do_not_shuffle(spark, data_dir, query):
    assert "Exchange" not in get_executed_plan(query(spark, data_dir))


def test_scans_use_predicate_pushdown_and_column_pruning(spark, data_dir):
    plan = get_executed_plan(scoring.predict_ratings(spark, data_dir))
    assert "PushedFilters: [IsNotNull(review_body)]" in plan
    assert "ReadSchema: struct<review_id:bigint,review_body:string>" in plan


def test_filtering_on_prediction_scores_each_review_once(spark, data_dir):
    assert (
        get_executed_plan(scoring.large_prediction_errors(spark, data_dir)).count(
            "lambdafunction"
        )
        == 1
    )
