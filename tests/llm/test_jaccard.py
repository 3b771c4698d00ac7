import random

import pytest

from starlex.llm import jaccard
from starlex.llm.components import connected_components
from starlex.llm.jaccard import (
    JoinSettings,
    drop_near_duplicates,
    group_documents,
    link_documents,
)
from starlex.runtime import create_small_df, stored
from tests.llm.corpus import (
    assert_passed_through,
    sort_rows,
    documents,
    edge_case_rows,
    generate_text,
)


def reference_clusters(rows, options):
    shingle_sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - options.words + 1, 1) if words else 0)
        shingle_sets.append(
            {tuple(words[start : start + options.words]) for start in starts}
        )

    def is_similar(left, right):
        overlap = len(left & right)
        return overlap and 100 * overlap >= options.percent * (
            len(left) + len(right) - overlap
        )

    neighbors = [
        [
            j
            for j, right in enumerate(shingle_sets)
            if i != j and is_similar(left, right)
        ]
        for i, left in enumerate(shingle_sets)
    ]
    for index, (doc_id, _) in enumerate(rows):
        component = [index]
        for member in component:
            component += [
                neighbor for neighbor in neighbors[member] if neighbor not in component
            ]
        component_id = min(
            (rows[member][0] for member in component if rows[member][0] is not None),
            default=None,
        )
        yield doc_id, len(shingle_sets[index]), len(neighbors[index]), component_id


def generate_near_duplicates(seed, num_texts, num_words, vocab_size):
    """Generate chains of near-duplicates by replacing, deleting or inserting a few words in earlier texts."""
    rng = random.Random(seed)
    texts = [
        generate_text(f"{seed}-{i}", num_words, vocab_size).split() for i in range(3)
    ]
    while len(texts) < num_texts:
        variant = list(rng.choice(texts))
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(variant) + 1)
            inserted = (
                generate_text(rng.random(), rng.randrange(2), vocab_size)
                .upper()
                .split()
            )
            variant[position : position + rng.randrange(2)] = inserted
        texts.append(variant)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize(
    "options",
    [
        JoinSettings(4, 85),
        JoinSettings(5, 80, tile_classes=4, block_bytes=30_000),
        JoinSettings(1, 60, 7),
    ],
)
def test_links_and_components_match_all_pairs_reference(spark, options):
    texts = (
        generate_near_duplicates(1, 120, 70, 3000)
        + generate_near_duplicates(2, 80, 9, 12)
        + ["one", "ONE ", "one two"]
    )
    random.Random(3).shuffle(texts)
    rows = list(enumerate(texts)) + edge_case_rows()
    assert sort_rows(
        link_documents(documents(spark, rows), options).collect()
    ) == sort_rows(reference_clusters(rows, options))


@pytest.mark.parametrize(
    "options",
    [JoinSettings(4, 85, tile_classes=3), JoinSettings(1, 75, tile_classes=12)],
)
def test_iterative_grouping_matches_all_pairs_reference(spark, monkeypatch, options):
    monkeypatch.setattr(jaccard, "_PARTNERS", (1, 2, None))
    monkeypatch.setattr(jaccard, "_ENTRIES_PER_PARTNER", 3)
    rows = (
        list(
            enumerate(
                generate_near_duplicates(4, 250, 70, 3000)
                + generate_near_duplicates(5, 150, 9, 12)
            )
        )
        + edge_case_rows()
    )
    expected = [
        (doc_id, num_shingles, component_id)
        for doc_id, num_shingles, _, component_id in reference_clusters(rows, options)
    ]
    assert sort_rows(
        group_documents(documents(spark, rows), options).collect()
    ) == sort_rows(expected)


def test_comparisons_scale_linearly_with_cluster_size(spark, monkeypatch):
    rng = random.Random(0)
    words = generate_text("original", 300).split()
    comparison_counts = []
    original_class_links = jaccard._class_links
    monkeypatch.setattr(
        jaccard,
        "_class_links",
        lambda *args: comparison_counts.append(args[0].count())
        or original_class_links(*args),
    )
    deletions = [rng.sample(range(300), 3) for _ in range(3200)]
    rows = [
        (doc_id, " ".join(word for i, word in enumerate(words) if i not in deleted))
        for doc_id, deleted in enumerate(deletions)
    ]
    grouped_df = group_documents(documents(spark, rows), JoinSettings(tile_classes=16))
    assert grouped_df.groupBy("component_id").count().collect() == [(0, 3200)]
    assert sum(comparison_counts) < 6 * 3200 / 16


def test_keeps_one_document_per_cluster(spark):
    # Documents 1 and 2 have a Jaccard similarity of exactly 8/10; document 3 has only 7/11 with either.
    rows = [
        (2, "a b c d e f g h i"),
        (1, "a b c d e f g h j"),
        (3, "a b c d e f g k l"),
        *edge_case_rows(),
    ]
    deduped_df = drop_near_duplicates(
        documents(spark, rows), JoinSettings(words=1, percent=80)
    )
    assert sort_rows(deduped_df.select("doc_id", "text").collect()) == sort_rows(
        set(rows[1:])
    )
    assert_passed_through(deduped_df)


def count_shuffled_text_rows(plan):
    """Count the rows in an executed plan that were shuffled by exchanges with a string column."""
    name = plan.nodeName()
    if name == "AdaptiveSparkPlan":
        return count_shuffled_text_rows(plan.executedPlan())
    if name.endswith("QueryStage"):
        return count_shuffled_text_rows(plan.plan())
    child_rows = sum(
        count_shuffled_text_rows(plan.children().apply(i))
        for i in range(plan.children().size())
    )
    shuffles_text = name == "Exchange" and ":string" in plan.schema().catalogString()
    return child_rows + (
        plan.metrics().apply("shuffleRecordsWritten").value() if shuffles_text else 0
    )


def test_deduplicates_repeated_rows_before_shuffling_text(spark):
    rows = [(7, generate_text("repeated", 30))] * 3000 + [
        (doc_id, generate_text(doc_id, 30)) for doc_id in range(5)
    ]
    docs_df = stored(documents(spark, rows), "repeated-row")
    config_key = "spark.sql.autoBroadcastJoinThreshold"
    original_value = spark.conf.get(config_key)
    spark.conf.set(config_key, "-1")
    try:
        deduped_df = drop_near_duplicates(docs_df)
        assert sort_rows(
            (row.doc_id, row.text) for row in deduped_df.collect()
        ) == sort_rows(set(rows))
    finally:
        spark.conf.set(config_key, original_value)
    assert (
        0
        < count_shuffled_text_rows(deduped_df._jdf.queryExecution().executedPlan())
        < 20
    )


def test_empty_table_has_no_links(spark):
    assert link_documents(documents(spark, [])).count() == 0


def test_connected_components_on_long_chain_with_random_ids(spark):
    nodes = random.Random(0).sample(range(1, 500), 120)
    edges_df = create_small_df(
        spark,
        [*zip(nodes, nodes[1:], strict=False), (900, 901), (902, 902)],
        "node long, root long",
    )
    expected = [(node, min(nodes)) for node in nodes if node != min(nodes)] + [
        (901, 900)
    ]
    assert sort_rows(connected_components(edges_df).collect()) == sort_rows(expected)
