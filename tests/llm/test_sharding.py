import math
from collections import Counter
from dataclasses import replace
from operator import attrgetter

import pytest
from pyspark.sql import functions as F

from starlex.llm.arrays import stable_hash
from starlex.llm.sharding import (
    Shard,
    assign_shards,
    build_shard_tree,
    shard_for_key,
    write_shards,
)
from tests.llm.corpus import (
    assert_passed_through,
    sort_rows,
    documents,
    splitmix64_finalize,
    edge_case_rows,
)


def collect_shard_assignments(spark, *trees):
    return (
        spark.range(30_000)
        .select(*(shard_for_key(F.col("id"), tree) for tree in trees))
        .collect()
    )


def reference_shard(key_hash, tree):
    """Select the region, then the rack, then the shard with the lowest weighted rendezvous hashing score."""

    def compute_score(shard):
        seed = stable_hash(repr((shard.region, shard.rack, shard.number)).encode())
        return (
            -math.log(((splitmix64_finalize(key_hash ^ seed) >> 12) + 0.5) / 2**52)
            / shard.weight
        )

    candidates = [shard for shard in tree if shard.in_service]
    for level_key in map(attrgetter, ("region", "rack", "number")):
        children = [
            [shard for shard in candidates if level_key(shard) == name]
            for name in set(map(level_key, candidates))
        ]
        candidates = min(children, key=lambda child: min(map(compute_score, child)))
    return candidates[0].number


def test_adding_shards_moves_rows_only_to_new_shards(spark):
    shard_counts = (1, 2, 15, 16, 17, 40, 41)
    rows = collect_shard_assignments(spark, *map(build_shard_tree, shard_counts))
    for i, (count, next_count) in enumerate(
        zip(shard_counts, shard_counts[1:], strict=False)
    ):
        moved = [row[i + 1] for row in rows if row[i] != row[i + 1]]
        assert set(moved) == set(range(count, next_count))
        assert len(moved) / len(rows) == pytest.approx(1 - count / next_count, abs=0.01)


def test_distribution_follows_weights_and_rebalancing_is_limited_to_changed_path(spark):
    tree = build_shard_tree(8, regions=2, racks=2, per_rack=2)
    reweighted_tree = [
        replace(shard, weight=3.0) if shard.number == 0 else shard for shard in tree
    ]
    rows = collect_shard_assignments(spark, tree, reweighted_tree)
    rows_per_shard = Counter(after for _, after in rows)
    assert [rows_per_shard[i] / len(rows) for i in range(8)] == pytest.approx(
        [0.3] + [0.1] * 7, abs=0.01
    )
    for before, after in {
        (tree[before], tree[after]) for before, after in rows if before != after
    }:
        assert after.region == tree[0].region
        assert before.region != after.region or after.rack == tree[0].rack
        assert (before.region, before.rack) != (
            after.region,
            after.rack,
        ) or after.number == 0


@pytest.mark.parametrize(
    "change", [{"weight": 3.0}, {"weight": 0.5}, {"in_service": False}]
)
def test_partially_filled_tree_moves_rows_only_to_or_from_changed_shard(spark, change):
    first, *others = build_shard_tree(40)
    rows = collect_shard_assignments(
        spark, [first, *others], [replace(first, **change), *others]
    )
    moved = [row for row in rows if row[0] != row[1]]
    weight = change.get("weight", 0)
    assert {row[weight > 1] for row in moved} == {0}
    assert len(moved) / len(rows) == pytest.approx(
        abs(weight / (39 + weight) - 1 / 40), abs=0.004
    )


def test_shard_assignment_matches_reference(spark):
    tree = [
        replace(shard, weight=1 + shard.number % 3) for shard in build_shard_tree(40)
    ]
    docs_df = documents(
        spark, edge_case_rows() + [(doc_id, None) for doc_id in range(300)]
    )
    actual = docs_df.select(
        F.xxhash64(F.col("doc_id").cast("string")),
        shard_for_key(F.col("doc_id"), tree[::-1]),
    ).collect()
    assert all(shard == reference_shard(key_hash, tree) for key_hash, shard in actual)


def test_slots_are_contiguous_and_independent_of_partitioning(spark):
    docs_df = documents(
        spark,
        edge_case_rows()
        + [(doc_id, "x") for doc_id in range(200)]
        + [(5, "hot")] * 100,
    )
    sharded_df = assign_shards(docs_df, build_shard_tree(5), ties=["text"], stripes=7)
    rows = sharded_df.select("doc_id", "text", "shard", "slot").collect()
    assert sort_rows(row[:2] for row in rows) == sort_rows(
        docs_df.select("doc_id", "text").collect()
    )
    for shard in range(5):
        slots = sorted(row.slot for row in rows if row.shard == shard)
        assert slots == list(range(len(slots)))
    assert len({(row.doc_id, row.shard) for row in rows}) == len(
        {row.doc_id for row in rows}
    )
    repartitioned_df = assign_shards(
        docs_df.repartition(2), build_shard_tree(5), ties=["text"], stripes=7
    )
    assert sort_rows(
        repartitioned_df.select("doc_id", "text", "shard", "slot").collect()
    ) == sort_rows(rows)
    assert_passed_through(sharded_df, ("shard", "slot"))
    assert assign_shards(documents(spark, []), build_shard_tree(5)).count() == 0


def test_write_shards_preserves_all_documents(spark, tmp_path):
    write_shards(
        documents(spark, edge_case_rows()),
        build_shard_tree(3),
        str(tmp_path / "shards"),
    )
    assert sort_rows(
        spark.read.parquet(str(tmp_path / "shards")).select("doc_id", "text").collect()
    ) == sort_rows(edge_case_rows())


def test_rejects_invalid_shard_trees(spark):
    with pytest.raises(ValueError):
        build_shard_tree(65)
    with pytest.raises(ValueError):
        shard_for_key(F.lit(1), [Shard(0, "north", "one", in_service=False)])
