"""Build a Merkle manifest of a dataset: one root hash for the dataset and a short inclusion proof for each row.

Each group has a Merkle tree over its rows in key order, and a top-level tree combines the groups' subroots.
Each tree level is a DataFrame of indexed nodes. A self-join on computed sibling indices gives every node its
proof step, and the first child of each parent then emits the parent row. Proofs are propagated top-down.

Every join key includes the node index, so large groups cause no skew, and each level is materialized to shared
storage. The text is read once; all later stages operate on digests, using only Spark SQL.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlex.llm.frames import quoted_col, with_sorted_index, materialize
from starlex.runtime import stored

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_OUTPUT_COLUMNS = ("position", "leaf", "subroot", "proof")
_PROOF_SCHEMA = "array<struct<before: string, after: string>>"

# Materialize the proofs after this many top-down joins, so the query plan does not grow with tree depth.
_LEVELS_PER_PLAN = 5

# Target nodes per partition. Levels shrink quickly, so the upper ones are coalesced to avoid tiny tasks.
_NODES_PER_TASK = 8_192


class _TreeLevel(NamedTuple):
    nodes: DataFrame
    tasks: int


@dataclass(frozen=True)
class Manifest:
    """A Merkle manifest: one row in ``entries`` per dataset row, and the ``root`` hash (None for an empty dataset).

    Each entry has its ``position`` within its group, its ``leaf`` hash, the group's ``subroot`` and its ``proof``:
    for each level from leaf to root, the digests of the siblings ``before`` and ``after`` the node on that path.
    """

    entries: DataFrame
    root: str | None


def leaf_digest(fields: Sequence[Column]) -> Column:
    """Return the hex SHA-256 of the fields, each encoded as ``<UTF-8 byte length>:<text>``, or ``-`` if null."""
    texts = [field.cast("string") for field in fields]
    encoded = (
        F.coalesce(
            F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")
        )
        for text in texts
    )
    return F.sha2(F.concat(*encoded), 256)


def root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and its proof. It matches the manifest root only for the recorded leaf."""
    return F.aggregate(
        proof,
        leaf,
        lambda acc, step: F.sha2(F.concat(step["before"], acc, step["after"]), 256),
    )


def proof_digest(proof: Column) -> Column:
    """Return the hex SHA-256 of all sibling digests in a proof, concatenated level by level, left to right."""
    return F.sha2(
        F.array_join(
            F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""
        ),
        256,
    )


def build_manifest(
    docs_df: DataFrame,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    key: str = "doc_id",
    group: str = "lang",
    arity: int = 2,
    keep: Sequence[str] = (),
) -> Manifest:
    """Hash each row's ``fields`` into a leaf and build the Merkle trees, with ``arity`` children per parent.

    A parent is the hash of its children's hex digests; the last parent in a level may have as few as one child.
    A single leaf is its own subroot, and a single subroot is the root. Keys and groups are sorted ascending with
    nulls first, and ties on the key are broken by leaf hash. Duplicate rows each get their own position. Null and
    empty fields hash differently, long texts are not truncated, and empty input produces no entries. Entries
    include ``key``, ``group`` and the ``keep`` columns, unless their names collide with an output column; other
    columns are not read.
    """
    if arity < 2:
        raise ValueError("A parent needs room for at least two children.")
    passthrough_cols = [
        name
        for name in dict.fromkeys((key, group, *keep))
        if name.lower() not in _OUTPUT_COLUMNS
    ]
    hashed_df = docs_df.select(
        F.struct(quoted_col(group).alias("name")).alias("tree"),
        quoted_col(key).alias("key"),
        leaf_digest([quoted_col(name) for name in fields]).alias("digest"),
        F.monotonically_increasing_id().alias("arrival"),
        F.struct(*map(quoted_col, dict.fromkeys((key, *passthrough_cols)))).alias(
            "row"
        ),
    )
    # "arrival" only breaks ties between identical leaves, so a heavily duplicated row can span several partitions.
    leaves_df = with_sorted_index(
        stored(hashed_df, "leaves"), ["key", "digest", "arrival"], "tree"
    ).drop("key", "arrival")
    levels, subroots_df = _build_tree_levels(leaves_df, arity)
    top_leaves_df = with_sorted_index(
        subroots_df.select(F.col("tree").alias("row"), "digest"), ["row"]
    ).withColumn("tree", F.lit(0))
    top_levels, root_df = _build_tree_levels(top_leaves_df, arity)

    top_proofs_df = _propagate_proofs(
        top_levels, root_df.withColumn("proof", F.array().cast(_PROOF_SCHEMA))
    )
    top_proofs_df = top_proofs_df.select(
        F.col("row").alias("tree"), F.col("digest").alias("subroot"), "proof"
    )
    leaf_proofs_df = _propagate_proofs(
        levels, top_proofs_df.withColumn("index", F.lit(0).cast("long")), "subroot"
    )
    entries_df = leaf_proofs_df.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols),
        F.col("index").alias("position"),
        F.col("digest").alias("leaf"),
        "subroot",
        "proof",
    )
    return Manifest(entries_df, root_df.agg(F.max("digest")).first()[0])


def audit_dataset(
    docs_df: DataFrame,
    manifest: Manifest,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    key: str = "doc_id",
) -> DataFrame:
    """Reconcile a dataset with a manifest, returning each ``key`` and ``leaf`` whose row counts differ.

    ``proven`` counts manifest entries and ``found`` counts dataset rows. Only the root is trusted, so an entry
    counts only if its proof verifies against it. An inserted row is found but not proven, a deleted row is proven
    but not found, and a modified row appears as both. The result is empty for an unchanged dataset.
    """
    verified_df = manifest.entries.filter(
        root_from_proof(F.col("leaf"), F.col("proof")) == F.lit(manifest.root)
    )
    expected_df = verified_df.select(
        quoted_col(key).alias("key"), "leaf", F.lit(True).alias("listed")
    )
    actual_df = docs_df.select(
        quoted_col(key),
        leaf_digest([quoted_col(name) for name in fields]),
        F.lit(False),
    )
    count_exprs = F.count_if("listed").alias("proven"), F.count_if(
        ~F.col("listed")
    ).alias("found")
    counts_df = expected_df.union(actual_df).groupBy("key", "leaf").agg(*count_exprs)
    return counts_df.filter("proven != found").withColumnRenamed("key", key)


def _build_tree_levels(
    nodes_df: DataFrame, arity: int
) -> tuple[list[_TreeLevel], DataFrame]:
    """Return the materialized tree levels, bottom-up, and the roots. ``size`` is a tree's node count at a level."""
    num_leaves, num_trees, max_size = nodes_df.agg(
        F.count("*"), F.count_if(F.col("index") == 0), F.max("size")
    ).first()
    levels = []
    while not levels or arity ** len(levels) < (max_size or 0):
        num_partitions = (
            1 + (num_leaves // arity ** len(levels) + num_trees) // _NODES_PER_TASK
        )
        levels.append(
            _TreeLevel(
                materialize(
                    _with_siblings(nodes_df, arity).coalesce(num_partitions),
                    "tree-level",
                ),
                num_partitions,
            )
        )
        nodes_df = _build_parent_level(levels[-1].nodes, arity)
    return levels, nodes_df


def _with_siblings(nodes_df: DataFrame, arity: int) -> DataFrame:
    """Add each node's ``parent`` and the sibling digests ``before`` and ``after`` it, with one self-join per offset."""
    index = F.col("index")
    joined_df = nodes_df
    left_siblings = []
    right_siblings = []
    slot = index % arity
    for offset in range(1, arity):
        join_index = (
            index.bitwiseXOR(1)
            if arity == 2
            else index - slot + F.pmod(slot - offset, F.lit(arity))
        )
        siblings_df = nodes_df.select(
            "tree",
            join_index.alias("index"),
            F.col("digest").alias(f"sibling_{offset}"),
        )
        joined_df = joined_df.join(siblings_df, ["tree", "index"], "left")
        left_siblings.append(F.when(slot + offset >= arity, F.col(f"sibling_{offset}")))
        right_siblings.append(F.when(slot + offset < arity, F.col(f"sibling_{offset}")))
    return joined_df.select(
        *nodes_df.columns,
        F.expr(f"index div {arity}").alias("parent"),
        F.concat_ws("", *left_siblings).alias("before"),
        F.concat_ws("", *right_siblings).alias("after"),
    )


def _build_parent_level(level_df: DataFrame, arity: int) -> DataFrame:
    """Compute the next level up. The root of a completed tree passes through unchanged."""
    digest = F.when(
        F.col("size") > 1, F.sha2(F.concat("digest", "after"), 256)
    ).otherwise(F.col("digest"))
    size = F.expr(f"(size + {arity - 1}) div {arity}")
    first_children_df = level_df.filter(F.col("index") % arity == 0)
    return first_children_df.select(
        "tree",
        F.col("parent").alias("index"),
        size.alias("size"),
        digest.alias("digest"),
    )


def _propagate_proofs(
    levels: list[_TreeLevel], roots_df: DataFrame, *inherited_cols: str
) -> DataFrame:
    """Return the leaf level with proofs. Each node's ``proof`` is its own step followed by its parent's proof."""
    nodes_df = roots_df
    for height, level in reversed(list(enumerate(levels))):
        parents_df = nodes_df.select(
            "tree", F.col("index").alias("parent"), "proof", *inherited_cols
        )
        extended_proof = F.concat(F.array(F.struct("before", "after")), "proof")
        nodes_df = level.nodes.join(parents_df, ["tree", "parent"]).coalesce(
            level.tasks
        )
        nodes_df = nodes_df.withColumn(
            "proof", F.when(F.col("size") > 1, extended_proof).otherwise(F.col("proof"))
        )
        if height and height % _LEVELS_PER_PLAN == 0:
            nodes_df = materialize(
                nodes_df.select("tree", "index", "proof", *inherited_cols), "proofs"
            )
    return nodes_df
