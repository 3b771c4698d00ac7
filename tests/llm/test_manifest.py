import hashlib
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from starlex.llm.manifest import (
    audit_dataset,
    build_manifest,
    root_from_proof,
    proof_digest,
)
from starlex.runtime import create_small_df, stored
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    assert_passed_through,
    sort_rows,
    documents,
    edge_case_rows,
)

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"

# The fullwidth letter sorts before the emoji in UTF-8, but after it in UTF-16.
LANGUAGES = ["en"] * 5 + ["de", None, "", "ｚ", "😀"]
ROWS = [
    (
        doc_id,
        None if i % 4 else "wéb",
        LANGUAGES[i % 10],
        text and len(text) or None,
        text,
    )
    for i, (doc_id, text) in enumerate(
        edge_case_rows() + [(-n, f"text {n}") for n in range(24)]
    )
] + [(7, "a", "lone", 0, ""), *[(8, "a", "en", 1, "x")] * 3]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_leaf_hash(row):
    return sha256(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def reference_merkle_tree(nodes, arity):
    """Return the Merkle root and each leaf's proof (its left and right siblings at every level)."""
    positions = list(range(len(nodes)))
    proofs = [[] for _ in nodes]
    while len(nodes) > 1:
        sibling_groups = [
            nodes[start : start + arity] for start in range(0, len(nodes), arity)
        ]
        for leaf, position in enumerate(positions):
            positions[leaf], offset = divmod(position, arity)
            proofs[leaf].append(
                (
                    "".join(sibling_groups[positions[leaf]][:offset]),
                    "".join(sibling_groups[positions[leaf]][offset + 1 :]),
                )
            )
        nodes = [sha256("".join(siblings)) for siblings in sibling_groups]
    return nodes[0], proofs


def reference_manifest(rows, arity=2):
    """Return the Merkle root and a ``(row, position, leaf, subroot, proof)`` entry for each row."""
    languages = sorted(
        {row[2] for row in rows},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    )
    sorted_rows = sorted(
        rows,
        key=lambda row: (row[0] is not None, row[0] or 0, reference_leaf_hash(row)),
    )
    groups = [[row for row in sorted_rows if row[2] == lang] for lang in languages]
    subtrees = [
        reference_merkle_tree(list(map(reference_leaf_hash, group)), arity)
        for group in groups
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    return root, [
        (
            row,
            position,
            reference_leaf_hash(row),
            subroot,
            proofs[position] + subroot_proof,
        )
        for group, (subroot, proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs, strict=True
        )
        for position, row in enumerate(group)
    ]


@pytest.mark.parametrize("arity", [2, 3, 5])
def test_entries_match_reference_and_proofs_verify_against_root(spark, arity):
    manifest = build_manifest(
        create_small_df(spark, ROWS, SCHEMA).repartition(3), arity=arity
    )
    check_columns = root_from_proof(F.col("leaf"), F.col("proof")).alias(
        "folded"
    ), proof_digest(F.col("proof")).alias("digest")
    actual = manifest.entries.select("*", *check_columns).collect()
    root, expected = reference_manifest(ROWS, arity)
    assert {manifest.root, *(row.folded for row in actual)} == {root}
    assert sort_rows(
        (*row[:5], list(map(tuple, row.proof))) for row in actual
    ) == sort_rows((row[0], row[2], *entry) for row, *entry in expected)
    assert all(row.digest == sha256("".join(map("".join, row.proof))) for row in actual)


def test_audit_detects_modified_missing_added_and_forged_rows(spark):
    rows = [(doc_id, "a", "en", 1, str(doc_id)) for doc_id in range(5)]
    manifest = build_manifest(create_small_df(spark, rows, SCHEMA), arity=4)
    manifest = replace(manifest, entries=stored(manifest.entries, "entries"))
    assert audit_dataset(create_small_df(spark, rows, SCHEMA), manifest).count() == 0

    modified_row = (0, "a", "en", 1, "other")
    modified_df = create_small_df(spark, [modified_row, *rows[2:], rows[4]], SCHEMA)
    assert sort_rows(audit_dataset(modified_df, manifest).drop("leaf").collect()) == [
        (0, 0, 1),
        (0, 1, 0),
        (1, 1, 0),
        (4, 1, 2),
    ]
    forged_entries_df = manifest.entries.replace(
        reference_leaf_hash(rows[0]), reference_leaf_hash(modified_row), "leaf"
    )
    assert (0, 0, 1) in sort_rows(
        audit_dataset(modified_df, replace(manifest, entries=forged_entries_df))
        .drop("leaf")
        .collect()
    )


def test_root_is_leaf_for_single_row_and_none_for_empty_table(spark):
    manifest = build_manifest(
        documents(spark, [(1, "a")]),
        ["doc_id", "text"],
        group="a.b",
        keep=CONFLICTING_COLUMNS,
    )
    assert sort_rows(manifest.entries.select("leaf", "subroot", "proof").collect()) == [
        (manifest.root, manifest.root, [])
    ]
    assert manifest.root == sha256("1:11:a")
    assert_passed_through(manifest.entries)
    empty_manifest = build_manifest(create_small_df(spark, [], SCHEMA))
    assert (empty_manifest.root, empty_manifest.entries.count()) == (None, 0)


def test_handles_name_collisions_with_internal_columns(spark):
    schema = "index long, tree string, digest string, leaf string"
    docs_df = create_small_df(spark, [(1, "t", "d", "l"), (2, "t", "e", "l")], schema)
    manifest = build_manifest(
        docs_df, docs_df.columns, key="index", group="tree", keep=["digest", "leaf"]
    )
    leaves = [reference_leaf_hash(row) for row in docs_df.collect()]
    assert manifest.root == sha256("".join(leaves))
    actual = manifest.entries.select("index", "digest", "leaf").collect()
    assert sort_rows(actual) == [(1, "d", leaves[0]), (2, "e", leaves[1])]
