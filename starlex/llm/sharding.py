"""Assign documents to shards by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child gets an exponential draw with a rate equal to its weight, and the key goes to the
child with the smallest draw, as in the straw buckets of Weil et al., "CRUSH: Controlled, Scalable, Decentralized
Placement of Replicated Data" (SC 2006). A shard's draw is derived from a hash of the key and the shard's path.
A rack or region takes the minimum draw of its children, which is exponential with a rate equal to its total weight.

A subtree's draw therefore changes only if a weight inside it changes. Reweighting, adding or decommissioning a
shard moves rows into or out of that shard only, never between two subtrees whose weights are unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlex.llm.arrays import mix64, stable_hash
from starlex.llm.frames import quoted_col, with_salted_row_number

_TOPOLOGY_LEVELS = ("region", "rack", "number")


@dataclass(frozen=True)
class Shard:
    """A leaf of the shard tree. A rack's or region's weight is the total weight of its active shards."""

    number: int
    region: str
    rack: str
    weight: float = 1.0
    in_service: bool = True


def build_shard_tree(
    in_service: int, regions: int = 4, racks: int = 4, per_rack: int = 4
) -> list[Shard]:
    """Build equal-weight shards, numbered round-robin across regions and racks, with the first ``in_service`` active."""
    capacity = regions * racks * per_rack
    if not 0 < in_service <= capacity:
        raise ValueError(f"This tree holds from 1 to {capacity} shards.")
    return [
        Shard(
            number,
            f"region-{number % regions}",
            f"rack-{number // regions % racks}",
            in_service=number < in_service,
        )
        for number in range(capacity)
    ]


def shard_for_key(key: Column, tree: Sequence[Shard]) -> Column:
    """Return the shard number for each key. The result depends only on the key's string form and the tree."""
    shards = list(tree)
    active_shards = [shard for shard in shards if shard.in_service]
    if (
        not active_shards
        or min(shard.weight for shard in shards) <= 0
        or len({s.number for s in shards}) < len(shards)
    ):
        raise ValueError(
            "A tree needs distinct shard numbers, positive weights and a shard in service."
        )

    def map_to_shards(hashes: pa.Array) -> pa.Array:
        return pa.array(
            _select_shard(active_shards, np.asarray(hashes).view(np.uint64))[1]
        )

    return F.arrow_udf(map_to_shards, "int")(F.xxhash64(key.cast("string")))


def assign_shards(
    docs: DataFrame,
    tree: Sequence[Shard],
    key: str = "doc_id",
    ties: Sequence[str] = (),
    stripes: int = 1024,
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based row number within the shard.

    Slots are ordered by a hash of ``key`` and the tie-breaker columns ``ties``; up to ``stripes`` tasks number
    each shard. Rows with equal keys, including null, share a shard but get distinct slots. The text is not read,
    so it may be null, empty or long. Empty input yields empty output. Other columns pass through, but existing
    ``shard`` and ``slot`` columns are overwritten.
    """
    return with_salted_row_number(
        docs.withColumn("shard", shard_for_key(quoted_col(key), tree)),
        "shard",
        [key, *ties],
        "slot",
        stripes,
    )


def write_shards(
    docs: DataFrame, tree: Sequence[Shard], output_dir: str, key: str = "doc_id"
) -> None:
    """Write the documents as Parquet, partitioned by shard, to ``output_dir``, which must not already exist."""
    assign_shards(docs, tree, key).hint("rebalance", "shard").write.partitionBy(
        "shard"
    ).parquet(output_dir)


def _select_shard(
    shards: list[Shard], key_hashes: np.ndarray, path: tuple = ()
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's minimum draw and selected shard number in the subtree at ``path``, whose leaves are ``shards``."""
    if len(path) == len(_TOPOLOGY_LEVELS):
        uniform = (
            (
                mix64(key_hashes ^ np.uint64(stable_hash(repr(path).encode())))
                >> np.uint64(12)
            )
            + 0.5
        ) / 2.0**52
        return -np.log(uniform) / shards[0].weight, np.full(
            len(key_hashes), shards[0].number, np.int32
        )
    children: dict[object, list[Shard]] = {}
    for shard in shards:
        children.setdefault(getattr(shard, _TOPOLOGY_LEVELS[len(path)]), []).append(
            shard
        )
    min_draws = np.full(len(key_hashes), np.inf)
    selected_shards = np.zeros(len(key_hashes), np.int32)
    for name in sorted(children):
        draws, shard_numbers = _select_shard(children[name], key_hashes, (*path, name))
        min_draws, selected_shards = np.minimum(draws, min_draws), np.where(
            draws < min_draws, shard_numbers, selected_shards
        )
    return min_draws, selected_shards
