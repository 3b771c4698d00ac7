"""An exact self-join of documents on the Jaccard similarity of their word shingles.

It skips work through the relations between sets, after Wang et al., "Leveraging Set Relations in Exact
Set Similarity Join" (VLDB 2017):

1. Shingles are counted and ordered from rare to common. Those that occur once are only counted from
   then on, and documents that agree in size and in all the others become one class.
2. Classes with the same minimum hash, which tend to be near copies, are stored together in bounded tiles.
3. Prefix shingles are indexed. Each list is cut into blocks of one set size, ordered by position, and a
   probe skips the rest of a block from the first position that leaves too few shingles to link.
4. Two tiles that the index pairs are compared exactly. A set's overlaps are derived from those of a
   similar set before it, by looking up only the shingles in which the two differ.

Pairs of documents are never emitted: a comparison yields each class's number of links and one edge.
Shingles are compared by 64-bit hashes.

Components need far fewer comparisons than link counts do, so they are found in rounds. At first a crowded tile
meets only a few partners. The classes whose comparisons were put off are then tiled again by the components found
so far, and tiles of one component are never paired. The last round puts nothing off, so no link is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starlex.llm.arrays import (
    GOLDEN_RATIO_64,
    TokenizedTexts,
    sizes_to_bounds,
    distinct,
    find_sorted,
    mix64,
    bounds_to_segment_ids,
    run_start_mask,
    slice_by_size,
    concat_ranges,
    iter_text_slices,
    unpack_binary,
)
from starlex.llm.blocks import BLOCK_BYTES, DocumentBlocks, HashCounts
from starlex.llm.components import connected_components
from starlex.llm.frames import (
    ddl_to_arrow_schema,
    join_lookup,
    quoted_col,
    materialize,
    unique_column_name,
)
from starlex.runtime import create_small_df, stored

_PROFILES = "size long, signature binary, family long, shingles binary"
_ENTRIES = (
    "shingle long, size long, position long, tile long, load long, component long"
)
_TILE_PAIRS = "light long, heavy long"
_LINKS = "node long, root long, links long"

_STEP = 1 << 19

# How many partners each tile is sure to meet in each round; None is all of them.
_PARTNERS = (4, 32, None)
_ENTRIES_PER_PARTNER = 32


@dataclass(frozen=True)
class JoinSettings:
    """Documents link when their sets of ``words``-word shingles are at least ``percent`` percent similar.

    The other settings bound the memory of a task, and never change the result.
    """

    words: int = 5
    percent: int = 80
    tile_classes: int = 512
    tile_shingles: int = 1 << 18
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the similarity must be from 1 to 100 percent."
            )

    def overlap(self, size, other):
        """The least overlap with which sets of these sizes link."""
        return -(-self.percent * (size + other) // (100 + self.percent))

    def smallest_partner(self, size):
        """The size of the smallest set that a set can link with, which is also its least overlap with any."""
        return -(-self.percent * size // 100)


def group_documents(
    docs: DataFrame,
    settings: JoinSettings = JoinSettings(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row per document: ``key``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest key that links lead to, its own included. Words are split at ASCII white
    space, with A to Z in lower case.

    A text with fewer words than a shingle is one shingle. A null or blank text has none and links with
    nothing; a long one is used whole. A similarity exactly at the threshold links. Every row is a document
    of its own, so repeated rows link with each other. A null key sorts last. An empty table gives an empty
    result, and columns other than ``key`` and ``text`` are not read.
    """
    linked = _run_similarity_join(docs, settings, key, text, _PARTNERS)
    return linked.select("identity.key", "size", "least.key").toDF(
        key, "n_shingles", "component_id"
    )


def link_documents(
    docs: DataFrame,
    settings: JoinSettings = JoinSettings(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """``group_documents`` with ``n_links``, the number of other rows that a document links with.

    Counting takes every comparison, so its work grows with the square of the different texts in one group.
    """
    linked = _run_similarity_join(docs, settings, key, text, [None]).select(
        "identity.key", "size", "links", "least.key"
    )
    return linked.toDF(key, "n_shingles", "n_links", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    settings: JoinSettings = JoinSettings(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep of each component the document with the smallest key, with all its columns.

    Equal keys are decided by a hash of the text, and rows equal in key and text are kept once. Such rows
    are thinned in each task before the shuffle, so that a much repeated one does not load a single task.
    Null, empty and blank texts link with nothing, so they stay. A long text is used whole, a similarity exactly at
    the threshold links, and an empty table stays empty. The other columns may have any names.
    """

    def address(identity: Column) -> Column:
        return F.struct(
            F.xxhash64(identity["key"]).alias("key"), identity["text"].alias("text")
        )

    spare = unique_column_name(docs, "address")
    firsts = _run_similarity_join(docs, settings, key, text, _PARTNERS).where(
        "identity = least"
    )
    kept = firsts.select(address(F.col("identity")).alias(spare))
    addressed = docs.withColumn(spare, address(_row_identity(key, text)))
    return (
        addressed.dropDuplicates([spare])
        .join(kept.distinct(), spare, "semi")
        .drop(spare)
    )


def _row_identity(key: str, text: str) -> Column:
    """Tells rows apart, and orders them by key."""
    text_hash = F.xxhash64(quoted_col(text))
    return F.struct(
        quoted_col(key).isNull().alias("missing"),
        quoted_col(key).alias("key"),
        text_hash.alias("text"),
    )


def _run_similarity_join(
    docs: DataFrame,
    settings: JoinSettings,
    key: str,
    text: str,
    rounds: Sequence[int | None],
) -> DataFrame:
    """Each document's identity and size, the least identity in its component, and the links that were looked at."""
    narrow = docs.select(
        _row_identity(key, text).alias("identity"), quoted_col(text).alias("text")
    )
    blocks = DocumentBlocks.deal(narrow, "identity", "text", settings.block_bytes)
    profiles = materialize(_build_shingle_profiles(blocks, settings), "shingle-sets")
    members = profiles.where("signature is not null")
    classes = members.groupBy("signature", "size", "family").agg(
        F.count("*").alias("copies"),
        F.min("identity").alias("least"),
        F.first("shingles", ignorenulls=True).alias("shingles"),
    )
    shared = (F.length("shingles") / 8).cast("long")
    classes = materialize(
        classes.withColumns(
            {"node": F.monotonically_increasing_id(), "shared": shared}
        ),
        "set-classes",
    )
    links, roots = _compare_in_rounds(classes, blocks, settings, rounds)

    within = 100 * F.col("shared") >= settings.percent * (
        2 * F.col("size") - F.col("shared")
    )
    own_links = F.when(within, F.col("copies") - 1).otherwise(0)
    connected = (
        classes.join(
            links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(roots, "node", "left")
        .select(
            "signature",
            "least",
            (F.coalesce("links", F.lit(0)) + own_links).alias("links"),
            F.coalesce("root", "node").alias("root"),
        )
        .where("links > 0")
    )
    named_by_least = connected.drop("least").join(
        connected.groupBy("root").agg(F.min("least").alias("least")), "root"
    )
    joined = members.join(named_by_least, "signature", "left").select(
        "identity",
        "size",
        F.coalesce("links", F.lit(0)).alias("links"),
        F.coalesce("least", "identity").alias("least"),
    )
    return joined.union(
        profiles.where("signature is null").select(
            "identity", "size", F.lit(0), "identity"
        )
    )


def shingle_sets(texts: pa.Array | pa.ChunkedArray, width: int) -> Iterator[np.ndarray]:
    """The different shingle hashes of each text, in ascending order."""
    for part in iter_text_slices(texts):
        words = TokenizedTexts(texts[part])
        sizes = np.diff(words.bounds)
        firsts = sizes_to_bounds(sizes + width)
        padded = np.zeros(firsts[-1] + width, np.uint64)
        padded[concat_ranges(firsts[:-1], sizes)] = words.hashes()
        hashes = padded[:-width]
        for step in range(1, width):
            hashes = hashes * GOLDEN_RATIO_64 + padded[step : step - width]
        hashes = mix64(hashes)
        counts = np.maximum(sizes - width + 1, np.minimum(sizes, 1))
        for first, count in zip(firsts[:-1].tolist(), counts.tolist(), strict=True):
            yield distinct(hashes[first : first + count])


def _build_shingle_profiles(
    blocks: DocumentBlocks, settings: JoinSettings
) -> DataFrame:
    """Each document's size and, if it shares enough shingles to link with any other, its class.

    One document of each class and block carries the class's shared shingles, the rarest first.
    """
    struct = StructType([blocks.rows.schema["rest"], *StructType.fromDDL(_PROFILES)])
    buckets = blocks.count
    schema = to_arrow_schema(struct)

    def profile(block: pa.Table, answers: pa.Table) -> pa.Table:
        counts = HashCounts(answers, buckets)
        seen = set()
        rows = []
        for shingles in shingle_sets(block["text"], settings.words):
            size = len(shingles)
            frequency = counts.of(shingles)
            shared = np.count_nonzero(frequency > 1)
            if not size or shared < settings.smallest_partner(size):
                rows.append((size, None, None, None))
                continue
            ordered = shingles[np.argsort(frequency, kind="stable")[size - shared :]]
            signature = hashlib.blake2b(
                size.to_bytes(8, "little") + ordered.tobytes(), digest_size=16
            ).digest()
            family = int(
                ordered[-settings.smallest_partner(size) :].view(np.int64).min()
            )
            rows.append(
                (
                    size,
                    signature,
                    family,
                    None if signature in seen else ordered.tobytes(),
                )
            )
            seen.add(signature)
        return pa.table(
            [block["rest"], *map(list, zip(*rows, strict=True))], schema=schema
        )

    counts = blocks.count_hashes(
        lambda texts: np.concatenate(list(shingle_sets(texts, settings.words)))
    )
    return blocks.answered(counts, profile, struct).select(
        "rest.identity", "size", "signature", "family", "shingles"
    )


def _compare_in_rounds(
    classes: DataFrame,
    blocks: DocumentBlocks,
    settings: JoinSettings,
    rounds: Sequence[int | None],
) -> tuple[DataFrame, DataFrame]:
    """The links found in all rounds, and ``(node, root)`` for each class that is not the first of its component."""
    waiting = classes.withColumn("component", F.lit(None).cast("long"))
    links = create_small_df(classes.sparkSession, [], _LINKS)
    roots = links.drop("links")
    for partners in rounds:
        tiles = materialize(_build_tiles(waiting, settings), "tiles")
        pairs = _find_tile_pairs(tiles, blocks, settings, partners)
        pairs = (
            materialize(_schedule_pairs(pairs, partners), "tile-pairs")
            if partners
            else pairs.withColumn("due", F.lit(True))
        )
        found = materialize(
            _class_links(pairs.where("due"), tiles, settings), "class-links"
        )
        links = links.union(found)
        roots = connected_components(roots.union(found.drop("links")))
        put_off = pairs.where("not due").select(
            F.explode(F.array("light", "heavy")).alias("tile")
        )
        if put_off.isEmpty():
            break
        nodes = tiles.join(put_off.distinct(), "tile", "semi").select(
            F.explode("sets.node").alias("node")
        )
        waiting = _regroup_by_component(
            classes.join(nodes.join(roots, "node", "left"), "node"), settings
        )
    return links, roots


def _regroup_by_component(classes: DataFrame, settings: JoinSettings) -> DataFrame:
    """Make each component that is worth tiles of its own a family. The other classes keep their families."""
    rooted = materialize(
        classes.withColumn("root", F.coalesce("root", "node")), "waiting-classes"
    )
    large = stored(
        rooted.groupBy("root")
        .agg(_required_tile_count(settings))
        .where("tiles >= 0.25"),
        "large-components",
    )
    marked = join_lookup(
        rooted,
        large.select("root", F.col("root").alias("component")),
        "root",
        32 * large.count(),
    )
    return materialize(
        marked.withColumn("family", F.coalesce("component", "family")),
        "waiting-classes",
    )


def _find_tile_pairs(
    tiles: DataFrame,
    blocks: DocumentBlocks,
    settings: JoinSettings,
    partners: int | None,
) -> DataFrame:
    """The different rows of ``_candidate_tiles`` over the whole index."""
    entry_schema = ddl_to_arrow_schema(_ENTRIES)
    pair_schema = ddl_to_arrow_schema(_TILE_PAIRS)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(_build_prefix_index(batch, settings), entry_schema)

    def probe(entries: pa.Table) -> pa.Table:
        pairs = [
            pa.table(found, schema=pair_schema)
            for found in _iter_candidate_pairs(entries, settings, partners)
        ]
        return pa.concat_tables([pair_schema.empty_table(), *pairs])

    entries = tiles.mapInArrow(index, _ENTRIES).withColumn(
        "bucket", F.pmod("shingle", F.lit(blocks.count)).cast("int")
    )
    return blocks.grouped(entries, "bucket").applyInArrow(probe, _TILE_PAIRS).distinct()


def _schedule_pairs(pairs: DataFrame, partners: int) -> DataFrame:
    """Mark as ``due`` the pairs that are among the first ``partners`` of either of their tiles, in a hash order."""
    ends = pairs.withColumn(
        "tile", F.explode(F.array_distinct(F.array("light", "heavy")))
    )
    turn = F.row_number().over(
        Window.partitionBy("tile").orderBy(F.xxhash64("light", "heavy"))
    )
    marked = ends.withColumn(
        "due", (turn <= partners) & (F.col("light") != F.col("heavy"))
    )
    return marked.groupBy("light", "heavy").agg(F.max("due").alias("due"))


def _class_links(
    pairs: DataFrame, tiles: DataFrame, settings: JoinSettings
) -> DataFrame:
    """For each comparison of tiles and each class with a link there: its links, and a class that it reaches."""
    schema = ddl_to_arrow_schema(_LINKS)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = zip(
                _Tile.each(batch["left"]), _Tile.each(batch["right"]), strict=True
            )
            found = [
                _compare_tiles(left, right if len(right.nodes) else left, settings)
                for left, right in sides
            ]
            yield pa.record_batch(list(np.concatenate(found, axis=1)), schema=schema)

    across = pairs.join(
        tiles.select(F.col("tile").alias("light"), F.col("sets").alias("left")), "light"
    ).join(
        tiles.select(F.col("tile").alias("heavy"), F.col("sets").alias("right")),
        "heavy",
    )
    within = tiles.where((F.size("sets") > 1) & ~F.col("united")).select(
        "sets", F.slice("sets", 1, 0)
    )
    return across.select("left", "right").union(within).mapInArrow(verify, _LINKS)


def _required_tile_count(settings: JoinSettings) -> Column:
    return F.greatest(
        F.count("*") / settings.tile_classes, F.sum("shared") / settings.tile_shingles
    ).alias("tiles")


def _build_tiles(classes: DataFrame, settings: JoinSettings) -> DataFrame:
    """Gather each family's classes into as many rows as it takes to keep every row small.

    A tile is ``united`` if its classes are known to be of one ``component``. Any other counts as one of its own.
    """
    crowded = stored(
        classes.groupBy("family")
        .agg(_required_tile_count(settings))
        .where("tiles > 1"),
        "crowded-families",
    )
    sized = join_lookup(classes, crowded, "family", 32 * crowded.count())
    tiles = sized.groupBy(
        "family", "component", F.pmod(F.xxhash64("signature"), F.ceil("tiles"))
    ).agg(
        F.min("node").alias("tile"),
        F.sum("shared").alias("load"),
        F.collect_list(F.struct("node", "size", "copies", "shingles")).alias("sets"),
    )
    united = F.col("component").isNotNull()
    component = F.coalesce("component", -1 - F.col("tile"))
    return tiles.select(
        "tile", "load", united.alias("united"), component.alias("component"), "sets"
    )


def _build_prefix_index(tiles: pa.RecordBatch, settings: JoinSettings) -> dict:
    """The index entries of some tiles: per shingle, tile and set size, the earliest position in a prefix."""
    sets = tiles["sets"].flatten()
    shingles, bounds = unpack_binary(sets.field("shingles"), np.int64)
    sizes = np.asarray(sets.field("size"))
    shared = np.diff(bounds)
    prefix = shared - settings.smallest_partner(sizes) + 1
    owner = bounds_to_segment_ids(sizes_to_bounds(prefix))
    row = bounds_to_segment_ids(
        sizes_to_bounds(np.asarray(pc.list_value_length(tiles["sets"])))
    )[owner]
    shingle = shingles[concat_ranges(bounds[:-1], prefix)]
    size = sizes[owner]
    position = concat_ranges(sizes - shared, prefix)
    order = np.lexsort((position, size, shingle, row))
    kept = order[run_start_mask(row[order], shingle[order], size[order])]
    of_tiles = {
        name: np.asarray(tiles[name])[row[kept]]
        for name in ("tile", "load", "component")
    }
    return {
        "shingle": shingle[kept],
        "size": size[kept],
        "position": position[kept],
        **of_tiles,
    }


def _iter_candidate_pairs(
    entries: pa.Table, settings: JoinSettings, partners: int | None
) -> Iterator[list[np.ndarray]]:
    """The pairs of tiles in different components that may hold a link, by the index lists of one bucket.

    Entries of a list's commonest component never probe each other. With a limit on ``partners``, a list that has
    many other entries is searched in parts, and each of its tiles is paired with itself as a note to come back.
    """
    entries = entries.sort_by([("shingle", "ascending"), ("component", "ascending")])
    shingle, component, tile = (
        np.asarray(entries[name]) for name in ("shingle", "component", "tile")
    )
    lists = np.cumsum(run_start_mask(shingle)) - 1
    runs = np.cumsum(run_start_mask(shingle, component)) - 1
    standing = (np.bincount(runs)[runs] << 32) + runs
    is_minor = (
        standing
        < np.maximum.reduceat(standing, np.flatnonzero(run_start_mask(shingle)))[lists]
    )
    minors = np.bincount(lists, is_minor).astype(np.int64)[lists]
    if partners:
        parts = 1 + minors // (partners * _ENTRIES_PER_PARTNER)
        yield [distinct(tile[parts > 1])] * 2
        _, lists = np.unique(
            (lists << 32) + mix64(tile.view(np.uint64)).view(np.int64) % parts,
            return_inverse=True,
        )
    entries = entries.append_column("list", pa.array(lists))
    minor = entries.filter(is_minor)
    major = entries.filter(~is_minor & (minors > 0))
    yield from _probe_index(pa.concat_tables([minor, major]), minor, settings)
    yield from _probe_index(minor, major, settings)


def _probe_index(
    probes: pa.Table, index: pa.Table, settings: JoinSettings
) -> Iterator[list[np.ndarray]]:
    """The pairs of tiles, the lighter first, in which a probe meets an indexed set that is no larger than its own."""
    index = index.sort_by(
        [(name, "ascending") for name in ("list", "size", "position")]
    )
    entries = pa.concat_tables([index, probes])
    indexed = slice(len(index))
    asking = slice(len(index), None)
    lists, size, position, tile, load, component = (
        np.asarray(entries[name])
        for name in ("list", "size", "position", "tile", "load", "component")
    )
    tiles, rank = np.unique(tile, return_inverse=True)
    in_list = lists << 32
    opens_block = run_start_mask(lists[indexed], size[indexed])
    block_starts = np.flatnonzero(opens_block)
    block_keys = (in_list + size)[block_starts]
    entry_keys = ((np.cumsum(opens_block) - 1) << 32) + position[indexed]

    largest = np.minimum(
        size, (size - position) * (100 + settings.percent) // settings.percent - size
    )
    first_block = np.searchsorted(
        block_keys, (in_list + settings.smallest_partner(size))[asking]
    )
    reached = np.maximum(
        0,
        np.searchsorted(block_keys, (in_list + largest)[asking], "right") - first_block,
    )
    for part in slice_by_size(reached, _STEP):
        probe = (
            bounds_to_segment_ids(sizes_to_bounds(reached[part]))
            + part.start
            + len(index)
        )
        block = concat_ranges(first_block[part], reached[part])
        start = block_starts[block]
        last_position = size[start] - settings.overlap(size[probe], size[start])
        before_skip = (
            np.searchsorted(entry_keys, (block << 32) + last_position, "right") - start
        )
        for step in slice_by_size(before_skip, _STEP):
            one = np.repeat(probe[step], before_skip[step])
            other = concat_ranges(start[step], before_skip[step])
            swap = (load[one] > load[other]) | (
                (load[one] == load[other]) & (tile[one] > tile[other])
            )
            light = rank[np.where(swap, other, one)]
            heavy = rank[np.where(swap, one, other)]
            pairs = distinct(
                (light * len(tiles) + heavy)[component[one] != component[other]]
            )
            yield [tiles[pairs // len(tiles)], tiles[pairs % len(tiles)]]


@dataclass(frozen=True)
class _Tile:
    nodes: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    shingles: np.ndarray
    bounds: np.ndarray

    @classmethod
    def each(cls, column: pa.ListArray) -> Iterator[_Tile]:
        sets = column.flatten()
        shingles, bounds = unpack_binary(sets.field("shingles"), np.int64)
        fields = [np.asarray(sets.field(name)) for name in ("node", "size", "copies")]
        rows = sizes_to_bounds(np.asarray(pc.list_value_length(column))).tolist()
        for start, stop in zip(rows, rows[1:], strict=False):
            own = shingles[bounds[start] : bounds[stop]]
            yield cls(
                *(field[start:stop] for field in fields),
                own,
                bounds[start : stop + 1] - bounds[start],
            )


def _compute_overlaps(left: _Tile, right: _Tile) -> np.ndarray:
    """The overlap of every left set with every right one, derived from a similar left set where that is cheaper."""
    order = np.argsort(right.shingles)
    keys = right.shingles[order]
    holders = bounds_to_segment_ids(right.bounds)[order]

    def looked_up(shingles: np.ndarray) -> np.ndarray:
        first = np.searchsorted(keys, shingles)
        found = concat_ranges(first, np.searchsorted(keys, shingles, "right") - first)
        return np.bincount(holders[found], minlength=len(right.nodes))

    overlaps = np.zeros((len(left.nodes), len(right.nodes)), np.int64)
    pivot, pivot_row = np.zeros(0, np.int64), 0
    for row in range(len(left.nodes)):
        shingles = np.sort(left.shingles[left.bounds[row] : left.bounds[row + 1]])
        gained = shingles[find_sorted(pivot, shingles) < 0]
        lost = pivot[find_sorted(shingles, pivot) < 0]
        if len(gained) + len(lost) < len(shingles):
            overlaps[row] = overlaps[pivot_row] + looked_up(gained) - looked_up(lost)
        else:
            overlaps[row], pivot, pivot_row = looked_up(shingles), shingles, row
    return overlaps


def _compare_tiles(left: _Tile, right: _Tile, settings: JoinSettings) -> np.ndarray:
    """Three rows: the classes with a link, the least class that each reaches here, and its linked documents."""
    linked = _compute_overlaps(left, right) >= settings.overlap(
        left.sizes[:, None], right.sizes
    )
    if left is right:
        np.fill_diagonal(linked, False)
    left_roots = left.nodes
    right_roots = right.nodes
    none = np.iinfo(np.int64).max
    while True:
        right_roots = np.minimum(
            right_roots, np.where(linked, left_roots[:, None], none).min(axis=0)
        )
        lowered = np.minimum(
            left_roots, np.where(linked, right_roots, none).min(axis=1)
        )
        if np.array_equal(lowered, left_roots):
            break
        left_roots = lowered
    found = np.stack([left.nodes, left_roots, linked @ right.copies])
    if left is not right:
        found = np.hstack(
            [found, np.stack([right.nodes, right_roots, left.copies @ linked])]
        )
    return found[:, found[2] > 0]
