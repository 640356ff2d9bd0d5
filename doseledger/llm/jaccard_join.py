"""Group documents with similar word shingle sets using an exact Jaccard self-join.

Candidates are generated by prefix filtering: two sufficiently similar sets share one of their rarest shingles.
Each such shingle selects a leader among the documents that contain it, and a document is assigned to the block
of every leader selected by its rarest shingles. Every matching pair therefore shares at least one block, where
a T-occurrence search over the block's inverted lists verifies it.

Throughout this module, ``least`` is the minimum Jaccard similarity and ``tile_places`` is a tile's capacity in slots.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    first,
    greatest,
    isnull,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from doseledger.llm.divide_skip import InvertedList, divide_skip
from doseledger.llm.shingles import build_shingle_sets
from doseledger.operators.components import connected_components
from doseledger.operators.skew import build_hot_key_condition, salted_join
from doseledger.settings import SHUFFLE_PARTITIONS
from doseledger.sources.workspace import (
    Store,
    interim_tables,
    distribute_library,
    stored,
)

# A document occupies one slot in a tile, plus one extra slot per this many shingles.
SHINGLES_PER_SLOT = 1000


def find_similar_groups(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_size: int = 5,
    text: str = "text",
    doc_id: str = "doc_id",
    tile_places: int = 256,
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is tokenized on ASCII whitespace, and A to Z are lowercased. A set contains the distinct sequences of
    ``shingle_size`` words; a shorter text is a single shingle. Null texts and texts without words match nothing.
    Rows that share an id form one node with the edges of all their texts. A row with a null id matches
    nothing and has no component. Empty input returns no rows. A very long text is shingled by a single task,
    using memory proportional to its word count.

    Identical sets are deduplicated before the search. A block larger than ``tile_places`` is first searched in
    overlapping tiles, which connects a cluster of near-duplicates in linear time. Only the members still outside
    the block's largest component are then compared with all the others, tile by tile. A member with too many
    unique shingles to match even the smallest set in a block is pruned from that block. Pairs that are already
    connected are skipped, and no other edge is lost.

    Returns:
        One row per input row with ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the
        connected component.
    """
    least = Fraction(threshold).limit_denominator(10_000)
    if not 0 < least <= 1 or shingle_size < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and a shingle needs a word."
        )
    distribute_library(docs.sparkSession)
    texts = docs.select(col(doc_id).cast("long").alias("id"), col(text).alias("text"))
    with interim_tables(docs.sparkSession) as store:
        sets = build_shingle_sets(texts, shingle_size, least, store)
        roots = _cluster_rows(sets.dropna(subset="digest"), least, tile_places, store)
        result = (
            sets.select("id", "size")
            .join(roots, "id", "left")
            .select("id", "size", coalesce("root", "id"))
        )
        return stored(result.toDF("doc_id", "n_shingles", "component_id"))


def deduplicate_by_group(
    docs: DataFrame, groups: DataFrame, doc_id: str = "doc_id"
) -> DataFrame:
    """Keep the row with the smallest id in each group from ``find_similar_groups``, and all rows with a null id.

    If several rows share that id, one is chosen by content hash.
    """
    rows = docs.select(col(doc_id).alias("id"), struct("*").alias("row"))
    root_counts = (
        groups.filter(col("doc_id") == col("component_id"))
        .groupBy(col("doc_id").alias("id"))
        .count()
    )
    unique_ids = root_counts.filter(col("count") == 1)
    duplicate_ids = root_counts.filter(col("count") > 1)
    deduplicated = rows.join(unique_ids, "id", "semi").unionByName(
        rows.filter(isnull("id"))
    )
    if not duplicate_ids.isEmpty():
        min_hash_row = min_by("row", xxhash64(to_json("row"))).alias("row")
        deduplicated = deduplicated.unionByName(
            rows.join(duplicate_ids, "id", "semi").groupBy("id").agg(min_hash_row)
        )
    return deduplicated.select("row.*")


def _cluster_rows(
    sets: DataFrame, least: Fraction, tile_places: int, store: Store
) -> DataFrame:
    """Return the component ``root`` of each id.

    Exact duplicates are excluded from the search and the graph contraction, then inherit their original's root.
    """
    set_aggs = (
        first(column).alias(column) for column in ("size", "shared", "commonness")
    )
    distinct_sets = store(
        sets.groupBy("digest").agg(F.min("id").alias("id"), *set_aggs)
    )
    originals = distinct_sets.select("digest", col("id").alias("original"))
    id_mapping = store(
        _skew_join(sets.select("digest", "id"), originals, "digest")
        .select("id", "original")
        .distinct()
    )
    min_originals = id_mapping.groupBy("id").agg(F.min("original").alias("earliest"))
    # An id with several texts connects the originals of those texts.
    same_id_edges = (
        id_mapping.join(min_originals, "id")
        .filter("original > earliest")
        .select("original", "earliest")
    )
    roots = _cluster_distinct_sets(
        distinct_sets, same_id_edges.toDF("id", "root"), least, tile_places, store
    ).toDF("earliest", "root")
    return _skew_join(min_originals, roots, "earliest", "left").select(
        "id", coalesce("root", "earliest").alias("root")
    )


def _cluster_distinct_sets(
    distinct_sets: DataFrame,
    known_edges: DataFrame,
    least: Fraction,
    tile_places: int,
    store: Store,
) -> DataFrame:
    members = store(_assign_blocks(distinct_sets, least))
    block_stats = members.groupBy("leader").agg(
        F.sum("places").alias("total"),
        count("*").alias("members"),
        F.min("size").alias("smallest"),
    )
    members = _skew_join(
        members, block_stats.filter(col("members") > 1), "leader"
    ).filter("largest_partner >= smallest")
    members = store(members.select("leader", "id", "variant", "places", "total"))
    initial_tiles = _build_overlapping_tiles(members, tile_places).withColumn(
        "root", col("id")
    )
    roots = connected_components(
        known_edges.union(_search(initial_tiles, distinct_sets, least)), store
    )

    split_members = members.filter(col("total") > tile_places)
    if split_members.isEmpty():
        return roots
    split_members = store(
        split_members.join(roots, "id", "left").withColumn(
            "root", coalesce("root", "id")
        )
    )
    remaining_tiles = store(_build_remaining_tiles(split_members, tile_places))
    if remaining_tiles.isEmpty():
        return roots
    return connected_components(
        roots.union(_search(remaining_tiles, distinct_sets, least)), store
    )


def _assign_blocks(sets: DataFrame, least: Fraction) -> DataFrame:
    """Assign each set to its candidate blocks by prefix filtering.

    A set shares at least the fraction ``least`` of its shingles with any match, and more with a match of equal or
    greater size. The first shingle that a pair shares therefore lies within a short prefix of the smaller set and
    a longer prefix of the other. Shingles unique to one document sort first and are not stored.

    Returns:
        One row per set and block, with the block's ``leader``, the set's slot count (``places``) and the
        maximum size of a set it can match (``largest_partner``).
    """

    def prefix_length(overlap_ratio: Fraction) -> Column:
        min_overlap = expr(
            f"(size * {overlap_ratio.numerator} + {overlap_ratio.denominator - 1}) DIV {overlap_ratio.denominator}"
        )
        return (F.size("shared") - min_overlap + 1).cast("int")

    numerator = least.numerator
    denominator = least.denominator
    postings = sets.select(
        "id",
        "size",
        "commonness",
        expr(f"size(shared) * {numerator + denominator}L DIV {numerator} - size").alias(
            "largest_partner"
        ),
        xxhash64("digest").alias("variant"),
        expr(f"1 + size DIV {SHINGLES_PER_SLOT}").alias("places"),
        prefix_length(2 * least / (1 + least)).alias("short_prefix"),
        F.slice("shared", 1, prefix_length(least)).alias("prefix"),
    )
    postings = postings.select(
        "*", posexplode("prefix").alias("place", "shingle")
    ).drop("prefix")
    # The most representative member of a cluster is the most likely to match all the others.
    leader = max_by("id", struct("commonness", "id")).alias("leader")
    leaders = (
        postings.filter(col("place") < col("short_prefix"))
        .groupBy("shingle")
        .agg(leader)
    )
    assignments = _skew_join(postings, leaders, "shingle")
    return assignments.select(
        "leader", "id", "variant", "places", "size", "largest_partner"
    ).distinct()


def _build_overlapping_tiles(members: DataFrame, tile_places: int) -> DataFrame:
    """Assign block members to tiles for the first search pass.

    A block that fits within ``tile_places`` is a single tile. In a larger block, each member is hashed to two
    tiles and the leader is replicated to all of them.
    """
    num_tiles = when(
        col("total") > tile_places, ceil(2 * col("total") / tile_places)
    ).otherwise(1)
    hashed_tiles = array_distinct(
        array(
            *(pmod(xxhash64("leader", "id", lit(seed)), num_tiles) for seed in (0, 1))
        )
    )
    tiles = when(col("id") == col("leader"), sequence(lit(0), num_tiles - 1)).otherwise(
        hashed_tiles
    )
    return members.select("leader", explode(tiles).alias("tile"), "id", "variant")


def _build_remaining_tiles(members: DataFrame, tile_places: int) -> DataFrame:
    """Build tiles that pair each member outside its block's largest component with every other member.

    A block is hashed into buckets, with the outer buckets (members outside the largest component) numbered first.
    A tile pairs an outer bucket with itself or a later bucket. Fully connected blocks produce no tiles.
    """
    components = members.groupBy("leader", "root").agg(F.sum("places").alias("places"))
    block_stats = components.groupBy("leader").agg(
        F.max(struct("places", "root"))["root"].alias("main_root"),
        ceil((F.sum("places") - F.max("places")) / tile_places).alias("outer_parts"),
        ceil(F.max("places") / tile_places).alias("inner_parts"),
    )
    members = _skew_join(members, block_stats.filter(col("outer_parts") > 0), "leader")
    num_outer = col("outer_parts")
    num_inner = col("inner_parts")
    is_outer = col("root") != col("main_root")
    bucket = when(is_outer, pmod(xxhash64("id"), num_outer)).otherwise(
        num_outer + pmod(xxhash64("id"), num_inner)
    )
    paired_buckets = sequence(
        lit(0), when(is_outer, num_outer + num_inner).otherwise(num_outer) - 1
    )
    replicated = members.withColumn("part", bucket).withColumn(
        "partner", explode(paired_buckets)
    )
    tile = F.least("part", "partner") * (num_outer + num_inner) + greatest(
        "part", "partner"
    )
    return replicated.select("leader", tile.alias("tile"), "id", "variant", "root")


def _skew_join(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    return salted_join(df, lookup, [key], how, build_hot_key_condition(df, [key]))


def _search(tiles: DataFrame, sets: DataFrame, least: Fraction) -> DataFrame:
    """Return enough edges between the ``root`` values of each tile's members to connect all matching sets."""
    tile_sets = tiles.join(
        sets.withColumn("variant", xxhash64("digest")), ["id", "variant"]
    )
    # Tiles are far more expensive to process than their size suggests, so Spark must not coalesce small partitions.
    partitioned = tile_sets.repartition(
        SHUFFLE_PARTITIONS.of(tiles.sparkSession), "leader", "tile"
    )
    ordered = partitioned.sortWithinPartitions(
        "leader", "tile", desc("commonness"), "id"
    )
    projected = ordered.select("leader", "tile", "root", "size", "shared")
    return projected.mapInArrow(partial(_search_tiles, least), "id long, root long")


class TileMember(NamedTuple):
    root: int
    size: int
    shared: np.ndarray


def _search_tiles(
    least: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_rows() -> Iterator[tuple]:
        for batch in batches:
            shared = (shingles.values.to_numpy() for shingles in batch["shared"])
            yield from zip(
                *(column.to_pylist() for column in batch.columns[:-1]), shared
            )

    for _, tile in groupby(iter_rows(), itemgetter(0, 1)):
        members = [TileMember(*row[2:]) for row in tile]
        edges = {
            (member.root, root)
            for member, root in zip(members, find_component_roots(members, least))
            if member.root != root
        }
        if edges:
            yield pa.record_batch(list(map(list, zip(*sorted(edges)))), ["id", "root"])


def find_component_roots(members: list[TileMember], least: Fraction) -> list[int]:
    """Return the smallest root reachable from each member. Each member is compared only with those after it."""
    postings = defaultdict(list)
    for index, member in enumerate(members):
        for shingle in member.shared.tolist():
            postings[shingle].append(index)
    lists_by_member: list[list[InvertedList]] = [[] for _ in members]
    for inverted_list in map(
        InvertedList._make, Counter(map(tuple, postings.values())).items()
    ):
        for index in inverted_list.documents[:-1]:
            lists_by_member[index].append(inverted_list)

    roots = [member.root for member in members]
    sizes = [member.size for member in members]
    numerator = least.numerator
    denominator = least.denominator
    min_size = min(sizes)
    max_match_sizes = [
        len(member.shared) * (numerator + denominator) // numerator - member.size
        for member in members
    ]

    def min_overlap(size: int, other_size: int) -> int:
        return -(-numerator * (size + other_size) // (numerator + denominator))

    def required_overlap(query: int, candidate: int) -> int:
        return min_overlap(sizes[query], sizes[candidate])

    def passes_size_filter(query: int, candidate: int) -> bool:
        return (
            sizes[candidate] <= max_match_sizes[query]
            and sizes[query] <= max_match_sizes[candidate]
        )

    def next_candidate(query: int, candidate: int) -> int:
        candidate = max(candidate, query + 1)
        while candidate < len(roots) and (
            roots[candidate] == roots[query] or not passes_size_filter(query, candidate)
        ):
            candidate += 1
        return candidate

    for query, (size, inverted_lists) in enumerate(zip(sizes, lists_by_member)):
        if next_candidate(query, 0) < len(roots):
            threshold = min_overlap(
                size, max(min_size, -(-numerator * size // denominator))
            )
            for candidate in divide_skip(
                inverted_lists,
                threshold,
                partial(required_overlap, query),
                partial(next_candidate, query),
            ):
                new_root, old_root = sorted((roots[query], roots[candidate]))
                roots[:] = [new_root if root == old_root else root for root in roots]
    return roots
