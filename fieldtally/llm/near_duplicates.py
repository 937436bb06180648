"""Near-duplicate clustering with MinHash LSH, without enumerating all pairs in a bucket.

1. Exact duplicates are linked directly, and only one representative is processed further.
2. Signatures are split into bands. Buckets with the same smallest member are merged into a
   *candidate group*, so two texts that share a band also share a group, while each text belongs to
   far fewer groups than bands.
3. A member is pruned from a group if too few of its MinHash values occur in any other member. This
   removes texts that only share boilerplate, in linear time and before any text is shuffled.
4. Groups are partitioned into tiles of bounded size, within which signatures and then full shingle
   sets are compared. Each tile emits only edges that connect previously separate components.
5. In a group with several tiles, members outside the largest component (*outliers*) are then
   compared with all other members, again per tile, so no match is lost at a tile boundary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.llm.blocks import with_computed_columns
from fieldtally.llm.columns import utf8_bytes
from fieldtally.llm.minhash import MinHash
from fieldtally.llm.star_components import star_components
from fieldtally.operators.skew import (
    broadcast_if_small,
    lookup_join,
    with_group_aggregates,
)
from fieldtally.sources.workspace import loop_tables, materialize

DEFAULT_MINHASH = MinHash()
# Average number of shingles per tile. The shingle sets use up to about 50 MB per task.
TILE_WEIGHT = 250_000

# Short texts get a minimum weight because comparisons can grow quadratically with the text count.
_MIN_TEXT_WEIGHT = 2_000


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    minhash: MinHash = DEFAULT_MINHASH,
    tile_weight: int = TILE_WEIGHT,
) -> DataFrame:
    """Cluster near duplicates and return ``(id, n_shingles, component_id, kept)`` for every row.

    Two documents share an edge if the Jaccard similarity of their word shingle sets is at or above
    the threshold. ``component_id`` is the smallest id in the connected component, and that document
    is marked ``kept``. Text that is null or has no words has no shingles and no edges.

    Ids must be integers. Rows that share an id count as one document with the edges of all their
    texts. A row with a null id has no edges, gets a null component and is kept. Other columns are
    ignored, and empty input produces empty output.
    """
    texts = docs.select(
        F.col(id_col).cast("long").alias("id"), utf8_bytes(text_col).alias("text")
    )
    texts = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    hashed_texts = with_computed_columns(
        texts, "text", minhash.sign, "n_shingles long, signature array<int>"
    )
    with loop_tables(docs.sparkSession) as checkpoint:
        signatures = checkpoint(hashed_texts.drop("text"))
        valid_signatures = signatures.where(
            F.col("id").isNotNull() & (F.col("n_shingles") > 0)
        )
        unique_docs = checkpoint(_deduplicate_texts(valid_signatures))
        candidate_groups = checkpoint(_build_candidate_groups(unique_docs, minhash))
        colliding_docs = checkpoint(
            unique_docs.join(candidate_groups, "member", "left_semi")
        )
        members = checkpoint(
            _filter_by_signature(candidate_groups, colliding_docs, minhash, tile_weight)
        )
        candidates = checkpoint(_get_candidate_texts(members, colliding_docs, texts))

        edges = checkpoint(
            _compare_within_tiles(_assign_initial_tiles(members), candidates, minhash)
        )
        components = star_components(
            edges.union(
                checkpoint(_link_exact_duplicates(valid_signatures, unique_docs))
            ),
            checkpoint,
        )
        multi_tile_members = members.where(F.col("tiles") > 1)
        if not multi_tile_members.isEmpty():
            flagged_members = checkpoint(_flag_outliers(multi_tile_members, components))
            new_edges = checkpoint(
                _compare_within_tiles(
                    _assign_outlier_tiles(flagged_members, tile_weight),
                    candidates,
                    minhash,
                )
            )
            if not new_edges.isEmpty():
                components = star_components(new_edges.union(components), checkpoint)

        return materialize(
            lookup_join(
                signatures, components, ["id"], "left", spread_by=["digest"]
            ).select(
                F.col("id").alias(id_col),
                "n_shingles",
                F.coalesce("component", "id").alias("component_id"),
                F.col("component").isNull().alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    minhash: MinHash = DEFAULT_MINHASH,
) -> DataFrame:
    """Return the input rows that ``near_duplicate_groups`` marks as ``kept``, unchanged.

    Rows with the same id and text are also deduplicated.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, minhash)
    duplicate_ids = broadcast_if_small(groups.where(~F.col("kept")).select(id_col))
    deduped_docs = docs.join(
        duplicate_ids, docs[id_col] == duplicate_ids[id_col], "left_anti"
    )
    has_repeated_ids = (
        groups.groupBy(id_col).count().where(F.col("count") > 1).count() > 0
    )
    return (
        deduped_docs.dropDuplicates([id_col, text_col])
        if has_repeated_ids
        else deduped_docs
    )


def _deduplicate_texts(signatures: DataFrame) -> DataFrame:
    """Deduplicate by text digest, keeping the smallest id.

    Adds a ``member`` surrogate key because document ids may repeat.
    """
    return (
        signatures.groupBy("digest")
        .agg(
            F.min("id").alias("id"),
            (F.min("id") != F.max("id")).alias("has_copies"),
            *(F.first(name).alias(name) for name in ("n_shingles", "signature")),
        )
        .withColumn("member", F.monotonically_increasing_id())
    )


def _link_exact_duplicates(signatures: DataFrame, unique_docs: DataFrame) -> DataFrame:
    """Return an edge from each exact duplicate to the smallest id with the same text.

    The join is skew-safe: no single task receives all duplicates of a text.
    """
    canonical_ids = unique_docs.where("has_copies").select(
        "digest", F.col("id").alias("original")
    )
    edges = lookup_join(
        signatures.select("id", "digest"), canonical_ids, ["digest"], "inner"
    )
    return edges.where("id != original").select("id", "original")


def _build_candidate_groups(unique_docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Return distinct ``(pivot, member)`` rows for LSH buckets with more than one member.

    ``pivot`` is the bucket's smallest member and serves as the group key.
    """
    band_hashes = [
        F.xxhash64(
            F.lit(band_start), F.slice("signature", band_start + 1, minhash.band_rows)
        )
        for band_start in range(0, minhash.size, minhash.band_rows)
    ]
    bucket_members = unique_docs.select(
        "member", F.explode(F.array(*band_hashes)).alias("bucket")
    )
    aggregates = {"pivot": (F.min, "member"), "last": (F.max, "member")}
    return (
        with_group_aggregates(bucket_members, ["bucket"], ["member"], **aggregates)
        .where(F.col("pivot") != F.col("last"))
        .select("pivot", "member")
        .distinct()
    )


def _filter_by_signature(
    candidate_groups: DataFrame,
    unique_docs: DataFrame,
    minhash: MinHash,
    tile_weight: int,
) -> DataFrame:
    """Prune members that cannot reach ``min_agreement`` in their group, and add tiling columns."""
    member_signatures = candidate_groups.join(unique_docs, "member")
    dissimilar_members = (
        member_signatures.select(
            "pivot", "member", F.posexplode("signature").alias("place", "minimum")
        )
        .groupBy("pivot", "place", "minimum")
        .agg(F.min("member").alias("member"), F.count("*").alias("holders"))
        .where(F.col("holders") == 1)
        .groupBy("pivot", "member")
        .count()
        .where(F.col("count") > minhash.size - minhash.min_agreement)
    )
    candidates = member_signatures.join(
        dissimilar_members, ["pivot", "member"], "left_anti"
    ).select(
        "pivot",
        "member",
        "id",
        F.greatest("n_shingles", F.lit(_MIN_TEXT_WEIGHT)).alias("weight"),
    )
    aggregates = {"tiles": (F.sum, "weight"), "anchor": (F.min, "member")}
    return with_group_aggregates(
        candidates, ["pivot"], ["member"], **aggregates
    ).withColumn("tiles", F.ceil(F.col("tiles") / tile_weight))


def _get_candidate_texts(
    members: DataFrame, unique_docs: DataFrame, texts: DataFrame
) -> DataFrame:
    candidates = unique_docs.join(members, "member", "left_semi")
    return (
        texts.join(candidates, ["id", "digest"])
        .drop("digest")
        .dropDuplicates(["member"])
    )


def _assign_initial_tiles(members: DataFrame) -> DataFrame:
    """Hash-partition members into tiles, replicating each group's anchor to connect its tiles."""
    is_anchor = F.col("member") == F.col("anchor")
    tile_ids = F.when(is_anchor, _all_buckets("tiles")).otherwise(
        F.array(_hash_bucket("tiles"))
    )
    return members.select(
        "pivot",
        F.explode(tile_ids).alias("tile"),
        "member",
        F.col("id").alias("component"),
    )


def _flag_outliers(members: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``component`` and flag members outside their group's largest component as ``stray``.

    A near-duplicate cluster produces many heavily overlapping candidate groups, so groups with the
    same largest component are merged, using that component's id as ``pivot``.
    """
    member_components = members.join(components, "id", "left").withColumn(
        "component", F.coalesce("component", "id")
    )
    weighted_members = with_group_aggregates(
        member_components, ["pivot", "component"], ["member"], bulk=(F.sum, "weight")
    )
    largest_component_agg = (F.max, F.struct("bulk", "component"))
    return (
        with_group_aggregates(
            weighted_members, ["pivot"], ["member"], largest=largest_component_agg
        )
        .select(
            F.col("largest.component").alias("pivot"), "member", "weight", "component"
        )
        .distinct()
        .withColumn("stray", F.col("component") != F.col("pivot"))
    )


def _assign_outlier_tiles(flagged_members: DataFrame, tile_weight: int) -> DataFrame:
    """Assign a grid of tiles so that each outlier shares a tile with every member of its group.

    Every member is replicated across one grid column, and outliers also across one grid row.
    """
    outlier_weight = F.when(F.col("stray"), F.col("weight"))
    aggregates = {"height": (F.sum, outlier_weight), "width": (F.sum, "weight")}
    grid = (
        with_group_aggregates(flagged_members, ["pivot"], ["member"], **aggregates)
        .withColumns({name: F.ceil(F.col(name) / tile_weight) for name in aggregates})
        .where(F.col("height") > 0)
    )
    width = F.col("width")
    column_tiles = F.transform(
        _all_buckets("height"), lambda row: row * width + _hash_bucket("width")
    )
    row_tiles = F.transform(
        _all_buckets("width"), lambda column: _hash_bucket("height") * width + column
    )
    tile_ids = F.when(F.col("stray"), F.array_union(column_tiles, row_tiles)).otherwise(
        column_tiles
    )
    return grid.select(
        "pivot", F.explode(tile_ids).alias("tile"), "member", "component"
    )


def _compare_within_tiles(
    tiles: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    return (
        tiles.join(candidates, "member")
        .groupBy("pivot", "tile")
        .applyInArrow(lambda tile: minhash.spanning_links(tile), "a long, b long")
    )


def _hash_bucket(n_buckets_col: str) -> Column:
    return F.pmod(F.xxhash64("member", "pivot"), F.col(n_buckets_col))


def _all_buckets(n_buckets_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(n_buckets_col) - 1)
