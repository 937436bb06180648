"""Test shard balance, contiguous numbering and limited data movement during rebalancing."""

from collections import Counter, defaultdict
from zlib import crc32

import pytest

from fieldtally.llm.queries import shard_layout
from fieldtally.llm.sharding import (
    SlotMap,
    assign_shards,
    plan_shards,
    rebalance,
    write_shards,
)
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_docs_df,
    generate_text,
    uses_python_udf,
    read_stored_rows,
)

ROWS = [(n, generate_text(n % 900, 5 + n % 900 % 70)) for n in range(1000)]


def compute_shard_imbalance(rows) -> float:
    shard_sizes = Counter()
    for row in rows:
        shard_sizes[row.shard] += len((row.text or "").encode()) + 1
    return max(shard_sizes.values()) / min(shard_sizes.values()) - 1


def assert_contiguous_positions(rows) -> None:
    positions_by_shard = defaultdict(list)
    for row in rows:
        positions_by_shard[row.shard].append(row.position)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def test_rebalance_updates_stored_slot_map_with_limited_data_movement(spark, tmp_path):
    docs_df = create_docs_df(spark, ROWS)
    slot_map_dir = str(tmp_path)
    slot_maps = [
        rebalance(docs_df, num_shards, slot_map_dir) for num_shards in (8, 8, 9, 7)
    ]
    layouts = [
        assign_shards(docs_df, slot_map).orderBy("doc_id").collect()
        for slot_map in slot_maps
    ]
    for slot_map, rows in zip(slot_maps, layouts, strict=True):
        assert {row.shard for row in rows} == set(range(slot_map.shards))
        assert compute_shard_imbalance(rows) < 0.02
        assert len({(row.text, row.shard) for row in rows}) == 900
        assert_contiguous_positions(rows)
    assert layouts[0] == layouts[1]
    moved_texts = [
        before.text
        for before, after in zip(layouts[1], layouts[2], strict=True)
        if before.shard != after.shard
    ]
    assert sum(map(len, moved_texts)) < 0.13 * sum(len(text) for _, text in ROWS)
    assert [
        SlotMap.load(spark, slot_map_dir, version) for version in (1, 2, 3, None)
    ] == slot_maps
    with pytest.raises(FileExistsError):
        slot_maps[0].save(spark, slot_map_dir)


def test_oversized_duplicate_group_is_split_across_shards(spark):
    docs_df = create_docs_df(
        spark, [*ROWS, *((n, generate_text(0, 40)) for n in range(1000, 1600))]
    )
    slot_map = plan_shards(docs_df, 8)
    assert len(slot_map.overflowing) == 1
    assert compute_shard_imbalance(assign_shards(docs_df, slot_map).collect()) < 0.02


def test_assigns_and_writes_all_edge_case_rows(spark, tmp_path):
    docs_df = create_docs_df(
        spark, EDGE_CASE_ROWS, "shard", "position", "ticket", "cell", "count"
    )
    assigned_df = assign_shards(docs_df, plan_shards(docs_df, 3))
    assert not uses_python_udf(assigned_df)
    write_shards(assigned_df, str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_contiguous_positions(stored_df.collect())
    passthrough_df = stored_df.select("doc_id", "text", "ticket", "cell", "count")
    assert_rows_equal(
        passthrough_df, [(*row, "own", "own", "own") for row in EDGE_CASE_ROWS]
    )


def test_empty_table_produces_balanced_slot_map(spark):
    docs_df = create_docs_df(spark, [])
    slot_map = plan_shards(docs_df, 4, slots=64)
    assert Counter(slot_map.shard_of_slot) == dict.fromkeys(range(4), 16)
    assert assign_shards(docs_df, slot_map).isEmpty()


def test_shard_layout_on_sample(spark, sample):
    layout_df = shard_layout(spark, sample)
    encoded_texts = [
        (n, text.encode())
        for n, text in read_stored_rows(sample, "documents", "doc_id", "text")
    ]
    actual_df = layout_df.select("doc_id", "size", "text_crc32")
    assert_rows_equal(
        actual_df, [(n, len(text) + 1, crc32(text)) for n, text in encoded_texts]
    )
    assert_contiguous_positions(
        layout_df.withColumnRenamed("slot", "position").collect()
    )
    shard_sizes = [size for _, size in layout_df.groupBy("shard").sum("size").collect()]
    assert len(shard_sizes) == 16 and max(shard_sizes) < 1.01 * min(shard_sizes)
