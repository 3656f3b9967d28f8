"""Operators on more data than one group, block or shard holds: the same comparisons, with these made small."""

from roadcast.llm import near_dups, repeats, vptree
from tests.llm import test_near_dups as pairs
from tests.llm import test_repeats as passages
from tests.llm import test_vptree as vectors


def test_near_duplicates_in_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_dups, "BLOCK_DOCS", 8)
    monkeypatch.setattr(near_dups, "BLOCK_SHINGLES", 900)
    pairs.test_matches_all_pairs(spark)


def test_repeats_across_groups(spark, monkeypatch):
    monkeypatch.setattr(repeats, "GROUP_BYTES", 2_000)
    monkeypatch.setattr(repeats, "BUCKET_BYTES", 4_000)
    passages.test_matches_direct_count(spark)


def test_neighbours_in_several_shards(spark, monkeypatch):
    monkeypatch.setattr(vptree, "SHARD_VECTORS", 200)
    monkeypatch.setattr(vptree, "QUERY_BLOCK", 5)
    monkeypatch.setattr(vptree, "LEAF_VECTORS", 20)
    vectors.test_exact_at_factor_one(spark)
