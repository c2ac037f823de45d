"""Exact duplicates and shard placement on rows made up for the tests."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from chartlake.llm import exact_dedup
from chartlake.llm.exact_dedup import exact_duplicates, keep_first_copies, name_texts
from chartlake.llm.sharding import balanced_tree, place, shard_documents, tree_of, with_new_shard

ROWS = [(3, "a b"), (2, "ab"), (1, "a\tb"), (9, None), (8, " \n"), (7, ""), (4, "é日" * 50), (5, "é 日" * 50), (6, "é日" * 49),
        (10, "x" * 99 + "y"), (11, "x" * 100), (12, "x" * 99 + "y"), (13, "x"), (13, "x"), (14, "x "), (None, "z"), (15, "z"),
        (None, "only"), (16, "a b")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "s") for i, t in ROWS], "doc_id long, text string, name string")


def expected(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[re.sub("[ \t-\r]", "", text or "")].append((-len(text or ""), i is None, i))
    for cleaned, members in groups.items():
        first = min(members, key=lambda m: (m[0], m[1], m[2] or 0))
        for k, m in enumerate(sorted(members, key=lambda m: (m[0], m[1], m[2] or 0))):
            yield m[2], first[2], len(members), k == 0, hashlib.sha256(cleaned.encode()).hexdigest()


@pytest.mark.parametrize("block", [3, 16_384])
def test_duplicates_against_a_dictionary(docs, monkeypatch, block):
    monkeypatch.setattr(name_texts, "__defaults__", (block, exact_dedup._hash))
    got = exact_duplicates(docs).drop("n_chars").collect()
    assert Counter(map(tuple, got)) == Counter(expected(ROWS))


def test_names_stay_exact_when_hashes_collide(docs):
    weak = lambda block, seed: F.pmod(F.xxhash64(F.lit(seed), block), F.lit(5))
    rows = name_texts(docs.filter("doc_id is not null"), F.col("text"), ["doc_id", "text"], 4, weak).collect()
    names = defaultdict(set)
    for r in rows:
        names[r.level, r.name].add(r.text or "")
    assert all(len(texts) == 1 for texts in names.values())
    assert len(names) == len({t or "" for i, t in ROWS if i is not None})


def test_one_whole_row_of_each_group_stays(docs):
    kept = keep_first_copies(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter(i for i, *_, stays, _ in expected(ROWS) if stays)
    assert exact_duplicates(docs.limit(0)).isEmpty()


def test_shards_follow_weights_and_grow_in_place(spark):
    ids = spark.range(40_000).withColumnRenamed("id", "doc_id")
    tree = balanced_tree(40)
    rows = place(place(ids, "doc_id", tree), "doc_id", with_new_shard(tree), "grown").collect()
    sizes = Counter(r.shard for r in rows)
    assert set(sizes) == set(range(40)) and 850 < min(sizes.values()) and max(sizes.values()) < 1150
    assert {r.grown for r in rows if r.grown != r.shard} == {40}
    assert 850 < sum(r.grown == 40 for r in rows) < 1150


def test_a_changed_weight_moves_rows_only_with_its_subtree(spark):
    ids = spark.range(20_000).withColumnRenamed("id", "doc_id")
    tree = {"a": {"a1": {0: 1.0, 1: 1.0}, "a2": {2: 2.0}}, "b": {"b1": {3: 1.0}, "b2": {4: 3.0, 5: 0.0}}}
    heavier = {"a": tree["a"], "b": {"b1": {3: 2.0}, "b2": tree["b"]["b2"]}}
    rows = place(place(ids, "doc_id", tree), "doc_id", heavier, "after").collect()
    sizes = Counter(r.shard for r in rows)
    assert 5 not in sizes and abs(sizes[4] / len(rows) - 3 / 8) < 0.02 and abs(sizes[0] / len(rows) - 1 / 8) < 0.02
    assert all(r.after >= 3 for r in rows if r.after != r.shard)
    with pytest.raises(ValueError):
        place(ids, "doc_id", {"a": {"a1": {0: 0.0}}})


def test_slots_have_no_gaps(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = shard_documents(spark, str(tmp_path), 4).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == Counter(
        (i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t in ROWS)


def test_the_number_of_shards_decides_and_one_more_takes_rows_only_into_itself(spark):
    rows = spark.range(5000).withColumnRenamed("id", "doc_id")
    for shards in (32, 40, 41, 57):
        rows = place(place(rows, "doc_id", tree_of(shards), f"s{shards}"), "doc_id", tree_of(shards + 1), f"s{shards + 1}")
        moved = rows.filter(f"s{shards} <> s{shards + 1}").select(f"s{shards + 1}").collect()
        assert {r[0] for r in moved} == {shards}


def test_repeated_ids_with_blanks_in_other_places(spark):
    rows = [(1, "a b", 0), (1, "ab ", 0), (None, "c d", 0), (None, "cd ", 0), (2, "ab", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _copy int")
    kept = keep_first_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(("".join(r["text"].split()), r["doc_id"] or 0) for r in kept.collect()) == [("ab", 1), ("cd", 0)]
