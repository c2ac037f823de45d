"""Chunked encoding, counting, token files and packing against the tokenizers library."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chartlake.llm.packing import cut, fullest, pack, pack_documents
from chartlake.llm.tables import default_tokenizer
from chartlake.llm.token_counts import count_tokens
from chartlake.llm.token_files import read_token_files, token_offsets, write_token_files
from chartlake.llm.tokens import ByteLevelEncoder, Memo, encoder

PATH = default_tokenizer("byte_bpe_50k.json")
LIBRARY = Tokenizer.from_file(PATH)
# Made-up texts: white space of many kinds, contractions, special strings, scripts and control characters.
TEXTS = ["", " ", "a", "it's  a\n\n  b\t c ", "x<|endoftext|>  y", "  <|endoftext|>", "né 日本語　語   z", "a\x1cb \x85 c",
         "don't 'S 12ab3 ½²", "\u0000", "w " * 3000, "long" * 2000, "<|endoftext|>", "I'll  go", None]


@pytest.fixture(scope="module")
def reference():
    return lambda text: LIBRARY.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 7 % 13, text, "x") for i, text in enumerate(TEXTS)] + [(None, "no id", "x"), (5, "twice", None), (5, "twice", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, length string")


@settings(max_examples=400, deadline=None)
@given(st.text(st.one_of(st.sampled_from(" \n\t'sd12,.\x1c\x85　​<|endoftext|>é"), st.characters(exclude_categories=["Cs"]))))
def test_chunks_encode_like_whole_texts(text):
    ids = np.frombuffer(encoder(PATH).encode([text])[0], "<u4").tolist()
    assert ids == LIBRARY.encode(text, add_special_tokens=False).ids


def test_chunks_encoded_together_stay_apart():
    chunks = [" a", "b", "x<|endoftext|>", " <|endof", "text|>", "  ", "'s"]
    for some in (chunks, [c for c in chunks if "<|endoftext|>" not in c], []):
        assert encoder(PATH).encode_chunks(some) == [
            np.array(LIBRARY.encode(c, add_special_tokens=False).ids, "<u4").tobytes() for c in some]


def test_words_with_symbols_behind_are_encoded_once():
    own, words, others = ByteLevelEncoder(PATH), [], []
    encode_words, encode_others = own._encode_words, own._encode_others
    own._encode_words = lambda some: words.extend(some) or encode_words(some)
    own._encode_others = lambda some: others.extend(some) or encode_others(some)
    texts = ["red red. red, red!\nred\nred?", "Ünal's red..."]
    assert own.encode(texts) == [np.array(LIBRARY.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert words.count(" red") == 1 and others == ["Ünal's"]


def test_plain_letters_and_symbols_end_pre_tokens():
    texts = [f"{space}{letter}{symbol}{letter}{symbol}" for space in ("", " ", "\n", "\n ", "\n\n")
             for letter in map(chr, range(0x41, 0x250)) for symbol in ("", "'", "_.")]
    assert encoder(PATH).encode(texts) == [
        np.array(found.ids, "<u4").tobytes() for found in LIBRARY.encode_batch(texts, add_special_tokens=False)]


def test_other_kinds_of_tokenizer_are_refused():
    with pytest.raises(ValueError):
        encoder(os.path.join(os.path.dirname(PATH), "word_bpe_49k.json"))


def test_counts_equal_the_library(docs, reference):
    for held in (0, 3, 100_000):
        got = Counter(map(tuple, count_tokens(docs, PATH, held).collect()))
        assert got == Counter((r.doc_id, len((r.text or "").encode()), len(reference(r.text))) for r in docs.collect())


def test_files_return_every_id_in_order(spark, docs, reference, tmp_path):
    path = str(tmp_path / "ids")
    write_token_files(docs, path, PATH)
    held = read_token_files(spark, path).collect()
    assert Counter((r.doc_id, tuple(r.ids)) for r in held) == Counter(
        (r.doc_id, (*reference(r.text), 0)) for r in docs.collect())
    rows = sorted(token_offsets(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows if r.doc_id is not None] == sorted(r.doc_id for r in rows if r.doc_id is not None)
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[:-1].tolist()
    assert Counter((r.doc_id, r.ids_crc32) for r in rows) == Counter(
        (r.doc_id, zlib.crc32(np.array(r.ids, "<u4").tobytes())) for r in held)


def test_only_the_first_piece_may_be_short():
    assert cut(5, 4) == [(0, 1), (1, 4)] and cut(8, 4) == [(0, 4), (4, 4)] and cut(3, 4) == [(0, 3)]


@settings(max_examples=100, deadline=None)
@given(st.dictionaries(st.integers(1, 20), st.integers(1, 4), max_size=6), st.integers(0, 30))
def test_fullest_combination_against_all_sums(counts, room):
    sums = {0}
    for length, n in counts.items():
        sums |= {s + length * k for s in sums for k in range(n + 1)}
    chosen = fullest(counts, room)
    assert sum(chosen) == max(s for s in sums if s <= room)
    assert not Counter(chosen) - Counter(counts)


def test_packing_wastes_little():
    rng = np.random.default_rng(3)
    counts = Counter(np.minimum(2048, rng.lognormal(6, 1, 50_000).astype(int) + 1).tolist())
    sequences = max(p.sequence for p in pack(counts)) + 1
    assert sequences <= 1.01 * -(-sum(k * n for k, n in counts.items()) // 2048) + 2 or counts[2048] == 0


def test_packed_pieces_fill_sequences_without_gaps(docs, reference):
    rows = pack_documents(docs, PATH, capacity=16).collect()
    places = defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
    for held in places.values():
        held.sort()
        assert [o for o, _ in held] == np.cumsum([0, *(n for _, n in held)])[:-1].tolist()
        assert sum(n for _, n in held) <= 16
    ids = [(r.doc_id, [*reference(r.text), 0]) for r in docs.collect()]
    want = Counter((d, k, a, n, zlib.crc32(np.array(x[a:a + n], "<u4").tobytes()))
                   for d, x in ids for k, (a, n) in enumerate(cut(len(x), 16)))
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == want


def test_empty_tables(spark, docs, tmp_path):
    none = docs.limit(0)
    assert count_tokens(none, PATH).isEmpty() and pack_documents(none, PATH).isEmpty()
    write_token_files(none, str(tmp_path / "none"), PATH)
    assert token_offsets(spark, str(tmp_path / "none")).isEmpty()


def test_memo_stays_within_its_bytes():
    memo = Memo(2000)
    for start in range(0, 100, 5):
        names = {f"word{i}" for i in range(start, start + 5)} | {"word0"}
        new = memo.missing(names)
        memo.add(new, [n.encode() for n in new])
        assert all(memo[n] == n.encode() for n in names)
        assert memo.taken == sum(130 + 2 * len(n) for n in memo) <= 2000 + 6 * 142
    memo.add(memo.missing({"x" * 10_000}), [b""])
    memo.missing(set())
    assert memo.taken < 2000 and "word0" in memo


def test_offsets_of_repeated_ids_point_into_the_files(spark, tmp_path):
    rows = [(7, "one two three four five six"), (7, "one"), (7, "one two three"), (3, "x y"), (None, "z"), (9, "")]
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), str(tmp_path / "f"),
                      default_tokenizer("byte_bpe_50k.json"))
    files = read_token_files(spark, str(tmp_path / "f")).select("ids", "_metadata.file_name").collect()
    flat, starts = [], {}
    for r in sorted(files, key=lambda r: r["file_name"]):  # the order within a file is kept
        starts[len(flat)] = len(r["ids"])
        flat += r["ids"]
    got = {r["start"]: r["n_tokens"] for r in token_offsets(spark, str(tmp_path / "f")).collect()}
    assert got == starts
