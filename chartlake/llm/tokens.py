"""Byte-level BPE encoding of whole texts with the tokenizers library, with a memo.

Byte-level BPE cuts a text into pre-tokens before it merges bytes, and a cut
always falls before white space that follows other characters. A text can thus be
split there into chunks, and the ids of a chunk do not depend on its neighbours.
Most chunks recur, so each worker encodes a chunk once and remembers its ids; Arrow
finds the distinct chunks of a batch and puts the ids of its texts together. New chunks
that are a plain word with symbols behind it have known pre-tokens, which go straight
to the library's BPE model; the others take the library's whole way, in one go.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: The characters of Unicode's White_Space property.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CHUNK = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
#: Stands before each chunk while texts are cut. Texts that hold it are cut by the pattern.
MARK = "\0"
SPACES = [c for c in map(chr, range(0x3001)) if re.match(f"[{SPACE}]", c)]
#: Chunks whose pre-tokens are these groups: a line break, a word of Latin letters, and ASCII symbols.
PLAIN = re.compile(r"(\n?)( ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+)([!-/:-@\[-`{-~]*)")
#: What a worker remembers of chunks, in bytes.
MEMO_BYTES = 64_000_000
#: What an entry of a memo takes beside its characters and ids.
ENTRY_BYTES = 130
#: New chunks that one call of the library encodes together.
CHUNKS_AT_ONCE = 2000
#: Texts that are turned into one output batch.
BATCH_TEXTS = 500


def _byte_characters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


BYTE_CHARACTERS = _byte_characters()


def cut_chunks(texts: list[str | None]) -> pa.LargeListArray | pa.ListArray:
    """The chunks of each text, and empty strings; null counts as empty."""
    marked = []
    for text in texts:
        text = text or ""
        if MARK in text:
            return pa.array([CHUNK.findall(t or "") for t in texts], pa.list_(pa.large_string()))
        found = [c for c in SPACES if c in text]
        for space in found:
            text = text.replace(space, MARK + space)
        for space in found:
            text = text.replace(space + MARK, space)
        marked.append(text)
    return pc.split_pattern(pa.array(marked, pa.large_string()), MARK)


class Memo(dict):
    """What was found for strings before, within a bound of bytes.

    When it is full, the half that came last goes: common strings come early.
    """

    def __init__(self, most: int):
        super().__init__()
        self.most, self.taken = most, 0

    def missing(self, wanted: set[str]) -> list[str]:
        """The strings that are not known, after making room for them if needed."""
        if self.taken > self.most:
            for string in list(islice(reversed(self), len(self) // 2 + 1)):
                self.taken -= _size(string, self.pop(string))
        return list(wanted.difference(self))

    def add(self, strings: list[str], found: list) -> None:
        """Remember what was ``found`` for new strings."""
        self.update(zip(strings, found, strict=True))
        self.taken += sum(map(_size, strings, found))


def _size(string: str, found: bytes | float) -> int:
    return ENTRY_BYTES + len(string) + (len(found) if isinstance(found, bytes) else 0)


class ByteLevelEncoder:
    """Encodes as ``Tokenizer.encode(text, add_special_tokens=False)`` does.

    Takes tokenizer files with byte-level BPE and without normalizer, prefix space,
    truncation or padding; raises ValueError for others, whose chunks may depend on each other.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        pre = spec.get("pre_tokenizer") or {}
        if (spec["model"]["type"] != "BPE" or pre.get("type") != "ByteLevel" or pre.get("add_prefix_space")
                or not pre.get("use_regex", True) or spec.get("normalizer") or spec.get("truncation")
                or spec.get("padding")
                or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec.get("added_tokens", []))):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self.tokenizer = Tokenizer.from_file(path)
        added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        # A special string keeps its neighbours apart, so it can stand between chunks that are encoded together.
        self._between = next(((s, i) for s, i in added.items() if not any(_overlap(s, t) for t in added)), None)
        self._model = self.tokenizer.model
        # A special string may not be a part of what goes to the model directly.
        self._has_plain = not any(PLAIN.fullmatch(x) for s in added for x in (s, s + "a", "a" + s))
        self._ids = Memo(MEMO_BYTES)

    def encode_chunks(self, chunks: list[str]) -> list[bytes]:
        """The ids of each chunk, without remembering them."""
        plain = list(map(PLAIN.fullmatch, chunks)) if self._has_plain else [None] * len(chunks)
        words = {word for match in plain if match for word in match.groups()}
        known = {word: self._ids[word] for word in words if word in self._ids}
        new = list(words.difference(known))
        known.update(zip(new, self._encode_words(new), strict=True))
        others = iter(self._encode_others([c for c, match in zip(chunks, plain, strict=True) if not match]))
        return [b"".join([known[word] for word in match.groups()]) if match else next(others) for match in plain]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of single pre-tokens."""
        ids, ends = [], [0]
        for word in words:
            ids += [token.id for token in self._model.tokenize(word.encode().decode("latin-1").translate(BYTE_CHARACTERS))]
            ends.append(4 * len(ids))
        data = np.array(ids, "<u4").tobytes()
        return [data[a:b] for a, b in pairwise(ends)]

    def _encode_others(self, chunks: list[str]) -> list[bytes]:
        found = []
        for start in range(0, len(chunks), CHUNKS_AT_ONCE):
            some = chunks[start:start + CHUNKS_AT_ONCE]
            text, mark = self._between or ("", None)
            joined = text.join(some)
            if text and joined.count(text) == len(some) - 1:
                ids = self._encode(joined)
                ends = (4 * np.flatnonzero(ids == mark)).tolist()
                data = ids.tobytes()
                found += [data[a:b] for a, b in zip([0, *(e + 4 for e in ends)], [*ends, len(data)], strict=True)]
            else:
                found += [self._encode(chunk).tobytes() for chunk in some]
        return found

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; null counts as empty."""
        chunks = cut_chunks(texts)
        coded = chunks.values.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = self._ids.missing(set(distinct))
        self._ids.add(new, self.encode_chunks(new))
        ids = pa.array(map(self._ids.__getitem__, distinct), pa.large_binary()).take(coded.indices)
        _, places, data = ids.buffers()
        ends = np.frombuffer(places, np.int64)[np.asarray(chunks.offsets)].tolist()
        data = memoryview(data or b"")
        return [bytes(data[a:b]) for a, b in pairwise(ends)]


def _overlap(a: str, b: str) -> bool:
    """Whether the end of one string is the beginning of the other; a string's overlap with its whole self aside."""
    return any(x.startswith(y[i:]) for x, y in ((a, b), (b, a)) for i in range(1, len(y)))


@functools.cache
def encoder(path: str) -> ByteLevelEncoder:
    """The worker's encoder of a file; it lives as long as the worker, and so does its memo."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
    return ByteLevelEncoder(path)


def slices(batches: Iterator[pa.RecordBatch], rows: int = BATCH_TEXTS) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that what is made of long texts stays small."""
    return chain.from_iterable((b.slice(i, rows) for i in range(0, b.num_rows, rows)) for b in batches)
