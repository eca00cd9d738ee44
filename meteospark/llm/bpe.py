"""Byte-level BPE: exact token ids by dynamic programming over prefixes, and back to text.

BPE's encoding of a string ends in exactly one token for each of its prefixes.
An Aho-Corasick automaton over the vocabulary lists, at each position, the
tokens that end there, longest first. A token is the prefix's last one if BPE
would keep it and the token before it apart, and the token before it is known:
it is the last one of the shorter prefix. Following these links back from the
end gives the ids, in time linear in the text.

Two tokens stay apart if no merge across their border comes before the merges
that build them (``ByteBPE.apart``). Only pairs that were really met are
tested, and the answers are kept.

Texts are first cut as the tokenizer's split pattern says. White space cuts
them further into chunks that can be encoded alone, so a worker encodes each
frequent chunk once.
"""

from __future__ import annotations

import json
import os
import string
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from meteospark.llm.text import BoundedCache, as_bytes, slices

DEFAULT_FILE = "byte_bpe_50k.json"
CACHED = 120_000

# The split pattern of the byte-level pre-tokenizer.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A space between white space on both sides, or at the end after white space. Cutting a text
# there would change its tokens. Lead and trail bytes of non-ASCII white space count as such.
_INNER_SPACE = regex.compile(
    rb"[\x09-\x0d\x1c-\x20\x80-\xbf] (?:[\x09-\x0d\x1c-\x20\xc2\xe1-\xe3]|$)")

_NEVER = 1 << 30


def default_file(name: str = DEFAULT_FILE) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabularies of this kind: printable Latin-1
    characters stand for themselves, the others for U+0100 onwards."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def token_bytes(definition: str) -> list[bytes]:
    """The bytes of every token id in the text of a tokenizer's JSON file; b"" where none is."""
    spec, letters = json.loads(definition), byte_letters()
    known = {i: bytes(letters[c] for c in t) for t, i in spec["model"]["vocab"].items()}
    known |= {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
    return [known.get(i, b"") for i in range(max(known) + 1)]


class ByteBPE:
    """A byte-level BPE tokenizer read from the text of a tokenizer's JSON file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        texts = token_bytes(definition)
        self.length = [len(t) for t in texts]
        self.specials = {t["content"].encode(): t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile(b"(" + b"|".join(
            regex.escape(t) for t in sorted(self.specials, key=len, reverse=True)) + b")") \
            if self.specials else None
        self.parts: list[tuple[int, int] | None] = [None] * len(texts)
        self.rank = [-1] * len(texts)
        self.joined: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(merges):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair, token = (vocab[left], vocab[right]), vocab[left + right]
            if pair not in self.joined:
                self.joined[pair] = token
            if self.parts[token] is None:
                self.parts[token], self.rank[token] = pair, rank
        # Some tokens are never the encoding of their own bytes, as other merges come first.
        self.automaton, reached = ahocorasick.Automaton(), set()
        for token in sorted(vocab.values(), key=self.rank.__getitem__):
            parts = self.parts[token]
            if parts is None or reached.issuperset(parts) and self._first_across(*parts) == parts:
                reached.add(token)
                self.automaton.add_word(texts[token].decode("latin-1"), token)
        self.automaton.make_automaton()
        self.pattern = regex.compile(PATTERN)
        self.id_bytes = [i.to_bytes(4, "little") for i in range(len(texts))]
        self.pairs: dict[int, bool] = {}
        self.pieces = BoundedCache(self._piece, CACHED)
        self.chunks = BoundedCache(self._chunk, CACHED)

    def _edge(self, token: int, side: int) -> list[int]:
        """The symbols that stand at one edge of the token while it is built, byte first."""
        edge = [token]
        while self.parts[edge[-1]]:
            edge.append(self.parts[edge[-1]][side])
        return edge[::-1]

    def _first_across(self, a: int, b: int) -> tuple[int, int] | None:
        """The first merge across the border of two adjacent tokens, if BPE makes one.

        Symbols x and y meet at the border until either is merged inwards. The
        lowest rank is merged first, and of equal ranks the leftmost: a merge
        across comes after an equal one inside ``a``, and before one inside ``b``.
        """
        left, right = self._edge(a, 1), self._edge(b, 0)
        i = j = 0
        while True:
            until_x = self.rank[left[i + 1]] if i + 1 < len(left) else _NEVER
            until_y = self.rank[right[j + 1]] if j + 1 < len(right) else _NEVER
            token = self.joined.get((left[i], right[j]))
            if token is not None and self.rank[token] < until_x and self.rank[token] <= until_y:
                return left[i], right[j]
            if until_x == until_y == _NEVER:
                return None
            if until_x <= until_y:
                i += 1
            else:
                j += 1

    def apart(self, a: int, b: int) -> bool:
        """Whether BPE leaves the two tokens as they are when they stand side by side."""
        return self._first_across(a, b) is None

    def _piece(self, piece: bytes) -> bytes:
        """Ids of one piece of the split pattern, as little-endian 32-bit integers."""
        last = [-1] * (len(piece) + 1)
        length, pairs = self.length, self.pairs
        for end, token in self.automaton.iter(piece.decode("latin-1")):
            end += 1
            if last[end] >= 0:
                continue
            start = end - length[token]
            if start:
                before = last[start]
                if before < 0:
                    continue
                pair = before << 32 | token
                apart = pairs.get(pair)
                if apart is None:
                    if len(pairs) >= CACHED:
                        pairs.clear()
                    apart = pairs[pair] = self.apart(before, token)
                if not apart:
                    continue
            last[end] = token
        ids, end = [], len(piece)
        while end:
            token = last[end]
            ids.append(self.id_bytes[token])
            end -= length[token]
        return b"".join(reversed(ids))

    def _segment(self, text: bytes) -> bytes:
        """Ids of a text without special tokens."""
        pieces = self.pieces
        return b"".join([pieces[p.encode()] for p in self.pattern.findall(text.decode())])

    def _chunk(self, chunk: bytes) -> bytes:
        """Ids of a chunk that a space precedes. The pattern cuts letters followed by
        punctuation into just these two, so it need not run."""
        word = chunk.rstrip(string.punctuation.encode())
        if word.decode().isalpha():
            ids = self.pieces[b" " + word]
            return ids + self.pieces[chunk[len(word):]] if len(word) < len(chunk) else ids
        return self._segment(b" " + chunk)

    def encode(self, text: bytes) -> bytes:
        """Ids of a UTF-8 text, as little-endian 32-bit integers; special tokens count as such."""
        if self.special_pattern and self.special_pattern.search(text):
            return b"".join(
                np.array([self.specials[s]], "<i4").tobytes() if s in self.specials
                else self._plain(s) for s in self.special_pattern.split(text))
        return self._plain(text)

    def _plain(self, text: bytes) -> bytes:
        if _INNER_SPACE.search(text):
            return self._segment(text)
        first, *rest = text.split(b" ")
        return self._segment(first) + b"".join(map(self.chunks.__getitem__, rest))


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> ByteBPE:
    return ByteBPE(definition)


@lru_cache(maxsize=2)
def _token_bytes(definition: str) -> pa.Array:
    return pa.array(token_bytes(definition), pa.large_binary())


def _read(path: str | None) -> str:
    with open(path or default_file(), encoding="utf-8") as f:
        return f.read()


def _encoded(texts: pa.Array, tokenizer: ByteBPE) -> pa.ListArray:
    found = [tokenizer.encode(t) for t in as_bytes(texts)]
    ends = np.cumsum([0, *map(len, found)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                    pa.array(np.frombuffer(b"".join(found), "<i4")))


def _decoded(ids: pa.ListArray, tokens: pa.Array) -> pa.Array:
    offsets = np.asarray(ids.offsets)
    taken = tokens.take(ids.values.slice(offsets[0], offsets[-1] - offsets[0]))
    ends = np.frombuffer(taken.buffers()[1], np.int64)[offsets - offsets[0]]
    raw = taken.buffers()[2].to_pybytes() if taken.buffers()[2] else b""
    return pa.array([raw[a:b].decode(errors="replace") for a, b in zip(ends, ends[1:])],
                    pa.string())


def encode(text: str | Column, tokenizer_file: str | None = None) -> Column:
    """Token ids of a text as array<int>. NULL and empty texts have no ids.

    The driver reads the file and sends it along, so workers need no copy.
    """
    definition = _read(tokenizer_file)

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in slices(batch):
                yield _encoded(texts, _tokenizer(definition))

    return ids(text)


def decode(ids: str | Column, tokenizer_file: str | None = None) -> Column:
    """The text of token ids, special tokens included; malformed UTF-8 becomes U+FFFD.

    NULL ids are an empty text. An id outside the vocabulary is an error.
    """
    definition = _read(tokenizer_file)

    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield _decoded(batch, _token_bytes(definition))

    return text(ids)


def round_trip(text: str | Column, tokenizer_file: str | None = None) -> Column:
    """struct<ids, text>: what ``encode`` gives, and what ``decode`` makes of it.

    One worker does both, which takes less memory than one after the other.
    """
    definition = _read(tokenizer_file)

    @F.arrow_udf("ids array<int>, text string")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in slices(batch):
                ids = _encoded(texts, _tokenizer(definition))
                yield pa.StructArray.from_arrays(
                    [ids, _decoded(ids, _token_bytes(definition))], ["ids", "text"])

    return both(text)
