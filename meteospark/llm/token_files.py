"""Token files: encoded documents in bit-packed files with random access.

Ids take the fewest bits that hold the vocabulary. A file has, in this order:

* the packed ids in blocks of ``BLOCK_IDS`` ids, each padded to whole bytes;
* the index: doc_ids and, for every document, the ids before it in the file
  (64-bit integers, one more than documents);
* the footer: bits per id, number of documents, how many of them, from the first on,
  have no doc_id, and offset of the index (64-bit integers) and the magic bytes.

All blocks but the last are equally long, so a block's offset follows from its
number, and a range of ids is read without what stands before it.

Files are written by the workers, each with the documents of one range of
doc_ids in order. A repeated task writes a new file, and only the file that its
result names is read.
"""

from __future__ import annotations

import os
import string
import struct
import unicodedata
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meteospark.llm.bpe import byte_letters
from meteospark.llm.text import BoundedCache, as_bytes, slices

MAGIC = b"BITTOK02"
BLOCK_IDS = 1 << 16
_FOOTER = struct.Struct("<qqqq8s")
# Words whose ids a worker remembers, each of at most 64 bytes: about 80 MB.
CACHED = 500_000


def id_bits(vocabulary: int) -> int:
    """The fewest bits that hold every id below ``vocabulary``."""
    return max(1, (vocabulary - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids one after the other in ``bits`` bits each, lowest bit first."""
    if bits % 8 == 0:
        return ids.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :bits // 8].tobytes()
    each = ids.astype(np.uint32)[:, None] >> np.arange(bits, dtype=np.uint32) & 1
    return np.packbits(each.astype(np.uint8), bitorder="little").tobytes()


def unpack(data: bytes, bits: int, n: int) -> np.ndarray:
    """The inverse of ``pack`` for ``n`` ids, as 32-bit integers."""
    raw = np.frombuffer(data, np.uint8)
    if bits % 8 == 0:
        wide = np.zeros((n, 4), np.uint8)
        wide[:, :bits // 8] = raw.reshape(n, -1)
        return wide.view("<u4").ravel()
    each = np.unpackbits(raw, count=n * bits, bitorder="little").reshape(n, bits)
    return each @ (np.uint32(1) << np.arange(bits, dtype=np.uint32))


class Writer:
    """Writes one file, document by document; at most a block of ids waits in memory."""

    def __init__(self, sink, vocabulary: int):
        self.sink, self.bits = sink, id_bits(vocabulary)
        self.docs: list[int] = []
        self.unnamed = 0
        self.ends, self.written = [0], 0
        self.waiting: list[np.ndarray] = []
        self.n_waiting = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        """Documents without a doc_id must come before all others."""
        self.unnamed += doc_id is None
        self.docs.append(doc_id or 0)
        self.ends.append(self.ends[-1] + len(ids))
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        if self.n_waiting >= BLOCK_IDS:
            self._flush(BLOCK_IDS)

    def _flush(self, least: int) -> None:
        ids = np.concatenate([*self.waiting, np.empty(0, "<u4")])
        while len(ids) >= least and len(ids):
            data = pack(ids[:BLOCK_IDS], self.bits)
            self.sink.write(data)
            self.written += len(data)
            ids = ids[BLOCK_IDS:]
        self.waiting, self.n_waiting = [ids], len(ids)

    def close(self) -> None:
        self._flush(1)
        self.sink.write(np.array([*self.docs, *self.ends], "<i8").tobytes())
        self.sink.write(_FOOTER.pack(self.bits, len(self.docs), self.unnamed, self.written, MAGIC))


class Reader:
    """Reads a file opened for random access."""

    def __init__(self, source):
        self.source = source
        size = source.seek(0, os.SEEK_END)
        source.seek(size - _FOOTER.size)
        self.bits, n, unnamed, index, magic = _FOOTER.unpack(source.read(_FOOTER.size))
        if magic != MAGIC:
            raise ValueError("not a token file")
        source.seek(index)
        numbers = np.frombuffer(source.read(8 * (2 * n + 1)), "<i8")
        self.docs = [None] * unnamed + numbers[unnamed:n].tolist()
        self.ends = numbers[n:]

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The file's ids from ``start`` to before ``stop``."""
        if start >= stop:
            return np.empty(0, "<u4")
        first = start // BLOCK_IDS
        last = min(-(-stop // BLOCK_IDS) * BLOCK_IDS, int(self.ends[-1]))
        n = last - first * BLOCK_IDS
        self.source.seek(first * (BLOCK_IDS * self.bits // 8))
        found = unpack(self.source.read((n * self.bits + 7) // 8), self.bits, n)
        return found[start - first * BLOCK_IDS:stop - first * BLOCK_IDS]

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """doc_id, ids before it in the file, and ids of each document, some blocks at a time."""
        at, held = 0, np.empty(0, "<u4")
        for doc, start, stop in zip(self.docs, self.ends, self.ends[1:]):
            if stop > at + len(held):
                until = max(int(stop), int(start) + 4 * BLOCK_IDS)
                at, held = int(start), self.ids(int(start), min(until, int(self.ends[-1])))
            yield doc, int(start), held[start - at:stop - at]


class WordEncoder:
    """Encodes texts word by word with a tokenizer that lower-cases, drops white space, and cuts
    there and between letters and punctuation."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.letters = {b: c for c, b in byte_letters().items()}
        self.words = BoundedCache(self._word, CACHED)

    def encode(self, text: bytes) -> bytes:
        """Ids of a UTF-8 text, as little-endian 32-bit integers."""
        if b"<|" in text:
            # Special tokens stand between <| and |>, and are only known as they are written.
            words = text.split()
        elif text.isascii():
            words = text.lower().split()
        else:
            # The tokenizer composes letters and marks first: H and U+0331 stay two characters,
            # but h and U+0331 become one.
            words = [w.lower() if w.isascii() else w for w in text.split()]
        return b"".join(map(self.words.__getitem__, words))

    def _word(self, word: bytes) -> bytes:
        text = word.decode()
        if text.isalpha():
            if text == text.lower() and unicodedata.is_normalized("NFC", text):
                # Nothing to normalise or cut: the merges alone give the ids.
                piece = text if text.isascii() else word.decode("latin-1").translate(self.letters)
                return np.array([t.id for t in self.model.tokenize(piece)], "<u4").tobytes()
        else:
            core = word.rstrip(string.punctuation.encode())
            # In lower case, as that may end in a mark, which belongs to the punctuation.
            if core and len(core) < len(word) and core.decode().lower().isalpha():
                return self.words[core] + self.words[word[len(core):]]
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


@lru_cache(maxsize=2)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") \
        else (fs.LocalFileSystem(), folder)


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> DataFrame:
    """Encode documents and write them to token files under ``folder``, which all workers share.

    Files follow each other in ascending doc_id, and so do the documents in
    each; those without one come first. ``end_id`` closes every document. A NULL text
    is only the end. Rows that repeat a doc_id are all written. The tokenizer must be of the kind that
    ``WordEncoder`` names.

    The result names the files once it is computed: path, first_doc, n_docs
    and n_ids. It must be stored or checkpointed before it is used twice, as
    computing it writes the files.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    vocabulary = max(Tokenizer.from_str(definition).get_vocab().values()) + 1
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(definition).encode
        files, root = _open(folder)
        files.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.tokens"
        with files.open_output_stream(f"{root}/{name}") as sink:
            out = Writer(sink, vocabulary)
            for batch in batches:
                doc_ids = iter(batch.column("doc_id").to_pylist())
                for part in slices(batch.column("text")):
                    for text in as_bytes(part):
                        out.add(next(doc_ids), np.frombuffer(encode(text) + end, "<u4"))
            out.close()
        if out.docs:
            yield pa.RecordBatch.from_pylist([{
                "path": f"{folder}/{name}", "first_doc": None if out.unnamed else out.docs[0],
                "n_docs": len(out.docs), "n_ids": out.ends[-1]}],
                schema=pa.schema([("path", pa.string()), ("first_doc", pa.int64()), ("n_docs", pa.int64()),
                                  ("n_ids", pa.int64())]))

    return (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
            .mapInArrow(write, "path string, first_doc long, n_docs long, n_ids long"))


def read_documents(spark: SparkSession, files: DataFrame, as_bytes: bool = False) -> DataFrame:
    """All documents of token files: doc_id, start (ids of all documents before it) and ids.

    ``files`` is what ``write_tokens`` returned, stored. Files are read in parallel.
    Ids are an array of integers or, ``as_bytes``, little-endian 32-bit integers in a row.
    """
    before = F.sum("n_ids").over(Window.orderBy("first_doc", "path").rowsBetween(
        Window.unboundedPreceding, -1))
    placed = files.select("path", F.coalesce(before, F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                source, path = _open(file["path"])
                with source.open_input_file(path) as data:
                    docs, starts, ids, held = [], [], [], 0
                    for doc, start, found in Reader(data).documents():
                        docs.append(doc)
                        starts.append(file["start"] + start)
                        ids.append(found)
                        held += len(found)
                        if held > 1 << 20:
                            yield _rows(docs, starts, ids, as_bytes)
                            docs, starts, ids, held = [], [], [], 0
                    yield _rows(docs, starts, ids, as_bytes)

    # A given number of partitions stays, however few rows there are.
    kind = "binary" if as_bytes else "array<int>"
    return placed.repartition(files.count() or 1, "path").mapInArrow(
        read, f"doc_id long, start long, ids {kind}")


def _rows(docs: list[int | None], starts: list[int], ids: list[np.ndarray], as_bytes: bool) -> pa.RecordBatch:
    if as_bytes:
        column = pa.array([i.tobytes() for i in ids], pa.binary())
    else:
        ends = np.cumsum([0, *map(len, ids)])
        flat = np.concatenate([*ids, np.empty(0, "<u4")]).view("<i4")
        column = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))
    return pa.RecordBatch.from_arrays(
        [pa.array(docs, pa.int64()), pa.array(starts, pa.int64()), column], ["doc_id", "start", "ids"])
