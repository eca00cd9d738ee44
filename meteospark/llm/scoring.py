"""LM scoring: the probability of texts by logistic context mixing.

The model predicts every bit of every byte of a text, and of an end after it.
Several predictors look up what the next bit mostly was in the training texts
after the same context: the last three or five bytes, or the word before and the
beginning of this one. Contexts go on across the borders of words. The
log-odds are added up with weights, which each text starts anew and which change
after every bit towards the predictors that were right. There is one set of weights
for each number of predictors that know their context.

A byte is four bits for the most common letters, and twelve for all others. Where
the predictors look depends on the text alone, so numpy finds all these places at
once. Only the weights need an order: many texts go side by side, one bit of each at
a time.

A to Z count as lower case. Every such text has a chance, and the probabilities
of all of them sum to at most 1.

The steps, all over the whole corpus:

1. ``learn`` counts the training words in a stored table, and the bits that
   follow each context in hashed tables.
2. ``score`` deals the texts into blocks of similar length and predicts each block's
   texts side by side. The distinct words of each block also go out to meet their
   counts, for the base score.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteospark.llm.text import as_bytes, slices
from meteospark.session import fresh_folder

END = b""
BLOCK_BYTES, BLOCK_ROWS = 18_000_000, 100_000
# Texts whose lengths have equally many binary digits share blocks; those below 1 KB count as alike.
_FEWEST_DIGITS = 10
# Every task that counts bits hands on whole tables, so each gets this much text.
_COUNTED_BYTES = 64_000_000
# Longer texts are cut into parts of this many bytes.
_AT_ONCE = 200_000
# Text for which numpy finds the places at once, so that they stay in a processor's cache.
_IN_CACHE = 50_000
# Text that is read side by side, which takes some 17 bytes of memory a byte, and how many groups of four
# bits are made ready at a time.
_SIDE_BY_SIDE, _STRETCH = 8_000_000, 65_536

# Bytes that each predictor sees; the last one sees this word so far and the one before.
ORDERS = (3, 5, None)
# Slots of each predictor: as many as the training texts have bytes, up to 2 ** 22. The counts of a
# task then take 50 MB, and the learned tables 12 MB.
LEAST_SLOT_BITS, MOST_SLOT_BITS = 12, 22

# No byte of a UTF-8 text has these values: the end of a text, and a word that stands before it.
_TEXT_END, _BEFORE = b"\xff", b" \xfe "
_CONTEXT = 8
# The most common bytes of texts in Latin letters. They take four bits, 0 to 14; 15 starts any other.
_COMMON = b" etaonihsrdlcum"
_RANK = np.full(256, 15, np.uint8)
_RANK[np.frombuffer(_COMMON, np.uint8)] = np.arange(15)
_GROUPS = np.where(_RANK == 15, 3, 1)

# For each group of four bits and each of its bits: the slot of the bit among the 16 of a context, and
# what turns log-odds of a 1 into those against the bit.
_PATHS = (np.arange(16)[:, None] | 16) >> np.arange(4, 0, -1)
_AGAINST = (1 - 2 * (np.arange(16)[:, None] >> np.arange(3, -1, -1) & 1)).astype(np.int8)

_PIECE = 1 << 18
_PRIOR = 0.4
_START, _RATE = 0.4, 0.004
# Log-odds are kept as whole tenths.
_STEPS = 10
_MIX, _STIR, _STATE = (np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xC4CEB9FE1A85EC53, 0xD6E8FEB86659FD93))
_UNMIX = np.uint64(pow(int(_MIX), -1, 1 << 64))


class Model(NamedTuple):
    """A learned model. ``word_counts`` is the folder of the table of training words; ``tokens`` and
    ``distinct`` say how many tokens and words it has. ``odds`` are the log-odds of a 1 in each
    slot (predictor, slot), in tenths, 0 where nothing is known."""

    word_counts: str
    tokens: int
    distinct: int
    odds: np.ndarray


def tokens(text: bytes) -> list[bytes]:
    """Words of a UTF-8 text, A to Z in lower case, and the end."""
    return [*text.lower().split(), END]


class _Part(NamedTuple):
    """A part of a text with the bytes before it, which are known and not predicted."""

    text: int
    data: bytes
    n_before: int


def _parts(texts: Iterable[bytes]) -> Iterator[_Part]:
    for i, text in enumerate(texts):
        text = text.lower() + _TEXT_END
        for start in range(0, len(text), _AT_ONCE):
            before = _BEFORE + text[max(0, start - _CONTEXT):start].rjust(_CONTEXT)
            yield _Part(i, before + text[start:start + _AT_ONCE], len(before))


def _together(parts: Iterable[_Part], limit: int) -> Iterator[list[_Part]]:
    """Parts in groups of about ``limit`` bytes."""
    group, size = [], 0
    for part in parts:
        if group and size + len(part.data) > limit:
            yield group
            group, size = [], 0
        group.append(part)
        size += len(part.data)
    if group:
        yield group


def _contexts(data: np.ndarray) -> Iterator[np.ndarray]:
    """For each predictor, a hash of what it sees before each byte."""
    n, wide = len(data), data.astype(np.uint64)
    last = np.zeros(n, np.uint64)
    for i in range(max(o for o in ORDERS if o)):
        last[i + 1:] |= wide[:n - i - 1] << np.uint64(8 * i)
    # A word's hash is a difference of running sums, taken back to the place where it starts.
    up, down = (np.multiply.accumulate(np.full(n, m)) for m in (_MIX, _UNMIX))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((wide + np.uint64(1)) * up)])
    space = (data == 32) | (data - np.uint8(9) < 5)
    after_space = np.concatenate([[True], space[:-1]])
    starts = np.flatnonzero(~space & after_space)
    stops = np.append(np.flatnonzero(space & ~after_space), n)[:len(starts)]
    words = np.concatenate([np.zeros(2, np.uint64), (sums[stops] - sums[starts]) * down[starts]])
    opens = ~space & after_space
    begun = np.cumsum(opens) - opens
    own = starts[np.maximum(begun - 1, 0)]
    so_far = np.where(after_space, np.uint64(0), (sums[:-1] - sums[own]) * down[own])
    before = words[begun + after_space]
    for order in ORDERS:
        seen = last & np.uint64((1 << 8 * order) - 1) if order else so_far * _STIR + before
        yield seen * _MIX


def _places(parts: list[_Part], slots: int) -> tuple[np.ndarray, np.ndarray]:
    """The groups of four bits of all parts in a row (each 0 to 15), and which 16 slots each
    predictor has for them (predictor, group)."""
    data = np.frombuffer(b"".join(p.data for p in parts), np.uint8)
    lengths = np.array([len(p.data) for p in parts])
    nth = np.arange(len(data)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    at = np.flatnonzero(nth >= parts[0].n_before)
    groups = _GROUPS.take(data.take(at))
    byte, first = np.repeat(at, groups), np.cumsum(groups) - groups
    value = _RANK.take(data.take(byte))
    is_rare = np.flatnonzero(groups == 3)
    rare, rare_at = first.take(is_rare), at.take(is_rare)
    high, low = data[rare_at] >> 4, data[rare_at] & 15
    value[rare + 1], value[rare + 2] = high, low
    after_high = (high + np.uint64(2)) * _STATE

    def slot(hashed: np.ndarray) -> np.ndarray:
        hashed = (hashed ^ hashed >> np.uint64(32)) * _STIR
        return (hashed >> np.uint64(69 - slots.bit_length())).view(np.int64)

    found = np.empty((len(ORDERS), len(byte)), np.int64)
    for own, seen in zip(found, _contexts(data)):
        slot(seen).take(byte, out=own, mode="clip")
        # The second and third four bits of a byte also see those before them.
        seen = seen.take(rare_at)
        own[rare + 1] = slot(seen + _STATE)
        own[rare + 2] = slot(seen + after_high)
    return value, found


def slot_bits(n_bytes: int) -> int:
    """How many slots (as a power of 2) each predictor gets for this much training text."""
    return min(max(n_bytes.bit_length(), LEAST_SLOT_BITS), MOST_SLOT_BITS)


def count_bits(texts: list[bytes], slots: int = 1 << LEAST_SLOT_BITS) -> np.ndarray:
    """How often each group of four bits came after each context (predictor, slot)."""
    counts = np.zeros((len(ORDERS), slots), np.float32)
    _add_bits(counts, texts)
    return counts


def _add_bits(counts: np.ndarray, texts: list[bytes]) -> None:
    for parts in _together(_parts(texts), _IN_CACHE):
        value, found = _places(parts, counts.shape[1])
        for own, slot in zip(counts, found):
            np.add.at(own, slot * 16 + value, np.float32(1))


def log_odds(counts: np.ndarray) -> np.ndarray:
    """Log-odds of a 1 from counts: of the 16 slots of a context, 1 is for its first bit, 2 and 3 for
    the second one after a 0 or a 1, and so on."""
    groups = counts.reshape(-1, 16)
    odds = np.zeros(groups.shape, np.float32)
    for bit in range(4):
        halves = groups.reshape(len(groups), 1 << bit, 2, -1).sum(axis=3)
        odds[:, 1 << bit:2 << bit] = np.log((halves[..., 1] + _PRIOR) / (halves[..., 0] + _PRIOR))
    return np.clip(np.rint(odds * _STEPS), -127, 127).astype(np.int8).reshape(counts.shape)


def _evidence_table(odds: np.ndarray) -> np.ndarray:
    """For each context and each group of four bits that may come (predictor, context * 16 + group),
    how much the predictor speaks against each of the bits: four signed bytes in one number."""
    table = odds.reshape(-1, 16).take(_PATHS.ravel(), axis=1)
    table *= _AGAINST.ravel()
    return table.view(np.uint32).reshape(len(odds), -1)


def text_bits(odds: np.ndarray, texts: list[bytes]) -> np.ndarray:
    """Bits that the model takes for each text and its end."""
    bits = np.zeros(len(texts))
    table = _evidence_table(odds)
    # Texts of similar length go side by side, in groups of like size: a few long texts alone take long.
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    size = sum(map(len, texts)) + len(texts) * 2 * _CONTEXT
    limit = size // max(1, round(size / _SIDE_BY_SIDE)) + _AT_ONCE
    for parts in _together(_parts(texts[i] for i in order), limit):
        np.add.at(bits, [order[p.text] for p in parts], _part_bits(table, parts))
    return bits


def _evidence(table: np.ndarray, parts: list[_Part]) -> tuple[np.ndarray, np.ndarray]:
    """What each predictor says about the groups of four bits of all parts in a row (predictor,
    group), and the number of groups of each part."""
    # Common bytes are one group and all others three.
    sizes = np.array([len(p.data) + 2 * len(p.data[p.n_before:].translate(None, _COMMON)) - p.n_before
                      for p in parts])
    said, done = np.empty((len(ORDERS), sizes.sum()), np.uint32), 0
    for some in _together(parts, _IN_CACHE):
        value, found = _places(some, table.shape[1])
        found *= 16
        found += value
        for own, slot, out in zip(table, found, said[:, done:done + len(value)]):
            own.take(slot, out=out, mode="clip")
        done += len(value)
    return said, sizes


def _part_bits(table: np.ndarray, parts: list[_Part]) -> np.ndarray:
    """Bits that each part takes. The parts are read side by side, one bit of each at a time, and
    after every bit each part's weights change."""
    said, sizes = _evidence(table, parts)
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = (np.cumsum(sizes) - sizes)[order], sizes[order]
    n, n_sets = len(parts), len(ORDERS) + 1
    # A bit's chance is (1 - tanh(s / 2)) / 2, where s is the weighted sum of what speaks against it.
    # Both factors of the sum are scaled so that it comes halved and a step needs no rate.
    root = _RATE ** 0.5
    weights = np.full(len(ORDERS) * n_sets * n, _START / root, np.float32)
    of_predictor = np.arange(len(ORDERS))[:, None] * (n_sets * n)
    bits, one = np.zeros(n), np.float32(1)
    start = 0
    while start < sizes[0]:
        # The parts that reach this stretch; those that end within it are masked.
        m = int(np.searchsorted(-sizes, -start))
        nth = np.arange(start, min(start + _STRETCH // m + 1, sizes[0]))[:, None]
        start += len(nth)
        live = nth < sizes[:m]
        against = said.take(np.minimum(starts[:m] + nth, said.shape[1] - 1), axis=1)
        against *= live
        against = against.view(np.int8).reshape(*against.shape, 4)
        # The first bit's log-odds tell which contexts are known.
        known = np.count_nonzero(against[..., 0], axis=0)
        cells = (known * n + np.arange(m))[:, None] + of_predictor
        x = against.transpose(1, 3, 0, 2).astype(np.float32, order="C")
        x *= np.float32(root / 2 / _STEPS)
        halves = np.empty((len(nth), 4, m), np.float32)
        step, wrong = np.empty((len(ORDERS), m), np.float32), np.empty(m, np.float32)
        first, second, third = step
        for four, sums, cell in zip(x, halves, cells):
            own = weights.take(cell)
            for now, half in zip(four, sums):
                np.multiply(own, now, step)
                np.add(first, second, half)
                np.add(half, third, half)
                np.tanh(half, wrong)
                np.add(wrong, one, wrong)
                np.multiply(now, wrong, step)
                np.subtract(own, step, own)
            weights[cell] = own
        # One over the probability of what came.
        halves *= 2
        rarity = np.exp(np.clip(halves, -20, 20, out=halves), out=halves)
        rarity += 1
        # One logarithm for four bits; their product stays far below the largest float.
        four_bits = np.log(rarity[:, 0] * rarity[:, 1] * rarity[:, 2] * rarity[:, 3])
        four_bits *= live
        bits[:m] += four_bits.sum(axis=0, dtype=float) / np.log(2)
    result = np.empty(n)
    result[order] = bits
    return result


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def counted(found: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())],
            ["word", "n"])

    found: Counter = Counter()
    for batch in batches:
        for text in as_bytes(batch.column("text")):
            found.update(tokens(text))
            if len(found) > 200_000:
                yield counted(found)
                found = Counter()
    yield counted(found)


def _count_all_bits(batches: Iterator[pa.RecordBatch], slots: int) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((len(ORDERS), slots), np.float32)
    for batch in batches:
        for part in slices(batch.column("text")):
            _add_bits(counts, as_bytes(part))
    for i, piece in enumerate(counts.reshape(-1, min(_PIECE, slots))):
        if piece.any():
            yield pa.RecordBatch.from_arrays(
                [pa.array([i], pa.int64()), pa.array([piece.tobytes()])], ["piece", "counts"])


def _add_pieces(pieces: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(counts.as_buffer(), np.float32) for counts in pieces["counts"])
    return pa.table({"piece": pieces["piece"][:1], "odds": [log_odds(total).tobytes()]})


def _text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]


def learn(docs: DataFrame) -> Model:
    """A model of the texts in ``docs``.

    The word counts are stored in the shared checkpoint folder. The hashed tables
    are summed by the workers, from every byte of every text. Without texts, every
    bit is as likely 0 as 1.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "word-counts")
    (docs.select("text").mapInArrow(_count_words, "word binary, n long")
     .groupBy("word").agg(F.sum("n").alias("n")).write.parquet(folder))
    distinct, total = spark.read.parquet(folder).agg(
        F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    size = _text_bytes(docs)
    slots = 1 << slot_bits(size)
    summed = (docs.select("text").coalesce(size // _COUNTED_BYTES + 1)
              .mapInArrow(partial(_count_all_bits, slots=slots), "piece long, counts binary")
              .groupBy("piece").applyInArrow(_add_pieces, "piece long, odds binary").collect())
    odds = np.zeros((len(ORDERS), slots), np.int8)
    for row in summed:
        odds.reshape(-1, min(_PIECE, slots))[row["piece"]] = np.frombuffer(row["odds"], np.int8)
    return Model(folder, total, distinct, odds)


def _block_words(block: pa.Table) -> pa.Table:
    """The distinct words of a block, numbered in byte order."""
    words: set[bytes] = {END}
    for text in as_bytes(block["text"].combine_chunks()):
        words.update(text.lower().split())
    return pa.table({"block": pa.repeat(block["block"][0], len(words)),
                     "nth": pa.array(range(len(words)), pa.int32()),
                     "word": pa.array(sorted(words), pa.binary())})


def _base_scores(texts: list[bytes], words: pa.Table, model: Model) -> dict[str, np.ndarray]:
    """What the word counts that came back for a block say about each of its texts."""
    # Words get numbers as they come, and then the counts of their places in byte order.
    number: defaultdict[bytes, int] = defaultdict(count().__next__)
    found = [np.fromiter(map(number.__getitem__, tokens(text)), np.int32) for text in texts]
    in_order = words["n"].to_numpy()[np.argsort(words["nth"].to_numpy())]
    n = np.empty(len(number))
    n[[number[word] for word in sorted(number)]] = in_order
    base = np.log10((n + 1) / (model.tokens + model.distinct + 1))
    lengths = np.array([len(f) for f in found])
    starts, every = np.cumsum(lengths) - lengths, np.concatenate(found)
    return {"n_tokens": lengths, "n_known": np.add.reduceat((n > 0).astype(np.int64)[every], starts),
            "base_score": np.add.reduceat(base[every], starts)}


def _sum_texts(block: pa.Table, words: pa.Table, model: Model) -> pa.Table:
    """The scores of each text, with the word counts that came back for the block."""
    texts = as_bytes(block["text"].combine_chunks())
    # The words are gone from memory before the bits need theirs.
    base = _base_scores(texts, words, model)
    bits = text_bits(model.odds, texts)
    return pa.table({
        "doc_id": block["doc_id"], **base, "score": -bits * np.log10(2),
        "bits_per_byte": bits / np.array([max(1, len(t)) for t in texts])})


def _blocks(docs: DataFrame) -> tuple[int, Column]:
    """How many blocks the texts need, and the block of each text. Texts of a block have similar
    lengths, so that few go on alone when the others have ended."""
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    digits = F.greatest(F.length(F.bin(size)), F.lit(_FEWEST_DIGITS))
    blocks, block = 0, F.lit(0).cast("long")
    for row in docs.groupBy(digits.alias("digits")).agg(
            F.sum(size.cast("long")).alias("size"), F.count("*").alias("n")).collect():
        own = row["size"] // BLOCK_BYTES + row["n"] // BLOCK_ROWS + 1
        block = F.when(digits == row["digits"], F.pmod(F.xxhash64("doc_id", "text"), F.lit(own)) + blocks
                       ).otherwise(block)
        blocks += own
    return max(blocks, 1), block


def score(docs: DataFrame, model: Model) -> DataFrame:
    """One row per document with the log10 probabilities of its text.

    Columns: doc_id, n_tokens and n_known (tokens seen in training), base_score
    (each token by its count plus one), score (all bytes and the end, by the model)
    and bits_per_byte.
    A NULL text is only an end. Repeated rows are scored alike, with or without a
    doc_id, and columns other than doc_id and text are ignored.
    """
    spark = docs.sparkSession
    blocks, block = _blocks(docs)
    dealt = docs.select("doc_id", "text", block.alias("block")).repartition(blocks, "block")
    asked = dealt.groupBy("block").applyInArrow(_block_words, "block long, nth int, word binary")
    answered = (asked.join(spark.read.parquet(model.word_counts), "word", "left")
                .select("block", "nth", F.coalesce("n", F.lit(0)).alias("n")))
    return dealt.groupBy("block").cogroup(answered.groupBy("block")).applyInArrow(
        partial(_sum_texts, model=model),
        "doc_id long, n_tokens long, n_known long, base_score double, score double, "
        "bits_per_byte double")
