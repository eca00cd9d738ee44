"""Operators on documents against brute force, over small made-up rows that hold odd cases."""

import collections
import hashlib
import math
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

from meteospark.llm import (
    bpe, exact_dedup, language, mixing, near_dedup, quality, scoring, token_files,
)

SCHEMA = "doc_id long, text string, lang string, source string, size long, run string"
WORDS = "the of and tree river stone walks quickly under bright morning clouds".split()


def _texts():
    rnd = random.Random(3)
    long = " ".join(rnd.choices(WORDS, k=3000))
    base = " ".join(rnd.choices(WORDS, k=200))
    return [None, "", " \t\n", "one", "One", "a  b", "a\tb", "a b", base, base + " end", base,
            long, long.upper(), "x" * 5000, "日本語 の テキスト", "<|endoftext|> it's  \n two", "a b",
            *(" ".join(rnd.choices(WORDS, k=rnd.randint(3, 30))) for _ in range(40))]


@pytest.fixture(scope="module")
def rows():
    # Columns size and run clash with names that the operators use themselves.
    return [(i, t, "en" if i % 2 else None, (None, "b", "a", "é")[i % 4], -1, "x")
            for i, t in enumerate(_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(text):
    return [w for w in re.split("[\x20\x09-\x0D]+", text or "") if w]


def test_exact_duplicates(docs, rows, none):
    groups = collections.defaultdict(list)
    for r in rows:
        groups[re.sub("[\x20\x09-\x0D]+", " ", r[1] or "")].append(r[0])
    want = {i: (min(g), len(g), i == min(g), hashlib.sha256(t.encode()).hexdigest())
            for t, g in groups.items() for i in g}
    assert {r[0]: tuple(r[1:]) for r in exact_dedup.duplicate_groups(docs).collect()} == want
    kept = exact_dedup.drop_duplicates(docs.unionByName(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(map(min, groups.values()))
    assert exact_dedup.drop_duplicates(none).count() == 0


def test_exact_duplicates_without_doc_ids(spark):
    docs = spark.createDataFrame(
        [(None, "a b"), (7, "a b"), (5, "a  b"), (None, "c"), (None, "c"), (5, "d")],
        "doc_id long, text string").repartition(3)
    groups = exact_dedup.duplicate_groups(docs)
    assert collections.Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in groups.collect()) \
        == collections.Counter([(None, 5, 3, False), (7, 5, 3, False), (5, 5, 3, True),
                                (None, None, 2, True), (None, None, 2, False), (5, 5, 1, True)])
    assert sorted(r.text for r in exact_dedup.drop_duplicates(docs).collect()) == ["a  b", "c", "d"]


def test_near_duplicates(docs, rows, none):
    def print_of(text):
        w = [x.lower() for x in _words(text)]
        shingles = [" ".join(w[i:i + 3]) for i in range(max(1, len(w) - 2))] if w else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {r[0]: print_of(r[1]) for r in rows}
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3)
    got = near_dedup.near_groups(docs).collect()
    assert {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in got} == \
        {i: (prints[i], group[i]) for i in prints}
    assert near_dedup.keep_one_of_each(docs).count() == len(set(group.values()))
    assert near_dedup.near_groups(none).count() == 0


def test_near_duplicates_without_or_with_shared_doc_ids(spark):
    one, two, three = "river stone tree", "bright morning clouds", "walks quickly under"
    docs = spark.createDataFrame(
        [(None, one), (4, one), (1, two), (1, three), (2, two), (None, "of"), (None, "of"),
         (None, "and")], "doc_id long, text string").repartition(3)
    got = collections.Counter((r.doc_id, r.component_id) for r in near_dedup.near_groups(docs).collect())
    assert got == {(None, 4): 1, (4, 4): 1, (1, 1): 2, (2, 1): 1, (None, None): 3}
    kept = near_dedup.keep_one_of_each(docs).collect()
    assert collections.Counter(map(tuple, kept)) == collections.Counter(
        [(4, one), (1, two), (1, three), (None, "of"), (None, "and")])


def test_spread_reaches_all_near_fingerprints():
    rnd = random.Random(1)
    base = rnd.getrandbits(64)
    prints = np.unique(np.array([base ^ (1 << rnd.randrange(64)) ^ (1 << rnd.randrange(64))
                                 for _ in range(300)], "u8"))
    links = near_dedup.spread(prints, np.arange(len(prints)), 3)
    seen = {0}
    for _ in prints:
        seen |= {x for link in links if seen & set(link) for x in link}
    near = {0}
    for _ in range(8):
        near |= {i for i, p in enumerate(prints)
                 if any(int(p ^ prints[j]).bit_count() <= 3 for j in near)}
    assert seen == near and len(links) < len(prints)


def test_mix_reaches_targets(docs, rows, none):
    sizes = collections.Counter()
    for r in rows:
        sizes[r[3]] += len(_words(r[1]))
    got = mixing.document_copies(docs).collect()
    target = {rows[r.doc_id][3]: r.target for r in got}
    assert sum(target.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(t <= 2 * sizes[s] + 1e-9 for s, t in target.items())
    # Sources a, b, é and NULL weigh 3, 1, 2 and 3: those below their limit share one level.
    levels = {round(t / w, 6) for s, w in (("a", 3), ("b", 1), ("é", 2), (None, 3))
              if (t := target[s]) < 2 * sizes[s] - 1e-9}
    assert len(levels) <= 1
    mixed = collections.Counter(r.doc_id for r in mixing.mix(docs).collect())
    assert mixed == {r.doc_id: r.copies for r in got if r.copies}
    assert mixing.mix(none).count() == 0


def test_bpe_equals_the_library_and_decodes(docs, rows, none):
    library = Tokenizer.from_file(bpe.default_file())
    got = docs.select("doc_id", bpe.encode("text").alias("ids"), bpe.round_trip("text").alias("t"))
    for r in got.withColumn("back", bpe.decode("ids")).collect():
        text = rows[r.doc_id][1] or ""
        assert r.ids == r.t.ids == library.encode(text, add_special_tokens=False).ids
        assert r.back == r.t.text == text
    assert none.select(bpe.encode("text")).count() == 0


def test_bpe_on_random_strings():
    with open(bpe.default_file(), encoding="utf-8") as f:
        definition = f.read()
    own, library = bpe.ByteBPE(definition), Tokenizer.from_str(definition)
    parts = [" ", "  ", "\n", "\t", "\xa0", "\x1c", "é", "aa", "the", " the", "ing", "'s", "'", "12",
             "%%", "<|endoftext|>", "<|", "漢", "😀", "́", " ", "\x00", "²"]
    rnd = random.Random(5)
    for _ in range(5000):
        text = "".join(rnd.choices(parts, k=rnd.randint(0, 14)))
        assert np.frombuffer(own.encode(text.encode()), "<i4").tolist() == \
            library.encode(text, add_special_tokens=False).ids, text


def test_token_files_round_trip(spark, docs, rows, none, tmp_path):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, n = Tokenizer.from_file(file), 0
    token_files.write_tokens(docs, str(tmp_path / "ids"), file, 1).write.parquet(
        str(tmp_path / "files"))
    files = spark.read.parquet(str(tmp_path / "files"))
    for r in sorted(token_files.read_documents(spark, files).collect()):
        ids = library.encode(rows[r.doc_id][1] or "", add_special_tokens=False).ids + [1]
        assert (r.start, r.ids) == (n, ids)
        n += len(ids)
    assert files.groupBy().sum("n_docs").first()[0] == len(rows)
    assert token_files.write_tokens(none, str(tmp_path / "none"), file, 1).count() == 0


def test_token_files_of_rows_without_or_with_shared_doc_ids(spark, tmp_path):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    rows = [(5, "of"), (None, "the tree"), (2, "river"), (None, None), (5, "and stone"), (0, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    token_files.write_tokens(docs, str(tmp_path / "ids"), file, 1).write.parquet(str(tmp_path / "files"))
    files = spark.read.parquet(str(tmp_path / "files"))
    want = collections.Counter((i, (*library.encode(t or "", add_special_tokens=False).ids, 1)) for i, t in rows)
    for as_bytes in (False, True):
        read = token_files.read_documents(spark, files, as_bytes)
        got = [(r.doc_id, r.start, tuple(np.frombuffer(r.ids, "<u4").tolist() if as_bytes else r.ids))
               for r in read.collect()]
        assert collections.Counter((i, ids) for i, _, ids in got) == want
        n = 0
        for i, start, ids in sorted(got, key=lambda r: r[1]):
            assert start == n
            n += len(ids)
        assert [i for i, _, _ in sorted(got, key=lambda r: r[1])] == [None, None, 0, 2, 5, 5]


def test_word_encoder_equals_the_library_on_capitals_with_marks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    own, library = token_files.WordEncoder(definition), Tokenizer.from_str(definition)
    # H, J, T, W and Y with these marks have a composed form only in lower case.
    parts = ["H\u0331", "J\u030c", "T\u0308", "W\u030a", "Y\u030a", "h\u0331", "E\u0301", "\u0130",
             "\u0331", "H", "The", "é", "É", "Σ", " ", ".", "'", "12", "漢"]
    rnd = random.Random(6)
    for text in [*parts, *("".join(rnd.choices(parts, k=rnd.randint(2, 9))) for _ in range(5000))]:
        assert np.frombuffer(own.encode(text.encode()), "<u4").tolist() == \
            library.encode(text, add_special_tokens=False).ids, text


@pytest.mark.parametrize("bits", [3, 8, 11, 16, 17])
def test_packed_ids(bits):
    ids = np.random.default_rng(0).integers(0, 1 << bits, 1001).astype("<u4")
    assert (token_files.unpack(token_files.pack(ids, bits), bits, len(ids)) == ids).all()


def test_probabilities(docs, rows, none):
    tokens = {r[0]: [*(r[1] or "").encode().lower().split(), b""] for r in rows}
    train = {i for i in tokens if i % 3}
    count = collections.Counter(w for i in train for w in tokens[i])
    total = sum(count.values())
    model = scoring.learn(docs.filter("doc_id % 3 != 0"))
    assert (model.tokens, model.distinct) == (total, len(count))
    for r in scoring.score(docs, model).collect():
        own = tokens[r.doc_id]
        base = sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in own)
        assert (r.n_tokens, r.n_known) == (len(own), sum(count[w] > 0 for w in own))
        assert r.base_score == pytest.approx(base) and r.score < 0
    assert scoring.score(none, scoring.learn(none)).count() == 0


def test_scoring_a_block_takes_no_more_memory_than_its_bits():
    texts = [" ".join("".join(random.Random(200 * i + j).choices("etaonihsrdlcum", k=6)) for j in range(200))
             for i in range(400)]
    block = pa.table({"block": [0] * len(texts), "doc_id": range(len(texts)), "text": texts})
    words = scoring._block_words(block)
    words = words.append_column("n", pa.array([1] * len(words)))
    odds = scoring.log_odds(scoring.count_bits([b"the river walks"]))

    def peak(job):
        job()
        tracemalloc.start()
        job()
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return most

    bits = peak(lambda: scoring.text_bits(odds, [text.encode() for text in texts]))
    assert peak(lambda: scoring._sum_texts(block, words, scoring.Model("", 9, 9, odds))) < 1.1 * bits


def test_text_probabilities_sum_to_less_than_one():
    odds = scoring.log_odds(scoring.count_bits([b"", b"", b"", b"", b"", b"a", b"a", b"ab", b"b"]))
    short = [b"", *(bytes([b]) for b in range(255) if not 65 <= b <= 90)]
    total = (2.0 ** -scoring.text_bits(odds, short)).sum()
    assert 0.3 < total < 1 + 1e-9


def test_text_probabilities_depend_on_the_order_of_words():
    odds = scoring.log_odds(scoring.count_bits([b"the river walks under bright clouds"] * 3))
    as_read, mixed, again = scoring.text_bits(odds, [
        b"the river walks under bright clouds", b"clouds under the bright walks river",
        b"the river walks under bright clouds"])
    assert as_read == again and as_read < mixed - 5


def test_weights_change_after_every_bit():
    """Against a plain loop over the bits of each text."""
    rnd = random.Random(4)
    texts = [" ".join(rnd.choices(WORDS + ["Žluť", "42"], k=k)).encode() for k in (1, 0, 40, 300, 41)]
    odds = scoring.log_odds(scoring.count_bits(texts[2:4]))
    for text, got in zip(texts, scoring.text_bits(odds, texts)):
        value, found = scoring._places(list(scoring._parts([text])), odds.shape[1])
        weights = np.full((len(scoring.ORDERS) + 1, len(scoring.ORDERS)), scoring._START)
        bits = 0
        for four, slots in zip(value.tolist(), found.T):
            slots = odds.reshape(len(odds), -1, 16)[np.arange(len(odds)), slots] / scoring._STEPS
            own = weights[np.count_nonzero(slots[:, 1])]
            for nth in range(4):
                bit, x = four >> 3 - nth & 1, slots[:, (16 | four) >> 4 - nth]
                chance = 1 / (1 + math.exp(-own @ x))
                bits -= math.log2(chance if bit else 1 - chance)
                own += scoring._RATE * (bit - chance) * x
        assert got == pytest.approx(bits, rel=1e-4)


def test_language_of_held_out_texts(spark):
    # Made up: two languages with words of their own.
    rnd = random.Random(2)
    vocabulary = {"en": WORDS, "xx": ["žluť", "kůň", "pěl", "ďábel", "ódy", "příliš", "úpěl"]}
    rows = [(i, " ".join(rnd.choices(vocabulary[lang], k=8)), lang)
            for i, lang in enumerate(["en", "xx"] * 60)]
    rows += [(1000, None, "en"), (1001, "12 !?", "en"), (1002, "river stone", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    profiles = language.learn_profiles(docs.filter("doc_id < 60"))
    got = docs.select("doc_id", "lang", language.identify("text", profiles).alias("f")).collect()
    assert all(r.f.lang == r.lang for r in got if r.doc_id < 1000)
    assert {r.doc_id: r.f.lang for r in got if r.doc_id >= 1000} == \
        {1000: "und", 1001: "und", 1002: "en"}
    assert all(0 <= r.f.score <= 1 for r in got)
    assert docs.select(language.identify("text", {}).alias("f")).filter("f.lang != 'und'").count() == 0


def test_quality_of_held_out_texts(spark):
    # Made up: good texts are plain words, bad ones carry symbols.
    rnd = random.Random(4)
    rows = [(i, " ".join(w + "***" * (i % 2) for w in rnd.choices(WORDS, k=30)), 1 - i % 2)
            for i in range(200)]
    docs = spark.createDataFrame([*rows, (900, None, 1)], "doc_id long, text string, quality int")
    model = quality.learn(docs.drop("quality"), docs.filter("doc_id < 100").drop("text"))
    got = docs.select("doc_id", "quality", quality.score("text", model).alias("p")).collect()
    assert all((r.p >= 0.5) == r.quality for r in got if r.doc_id < 900)
    assert all(0 <= r.p <= 1 for r in got)
    nothing = quality.learn(docs, docs.filter("false").drop("text"))
    assert docs.select(quality.score("text", nothing).alias("p")).filter("p != 0.5").count() == 0
