"""The jobs on a folder of tables against brute force, over small made-up tables."""

import collections
import hashlib
import math
import os
import random
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from meteospark.llm import bpe, queries

# Made up: two languages with words of their own. Bad texts carry symbols.
VOCABULARY = {"en": "the of and tree river stone walks quickly under bright morning clouds".split(),
              "xx": ["žluť", "kůň", "pěl", "ďábel", "ódy", "příliš", "úpěl"]}
N = 240


def _rows():
    rnd = random.Random(8)
    rows = []
    for i in range(N):
        lang, good = ("en", "xx")[i % 2], i % 5 != 0
        text = " ".join(w + "***" * (not good) for w in rnd.choices(VOCABULARY[lang], k=40))
        rows.append((i, text, lang, (None, "a", "b")[i % 3], len(text), int(good)))
    # Copies of good texts: equal but for white space, and equal but for capitals.
    copies = [(N, rows[1][1].replace(" ", " \n")), (N + 1, rows[2][1].upper() if rows[2][2] == "en" else "")]
    return rows + [(i, t, "en", "a", len(t), 1) for i, t in copies] + [(N + 2, None, None, None, None, None)]


@pytest.fixture(scope="module")
def rows():
    return {r[0]: r for r in _rows()}


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    docs = spark.createDataFrame(
        list(rows.values()), "doc_id long, text string, lang string, source string, n_chars int, quality int")
    docs.drop("quality").repartition(3).write.parquet(f"{path}/documents.parquet")
    docs.filter("quality is not null").select("doc_id", "quality").write.parquet(f"{path}/labels.parquet")
    return path


def _remainder(doc_id, of):
    return crc32(str(doc_id).encode()) % of


def _sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_languages_of_all_documents(spark, folder, rows):
    got = {r.doc_id: r for r in queries.languages(spark, folder).collect()}
    assert got.keys() == rows.keys()
    assert all(r.held_out == (_remainder(i, 4) == 2) and 0 <= r.score <= 1 for i, r in got.items())
    assert all(got[i].lang_pred == rows[i][2] for i in range(N)) and got[N + 2].lang_pred == "und"


def test_quality_of_all_documents(spark, folder, rows):
    got = {r.doc_id: r for r in queries.document_quality(spark, folder).collect()}
    assert got.keys() == rows.keys()
    assert all(r.held_out == (_remainder(i, 3) == 1) and r.predicted == (r.score >= 0.5) for i, r in got.items())
    assert all(got[i].predicted == rows[i][5] for i in range(N))


def test_probabilities_of_all_documents(spark, folder, rows):
    tokens = {i: [*(r[1] or "").encode().lower().split(), b""] for i, r in rows.items()}
    count = collections.Counter(w for i, words in tokens.items() if _remainder(i, 7) != 2 for w in words)
    total = sum(count.values())
    got = queries.text_probabilities(spark, folder).collect()
    assert sorted(r.doc_id for r in got) == sorted(rows)
    for r in got:
        own = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            _remainder(r.doc_id, 7) == 2, len(own), sum(count[w] > 0 for w in own), total)
        assert r.score < 0 and r.base_score == pytest.approx(
            sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in own))


def test_tokens_of_all_documents(spark, folder, rows):
    library = Tokenizer.from_file(bpe.default_file())
    for r in queries.token_round_trip(spark, folder).collect():
        text = rows[r.doc_id][1] or ""
        ids = library.encode(text, add_special_tokens=False).ids
        assert tuple(r)[1:] == (len(ids), _sha256(",".join(map(str, ids))), _sha256(text))
    library, start = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), 0
    for r in sorted(queries.stored_tokens(spark, folder).collect()):
        ids = [*library.encode(rows[r.doc_id][1] or "", add_special_tokens=False).ids, 1]
        assert tuple(r)[1:] == (start, len(ids), crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_pipeline_keeps_good_texts_once_and_mixes_them(spark, folder, rows):
    got = corpus_pipeline.run(spark, folder).collect()
    taken = collections.Counter(r.doc_id for r in got)
    library = Tokenizer.from_file(bpe.default_file())
    for r in got:
        assert r.text == (rows[r.doc_id][1] or "")
        assert r.ids == library.encode(r.text, add_special_tokens=False).ids and r.n_tokens == len(r.ids)
    # Whether the text without words is a good one is up to the classifier; it has no words to mix.
    good = {i for i in range(N) if rows[i][5]}
    assert set(taken) - {N + 1, N + 2} <= good
    # All good texts have 40 words, and 150 % of them are shared out by 3, 1, 2 (a, b, NULL).
    size = collections.Counter(rows[i][3] for i in good)
    total, weight = 1.5 * sum(size.values()), {"a": 3, "b": 1, None: 2}
    target = {s: min(2 * size[s], total * w / 6) for s, w in weight.items()}
    spare = total - sum(target.values())
    target["b"], target[None] = target["b"] + spare / 3, target[None] + spare * 2 / 3
    assert all(t <= 2 * size[s] for s, t in target.items())
    for i in good:
        rate = target[rows[i][3]] / size[rows[i][3]]
        assert math.floor(rate + 1e-9) <= taken[i] <= math.ceil(rate - 1e-9)
