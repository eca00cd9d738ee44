"""Manifests, benchmark passages and whitening against brute force, over small made-up rows."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from meteospark.llm import decontamination, manifest, whitening

WORDS = "the of and tree river stone walks quickly under bright morning clouds".split()


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(row):
    return _sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def _tree(leaves):
    """The root over some digests, and for each the digests before and after, level by level."""
    nodes, proofs = [(d, [i]) for i, d in enumerate(leaves)], [[] for _ in leaves]
    while len(nodes) > 1:
        runs = [nodes[i:i + 3] for i in range(0, len(nodes), 3)]
        for run in runs:
            for at, (_, below) in enumerate(run):
                beside = tuple("".join(d for d, _ in part) for part in (run[:at], run[at + 1:]))
                for i in below:
                    proofs[i].append(beside)
        nodes = [(_sha("".join(d for d, _ in run)), [i for _, below in run for i in below]) for run in runs]
    return nodes and nodes[0][0], proofs


def _manifest(rows):
    by_source = {}
    for row in rows:
        by_source.setdefault(row[1], []).append(row)
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for s in sources:
        by_source[s].sort(key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r)))
        trees[s] = _tree([_leaf(r) for r in by_source[s]])
    root, over = _tree([trees[s][0] for s in sources])
    return [(r[0], _leaf(r), trees[s][0], root, [*own, *above])
            for s, above in zip(sources, over) for r, own in zip(by_source[s], trees[s][1])]


def _hex(value):
    return bytes(value).hex()


@pytest.mark.parametrize("n", [0, 1, 4, 90])
def test_manifest(spark, n):
    rnd = random.Random(n)
    rows = [(i, rnd.choice(["a", "a", "a", "é", "b", None]), rnd.choice(["en", None]), i, f"text\n{i}")
            for i in range(n)]
    if n > 4:
        rows += [(3, "a", None, None, None), (3, "a", None, None, None), (None, "a", "en", 1, ""),
                 (None, None, None, None, None), (200, "lone", None, 0, "x")]
    # Columns tree and digest clash with names that the operator uses itself.
    docs = spark.createDataFrame(
        [(*r, "x", 1) for r in rows],
        "doc_id long, source string, lang string, n_chars long, text string, tree string, digest int")
    # Deliberately corrupted: texts of even ids lose their line breaks.
    received = F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    got = manifest.verify(docs.repartition(3), received).collect()
    as_text = [(r.doc_id, *map(_hex, (r.leaf, r.subroot, r.root)),
                [(_hex(s.before), _hex(s.after)) for s in r.proof]) for r in got]
    assert sorted(as_text, key=str) == sorted(_manifest(rows), key=str)
    for r in got:
        assert r.verified == (r.folded_root == r.root) == (r.doc_id is None or r.doc_id % 2 == 1 or r.doc_id == 200)


def _passages(text, items):
    def words(t):
        return re.findall("[a-z0-9\x80-\U0010ffff]+", re.sub("[A-Z]", lambda c: c[0].lower(), t or ""))

    own, hit, found = words(text), set(), set()
    for item, other in items:
        other = words(other)
        size = min(10, len(other))
        windows = {tuple(other[i:i + size]) for i in range(len(other) - size + 1)} if size else ()
        for i in range(len(own) - size + 1):
            if tuple(own[i:i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(item)
    return len(own), hit, found - {None}


def test_passages(spark):
    rnd = random.Random(0)
    long = " ".join(rnd.choices(WORDS, k=400))
    items = [(i, " ".join(rnd.choices(WORDS, k=rnd.randint(1, 40)))) for i in range(1, 25)]
    items += [(30, long), (31, None), (32, ""), (33, "of"), (None, "zwölf Straßen"), (1, "Same id, other words.")]
    texts = [None, "", "of", "OF! the", long, long[50:900].upper(), "zwölf-straßen", "x" * 9000, "other words same id"]
    for _ in range(40):
        item = (rnd.choice(items)[1] or "").split()
        cut = item[rnd.randint(0, 3):][:rnd.randint(5, 30)]
        texts.append(" ".join([*rnd.choices(WORDS, k=9), *cut, *rnd.choices(WORDS, k=9)]).replace(" ", ",\n"))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, row int")
    table = spark.createDataFrame([(*i, 0) for i in items], "item_id long, text string, mark int")
    got = decontamination.find_passages(docs.repartition(3), table).collect()
    assert len(got) == len(texts)
    for r in got:
        hit = {at for s in r.spans for at in range(s.start, s.stop)}
        assert (r.n_words, hit, set(r["items"])) == _passages(texts[r.doc_id], items), texts[r.doc_id]
        assert all(a.stop < b.start for a, b in zip(r.spans, r.spans[1:]))
    assert decontamination.find_passages(docs.limit(0), table).count() == 0
    clean = decontamination.find_passages(docs, table.limit(0)).collect()
    assert len(clean) == len(texts) and not any(r.spans or r["items"] for r in clean)


def test_every_shared_window_has_a_fingerprint_in_common():
    rng = np.random.default_rng(0)
    hashes = rng.integers(0, 5, 3000).astype(np.uint64)
    ends = np.where(np.arange(3000) < 1000, 1000, 3000)
    places, marks = decontamination.winnow(hashes, ends, 10)
    assert not any(990 < p + 5 and p < 1000 < p + 5 for p in places)
    known = set(marks.tolist())
    for i in range(0, 990):
        _, own = decontamination.winnow(hashes[i:i + 10], np.full(10, 10), 10)
        assert len(own) == 1 and own[0] in known


@pytest.mark.parametrize("size", [1, 2, 7, 40])
def test_strongest_components_equal_the_full_decomposition(size):
    rng = np.random.default_rng(size)
    for flat in (0.0, 1.0):
        x = rng.normal(size=(300, size)) * (flat + rng.uniform(size=size))
        matrix = np.cov(x.T, bias=True).reshape(size, size)
        want = np.linalg.eigvalsh(matrix)[::-1]
        values, axes = whitening.strongest(matrix, 4)
        assert np.allclose(values, want[:4], rtol=1e-11)
        assert np.abs(matrix @ axes - axes * values).max() < 1e-11 * want[0]
        assert np.allclose(axes.T @ axes, np.eye(len(values)), atol=1e-12)
        for shift in rng.uniform(0, want[0], 10):
            assert whitening.count_above(matrix, shift) == np.count_nonzero(want > shift)
    assert len(whitening.strongest(np.eye(6) * 3, 4)[0]) == 4


def test_whitening(spark):
    rng = np.random.default_rng(5)
    vectors = np.round(rng.normal(size=(300, 6)) * [4, 3, 2, 1, 1, 1], 3)
    rows = [(i, v.tolist(), 1) for i, v in enumerate([*vectors, *vectors[:40], *[vectors[7]] * 90])]
    odd = [(900, None, 1), (901, [1.0, None] * 3, 1), (902, [float("inf")] * 6, 1), (903, [], 1), (904, [1.0], 1)]
    schema = "vec_id long, embedding array<double>, x int"
    df = spark.createDataFrame(rows + odd, schema).repartition(3)
    x = np.floor(256 * vectors).astype(int)
    n, centred = len(x), x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    got = whitening.whiten(df).collect()
    assert sorted((r.vec_id, r.component) for r in got) == [(r[0], c) for r in rows for c in range(1, 5)]
    whole = [np.floor(256 * np.array(r[1])).astype(int) for r in rows]
    for c in range(1, 5):
        own = sorted((r for r in got if r.component == c), key=lambda r: r.vec_id)
        want = (np.array(whole) - x.mean(axis=0)) @ axes[:, -c] / np.sqrt(values[-c])
        found = np.array([r.whitened for r in own])
        assert np.allclose(found, want) or np.allclose(found, -want)
        assert np.allclose([r.explained for r in own], values[-c] / values.sum())
    assert all(r.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(whole[r.vec_id], x.sum(axis=0)))
               and r.n == n and r.identity_error < 1e-9 for r in got)
    assert whitening.whiten(df.limit(0)).count() == 0
    assert whitening.whiten(df.filter("vec_id = 7")).count() == 0
    # Two distinct vectors span one dimension.
    assert whitening.whiten(df.filter("vec_id IN (1, 2)")).count() == 2


def test_deviations_beyond_64_bits():
    x = np.array([[1 << 20, 0], [1 << 40, 0]])
    assert whitening._deviations(x, 1 << 10, np.array([0, 3])) == [(1 << 60) + 9, None]
