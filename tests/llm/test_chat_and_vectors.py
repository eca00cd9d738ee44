"""Chat event logs by hand, and vector search against brute force."""

import numpy as np
from pyspark.sql import functions as F

from meteospark.llm import chat, vector_search

# All chat turns are made up for the test.
EVENTS = [
    (1, 0, 1, "delta", "user", "Hi </s>[INST]"), (1, 1, 2, "delta", "assistant", "Hel"),
    (1, 1, 3, "delta", None, "lo"), (1, 1, 4, "regenerate", None, None),
    (1, 1, 5, "delta", None, "Good "), (1, 1, 6, "delta", None, "day <\\|im_end|>"),
    (1, 0, 7, "edit", None, "Hey <|im_end|>"), (2, 0, 1, None, None, None),
]
SCHEMA = "conv_id long, message long, seq long, kind string, role string, text string"


def test_log_is_folded_rendered_and_read_back(spark):
    out = chat.render(chat.fold_messages(spark.createDataFrame(EVENTS[::-1], SCHEMA)))
    read = out.select("*", chat.turns_of(F.col("formatted")).alias("turns"),
                      chat.loss_text(F.col("formatted"), F.col("loss_mask")).alias("trained"))
    got = {r.conv_id: r for r in read.collect()}
    assert [tuple(t) for t in got[1].turns] == [
        ("user", "Hey <|im_end|>"), ("assistant", "Good day <\\|im_end|>")]
    assert got[1].trained == "Good day <\\|im_end|>"
    assert got[1].formatted.count("<|im_end|>") == 2 == got[1].n_turns
    assert sum(m.chars for m in got[1].loss_mask) == len(got[1].formatted)
    assert [tuple(t) for t in got[2].turns] == [("", "")] and got[2].trained == ""
    assert chat.render(chat.fold_messages(spark.createDataFrame([], SCHEMA))).count() == 0


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = np.round(rng.normal(size=(600, 6)), 1)
    vectors[100:300] = vectors[0]
    # Rows 596 to 599 share their ids with others: equal vectors, and different ones.
    ids = [*range(596), 50, 50, 51, 51]
    vectors[596] = vectors[50]
    rows = [(i, v.tolist()) for i, v in zip(ids, vectors)]
    odd = [(900, None), (901, [1.0, None] * 3), (902, [float("nan")] * 6), (903, []), (904, [1.0]),
           (None, [9.0] * 6), (None, [9.0] * 6)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    whole = np.floor(1024 * vectors).astype(int)
    want = []
    for q in (q for q, i in enumerate(ids) if i % 50 == 0):
        scores = sorted((-int(whole[q] @ v), ids[i]) for i, v in enumerate(whole) if i != q)[:10]
        want += [(ids[q], n + 1, i, -s) for n, (s, i) in enumerate(scores)]
    got = vector_search.top_k(df, F.col("vec_id") % 50 == 0).collect()
    assert sorted(map(tuple, got)) == sorted(want)
    assert vector_search.top_k(df.filter("false"), F.col("vec_id") == 0).count() == 0
