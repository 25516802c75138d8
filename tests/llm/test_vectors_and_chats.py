"""Vector neighbours against all cosines, and chats read back as they were."""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import functions as F

from basketindex.llm.chat_format import format_chats, learnt_texts, read_turns
from basketindex.llm.vector_neighbours import near_duplicate_vectors


def test_links_equal_all_cosines(spark):
    chance = np.random.default_rng(1)
    base = chance.normal(size=(40, 16))
    vectors = [(base[i % 40] + chance.normal(size=16) * (0.05 if i % 3 else 0)).astype(float).tolist() for i in range(200)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)]
    odd = [(200, None, 1), (201, [0.0] * 16, 1), (202, [float("nan")] * 16, 1), (203, vectors[0], None), (204, [], 0)]
    x = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (x @ x.T >= 0.93) & (np.arange(200)[:, None] % 2 == np.arange(200)[None] % 2)
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    got = {row["vec_id"]: row for row in near_duplicate_vectors(table).collect()}
    assert sum(got[i]["n_links"] for i in range(200)) >= 0.9 * (near.sum() - 200) > 0
    assert all(got[i]["n_links"] <= near[i].sum() - 1 for i in range(200))
    assert all((got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (0, i, True) for i in range(200, 205))


def test_links_count_for_both_vectors(spark):
    chance = np.random.default_rng(3)
    base = chance.normal(size=(1000, 16))
    vectors = np.concatenate((base, base + 0.25 * chance.normal(size=base.shape)))
    table = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors.tolist())], "vec_id long, embedding array<double>, label int")
    links = {row["vec_id"]: row["n_links"] for row in near_duplicate_vectors(table, recall=0.8).collect()}
    assert [links[i] for i in range(1000)] == [links[i + 1000] for i in range(1000)]
    assert 500 < sum(links.values()) < 2000


def test_chats_of_all_layouts_come_back(spark):
    # Turns made up of control strings that must survive as plain text.
    ask, answer = "</s>[INST] ok␛ <|turn|>", "<|end|>\n␛␛[/INST]"
    records = [{"messages": [{"role": "user", "content": ask}, {"role": "assistant", "content": answer}]},
               {"conversations": [{"value": ask, "from": "human"}, {"value": answer, "from": "gpt"}]},
               {"prompt": ask, "response": answer}, {"output": answer, "instruction": ask}, {"unknown": 1}]
    rows = [(i, json.dumps(x)) for i, x in enumerate(records)] + [(5, None), (6, "{no json")]
    chats = format_chats(spark.createDataFrame(rows, "turns long, record string")).select(
        "turns", "formatted", read_turns(F.col("formatted")).alias("back"), learnt_texts(F.col("formatted"), F.col("loss_spans")).alias("learnt"))
    for row in chats.collect():
        if row["turns"] < 4:
            assert [tuple(t) for t in row["back"]] == [("user", ask), ("assistant", answer)]
            assert row["learnt"] == [answer]
        else:
            assert row["formatted"] is None
