"""Vector links and chat formatting against brute force. All rows are made up for the tests."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickcredit.llm.chat_format import chat_digests, format_chats, read_learned, read_turns
from clickcredit.llm.neighbour_graph import similar_vectors
from clickcredit.operators.components import components


def test_links_equal_all_pairs(spark):
    draw = np.random.default_rng(6)
    centers = draw.normal(size=(12, 16))
    rows = [(i, (centers[i % 12] + draw.normal(size=16) * draw.choice([0.02, 0.25, 0.4])).tolist(), int(i % 12 % 2)) for i in range(500)]
    unit = np.array([v for _, v, _ in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([g for _, _, g in rows])
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label) & ~np.eye(500, dtype=bool)
    reach = np.arange(500)
    for _ in range(50):
        reach = np.minimum(reach, np.where(linked, reach, 500).min(axis=1))
    odd = [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, [None] * 16, 0), (904, rows[0][1], None), (905, rows[0][1][:3], 0)]
    found = {r.vec_id: r for r in similar_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    assert [(found[i].n_links, found[i].component_id) for i in range(500)] == list(zip(linked.sum(axis=1), reach, strict=True))
    assert all(found[i].n_links == 0 and found[i].kept for i in range(900, 906))


def test_few_links_among_unrelated_vectors(spark):
    draw = np.random.default_rng(9)
    unit = draw.normal(size=(6000, 64))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    for k in range(300):  # pairs (k, 300 + k) at a cosine of 0.94
        aside = unit[300 + k] - unit[300 + k] @ unit[k] * unit[k]
        unit[300 + k] = 0.94 * unit[k] + np.sqrt(1 - 0.94**2) * aside / np.linalg.norm(aside)
    rows = spark.createDataFrame([(i, v, 1) for i, v in enumerate(unit.tolist())], "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: (r.n_links, r.component_id) for r in similar_vectors(rows).collect()}
    assert found == {i: (int(i < 600), i - 300 if 300 <= i < 600 else i) for i in range(6000)}


def test_a_wide_group_has_all_its_links(spark):
    draw = np.random.default_rng(10)
    aside = draw.normal(size=(17_000, 32))
    aside[:, 0] = 0
    vectors = 0.15 * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    vectors[:, 0] = 1
    rows = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors.tolist())], "vec_id long, embedding array<double>, label int")
    found = similar_vectors(rows).groupBy("n_links", "component_id").count().collect()
    assert [tuple(r) for r in found] == [(16_999, 0, 17_000)]


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(20)] + [(100, k) for k in range(101, 140)] + [(5, 5), (None, 3), (200, 200), (21, 20), (20, 21)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert found == {k: 0 for k in range(22)} | {k: 100 for k in range(100, 140)} | {200: 200}


def test_chats_can_be_read_back(spark):
    texts = ["\\### </turn> <turn>user\n \\b\\o", "", None, "</turn>\n", "é😀\n", "\\"]
    rows = [(c, t, role, texts[(c + t) % 6]) for c in range(6) for t, role in enumerate(["system", "user", "assistant", "assistant", "odd\nrole</turn"])]
    made = format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").orderBy(F.rand(1)))
    read = made.select("conv_id", read_turns(F.col("formatted")).alias("turns"), read_learned(F.col("formatted"), F.col("loss_mask")).alias("learned"), F.length("formatted").alias("n"), "loss_mask")
    for r in read.collect():
        expected = [(role, text or "") for c, _, role, text in rows if c == r.conv_id]
        assert [tuple(t) for t in r.turns] == expected and r.learned == "".join(t for role, t in expected if role == "assistant")
        assert sum(sum(m) for m in r.loss_mask) == r.n


@pytest.mark.parametrize(
    ("schema", "row"),
    [
        ("conv_id long, messages array<struct<role: string, content: string>>, extra int", (1, [("user", "hi"), ("assistant", "yo")], 3)),
        ("conv_id long, conversations array<struct<`from`: string, value: string>>", (1, [("human", "hi"), ("gpt", "yo")])),
        ("conv_id long, instruction string, input string, output string", (1, "hi", None, "yo")),
        ("conv_id long, prompt string, response string", (1, "hi", "yo")),
        ("conv_id long, instruction string, input string, output string, text string", (1, "hi", "", "yo", "all of it")),
    ],
)
def test_layouts_agree(spark, schema, row):
    digest = chat_digests(spark.createDataFrame([row], schema)).first()
    assert (digest.n_turns, digest.loss_chars) == (2, 2)
    assert digest.turns_sha256 == hashlib.sha256(b"user\nhi\nassistant\nyo\n").hexdigest()
