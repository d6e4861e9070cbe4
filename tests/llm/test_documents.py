"""Corpus operations on documents against brute force. All texts are made up for the tests."""

import collections
import math
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickcredit.llm.backoff_scores import _packed_keys, _unpacked_keys, backoff_scores
from clickcredit.llm.decontamination import benchmark_matches, tile
from clickcredit.llm.license_notices import license_notices
from clickcredit.llm.near_copies import near_copies
from clickcredit.llm.packing import best_fit_decreasing, pack
from clickcredit.llm.surrogates import draw_surrogates, surrogate_table, with_surrogates
from clickcredit.llm.token_counts import CountTree, count_after_edits
from clickcredit.llm.tokens import encode, encoder, read_vocabulary
from clickcredit.llm.toxicity import fit, score, toxicity_scores

SCHEMA = "doc_id long, text string, seed string, component string"


def words(draw, n):
    return [f"w{draw.integers(3000)}" for _ in range(n)]


@pytest.fixture(scope="module")
def corpus():
    """Random texts with exact and near copies, odd rows, a repeated row and a very long text."""
    draw = np.random.default_rng(5)
    texts = [" ".join(words(draw, int(n))) for n in draw.integers(1, 120, 40)]
    base = words(draw, 200)
    for _ in range(25):  # a family of near-copies with up to eight words changed
        changed = list(base)
        for k in draw.integers(0, 200, draw.integers(0, 8)):
            changed[k] = f"x{draw.integers(99)}"
        texts.append("  ".join(changed))
    texts += [texts[3], texts[3].upper(), "", None, " \n\t ", "one two", "ONE\ttwo", "é ß 中文 😀 \x00 end", " ".join(words(draw, 30000))]
    return [(i, t, "other", None) for i, t in enumerate(texts)]


def shingles(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[k : k + 5]) for k in range(max(1, len(found) - 4))} if found else set()


def test_near_copies_equal_all_pairs(spark, corpus):
    sets = {i: shingles(t) for i, t, *_ in corpus}
    label = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    rows = near_copies(spark.createDataFrame(corpus, SCHEMA), percent=85).collect()
    assert len(links) > 50
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {i: (len(sets[i]), label[i], label[i] == i) for i in sets}


def test_tiling_finds_reordered_passages():
    item = np.arange(1, 31, dtype=np.uint64)
    moved = np.concatenate([[99], item[15:], [98, 97], item[:15]]).astype(np.uint64)
    assert sorted(tile(item, moved)) == [(0, 18, 15), (15, 1, 15)]
    assert tile(item, item[:4]) == [] and tile(item, item[::-1].copy()) == []


def test_benchmark_matches(spark):
    draw = np.random.default_rng(1)
    item, other = words(draw, 40), words(draw, 200)
    texts = [" ".join(other), " ".join(other[:50] + item + other[50:]), ", ".join(item[20:] + other[:9] + item[:20]).upper(), " ".join(item[:20] + other), None, ""]
    documents = spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], SCHEMA)
    items = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (9, None)], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.n_tiles) for r in benchmark_matches(documents, items).collect()} == {(1, 7, 1), (2, 7, 2)}
    assert benchmark_matches(documents.limit(0), items).count() == 0 == benchmark_matches(documents, items.limit(0)).count()


def test_short_items_with_a_changed_word_match(spark):
    draw = np.random.default_rng(3)
    item, other = [f"i{k}" for k in range(20)], words(draw, 300)
    # Corrupted on purpose for the test: the fifth word from the start, from the end, and both.
    changed = [[f"x{k}" if k in places else w for k, w in enumerate(item)] for places in ((4,), (15,), (4, 15))]
    apart = item[:5] + other[:100] + [w for k in range(5, 20, 2) for w in [*item[k : k + 2], "x"]]
    texts = [" ".join(other[:60] + c + other[60:]) for c in changed] + [" ".join(apart)]
    found = benchmark_matches(spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], SCHEMA), spark.createDataFrame([(7, " ".join(item))], "item_id long, text string"))
    assert {(r.doc_id, r.coverage, r.n_tiles, r.first_word, r.last_word) for r in found.collect()} == {(0, 0.95, 2, 60, 79), (1, 0.95, 2, 60, 79), (2, 0.9, 3, 60, 79)}


def test_backoff_scores_equal_counting(spark, corpus):
    texts = {i: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for i, t, *_ in corpus}
    own = {i: collections.Counter(tuple(t[k : k + n]) for n in (1, 2, 3) for k in range(len(t) - n + 1)) for i, t in texts.items()}
    total = sum(own.values(), collections.Counter())
    n = sum(map(len, texts.values()))
    for row in backoff_scores(spark.createDataFrame(corpus, SCHEMA)).collect():
        t, c, expected = texts[row.doc_id], own[row.doc_id], 0.0
        for k in range(len(t)):
            longest = min(k + 1, 3)
            grams = [tuple(t[k + 1 - size : k + 1]) for size in range(longest, 0, -1)]
            gram = next((g for g in grams if total[g] > c[g]), grams[-1])
            context = total[gram[:-1]] - c[gram[:-1]] if len(gram) > 1 else n
            expected += math.log(max(0.5, total[gram] - c[gram]) / context) + (longest - len(gram)) * math.log(0.4)
        assert row.n_words == len(t) and row.log_score == pytest.approx(expected)


def test_packed_keys_can_be_read_back():
    draw = np.random.default_rng(2)
    top = np.uint64(2**64 - 1)
    for keys in ([5], [0, 1, 2], [0, top], draw.integers(0, 2**64, 5000, np.uint64)):
        keys = np.unique(np.array(keys, np.uint64))
        assert (_unpacked_keys(_packed_keys(keys), len(keys)) == keys).all()


def test_short_benchmark_items_match_whole(spark):
    texts = ["so What is  pi?", "what is it", "pi", "what was is pi", None, ""]
    items = spark.createDataFrame([(1, "What is pi"), (2, "PI!"), (3, ""), (4, None), (5, "one two three four five six")], "item_id long, text string")
    found = benchmark_matches(spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], SCHEMA), items).collect()
    assert {(r.doc_id, r.item_id, r.first_word) for r in found} == {(0, 1, 1), (0, 2, 3), (2, 2, 0), (3, 2, 3)}


@pytest.mark.parametrize("text", ["a" + " " * 1_000_055 + "b", "\t" * 3_000_000, "x" + " \n" * 40_000 + " é", "a" + " " * 5_000 + "<|endoftext|>"])
def test_long_blanks_have_the_tokenizers_ids(text):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert encode(encoder(read_vocabulary()), text).tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_license_notices(spark):
    texts = ["Released under the MIT\nLicense. mit license", "the MIT Licence", "a permit license", "GNU General-Public Lisense v3 ünd Apache License", None, "mit", "MIT. License"]
    rows = license_notices(spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], SCHEMA)).collect()
    found = {r.doc_id: sorted((n.word, n.label, n.errors) for n in r.notices) for r in rows}
    assert found == {0: [(3, "mit", 0), (5, "mit", 0)], 1: [(1, "mit", 1)], 2: [], 3: [(1, "gpl", 1), (6, "apache", 0)], 4: [], 5: [], 6: [(0, "mit", 0)]}
    spans = [texts[3].encode()[n.start : n.start + n.length].decode() for r in rows if r.doc_id == 3 for n in r.notices]
    assert sorted(spans) == ["Apache License", "General-Public Lisense"]


def test_surrogates_keep_shape_and_identity(spark):
    texts = [
        "Call +1 (499) 555-6503 or anna.lee@mail.example.com, card 4465758382889437.",
        "ANNA.LEE@mail.example.com from 10.20.30.40; card 4465-7583-8288-9437; Mrs. Anna Weber",
        "clean 4.0 text of 2024-01-02",
        None,
        "",
    ]
    documents = spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], SCHEMA)
    rows = {r.doc_id: r for r in with_surrogates(documents, "key").collect()}
    new = [rows[i].text for i in range(5)]
    assert new[2:] == texts[2:] and [rows[i].replaced for i in range(5)] == [3, 4, 0, 0, 0] and rows[0].seed == "x"
    def shape(t):
        return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", t)))

    assert [shape(t) for t in new[:2]] == [shape(t) for t in texts[:2]]
    emails = [re.search(r"\S+@\S+\w", t)[0].lower() for t in new[:2]]
    cards = [re.sub(r"\D", "", re.search(r"card ([\d-]+)", t)[1]) for t in new[:2]]
    assert emails[0] == emails[1] != "anna.lee@mail.example.com" and cards[0] == cards[1] != "4465758382889437"
    assert re.search(r"Mrs\. \w+a \w+", new[1])


def test_secrets_in_capitals_are_replaced(spark):
    # The secrets are made up for the test.
    secrets = ["9233A8EC51B04D7F", "0F1E2D3C4B5A69788796A5B4C3D2E1F0", "Zx81_QwErTy"]
    texts = [f'TOKEN = "{secrets[0]}"', f"key {secrets[1]} end", f"Api_Key: {secrets[2]}", f'token = "{secrets[0].lower()}"']
    rows = with_surrogates(spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], SCHEMA), "key").orderBy("doc_id").collect()
    new = [r.text for r in rows]
    assert [r.replaced for r in rows] == [1] * 4 and not any(s in t for s in secrets for t in new)
    assert re.fullmatch(r'TOKEN = "[0-9A-F]{16}"', new[0]) and re.fullmatch("key [0-9A-F]{32} end", new[1]) and new[2].startswith("Api_Key: ")
    assert new[3] == new[0].lower()


def test_a_full_shape_gets_longer_surrogates(spark):
    values = [f"Mr {a}{b}" for a in "BCDFGHJKLMNPQRSTVWXYZ" for b in "aeiou"]  # all there are
    rows = surrogate_table(spark.createDataFrame([(v,) for v in [*values, "a@b.de", "Mr 李"]], "value string"), "key").collect()
    made = {r.surrogate for r in rows}
    assert len(rows) == len(made) == len(values) + 2 and not made & set(values) and all(re.fullmatch(r"Mr \w+|\w@\w\.de", m) for m in made)


def test_surrogates_of_a_crowded_range_stay_distinct(spark):
    values = [f"10.{a}.{b}.{c}" for a in range(8) for b in range(8) for c in range(8)]
    rows = surrogate_table(spark.createDataFrame([(v,) for v in values], "value string"), "key").collect()
    made = {r.surrogate for r in rows}
    assert len(rows) == len(made) == len(values) and not made & set(values)


def test_drawing_surrogates_is_a_small_query(spark):
    # A plan of 100,000 characters takes Spark's driver some 200 MB to optimize and compile.
    named = spark.createDataFrame([("Mrs. Anna Weber", "person", "annaweber", 0)], "value string, kind string, entity string, tries int")
    drawn = draw_surrogates(named, "key")
    assert len(drawn._jdf.queryExecution().optimizedPlan().toString()) < 20_000
    assert re.fullmatch(r"Mrs\. [A-Z][a-z]{2}a [A-Z][a-z]{4}", drawn.first().surrogate)


def test_packing_holds_every_id_once(spark, corpus):
    encoding = encoder(read_vocabulary())
    expected = {i: np.append(encode(encoding, t), 1).astype("<u4").tobytes() for i, t, *_ in corpus}
    rows = pack(spark.createDataFrame(corpus, SCHEMA)).collect()
    pieces, sequences = collections.defaultdict(dict), collections.defaultdict(list)
    for r in rows:
        pieces[r.doc_id][r.start] = bytes(r.ids)
        sequences[r.sequence_id].append((r.offset, r.length))
        assert r.length * 4 == len(r.ids) and r.doc_tokens * 4 == len(expected[r.doc_id])
    assert {i: b"".join(p[k] for k in sorted(p)) for i, p in pieces.items()} == expected
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))] and sum(n for _, n in parts) <= 2048


def test_best_fit_takes_the_tightest_window():
    draw = np.random.default_rng(2)
    lengths = [int(n) for n in draw.integers(1, 65, 300)]
    free, expected = [], [0] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        fitting = [f for f in free if f >= lengths[i]]
        free = free if fitting else [*free, 64]
        free[free.index(min(fitting, default=64))] -= lengths[i]
        expected[i] = 0
    placed = best_fit_decreasing(lengths, 64)
    filled = collections.Counter()
    for n, w in zip(lengths, placed, strict=True):
        filled[w] += n
    assert sorted(64 - f for f in filled.values()) == sorted(free)


def test_ids_equal_the_tokenizers_library(corpus):
    import os

    from tokenizers import Tokenizer

    other = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    odd = ["<|endoftext|> I'll  \n\n  go  x", "a  <|endoftext|>  b<|endoftext|><|endoftext", "a" * 3000, "🇫🇷 ٣٤ ½ ​'S", "\r\n\t end "]
    for text in [t for _, t, *_ in corpus if t] + odd:
        assert encode(encoder(read_vocabulary()), text).tolist() == other.encode(text, add_special_tokens=False).ids


def test_counts_after_edits_equal_encoding_again(spark, corpus):
    encoding, draw = encoder(read_vocabulary()), np.random.default_rng(4)
    for text in [t or "" for _, t, *_ in corpus] + ["one two <|endoftext|> three<|endoftext|> " * 60]:
        for _ in range(3):
            places = sorted(draw.integers(0, len(text) + 1, 8).tolist())
            edits = [(a, (b - a) * int(draw.integers(2)), str(draw.choice(["", " ", "x", "\n\n", "'s 12"]))) for a, b in zip(places[::2], places[1::2], strict=True)]
            edits = [e for k, e in enumerate(edits) if not k or e[0] > edits[k - 1][0] + edits[k - 1][1]]
            expected = text
            for start, length, new in reversed(edits):
                expected = expected[:start] + new + expected[start + length :]
            tree = CountTree(text, encoding)
            tree.apply(edits)
            assert tree.text == expected and tree.tokens == len(encode(encoding, expected))
    rows = count_after_edits(spark.createDataFrame(corpus, SCHEMA), "w1", "").collect()
    texts = {i: t or "" for i, t, *_ in corpus}
    assert all(r.n_tokens_after == len(encode(encoding, texts[r.doc_id].replace("w1", ""))) for r in rows)


def test_toxicity_learns_words_and_their_inflections(spark):
    draw = np.random.default_rng(8)
    stems = ["grumbl", "snarkl"]  # invented insults
    texts, labels = [], []
    for k in range(600):
        text = words(draw, int(draw.integers(5, 150)))
        if k % 4 == 0:
            text[draw.integers(len(text))] = stems[k // 4 % 2] + f"{chr(97 + draw.integers(26))}{chr(97 + draw.integers(26))}"
        texts.append(" ".join(text))
        labels.append(k % 4 == 0)
    held = np.array([zlib.crc32(str(k).encode()) % 5 == 0 for k in range(600)])
    model = fit(pa.array([t for t, h in zip(texts, held, strict=True) if not h]), np.array(labels)[~held])
    scores = score(pa.array([t for t, h in zip(texts, held, strict=True) if h]), model)
    assert ((scores >= 0.5) == np.array(labels)[held]).mean() > 0.97
    odd = spark.createDataFrame([(1, None, "x", None), (1, "", "x", None), (None, "w1 " * 50_000 + "grumblxy", "x", None)], SCHEMA)
    assert sorted(r.predicted for r in toxicity_scores(odd, model).collect()) == [0, 0, 1]


def test_empty_documents_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    for made in (near_copies(none), backoff_scores(none), license_notices(none), with_surrogates(none, "key"), pack(none), count_after_edits(none, "a", "")):
        assert made.count() == 0
    assert near_copies(spark.createDataFrame([(None, "a b"), (2, "a b"), (2, "a b")], "doc_id long, text string")).where(F.col("kept")).count() == 3
