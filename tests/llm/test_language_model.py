"""The hidden Markov language model against plain sums over words, states and paths."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pricelake.llm import language_model as lm

random.seed(11)
TONGUES = [[f"{stem}{k}" for k in range(40)] for stem in ("noun", "verb")]


def speech(n):
    """A made-up text that keeps to one of two vocabularies."""
    return " ".join(random.choices(random.choice(TONGUES), k=n))


TEXTS = [speech(random.randint(1, 120)) for _ in range(120)] + [None, "", " \n", "NOUN1 Verb1", "é É unseen", "x" * 5000, speech(9000), "Once twice once"]
ROWS = [(i if i != 7 else None, t, "clash") for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "again")]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string, row string").repartition(3)


def lower(text):
    table = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
    return [*(text or "").encode().translate(table).split(), None]  # None is the end


def test_scores_match_sums_over_words_and_states(documents, monkeypatch):
    monkeypatch.setattr(lm, "FREQUENT", 80)  # so that some words of each kind are rare
    kept = {}
    monkeypatch.setattr(lm, "train", lambda encoded, symbols, train=lm.train: kept.setdefault("model", (train(encoded, symbols, 3), symbols))[0])
    is_out = F.coalesce(F.col("doc_id") % 10 == 0, F.lit(False))
    got = lm.language_model_scores(documents, is_out).collect()
    model, symbols = kept["model"]
    training = [lower(t) for i, t, _ in ROWS if i is None or i % 10]
    counts = Counter(w for text in training for w in text)
    total = sum(counts.values())
    assert 0 < len(symbols.words) < len(counts) - 20

    def emission(word):
        c = counts[word]
        if word is None:
            return model.emissions[0]
        words, kinds, _ = lm.tokens(pa.array([word.decode()]))
        (symbol,), (known,) = symbols.of(words, kinds)
        assert known == (80 * c >= total)
        return model.emissions[symbol] * (1 if known else (c + 0.1) / symbols.class_totals[kinds[0]])

    expected = {}
    for i, text, _ in ROWS:
        words = lower(text)
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        states, path = model.start, 0.0
        for k, word in enumerate(words):
            states = (states @ model.moves if k else states) * emission(word)
            path, states = path + math.log10(states.sum()), states / states.sum()
        expected[i] = (len(words), sum(counts[w] > 0 for w in words), total, base, path)
    assert len(got) == len(ROWS)
    for row in got:
        assert tuple(row)[2:] == pytest.approx(expected[row["doc_id"]], rel=1e-9)
        assert row["held_out"] == (row["doc_id"] is not None and row["doc_id"] % 10 == 0)


def test_recursions_match_all_paths():
    rng = np.random.default_rng(2)
    share = lambda *shape: (lambda x: x / x.sum(-1, keepdims=True))(rng.random(shape))
    model = lm.MarkovModel(share(3), share(3, 3), share(3, 5).T)
    first, symbols = np.array([0, 2, 2, 7]), np.array([4, 1, 0, 2, 2, 3, 1])
    (likelihood,) = model.forward(symbols, first)
    start, moves, by_symbol = model.expected_counts(symbols, first)
    wanted = [np.zeros(3), np.zeros((3, 3)), np.zeros((5, 3))]
    for k, (a, b) in enumerate(itertools.pairwise(first)):
        chances = {}
        for path in itertools.product(range(3), repeat=b - a):
            if path:
                steps = [model.moves[s, t] for s, t in itertools.pairwise(path)]
                chances[path] = model.start[path[0]] * math.prod(steps) * math.prod(model.emissions[symbols[a + i], s] for i, s in enumerate(path))
        assert likelihood[k] == pytest.approx(math.log(sum(chances.values()) or 1))
        for path, chance in chances.items():
            chance /= math.exp(likelihood[k])
            wanted[0][path[0]] += chance
            for s, t in itertools.pairwise(path):
                wanted[1][s, t] += chance
            for i, s in enumerate(path):
                wanted[2][symbols[a + i], s] += chance
    for mine, theirs in zip((start, moves, by_symbol), wanted, strict=True):
        assert np.allclose(mine, theirs)


def test_held_out_texts_are_likelier_than_under_single_words(documents):
    got = lm.language_model_scores(documents, F.coalesce(F.col("doc_id") % 10 == 0, F.lit(False))).where("held_out").collect()
    assert sum(r["score"] for r in got) > sum(r["base_score"] for r in got) + 0.1 * sum(r["n_tokens"] for r in got)


def test_nothing_to_train_on(spark):
    rows = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in lm.language_model_scores(rows, F.lit(True)).collect()}
    assert [(got[k]["n_tokens"], got[k]["n_known"], got[k]["base_score"]) for k in (1, 2)] == [(3, 0, 0.0), (1, 0, 0.0)]
    assert all(math.isfinite(r["score"]) and r["score"] <= 0 for r in got.values())
    assert lm.language_model_scores(rows.limit(0), F.lit(False)).collect() == []
