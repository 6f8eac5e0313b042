"""The search for spelling variants against a comparison of all words."""

import random
import re
from collections import Counter

import pytest

from pricelake.llm import spelling

random.seed(3)
STEMS = ["".join(random.choices("abé", k=random.randint(7, 12))) for _ in range(60)] + ["aaaaaaa", "aaaaaaaa", "aaaaaaaaa", "x" * 3000]


def edited(word):
    at = random.randrange(len(word))
    return random.choice([word[:at] + word[at + 1 :], word[:at] + "b" + word[at:], word[:at] + "é" + word[at + 1 :]])


def near(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


TEXTS = [" ".join([w] * random.choice([2, 30, 400]) + [edited(w)] * random.choice([1, 2, 30])) for w in STEMS for _ in range(3)]
TEXTS += [None, "", "1234567 --", "ABABABAB abababab", "Éababababé éababababé", "short words only", "a" * 6]


@pytest.fixture(scope="module")
def documents(spark):
    table = [(i % 50 or None, t, "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(table, "doc_id long, text string, word string").repartition(4)


def test_variants_match_all_pairs(documents, monkeypatch):
    monkeypatch.setattr(spelling, "INDEXED_WORDS", 50)
    lower = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
    runs = [r for t in TEXTS if t for r in re.findall("[A-Za-zÀ-ÿ]+", t.encode().translate(lower).decode())]
    counts = {w: n for w, n in Counter(runs).items() if len(w) >= 7 and n >= 2}
    form, partners = {}, {}
    for w, n in counts.items():
        partners[w] = [v for v in counts if near(w, v)]
        best = min(partners[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 10 * n else None
    expected = {}
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        expected[w] = (form[w], root, n, len(partners[w]), counts.get(form[w]))
    got = spelling.spelling_variants(documents).collect()
    assert len(got) == len(expected)
    assert sum(1 for f in form.values() if f) > 20
    assert {r["word"]: tuple(r)[1:] for r in got} == expected


def test_chains_of_forms_end_at_the_last(spark):
    chain = [(f"w{k}", f"w{k + 1}") for k in range(9)] + [("other", "w4")]
    roots = {r["word"]: r["root"] for r in spelling.follow_forms(spark.createDataFrame(chain, "word string, form string")).collect()}
    assert roots == {w: "w9" for w, _ in chain}


def test_table_without_words(spark):
    nothing = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert spelling.spelling_variants(nothing).collect() == []
    assert spelling.spelling_variants(nothing.limit(0)).collect() == []
