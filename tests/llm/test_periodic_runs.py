"""The search for periodic runs against a test of every period at every word."""

import hashlib
import random
from fractions import Fraction

from pricelake.llm import periodic_runs

random.seed(5)


def looped():
    words = random.choices("abcde", k=random.randint(0, 30))
    for _ in range(random.randint(1, 3)):
        unit = random.choices("ab" if random.random() < 0.5 else "abcdefgh", k=random.randint(1, 25))
        words += (unit * 12)[: random.randint(1, 9) * len(unit) + random.randint(0, 3)] + random.choices("abc", k=random.randint(0, 9))
    return " ".join(words)


TEXTS = [looped() for _ in range(150)] + [None, "", " \n ", "a a a a a", "a a a a a a", "x y", "é é\té\né é é", "la " * 5000]
TEXTS += ["a b a b a b a", "a b a b a b a b", " ".join(random.choices("ab", k=600)), " ".join(f"w{i % 700}" for i in range(3000))]
TEXTS += [TEXTS[0], TEXTS[0]]


def all_runs(words):
    n, found = len(words), {}
    for p in range(1, n // 4 + 1):
        s = 0
        while s + p < n:
            e = s
            while e + p < n and words[e] == words[e + p]:
                e += 1
            if e + p - s >= max(6, 4 * p):
                found.setdefault((s, e + p - s), p)  # the smallest period comes first
            s = e + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def test_runs_match_every_period(spark):
    table = [(i, t, "clash") for i, t in enumerate(TEXTS)]
    documents = spark.createDataFrame(table, "doc_id long, text string, runs string").repartition(3)
    got = {r["doc_id"]: r for r in periodic_runs.run_report(documents).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        words = (text or "").encode().split()
        runs = all_runs(words)
        gone = {k for s, n, p in runs for k in range(s + p, s + n)}
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None, None, None))
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone)
        assert tuple(got[i]) == (
            i, len(runs), *best, 1000 * best[1] // best[2] if runs else None, hashlib.sha256(lines).hexdigest(), hashlib.sha256(kept).hexdigest()
        ), text
    assert sum(r["n_runs"] for r in got.values()) > 100


def test_no_documents(spark):
    assert periodic_runs.run_report(spark.createDataFrame([], "doc_id string, text string")).collect() == []
