"""Licence notices found through a positional index of their rarest words.

Each template is a run of words with a mandatory key phrase.  Over the whole
corpus, the number of documents that hold each licence word is counted, and a
template is looked up through the word of its key phrase that the fewest
documents hold ("mit" is a common word in German text, "license" is not).
Where a document has such a word, the template is laid over the text at the
matching relative position: the key phrase must agree word for word, and the
share of all template words that agree is the score.  Words that tell variants
of a licence apart, such as versions and conditions, belong to the key phrase,
and the longest key phrase at a place gives the label.

NULL and empty texts have no words and no labels.  Repeated rows are scanned
alike; extra columns are ignored.  An empty table gives an empty result.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.text import read_documents

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
LEAST_SHARE = 0.6

# Phrases that alone name a licence, and its label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Licence texts: words before the key phrase, key phrase, words after it, label.
TEXTS = [
    ("", "permission is hereby granted free of charge", "to any person obtaining a copy of this software", "mit"),
    ("subject to the terms of the", "mozilla public license", "v 2 0", "mpl-2"),
    ("subject to the", "mozilla public license version 1 1", "", "mpl-1.1"),
    ("subject to the", "mozilla public license v 1 1", "", "mpl-1.1"),
    ("under the", "mozilla public license version 2 0", "", "mpl-2"),
    ("under the", "mozilla public license v 2 0", "", "mpl-2"),
    ("under the", "mozilla public license 2 0", "", "mpl-2"),
    ("", "redistribution and use in source and binary forms", "with or without modification are permitted", "bsd"),
    ("this is", "free and unencumbered software", "released into the public domain", "unlicense"),
]

# The GNU licences with their versions, and how notices and file headers state the version.
GNU = {
    "gnu general public license": ("gpl", ("1", "2", "3")),
    "gnu lesser general public license": ("lgpl", ("2", "2 1", "3")),
    "gnu library general public license": ("lgpl", ("2", "2 1")),
    "gnu affero general public license": ("agpl", ("3",)),
}
GNU_NOTICES = [
    ("licensed under the", "{name} version {version}"),
    ("licensed under the", "{name} v{version}"),
    ("under the terms of the", "{name} as published by the free software foundation version {version}"),
    ("under the terms of the", "{name} as published by the free software foundation either version {version}"),
    ("under the terms of", "version {version} of the {name}"),
]

# The conditions of the Creative Commons licences as notices spell them, and their combinations.
CONDITIONS = {
    "nc": ("noncommercial", "non commercial"),
    "sa": ("sharealike", "share alike"),
    "nd": ("noderivatives", "noderivs", "no derivatives", "no derivs", "no derivative works"),
}
COMBINATIONS = {
    "": "cc-by",
    "nc": "cc-by-nc",
    "sa": "cc-by-sa",
    "nd": "cc-by-nd",
    "nc sa": "cc-by-nc-sa",
    "nc nd": "cc-by-nc-nd",
    "nd nc": "cc-by-nc-nd",
}


def _gnu() -> list[tuple[str, str, str, str]]:
    return [
        (before, key.format(name=name, version=version), "", f"{label}-{version.replace(' ', '.')}")
        for name, (label, versions) in GNU.items()
        for version in versions
        for before, key in GNU_NOTICES
    ]


def _creative_commons() -> list[tuple[str, str, str, str]]:
    # "cc by" can be ordinary text, so it needs a version after it or "under" before it.
    found = [("", f"cc by {version}", "", "cc-by") for version in ("1 0", "2 0", "2 5", "3 0", "4 0")]
    found += [("licensed under", "cc by", "", "cc-by"), ("", "cc0", "", "cc0"), ("", "creative commons zero", "", "cc0")]
    for conditions, label in COMBINATIONS.items():
        for spelled in product(*(CONDITIONS[c] for c in conditions.split())):
            found.append(("under a", " ".join(["creative commons attribution", *spelled]), "", label))
        found.append(("under", f"creative commons by {conditions}".strip(), "", label))
        if conditions and f"cc by {conditions}" not in PHRASES:
            found.append(("under", f"cc by {conditions}", "", label))
    return found


TEMPLATES = TEXTS + _gnu() + _creative_commons()


def _words(text: Column) -> Column:
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(F.regexp_extract_all(lower, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def _templates() -> list[dict]:
    rows = [{"words": p.split(), "key": (0, len(p.split())), "label": label, "base": True} for p, label in PHRASES.items()]
    for before, key, after, label in TEMPLATES:
        start, size = len(before.split()), len(key.split())
        words = f"{before} {key} {after}".split()
        rows.append({"words": words, "key": (start, size), "label": label, "base": False})
    keys = {tuple(t["words"][t["key"][0] :][: t["key"][1]]) for t in rows}
    for t in rows:
        key = tuple(t["words"][t["key"][0] :][: t["key"][1]])
        t["longer"] = sorted(k[len(key) :] for k in keys if len(k) > len(key) and k[: len(key)] == key)
    return rows


def document_counts(documents: DataFrame) -> dict[str, int]:
    """In how many documents each licence word stands; one row per licence word is collected."""
    known = sorted({w for t in _templates() for w in t["words"]})
    found = F.array_intersect(_words(F.col("text")), F.array(*map(F.lit, known)))
    rows = documents.select(F.explode(found).alias("word")).groupBy("word").count().collect()
    return dict.fromkeys(known, 0) | {r["word"]: r["count"] for r in rows}


def _index(counts: dict[str, int]) -> tuple[Column, list[str]]:
    """The templates as an array column, each with its rarest key word, and these words."""
    rows, rarest = [], set()
    for t in _templates():
        start, size = t["key"]
        at = min(range(start, start + size), key=lambda k: (counts[t["words"][k]], k))
        rarest.add(t["words"][at])
        rows.append(
            F.struct(
                F.lit(t["words"][at]).alias("rarest"),
                F.lit(at).alias("at"),
                F.lit(start).alias("key_at"),
                F.array(*map(F.lit, t["words"][start : start + size])).alias("key"),
                F.array(*map(F.lit, t["words"])).alias("words"),
                F.array(*(F.array(*map(F.lit, rest)) for rest in t["longer"])).cast("array<array<string>>").alias("longer"),
                F.lit(t["label"]).alias("label"),
                F.lit(t["base"]).alias("base"),
            )
        )
    return F.array(*rows), sorted(rarest)


def scan_licenses(documents: DataFrame) -> DataFrame:
    """``doc_id``, word count and every licence notice found, as ``(start, label, base, share)``.

    A notice whose key phrase goes on into a longer one ("cc by" into "cc by
    sa") gives way to that one.  Phrases that alone name a licence always stay,
    so "cc by nc sa" has the labels of both "cc by nc" and the whole.
    """
    index, rarest = _index(document_counts(documents))
    words = F.col("words")

    def share(template: Column, start: Column) -> Column:
        """The share of the template's words that stand at their places."""
        agree = F.filter(template["words"], lambda word, k: F.get(words, start + k) == word)
        return F.size(agree) / F.size(template["words"])

    def placed(at: Column) -> Column:
        """The templates that fit where a rare word stands."""
        start = lambda t: at - t["at"]
        key = lambda t: F.slice(words, F.greatest(start(t) + t["key_at"], F.lit(0)) + 1, F.size(t["key"]))
        after = lambda t: start(t) + t["key_at"] + F.size(t["key"]) + 1
        whole = lambda t: ~F.exists(t["longer"], lambda rest: F.slice(words, after(t), F.size(rest)) == rest)
        fits = F.filter(
            index,
            lambda t: (F.get(words, at) == t["rarest"]) & (start(t) + t["key_at"] >= 0) & (key(t) == t["key"]) & (t["base"] | whole(t)),
        )
        return F.transform(
            fits,
            lambda t: F.struct(
                (start(t) + t["key_at"]).cast("long").alias("start"),
                t["label"].alias("label"),
                t["base"].alias("base"),
                share(t, start(t)).alias("share"),
            ),
        )

    places = F.filter(F.transform(words, lambda word, k: F.when(word.isin(rarest), k)), lambda k: k.isNotNull())
    notices = F.filter(F.flatten(F.transform(F.col("places"), placed)), lambda n: n["share"] >= LEAST_SHARE)
    return (
        documents.select("doc_id", _words(F.col("text")).alias("words"))
        .withColumn("places", places)
        .select("doc_id", F.size("words").cast("long").alias("n_words"), notices.alias("notices"))
    )


def license_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence labels of every document of a source folder."""
    found = scan_licenses(read_documents(spark, source_dir, "doc_id", "text"))
    base = F.filter("notices", lambda n: n["base"])
    starts = F.transform("phrases", lambda n: n["start"])
    labels = lambda notices: F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")
    return found.withColumn("phrases", base).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels("phrases").alias("base_labels"),
        labels("notices").alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda n: n["share"])), F.lit(0.0)).alias("score"),
    )
