"""Credentials in text, judged by how many owners share them.

Patterns find candidate secrets.  A value that many owners publish is an
example copied from some manual; one that a single owner has looks live.  For
this the hashes of all candidates are counted over the whole corpus by
distinct documents and distinct sources (the owners).

NULL and empty texts hold nothing.  A NULL source counts as one owner.
Repeated rows are scanned alike and count as one document if they share their
id.  Extra columns are ignored.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelake.config import shared_dir
from pricelake.llm.text import read_documents

# A value held by this many sources or more is a copied example.
EXAMPLE_OWNERS = 3

# Kind: pattern, group that holds the value, and the value's least length.  Runs of 18 and of 16
# characters are matched by their length, as a shorter run can't hold a longer one.
KINDS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
    "issued": (
        r"gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|AIza[0-9A-Za-z_-]{35}|sk_live_[0-9A-Za-z]{24,}"
        r"|eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+|-----BEGIN [A-Z ]*PRIVATE KEY-----",
        0,
        1,
    ),
}
BASE_KINDS = ["assign", "access", "hex"]


def _steps(kind: str) -> Column:
    """Each match of a kind with the length of the text before it, back to the match before."""
    pattern, group, _ = KINDS[kind]
    text, regex = F.coalesce(F.col("text"), F.lit("")), F.lit(pattern)
    zipped = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, regex, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, regex, F.lit(group)).alias("value"),
    )
    steps = F.transform(
        zipped,
        lambda step: F.struct(
            F.length(step["gap"]).alias("gap"),
            F.length(step["match"]).alias("size"),
            F.length(step["value"]).alias("value_size"),
            F.xxhash64(step["value"]).alias("hash"),
        ),
    )
    nothing = F.array().cast("array<struct<gap:int,size:int,value_size:int,hash:bigint>>")
    # Behind the last match there is only text.
    return F.when(F.regexp_like(text, regex), F.filter(steps, lambda step: step["size"].isNotNull())).otherwise(nothing)


def find_secrets(documents: DataFrame) -> DataFrame:
    """``_row``, ``doc_id``, ``source``, all candidate ``spans`` in the order of their start, and the ``hashes`` of their values.

    A match starts after all earlier matches and gaps.  These are summed up over
    the matches of each text as rows of their own, so the time follows their number.
    """
    kinds = F.array(*[F.struct(F.lit(k).alias("rank"), F.lit(kind).alias("kind"), _steps(kind).alias("steps")) for k, kind in enumerate(KINDS)])
    found = documents.select("doc_id", "source", F.monotonically_increasing_id().alias("_row"), kinds.alias("kinds")).checkpoint()
    matches = found.select("_row", F.explode("kinds").alias("k")).select("_row", "k.rank", "k.kind", F.posexplode("k.steps").alias("at", "step"))
    until = F.sum(F.col("step.gap") + F.col("step.size")).over(Window.partitionBy("_row", "rank").orderBy("at"))
    least = F.element_at(F.array(*[F.lit(size) for _, _, size in KINDS.values()]), F.col("rank") + 1)
    end = F.col("end").cast("int")
    span = F.struct((end - F.col("step.size")).alias("start"), "rank", end.alias("end"), "kind")
    spans = (
        matches.withColumn("end", until)
        .where(F.col("step.value_size") >= least)
        .groupBy("_row")
        .agg(F.array_sort(F.collect_list(span)).alias("spans"), F.collect_set("step.hash").alias("hashes"))
    )
    nothing = F.array().cast(spans.schema["spans"].dataType), F.array().cast("array<bigint>")
    return found.drop("kinds").join(spans, "_row", "left").select(
        "_row", "doc_id", "source", F.coalesce("spans", nothing[0]).alias("spans"), F.coalesce("hashes", nothing[1]).alias("hashes")
    )


def ownership(found: DataFrame) -> DataFrame:
    """Per hashed candidate value: distinct documents and distinct sources that hold it."""
    held = found.select("doc_id", "source", F.explode("hashes").alias("hash")).distinct()
    by_source = held.groupBy("hash", "source").agg(F.count("*").alias("documents"))
    return by_source.groupBy("hash").agg(F.sum("documents").alias("documents"), F.count("*").alias("owners"))


def judge_secrets(documents: DataFrame) -> DataFrame:
    """Add to each document's spans how many of its values look live and how many are copied examples."""
    shared_dir(documents.sparkSession)
    found = find_secrets(documents).checkpoint()
    owners = ownership(found.where(F.size("hashes") > 0))
    example = F.col("owners") >= EXAMPLE_OWNERS
    verdicts = (
        found.select("_row", F.explode("hashes").alias("hash"))
        .join(owners, "hash")
        .groupBy("_row")
        .agg(F.count_if(~example).alias("n_live"), F.count_if(example).alias("n_examples"))
    )
    return found.join(verdicts, "_row", "left").drop("_row", "hashes").fillna(0, ["n_live", "n_examples"])


def secret_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of every document of a source folder."""
    judged = judge_secrets(read_documents(spark, source_dir, "doc_id", "source", "text"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"].isin(BASE_KINDS))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return judged.select(
        "doc_id",
        *map(count, BASE_KINDS),
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined("spans").alias("spans"),
        "n_live",
        "n_examples",
    )
