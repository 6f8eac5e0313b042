"""Mixing sources to target weights by entropy balancing.

Every source gets a target number of words.  Among all document rates that
meet the targets, entropy balancing picks those closest to one: a document's
rate is ``exp(lambda * length)`` with one multiplier per source, at most
``MOST_COPIES``.  The multipliers solve a convex problem, found by Newton steps
over the word-count histogram of each source.  Rates are then rounded to whole
copies so that each source's words stay near its target.

NULL and empty texts have size 0 and contribute nothing.  NULL is a source of
its own, ordered last.  Rows that repeat a ``doc_id`` count as documents of
their own.  Extra columns are ignored.  An empty table gives an empty mix.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelake.config import shared_dir
from pricelake.llm.numbering import number_rows
from pricelake.llm.text import read_documents

SOURCE_WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
WORD = r"[^\x20\x09-\x0D]+"
SOURCE = ["no_source", "source_name"]  # NULL-safe key; orders NULL last


def source_targets(bins: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS) -> DataFrame:
    """Share all words among the sources by weight, none above ``MOST_COPIES`` times its own words."""
    sources = bins.groupBy(*SOURCE).agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    numbered, _ = number_rows(sources, *SOURCE)
    turn = (F.col("row_number") % len(weights)).cast("int")
    weighted = numbered.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1))
    total = weighted.agg(F.sum("source_size")).first()[0] or 0
    cap, share, full = MOST_COPIES * F.col("source_size"), 0.0, None
    while True:  # each turn finds more sources at their cap, or ends
        at_cap = F.col("weight") * share >= cap
        held = weighted.agg(
            F.coalesce(F.sum(F.when(at_cap, cap)), F.lit(0)).alias("words"),
            F.coalesce(F.sum(F.when(~at_cap, F.col("weight"))), F.lit(0)).alias("weight"),
            F.count_if(at_cap).alias("full"),
        ).first()
        if held["full"] == full or not held["weight"]:
            break
        full, share = held["full"], (total - held["words"]) / held["weight"]
    return weighted.select(*SOURCE, "source_size", F.least(cap, F.col("weight") * share).cast("double").alias("target"))


def _rate() -> Column:
    return F.least(F.lit(float(MOST_COPIES)), F.exp(F.least(F.col("multiplier") * F.col("length"), F.lit(50.0))))


def document_rates(bins: DataFrame, targets: DataFrame, most_steps: int = 60) -> DataFrame:
    """Solve for the multiplier of each source; returns the bins with their ``rate``.

    The steps work on the logarithm of the words taken.  A step that leaves the
    interval known to hold the solution is replaced by its middle.
    """
    longest = bins.groupBy(*SOURCE).agg(F.max("size").alias("longest"))
    lengths = bins.join(longest, SOURCE).join(targets, SOURCE).where("size > 0 and target > 0")
    lengths = lengths.withColumn("length", F.col("size") / F.col("longest")).checkpoint()
    state = lengths.select(*SOURCE).distinct().selectExpr(
        *SOURCE, "0D as multiplier", "-1e9D as low", "1e9D as high", "1D as error"
    ).checkpoint()
    for _ in range(most_steps):
        words = F.col("n") * F.col("size") * _rate()
        free = F.col("multiplier") * F.col("length") < F.log(F.lit(float(MOST_COPIES)))
        sums = lengths.join(state, SOURCE).groupBy(*SOURCE, "multiplier", "low", "high").agg(
            (F.log(F.sum(words)) - F.log(F.first("target"))).alias("error"),
            (F.sum(F.when(free, words * F.col("length")).otherwise(0.0)) / F.sum(words)).alias("slope"),
        )
        low = F.when(F.col("error") < 0, F.col("multiplier")).otherwise(F.col("low"))
        high = F.when(F.col("error") > 0, F.col("multiplier")).otherwise(F.col("high"))
        newton = F.col("multiplier") - F.col("error") / F.greatest(F.col("slope"), F.lit(1e-12))
        inside = (newton > F.col("new_low")) & (newton < F.col("new_high"))
        done = F.abs("error") < 1e-6
        state = (
            sums.withColumns({"new_low": low, "new_high": high})
            .withColumn("step", F.when(inside, newton).otherwise((F.col("new_low") + F.col("new_high")) / 2))
            .select(
                *SOURCE,
                F.when(done, F.col("multiplier")).otherwise(F.col("step")).alias("multiplier"),
                F.col("new_low").alias("low"),
                F.col("new_high").alias("high"),
                F.when(F.col("new_high") - F.col("new_low") < 1e-9, 0.0).otherwise(F.abs("error")).alias("error"),
            )
            .checkpoint()
        )
        if (state.agg(F.max("error")).first()[0] or 0.0) < 1e-6:
            break
    return lengths.join(state.select(*SOURCE, "multiplier"), SOURCE).withColumn("rate", _rate())


def whole_copies(rates: DataFrame, corrections: int = 4) -> DataFrame:
    """Round rates to ``copies`` per bin of equally long documents of a source.

    The running sum of rates is rounded in the order of length, so errors
    cancel between neighbours.  Then single copies are added or taken away
    where they bring the source closest to its target.
    """
    source = Window.partitionBy(*SOURCE)
    until = F.sum(F.col("n") * F.col("rate")).over(source.orderBy("size"))
    copies = F.round(F.col("until")) - F.round(F.col("until") - F.col("n") * F.col("rate"))
    most = MOST_COPIES * F.col("n")
    bins = rates.withColumn("until", until).withColumn("copies", F.greatest(F.lit(0.0), F.least(most, copies)).cast("long"))

    def corrected(rows: DataFrame, _: int) -> DataFrame:
        step = F.when(F.col("missing") > 0, 1).otherwise(-1)
        after = F.when((F.col("copies") + step).between(0, most), F.abs(F.col("missing") - step * F.col("size")))
        best = F.min(F.struct(F.coalesce("after", F.lit(float("inf"))), "size")).over(source)
        chosen = (F.col("best.size") == F.col("size")) & (F.col("after") < F.abs("missing"))
        return (
            rows.withColumn("missing", F.col("target") - F.sum(F.col("copies") * F.col("size")).over(source))
            .withColumn("after", after)
            .withColumn("best", best)
            .withColumn("copies", F.col("copies") + F.when(chosen, step).otherwise(0))
        )

    return reduce(corrected, range(corrections), bins).select(*SOURCE, "size", "first_row", "n", "copies")


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS, carried: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target`` and ``copies`` of every document, and the ``carried`` columns."""
    shared_dir(documents.sparkSession)
    sized = documents.select(
        "doc_id",
        F.col("source").isNull().alias("no_source"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source_name"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("doc_id").alias("_luck"),
        *carried,
    )
    rows, _ = number_rows(sized, *SOURCE, "size", "_luck", "doc_id")
    bins = rows.groupBy(*SOURCE, "size").agg(F.count("*").alias("n"), F.min("row_number").alias("first_row")).checkpoint()
    targets = source_targets(bins, weights).checkpoint()
    copies = whole_copies(document_rates(bins, targets)).withColumn("each", F.floor(F.col("copies") / F.col("n")))
    extra = F.col("row_number") - F.col("first_row") < F.col("copies") - F.col("each") * F.col("n")
    return (
        rows.join(copies, [*SOURCE, "size"], "left")
        .join(targets, SOURCE)
        .select("doc_id", "size", "source_size", "target", F.coalesce(F.col("each") + extra.cast("long"), F.lit(0)).alias("copies"), *carried)
    )


def repeat_documents(documents: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS) -> DataFrame:
    """The mixed documents: each as many times as the mix takes it.

    Rows that agree in id, source and text are taken together: one of them is
    repeated as often as the mix takes all of them.
    """
    parts = [part for c in ("doc_id", "source", "text") for part in (F.col(c).isNull(), F.col(c))]
    key = ["row_key", "row_check"]  # 96 bits, so that different rows can't meet in any corpus
    keyed = documents.select(
        F.struct("*").alias("document"), F.xxhash64(*parts).alias(key[0]), F.hash(*parts).alias(key[1]), "doc_id", "source", "text"
    )
    decided = mix_sources(keyed, weights, tuple(key)).groupBy(*key).agg(F.sum("copies").alias("copies"), F.count("*").alias("equal_rows"))
    decided = decided.where("copies > 0").checkpoint()
    taken = keyed.select("document", *key).join(decided, key)
    if not decided.where("equal_rows > 1").isEmpty():
        taken = taken.where("equal_rows = 1").union(taken.where("equal_rows > 1").dropDuplicates(key))
    times = F.explode(F.sequence(F.lit(1).cast("long"), "copies"))
    return taken.select("document", times.alias("time")).select("document.*")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that the mix takes from every document of a source folder."""
    mixed = mix_sources(read_documents(spark, source_dir, "doc_id", "source", "text"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
