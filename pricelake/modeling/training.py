"""Price regressors: single fits, cross-validated grid search, evaluation and importances.

Two kinds of model are fitted (see ``trees``): random forests and boosted trees.
The grid search scores every combination by five-fold cross-validated R^2
(folds from ``features.with_fold``) and refits the winner of each kind on all
training rows.  Scores and models are saved under the shared work folder, keyed
by the silver contents and every setting that shapes them, so evaluation and
forecasting jobs reuse them instead of tuning again.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.config import new_work_dir, shared_dir
from pricelake.modeling import trees
from pricelake.modeling.features import FEATURE_COLUMNS, FOLDS, KEY, SPLIT_SEED, with_fold, with_split

# Hyperparameter grids searched for each kind of model.
FOREST_GRID = {"n_estimators": [50, 100, 200], "max_depth": [5, 10, 20], "min_samples_split": [2, 5, 10]}
BOOSTED_GRID = {"n_estimators": [50, 100, 200], "max_depth": [5, 10, 20], "learning_rate": [0.01, 0.05, 0.1]}

MODELS = ("random_forest", "boosted_trees")
SETTINGS = ("n_estimators", "max_depth", "min_samples_split", "learning_rate")


def within_training_range(scored: DataFrame, train: DataFrame) -> DataFrame:
    """Clamp forest predictions to the range of the training labels.

    A forest predicts means of training labels, so this only removes
    floating-point excursions.
    """
    low, high = train.agg(F.min("label"), F.max("label")).first()
    if low is None:
        return scored
    return scored.withColumn("prediction", F.least(F.greatest("prediction", F.lit(low)), F.lit(high)))


def _parts(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    split = with_split(features)
    return split.where("split = 'train'").drop("split"), split.where("split = 'test'").drop("split")


@contextmanager
def kept(rows: DataFrame) -> Iterator[DataFrame]:
    """The features and labels of rows, kept while a model is fitted, which reads them more than once."""
    rows = rows.select(*FEATURE_COLUMNS, "label").persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def random_forest(features: DataFrame) -> DataFrame:
    """Test rows scored by a forest of 100 trees of depth 10, fitted on the training rows."""
    train, test = _parts(features)
    with kept(train) as train:
        scored = within_training_range(trees.predict(trees.fit_forest(train), test), train)
    return scored.select(*KEY, "label", "prediction")


def boosted_trees(features: DataFrame) -> DataFrame:
    """Test rows scored by 200 boosted trees of depth 10 at rate 0.1, fitted on the training rows."""
    train, test = _parts(features)
    with kept(train) as train:
        model = trees.fit_boosted(train)
    return trees.predict(model, test).select(*KEY, "label", "prediction")


def cross_validate(train: DataFrame, forest_grid: dict, boosted_grid: dict, cells: trees.Cells | None = None) -> DataFrame:
    """``model``, its settings and ``cv_r2``, the mean R^2 over the folds of ``train``, for every combination.

    ``cells`` are those of ``train``, if they are known already.
    """
    spark = train.sparkSession
    cells = trees.cells_of(train) if cells is None else cells
    sums = zip(cells.folds, cells.n.sum(1), cells.total.sum(1), cells.squares, strict=True)
    folds = [(fold, float(squares - total**2 / n)) for fold, n, total, squares in sums]
    spread = spark.createDataFrame(folds, "fold long, sst double")
    forests = trees.forest_fold_errors(spark, cells, forest_grid).withColumn("model", F.lit("random_forest"))
    boosted = trees.boosted_fold_errors(spark, cells, boosted_grid).withColumn("model", F.lit("boosted_trees"))
    # With a shuffle of their own the boosted models don't wait until all forests are scored.
    boosted = boosted.repartition(1)
    scored = forests.unionByName(boosted, allowMissingColumns=True).join(F.broadcast(spread), "fold")
    r2 = F.when(F.col("sst") > 0, 1 - F.col("sse") / F.col("sst"))
    settings = [F.col(s).cast("double" if s == "learning_rate" else "int").alias(s) for s in SETTINGS]
    return scored.groupBy("model", *settings).agg(F.avg(r2).alias("cv_r2"))


def winners(scores: DataFrame) -> DataFrame:
    """The best combination of each model; of equal ones the first in grid order."""
    order = F.struct("cv_r2", *[-F.coalesce(F.col(s), F.lit(0)) for s in SETTINGS])
    best = scores.groupBy("model").agg(F.max_by(F.struct(*SETTINGS, "cv_r2"), order).alias("best"))
    return best.select("model", *[f"best.{s}" for s in SETTINGS], F.col("best.cv_r2").alias("best_cv_r2"))


@dataclass
class Tuned:
    """Outcome of the grid search: all scores, the winners, and the models refitted with their settings."""

    scores: DataFrame
    winners: DataFrame
    forest: DataFrame
    boosted: DataFrame


def _key(features: DataFrame, grids: list[dict]) -> str:
    """Name of a search: a fingerprint of the rows, whatever their order, and of all settings."""
    row_hash = F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("-")) for c in features.columns])
    rows = features.agg(F.count("*"), F.sum(F.pmod(row_hash, F.lit(2**31 - 1))), F.bit_xor(row_hash)).first()
    settings = [trees.SEED, trees.MOST_BINS, trees.MOST_LEAVES, trees.LEAF_ROWS, FOLDS, SPLIT_SEED, FEATURE_COLUMNS]
    return hashlib.md5(json.dumps([list(rows), settings, grids], sort_keys=True).encode()).hexdigest()


def _saved(spark: SparkSession, index: str) -> str | None:
    """The folder of an earlier search of the same name, if it was finished."""
    try:
        row = spark.read.schema("folder string").json(index).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return row["folder"] if row else None


def grid_search(features: DataFrame, forest_grid: dict = FOREST_GRID, boosted_grid: dict = BOOSTED_GRID) -> Tuned:
    """Score both grids, refit the winners on all training rows and save everything, or load an equal search."""
    spark = features.sparkSession
    index = f"{shared_dir(spark)}/searches/{_key(features, [forest_grid, boosted_grid])}"
    folder = _saved(spark, index)
    if folder is None:
        folder = new_work_dir(spark, "search")
        train, _ = _parts(features)
        train = with_fold(train).persist()
        cells = trees.cells_of(train)
        train.unpersist()
        cross_validate(train, forest_grid, boosted_grid, cells).coalesce(1).write.parquet(f"{folder}/cv_scores")
        best = {r["model"]: r for r in winners(spark.read.parquet(f"{folder}/cv_scores")).collect()}

        def refit(model: str, fit: Callable[..., DataFrame], grid: dict) -> None:
            if model in best:
                fitted = fit(train, **{s: best[model][s] for s in grid}, cells=cells)
            else:  # no training rows
                fitted = spark.createDataFrame([], trees.TREES)
            fitted.write.parquet(f"{folder}/{model}")

        # Boosting is a single task, which leaves room for the forest.
        with ThreadPoolExecutor(len(MODELS)) as pool:
            list(pool.map(refit, MODELS, (trees.fit_forest, trees.fit_boosted), (forest_grid, boosted_grid)))
        # Written last, so that only finished searches are found.
        spark.createDataFrame([(folder,)], "folder string").coalesce(1).write.mode("append").json(index)
    scores, *models = (spark.read.parquet(f"{folder}/{name}") for name in ("cv_scores", *MODELS))
    return Tuned(scores, winners(scores), *models)


def holdout_predictions(features: DataFrame, tuned: Tuned) -> DataFrame:
    """Two rows per test row: the actual price and each tuned model's prediction."""
    train, test = _parts(features)
    forest = within_training_range(trees.predict(tuned.forest, test), train)
    boosted = trees.predict(tuned.boosted, test)
    columns = lambda scored, model: scored.select(*KEY, "label", F.lit(model).alias("model"), "prediction")
    return columns(forest, MODELS[0]).unionByName(columns(boosted, MODELS[1]))


def score_grid(grid: DataFrame, model: DataFrame) -> DataFrame:
    """Score forecast-grid rows with a fitted model."""
    return trees.predict(model, grid).withColumnRenamed("prediction", "predicted_price")


def feature_importance(model: DataFrame) -> DataFrame:
    """Per feature: how many nodes of a fitted model split on it, and its share of the total loss reduction."""
    spark = model.sparkSession
    nodes = model.select(F.explode(F.arrays_zip("feature", "gain")).alias("node")).select("node.feature", "node.gain").where("feature >= 0")
    used = nodes.groupBy(F.col("feature").alias("number")).agg(F.count("*").alias("split_count"), F.sum("gain").alias("reduction"))
    total = used.agg(F.sum("reduction").alias("all_gain"))
    names = spark.createDataFrame(list(enumerate(FEATURE_COLUMNS)), "number int, feature string")
    share = F.when(F.col("all_gain") > 0, F.coalesce("reduction", F.lit(0.0)) / F.col("all_gain")).otherwise(0.0)
    # The total is a single row.
    return names.join(used, "number", "left").crossJoin(F.broadcast(total)).select(
        "feature", F.coalesce("split_count", F.lit(0)).cast("long").alias("split_count"), share.alias("gain")
    )
