"""Laws of the features, splits, models and forecast on the smallest tables."""

import datetime
import itertools
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelake.modeling import features as FE
from pricelake.modeling import forecast as FC
from pricelake.modeling import training as TR
from pricelake.modeling import trees
from pricelake.operators.explore import latest_price
from pricelake.sources.tables import read_table


@pytest.fixture(scope="module")
def silver(spark, sf001):
    return read_table(spark, sf001, "silver_prices")


@pytest.fixture(scope="module")
def matrix(silver):
    return FE.feature_matrix(silver).cache()


def test_codes_are_gapless_and_ordered(silver):
    codes = FE.label_encode(silver).collect()
    for kind in ("city", "fuel"):
        rows = sorted((r.code, r.label) for r in codes if r.kind == kind)
        assert [c for c, _ in rows] == list(range(len(rows)))
        labels = [lab for _, lab in rows]
        assert labels == sorted(labels)


def test_unseen_label_is_an_error(spark, silver):
    enc = FE.fit_encoders(silver)
    rows = spark.createDataFrame([("no-such-city",)], "city_id string")
    from pricelake.functions.ranking import attach

    with pytest.raises(Exception, match="unseen city_id label"):
        attach(rows, enc.cities, "city_id", "city_encoded").collect()


def test_split_and_folds(matrix):
    split = FE.with_fold(FE.with_split(matrix))
    stats = split.groupBy("split").count().collect()
    n = {r.split: r["count"] for r in stats}
    assert 0.17 < n["test"] / (n["test"] + n["train"]) < 0.23
    per_key = split.groupBy(*FE.KEY).agg(F.countDistinct("split").alias("s"), F.countDistinct("fold").alias("f"))
    assert per_key.where("s > 1 or f > 1").count() == 0
    folds = FE.cv_folds(matrix).groupBy("fold").count().collect()
    total = sum(r["count"] for r in folds)
    assert sorted(r.fold for r in folds) == [0, 1, 2, 3, 4]
    assert all(0.18 <= r["count"] / total <= 0.22 for r in folds)


def test_future_grid_is_the_full_product(silver):
    grid = FE.future_grid(silver, 365)
    cities = silver.select("city_id").distinct().count()
    fuels = silver.select("fuel_type").distinct().count()
    assert grid.count() == 365 * cities * fuels
    assert grid.select("forecast_date", "city_id", "fuel_type").distinct().count() == grid.count()
    last = silver.agg(F.max("applicable_on")).first()[0]
    assert grid.agg(F.min("forecast_date")).first()[0] > last


def test_forest_laws(matrix):
    scored = TR.random_forest(matrix).cache()
    train = FE.with_split(matrix).where("split = 'train'")
    lo, hi = train.agg(F.min("label"), F.max("label")).first()
    assert scored.where((F.col("prediction") < lo) | (F.col("prediction") > hi)).count() == 0
    r2 = FE.regression_metrics(scored.withColumn("model", F.lit("rf"))).first().r2
    assert r2 >= 0.95
    assert scored.count() == FE.with_split(matrix).where("split = 'test'").count()


def test_boosted_trees_explain_the_test_rows(matrix):
    scored = TR.boosted_trees(matrix)
    assert FE.regression_metrics(scored.withColumn("model", F.lit("boosted"))).first().r2 >= 0.95


def best_split(bins, n, total, least):
    """The gain of the best split of the given cells by trying every bin of every feature."""
    gains = [0.0]
    for line in bins:
        for at in np.unique(line)[:-1]:
            left = line <= at
            if n[left].sum() >= least and n[~left].sum() >= least:
                parts = [total[side].sum() ** 2 / n[side].sum() for side in (left, ~left)]
                gains.append(sum(parts) - total.sum() ** 2 / n.sum())
    return max(gains)


def test_trees_take_the_best_split_at_every_node():
    rng = np.random.default_rng(4)
    bins = rng.integers(0, [[9], [3], [40]], (3, 500)).astype(np.int16)
    n = rng.integers(1, 4, 500).astype(float)
    total = n * (bins[0] * 3 + (bins[1] == 1) * 10 + rng.normal(size=500))
    deep = trees.grow_deep(bins, n, total, 6, 5)
    boosting = trees.Boosting(bins, n, total, 4, 0.5)
    before = boosting.left_over.copy()
    first = boosting.grow()
    for tree, summed, least, rate in ((deep, total, 1, 1.0), (first, before, trees.LEAF_ROWS, 0.5)):
        held = {0: np.arange(500)}
        for node in range(len(tree.feature)):
            cells = held.pop(node)
            if tree.feature[node] < 0:
                assert tree.value[node] == pytest.approx(rate * summed[cells].sum() / n[cells].sum())
                assert np.allclose(tree.predict(bins[:, cells]), tree.value[node])
                continue
            assert tree.gain[node] == pytest.approx(best_split(bins[:, cells], n[cells], summed[cells], least))
            right = bins[tree.feature[node], cells] > tree.threshold[node]
            held[tree.left[node]], held[tree.left[node] + 1] = cells[~right], cells[right]
        assert not held
    assert (deep.feature >= 0).sum() > 20
    assert np.allclose(boosting.prediction, boosting.start + first.predict(bins))


def test_splits_add_up_only_the_smaller_child(monkeypatch):
    """Made-up prices that grow fourfold every day, so that each split cuts off a single day."""
    lines, days = 50, 30
    bins = np.zeros((7, lines * days), np.int16)
    bins[0], bins[6] = np.divmod(np.arange(lines * days), days)
    paired, pairs = [], trees._pairs
    monkeypatch.setattr(trees, "_pairs", lambda begin, count: paired.append(int(count.sum())) or pairs(begin, count))
    plane = trees.Plane(bins)
    n = np.ones(lines * days)
    grown = trees.grow_on(plane, plane.table(n), plane.table(4.0 ** bins[6]), 20, 2)
    assert len(grown.levels) == 22
    assert np.allclose(grown.tree.value[grown.leaf[plane.place]], grown.tree.predict(bins))
    # Every place is written once and read about once, not once for each of the 20 levels.
    assert sum(paired) <= 2 * lines * days + 20 * lines


def test_cells_don_t_grow_with_folds_or_cities(spark):
    """Made-up rows of 3,000 cities that share ranges of codes, on four days, in five folds."""
    city = F.col("id") % 3000
    day = F.floor(F.col("id") / 3000) % 4
    columns = [city, F.lit(0), day, day + 1, F.lit(1), F.lit(2024), day]
    rows = spark.range(24_000).select(
        *[c.cast("int").alias(f) for c, f in zip(columns, FE.FEATURE_COLUMNS, strict=True)],
        (city + day).cast("double").alias("label"),
        F.pmod(F.xxhash64("id"), F.lit(5)).cast("int").alias("fold"),
    )
    cells = trees.cells_of(rows)
    assert cells.bins.shape[1] == 1000 * 4 and cells.folds == [0, 1, 2, 3, 4]
    sums = rows.groupBy("fold").agg(F.count("*"), F.sum("label"), F.sum(F.col("label") ** 2)).orderBy("fold").collect()
    assert np.allclose([tuple(r)[1:] for r in sums], np.stack([cells.n.sum(1), cells.total.sum(1), cells.squares], 1))


def test_leaves_of_unseen_bins():
    rng = np.random.default_rng(5)
    bins = rng.integers(0, [[90], [4], [7], [31]], (4, 3000)).astype(np.int16)
    tree = trees.grow_deep(bins, np.ones(3000), bins[0] * 2.0 + bins[2] * bins[3] + rng.normal(size=3000), 12, 2)
    asked = rng.integers(-1, [[trees.MOST_BINS + 1], [6], [8], [40]], (4, 2000)).astype(np.int16)
    plane = trees.Plane(asked)
    found = tree.value[trees.leaves_on(plane, [tree.feature, tree.threshold, tree.left])][plane.place]
    assert np.array_equal(found, tree.predict(asked))


def test_predicted_rows_are_not_shuffled(matrix):
    model = trees.fit_boosted(matrix, 5)
    plan = trees.predict(model, matrix.select(*FE.FEATURE_COLUMNS))._jdf.queryExecution().optimizedPlan().toString()
    assert "strategy=broadcast" in plan


def test_every_city_can_be_told_apart(spark):
    """Made-up prices that depend on the city alone, for 200 cities."""
    rows = [(f"c{c:03}", c, 0, d % 7, d + 1, 1, 2024, d, float((c * 37) % 100)) for c in range(200) for d in range(25)]
    table = spark.createDataFrame(rows, "city_id string, " + ", ".join(f"{f} int" for f in FE.FEATURE_COLUMNS) + ", label double")
    scored = trees.predict(trees.fit_forest(table, 3, 200), table)
    assert scored.where(F.abs(F.col("prediction") - F.col("label")) > 1e-6).count() == 0


def test_training_rows_are_computed_once_for_a_model(spark, matrix):
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(len(batch))
            yield batch

    rows = matrix.limit(500).mapInPandas(counted, matrix.schema)
    with TR.kept(rows) as train:
        trees.fit_boosted(train, 5)
    assert computed.value == 500


def test_cut_forests_score_like_separate_ones(spark, matrix):
    train = FE.with_fold(matrix)
    cells = trees.cells_of(train)
    grid = {"n_estimators": [2, 4], "max_depth": [3, 8], "min_samples_split": [2, 30]}
    together = {tuple(r)[:4]: r["sse"] for r in trees.forest_fold_errors(spark, cells, grid, block=2).collect()}
    assert len(together) == 5 * 8
    for size, depth, least in itertools.product(*grid.values()):
        alone = {"n_estimators": [size], "max_depth": [depth], "min_samples_split": [least]}
        for r in trees.forest_fold_errors(spark, cells, alone).collect():
            assert together[tuple(r)[:4]] == pytest.approx(r["sse"])


def test_small_grid_search_and_forecast(spark, silver, matrix):
    forests = {"n_estimators": [5, 10], "max_depth": [4], "min_samples_split": [2]}
    tuned = TR.grid_search(matrix, forests, {"n_estimators": [30, 60], "max_depth": [3], "learning_rate": [0.1]})
    scores = tuned.scores.collect()
    assert len(scores) == 4 and all(r.cv_r2 <= 1 for r in scores)
    winners = {r.model: r for r in tuned.winners.collect()}
    for model in ("random_forest", "boosted_trees"):
        best = max(r.cv_r2 for r in scores if r.model == model)
        assert winners[model].best_cv_r2 == best
    assert winners["boosted_trees"].n_estimators == 60
    assert tuned.boosted.count() == 61 and tuned.forest.count() == winners["random_forest"].n_estimators
    again = TR.grid_search(matrix, forests, {"n_estimators": [30, 60], "max_depth": [3], "learning_rate": [0.1]})
    assert again.boosted.inputFiles() == tuned.boosted.inputFiles()
    importance = TR.feature_importance(tuned.boosted).collect()
    assert len(importance) == 7 and abs(sum(r.gain for r in importance) - 1) < 1e-9
    held = TR.holdout_predictions(matrix, tuned).cache()
    by_fuel = FE.regression_metrics(held, "fuel_type").groupBy("model").agg(F.sum("n_test").alias("n")).collect()
    assert {r.model: r.n for r in by_fuel} == {r.model: r.n_test for r in FE.regression_metrics(held).collect()}
    enc = FE.fit_encoders(silver)
    forecast = FC.forecast_rows(TR.score_grid(FE.future_grid(silver, 365, enc), tuned.boosted)).cache()
    assert forecast.where(F.col("predicted_price").isNull()).count() == 0
    assert forecast.count() == FE.future_grid(silver, 365, enc).count()
    comparison = FC.forecast_comparison(forecast, latest_price(silver))
    pairs = latest_price(silver).select("city_id", "fuel_type")
    assert comparison.count() == pairs.count()


def test_search_reduces_its_rows_once(matrix, monkeypatch):
    reduced, cells_of = [], trees.cells_of
    monkeypatch.setattr(trees, "cells_of", lambda rows: reduced.append(rows) or cells_of(rows))
    tuned = TR.grid_search(
        matrix.limit(2000),
        {"n_estimators": [2], "max_depth": [3], "min_samples_split": [2]},
        {"n_estimators": [3], "max_depth": [2], "learning_rate": [0.1]},
    )
    assert tuned.forest.count() == 2 and tuned.boosted.count() == 4
    assert len(reduced) == 1


def test_comparison_and_report_of_known_forecasts(spark):
    day = datetime.date(2025, 1, 1)
    rows = [(day, "a", "petrol", 101.0), (day, "a", "petrol", 102.5), (day, "b", "petrol", 90.0), (day, "b", "diesel", 5.0), (day, "b", "lpg", 900.0)]
    forecast = spark.createDataFrame(rows, "forecast_date date, city_id string, fuel_type string, predicted_price double")
    prices = [("a", "petrol", Decimal("100.00")), ("b", "petrol", Decimal("90.00")), ("b", "diesel", Decimal("0.00")), ("b", "lpg", Decimal("901.00")), ("c", "cng", Decimal("1.00"))]
    latest = spark.createDataFrame(prices, "city_id string, fuel_type string, current_price decimal(10,2)")
    comparison = FC.forecast_comparison(forecast, latest)
    assert sorted(tuple(r)[:2] + tuple(r)[3:] for r in comparison.collect()) == [
        ("a", "petrol", 101.75, 1.75, 1.75), ("b", "diesel", 5.0, 5.0, None), ("b", "lpg", 900.0, -1.0, -0.11), ("b", "petrol", 90.0, 0.0, 0.0)
    ]
    assert [tuple(r)[:2] + tuple(r)[4:] for r in FC.forecast_report(comparison).collect()] == [
        ("a", "petrol", "+1.75", "+1.75%"), ("b", "diesel", "+5.00", None), ("b", "petrol", "0.00", "0.0%")
    ]
