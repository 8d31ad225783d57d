"""Regressions grown side by side, on made-up rows."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from fieldflow.models.lockstep import BoostedTrees, Block, Cells, Fit, Trees, _sums, grow_together

INPUTS = ["a", "b", "c"]
FITS = [Fit(0.3, 3, 1.0, None), Fit(0.3, 2, 1.0, 0), Fit(0.3, 2, 1.0, 1), Fit(0.1, 3, 0.8, 1)]


@pytest.fixture(scope="module")
def table():
    draw = np.random.default_rng(1)
    rows = pd.DataFrame(draw.integers(0, 20, (900, 3)).astype("float64"), columns=INPUTS)
    rows["y"] = np.where(rows.a > 9, 5.0, rows.b) + draw.normal(0, 0.1, 900)
    rows["fold"] = np.arange(900) % 2
    return rows


def grow(spark, table, **other):
    rows = spark.createDataFrame(table).selectExpr(*INPUTS, "y", "CAST(fold AS int) AS fold")
    return rows, grow_together(rows, INPUTS, "y", "fold", FITS, 12, [4, 12], least_rows=5, **other)


def test_trees_follow_the_signal_and_survive_saving(spark, table, tmp_path):
    rows, (edges, grown, starts, errors) = grow(spark, table)
    assert np.isnan(errors[12][0]) and (errors[12][1:] < errors[4][1:]).all()
    assert (errors[12][1:3] < 0.3 * table.y.var()).all()
    model = PipelineModel(stages=[BoostedTrees.of(0, 12, edges, grown, starts, INPUTS, "guess")])
    model.write().overwrite().save(str(tmp_path / "m"))
    first, again = (np.array([r.guess for r in one.transform(rows.orderBy(*INPUTS, "y")).collect()])
                    for one in (model, PipelineModel.load(str(tmp_path / "m"))))
    truth = table.sort_values([*INPUTS, "y"]).y.to_numpy()
    assert (first == again).all() and ((first - truth) ** 2).mean() < 0.1 * table.y.var()


def test_errors_are_those_of_the_model_on_rows_left_out(spark, table):
    rows, (edges, grown, starts, errors) = grow(spark, table)
    for fit in (1, 3):
        model = BoostedTrees.of(fit, 4, edges, grown, starts, INPUTS, "guess")
        found = model.transform(rows.where(f"fold = {FITS[fit].without}")).selectExpr(
            "avg((y - guess) * (y - guess))").first()[0]
        assert found == pytest.approx(errors[4][fit])


def test_many_blocks_grow_the_trees_of_one(spark, table):
    one, many = (grow(spark, table, rows_per_block=size)[1] for size in (100_000, 200))
    whole = [i for i, fit in enumerate(FITS) if fit.subsample == 1.0]  # draws differ between blocks
    for a, b in zip(one[1], many[1]):
        assert np.allclose(a.value[whole], b.value[whole])
    assert np.allclose(one[3][12][whole[1:]], many[3][12][whole[1:]])


def test_categories_are_parted_by_one_code_and_chances_stay_within_bounds(spark):
    draw = np.random.default_rng(2)
    table = pd.DataFrame({"kind": draw.integers(0, 300, 6000).astype("float64"), "n": draw.random(6000)})
    table["y"] = np.where(table.kind.isin([7, 150]), 1.0, 0.0)
    rows = spark.createDataFrame(table).selectExpr("kind", "n", "y", "0 AS fold")
    for size in (100_000, 1000):
        edges, grown, starts, _ = grow_together(
            rows, ["kind", "n"], "y", "fold", [Fit(0.5, 2, logistic=True)], 12, [], 5, rows_per_block=size,
            categories={"kind": 300})
        model = BoostedTrees.of(0, 12, edges, grown, starts, ["kind", "n"], "chance", categories=["kind"],
                                logistic=True)
        found = {r.y: (r.low, r.high) for r in model.transform(rows).groupBy("y").agg(
            F.min("chance").alias("low"), F.max("chance").alias("high")).collect()}
        assert 0 <= found[0.0][0] and found[0.0][1] < 0.5 < found[1.0][0] and found[1.0][1] <= 1


def test_rows_summed_together_give_exact_counts_and_sums():
    draw = np.random.default_rng(3)
    rows, cells = 70_000, Cells(np.array([0, 5, 12, 20]), np.zeros(3, bool))
    bins = np.stack([draw.integers(0, width, rows) for width in (5, 7, 8)]).astype("uint8")
    label = draw.integers(0, 2 ** 22, rows).astype("float64")
    block = Block(0, np.arange(1), cells, 1.0, bins, label, np.zeros(rows, "int32"), np.zeros((1, rows)))
    trees = Trees(np.array([[0, -1, -1]]), np.array([[1, 0, 0]]), np.zeros((1, 1)), np.array([[True, False]]))
    for level, used in ((0, np.ones(rows, bool)), (1, bins[0] <= 1)):
        trees.summed = np.ones((1, 1), bool) if level == 0 else np.array([[True, False]])
        place = block.places(trees, level)
        for pairs in ([], block.pairs):
            count, total = _sums(block, trees, level, [Fit(0.1, 2)], 0, 42, place, pairs)[:, 0, 0]
            for own, start, end in zip(bins, cells.first, cells.first[1:]):
                assert (count[start:end] == np.bincount(own[used], minlength=end - start)).all()
                assert (total[start:end] == np.bincount(own[used], label[used], end - start)).all()
