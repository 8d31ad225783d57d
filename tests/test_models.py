"""Metrics formulas and model invariants on small made-up rows."""

import math
import os
import tempfile
from threading import Barrier
from unittest.mock import Mock

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from fieldflow.models.pipelines import BoostSettings, RegressionSpec, fit_regression, predict
from fieldflow.plans import modeling


def test_fit_save_reload_predicts_the_same(spark):
    rows = [(float(i % 10), float(i % 3), float(i % 10) * 2 + (i % 3)) for i in range(400)]
    rows.append((None, 1.0, 5.0))  # a missing feature is mean-imputed
    df = spark.createDataFrame(rows, "a double, b double, y double")
    spec = RegressionSpec(name="t", features=("a", "b"), label="y", prediction="y_pred",
                          settings=BoostSettings(trees=5, learning_rate=0.3, depth=3))
    model = fit_regression(spec, df)
    scored = predict(model, df, "y_pred")
    assert scored.columns == df.columns + ["y_pred"]
    preds = [r.y_pred for r in scored.collect()]
    assert len(preds) == len(rows) and all(math.isfinite(p) for p in preds)
    mean = sum(r[2] for r in rows) / len(rows)
    mse_model = sum((r[2] - p) ** 2 for r, p in zip(rows, preds)) / len(rows)
    mse_mean = sum((r[2] - mean) ** 2 for r in rows) / len(rows)
    assert mse_model < mse_mean
    path = os.path.join(tempfile.mkdtemp(prefix="model-"), "m")
    model.write().overwrite().save(path)
    again = predict(PipelineModel.load(path), df, "y_pred").withColumnRenamed("y_pred", "q")
    both = scored.join(again, ["a", "b", "y"]).where(~F.col("y_pred").eqNullSafe(F.col("q")))
    assert both.count() == 0


@pytest.mark.parametrize("job, fits", [
    (modeling.holdout_regression_metrics, ["duration", "response", "ideal_time", "travel"]),
    (modeling.tuned_travel_metrics, ["travel", "tuned"])])
def test_models_that_are_compared_are_fitted_at_the_same_time(monkeypatch, job, fits):
    class AllBegun(Exception):
        pass

    together = Barrier(len(fits))

    def fit(run):
        together.wait(timeout=10)  # fails unless the others begin as well
        raise AllBegun

    for name in fits:
        monkeypatch.setattr(modeling.ModelRun, name, fit)
    run = modeling.ModelRun.__new__(modeling.ModelRun)
    run.split, run.trimmed = Mock(), Mock()
    monkeypatch.setattr(modeling, "_model_run", lambda spark, data_dir: run)
    with pytest.raises(AllBegun):
        job(None, "")
