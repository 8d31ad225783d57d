"""Model jobs: fits, held-out reports, tuning, persistence and the scored table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property, partial

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldflow.functions import round_half_even_or
from fieldflow.models.evaluation import classification_report, regression_metrics
from fieldflow.models.pipelines import (
    DURATION,
    RESPONSE,
    TRAVEL,
    add_travel_inputs,
    fit_ideal_time,
    fit_outcome,
    fit_regression,
    predict,
)
from fieldflow.models.tuning import TRAVEL_GRID, grid_search
from fieldflow.operators.features import exact_median
from fieldflow.operators.sampling import assign_fold, balance_classes
from fieldflow.plans.context import WorkOrderRun
from fieldflow.plans.features import balance_input, class_counts, sigma_trim, with_split
from fieldflow.schemas import (
    BASE_FEATURES,
    COMMERCIAL,
    EMERGENCY,
    FEATURE_COLUMNS,
    SCORED_COLUMNS,
    SCORED_EXPORT_NAMES,
    UNIFIED_COLUMNS,
)
from fieldflow.sources.csv_io import write_csv

MODEL_NAMES = ["duration", "outcome", "response", "ideal_time", "travel"]

# Fitted models kept for the life of the Python process, keyed by the raw
# inputs' identity (path, size, modification time), the evaluation date and
# the model; jobs over unchanged inputs reuse a fit instead of repeating it.
_FITTED: dict = {}


def _fingerprint(run: WorkOrderRun):
    key = run.fingerprint()
    return None if key is None else (key, run.as_of)


class ModelRun:
    """The five models of one refresh, fitted lazily on the shared feature rows."""

    def __init__(self, run: WorkOrderRun, grid: dict = TRAVEL_GRID, refit: bool = False):
        self.run = run
        self.spark = run.spark
        self.grid = grid
        self.refit = refit
        self.key = _fingerprint(run)
        self.fitted: dict = {}

    def _cached(self, name: str, fit):
        """Fit a model once in this run, whatever kind of path its inputs have."""
        if name not in self.fitted:
            key = (self.key, name, repr(self.grid))
            known = self.key is not None and not self.refit and key in _FITTED
            self.fitted[name] = _FITTED[key] if known else fit()
            if self.key is not None:
                _FITTED[key] = self.fitted[name]
        return self.fitted[name]

    # -- rows ----------------------------------------------------------------
    @cached_property
    def split(self) -> DataFrame:
        """Training rows with their train/test assignment, persisted for all fits."""
        return with_split(self.run.features).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def train(self) -> DataFrame:
        return self.split.where(F.col("split") == "train")

    @cached_property
    def trimmed(self) -> DataFrame:
        """Rows left by the travel trim, with their split."""
        return sigma_trim(self.split)

    @cached_property
    def balanced(self) -> DataFrame:
        horizon = self.run.features.where(F.col("in_horizon"))
        return balance_classes(balance_input(horizon), "channel_id", "outcome_id").persist(
            StorageLevel.MEMORY_AND_DISK)

    # -- models --------------------------------------------------------------
    def duration(self) -> PipelineModel:
        return self._cached("duration", lambda: fit_regression(DURATION, self.train))

    def response_train(self) -> DataFrame:
        complete = F.lit(True)
        for f in BASE_FEATURES:
            complete = complete & F.col(f).isNotNull()
        return self.train.where(F.col("in_horizon") & complete)

    def response(self) -> PipelineModel:
        return self._cached("response", lambda: fit_regression(RESPONSE, self.response_train()))

    def ideal_time(self) -> PipelineModel:
        return self._cached("ideal_time", lambda: fit_ideal_time(self.train, self.run.features))

    def travel_train(self) -> DataFrame:
        return add_travel_inputs(self.trimmed.where(F.col("split") == "train"))

    def travel(self) -> PipelineModel:
        return self._cached("travel", lambda: fit_regression(TRAVEL, self.travel_train()))

    def tuned(self) -> tuple[DataFrame, PipelineModel]:
        def fit():
            folds = assign_fold(self.travel_train(), UNIFIED_COLUMNS)
            table, best = grid_search(self.spark, TRAVEL, folds, self.grid)
            return table.persist(), best
        return self._cached("tuned_travel", fit)

    def outcome_split(self) -> DataFrame:
        return with_split(self.balanced)

    def outcome(self) -> PipelineModel:
        def fit():
            return fit_outcome(self.outcome_split().where((F.col("split") == "train")
                                                          & F.col("outcome_id").isin(0, 1)))
        return self._cached("outcome", fit)

    def model(self, name: str) -> PipelineModel:
        if name == "travel":
            return self.tuned()[1]
        return getattr(self, name)()

    def fit_all(self, names: Sequence[str] = MODEL_NAMES) -> None:
        """Fit models side by side; their Spark jobs share the cluster."""
        self.side_by_side(*(partial(self.model, name) for name in names))

    def side_by_side(self, *fits: Callable) -> list:
        """What each of the fits gives, all run at the same time."""
        self.split.count()  # once, rather than by each fit
        self.trimmed  # its threshold likewise
        with ThreadPoolExecutor(len(fits)) as pool:
            return list(pool.map(lambda fit: fit(), fits))

    # -- outputs -------------------------------------------------------------
    def save(self, name: str, model: PipelineModel) -> str:
        path = f"{self.run.out_dir}/models/{name}"
        model.write().overwrite().save(path)
        return path

    def write_table(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.run.out_dir}/{name}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)


def _model_run(spark: SparkSession, data_dir: str) -> ModelRun:
    return ModelRun(WorkOrderRun(spark, data_dir))


def model_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted-tree regressor of service minutes; every training row scored.

    Saves the model with its preprocessing and writes its held-out metrics.
    """
    m = _model_run(spark, data_dir)
    model = m.duration()
    m.save("duration", model)
    scored = predict(model, m.split, "service_min_pred")
    m.write_table(regression_metrics(scored.where(F.col("split") == "test"), "service_min",
                                     "service_min_pred", "duration"), "metrics/duration")
    return scored


def model_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted-tree regressor of response minutes fitted on complete horizon rows."""
    m = _model_run(spark, data_dir)
    model = m.response()
    m.save("response", model)
    scored = predict(model, m.split, "response_min_pred")
    test = scored.where((F.col("split") == "test") & F.col("in_horizon"))
    m.write_table(regression_metrics(test, "response_min", "response_min_pred", "response"),
                  "metrics/response")
    return scored


def model_ideal_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted-tree regressor of service minutes from dummies, request calendar and city code."""
    m = _model_run(spark, data_dir)
    model = m.ideal_time()
    m.save("ideal_time", model)
    scored = predict(model, m.split, "ideal_min")
    m.write_table(regression_metrics(scored.where(F.col("split") == "test"), "service_min",
                                     "ideal_min", "ideal_time"), "metrics/ideal_time")
    return scored


def shifted_month_scores(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Ideal-time predictions with each row's request month moved to its future month."""
    swapped = rows.withColumn("_request_month", F.col("request_month")).withColumn(
        "request_month", F.col("future_month"))
    out = predict(model, swapped, "ideal_min")
    return out.withColumn("request_month", F.col("_request_month")).withColumnRenamed(
        "ideal_min", "ideal_min_pred").drop("_request_month")


def scenario_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ideal-time model rescored with every request month shifted three months ahead."""
    m = _model_run(spark, data_dir)
    return shifted_month_scores(m.ideal_time(), m.run.features).select(
        *FEATURE_COLUMNS, "ideal_min_pred")


def model_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted-tree regressor of travel minutes on trimmed rows from 17 features (untuned)."""
    m = _model_run(spark, data_dir)
    model = m.travel()
    m.save("travel_untuned", model)
    scored = predict(model, add_travel_inputs(m.trimmed), "travel_min_pred").drop(
        "request_month_again")
    m.write_table(regression_metrics(scored.where(F.col("split") == "test"), "travel_min",
                                     "travel_min_pred", "travel"), "metrics/travel")
    return scored


def grid_search_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Travel model tuned over 16 settings by 3-fold mean R²; the winner refitted and saved."""
    m = _model_run(spark, data_dir)
    table, best = m.tuned()
    m.save("travel", best)
    return table


def tuned_travel_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error of the tuned travel model beside the untuned one, on the same rows."""
    m = _model_run(spark, data_dir)
    models = m.side_by_side(m.travel, partial(m.model, "travel"))
    test = add_travel_inputs(m.trimmed.where(F.col("split") == "test"))
    untuned, tuned = (
        regression_metrics(predict(model, test, "travel_min_pred"), "travel_min", "travel_min_pred", name)
        for name, model in zip(("untuned", "tuned"), models))
    return untuned.unionByName(tuned).select("model", "n", "rmse", "r2")


def model_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted-tree classifier of visit outcome on balanced horizon rows: held-out report.

    Balancing precedes the split, so the held-out report is optimistic.  The class counts before and after balancing are stored too.
    """
    m = _model_run(spark, data_dir)
    model = m.outcome()
    m.save("outcome", model)
    m.write_table(class_counts(m.run.features.where(F.col("in_horizon")), m.balanced),
                  "class_distribution")
    test = m.outcome_split().where((F.col("split") == "test") & F.col("outcome_id").isin(0, 1))
    scored = model.transform(test)
    return classification_report(scored, "outcome_id", "outcome_pred")


def holdout_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out MSE, RMSE and R² of the four regression models in one table."""
    m = _model_run(spark, data_dir)
    duration, response, ideal_time, travel = m.side_by_side(m.duration, m.response, m.ideal_time, m.travel)
    d = predict(duration, m.split, "service_min_pred")
    r = predict(response, m.split, "response_min_pred")
    i = predict(ideal_time, m.split, "ideal_min")
    t = predict(travel, add_travel_inputs(m.trimmed), "travel_min_pred")
    test = F.col("split") == "test"
    parts = [
        regression_metrics(d.where(test), "service_min", "service_min_pred", "duration"),
        regression_metrics(r.where(test & F.col("in_horizon")), "response_min",
                           "response_min_pred", "response"),
        regression_metrics(i.where(test), "service_min", "ideal_min", "ideal_time"),
        regression_metrics(t.where(test), "travel_min", "travel_min_pred", "travel"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _prediction_column(name: str) -> str:
    return {"duration": "service_min_pred", "response": "response_min_pred",
            "ideal_time": "ideal_min", "travel": "travel_min_pred",
            "outcome": "outcome_pred"}[name]


def model_save_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each of the five models saved (replacing earlier copies), reloaded and compared.

    Both copies score every training row; a row counts as a mismatch when the
    two predictions differ (null-safe).
    """
    m = _model_run(spark, data_dir)
    m.fit_all()
    rows = add_travel_inputs(m.run.features)
    results = []
    for name in MODEL_NAMES:
        model = m.model(name)
        path = m.save(name, model)
        reloaded = PipelineModel.load(path)
        pred = _prediction_column(name)
        first = predict(model, rows, pred).withColumnRenamed(pred, "_first")
        both = predict(reloaded, first, pred)
        counts = both.agg(F.count(F.lit(1)).alias("rows_scored"),
                          F.count_if(~F.col("_first").eqNullSafe(F.col(pred))).alias("mismatches"))
        results.append(counts.select(F.lit(name).alias("model"), "rows_scored", "mismatches"))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def score_orders(m: ModelRun) -> DataFrame:
    """The 38-column scored table over the trimmed rows."""
    m.fit_all([name for name in MODEL_NAMES if name != "outcome"])  # the outcome adds no column
    rows = m.trimmed
    rows = predict(m.duration(), rows, "service_min_pred")
    rows = predict(m.response(), rows, "response_min_pred")
    rows = shifted_month_scores(m.ideal_time(), rows)
    rows = predict(m.tuned()[1], add_travel_inputs(rows), "travel_min_pred")
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    crew_med, city_med = (
        exact_median(rows.where(F.col(key).isNotNull()), [key], "service_min_pred", f"_{key}_med").drop("rows")
        for key in ("crew", "city"))
    out = rows.join(crew_med, "crew", "left").join(city_med, "city", "left")
    out = out.withColumns({
        "service_min": round_half_even_or(F.col("service_min")),
        "travel_min": round_half_even_or(F.col("travel_min")),
        "crew_median_pred": round_half_even_or(F.col("_crew_med")),
        "city_median_pred": round_half_even_or(F.col("_city_med")),
    })
    return out.select(*SCORED_COLUMNS)


SCORED_FLOATS = ["work_min", "service_min_pred", "response_min_pred", "ideal_min_pred",
                 "travel_min_pred"]


def write_scored(m: ModelRun, scored: DataFrame) -> DataFrame:
    """Write the scored table as ';' CSV (BOM, two-decimal floats) and as Parquet."""
    stored = m.write_table(scored, "scored_orders")
    write_csv(stored, f"{m.run.out_dir}/scored_orders_csv", header=SCORED_EXPORT_NAMES,
              two_decimals=SCORED_FLOATS)
    return stored


def travel_preview(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """The first scored rows (by request time, crew, order) with actual and predicted travel.

    A quick look at the travel model's output; the limit is the point of it.
    """
    m = _model_run(spark, data_dir)
    scored = score_orders(m)
    return (scored.orderBy(F.col("requested_at").asc_nulls_last(), F.col("crew").asc_nulls_last(),
                           F.col("order_no").asc_nulls_last(), F.col("travel_min_pred"))
            .select("crew", "order_no", "requested_at", "travel_min", "travel_min_pred")
            .limit(rows))


def scored_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trimmed work orders scored by all models: the 38-column table, written."""
    m = _model_run(spark, data_dir)
    return write_scored(m, score_orders(m))


class RefreshFailed(RuntimeError):
    """A stage of the full refresh failed; the message names the stage."""


def full_refresh(spark: SparkSession, data_dir: str, refit: bool = False) -> DataFrame:
    """Raw feeds and lookup sheet to the scored table in one job, stage by stage.

    Runs the lookup lists, both enriched feeds, the unified table, the
    training features, the five model fits and the scored table, each
    replacing its earlier output.  The first failing stage stops the run with
    RefreshFailed naming it.  Every stage overwrites its own output and all
    sampling is seeded by row values, so a rerun after a stop gives the same
    tables.  ``refit`` forces new fits even when this process already fitted
    the models on unchanged inputs.
    """
    run = WorkOrderRun(spark, data_dir)
    m = ModelRun(run, refit=refit)
    result = {}

    def lookups():
        run.dims.write.mode("overwrite").partitionBy("dimension").parquet(
            f"{run.out_dir}/lookup_dimensions")

    def unified():
        result["unified"] = run.unified_from_written()
        run.release()

    stages = [
        ("lookup_dimensions", lookups),
        ("commercial_enrich", lambda: run.write_enriched(COMMERCIAL)),
        ("emergency_enrich", lambda: run.write_enriched(EMERGENCY)),
        ("unified_orders", unified),
        ("training_features", lambda: run.features.count()),
        ("model_fits", m.fit_all),
        ("model_duration", lambda: m.save("duration", m.duration())),
        ("model_outcome", lambda: m.save("outcome", m.outcome())),
        ("model_response", lambda: m.save("response", m.response())),
        ("model_ideal_time", lambda: m.save("ideal_time", m.ideal_time())),
        ("grid_search_travel", lambda: m.save("travel", m.tuned()[1])),
        ("scored_orders", lambda: result.setdefault("scored", write_scored(m, score_orders(m)))),
    ]
    for name, step in stages:
        try:
            step()
        except Exception as err:
            raise RefreshFailed(f"full refresh stopped: stage {name} failed: {err}") from err
    return result["scored"]
