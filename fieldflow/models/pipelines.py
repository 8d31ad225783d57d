"""Pipeline builders: preprocessing and boosted trees saved together."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, SQLTransformer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldflow.models.lockstep import BoostedTrees, Fit, grow_together
from fieldflow.schemas import BASE_FEATURES

SEED = 42


@dataclass(frozen=True)
class BoostSettings:
    trees: int = 100
    learning_rate: float = 0.1
    depth: int = 3
    subsample: float = 1.0
    seed: int = SEED
    # Deep trees on dummies can isolate single outlying rows; a floor on leaf
    # size keeps them from memorising those.
    min_leaf_rows: int = 1


@dataclass(frozen=True)
class RegressionSpec:
    """A regression model: numeric features, label, prediction name, preprocessing."""

    name: str
    features: tuple
    label: str
    prediction: str
    settings: BoostSettings
    impute_mean: bool = True
    null_as: float | None = None
    extra: dict = field(default_factory=dict)


def _cast_stage(columns, null_as: float | None, prefix: str) -> SQLTransformer:
    exprs = []
    for c in columns:
        e = f"CAST(`{c}` AS DOUBLE)"
        if null_as is not None:
            e = f"coalesce({e}, CAST({null_as} AS DOUBLE))"
        exprs.append(f"{e} AS `{prefix}{c}`")
    return SQLTransformer(statement=f"SELECT *, {', '.join(exprs)} FROM __THIS__")


def numeric_inputs(spec: RegressionSpec) -> tuple[list, list[str]]:
    """Stages that cast to double and fill nulls, and the columns they end in."""
    p = f"_m_{spec.name}_"
    stages = [_cast_stage(spec.features, spec.null_as, p)]
    cols = [f"{p}{c}" for c in spec.features]
    if spec.impute_mean:
        imputed = [f"{c}_i" for c in cols]
        stages.append(Imputer(strategy="mean", inputCols=cols, outputCols=imputed))
        cols = imputed
    return stages, cols


def with_label(df: DataFrame, spec: RegressionSpec) -> DataFrame:
    return df.withColumn(f"_m_label_{spec.name}", F.col(spec.label).cast("double"))


def _with_trees(stages: list, rows: DataFrame, inputs: list[str], label: str, output: str,
                settings: BoostSettings, categories: dict[str, int] | None = None,
                logistic: bool = False) -> PipelineModel:
    """``stages``, fitted to the rows with a label, and the trees grown on what they put out."""
    rows = rows.where(F.col(label).isNotNull())
    prepared = Pipeline(stages=stages).fit(rows)
    data = prepared.transform(rows).select(*inputs, label, F.lit(0).alias("fold")).persist(
        StorageLevel.MEMORY_AND_DISK)
    fit = Fit(settings.learning_rate, settings.depth, settings.subsample, logistic=logistic)
    edges, grown, starts, _ = grow_together(
        data, inputs, label, "fold", [fit], settings.trees, [], settings.min_leaf_rows, settings.seed,
        categories=categories)
    data.unpersist()
    trees = BoostedTrees.of(0, settings.trees, edges, grown, starts, inputs, output,
                            categories=list(categories or []), logistic=logistic)
    return PipelineModel(stages=[*prepared.stages, trees])


def fit_regression(spec: RegressionSpec, train: DataFrame) -> PipelineModel:
    """Fit on rows with a label; the pipeline holds the filling of nulls and the trees.

    Trees split at values, so the features need no common scale.
    """
    stages, inputs = numeric_inputs(spec)
    return _with_trees(stages, with_label(train, spec), inputs, f"_m_label_{spec.name}", spec.prediction,
                       spec.settings)


def predict(model: PipelineModel, df: DataFrame, prediction: str) -> DataFrame:
    """Input columns plus ``prediction``; pipeline working columns are dropped."""
    return model.transform(df).select(*df.columns, prediction)


DURATION = RegressionSpec(
    name="duration", features=tuple(BASE_FEATURES) + ("future_quarter",), label="service_min",
    prediction="service_min_pred", settings=BoostSettings(100, 0.1, 3))

RESPONSE = RegressionSpec(
    name="response", features=tuple(BASE_FEATURES), label="response_min",
    prediction="response_min_pred", settings=BoostSettings(100, 0.1, 3),
    impute_mean=False, null_as=0.0)

TRAVEL_FEATURES = (
    "travel_end_weekday", "travel_end_month", "travel_start_weekday", "travel_start_month",
    "request_weekday", "request_month", *BASE_FEATURES, "crew_id", "response_min",
    "request_month_again",
)

TRAVEL = RegressionSpec(
    name="travel", features=TRAVEL_FEATURES, label="travel_min", prediction="travel_min_pred",
    settings=BoostSettings(100, 0.3, 6, min_leaf_rows=20))


def add_travel_inputs(df: DataFrame) -> DataFrame:
    """The travel model's 17th input: a second copy of the request month."""
    return df.withColumn("request_month_again", F.col("request_month"))


# Outcome classifier: base features with nulls read as -1.
OUTCOME_SETTINGS = BoostSettings(100, 0.2, 6)


def fit_outcome(train: DataFrame, settings: BoostSettings = OUTCOME_SETTINGS,
                features: Sequence[str] = BASE_FEATURES) -> PipelineModel:
    """Classifier of ``outcome_id`` 0 or 1: adds ``outcome_chance``, that of 1, and ``outcome_pred``."""
    p = "_m_outcome_"
    rows = train.withColumn("_m_label_outcome", F.col("outcome_id").cast("double"))
    model = _with_trees([_cast_stage(features, -1.0, p)], rows, [f"{p}{c}" for c in features],
                        "_m_label_outcome", "outcome_chance", settings, logistic=True)
    likelier = SQLTransformer(statement="SELECT *, CASE WHEN outcome_chance < 0.5 THEN 0D ELSE 1D END "
                                        "AS outcome_pred FROM __THIS__")
    return PipelineModel(stages=[*model.stages, likelier])


IDEAL_CATEGORIES = ("order_type", "city", "crew")
IDEAL_NUMERIC = ("request_weekday", "request_month", "city_code")
IDEAL_SETTINGS = BoostSettings(100, 0.3, 6, min_leaf_rows=100)


def fit_ideal_time(train: DataFrame, all_rows: DataFrame,
                   settings: BoostSettings = IDEAL_SETTINGS) -> PipelineModel:
    """Dummy-coded type, city and crew plus request calendar and city code, to service minutes.

    Dummies follow the sorted training levels with the first level dropped; a
    null, the first level or an unseen level gives all zeros.  Each set of
    dummies stays one column, the place of its 1, with the last for all zeros:
    a split by one of them asks for one place.  The city code is
    the city's rank among all rows' cities (-1 for null).  Every stage ends up
    in one PipelineModel, so scoring needs nothing else.
    """
    p = "_m_ideal_"
    indexers = [StringIndexer(inputCol=c, outputCol=f"{p}{c}_idx", stringOrderType="alphabetAsc",
                              handleInvalid="keep") for c in IDEAL_CATEGORIES]
    idx_model = Pipeline(stages=indexers).fit(train)
    city_code = StringIndexer(inputCol="city", outputCol=f"{p}city_rank",
                              stringOrderType="alphabetAsc", handleInvalid="keep").fit(
        all_rows.where(F.col("city").isNotNull()))
    # Move the first level and unknowns to the last index.
    remap, categories = [], {}
    for model, c in zip(idx_model.stages, IDEAL_CATEGORIES):
        n = len(model.labels)
        categories[f"{p}{c}_code"] = max(n, 1)
        remap.append(f"CASE WHEN `{p}{c}_idx` = 0 OR `{p}{c}_idx` >= {n} THEN {max(n - 1, 0)}D "
                     f"ELSE `{p}{c}_idx` - 1 END AS `{p}{c}_code`")
    n_cities = len(city_code.labels)
    numeric = [
        f"coalesce(CAST(request_weekday AS DOUBLE), -1D) AS `{p}request_weekday_num`",
        f"coalesce(CAST(request_month AS DOUBLE), -1D) AS `{p}request_month_num`",
        f"CASE WHEN city IS NULL OR `{p}city_rank` >= {n_cities} THEN -1D "
        f"ELSE `{p}city_rank` END AS `{p}city_code_num`",
    ]
    sql = SQLTransformer(statement=f"SELECT *, {', '.join(remap + numeric)} FROM __THIS__")
    spec = RegressionSpec(name="ideal", features=(), label="service_min", prediction="ideal_min",
                          settings=settings)
    return _with_trees([*idx_model.stages, city_code, sql], with_label(train, spec),
                       [*categories, *(f"{p}{c}_num" for c in IDEAL_NUMERIC)], f"_m_label_{spec.name}",
                       spec.prediction, settings, categories)
