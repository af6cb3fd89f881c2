"""Model jobs: price and revenue regressions, saved models and tracked runs.

Fitting uses MLlib: statistics are aggregated on the executors and only the
small normal equations or split candidates reach the driver. Splits come
from a seeded per-row hash (see ``functions.hashing``), so the train and test
rows do not change with partitioning. Metrics are computed as DataFrame
aggregates and recorded as rows of the tracked runs table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    DecisionTreeRegressor,
    LinearRegression,
    LinearRegressionModel,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import is_weekend, utc_day_of_week, utc_hour
from shoplens.functions.hashing import split_label
from shoplens.operators.layers import daily_sales
from shoplens.operators.runs import best_run, run_leaderboard as _leaderboard, run_rows
from shoplens.plans.common import gold_from_source, scoped_name, silver_from_source, store
from shoplens.schema import EVENT_COLUMNS
from shoplens.sources.tables import read_source

SEED = 42
SPLIT_WEIGHTS = (0.8, 0.2)
REVENUE_EXPERIMENT = "/shared/revenue_model_comparison"
PRICE_EXPERIMENT = "/shared/price_model"
WEEKEND_EXPERIMENT = "/shared/weekend_feature_comparison"


# -- inputs ----------------------------------------------------------------------
def with_split(df: DataFrame, columns: Sequence[str], seed: int = SEED) -> DataFrame:
    """Add ``split`` ('train' / 'test') from a seeded draw over ``columns``."""
    return df.withColumn("split", split_label(seed, SPLIT_WEIGHTS, ("train", "test"), *columns))


def price_rows(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows with a price and a time: price, hour, day_of_week, weekend flag, split."""
    silver = with_split(silver_from_source(spark, root), EVENT_COLUMNS)
    complete = silver.filter(F.col("price").isNotNull() & F.col("event_time").isNotNull())
    return complete.select(
        "price",
        utc_hour("event_time").alias("hour"),
        utc_day_of_week("event_time").alias("day_of_week"),
        is_weekend("event_time").cast("int").alias("is_weekend"),
        "split",
    )


def revenue_rows(spark: SparkSession, root: str) -> DataFrame:
    """Gold rows with both totals: total_events, total_revenue, split."""
    gold = daily_sales(silver_from_source(spark, root))
    split = with_split(gold, ["event_date", "event_type", "total_events", "total_revenue"])
    return split.filter(
        F.col("total_events").isNotNull() & F.col("total_revenue").isNotNull()
    ).select("total_events", "total_revenue", "split")


def _stored_price_rows(spark: SparkSession, root: str) -> DataFrame:
    """Price rows written once, so fitting and scoring do not rebuild silver."""
    s = store(spark)
    table = scoped_name("price_feature_rows", root)
    s.replace(price_rows(spark, root), table)
    return s.read(table)


# -- evaluation helpers --------------------------------------------------------------
def rmse_of(scored: DataFrame, label: str, prediction: str = "prediction") -> Column:
    return F.sqrt(F.avg((F.col(label) - F.col(prediction)) ** 2))


def _assembled(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(
        df.withColumns({c: F.col(c).cast("double") for c in features})
    )


def _count(df: DataFrame) -> Column:
    return df.select(F.count(F.lit(1))).scalar()


def model_path(spark: SparkSession, root: str, name: str) -> str:
    s = store(spark)
    return s.next_path(scoped_name(f"models_{name}", root))


def latest_model_path(spark: SparkSession, root: str, name: str) -> str | None:
    """Newest saved model folder (MLlib writes a metadata folder; its presence marks a save)."""
    s = store(spark)
    base = s.table_dir(scoped_name(f"models_{name}", root))
    saved = sorted(e for e in s.list_dir(base) if s.exists(f"{base}/{e}/metadata/_SUCCESS"))
    return f"{base}/{saved[-1]}" if saved else None


# -- tracked runs ------------------------------------------------------------------
RUNS_TABLE = "model_runs_tracked"


def runs_table(spark: SparkSession, root: str) -> str:
    """The tracked runs table for ``root``, seeded from its model_runs table."""
    s = store(spark)
    table = scoped_name(RUNS_TABLE, root)
    if not s.has(table):
        s.start_loads(read_source(spark, root, "model_runs"), table)
    return table


def record_runs(spark: SparkSession, root: str, rows: DataFrame) -> None:
    """Append run rows to the tracked runs table."""
    store(spark).append(rows, runs_table(spark, root))


def now() -> Column:
    """The time at which this is called, as a literal (not the time a query runs)."""
    return F.lit(dt.datetime.now(dt.timezone.utc))


# -- the jobs ---------------------------------------------------------------------------
def fit_linear(train: DataFrame, features: Sequence[str], label: str) -> LinearRegressionModel:
    """Ordinary least squares with intercept: normal equations, no regularisation."""
    lr = LinearRegression(
        featuresCol="features",
        labelCol=label,
        solver="normal",
        regParam=0.0,
        elasticNetParam=0.0,
        fitIntercept=True,
        standardization=False,
    )
    return lr.fit(_assembled(train, features))


def price_linear_regression(spark: SparkSession, root: str) -> DataFrame:
    """price ~ hour + day_of_week by least squares; coefficients and held-out RMSE."""
    rows = _stored_price_rows(spark, root)
    train = rows.filter(F.col("split") == "train")
    test = rows.filter(F.col("split") == "test")
    features = ["hour", "day_of_week"]
    started = now()
    model = fit_linear(train, features, "price")
    ended = now()
    path = model_path(spark, root, "price_linear_regression")
    model.write().overwrite().save(path)
    scored = model.transform(_assembled(test, features))
    coef = model.coefficients.toArray().tolist()
    result = scored.agg(rmse_of(scored, "price").alias("rmse")).select(
        F.lit(float(model.intercept)).alias("intercept"),
        F.lit(float(coef[0])).alias("coef_hour"),
        F.lit(float(coef[1])).alias("coef_day_of_week"),
        _count(train).alias("n_train"),
        _count(test).alias("n_test"),
        "rmse",
    )
    s = store(spark)
    out = scoped_name("price_linear_regression_result", root)
    s.replace(result, out)
    stored = s.read(out)
    record_runs(
        spark,
        root,
        run_rows(
            stored,
            PRICE_EXPERIMENT,
            F.lit("LinearRegression"),
            {"model": F.lit("LinearRegression"), "features": F.lit("hour, day_of_week")},
            {"rmse": F.col("rmse")},
            F.lit(path),
            started,
            ended,
        ),
    )
    return stored


#: Classes that load the saved revenue models.
REVENUE_MODELS = {
    "LinearRegression": LinearRegressionModel,
    "DecisionTree": DecisionTreeRegressionModel,
    "RandomForest": RandomForestRegressionModel,
}


def _revenue_estimators() -> dict:
    return {
        "LinearRegression": LinearRegression(
            featuresCol="features", labelCol="total_revenue", solver="normal",
            regParam=0.0, elasticNetParam=0.0, standardization=False,
        ),
        "DecisionTree": DecisionTreeRegressor(
            featuresCol="features", labelCol="total_revenue", maxDepth=5, seed=SEED
        ),
        "RandomForest": RandomForestRegressor(
            featuresCol="features", labelCol="total_revenue", numTrees=50, maxDepth=5, seed=SEED
        ),
    }


def _revenue_split(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    s = store(spark)
    table = scoped_name("revenue_training_rows", root)
    s.replace(revenue_rows(spark, root), table)
    rows = s.read(table)
    return rows.filter(F.col("split") == "train"), rows.filter(F.col("split") == "test")


def _compared_models(spark: SparkSession, root: str) -> DataFrame:
    """Fit, save, score and record each model; with its artifact and the times of its fit."""
    train, test = _revenue_split(spark, root)
    train_v = _assembled(train, ["total_events"])
    test_v = _assembled(test, ["total_events"])
    parts = []
    for name, estimator in _revenue_estimators().items():
        started = now()
        model = estimator.fit(train_v)
        ended = now()
        path = model_path(spark, root, f"revenue_{name}")
        model.write().overwrite().save(path)
        scored = model.transform(test_v)
        parts.append(
            scored.agg(rmse_of(scored, "total_revenue").alias("rmse")).select(
                F.lit(name).alias("model"),
                F.coalesce("rmse", F.lit(None).cast("double")).alias("rmse"),
                _count(train).alias("n_train"),
                _count(test).alias("n_test"),
                F.lit(path).alias("_artifact"),
                started.alias("_started"),
                ended.alias("_ended"),
            )
        )
    results = parts[0]
    for part in parts[1:]:
        results = results.unionByName(part)
    s = store(spark)
    out = scoped_name("revenue_model_comparison", root)
    s.replace(results, out)
    stored = s.read(out)
    record_runs(
        spark,
        root,
        run_rows(
            stored,
            REVENUE_EXPERIMENT,
            F.col("model"),
            {"model": F.col("model"), "features": F.lit("total_events")},
            {"rmse": F.col("rmse")},
            F.col("_artifact"),
            F.col("_started"),
            F.col("_ended"),
        ),
    )
    return stored


def revenue_model_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Linear, tree and forest models of daily revenue on one shared split."""
    return _compared_models(spark, root).select("model", "rmse", "n_train", "n_test")


def select_revenue_model(spark: SparkSession, root: str) -> DataFrame:
    """Train and record the revenue models, then score all daily sales with the best of them.

    The winner is read back from the runs table, among the runs of this call,
    and its model is loaded from where that run says it was saved.
    """
    saved = _compared_models(spark, root).select(F.col("_artifact").alias("artifact_uri"))
    runs = _runs(spark, root, recorded=True).join(saved, "artifact_uri", "left_semi")
    winner = best_run(runs, REVENUE_EXPERIMENT).first()
    path = runs.filter(F.col("run_id") == winner.run_id).first().artifact_uri
    model = REVENUE_MODELS[winner.model].load(path)
    gold = gold_from_source(spark, root)
    features = VectorAssembler(inputCols=["total_events"], outputCol="features")
    return model.transform(features.transform(gold)).select(
        *gold.columns, F.lit(winner.run_id).alias("run_id"), F.lit(winner.model).alias("model"), "prediction"
    )


def _score_held_out(spark: SparkSession, root: str, name: str) -> DataFrame:
    train, test = _revenue_split(spark, root)
    model = _revenue_estimators()[name].fit(_assembled(train, ["total_events"]))
    scored = model.transform(_assembled(test, ["total_events"]))
    return scored.select("total_events", "total_revenue", "prediction")


def revenue_decision_tree(spark: SparkSession, root: str) -> DataFrame:
    """Depth-5 regression tree of daily revenue on event count; held-out predictions."""
    return _score_held_out(spark, root, "DecisionTree")


def revenue_random_forest(spark: SparkSession, root: str) -> DataFrame:
    """50-tree random forest of daily revenue on event count; held-out predictions."""
    return _score_held_out(spark, root, "RandomForest")


def revenue_forest_saved_model(spark: SparkSession, root: str) -> DataFrame:
    """Assembler + forest as one saved pipeline; reloaded, it scores the test rows."""
    train, test = _revenue_split(spark, root)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=["total_events"], outputCol="features"),
            RandomForestRegressor(
                featuresCol="features", labelCol="total_revenue", numTrees=50, maxDepth=5, seed=SEED
            ),
        ]
    )
    started = now()
    fitted = pipeline.fit(train)
    ended = now()
    path = model_path(spark, root, "revenue_forest_pipeline")
    fitted.write().overwrite().save(path)
    reloaded = PipelineModel.load(path)
    scored = reloaded.transform(test).select("total_events", "total_revenue", "prediction")
    s = store(spark)
    out = scoped_name("revenue_forest_scores", root)
    s.replace(scored, out)
    stored = s.read(out)
    summary = stored.agg(rmse_of(stored, "total_revenue").alias("rmse"))
    record_runs(
        spark,
        root,
        run_rows(
            summary,
            REVENUE_EXPERIMENT,
            F.lit("RandomForestPipeline"),
            {"model": F.lit("RandomForestPipeline"), "features": F.lit("total_events"),
             "numTrees": F.lit("50"), "maxDepth": F.lit("5")},
            {"rmse": F.col("rmse")},
            F.lit(path),
            started,
            ended,
        ),
    )
    return stored


def weekend_feature_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Held-out RMSE of the linear price model with and without the weekend flag."""
    s = store(spark)
    rows = _stored_price_rows(spark, root)
    train = rows.filter(F.col("split") == "train")
    test = rows.filter(F.col("split") == "test")
    parts = []
    for features in (["hour", "day_of_week"], ["hour", "day_of_week", "is_weekend"]):
        started = now()
        model = fit_linear(train, features, "price")
        ended = now()
        scored = model.transform(_assembled(test, features))
        parts.append(
            scored.agg(rmse_of(scored, "price").alias("rmse")).select(
                F.lit(", ".join(features)).alias("features"),
                "rmse",
                started.alias("_started"),
                ended.alias("_ended"),
            )
        )
    results = parts[0].unionByName(parts[1])
    out = scoped_name("weekend_feature_comparison", root)
    s.replace(results, out)
    stored = s.read(out)
    record_runs(
        spark,
        root,
        run_rows(
            stored,
            WEEKEND_EXPERIMENT,
            F.col("features"),
            {"model": F.lit("LinearRegression"), "features": F.col("features")},
            {"rmse": F.col("rmse")},
            None,
            F.col("_started"),
            F.col("_ended"),
        ),
    )
    return stored.select("features", "rmse")


def score_with_saved_model(spark: SparkSession, root: str) -> DataFrame:
    """Score every timed silver row with the saved price model (fitted if missing)."""
    path = latest_model_path(spark, root, "price_linear_regression")
    if path is None:
        price_linear_regression(spark, root)
        path = latest_model_path(spark, root, "price_linear_regression")
    model = LinearRegressionModel.load(path)
    silver = silver_from_source(spark, root).filter(F.col("event_time").isNotNull())
    rows = silver.select(
        "user_id",
        "event_time",
        "product_id",
        utc_hour("event_time").alias("hour"),
        utc_day_of_week("event_time").alias("day_of_week"),
    )
    scored = model.transform(_assembled(rows, ["hour", "day_of_week"]))
    return scored.select(
        "user_id",
        "event_time",
        "product_id",
        F.col("hour").cast("int").alias("hour"),
        F.col("day_of_week").cast("int").alias("day_of_week"),
        "prediction",
    )


def record_model_runs(spark: SparkSession, root: str) -> DataFrame:
    """The runs table after appending one run per revenue model comparison row.

    Starts from the given model_runs table, so a run of this job yields the old
    rows unchanged plus exactly the new runs.
    """
    s = store(spark)
    table = scoped_name("model_runs_recorded", root)
    s.start_loads(read_source(spark, root, "model_runs"), table)
    results = _compared_models(spark, root)
    new_runs = run_rows(
        results,
        REVENUE_EXPERIMENT,
        F.col("model"),
        {"model": F.col("model"), "features": F.lit("total_events")},
        {"rmse": F.col("rmse")},
        F.col("_artifact"),
        F.col("_started"),
        F.col("_ended"),
    )
    s.append(new_runs, table)
    return s.read(table)


def _runs(spark: SparkSession, root: str, recorded: bool) -> DataFrame:
    if recorded:
        return store(spark).read(runs_table(spark, root))
    return read_source(spark, root, "model_runs")


def run_leaderboard(
    spark: SparkSession, root: str, experiment: str = REVENUE_EXPERIMENT, recorded: bool = False
) -> DataFrame:
    """Runs of one experiment with rmse and model, best first.

    With ``recorded``, the runs that this library's model jobs have recorded count too.
    """
    return _leaderboard(_runs(spark, root, recorded), experiment)


def best_model(
    spark: SparkSession, root: str, experiment: str = REVENUE_EXPERIMENT, recorded: bool = False
) -> DataFrame:
    """The run with the lowest rmse in an experiment (runs without one last)."""
    return best_run(_runs(spark, root, recorded), experiment)
