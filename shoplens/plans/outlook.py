"""Jobs that look ahead: units to restock, and shoppers likely to buy. Each records how well it did."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import outlook
from shoplens.operators.runs import run_rows
from shoplens.plans.common import SILVER_CTE, scoped_name, silver_from_source, store
from shoplens.plans.modeling import model_path, now, record_runs

DEMAND_EXPERIMENT = "/shared/demand_forecast"
PROPENSITY_EXPERIMENT = "/shared/purchase_propensity"
PROPENSITY_MODEL = "purchase_propensity"


def forecast_demand(spark: SparkSession, root: str, horizon: int = 7) -> DataFrame:
    """Units of every product ever sold that will sell on each of the next ``horizon`` days.

    The same forecast, made from the days before the last ``horizon`` ones, is compared with
    what was sold since; its error is recorded as a run.
    """
    s = store(spark)
    table = scoped_name("daily_units", root)
    s.replace(outlook.daily_units(silver_from_source(spark, root)), table)
    units = s.read(table)
    first, last = units.agg(F.min("event_date"), F.max("event_date")).first()
    if last is not None and (last - first).days >= horizon:
        started, before = now(), last - dt.timedelta(days=horizon)
        error = outlook.forecast_error(
            outlook.forecast_units(units, first, before, horizon), units.where(F.col("event_date") > F.lit(before))
        )
        params = {"model": F.lit("WeekdayMean"), "weeks": F.lit(outlook.WEEKS), "horizon": F.lit(horizon)}
        metrics = {"mae": F.col("mae"), "wape": F.col("wape")}
        record_runs(spark, root, run_rows(error, DEMAND_EXPERIMENT, F.lit("WeekdayMean"), params, metrics, None, started))
    return outlook.forecast_units(units, first, last, horizon)


def purchase_propensity(
    spark: SparkSession, root: str, horizon: dt.timedelta = dt.timedelta(days=7), cutoff: dt.datetime | None = None
) -> DataFrame:
    """How likely each shopper is to buy within ``horizon`` after ``cutoff``, and whether they did.

    By default the cutoff is that long before the latest event. The model is learnt from the same
    question asked one ``horizon`` earlier, so it sees no event after the cutoff. It is saved, and
    its quality recorded as a run. Where nobody or everybody bought then, there is nothing to
    tell shoppers apart by: all get the smoothed share of buyers and no model is saved.
    """
    s = store(spark)
    table = scoped_name("shopper_moments", root)
    timed = silver_from_source(spark, root).where("event_time is not null")
    s.replace(timed.select("user_id", "event_type", F.unix_micros("event_time").alias("moment")), table)
    events, length = s.read(table), horizon // dt.timedelta(microseconds=1)
    chosen = F.max("moment") - length if cutoff is None else F.max(F.unix_micros(F.lit(cutoff)))
    at = events.agg(chosen).first()[0] or 0  # without events any time will do
    past, asked = (outlook.buying_habits(events, when, length) for when in (at - length, at))

    started = now()
    users, buyers = past.agg(F.count("*"), F.count_if("bought")).first()
    if not 0 < buyers < users:
        share = F.lit((buyers + 0.5) / (users + 1))
        return asked.select("user_id", share.alias("score"), "bought")
    features = [c for c in past.columns if c not in ("user_id", "bought")]
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="features"),
        LogisticRegression(labelCol="label", regParam=0.001),
    ])
    fitted = pipeline.fit(past.withColumn("label", F.col("bought").cast("double")))
    path = model_path(spark, root, PROPENSITY_MODEL)
    fitted.save(path)
    scored = PipelineModel.load(path).transform(asked)
    scores = scoped_name("purchase_propensity", root)
    s.replace(scored.select("user_id", vector_to_array("probability")[1].alias("score"), "bought"), scores)
    result = s.read(scores)

    label = F.col("bought").cast("double")
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(result.withColumn("label", label))
    quality = result.agg(F.avg("score").alias("mean_score"), F.avg(label).alias("share_bought"))
    params = {"model": F.lit("LogisticRegression"), "horizon_days": F.lit(horizon / dt.timedelta(days=1)), "cutoff_micros": F.lit(at)}
    metrics = {"auc": F.lit(auc), "mean_score": F.col("mean_score"), "share_bought": F.col("share_bought")}
    record_runs(
        spark, root, run_rows(quality, PROPENSITY_EXPERIMENT, F.lit("LogisticRegression"), params, metrics, F.lit(path), started)
    )
    return result


# Reference SQL (DuckDB)
FORECAST_DEMAND_SQL = f"""
WITH {SILVER_CTE},
timed AS (SELECT product_id, event_type, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day
          FROM silver WHERE event_time IS NOT NULL),
span AS (SELECT min(day) AS first, max(day) AS last FROM timed),
sold AS (SELECT product_id, day FROM timed WHERE event_type = 'purchase'),
recent AS (SELECT product_id, day FROM sold, span WHERE day > last - 28),
totals AS (SELECT p.product_id, count(r.day) AS total
           FROM (SELECT DISTINCT product_id FROM sold) p LEFT JOIN recent r USING (product_id) GROUP BY ALL),
dates AS (SELECT CAST(last + CAST(i AS INT) AS DATE) AS day FROM span, range(1, 8) t(i)),
asked AS (SELECT d.day, (SELECT count(*) FROM span, range(1, 5) t(w)
                         WHERE d.day - CAST(7 * w AS INT) >= first) AS weeks FROM dates d)
SELECT t.product_id, a.day AS forecast_date,
       CASE WHEN total < 4 THEN total / least(28, (SELECT last - first + 1 FROM span))
            ELSE (SELECT count(*) FROM recent r WHERE r.product_id = t.product_id AND (a.day - r.day) % 7 = 0)
                 / greatest(1, weeks) END AS forecast_units
FROM totals t, asked a"""
