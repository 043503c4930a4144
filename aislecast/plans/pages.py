"""Web page traffic jobs. The visit arrays have no dates, so ``origin`` is the day after their last element."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislecast.features import pages
from aislecast.functions import metrics
from aislecast.functions.scalar import clip_non_negative
from aislecast.models import sequence
from aislecast.models.descent import Schedule
from aislecast.operators.encoding import Codebook
from aislecast.operators.ranking import with_position
from aislecast.sources.files import materialize
from aislecast.sources.tables import Tables
from aislecast.sources.workspace import Workspace
from aislecast.timeline import FORECAST_START


def page_series_prepare(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each page's encoded key, visits and missing-value masks, with and without a forward-filled tail.

    Pages with a malformed key are dropped. The lookup table from ``page_id`` to key is also exported.
    """
    out = Workspace(spark, output_dir)
    valid_df = pages.with_key_parts(Tables(spark, data_dir).read("page_visits")).dropna(
        subset=["site"]
    )
    page_ids = with_position(
        valid_df.select("page_key"), ["page_key"]
    ).withColumnRenamed("position", "page_id")
    visits = F.col("visits")
    forward_filled = F.col("patched")
    encoded_df = (
        Codebook(valid_df, pages.KEY_PARTS)
        .encode(valid_df)
        .join(page_ids, "page_key", "left")
    )
    series = encoded_df.withColumn("patched", pages.forward_fill_tail(visits)).select(
        "page_key",
        "page_id",
        "page_name",
        *[f"{part}_code" for part in pages.KEY_PARTS],
        pages.fill_missing_with_zero(visits).alias("visits_filled"),
        pages.missing(visits).alias("missing"),
        pages.fill_missing_with_zero(forward_filled).alias("tail_filled"),
        pages.missing(forward_filled).alias("tail_missing"),
    )
    stored_df = out.store("page_series", series)
    out.export("page_ids", stored_df.select("page_id", "page_key"))
    return stored_df


def page_traffic_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    days: int = 64,
    seed: int = 0,
    passes: int | None = None,
    origin: date = FORECAST_START,
) -> DataFrame:
    """Forecast every page's daily visits with a single neural network trained on all pages.

    The loss is the absolute error of log visits, which approximates the SMAPE that the job reports
    for the last ``days`` days of the history; those predictions are stored as ``backtest``. Training runs
    until the error stops improving, or for at most ``passes``. Pages with no observations are forecast as 0.
    """
    out = Workspace(spark, output_dir)
    out.insist_on("page_origin", origin)
    inputs, categories = pages.build_network_inputs(
        Tables(spark, data_dir).read("page_visits")
    )
    series = materialize(inputs)
    layout = sequence.Layout(days, (7, 91, 182, 365), categories)
    model = sequence.fit(
        series,
        layout,
        Schedule(max_passes=passes, epochs=8, absolute_error=True, seed=seed),
    )
    visits = F.when(F.col("seen"), clip_non_negative(F.expm1("pred_log"))).otherwise(
        0.0
    )

    def predict_daily(holdout_days: int) -> DataFrame:
        input_length = F.greatest(F.size("history") - holdout_days, F.lit(0))
        input_df = series.withColumns(
            {
                "seen": F.exists(F.slice("history", 1, input_length), F.isnotnull),
                "later": F.slice("history", input_length + 1, days),
            }
        )
        return model.predict(input_df, holdout_days).select(
            "*", F.posexplode("prediction").alias("day", "pred_log")
        )

    eval_columns = visits.alias("visits"), F.expm1(F.get("later", "day")).alias(
        "actual"
    )
    backtest = out.store(
        "backtest", predict_daily(days).select("page_key", "day", *eval_columns)
    )
    error = metrics.smape(
        F.bround("visits"), F.col("actual"), F.isnotnull("actual")
    ).alias("smape")
    out.report(
        "holdout",
        {**backtest.agg(error).first().asDict(), "loss_by_pass": model.losses},
    )
    visit_date = F.date_add(F.lit(origin), "day").alias("visit_date")
    return out.store(
        "page_forecast",
        predict_daily(0).select("page_key", visit_date, visits.alias("visits")),
    )


def page_submission(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    origin: date = FORECAST_START,
) -> DataFrame:
    """Look up the forecast for every row of ``page_requests``, reusing the stored forecast if there is one."""
    out = Workspace(spark, output_dir)
    out.insist_on("page_origin", origin)
    if (forecast := out.load("page_forecast")) is None:
        forecast = page_traffic_forecast(spark, data_dir, out.root, origin=origin)
    return answer_page_requests(
        forecast, Tables(spark, data_dir).read("page_requests"), out
    )


def answer_page_requests(
    forecast: DataFrame, requests: DataFrame, out: Workspace
) -> DataFrame:
    """Join each request to its forecast, rounded to whole visits, and export the results ordered by request ID.

    ``forecast`` has ``page_key``, ``visit_date`` and ``visits``. A request has a ``request_id`` and a
    ``request_key`` of the form ``<page_key>_<yyyy-MM-dd>``. Rounding is half-to-even. A request that is
    malformed or has no matching forecast gets null visits.
    """
    daily_df = forecast.select(
        "page_key", "visit_date", F.bround("visits").try_cast("bigint").alias("visits")
    )
    key = F.col("request_key")
    date_length = len("yyyy-MM-dd")
    key = F.when(key.rlike(r"_[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), key)
    parsed_df = requests.select(
        "request_id",
        F.left(key, F.length(key) - date_length - 1).alias("page_key"),
        F.right(key, F.lit(date_length)).try_cast("date").alias("visit_date"),
    )
    joined_df = parsed_df.join(daily_df, ["page_key", "visit_date"], "left").select(
        *parsed_df.columns, "visits"
    )
    stored_df = out.store("page_answers", joined_df)
    out.export(
        "page_answers", stored_df.select("request_id", "visits").orderBy("request_id")
    )
    return stored_df


def explode_forecast_by_date(
    forecast: DataFrame, origin: date = FORECAST_START
) -> DataFrame:
    """Explode a forecast's ``visits`` arrays, which start on ``origin``, into one row per page and day."""
    daily_df = forecast.select(
        "page_key", F.posexplode("visits").alias("day", "visits")
    )
    return daily_df.select(
        "page_key", F.date_add(F.lit(origin), "day").alias("visit_date"), "visits"
    )
