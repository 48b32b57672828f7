"""Streaming aggregates per store and day, updated when corrections arrive."""

import posixpath
from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, sqrt
from pyspark.sql.streaming import DataStreamWriter

from shelfcast.config import DEFAULT_RULES, DEFAULT_SPLITS, CleaningRules, Splits
from shelfcast.operators.baseline import baseline_of, series_totals
from shelfcast.operators.deliveries import build_day_key_filter
from shelfcast.operators.features import filter_training_sales
from shelfcast.schema import SERIES_KEY
from shelfcast.sources.batch_log import KeyedLog
from shelfcast.sources.tables import read_or_compute
from shelfcast.streaming.job import StreamingJob
from shelfcast.streaming.sales import LatestDeliveries
from shelfcast.streaming.trends import trends_at_first_start

STORE_DAY = ["store", "sale_date"]

_METHODS = ("baseline", "trend")


class DailySummarySink(StreamingJob):
    """Tracks the latest deliveries and re-aggregates the store-days affected by each batch."""

    def __init__(
        self, spark: SparkSession, root: str, rules: CleaningRules = DEFAULT_RULES
    ) -> None:
        super().__init__(spark, root, rules)
        self._latest = LatestDeliveries(spark, root, rules)
        schema = self.summarize(self._latest.result()).schema
        self._summary = KeyedLog(spark, self.path("summary"), schema, STORE_DAY)

    @abstractmethod
    def summarize(self, latest_df: DataFrame) -> DataFrame:
        """Aggregate the latest deliveries by `STORE_DAY`.

        A correction must never remove a group, because the summary supports upserts but not deletes.
        """

    def writer(self, source_df: DataFrame) -> DataStreamWriter:
        return source_df.writeStream.foreachBatch(self.process)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        keys_df = self._latest.process(batch_df, batch_id).select(STORE_DAY)
        self._summary.update(
            batch_id,
            lambda: self.summarize(
                self._latest.log.read(build_day_key_filter(keys_df))
            ),
        )

    def result(self) -> DataFrame:
        return self._summary.read()


class DailyStoreUnits(DailySummarySink):
    """Maintains running totals of products reported and units sold per store and sale date."""

    def summarize(self, latest_df: DataFrame) -> DataFrame:
        return latest_df.groupBy(STORE_DAY).agg(
            count("*").alias("n_products"), F.sum("units").alias("total_units")
        )


class DailyForecastErrors(DailySummarySink):
    """Tracks daily errors of the baseline and frozen 28-row moving average after the test period.

    Both forecasts are computed from `sales` on the first run and persisted; deliveries supply only
    the actuals.
    """

    def __init__(
        self,
        sales: DataFrame,
        root: str,
        splits: Splits = DEFAULT_SPLITS,
        rules: CleaningRules = DEFAULT_RULES,
    ) -> None:
        spark = sales.sparkSession
        path = posixpath.join(root, "baseline")
        totals_df = read_or_compute(
            spark, path, lambda: series_totals(filter_training_sales(sales, splits))
        )
        self._baseline = baseline_of(totals_df)
        self._trends = trends_at_first_start(sales, root)
        self._last_known_day = splits.test.last
        super().__init__(spark, root, rules)

    def summarize(self, latest_df: DataFrame) -> DataFrame:
        errors = {
            method: F.abs(col(f"{method}_units") - col("units")) for method in _METHODS
        }
        return (
            self._baseline.predict(
                latest_df.filter(col("sale_date") > self._last_known_day)
            )
            .join(self._trends, SERIES_KEY, "left")
            .withColumn("trend_units", coalesce("ma_28", "baseline_units"))
            .groupBy(STORE_DAY)
            .agg(
                count("units").alias("n_rows"),
                *[
                    F.sum(err).alias(f"{method}_absolute")
                    for method, err in errors.items()
                ],
                *[
                    F.sum(err * err).alias(f"{method}_squared")
                    for method, err in errors.items()
                ],
            )
        )

    def result(self) -> DataFrame:
        n_rows, metrics = F.sum("n_rows"), []
        for method in _METHODS:
            metrics.append(
                (F.sum(f"{method}_absolute") / n_rows).alias(f"{method}_mae")
            )
            metrics.append(
                sqrt(F.sum(f"{method}_squared") / n_rows).alias(f"{method}_rmse")
            )
        scored_df = super().result().filter(col("n_rows") > 0)
        return scored_df.groupBy("sale_date").agg(n_rows.alias("n_rows"), *metrics)
