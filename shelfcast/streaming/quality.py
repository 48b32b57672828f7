"""Streaming job that reports hourly data quality metrics for incoming deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, datediff, isnull
from pyspark.sql.streaming import DataStreamWriter

from shelfcast.config import DEFAULT_RULES, CleaningRules
from shelfcast.functions.dates import utc_date, utc_hour
from shelfcast.operators.cleaning import has_day_key, parse_fields
from shelfcast.sources.folders import Folder
from shelfcast.sources.tables import overwrite_parquet
from shelfcast.streaming.job import StreamingJob


def hourly_quality(
    feed_df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count data quality issues in a raw batch or streaming feed per UTC hour of arrival.

    End-of-day sales are due by the day after the sale; anything later counts as late.
    """
    return (
        parse_fields(feed_df, rules)
        .groupBy(utc_hour("received_at").alias("hour_start"))
        .agg(
            count("*").alias("n_deliveries"),
            count_if(~has_day_key()).alias("n_bad_key"),
            count_if(datediff(utc_date("received_at"), "sale_date") > 1).alias(
                "n_late"
            ),
            *[
                count_if(isnull(name)).alias(f"null_{name}")
                for name in ("price", "stock", "temperature", "promo")
            ],
            count_if(col("units") < 0).alias("negative_units"),
        )
    )


class FeedQuality(StreamingJob):
    """Maintains the `hourly_quality` report. State is one row per hour, so it is never evicted."""

    def writer(self, source_df: DataFrame) -> DataStreamWriter:
        report_df = hourly_quality(source_df, self.rules)
        return report_df.writeStream.outputMode("complete").foreachBatch(self.process)

    def process(self, report_df: DataFrame, _batch_id: int) -> None:
        overwrite_parquet(report_df, self.path("report"))

    def result(self) -> DataFrame:
        if Folder(self.spark, self.path("report")).exists():
            return self.spark.read.parquet(self.path("report"))
        return hourly_quality(self.spark.createDataFrame([], self.source_schema))
