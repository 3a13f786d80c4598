"""Stream the change feed into the stores that the export reads."""

from pyspark.sql import DataFrame

from shelfmetrics.plans.settings import ExportSettings, SettingsError
from shelfmetrics.streaming.mirror import Mirror
from shelfmetrics.streaming.usage import StoredUsage


def stream_change_feed(
    settings: ExportSettings, feed_df: DataFrame, trigger_interval: str | None = None
) -> None:
    """Apply a change feed to the configured ``mirror`` and ``usage`` stores, seeding them first if they are new.

    Runs continuously with a ``trigger_interval`` such as ``"5 minutes"``; otherwise stops once the available
    input is processed. Each store resumes where it left off. If one query fails, the other is stopped too.
    """
    spark, stores = feed_df.sparkSession, []
    source = settings.source_tables(spark)
    if settings.mirror:
        stores.append(mirror := Mirror(spark, settings.mirror))
        mirror.seed(source)
    if settings.usage:
        stores.append(usage := StoredUsage(spark, settings.usage))
        usage.seed(source, settings.time_zone)
    if not stores:
        raise SettingsError("mirror and usage are both missing")
    queries = []
    try:
        queries.extend(store.start(feed_df, trigger_interval) for store in stores)
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()
