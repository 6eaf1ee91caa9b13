"""Machine learning queries for predictions and embeddings."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tagflow.operators.learning import forecast, tag_map, tag_space, tagging
from tagflow.queries.common import AS_OF, LAST_MONTH, read_clean, read_log, read_tagged

FORECAST_HORIZON = AS_OF.replace(hour=0)


def predict_main_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a main tag from each biography, so artists with no common tag can be classified."""
    return tagging.predict_main_tag(read_clean(spark, data_dir))


def suggest_missing_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five additional tags for each tagged artist based on tag co-occurrence."""
    return tagging.suggest_missing_tags(read_tagged(spark, data_dir))


def forecast_listeners(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = LAST_MONTH,
    horizon: datetime = FORECAST_HORIZON,
) -> DataFrame:
    """Forecast listener counts so refreshes can prioritize artists likely to have drifted."""
    return forecast.forecast_listeners(read_log(spark, data_dir), cutoff, horizon)


def tag_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tag's embedding and the most similar tag it never co-occurs with."""
    return tag_space.tag_vectors(read_tagged(spark, data_dir))


def tag_map_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D layout of all tags that places co-occurring tags close together."""
    return tag_map.compute_tag_layout(read_tagged(spark, data_dir))
