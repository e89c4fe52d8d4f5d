"""Typed views of the stored documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from aerostrata.feeds import AIRSPACES, Feed
from aerostrata.functions.binding import let, once
from aerostrata.functions.fields import to_metres, measure, measure_in_metres, number
from aerostrata.functions.geojson import parse_geometry
from aerostrata.functions.sphere import POSITION_COLUMNS, is_valid_position
from aerostrata.sources.tables import read_documents


def read_point_documents(
    spark: SparkSession, data_dir: str, feed: Feed, *measures: str
) -> DataFrame:
    """Read airports or obstacles with numeric coordinates and ``<measure>_m`` for each measure."""
    position_cols = {
        name: number(col(field)) for name, field in zip(POSITION_COLUMNS, feed.position)
    }
    measure_cols = {
        f"{field}_m": let(measure(col(field)), measure_in_metres) for field in measures
    }
    documents = read_documents(spark, data_dir, feed)
    return documents.select(
        "doc_id", "name", "country", "type", once(**position_cols, **measure_cols)
    )


def read_geolocated_documents(
    spark: SparkSession, data_dir: str, feed: Feed, *measures: str
) -> DataFrame:
    """Return the rows of ``read_point_documents`` that have a valid position."""
    return read_point_documents(spark, data_dir, feed, *measures).filter(
        is_valid_position()
    )


def limits_in_metres() -> dict[str, Column]:
    """Return the ``lower_m`` and ``upper_m`` columns of an airspace document, ignoring datums."""
    return {
        f"{bound}_m": to_metres(
            number(col(f"{bound}limit_value")), col(f"{bound}limit_unit")
        )
        for bound in ("lower", "upper")
    }


def with_polygons(df: DataFrame) -> DataFrame:
    """Keep rows with a valid ``geometry`` and add the parsed ``polygons`` column."""
    parsed_df = df.select("*", once(shape=parse_geometry(col("geometry"))))
    return parsed_df.filter(isnull("shape.fault")).select(*df.columns, "shape.polygons")


def sound_airspaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read airspaces with a valid geometry, adding ``polygons``, ``lower_m`` and ``upper_m``."""
    documents = read_documents(spark, data_dir, AIRSPACES)
    return with_polygons(documents.withColumns(limits_in_metres()))
