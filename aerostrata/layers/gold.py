"""The gold layer: airports joined to nearby airspaces and obstacles."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from aerostrata.feeds import AIRSPACES, OBSTACLES, Feed
from aerostrata.functions.sphere import POSITION_COLUMNS
from aerostrata.layers.processed import get_current_features
from aerostrata.operators.distance_join import distance_join
from aerostrata.operators.grouped import union_labelled


@dataclass(frozen=True)
class ProximityDataset:
    """A gold dataset pairing airports with another feed's features closer than ``radius_km``."""

    other: Feed
    radius_km: float

    @property
    def name(self) -> str:
        return f"airport_{self.other.name}"

    @property
    def other_name(self) -> str:
        return f"{self.other.feature}_name"

    @property
    def other_type(self) -> str:
        return f"{self.other.feature}_type"

    @property
    def columns(self) -> tuple[str, ...]:
        return (
            "airport_name",
            "country",
            self.other_name,
            self.other_type,
            "distance_km",
        )

    def pairs(
        self,
        airports: DataFrame,
        other_features: DataFrame,
        on: Sequence[str] = (),
        other_is_smaller=False,
        extra_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Distance-join both feeds' ``select_locations`` output, with ``on`` as extra join keys.

        Airports are assumed to be the smaller side unless ``other_is_smaller`` is set. Each column
        in ``extra_cols`` is passed through from the one side that has it.
        """

        def get_passthrough_cols(df: DataFrame) -> list[str]:
            return [*on, *(column for column in extra_cols if column in df.columns)]

        renames = {"name": self.other_name, "type": self.other_type}
        airport_name = col("name").alias("airport_name")
        join_sides = [
            airports.select(
                *get_passthrough_cols(airports),
                airport_name,
                "country",
                *POSITION_COLUMNS,
            ),
            other_features.select(
                *get_passthrough_cols(other_features), *renames, *POSITION_COLUMNS
            ).withColumnsRenamed(renames),
        ]
        smaller_df, larger_df = reversed(join_sides) if other_is_smaller else join_sides
        joined_df = distance_join(smaller_df, larger_df, self.radius_km, on=on)
        return joined_df.select(*on, *extra_cols, *self.columns)


AIRPORT_AIRSPACES = ProximityDataset(AIRSPACES, 30.0)
AIRPORT_OBSTACLES = ProximityDataset(OBSTACLES, 5.0)
GOLD_DATASETS = (AIRPORT_AIRSPACES, AIRPORT_OBSTACLES)


def select_locations(features: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the feature columns the gold layer needs, locating airspaces by their first vertex."""
    points = features.withColumnsRenamed(
        {"rep_lat": "latitude", "rep_lon": "longitude"}
    )
    return points.select(*extra_cols, "name", "country", "type", *POSITION_COLUMNS)


def get_current_locations(messages: DataFrame, feed: Feed) -> DataFrame:
    """Apply ``select_locations`` to a topic's current records."""
    return select_locations(
        get_current_features(messages, feed, feed.texts + feed.position)
    )


def union_gold_datasets(
    pairs_by_dataset: dict[ProximityDataset, DataFrame],
) -> DataFrame:
    """Union gold datasets under common column names, labelling each row with its ``dataset``."""
    return union_labelled(
        "dataset",
        {
            dataset.name: df.withColumnsRenamed(
                {dataset.other_name: "other_name", dataset.other_type: "other_type"}
            )
            for dataset, df in pairs_by_dataset.items()
        },
    )
