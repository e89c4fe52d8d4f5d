"""Field definitions for the airport, airspace and obstacle feeds."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Feed:
    """A feed of one feature type, with its JSON fields grouped by how they are parsed."""

    name: str
    feature: str
    texts: tuple[str, ...] = ("name", "country", "type")
    position: tuple[str, ...] = ()
    numbers: tuple[str, ...] = ()
    codes: tuple[str, ...] = ()
    measures: tuple[str, ...] = ()

    @property
    def fields(self) -> tuple[str, ...]:
        return self.texts + self.position + self.numbers + self.codes + self.measures

    @property
    def declared(self) -> tuple[str, ...]:
        """The source ``fields`` plus the derived fields that processing adds for clients."""
        position_fields = ("latitude", "longitude") if self.position else ()
        return (
            *self.fields,
            *position_fields,
            *(f"{field}_parsed" for field in self.measures),
        )

    @property
    def raw(self) -> str:
        return f"{self.name}_raw"

    @property
    def resent(self) -> str:
        return f"{self.name}_raw_resent"

    @property
    def places(self) -> str:
        return f"{self.name}_places"

    @property
    def processed(self) -> str:
        return f"{self.name}_processed"

    @property
    def rejected(self) -> str:
        return f"{self.name}_rejected"


AIRPORTS = Feed("airports", "airport", position=("lat", "lon"), measures=("elevation",))
AIRSPACES = Feed(
    "airspaces",
    "airspace",
    texts=("name", "country", "type", "geometry"),
    numbers=("lowerLimit_value", "upperLimit_value"),
    codes=(
        "lowerLimit_unit",
        "lowerLimit_referenceDatum",
        "upperLimit_unit",
        "upperLimit_referenceDatum",
    ),
)
OBSTACLES = Feed(
    "obstacles",
    "obstacle",
    position=("latitude", "longitude"),
    measures=("elevation", "height"),
)
FEEDS = (AIRPORTS, AIRSPACES, OBSTACLES)

# The type code of an international airport.
INTERNATIONAL_AIRPORT_TYPE = "3"
