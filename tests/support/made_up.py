"""Generators for small synthetic test tables. Malformed values are intentional."""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

START = datetime(2025, 3, 3, tzinfo=UTC)
CITY = (44.6, -31.2)
# Latitude, longitude and spread in degrees: a dense city, its core, the poles and the antimeridian.
PLACES = [
    *[(*CITY, 0.03)] * 3,
    (*CITY, 0.0004),
    (44.9, -30.0, 0.8),
    (89.9, 0.0, 0.3),
    (-89.95, 10.0, 0.1),
    (10.0, 180.0, 0.15),
    (-30.0, 60.0, 1.2),
]

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_MESSAGE_FIELDS = [
    ("msg_offset", pa.int64()),
    ("msg_partition", pa.int64()),
    ("topic", pa.string()),
    ("msg_time", _TIMESTAMP_TYPE),
    ("msg_key", pa.string()),
    ("msg_value", pa.binary()),
]


def _document_fields(*string_columns: str) -> list:
    return [
        ("doc_id", pa.int64()),
        *((name, pa.string()) for name in ("name", "country", "type", *string_columns)),
    ]


SCHEMAS = {
    "airport_messages": _MESSAGE_FIELDS,
    "airspace_messages": _MESSAGE_FIELDS,
    "obstacle_messages": _MESSAGE_FIELDS,
    "airport_docs": _document_fields("lat", "lon", "elevation"),
    "obstacle_docs": _document_fields("latitude", "longitude", "elevation", "height"),
    "airspace_docs": _document_fields(
        "lowerlimit_value", "upperlimit_value", "geometry"
    )
    + [
        (f"{bound}limit_{suffix}", pa.int32())
        for bound in ("lower", "upper")
        for suffix in ("unit", "referencedatum")
    ],
    "poll_responses": [
        ("response_id", pa.int64()),
        ("poll_id", pa.int64()),
        ("feed", pa.string()),
        ("fetched_at", _TIMESTAMP_TYPE),
        ("status_code", pa.int32()),
        ("body", pa.string()),
    ],
}

EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    7,
    'a"b\\c\td',
    "Émile",
    "Émile",
    "emile.",
    "emil",
    "😀",
    "～",
]
EDGE_CASE_NUMBERS = [
    None,
    "",
    " 12.5 ",
    "+1e1",
    "48,5",
    "1.2.3",
    "NaN",
    "Infinity",
    "1d",
    "0x1p3",
    200,
    True,
]
EDGE_CASE_MEASURES = [
    None,
    "",
    12,
    "[1]",
    '{"value":5,"unit":0',
    '{"value":5,"unit":0} x',
    {"value": "100", "unit": 0},
    {"value": 100, "unit": 1.0, "referenceDatum": 1},
    {"value": -4, "unit": 0},
    {"value": 3, "unit": 6},
    {"value": 3, "unit": 9},
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "null",
    "42",
    "[]",
    "{}",
    "[1,2]",
    "not json",
    '{"name":"cut',
    '{"name":"one"}{"name":"two"}',
    '{"name":"trailing"} x',
    "{'name':'single'}",
    '{"name":"constant","lat":NaN}',
    '[{"name":"mixed"},3]',
    '[{"name":"with null"},null]',
    '[{"items":[{"name":"no envelope"}]},{"name":"passes"}]',
    '{"items":"[]"}',
    '{"name":"named","items":[{"name":"not unwrapped"}]}',
    '{"name":"fields","Name":1,"a.b":99999999999999999999,"":null,"latitude":1,"mix":[1]}',
    '{"name":"more fields","mix":{"a":1},"quoted":"4","elevation_parsed":true}',
    b'{"name":"bad \xff byte"}',
]


def square(west, south, east, north) -> list:
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def star(lon, lat, radius, num_vertices, rng=None) -> list:
    """Return a closed ring around a point: regular by default, with random radii given ``rng``."""
    ring = []
    for i in range(num_vertices):
        angle = math.tau * i / num_vertices
        scale = rng.uniform(0.6, 1) if rng else 1
        x = lon + radius * scale * math.cos(angle)
        y = lat + radius * scale * math.sin(angle)
        ring.append([round(max(-180, min(180, x)), 5), round(max(-90, min(90, y)), 5)])
    return ring + ring[:1]


def polygon(*rings) -> dict:
    return {"type": "Polygon", "coordinates": list(rings)}


EDGE_CASE_GEOMETRIES = [
    None,
    "",
    "[1]",
    '{"type":"Polygon","coordinates":[[[1,2],[3',
    '{ "coordinates" : [ 1.5e-5 , 4.85E1, 100 ], "type" : "Point" }',
    {"type": "LineString", "coordinates": [[-31.2, 44.6], [1, 2]]},
    {"type": "polygon", "coordinates": [square(0, 0, 1, 1)]},
    {"type": "Polygon", "coordinates": json.dumps([square(0, 0, 1, 1)])},
    {"type": "Polygon"},
    {"coordinates": [3, 4]},
    {"type": "MultiPolygon", "coordinates": []},
    {"type": "MultiPolygon", "coordinates": [[square(0, 0, 1, 1)], []]},
    {"type": "MultiPolygon", "coordinates": [square(0, 0, 1, 1)]},
    {
        "type": "MultiPolygon",
        "coordinates": [[square(179.9, 9, 180, 11)], [square(-180, 9, -179.9, 10)]],
    },
    {
        "type": "MultiPolygon",
        "coordinates": [[square(59, -31, 60, -30)], [square(59.5, -31, 61, -29)]],
    },
    polygon(),
    polygon([]),
    polygon(None),
    polygon([[0, 0], [1, 1], [0, 0]]),
    polygon([[0, 0], [1], [1, 1], [0, 0]]),
    polygon([["0", 0], [1, 0], [1, 1], [0, 0]]),
    polygon([[0, 0], None, [1, 1], [0, 0]]),
    polygon([[0, 0], [1, 0], [1, 1], [0, 1]]),
    polygon([[0, 0, 5], [1, 0, None], [1, 0], [1, 1, "high"], [0, 0, 7]]),
    polygon([[59, -31], [61, -29], [61, -31], [59, -29], [59, -31]]),
    polygon([[5, 5]] * 4),
    polygon(square(0, 0, 1, 91)),
    polygon(square(-180, 89.8, 180, 90)),
    polygon(square(-40, 40, -20, 50), square(-31.25, 44.55, -31.15, 44.65)),
    polygon(square(-31.24, 44.56, -31.16, 44.64)),
    polygon(square(-31.16, 44.56, -31.0, 44.6)),
    polygon(star(-30.2, 44.9, 0.9, 700), star(-30.2, 44.9, 0.3, 90)),
]


def write_tables(folder, **tables: list[dict]) -> str:
    """Write every table in ``SCHEMAS`` as Parquet, leaving unspecified tables empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, fields in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), pa.schema(fields))
        pq.write_table(table, f"{folder}/{name}.parquet")
    return str(folder)


def message(offset: int, value, hours: float = 0.0, partition: int = 0) -> dict:
    """Build a message row, serialising dict and list values as JSON."""
    if isinstance(value, (dict, list)):
        value = json.dumps(value)
    return {
        "msg_offset": offset,
        "msg_partition": partition,
        "topic": "made up",
        "msg_time": START + timedelta(hours=hours),
        "msg_value": value.encode() if isinstance(value, str) else value,
    }


class _DataGenerator(random.Random):
    def mostly(self, default, alternatives, alternative_rate=0.06):
        return (
            self.choice(alternatives) if self.random() < alternative_rate else default
        )

    def position(self) -> tuple:
        if self.random() < 0.12:
            return self.choice([CITY, CITY, (0, 0), (90, 0), (10, 180)])
        lat, lon, spread = self.mostly(self.choice(PLACES), [(0, 0, 90)])
        lat, lon_spread = lat + self.uniform(-spread, spread), spread / math.cos(
            math.radians(lat)
        )
        lat = math.copysign(90 - abs(90 - abs(lat)), lat)
        return round(lat, 7), round(
            (lon + self.uniform(-lon_spread, lon_spread) + 180) % 360 - 180, 7
        )

    def coordinates(self, *fields: str) -> dict:
        values = (
            self.mostly(self.choice([v, str(v)]), EDGE_CASE_NUMBERS, 0.03)
            for v in self.position()
        )
        return dict(zip(fields, values))

    def measure(self, value: float):
        fields = {
            "value": round(value, 1),
            "unit": self.mostly(0, [1]),
            "referenceDatum": 1,
        }
        return self.mostly(
            self.choice([fields, json.dumps(fields)]), EDGE_CASE_MEASURES
        )

    def labels(self, num_names: int, feature_type) -> dict:
        name = self.mostly(f"Place {self.randrange(num_names)}", ["HOT"], 0.33)
        return {
            "name": self.mostly(name, EDGE_CASE_NAMES),
            "country": self.mostly(self.choice(["XA", "XB"]), [None, "", " xa "], 0.15),
            "type": self.mostly(feature_type, [None, "", 4, "mast"]),
        }

    def airport(self) -> dict:
        runway = {
            "designator": "09",
            "length": self.choice([800, "950", "long"]),
            "surface": "grass",
        }
        return self.labels(150, self.mostly(2, [3], 0.02)) | {
            **self.coordinates("lat", "lon"),
            "elevation": self.measure(self.uniform(280, 320)),
            "private": self.choice([True, False, "true", None]),
            "radio": self.choice(
                [{"frequency": "118.5"}, {"frequency": 120}, "118.5", None]
            ),
            "runways": self.choice(
                [[runway, runway], [3, {"designator": 27}, None], [], "[{}]"]
            ),
        }

    def obstacle(self) -> dict:
        obstacle_type, height = self.choice(
            [("MAST", 70), ("PYLON", 35), ("WIND_TURBINE", 160)]
        )
        return self.labels(300, obstacle_type) | {
            **self.coordinates("latitude", "longitude"),
            "elevation": self.measure(self.randrange(280, 320)),
            "height": self.measure(height + self.randrange(10)),
        }

    def airspace(self, geometry=...) -> dict:
        if geometry is ...:
            lat, lon = self.position()
            ring = star(
                lon, lat, self.choice([0.01, 0.05, 0.3]), self.randrange(3, 50), self
            )
            geometry = self.mostly(polygon(ring), EDGE_CASE_GEOMETRIES)
        if isinstance(geometry, dict) and self.random() < 0.5:
            geometry = json.dumps(geometry)
        record = self.labels(80, self.choice([1, 4])) | {"geometry": geometry}
        for bound, values in (
            ("lower", [0, 100, "400", 1500]),
            ("upper", [1500, "5000", 300]),
        ):
            record[f"{bound}Limit_value"] = self.mostly(
                self.choice(values), ["GND", None]
            )
            record[f"{bound}Limit_unit"] = self.mostly(1, [0, 6, 3, None], 0.2)
            record[f"{bound}Limit_referenceDatum"] = self.choice([0, 1, None])
        return record

    def topic(self, record_factory, count: int) -> list[dict]:
        payloads = EDGE_CASE_TEXTS * 2
        while len(payloads) < count:
            record = record_factory()
            batch = [record_factory(), record, record]
            page = {"items": [record_factory(), 5, "{}", record_factory()]}
            new_payload = self.choice(
                [*[record] * 8, json.dumps(record, indent=1), batch, page]
            )
            payloads.append(self.mostly(new_payload, payloads, 0.3))
        self.shuffle(payloads)
        offsets, rows = {0: 2**31 - 20, 1: 0, 5: 7}, []
        for i, payload in enumerate(payloads):
            partition = self.choice([0, 0, 1, 5])
            offsets[partition] += self.mostly(1, [2, 9])
            hours = round(672 * i / count) / 2 - self.mostly(0, [0.5, 1.0001, 24, 80])
            row = message(offsets[partition], payload, hours, partition)
            rows.append(row | {"msg_key": "HOT" if i % 2 else None})
        return rows + self.sample(rows, count // 20)

    def documents(self, records: list[dict]) -> list[dict]:
        def serialise_field(name: str, value):
            is_passthrough = (
                value is None
                or isinstance(value, str)
                or name.endswith(("unit", "Datum"))
            )
            return value if is_passthrough else json.dumps(value)

        records = records + self.sample(records, len(records) // 20) + [{}]
        doc_ids = self.sample(range(5_000_000_000, 5_000_100_000), len(records))
        return [
            {"doc_id": doc_id}
            | {
                name.lower(): serialise_field(name, value)
                for name, value in record.items()
            }
            for doc_id, record in zip(doc_ids, records)
        ]

    def responses(self) -> list[dict]:
        rows = []
        for poll in range(30):
            feed = self.choice(["airports", "airspaces", "obstacles"])
            for page in self.choice([[1, 2], [1, 2], [1, 2, 2], [1]]):
                items = [
                    self.mostly(self.obstacle(), [3, None, "{}"]) for _ in range(2)
                ]
                pagination = {
                    "totalCount": 4,
                    "totalPages": self.mostly(2, [2.0, "2"]),
                    "page": page,
                }
                body = json.dumps(
                    pagination
                    | {"items": self.mostly(items, [items[:1], [], "[]"], 0.15)}
                )
                rows.append(
                    {
                        "response_id": len(rows),
                        "poll_id": poll % 25,
                        "feed": feed,
                        "fetched_at": START + timedelta(minutes=self.randrange(3)),
                        "status_code": self.mostly(200, [None, 299, 300, 500], 0.2),
                        "body": self.mostly(
                            body, [None, "", body[:-9], f"[{body}]"], 0.2
                        ),
                    }
                )
        return rows + self.sample(rows, 8)


def write_edge_case_tables(folder, seed: int = 1) -> str:
    """Write tables with edge cases, a hot key on a third of the rows and a dense city cluster."""
    generator = _DataGenerator(seed)
    airspaces = [generator.airspace() for _ in range(90)] + list(
        map(generator.airspace, EDGE_CASE_GEOMETRIES)
    )
    return write_tables(
        folder,
        airport_messages=generator.topic(generator.airport, 500),
        airspace_messages=generator.topic(generator.airspace, 300),
        obstacle_messages=generator.topic(generator.obstacle, 900),
        airport_docs=generator.documents([generator.airport() for _ in range(700)]),
        airspace_docs=generator.documents(airspaces),
        obstacle_docs=generator.documents([generator.obstacle() for _ in range(1500)]),
        poll_responses=generator.responses(),
    )
