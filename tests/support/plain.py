"""Plain Python reference implementation for testing the jobs, independent of the library code."""

import json
import math
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from functools import cache
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq

FEEDS = ("airports", "airspaces", "obstacles")
POSITION_FIELDS = {"airports": ("lat", "lon"), "obstacles": ("latitude", "longitude")}
GOLD = {"airport_airspaces": ("airspaces", 30), "airport_obstacles": ("obstacles", 5)}


def _reject_json_constant(constant):
    raise ValueError(constant)


def loads(value):
    try:
        return json.loads(value, parse_constant=_reject_json_constant)
    except (ValueError, TypeError):
        return None


def as_object(value) -> dict | None:
    """Return a nested or JSON-encoded object as a dict, or None for any other value."""
    value = loads(value) if isinstance(value, str) else value
    return value if isinstance(value, dict) else None


def is_number(value) -> bool:
    return type(value) in (int, float)


def text(value):
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def number(value):
    if isinstance(value, str) and re.fullmatch(r"[0-9eE+\-. ]+", value):
        try:
            value = float(value)
        except ValueError:
            return None
    return float(value) if is_number(value) and math.isfinite(value) else None


def measure(value) -> tuple:
    fields = as_object(value) or {}
    amount, *codes = (fields.get(name) for name in ("value", "unit", "referenceDatum"))
    codes = [code if type(code) is int else None for code in codes]
    return (float(amount) if is_number(amount) else None, *codes)


def round_half_up(value: float, decimals: int) -> float:
    return float(Decimal(repr(value)).quantize(Decimal(10) ** -decimals, ROUND_HALF_UP))


def to_metres(value, unit, *_):
    factor = {0: 1.0, 1: 0.3048, 6: 30.48}.get(unit)
    return None if value is None or factor is None else round_half_up(value * factor, 4)


def add(left, right):
    return None if None in (left, right) else left + right


def is_valid_position(lat, lon) -> bool:
    return None not in (lat, lon) and abs(lat) <= 90 and abs(lon) <= 180


def haversine_distances(lat, lon, lats, lons):
    sin_sq = (
        np.sin(np.radians(lats - lat) / 2) ** 2,
        np.sin(np.radians(lons - lon) / 2) ** 2,
    )
    haversine = (
        sin_sq[0] + np.cos(np.radians(lat)) * np.cos(np.radians(lats)) * sin_sq[1]
    )
    return 2 * 6371.0 * np.arcsin(np.sqrt(np.minimum(haversine, 1.0)))


def distance(left, right) -> float:
    return float(haversine_distances(*left.at, *right.at))


def neighbours(points, candidates, radius_km=math.inf):
    """Yield each valid point with its (distance, candidate) pairs in the radius, by brute force."""
    candidates = [
        candidate for candidate in candidates if is_valid_position(*candidate.at)
    ]
    lats, lons = np.array([candidate.at for candidate in candidates]).reshape(-1, 2).T
    for point in points:
        if is_valid_position(*point.at):
            distances = haversine_distances(*point.at, lats, lons)
            yield point, [
                (float(distances[i]), candidates[i])
                for i in np.flatnonzero(distances < radius_km)
            ]


def nearest(points, candidates, count=1, min_km=0.0):
    """Yield each valid point with its brute-force nearest neighbours; ties go to the lowest ID."""
    candidates = sorted(
        (c for c in candidates if is_valid_position(*c.at)), key=lambda c: c.doc_id
    )
    lats, lons = np.array([candidate.at for candidate in candidates]).reshape(-1, 2).T
    for point in points:
        if is_valid_position(*point.at):
            distances = haversine_distances(*point.at, lats, lons)
            order = np.argsort(distances, kind="stable")
            yield point, [
                (float(distances[i]), candidates[i])
                for i in order[distances[order] >= min_km][:count]
            ]


def first_vertex(geometry) -> tuple:
    """Return the first vertex as (latitude, longitude), or (None, None) if missing or malformed."""
    coords = (as_object(geometry) or {}).get("coordinates")
    while isinstance(coords, list) and coords and isinstance(coords[0], list):
        coords = coords[0]
    if (
        isinstance(coords, list)
        and len(coords) >= 2
        and all(map(is_number, coords[:2]))
    ):
        return float(coords[1]), float(coords[0])
    return None, None


def shape(geometry) -> tuple:
    """Return a geometry's first validation error and its polygons as lists of arrays, if any."""

    def is_list_of(values, predicate, min_length=0):
        return (
            isinstance(values, list)
            and len(values) >= min_length
            and all(map(predicate, values))
        )

    def is_vertex(values):
        return isinstance(values, list) and is_list_of(values[:2], is_number, 2)

    parsed = as_object(geometry)
    if parsed is None:
        return "unreadable" if geometry else "missing", None
    if parsed.get("type") not in ("Polygon", "MultiPolygon"):
        return "not_area", None
    coords = parsed.get("coordinates")
    coords = [coords] if parsed["type"] == "Polygon" else coords
    if not is_list_of(
        coords, lambda p: is_list_of(p, lambda r: is_list_of(r, is_vertex), 1), 1
    ):
        return "malformed", None
    polygons = [
        [np.array([v[:2] for v in ring], float) for ring in rings] for rings in coords
    ]
    rings = [ring for polygon in polygons for ring in polygon]
    if any(len(ring) < 4 for ring in rings):
        return "short_ring", polygons
    if any((ring[0] != ring[-1]).any() for ring in rings):
        return "open_ring", polygons
    if any((np.abs(ring) > (180, 90)).any() for ring in rings):
        return "out_of_range", polygons
    return None, polygons


def group_by_key(items, key) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def latest(records) -> dict:
    """Return the latest record for each non-null name."""
    return {
        r.name: r for r in sorted(records, key=lambda r: r.order) if r.name is not None
    }


def components(nodes, edges) -> list[list]:
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for source, target in edges:
        parent[find_root(source)] = find_root(target)
    return list(group_by_key(parent, find_root).values())


def feature(feed: str, fields: dict, **extra_attrs) -> SimpleNamespace:
    """Parse the fields of a record or document into typed attributes."""
    if feed in POSITION_FIELDS:
        position = tuple(number(fields.get(name)) for name in POSITION_FIELDS[feed])
    else:
        position = first_vertex(fields.get("geometry"))
    elevation = measure(fields.get("elevation"))
    height = measure(fields.get("height"))
    lowercase_fields = {name.lower(): value for name, value in fields.items()}
    lower, upper = (
        number(lowercase_fields.get(f"{bound}limit_value"))
        for bound in ("lower", "upper")
    )
    return SimpleNamespace(
        **{name: text(fields.get(name)) for name in ("name", "country", "type")},
        fields=fields,
        at=position,
        elevation=elevation,
        height=height,
        elevation_m=to_metres(*elevation),
        height_m=to_metres(*height),
        top_m=add(to_metres(*elevation), to_metres(*height)),
        limits=(lower, upper),
        lower_m=to_metres(lower, lowercase_fields.get("lowerlimit_unit")),
        upper_m=to_metres(upper, lowercase_fields.get("upperlimit_unit")),
        **extra_attrs,
    )


def record(feed: str, message, record_no: int, fields: dict) -> SimpleNamespace:
    sort_key = (message.msg_time, message.msg_offset, message.msg_partition, record_no)
    record_key = (message.msg_partition, message.msg_offset, record_no)
    return feature(
        feed,
        fields,
        message=message,
        order=sort_key,
        place=record_key,
        time=message.msg_time,
    )


class Tables:
    """Reference reader for the Parquet tables in a folder."""

    def __init__(self, folder):
        self.folder = str(folder)

    @cache
    def table(self, name: str) -> list[dict]:
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()

    @cache
    def rows(self, feed: str) -> list:
        """Return a topic's rows with decoded ``text`` and parsed ``objects`` (None if corrupt)."""
        rows = [SimpleNamespace(**row) for row in self.table(f"{feed[:-1]}_messages")]
        for row in rows:
            row.text = (
                None
                if row.msg_value is None
                else row.msg_value.decode(errors="replace")
            )
            value = loads(row.text)
            objects = [value] if isinstance(value, dict) else value
            is_valid = isinstance(objects, list) and all(
                isinstance(o, dict) for o in objects
            )
            row.objects = objects if is_valid else None
            row.is_envelope = (
                isinstance(value, dict)
                and value.get("name") is None
                and isinstance(value.get("items"), list)
            )
        return rows

    def messages(self, feed: str) -> list:
        return list(
            {
                (row.msg_partition, row.msg_offset): row for row in self.rows(feed)
            }.values()
        )

    @cache
    def records(self, feed: str) -> list:
        """Return a feed's records sorted by message time, offset, partition and record number."""
        records = [
            record(feed, message, record_no, fields)
            for message in self.messages(feed)
            for record_no, fields in enumerate(message.objects or ())
        ]
        return sorted(records, key=lambda r: r.order)

    def by_name(self, feed: str) -> dict:
        return group_by_key(
            (r for r in self.records(feed) if r.name is not None), lambda r: r.name
        )

    def current(self, feed: str, before=None) -> list:
        return list(
            latest(
                r for r in self.records(feed) if not before or r.time < before
            ).values()
        )

    @cache
    def pairs(self, dataset: str, before=None) -> list[tuple]:
        feed, radius_km = GOLD[dataset]
        matches = neighbours(
            self.current("airports", before), self.current(feed, before), radius_km
        )
        return [
            (a.name, a.country, o.name, o.type, km)
            for a, nearby in matches
            for km, o in nearby
        ]

    def all_pairs(self) -> list[tuple]:
        return [(dataset, *pair) for dataset in GOLD for pair in self.pairs(dataset)]

    @cache
    def documents(self, feed: str) -> list:
        rows = sorted(self.table(f"{feed[:-1]}_docs"), key=lambda row: row["doc_id"])
        return [feature(feed, row, doc_id=row["doc_id"]) for row in rows]

    def located(self, feed: str) -> list:
        return [
            document
            for document in self.documents(feed)
            if is_valid_position(*document.at)
        ]

    @cache
    def sound_airspaces(self) -> list:
        validated = [
            (d, *shape(d.fields["geometry"])) for d in self.documents("airspaces")
        ]
        return [
            SimpleNamespace(**vars(d), polygons=p)
            for d, error, p in validated
            if error is None
        ]

    def responses(self) -> list:
        rows = self.table("poll_responses")
        return list(
            {row["response_id"]: SimpleNamespace(**row) for row in rows}.values()
        )
