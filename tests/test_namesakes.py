from aerostrata.plans.namesakes import namesake_resolution
from tests.support import plain
from tests.support.compare import assert_rows_equal


def test_same_name_records_are_clustered_into_features_by_distance(spark, tables):
    expected = []
    for feed in plain.POSITION_FIELDS:
        for name, records in tables.by_name(feed).items():
            records_by_position = plain.group_by_key(
                (r for r in records if plain.is_valid_position(*r.at)), lambda r: r.at
            )
            first_records = [group[0] for group in records_by_position.values()]
            neighbours = plain.neighbours(first_records, first_records, 0.2)
            edges = [
                (src.at, dst.at) for src, matches in neighbours for _, dst in matches
            ]
            features = [
                sorted(
                    (
                        record
                        for position in component
                        for record in records_by_position[position]
                    ),
                    key=lambda r: r.order,
                )
                for component in plain.components(records_by_position, edges)
            ]
            for feature_no, group in enumerate(
                sorted(features, key=lambda group: group[0].order), start=1
            ):
                latest = group[-1]
                expected.append(
                    (
                        feed,
                        name,
                        feature_no,
                        latest.country,
                        latest.type,
                        *latest.at,
                        latest.time,
                        len(group),
                    )
                )
    assert_rows_equal(namesake_resolution(spark, tables.folder), expected)
