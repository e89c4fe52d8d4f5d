import json

from aerostrata.plans import polls
from tests.support import plain
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.made_up import write_tables
from tests.support.plain import group_by_key


def is_successful(response) -> bool:
    return response.status_code in range(200, 300)


def page_of(response) -> dict | None:
    page = plain.as_object(response.body) if is_successful(response) else None
    return page if page and isinstance(page.get("items"), list) else None


def test_response_bodies_are_published_unchanged_and_idempotently(spark, tables, store):
    expected = [
        (r.response_id, r.feed, r.body)
        for r in tables.responses()
        if is_successful(r) and r.body is not None
    ]
    for _ in range(2):
        assert_rows_equal(
            polls.poll_publish(spark, tables.folder, store.root), expected
        )


def test_items_are_published_idempotently_and_invalid_responses_quarantined(
    spark, tables, store
):
    expected = {
        (r.response_id, item_no, r.feed, plain.text(item.get("name"))): item
        for r in filter(page_of, tables.responses())
        for item_no, item in enumerate(page_of(r)["items"])
        if isinstance(item, dict)
    }
    for _ in range(2):
        published = collect_rows(
            polls.poll_split_publish(spark, tables.folder, store.root)
        )
        assert len(published) == len(expected)
        assert {row[:4]: plain.loads(row[4]) for row in published} == expected
    assert_rows_equal(
        store.read(polls.REJECTED_RESPONSES)
        .filter("reason IS NOT NULL")
        .select("response_id", "body"),
        [(r.response_id, r.body) for r in tables.responses() if not page_of(r)],
    )


def test_republished_documents_decode_unchanged(spark, tables):
    assert_rows_equal(
        polls.obstacle_republish(spark, tables.folder),
        [
            (doc.doc_id, doc.name, *list(doc.fields.values())[1:])
            for doc in tables.documents("obstacles")
        ],
    )


def test_poll_completeness(spark, tables):
    expected = []
    for poll_key, responses in group_by_key(
        tables.responses(), lambda r: (r.poll_id, r.feed)
    ).items():
        sorted_responses = sorted(
            responses, key=lambda r: (r.fetched_at, r.response_id)
        )
        valid_pages = [
            page
            for page in map(page_of, sorted_responses)
            if page
            and all(
                type(page.get(field)) is int
                for field in ("page", "totalPages", "totalCount")
            )
        ]
        page_sizes = {page["page"]: len(page["items"]) for page in valid_pages}
        received_totals = (len(page_sizes), sum(page_sizes.values()))
        reported_totals = (
            (valid_pages[-1]["totalPages"], valid_pages[-1]["totalCount"])
            if valid_pages
            else (None, None)
        )
        failed_count = len(responses) - len(valid_pages)
        expected.append(
            (
                *poll_key,
                len(responses),
                failed_count,
                *received_totals,
                *reported_totals,
                received_totals == reported_totals,
            )
        )
    assert_rows_equal(polls.poll_completeness(spark, tables.folder), expected)


def test_poll_to_gold_end_to_end(spark, tables, tmp_path):
    pages = [
        {
            "feed": feed,
            "fetched_at": m.msg_time,
            "body": json.dumps({"items": m.objects}),
        }
        for feed in plain.FEEDS
        for m in tables.messages(feed)
    ]
    responses = [
        page | {"response_id": response_id, "status_code": 200}
        for response_id, page in enumerate(pages)
    ]
    tables = plain.Tables(
        write_tables(tmp_path, poll_responses=responses + responses[:20])
    )
    latest_by_feed = {feed: {} for feed in plain.FEEDS}
    sorted_responses = sorted(
        tables.responses(), key=lambda r: (r.fetched_at, r.response_id)
    )
    for r in filter(page_of, sorted_responses):
        items = (item for item in page_of(r)["items"] if isinstance(item, dict))
        for feature in (plain.feature(r.feed, item) for item in items):
            if feature.name is not None and r.feed in latest_by_feed:
                latest_by_feed[r.feed][feature.name] = feature
    airports = latest_by_feed["airports"].values()
    assert_rows_equal(
        polls.poll_to_gold_run(spark, tables.folder),
        [
            (dataset, airport.name, airport.country, other.name, other.type, km)
            for dataset, (feed, radius_km) in plain.GOLD.items()
            for airport, matches in plain.neighbours(
                airports, latest_by_feed[feed].values(), radius_km
            )
            for km, other in matches
        ],
    )
