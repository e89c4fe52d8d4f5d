import random
import textwrap

import pytest

from aerostrata.llm.chat_threads import thread_messages
from tests.llm.corpus import generate_text, table

SCHEMA = "conv_id long, turn long, role string, text string"
# These chat turns are synthetic test data.
EMAIL_ROWS = [
    (1, 0, "user", "Is the strip open? It rained all night."),
    (1, 1, "user", "And who has the key to the shed?"),
    (
        1,
        2,
        "assistant",
        "On Monday, Sam wrote:\n> IS THE strip\n> open?\n\nIt is closed.",
    ),
    (
        1,
        3,
        "user",
        "> > Is the strip open? It rained all night.\n> It is closed.\nUntil when?",
    ),
    (
        1,
        4,
        "assistant",
        ">And who has the key to the shed?\nRobin.\n> Nobody said this.\nAsk.",
    ),
    (1, 5, "user", "```\n>>> 1 > 0\n```\n"),
]
EDGE_CASE_ROWS = [
    (2, None, "user", "last"),
    (2, 0, None, None),
    (2, 1, "user", ""),
    (2, 1, "assistant", "> Is the strip open?\n" + generate_text(0, 50_000)),
    (2, 1, "user", ""),
    (None, 0, "user", "> Said later."),
    (None, 1, "user", "Said later."),
]


def random_thread(size: int) -> tuple[list[tuple], dict]:
    """Return the rows and parent map of a conversation where most messages quote a recent one."""
    rng = random.Random(0)
    rows = [(3, 0, "user", "Point 0 stands. Thanks!")]
    parents = {0: None}
    for turn in range(1, size):
        parents[turn] = max(turn - rng.choice([1, 1, 2, 3, 9, 40, size]), 0)
        quote = textwrap.indent(f"Point {parents[turn]}\nstands. Thanks!\n", "> ")
        omit_quote = parents[turn] == turn - 1 and turn % 2
        rows.append(
            (
                3,
                turn,
                "user",
                f"{'' if omit_quote else quote}Point {turn} stands. Thanks!",
            )
        )
    return rows, parents


THREAD, PARENTS = random_thread(300)


@pytest.fixture(scope="module")
def chats(spark) -> dict:
    rows = thread_messages(
        table(spark, [*THREAD, *EMAIL_ROWS, EMAIL_ROWS[3], *EDGE_CASE_ROWS], SCHEMA)
    ).collect()
    chats = {}
    for row in sorted(rows, key=lambda row: row.position):
        chats.setdefault(row.conv_id, []).append(row)
    assert all(
        [row.position for row in chat] == list(range(len(chat)))
        for chat in chats.values()
    )
    return chats


def test_links_replies_to_quoted_messages_and_strips_quotes(chats):
    assert [tuple(row)[2:8] for row in chats[1]] == [
        (0, "user", None, "Is the strip open? It rained all night.", 0, 0),
        (1, "user", 0, "And who has the key to the shed?", 0, 0),
        (4, "assistant", 1, "Robin.\nAsk.", 2, 1),
        (5, "user", 4, "```\n>>> 1 > 0\n```\n", 0, 0),
        (2, "assistant", 0, "It is closed.", 1, 1),
        (3, "user", 2, "Until when?", 3, 3),
    ]
    assert chats[1][4].formatted == "<|im_start|>assistant\nIt is closed.<|im_end|>\n"


def test_orders_large_thread_depth_first(chats):
    def traverse_preorder(turn: int) -> list[int]:
        replies = (reply for reply, parent in PARENTS.items() if parent == turn)
        return [
            turn,
            *(
                descendant
                for reply in replies
                for descendant in traverse_preorder(reply)
            ),
        ]

    assert {row.turn: row.parent_turn for row in chats[3]} == PARENTS
    assert [row.turn for row in chats[3]] == traverse_preorder(0)
    assert all(row.text == f"Point {row.turn} stands. Thanks!" for row in chats[3])


def test_handles_nulls_ties_and_duplicate_rows(chats):
    assert [(row.turn, row.role, row.text) for row in chats[2]] == [
        (0, None, ""),
        (1, "assistant", generate_text(0, 50_000)),
        (1, "user", ""),
        (None, "user", "last"),
    ]
    assert chats[2][0].formatted == "<|im_start|>unknown\n<|im_end|>\n"


def test_quotes_do_not_link_to_other_conversations_or_later_messages(chats):
    for row in (chats[2][1], chats[None][0]):
        assert (row.quoted_passages, row.linked_passages) == (1, 0)


def test_links_quotes_without_broadcast_and_shuffles_text_once(
    spark, as_if_huge, capsys
):
    result = thread_messages(
        table(
            spark, [EMAIL_ROWS[0], EMAIL_ROWS[2], EMAIL_ROWS[3], EMAIL_ROWS[3]], SCHEMA
        )
    )
    links = result.select(
        "position", "turn", "parent_turn", "quoted_passages", "linked_passages"
    )
    assert sorted(map(tuple, links.collect())) == [
        (0, 0, None, 0, 0),
        (1, 2, 0, 1, 1),
        (2, 3, 2, 3, 3),
    ]
    result.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2


def test_does_not_shuffle_text_when_few_messages_need_reordering(spark, capsys):
    result = thread_messages(table(spark, [*EMAIL_ROWS[:2], EMAIL_ROWS[5]], SCHEMA))
    result.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    positions = result.select("position", "turn", "parent_turn").collect()
    assert sorted(map(tuple, positions)) == [(0, 0, None), (1, 1, 0), (2, 5, 1)]
