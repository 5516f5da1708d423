"""Tests for reconstructing conversations from quoted text. All messages are synthetic."""

import random
import textwrap
from collections import Counter

import pyarrow as pa

from gaugeline.llm.quotations import build_conversations
from tests.llm.corpus import generate_text, table, with_clashing_columns


def create_messages_df(spark, rows):
    return table(
        spark,
        rows,
        message_id=pa.int64(),
        sent_at=pa.int64(),
        text=pa.string(),
        role=pa.string(),
    )


def quote_text(text, prefix="> "):
    return "\n".join(prefix + line for line in text.split("\n"))


def test_reconstructs_thread_from_rewrapped_partial_and_nested_quotes(spark):
    question = "The pump on line four stops every night. Has anyone seen this before?"
    answer = "Check the pressure valve first, it sticks when cold."
    missing_reply = f"{quote_text(answer)}\nA reply that the archive does not hold."
    rows = [
        (50, 1, question, "user"),
        (
            40,
            2,
            f"On Monday, Kim wrote:\r\n{quote_text(textwrap.fill(question.upper(), 25))}\r\n\r\n{answer}",
            "assistant",
        ),
        (30, 3, "Well.\n>Has anyone seen this before?\nYes, twice.", "assistant"),
        (
            20,
            4,
            f"That was it!\n\n{quote_text(quote_text(question))}\n{quote_text(answer)}",
            "user",
        ),
        (10, 5, f"{quote_text(missing_reply, '>')}\nSame here: x > y.", "user"),
        (
            60,
            6,
            "Something else entirely.\n> Words that nobody here has written.",
            "user",
        ),
    ]
    turns = sorted(build_conversations(create_messages_df(spark, rows)).collect())
    assert [(*row[:5], row.text) for row in turns] == [
        (50, 0, 0, 50, None, question),
        (50, 1, 1, 40, 50, answer),
        (50, 2, 1, 30, 50, "Well.\n\nYes, twice."),
        (50, 3, 2, 20, 40, "That was it!"),
        (50, 4, 2, 10, 40, "Same here: x > y."),
        (60, 0, 0, 60, None, "Something else entirely."),
    ]
    assert turns[3].rendered == "<|user|>\nThat was it!<|end|>\n"


def test_quotes_disambiguate_identical_replies_and_never_match_later_messages(spark):
    first_reply, second_reply = (
        f"Thanks!\n{quote_text(generate_text(seed))}" for seed in (1, 2)
    )
    texts = [
        f"Early.\n{quote_text(generate_text(1))}",
        generate_text(1),
        generate_text(2),
        first_reply,
        second_reply,
        f"Welcome.\n{quote_text(first_reply)}",
    ]
    turns = build_conversations(
        create_messages_df(
            spark, [(message_id, 0, text) for message_id, text in enumerate(texts)]
        )
    ).collect()
    assert {row.message_id: row.parent_id for row in turns} == {
        0: None,
        1: None,
        2: None,
        3: 1,
        4: 2,
        5: 3,
    }


def test_handles_deep_reply_chain_and_high_fan_out(spark):
    chain_rows = [
        (n, n, f"{generate_text(n, 8)}\n{quote_text(generate_text(n - 1, 8))}")
        for n in range(1, 41)
    ]
    fan_out_rows = [
        (n, n, f"Me too.\n{quote_text(generate_text(1, 8))}") for n in range(100, 1100)
    ]
    turns = sorted(
        build_conversations(
            create_messages_df(spark, chain_rows + fan_out_rows)
        ).collect()
    )
    assert [row[:2] for row in turns] == [(1, position) for position in range(1040)]
    assert [row.message_id for row in turns] == [1, 2, *range(100, 1100), *range(3, 41)]
    assert turns[-1].turn == 39


def test_recovers_ancestry_from_fully_quoted_threads_with_missing_messages(spark):
    rng, texts, ancestors = random.Random(0), [], []
    for message_id in range(120):
        parent_id = (
            rng.randrange(max(message_id - 3, 0), message_id)
            if message_id % 30
            else None
        )
        texts.append(
            generate_text(message_id, 8)
            + ("" if parent_id is None else f"\n{quote_text(texts[parent_id])}")
        )
        ancestors.append(
            [] if parent_id is None else [*ancestors[parent_id], parent_id]
        )
    retained_ids = set(rng.sample(range(120), 90))
    lineages = {
        message_id: [
            ancestor_id
            for ancestor_id in ancestors[message_id]
            if ancestor_id in retained_ids
        ]
        for message_id in retained_ids
    }
    turns = build_conversations(
        create_messages_df(
            spark,
            [
                (message_id, message_id, texts[message_id])
                for message_id in retained_ids
            ],
        )
    ).collect()
    assert {
        row.message_id: (row.conversation_id, row.parent_id, row.turn, row.text)
        for row in turns
    } == {
        message_id: (
            [*lineage, message_id][0],
            [None, *lineage][-1],
            len(lineage),
            generate_text(message_id, 8),
        )
        for message_id, lineage in lineages.items()
    }


def test_edge_case_rows(spark):
    long_text = generate_text(1, 60_000)
    reply = (4, 2, f"Yes.\n{quote_text(long_text)}")
    rows = [
        (1, None, None),
        (2, 1, ""),
        (3, None, long_text),
        reply,
        reply,
        (None, 3, "No.\n> Yes."),
        (5, 4, ">>>\n> ?!"),
    ]
    turns = build_conversations(
        with_clashing_columns(create_messages_df(spark, rows))
    ).collect()
    assert Counter((*row[:5], row.text) for row in turns) == Counter(
        [
            (1, 0, 0, 1, None, ""),
            (2, 0, 0, 2, None, ""),
            (3, 0, 0, 3, None, long_text),
            (3, 1, 1, 4, 3, "Yes."),
            (3, 2, 1, 4, 3, "Yes."),
            (3, 3, 2, None, 4, "No."),
            (5, 0, 0, 5, None, ""),
        ]
    )
    assert all(row.rendered.startswith("<|unknown|>\n") for row in turns)


def test_empty_input(spark):
    assert build_conversations(create_messages_df(spark, [])).count() == 0
