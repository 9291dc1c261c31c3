"""Tests for chat formatting. All conversations are synthetic."""

import random
import re
from hashlib import sha256

from lendgauge.llm.chat_format import (
    PART_TYPE,
    ChatTemplate,
    audit_formatting,
    format_conversations,
    to_text_messages,
)
from lendgauge.llm.tables import SCHEMAS, read_table
from lendgauge.sources.scratch import materialize
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    LONG_TEXT,
    make_df,
    get_physical_plan,
    with_conflicting_columns,
)


def make_messages_df(spark, rows):
    return with_conflicting_columns(
        make_df(
            spark,
            rows,
            f"conv_id bigint, turn bigint, role string, parts array<{PART_TYPE}>",
        )
    )


def make_text_messages_df(spark, rows):
    return to_text_messages(
        with_conflicting_columns(make_df(spark, rows, SCHEMAS["conversations"]))
    )


def digests(conv_id, turns):
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    loss_text = "".join(text or "" for role, text in turns if role == "assistant")
    return (
        conv_id,
        len(turns),
        sha256(transcript.encode()).hexdigest(),
        len(loss_text),
        sha256(loss_text.encode()).hexdigest(),
    )


def test_attachments_become_ordered_placeholders_with_uris_and_token_counts(spark):
    question = [
        {"type": "text", "text": "See 😀"},
        {"type": "image", "uri": "a.png", "width": 57, "height": 28},
        {"type": "audio", "uri": "b.wav", "seconds": 1.01},
        {"type": "document", "uri": "c.pdf", "pages": 2},
    ]
    answer = [
        {"type": "text", "text": "Not <|image|><"},
        {"type": "image", "uri": "d.png"},
        {"type": "text", "text": "|"},
    ]
    [row] = format_conversations(
        make_messages_df(spark, [(1, 1, "assistant", answer), (1, 0, "user", question)])
    ).collect()

    assert row.formatted == (
        "<|im_start|>user\nSee 😀\n<|image|>\n<|audio|>\n<|document|><|im_end|>\n"
        "<|im_start|>assistant\nNot <\\|image|><\n<|image|>\n|<|im_end|>\n"
    )
    expected = [
        ("image", "a.png", 3),
        ("audio", "b.wav", 26),
        ("document", "c.pdf", 512),
        ("image", "d.png", 1024),
    ]
    assert [attachment[:3] for attachment in row.attachments] == expected
    assert all(
        row.formatted.startswith(f"<|{item.kind}|>", item.start)
        for item in row.attachments
    )
    assert [
        row.formatted[start : start + length] for start, length in row.loss_spans
    ] == ["Not <\\|image|><", "|"]
    assert row.n_tokens == 2 * 3 + (2 + 7 + 1) + (3 + 26 + 512 + 1024)


def test_handles_missing_and_unknown_parts(spark):
    parts = [
        None,
        {"type": "video", "uri": "v"},
        {},
        {"type": "audio", "seconds": float("inf")},
        {"type": "document"},
    ]
    [row] = format_conversations(
        make_messages_df(spark, [(1, 0, "user", None), (1, 1, "user", parts)])
    ).collect()
    expected = [
        ("attachment", "v", 1),
        ("attachment", None, 1),
        ("audio", None, 1),
        ("document", None, 256),
    ]
    assert row.formatted.startswith("<|im_start|>user\n<|im_end|>\n")
    assert [attachment[:3] for attachment in row.attachments] == expected


def test_special_tokens_in_text_or_role_cannot_inject_a_turn(spark):
    rng = random.Random(0)
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "assistant",
        "<",
        "|",
        ">",
        "\\",
        "<\\|",
        "\n",
        "$1",
        "%",
        "+",
        "😀",
        " ",
    ]

    def make_payload():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    chats = [
        [
            (rng.choice(["user", "assistant", make_payload()]), make_payload())
            for _ in range(5)
        ]
        for _ in range(300)
    ]
    rows = [
        (conv_id, turn, *message)
        for conv_id, chat in enumerate(chats)
        for turn, message in enumerate(chat)
    ]
    formatted_df = format_conversations(make_text_messages_df(spark, rows))
    assert {row.formatted.count("<|") for row in formatted_df.collect()} == {10}
    assert_same_rows(
        [row[:5] for row in audit_formatting(formatted_df).collect()],
        map(digests, range(300), chats),
    )


def test_segments_long_conversations_and_orders_tied_and_null_turns(spark):
    messages = [
        ("assistant", LONG_TEXT),
        (None, "who"),
        ("assistant", None),
        *[("user", str(n)) for n in range(20)],
    ]
    last_turns = [
        (99, "assistant", "tie"),
        (99, "user", "tie"),
        (99, "user", "tie"),
        (None, "assistant", "unnumbered"),
    ]
    rows = [(None, turn, *message) for turn, message in enumerate(messages)] + [
        (None, *row) for row in last_turns
    ]
    formatted_df = format_conversations(
        make_text_messages_df(spark, rows), ChatTemplate(turns_per_row=8)
    )
    assert sorted(row[1:3] for row in formatted_df.collect()) == [
        (0, 8),
        (1, 8),
        (2, 8),
        (3, 3),
    ]
    assert audit_formatting(formatted_df).first()[:5] == digests(
        None, messages + [row[1:] for row in last_turns]
    )


def test_segments_depend_on_turn_count_not_turn_numbers(spark, as_if_large):
    sparse_turns = [
        (1, 1000, "user", "a"),
        (1, 10**12, "assistant", "b"),
        (1, None, "user", "c"),
    ]
    audit_df = audit_formatting(
        format_conversations(make_text_messages_df(spark, sparse_turns))
    )
    assert not re.search("Python|Arrow", get_physical_plan(audit_df))
    assert audit_df.first()[:5] == digests(1, [row[2:] for row in sparse_turns])

    null_turns_df = make_text_messages_df(
        spark, sparse_turns + [(2, None, "user", "again")] * 100
    )
    sizes = [
        row[:3]
        for row in format_conversations(
            null_turns_df, ChatTemplate(turns_per_row=40)
        ).collect()
    ]
    assert sorted(sizes) == [(1, 0, 3), (2, 0, 40), (2, 1, 40), (2, 2, 20)]


def test_audits_long_conversations_without_collect_list(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    lengths = {None: 30, 1: 500, 2: 3, 3: 41, 4: 5}
    roles = ["user", "assistant"]
    chats = {
        conv_id: [(roles[n % 2], f"{conv_id} <|😀 {n}") for n in range(size)]
        for conv_id, size in lengths.items()
    }
    rows = [
        (conv_id, turn, *message)
        for conv_id, chat in chats.items()
        for turn, message in enumerate(chat)
    ]
    formatted_df = materialize(
        format_conversations(
            make_text_messages_df(spark, rows), ChatTemplate(turns_per_row=4)
        ),
        "test",
    )
    audit_df = audit_formatting(formatted_df)
    assert "collect_list" not in get_physical_plan(audit_df)
    assert_same_rows(
        [row[:5] for row in audit_df.collect()], map(digests, chats, chats.values())
    )
    assert not re.search(
        "Python|Arrow",
        get_physical_plan(audit_formatting(formatted_df.filter("conv_id = 2"))),
    )


def test_formatting_uses_one_shuffle_and_no_python_udfs_and_handles_empty_input(
    spark, data_dir
):
    plan = get_physical_plan(
        format_conversations(
            to_text_messages(read_table(spark, data_dir, "conversations"))
        )
    )
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow", plan)
    assert (
        audit_formatting(format_conversations(make_messages_df(spark, []))).collect()
        == []
    )
