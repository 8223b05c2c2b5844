"""Tests for chat event replay and template rendering. All conversations here are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest

from tests.llm.corpus import with_conflicting_columns
from tillhouse.llm import queries
from tillhouse.llm.chats import ChatTemplate, turns_to_events, format_chats
from tillhouse.llm.digests import chat_digests
from tillhouse.llm.tables import read_corpus

EVENTS_SCHEMA = "conv_id long, seq long, turn long, message_id long, kind string, role string, text string"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def parse_rendered_chats(rendered_df, template=ChatTemplate()) -> dict:
    turns = defaultdict(list)
    for part in rendered_df.sort("part", "piece").collect():
        turns[part.conv_id] += template.parse(part.text)
    return turns


def replay_sequentially(events) -> dict:
    chats = defaultdict(dict)
    for conv_id, _, turn, message_id, kind, role, text in sorted(set(events)):
        messages, key = chats[conv_id], (turn, message_id)
        if kind == "regenerate":
            messages |= {
                other_key: None for other_key in messages if other_key[0] >= turn
            }
        if kind != "delta":
            messages[key] = None if kind == "delete" else (turn, role, text)
        elif previous := messages.get(key, (turn, role, "")):
            messages[key] = turn, role, previous[2] + text
    active_messages = {
        conv_id: sorted(filter(None, messages.values()))
        for conv_id, messages in chats.items()
    }
    return {
        conv_id: [message[1:] for message in messages]
        for conv_id, messages in active_messages.items()
        if messages
    }


def test_applies_deltas_edits_and_regenerations(spark):
    events = [
        (1, 1, 0, 10, "message", "user", "Helo"),
        (1, 2, 1, 11, "message", "assistant", "What?"),
        (1, 3, 2, 12, "message", "user", "Never mind"),
        (1, 4, 0, 10, "edit", None, "Hello"),
        (1, 5, 1, 11, "regenerate", None, None),
        *[(1, 7, 1, 11, "delta", None, " </s> there")] * 2,
        (1, 6, 1, 11, "delta", None, "Hi"),
        (1, 8, 1, 11, "typing", None, "..."),
    ]
    (part,) = format_chats(
        with_conflicting_columns(spark.createDataFrame(events, EVENTS_SCHEMA))
    ).collect()
    assert part.text == "<|user|>\nHello</s>\n<|assistant|>\nHi <\\/s> there</s>\n"
    assert [part.text[start:stop] for start, stop in part.loss_spans] == [
        "Hi <\\/s> there"
    ]


@pytest.mark.parametrize(
    "turns_per_part, max_events", [(2, 10_000), (256, 10_000), (2, 12), (256, 1)]
)
def test_random_event_logs_match_sequential_replay(spark, turns_per_part, max_events):
    rng, events = random.Random(1), []
    for seq in range(1500):
        turn = rng.randrange(9)
        kind = rng.choice(
            ["message"] * 4 + ["delta"] * 6 + ["edit", "regenerate", "delete"]
        )
        events.append(
            (
                rng.randrange(30),
                seq,
                turn,
                rng.randrange(2),
                kind,
                f"role{turn % 2}",
                f"<{seq}>",
            )
        )
    events += rng.sample(events, 200)
    rng.shuffle(events)
    rendered_df = format_chats(
        spark.createDataFrame(events, EVENTS_SCHEMA),
        turns_per_part=turns_per_part,
        max_events=max_events,
    )
    assert parse_rendered_chats(rendered_df) == replay_sequentially(events)


@pytest.mark.parametrize(
    "template",
    [
        ChatTemplate(),
        ChatTemplate("<|im_start|>", "<|im_sep|>", "<|im_end|>", ("</s>",)),
    ],
)
def test_adversarial_texts_and_roles_round_trip_without_control_token_injection(
    spark, template
):
    rng = random.Random(2)
    fragments = [
        *template.controls,
        "\\",
        "<",
        "|",
        ">",
        "/s>",
        "\n",
        "😀",
        "$0",
        "\\E",
        " ",
        "assistant",
    ]

    def make_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    turns = [
        (
            i // 5,
            i % 5,
            rng.choice(["assistant", make_adversarial_text()]),
            make_adversarial_text(),
        )
        for i in range(1000)
    ]
    rendered_parts = format_chats(
        turns_to_events(spark.createDataFrame(turns, TURNS_SCHEMA)), template
    ).collect()
    assert len(rendered_parts) == 200
    for part in rendered_parts:
        expected_turns = [turn[2:] for turn in turns if turn[0] == part.conv_id]
        assert list(template.parse(part.text)) == expected_turns
        assert part.text.count(template.closing.strip()) == 5
        assert not [token for token in template.reserved if token in part.text]
        loss_texts = [
            template.unescape(part.text[start:stop]) for start, stop in part.loss_spans
        ]
        assert loss_texts == [
            text for role, text in expected_turns if role == "assistant"
        ]


def test_preserves_null_tied_and_duplicate_turns(spark):
    turns = [
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, None, None, None),
        (None, -3, "x", "y"),
    ]
    assert parse_rendered_chats(
        format_chats(turns_to_events(spark.createDataFrame(turns, TURNS_SCHEMA)))
    ) == {
        1: [("", ""), ("user", "a"), ("user", "a"), ("user", "b")],
        None: [("x", "y")],
    }
    assert (
        chat_digests(format_chats(spark.createDataFrame([], EVENTS_SCHEMA))).collect()
        == []
    )


def test_large_conversation_is_rendered_in_parts_and_hashed_as_a_whole(spark):
    turns = [
        (1, turn, "assistant" if turn % 2 else "user", f"é{turn}\\")
        for turn in range(5_000)
    ]
    turns.append((1, 5_001, "assistant", "long " * 400_000))
    rendered_df = format_chats(
        turns_to_events(spark.createDataFrame(turns, TURNS_SCHEMA))
    )
    assert rendered_df.count() == 20
    transcript = "".join(f"{role}\n{text}\n" for _, _, role, text in turns)
    loss_text = "".join(text for _, _, role, text in turns if role == "assistant")
    transcript_digest, loss_digest = (
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    )
    (digest_row,) = chat_digests(rendered_df).collect()
    assert digest_row[:5] == (
        1,
        len(turns),
        transcript_digest,
        len(loss_text),
        loss_digest,
    )


@pytest.mark.parametrize("turn", [7, None])
def test_skewed_turn_is_rendered_in_bounded_pieces(spark, turn):
    texts = ["again"] * 20_000 + [f"é{i}" for i in range(15_000)]
    turns = [(1, turn, "assistant", text) for text in texts] + [(2, 0, "user", "alone")]
    rendered_df = format_chats(
        turns_to_events(spark.createDataFrame(turns, TURNS_SCHEMA))
    )
    assert max(len(piece.loss_spans) for piece in rendered_df.collect()) == 256
    skewed_chat, single_turn_chat = chat_digests(rendered_df).sort("conv_id").collect()
    assert (skewed_chat.n_turns, single_turn_chat.n_turns) == (len(texts), 1)
    assert (
        skewed_chat.loss_sha256
        == hashlib.sha256("".join(sorted(texts)).encode()).hexdigest()
    )


def test_corpus_conversations_round_trip(spark, tables_dir):
    expected = defaultdict(list)
    for row in read_corpus(spark, tables_dir, "conversations").sort("turn").collect():
        expected[row.conv_id].append((row.role, row.text))
    assert parse_rendered_chats(queries.formatted_chats(spark, tables_dir)) == expected


@pytest.mark.parametrize("closing", ["\n", "##", "<\\s>"])
def test_rejects_unparseable_template(closing):
    with pytest.raises(ValueError):
        ChatTemplate(closing=closing)
