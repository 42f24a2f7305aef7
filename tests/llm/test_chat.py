import hashlib
import itertools
import random

from pyspark.sql import functions as F

from courtcast.llm import chat
from courtcast.llm.queries import conversation_digests
from tests.llm.corpus import EDGE_CASE_TEXTS, add_conflicting_columns
from tests.support import assert_same_rows, collect_by_key, make_df, get_physical_plan

# All conversations in this file are synthetic test data.


def turns(spark, rows):
    schema = {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"}
    return make_df(spark, schema, rows)


def parse_formatted_examples(examples):
    formatted = F.col("formatted")
    loss_texts = chat.extract_loss_texts(formatted, F.col("loss_spans"))
    return examples.withColumns(
        {"turns": chat.parse_turns(formatted), "losses": loss_texts}
    )


def test_merges_consecutive_turns_with_same_role(spark):
    rows = [
        (1, 2, "assistant", "Yes?"),
        (1, 0, "user", "</s> a<b"),
        (1, 1, "assistant", "😀"),
    ]
    example = chat.format_conversations(turns(spark, rows)).first()
    assert example.formatted == (
        r"<s><|im_start|>user<|im_sep|><\/s> a<b<|im_end|>"
        "<|im_start|>assistant<|im_sep|>😀<|im_next|>Yes?<|im_end|></s>"
    )
    assert example.n_messages == 2
    encoded = example.formatted.encode()
    assert [
        encoded[start : start + length].decode() for start, length in example.loss_spans
    ] == ["😀", "Yes?"]


def test_adversarial_texts_and_roles_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        *chat.CONTROL_STRINGS,
        *"<[\\\n$1",
        "/s>",
        "INST]",
        "|im_end|>",
        "<|im_",
        "<\\",
    ]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    def generate_role():
        return rng.choice(
            ["user", "assistant", "assistant", None, generate_adversarial_text()]
        )

    conversations = {
        i: [
            (generate_role(), generate_adversarial_text())
            for _ in range(rng.randint(1, 8))
        ]
        for i in range(300)
    }
    conversations[None] = [("assistant", text) for text in EDGE_CASE_TEXTS]
    rows = [
        (i, n, *turn)
        for i, conversation in conversations.items()
        for n, turn in enumerate(conversation)
    ]
    rng.shuffle(rows)
    examples = parse_formatted_examples(
        chat.format_conversations(add_conflicting_columns(turns(spark, rows)))
    )
    assert "Python" not in get_physical_plan(examples)
    for conv_id, example in collect_by_key(examples, "conv_id").items():
        conversation = [
            (role or "", text or "") for role, text in conversations.pop(conv_id)
        ]
        assert list(map(tuple, example.turns)) == conversation
        assert example.losses == [
            text for role, text in conversation if role == "assistant"
        ]
        assert (
            example.formatted.count("</s>") == 1 and "[INST]" not in example.formatted
        )
    assert not conversations


def test_orders_null_tied_and_duplicate_turns_deterministically(spark):
    rows = [
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (1, 1, "user", "a"),
        (1, None, "user", "z"),
    ]
    example = parse_formatted_examples(
        chat.format_conversations(turns(spark, rows))
    ).first()
    assert [turn.text for turn in example.turns] == ["z", "a", "a", "b"]


def reference_digests(conversation):
    transcript = "".join(f"{role}\n{text}\n" for _, role, text in conversation)
    loss_text = "".join(text for _, role, text in conversation if role == "assistant")
    messages = (
        f"<|im_start|>{role}<|im_sep|>{'<|im_next|>'.join(turn[2] for turn in group)}<|im_end|>"
        for role, group in itertools.groupby(conversation, lambda turn: turn[1])
    )
    transcript, loss_digest = (
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    )
    return (
        len(conversation),
        transcript,
        len(loss_text),
        loss_digest,
        len(f"<s>{''.join(messages)}</s>"),
    )


def test_emits_one_example_per_conversation_regardless_of_turn_numbers_or_length(spark):
    roles = random.Random(1).choices(["user", "assistant"], k=20_000)
    conversations = [
        [(1000, "user", "Why?"), (2000, "assistant", "Därum.")],
        [(1022, "user", "a"), (1023, "assistant", "b"), (1024, "assistant", "c")],
        [
            (turn_number, role, f"é{turn_number}")
            for turn_number, role in enumerate(roles)
        ],
        *([(n, "assistant", "x") for n in range(size)] for size in (1, 2, 7, 8, 9)),
    ]
    rows = [
        (conv_id, *turn)
        for conv_id, conversation in enumerate(conversations)
        for turn in conversation
    ]
    expected = [
        (conv_id, *reference_digests(conversation))
        for conv_id, conversation in enumerate(conversations)
    ]
    assert_same_rows(conversation_digests(turns(spark, rows)).collect(), expected)


def test_splits_long_conversations_when_turn_limit_is_set(spark):
    rows = [(1, 7 * n, ("user", "assistant")[n % 2], str(n)) for n in range(2500)]
    parts = (
        parse_formatted_examples(chat.format_conversations(turns(spark, rows), 1024))
        .orderBy("part")
        .collect()
    )
    assert [len(part.turns) for part in parts] == [1024, 1024, 452]
    assert [turn.text for part in parts for turn in part.turns] == [
        row[3] for row in rows
    ]


def test_empty_table(spark):
    assert chat.format_conversations(turns(spark, [])).count() == 0
