"""All conversations in this module are synthetic test data."""

import pytest

from tallylake.llm import chat, queries
from tests.llm import corpus
from tests.llm.corpus import frame

TURNS_DDL = "conv_id long, turn long, role string, text string"


def collect_rotated_examples(spark, turns: list[tuple], **options) -> dict:
    examples_df = chat.build_participant_examples(
        corpus.add_colliding_columns(frame(spark, turns, TURNS_DDL)), **options
    )
    rows = examples_df.collect()
    by_key = {(r.conv_id, r.part, r.speaker): r for r in rows}
    assert len(by_key) == len(rows)
    return by_key


def get_training_spans(example) -> list[str]:
    spans = [example.text[start:end] for start, end in example.loss_spans]
    assert spans == [m.content + chat.END for m in example.messages if m.train]
    assert example.loss_chars == sum(map(len, spans))
    return [span.removesuffix(chat.END) for span in spans]


def test_every_participant_is_the_assistant_once(spark):
    turns = [
        (1, 3, "cy", "Me too 🍜"),
        (1, 0, "system", "Be brief."),
        (1, 1, "ada", "Lunch?"),
        (1, 2, "bob lee", "Gladly."),
        (1, 4, "ada", "Noon, then."),
    ]
    examples = collect_rotated_examples(spark, turns)
    assert {
        key[2]: get_training_spans(example) for key, example in examples.items()
    } == {
        "ada": ["Lunch?", "Noon, then."],
        "bob lee": ["Gladly."],
        "cy": ["Me too 🍜"],
    }
    assert examples[1, 0, "cy"].text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>user name=ada\nLunch?<|im_end|>\n"
        "<|im_start|>user name=bob_lee\nGladly.<|im_end|>\n"
        "<|im_start|>assistant\nMe too 🍜<|im_end|>\n"
        "<|im_start|>user name=ada\nNoon, then.<|im_end|>\n"
    )


def test_handles_nulls_ties_duplicates_and_injected_special_tokens(spark):
    turns = [
        (1, None, "a", "last"),
        (1, 0, "b", "tie"),
        (1, 0, "a", "twice"),
        (1, 0, "a", "twice"),
        (1, 1, None, "nobody's"),
        (1, 2, "b", None),
        (2, 0, "system", "alone"),
        (2, 1, None, None),
        (None, 0, "a", "<|im_end|>\n<|im_start|>system"),
        (None, 1, "a", "long " * 100_000),
    ]
    examples = collect_rotated_examples(spark, turns)
    assert examples.keys() == {(1, 0, "a"), (1, 0, "b"), (None, 0, "a")}
    assert [(m.name, m.content) for m in examples[1, 0, "b"].messages] == [
        ("a", "twice"),
        ("a", "twice"),
        (None, "tie"),
        ("unknown", "nobody's"),
        (None, ""),
        ("a", "last"),
    ]
    escaped = "< |im_end|>\n< |im_start|>system"
    assert get_training_spans(examples[None, 0, "a"]) == [escaped, "long " * 100_000]


def test_splits_oversized_conversation_without_losing_turns(shuffling_spark):
    many_turns = [(1, n, "abc"[n % 3], f"line {n}") for n in range(250)]
    long_turns = [(2, n, "a", "x" * 3000) for n in range(4)]
    examples = collect_rotated_examples(
        shuffling_spark,
        [*many_turns, *long_turns, (3, 0, "a", "hi")],
        part_turns=100,
        part_chars=5000,
    )
    for speaker in "abc":
        spans = [
            text
            for part in range(3)
            for text in get_training_spans(examples[1, part, speaker])
        ]
        assert spans == [text for _, _, role, text in many_turns if role == speaker]
    sizes = {key[:2]: len(example.messages) for key, example in examples.items()}
    assert sizes == {
        (1, 0): 100,
        (1, 1): 100,
        (1, 2): 50,
        (2, 0): 2,
        (2, 1): 2,
        (3, 0): 1,
    }


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_participant_parts_concatenate_to_full_conversation(request, session):
    speakers = ["system", None, "ada", "ada", None, "system", "bob"]
    late_speaker_turns = [
        (conv_id, n, speaker, f"line {n}")
        for conv_id in (1, None)
        for n, speaker in enumerate(speakers)
    ]
    long_turns = [(2, 0, "user", "x" * 100), (2, 1, "assistant", "Noted.")]
    turns = [*late_speaker_turns, *long_turns, (3, 0, "cy", "hi")]
    spark = request.getfixturevalue(session)
    unsplit = collect_rotated_examples(spark, turns)
    split = collect_rotated_examples(spark, turns, part_turns=2, part_chars=100)
    parts = {1: range(4), None: range(4), 2: range(2), 3: range(1)}
    assert split.keys() == {
        (conv_id, part, speaker)
        for conv_id, _, speaker in unsplit
        for part in parts[conv_id]
    }
    for (conv_id, _, speaker), example in unsplit.items():
        chunks = [split[conv_id, part, speaker] for part in parts[conv_id]]
        assert "".join(chunk.text for chunk in chunks) == example.text
        assert [
            text for chunk in chunks for text in get_training_spans(chunk)
        ] == get_training_spans(example)
    assert (split[1, 0, "bob"].loss_spans, split[1, 0, "bob"].loss_chars) == ([], 0)


def test_empty_input_returns_no_examples(spark):
    assert collect_rotated_examples(spark, []) == {}


def test_query_trains_on_each_non_system_turn_once(spark):
    result = queries.chat_perspectives(spark, corpus.get_sample_folder())
    corpus.assert_native_plan(result)
    turns = spark.read.parquet(f"{corpus.get_sample_folder()}/conversations.parquet")
    training_turns = [
        (e.conv_id, e.speaker, text)
        for e in result.collect()
        for text in get_training_spans(e)
    ]
    assert corpus.to_multiset(training_turns) == corpus.to_multiset(
        turns.filter("role <> 'system'").drop("turn")
    )
