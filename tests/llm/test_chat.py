"""Tests for chat formatting. All turns, including delimiter injection attempts, are synthetic."""

import hashlib
import random
from itertools import groupby

from pyspark.sql.functions import col

from tagflow.llm.__main__ import main
from tagflow.llm.chat import format_conversations, parse_turns, extract_trained_texts
from tagflow.llm.queries import conversation_digests, read_table
from tests.llm.corpus import make_df, with_conflicting_columns
from tests.rows import collect_dicts, collect_sorted_tuples

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def parse_conversations(formatted):
    """Map each conversation ID to its (role, text) turns and the texts in its loss spans."""
    text = col("formatted")
    trained_texts_col = extract_trained_texts(text, col("loss_spans"))
    parsed = formatted.select("conv_id", parse_turns(text), trained_texts_col)
    return {
        conv_id: ([tuple(turn.values()) for turn in turns], trained_texts)
        for conv_id, turns, trained_texts in collect_sorted_tuples(
            parsed.toDF("key", "turns", "trained")
        )
    }


def test_merges_consecutive_turns_with_same_role(spark):
    rows = [
        (1, 2, "assistant", "b<|im_end|>"),
        (1, 0, "user", "é"),
        (1, 1, "assistant", "a"),
    ]
    [row] = collect_dicts(format_conversations(make_df(spark, rows, TURNS_SCHEMA)))
    assert row["formatted"] == (
        "<|im_start|>user\né<|im_end|>\n"
        "<|im_start|>assistant\na<|im_sep|>b<\\|im_end|><|im_end|>\n"
    )
    assert row["loss_spans"] == [
        {"start": 52, "length": 1},
        {"start": 63, "length": 12},
    ]


def test_adversarial_texts_and_roles_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        *"<|\\n\n>😀 ",
        "<|im_end|>\n",
        "<|im_start|>",
        "<|im_sep|>",
        "<\\|",
        "assistant",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    conversations = {
        conv_id: [
            (
                rng.choice(["user", "assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(1 + conv_id % 7)
        ]
        for conv_id in range(400)
    }
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    assert parse_conversations(
        format_conversations(make_df(spark, rows, TURNS_SCHEMA))
    ) == {
        conv_id: (turns, [text for role, text in turns if role == "assistant"])
        for conv_id, turns in conversations.items()
    }


def test_handles_nulls_ties_and_duplicates(spark):
    rows = [(1, None, "user", "last"), (1, 0, "user", "b"), *[(1, 0, "user", "a")] * 2]
    rows += [(1, 1, "assistant", None), (1, 2, None, "who"), (None, 0, "user", "lost")]
    turns_df = with_conflicting_columns(
        make_df(spark, rows, TURNS_SCHEMA), "turns formatted part"
    )
    user_turns = [("user", text) for text in "aab"]
    assert parse_conversations(format_conversations(turns_df)) == {
        1: ([*user_turns, ("assistant", ""), ("", "who"), ("user", "last")], [""]),
        None: ([("user", "lost")], []),
    }
    assert format_conversations(turns_df.limit(0)).isEmpty()


def test_formats_long_conversation_with_and_without_chunking(spark):
    turns = [(("user", "assistant")[n % 3 > 0], f"é{n} " * 20) for n in range(30_000)]
    turns[7] = ("assistant", "x" * 2_000_000)
    turns_df = make_df(
        spark, ((1, n, *turn) for n, turn in enumerate(turns)), TURNS_SCHEMA
    )
    trained_texts = [text for role, text in turns if role == "assistant"]
    unchunked = format_conversations(turns_df)
    assert parse_conversations(unchunked) == {1: (turns, trained_texts)}
    assert unchunked.first().formatted.count("<|im_start|>") == 20_000
    chunked = format_conversations(turns_df, turns_per_part=1_000).withColumn(
        "conv_id", col("part")
    )
    by_part = parse_conversations(chunked)
    assert [turn for part in range(30) for turn in by_part[part][0]] == turns


def test_digests_use_no_python_udfs(spark):
    rows = [(1, 0, "user", "q"), (1, 1, "assistant", "😀<|"), (1, 2, "assistant", "b")]
    digests = conversation_digests(make_df(spark, rows, TURNS_SCHEMA))
    transcript = "user\nq\nassistant\n😀<|\nassistant\nb\n"
    trained_text = "😀<|b"
    hashes = [
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, trained_text)
    ]
    assert collect_sorted_tuples(digests) == [(1, 3, hashes[0], 4, hashes[1], 77)]
    assert "Python" not in digests._jdf.queryExecution().executedPlan().toString()


def test_sample_digests_match_input_rows(spark, sample_dir):
    turns_df = read_table(spark, sample_dir, "conversations")
    expected = []
    rows = sorted(collect_sorted_tuples(turns_df, "conv_id", "turn", "role", "text"))
    for conv_id, turn_rows in groupby(rows, lambda row: row[0]):
        turns = [(role, text or "") for _, _, role, text in turn_rows]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        trained_text = "".join(text for role, text in turns if role == "assistant")
        hashes = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, trained_text)
        ]
        expected.append((conv_id, len(turns), hashes[0], len(trained_text), hashes[1]))
    assert (
        sorted(
            collect_sorted_tuples(
                conversation_digests(turns_df).drop("formatted_chars")
            )
        )
        == expected
    )


def test_cli_writes_job_output(spark, sample_dir, tmp_path, monkeypatch):
    monkeypatch.setattr("tagflow.llm.__main__.build_session", lambda: spark)
    main(["formatted_chats", sample_dir, str(tmp_path / "chats")])
    output_df = spark.read.parquet(str(tmp_path / "chats"))
    turns_df = read_table(spark, sample_dir, "conversations")
    assert collect_sorted_tuples(output_df, "conv_id") == collect_sorted_tuples(
        turns_df.select("conv_id").distinct()
    )
