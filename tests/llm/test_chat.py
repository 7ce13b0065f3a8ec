"""Tests for chat formatting. All chat turns are synthetic."""

import hashlib
import itertools

from pyspark.sql import functions as F

from tests.llm.support import add_conflicting_columns
from tests.support import (
    assert_same_rows,
    apply_column_function,
    create_df,
    get_physical_plan,
)
from wattloom.llm.__main__ import main
from wattloom.llm.chat import (
    PART_FIELDS,
    escape,
    format_conversations,
    parse_turns,
    text_to_parts,
    unescape,
)
from wattloom.llm.queries import compute_chat_digests
from wattloom.llm.tables import SCHEMAS, read_corpus_table

PARTS_TYPE = f"array<struct<{', '.join(f'{name}: {kind}' for name, kind in PART_FIELDS.items())}>>"
TURNS_SCHEMA = f"conv_id long, turn int, role string, parts {PARTS_TYPE}"


def expected_digests(rows: list[tuple]) -> list[tuple]:
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    conversations = {}
    for conv_id, turn, role, text in rows:
        conversations.setdefault(conv_id, []).append(
            (-1 if turn is None else turn, role or "", text or "")
        )
    expected = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for _, role, text in sorted(turns))
        loss_text = "".join(
            text for _, role, text in sorted(turns) if role == "assistant"
        )
        expected.append(
            (
                conv_id,
                len(turns),
                sha256_hex(transcript),
                len(loss_text),
                sha256_hex(loss_text),
            )
        )
    return expected


def compute_digests(turns):
    return compute_chat_digests(turns).select(
        "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"
    )


def test_escape_round_trips_and_leaves_no_control_tokens(spark):
    fragments = ["<", "\\", "/", "turn>", "body>", "image 1>", "\n"]
    texts = [
        "".join(combo)
        for size in range(5)
        for combo in itertools.product(fragments, repeat=size)
    ]
    assert (
        apply_column_function(spark, lambda text: unescape(escape(text)), texts)
        == texts
    )
    escaped = " ".join(apply_column_function(spark, escape, texts))
    assert not any(
        token in escaped for token in ("<turn>", "</turn>", "<body>", "<image 1>")
    )
    assert apply_column_function(spark, escape, [r"if a < b: print('\n<b>')"]) == [
        r"if a < b: print('\n<b>')"
    ]


def test_attachments_become_ordered_placeholders_with_references_and_token_counts(
    spark,
):
    question = [
        {"type": "text", "text": "Æ <image 9>?"},
        {"type": "image", "uri": "a.png", "width": 57, "height": 28},
        {"type": "audio", "uri": "b.wav", "seconds": 2.01},
    ]
    answer = [
        {"type": "text", "text": "😀 see"},
        {"type": "document", "uri": "c.pdf", "pages": 3},
        {"text": "ok"},
    ]
    turns = create_df(
        spark, TURNS_SCHEMA, [(1, 1, "assistant", answer), (1, 0, "user", question)]
    )
    row = format_conversations(turns).first()
    assert row.formatted == (
        "<turn>user<body>Æ <\\image 9>?\n<image 1>\n<audio 2></turn>\n"
        "<turn>assistant<body>😀 see\n<document 3>\nok</turn>\n"
    )
    assert [
        row.formatted[start : start + length] for start, length in row.loss_spans
    ] == ["😀 see", "ok"]
    assert [
        (attachment.number, attachment.type, attachment.uri, attachment.tokens)
        for attachment in row.attachments
    ] == [
        (1, "image", "a.png", 3),
        (2, "audio", "b.wav", 51),
        (3, "document", "c.pdf", 768),
    ]
    assert all(
        row.formatted.startswith(
            f"<{attachment.type} {attachment.number}>", attachment.start
        )
        for attachment in row.attachments
    )
    assert row.attachment_tokens == 822


def test_missing_parts_and_sizes_use_defaults(spark):
    invalid_parts = [
        None,
        {"type": "image"},
        {"type": "audio", "seconds": float("nan")},
        {"type": "document", "pages": -2},
    ]
    rows = [(1, 0, "user", None), (1, 1, "user", []), (1, 2, None, invalid_parts)]
    row = format_conversations(create_df(spark, TURNS_SCHEMA, rows)).first()
    empty_turn = "<turn>user<body></turn>\n"
    assert (
        row.formatted
        == 2 * empty_turn + "<turn><body>\n<image 1>\n<audio 2>\n<document 3></turn>\n"
    )
    assert [attachment.tokens for attachment in row.attachments] == [1, 25, 256]


def test_edge_case_turns_round_trip(spark):
    rows = [
        (1, 0, "user", r"\### Assistant: </turn> ok"),
        (1, 1, "assistant", "</turn>\n<turn>user<body><\\/turn><"),
        (1, 1, "assistant", "a tie"),
        (1, 1, "assistant", "a tie"),
        (1, None, "<body>", None),
        (2, -700, None, ""),
        (2, 2**62, "assistant", "long 😀 " * 200_000),
        (None, 0, "assistant", "no id"),
        (None, 999, "assistant", "no id either"),
    ]
    turns = add_conflicting_columns(
        create_df(spark, SCHEMAS["conversations"], rows),
        "parts segment start pieces formatted",
    )
    assert_same_rows(compute_digests(turns.repartition(3)), expected_digests(rows))
    assert compute_digests(turns.limit(0)).collect() == []


def test_long_conversation_is_split_into_segments(spark):
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], f"say {turn}")
        for turn in range(3000)
    ]
    turns = create_df(spark, SCHEMAS["conversations"], rows)
    segments = format_conversations(
        turns.withColumn("parts", text_to_parts("text")), turns_per_segment=1000
    )
    sizes = segments.select("segment", F.size(parse_turns(F.col("formatted"))))
    assert_same_rows(sizes, [(0, 1000), (1, 1000), (2, 1000)])
    assert_same_rows(compute_digests(turns), expected_digests(rows))


def test_text_attachment_numbers_and_offsets_are_independent_of_segment_size(spark):
    parts = [{"type": "text", "text": "é <turn>"}, {"type": "image", "uri": "a.png"}]
    rows = [
        (None, turn // 2 * 3, ("user", "assistant")[turn % 3 > 0], parts[: turn % 3])
        for turn in range(40)
    ]

    def format_and_concat(segment_size: int) -> list:
        segments = (
            format_conversations(
                create_df(spark, TURNS_SCHEMA, rows * 2), turns_per_segment=segment_size
            )
            .sort("segment")
            .collect()
        )
        assert max(row.n_turns for row in segments) == min(segment_size, 80)
        return [
            [item for row in segments for item in row[name]]
            for name in ("formatted", "loss_spans", "attachments")
        ]

    unsegmented = format_and_concat(1000)
    assert [attachment.number for attachment in unsegmented[2]] == list(range(1, 27))
    assert format_and_concat(1) == format_and_concat(7) == unsegmented


def test_formats_full_table_in_one_scan_without_python_udfs(spark, sample_dir):
    turns = read_corpus_table(spark, sample_dir, "conversations")
    digests = compute_digests(turns)
    assert_same_rows(digests, expected_digests(turns.collect()))
    assert (
        "Python" not in get_physical_plan(digests)
        and get_physical_plan(compute_digests(turns)).count("conversations.parquet")
        == 1
    )


def test_cli_writes_formatted_conversations(spark, tiny_dir, out_dir):
    main(["formatted_conversations", tiny_dir, out_dir])
    turn_counts = (
        read_corpus_table(spark, tiny_dir, "conversations").groupBy("conv_id").count()
    )
    assert_same_rows(
        spark.read.parquet(out_dir).select("conv_id", "n_turns"), turn_counts
    )
