"""Conversations survive formatting, whatever their texts hold."""

import hashlib
import itertools

from verdant.llm.chat import format_conversations, read_formatted
from verdant.llm.jobs import formatted_digests

SCHEMA = "conv_id long, turn long, role string, text string, segments string"


def test_round_trip_of_hostile_texts(spark):
    # Made up for the test: pieces of control strings and escape codes in every order.
    parts = ["\\", "#", "###", "</turn>", "</turn>\n", "\\b", "\\h", "t", ":\n", "\n", "é😀", ""]
    texts = ["".join(p) for p in itertools.product(parts, repeat=3)]
    rows = [(i // 8, i % 8, ["user", "assistant", "a\\b:\n###</turn>"][i % 3], t, "x") for i, t in enumerate(texts)]
    read = {r.conv_id: r for r in read_formatted(format_conversations(spark.createDataFrame(rows, SCHEMA))).collect()}
    for conv, group in itertools.groupby(rows, key=lambda r: r[0]):
        group = list(group)
        assert [(t.role, t.text) for t in read[conv].turns] == [(r[2], r[3]) for r in group]
        assert read[conv].loss_text == "".join(r[3] for r in group if r[2] == "assistant")


def test_order_nulls_and_repeats(spark):
    rows = [(1, 1, "assistant", "b", None), (1, 0, "user", "a", None), (2, 0, "assistant", None, None),
            (3, 0, None, "x", None), (3, 0, None, "x", None), (None, None, None, None, None)]
    out = {r.conv_id: r for r in formatted_digests(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert out[1].valid and not out[2].valid and not out[3].valid
    assert out[1].turns_sha256 == hashlib.sha256(b"user\na\nassistant\nb\n").hexdigest()
    assert out[3].n_turns == 2 and out[2].loss_chars == 0 and out[None].n_turns == 1


def test_empty_table(spark):
    assert formatted_digests(spark.createDataFrame([], SCHEMA)).count() == 0
