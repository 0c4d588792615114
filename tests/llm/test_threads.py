"""Replies and their quotes; all messages are made up for the test."""

import random

import pytest

pytest.importorskip("starforge.llm")

from starforge.llm.threads import link_replies


def test_replies_are_ordered_and_lose_their_quotes(spark):
    rows = [(1, "Lunch at noon?"), (2, "Yes.\n> Lunch at  noon?"), (3, "Fine\n> Yes.\n>> Lunch at noon?"),
            (4, "Lunch at noon?"), (5, "What?\n> never sent"), (6, None)]
    found = {r["message_id"]: tuple(r)[1:] for r in link_replies(
        spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert found == {1: (None, 1, 0, "Lunch at noon?"), 2: (1, 1, 1, "Yes."), 3: (2, 1, 2, "Fine"),
                     4: (None, 4, 0, "Lunch at noon?"), 5: (None, 5, 0, "What?"), 6: (None, 6, 0, "")}


def parents(spark, rows):
    table = spark.createDataFrame(rows, "message_id long, text string")
    return {(r["message_id"], r["text"]): r["parent_id"] for r in link_replies(table).collect()}


def test_replies_to_a_common_opening_stay_in_their_own_conversation(spark):
    found = parents(spark, [(1, "Hello"), (2, "Hi\n> Hello"), (3, "Hello"), (4, "Hey\n> Hello"), (5, "Yes\n> Hi\n>> Hello")])
    assert found == {(1, "Hello"): None, (2, "Hi"): 1, (3, "Hello"): None, (4, "Hey"): 3, (5, "Yes"): 2}


def test_partial_quotes_find_what_they_answer(spark):
    found = parents(spark, [
        (1, "The blue crate came. It is open.\nThanks."), (2, "Who opened it?\n> It is open."), (3, "Thanks."),
        (4, "> The blue crate came.\nGood.\n> Thanks.\nWelcome."), (5, "Me.\n> Who opened\n> it?"),
        (6, "Why?\n> Me.\n>> Who opened it?"), (6, "Another text under the same key")])
    assert found == {(1, "The blue crate came. It is open.\nThanks."): None, (2, "Who opened it?"): 1, (3, "Thanks."): None,
                     (4, "Good.\nWelcome."): 1, (5, "Me."): 2, (6, "Why?"): 5, (6, "Another text under the same key"): None}


def test_quoted_text_is_not_shuffled(spark):
    """Quotes repeat other messages many times over, so only their hashes may reach the shuffle files."""
    digits = random.Random(5)
    rows = [(i, f"Answer {i}\n> " + "".join(digits.choices("0123456789abcdef", k=100_000))) for i in range(40)]
    table = spark.createDataFrame(rows, "message_id long, text string")
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffle_files():
        files = disk.getAllFiles()
        return {files.apply(i).getPath(): files.apply(i).length() for i in range(files.size())}

    earlier = shuffle_files()
    assert link_replies(table).count() == 40
    assert sum(size for path, size in shuffle_files().items() if path not in earlier) < 500_000
