"""Conversations from messages that quote each other.

A reply carries what it answers in quoted lines, each level marked by one more
">". People quote a message whole or in part, drop older quotes and answer between
quoted lines. So each level is split into passages, and their hashes lead from the
first quoted level to earlier messages that said the same in their own words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.session import pin, settled, stored

#: messages in a range of the message order that is searched by itself
SPAN = 100_000


def _fingerprint(text: Column) -> Column:
    """Hash that ignores case and the amount of white space."""
    return F.xxhash64(F.lower(F.trim(F.regexp_replace(text, r"\s+", " "))))


def _unquoted(lines: Column) -> Column:
    """The quoted ones of some lines, without their first mark."""
    return F.transform(F.filter(lines, lambda x: x.startswith(">")), lambda x: F.regexp_replace(x, r"^>(?:(?=>)| ?)", ""))


def _own(lines: Column) -> Column:
    return F.filter(lines, lambda x: ~x.startswith(">"))


def _passages(lines: Column) -> Column:
    """Hashes of the lines, and of the sentences, which stay the same when lines are wrapped anew."""
    parts = F.concat(lines, F.split(F.array_join(lines, " "), r"(?<=[.!?])\s+"))
    return F.array_distinct(F.transform(F.filter(parts, lambda x: F.trim(x) != ""), _fingerprint))


def _in_context(passages: Column, quoted: Column) -> Column:
    """Hashes of passages together with what the same message quotes first; none if it quotes nothing."""
    return F.when(F.size(quoted) > 0, F.transform(passages, lambda x: F.xxhash64(x, quoted[0]))).otherwise(
        F.array().cast("array<bigint>"))


def _parsed(messages: DataFrame, key: str, text: str, order: str | None) -> DataFrame:
    """Every message once, numbered (``n``) in message order, with its own text and the hashes of what it says and quotes.

    Quotes repeat what other messages say, often many times over, so only their hashes are written and shuffled.
    """
    at, body = F.col(order or key), F.coalesce(F.col(text), F.lit(""))
    place = ["at", "node", "key"]

    def distinct_in_order() -> DataFrame:
        # one step for each level, so that no level is taken apart more than once
        lines = messages.select(at.alias("at"), F.xxhash64(at, F.col(key), body).alias("node"), F.col(key).alias("key"),
                                body.alias("body"), F.split(body, "\n").alias("lines"))
        levels = lines.select(*place, "body", _own(F.col("lines")).alias("said"), _unquoted(F.col("lines")).alias("quoted"))
        levels = levels.select("*", _own(F.col("quoted")).alias("once"), _own(_unquoted(F.col("quoted"))).alias("twice"))
        hashed = stored(levels.select(
            *place, F.array_join("said", "\n").alias("text"), _fingerprint(F.col("body")).alias("whole"),
            F.when(F.size("quoted") > 0, _fingerprint(F.array_join("quoted", "\n"))).alias("answers"),
            _passages(F.col("said")).alias("own"), _passages(F.col("once")).alias("first"),
            _passages(F.col("twice")).alias("second")), "hashed-messages")
        return hashed.repartitionByRange(*place).dropDuplicates(place).sortWithinPartitions(*place).select(
            F.monotonically_increasing_id().alias("n"), "key", "text", "whole", "answers", "own", "first", "second")

    return settled(messages.sparkSession, distinct_in_order, "messages")


def _latest_before(marks: DataFrame) -> DataFrame:
    """For each passage that a message asks for, the latest earlier message that offers it: n, found.

    A passage that very many messages share is looked up in each range of the
    message order by itself, and then in the latest range before that has it.
    """
    marks = marks.withColumn("span", F.floor(F.col("n") / SPAN)).repartition("hash", "span")
    offered = F.when(~F.col("asks"), F.col("n"))
    before = Window.partitionBy("hash", "span").orderBy("n", F.col("asks").desc()).rowsBetween(Window.unboundedPreceding, -1)
    near = marks.withColumn("near", F.last(offered, ignorenulls=True).over(before)).where("asks")
    spans = Window.partitionBy("hash").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    far = marks.groupBy("hash", "span").agg(F.max(offered).alias("latest")).select(
        "hash", "span", F.max("latest").over(spans).alias("far")).where("far is not null")
    return near.join(far, ["hash", "span"], "left").select("n", F.coalesce("near", "far").alias("found")).where(
        "found is not null").distinct()


def link_replies(messages: DataFrame, key: str = "message_id", text: str = "text", order: str | None = None) -> DataFrame:
    """Each message without its quotes, and its place in a conversation.

    Returns ``key``, ``parent_id`` (the message it answers, or NULL),
    ``conversation_id`` (the message that began it), ``reply_order`` (answers
    between the two) and ``text``. Messages are in the order of the column
    ``order``, such as their time, or else of ``key``; a reply only answers earlier
    ones. Among those that share passages with its first quoted level, it answers
    the one that it quotes whole, or else most of; then the one that shares more
    of the next level, then the latest. A quote that equals no message begins a
    conversation. NULL texts are empty. Different texts under one key are messages
    of their own; rows equal in key, order and text are one.
    """
    parsed = _parsed(messages, key, text, order)

    def marks(asks: bool, whole: str, said: str, context: str) -> DataFrame:
        hashes = F.concat(F.array(whole), said, _in_context(F.col(said), F.col(context)))
        return parsed.where(F.col(whole).isNotNull()).select("n", F.lit(asks).alias("asks"), F.explode(hashes).alias("hash"))

    found = stored(_latest_before(marks(True, "answers", "first", "second").union(marks(False, "whole", "own", "first"))),
                   "quoted-messages")
    # only a message with several candidates has to compare them
    several = found.groupBy("n").agg(F.max("found").alias("parent"), F.count("*").alias("candidates"))
    asking = parsed.select("n", "answers", F.col("first").alias("asked"), "second").join(
        several.where("candidates > 1").select("n"), "n", "left_semi")
    score = F.struct(F.col("answers") == F.col("whole"), F.size(F.array_intersect("asked", "own")),
                     F.size(F.array_intersect("second", "first")), "found")
    best = found.join(asking, "n").join(parsed.select(F.col("n").alias("found"), "whole", "own", "first"), "found").groupBy(
        "n").agg(F.max(score)["found"].alias("parent"))
    parents = stored(several.where("candidates = 1").select("n", "parent").union(best), "answered-messages")
    # each round doubles the distance that a message has looked back
    paths = pin(parsed.select("n").join(parents, "n", "left").select(
        "n", F.coalesce("parent", "n").alias("up"), F.col("parent").isNotNull().cast("int").alias("steps")))
    while True:
        above = paths.select(F.col("n").alias("up"), F.col("up").alias("next"), F.col("steps").alias("more"))
        paths = pin(paths.join(above, "up").select("n", F.col("next").alias("up"), (F.col("steps") + F.col("more")).alias("steps"), "more"))
        if paths.where("more > 0").isEmpty():
            break
        paths = paths.drop("more")
    keys = parsed.select("n", "key")
    places = paths.join(keys.select(F.col("n").alias("up"), F.col("key").alias("top")), "up").join(parents, "n", "left").join(
        keys.select(F.col("n").alias("parent"), F.col("key").alias("parent_key")), "parent", "left")
    return parsed.select("n", "key", "text").join(places, "n").select(
        F.col("key").alias(key), F.col("parent_key").alias("parent_id"), F.col("top").alias("conversation_id"),
        F.col("steps").alias("reply_order"), "text")
