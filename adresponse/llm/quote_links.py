"""Reply-ordered conversations from messages that quote each other.

Mail and forum replies repeat earlier messages, or parts of them, behind ``>``
marks. Quoted lines and sentences are hashed and matched with the messages that
wrote them, which tells what each message answers; the quotes themselves are
dropped. Everything runs on DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adresponse.llm.storage import written

#: White space after a sentence, or an empty line.
SENTENCE_END = r"(?<=[.!?…])\s+|(?<=[。！？])\s*|\n\s*\n"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def passages(text: Column) -> Column:
    """The passages of a message as ``(level, body)``: neighbouring lines with
    the same number of quote marks."""
    lines = F.transform(F.split(F.coalesce(text, F.lit("")), r"\R"), lambda line: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(line, r"^((?:[ \t]*>)*)", 1), "[^>]", "")).alias("level"),
        F.regexp_replace(line, r"^(?:[ \t]*>)+ ?", "").alias("body")))
    return _once(lines, lambda rows: _once(
        F.filter(F.sequence(F.lit(0), F.size(rows) - 1),
                 lambda k: (k == 0) | (F.get(rows, k)["level"] != F.get(rows, k - 1)["level"])),
        lambda starts: F.transform(starts, lambda start, n: F.struct(
            F.get(rows, start)["level"].alias("level"),
            F.array_join(F.transform(F.slice(rows, start + 1, F.coalesce(F.get(starts, n + 1), F.size(rows)) - start),
                                     lambda line: line["body"]), "\n").alias("body")))))


def wording(text: Column) -> Column:
    """The letters and digits of a text in lower case, with one space for
    whatever stands between them."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def excerpts(body: Column) -> Column:
    """The wordings by which a passage and a part of it find each other: the
    whole, its lines, its sentences and each two neighbouring sentences.
    Sentences match also where a quote is wrapped anew."""
    sentences = F.filter(F.transform(F.split(body, SENTENCE_END), wording), lambda s: s != "")
    lines = F.transform(F.split(body, "\n"), wording)
    return _once(sentences, lambda own: F.filter(F.array_distinct(F.concat(
        F.array(wording(body)), lines, own, F.zip_with(own, F.slice(own, 2, F.size(own)), lambda a, b: F.concat(a, F.lit(" "), b)))),
        lambda e: e != ""))


def reply_links(messages: DataFrame) -> DataFrame:
    """``(conv_id, turn, reply_to)`` for each message that quotes an earlier one
    of its conversation, in whole or in part.

    Of the messages quoted, those with the fewest quote marks count, then the
    one with most of the quoted text, then the last. Where several messages
    wrote the same words, the last before the reply counts.
    """
    parts = (messages.select("conv_id", "turn", F.explode(passages(F.col("text"))).alias("p"))
             .select("conv_id", "turn", "p.level", F.explode(excerpts(F.col("p.body"))).alias("excerpt"))
             .select("conv_id", "turn", "level", F.xxhash64("excerpt").alias("hash"), F.length("excerpt").alias("size")))
    earlier = Window.partitionBy("conv_id", "hash").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    quoted = (parts.where("conv_id is not null and turn is not null")
              .withColumn("source", F.max(F.when(F.col("level") == 0, F.col("turn"))).over(earlier))
              .where("level > 0 and source is not null"))
    return (quoted.groupBy("conv_id", "turn", "level", "source").agg(F.sum("size").alias("size"))
            .groupBy("conv_id", "turn").agg(F.max(F.struct(-F.col("level"), "size", "source")).alias("best"))
            .select("conv_id", "turn", F.col("best.source").alias("reply_to")))


def threads(links: DataFrame) -> DataFrame:
    """``(conv_id, turn, thread, depth)`` for each reply: the message at the
    start of its chain of replies, and the number of replies up to it.

    Every round doubles the stretch of the chain that a message looks back.
    Messages that have reached the start take no further part, so that long
    chains cost rounds for their own messages alone.
    """
    reached = written(links.select("conv_id", "turn", F.col("reply_to").alias("thread"), F.lit(1).alias("depth"),
                                   F.lit(True).alias("open")), "replies")
    while reached.where("open").limit(1).count():
        further = reached.select("conv_id", F.col("turn").alias("thread"), F.col("thread").alias("start"),
                                 F.col("depth").alias("more"), F.col("open").alias("further_open"))
        moved = reached.where("open").join(further, ["conv_id", "thread"], "left").select(
            "conv_id", "turn", F.coalesce("start", "thread").alias("thread"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.coalesce("further_open", F.lit(False)).alias("open"))
        reached = written(moved.unionByName(reached.where("not open")), "replies")
    return reached.drop("open")


def reply_ordered(messages: DataFrame) -> DataFrame:
    """``(conv_id, thread, turn, reply_to, depth, role, text)``: every row of
    ``messages`` without its quotes, ordered by conversation, thread and turn,
    so that each message stands after the one it answers.

    ``thread`` is the turn that began the chain of replies. A message that
    quotes no earlier one begins its own (``reply_to`` null, ``depth`` 0). A
    null text stays null, and one of quotes alone becomes empty. Rows with the
    same conversation and turn are kept, and share their place. Rows without a
    conversation or turn begin their own thread.
    """
    links = written(reply_links(messages), "reply-links")
    own = F.array_join(F.transform(F.filter(passages(F.col("text")), lambda p: p["level"] == 0), lambda p: p["body"]), "\n")
    place = links.join(threads(links), ["conv_id", "turn"])
    return (messages.select("conv_id", "turn", "role", F.when(F.col("text").isNotNull(), F.rtrim(own)).alias("text"))
            .join(place, ["conv_id", "turn"], "left")
            .select("conv_id", F.coalesce("thread", "turn").alias("thread"), "turn", "reply_to",
                    F.coalesce("depth", F.lit(0)).alias("depth"), "role", "text")
            .repartitionByRange("conv_id", "thread", "turn", "text").sortWithinPartitions("conv_id", "thread", "turn"))
