"""Link quoted passages to the messages they come from and order conversations by reply.

A quoted line begins with ``>`` signs, one per level.  The passages of level 1
are what a message answers; if their message is not there, those of the next
level place it in the conversation.  Each is put in a normal form and hashed,
and the hash leads to the earlier messages that wrote it themselves.  The
message then answers the one that most of a level's passages come from.

Everything is DataFrame expressions.  The latest writer of each quoted line is
counted first; the others of a line only if one of them could still win.
Messages that wrote the same quoted lines count as one writer, so that a shared
greeting doesn't pair all of them.  A conversation is never gathered in one row:
messages carry the keys that order them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabula.session import fresh_dir, write_and_reload

#: The quote marks at the begin of a line.
MARKS = r"^[ \t]*>[ \t>]*"
#: The line that introduces a quotation, as mail programs write it.
INTRODUCTION = r"(?i)^.{0,200}\b(wrote|writes|schrieb|escribió|a écrit)\s*:\s*$"

#: What tells the quotations apart that are linked on their own.
QUOTATION = ["conv_id", "turn", "level"]


def quote_level(line: Column) -> Column:
    """How many quote marks a line begins with."""
    marks = F.regexp_extract(line, MARKS, 0)
    return F.length(marks) - F.length(F.translate(marks, ">", ""))


def passage_hash(line: Column) -> Column:
    """Hash of a line without its marks, its case and the length of its white space; NULL if nothing is left."""
    plain = F.trim(F.regexp_replace(F.lower(F.regexp_replace(line, MARKS, "")), r"\s+", " "))
    return F.when(plain != "", F.xxhash64(plain))


def own_text(lines: Column) -> Column:
    """A message's own lines: no quotations, and no line that introduces one."""
    quoted = F.transform(lines, lambda line: quote_level(line) > 0)
    kept = F.filter(
        lines,
        lambda line, i: ~F.element_at(quoted, i + 1)
        & ~(line.rlike(INTRODUCTION) & F.coalesce(F.try_element_at(quoted, i + 2), F.lit(False))),
    )
    return F.regexp_replace(F.array_join(kept, "\n"), r"^\n+|\n+$", "")


def most_quoted(lines: DataFrame) -> DataFrame:
    """The earlier turn that wrote most lines of each quotation, the latest of equals.

    Reads ``lines(conv_id, turn, level, hash)``; returns :data:`QUOTATION` and
    ``source`` for every quotation with a known line.
    """
    spark = lines.sparkSession
    quoted = lines.filter("level > 0").groupBy(*QUOTATION, "hash").agg(F.count(F.lit(1)).alias("n"))
    written = lines.filter("level = 0").select("conv_id", "turn", "hash").distinct()
    written = written.join(quoted.select("conv_id", "hash").distinct(), ["conv_id", "hash"], "left_semi")
    # turns that wrote the same of these lines are one writer, however many they are
    turn = Window.partitionBy("conv_id", "turn")
    writer = F.xxhash64(F.bit_xor("hash").over(turn), F.bit_xor(F.xxhash64("hash")).over(turn), F.count("hash").over(turn))
    written = write_and_reload(written.withColumn("writer", writer), fresh_dir(spark, "quotes"))
    # a turn's own lines come after its quotations, so these see earlier turns only
    earlier = Window.partitionBy("conv_id", "hash").orderBy("turn", "own").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # the lines of a quotation from the rarest on
    onward = Window.partitionBy(*QUOTATION).orderBy("writers", "hash").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    own_turn = F.when(F.col("own"), F.struct("turn", "writer"))
    known = (
        quoted.withColumn("own", F.lit(False))
        .unionByName(written.withColumn("own", F.lit(True)), allowMissingColumns=True)
        .select(*QUOTATION, "hash", "n", "own", F.last(own_turn, True).over(earlier).alias("latest"), F.count(own_turn).over(earlier).alias("writers"))
        .filter("NOT own AND latest IS NOT NULL")
        .select(*QUOTATION, "hash", "n", "latest", F.sum("n").over(onward).alias("most"))
    )
    known = write_and_reload(known, fresh_dir(spark, "quotes"))
    wrote = written.select("conv_id", "writer", "hash").distinct()

    def best(candidates: DataFrame) -> DataFrame:
        return (
            candidates.distinct()
            .join(wrote, ["conv_id", "writer"])
            .join(known.select(*QUOTATION, "hash", "n"), [*QUOTATION, "hash"])
            .groupBy(*QUOTATION, "writer", "source")
            .agg(F.sum("n").alias("n"))
            .groupBy(*QUOTATION)
            .agg(F.max(F.struct("n", "source")).alias("best"))
        )

    latest = known.select(*QUOTATION, "latest.writer", F.col("latest.turn").alias("source"))
    first = write_and_reload(best(latest), fresh_dir(spark, "quotes"))
    # a turn whose rarest quoted line is this one wrote no more than the lines from here on, and is no later than its latest writer
    bound = F.struct(F.col("most").alias("n"), F.col("latest.turn").alias("source"))
    others = known.join(first, QUOTATION).filter(bound > F.col("best")).join(wrote, ["conv_id", "hash"]).filter("writer <> latest.writer")
    # of each writer, the latest turn before the quotation
    before = Window.partitionBy("conv_id", "writer").orderBy("turn", F.col("own").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    turns = written.select("conv_id", "writer", "turn", F.col("turn").alias("own")).distinct()
    placed = (
        others.select(*QUOTATION, "writer")
        .distinct()
        .unionByName(turns, allowMissingColumns=True)
        .withColumn("source", F.last("own", True).over(before))
        .filter("own IS NULL AND source IS NOT NULL")
    )
    found = first.unionByName(best(placed.select(*QUOTATION, "writer", "source")))
    return found.groupBy(*QUOTATION).agg(F.max("best")["source"].alias("source"))


def link_replies(messages: DataFrame) -> DataFrame:
    """Order conversations by reply and take the quotations out.

    Reads ``messages(conv_id, turn, role, text)``.  Returns for every row
    ``conv_id, thread, turn, reply_to, depth, role, text, quoted_lines``.
    ``reply_to`` is the turn whose words the message quotes most (the latest of
    equals) at the first level with known words, NULL if it quotes nothing
    known; ``thread`` is the turn at the begin of its chain of replies and
    ``depth`` its place in the chain.  Sorted by ``conv_id, thread, turn`` every
    reply follows what it answers.

    A message only answers earlier turns.  Rows with the same ``conv_id`` and
    ``turn`` count as one message when linking and are all returned; NULL text
    stays NULL; rows with a NULL ``conv_id`` or ``turn`` are returned unlinked.
    """
    spark = messages.sparkSession
    split = messages.select("conv_id", "turn", "role", "text", F.split("text", "\n").alias("lines"))
    lines = split.select(
        "conv_id", "turn", F.explode(F.transform("lines", lambda x: F.struct(quote_level(x).alias("level"), passage_hash(x).alias("hash")))).alias("line")
    ).select("conv_id", "turn", "line.level", "line.hash").filter("hash IS NOT NULL AND conv_id IS NOT NULL AND turn IS NOT NULL")
    links = most_quoted(lines).groupBy("conv_id", "turn").agg(F.min_by("source", "level").alias("reply_to"))
    chains = write_and_reload(
        links.select("conv_id", "turn", "reply_to", F.col("reply_to").alias("thread"), F.lit(1).alias("depth")),
        fresh_dir(spark, "quotes"),
    )
    # each round doubles how far a message sees up its chain
    while True:
        above = chains.select(F.col("conv_id").alias("in_conv"), F.col("turn").alias("at"), F.col("thread").alias("top"), F.col("depth").alias("more"))
        met = chains.join(above, (F.col("conv_id") == F.col("in_conv")) & (F.col("thread") == F.col("at")), "left").select(
            "conv_id",
            "turn",
            "reply_to",
            F.coalesce("top", "thread").alias("thread"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.col("top").isNotNull().alias("moved"),
        )
        met = write_and_reload(met, fresh_dir(spark, "quotes"))
        chains = met.drop("moved")
        if met.filter("moved").isEmpty():
            break
    known = chains.select(F.col("conv_id").alias("of_conv"), F.col("turn").alias("of_turn"), "thread", "reply_to", "depth")
    return split.join(known, (F.col("conv_id") == F.col("of_conv")) & (F.col("turn") == F.col("of_turn")), "left").select(
        "conv_id",
        F.coalesce("thread", "turn").alias("thread"),
        "turn",
        "reply_to",
        F.coalesce("depth", F.lit(0)).alias("depth"),
        "role",
        own_text(F.col("lines")).alias("text"),
        F.size(F.filter(F.coalesce("lines", F.array()), lambda x: quote_level(x) > 0)).alias("quoted_lines"),
    )


def conversation_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``conversations`` table without quotations, each message with the one it answers."""
    return link_replies(spark.read.parquet(f"{data_dir}/conversations.parquet"))
