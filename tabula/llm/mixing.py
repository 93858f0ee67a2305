"""Mix sources to target weights by apportioning blocks of words.

The mix is as long as its input.  Every source gets a target share by weight,
held to three times what the source has.  The words of the mix are dealt out
as equal blocks: by the Sainte-Lague method a source wins its next block while
its quotient ``target / (2 * won + 1)`` is among the highest, and a source's
blocks are dealt to its shards the same way.  Within a shard the documents
stand in seeded order on a ring of blocks; the quota is taken from a seeded
start on, so that each document is taken whole times plus at most one part.

Everything is DataFrame expressions.  The windows run over one row per source
or shard, and over the documents of one shard, whose number of shards grows
with the source, so a source with a third of all rows is spread like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabula.session import fresh_dir, write_and_reload

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)
#: A source is repeated this many times at most.
MAX_REPEATS = 3
#: Words in a block, and words in a shard before a source gets another one.
BLOCK_WORDS = 16
SHARD_WORDS = 250_000

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words in a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """Add ``target`` to rows ``(source, source_size)``, one per source.

    Sources sorted by code point, NULL last, take the weights in turn.  A
    target stops at ``max_repeats`` times its source's size; the excess goes to
    the others by weight until none is above.  With the sources sorted by size
    per weight, those held back come first, so one running sum finds them.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sizes.withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights)).cast("int") + 1).cast("double")
    )
    fill = F.col("limit") / F.col("weight")
    by_fill = Window.orderBy(fill, F.col("source").asc_nulls_last())
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    filled = (
        weighted.withColumn("limit", F.col("source_size") * F.lit(max_repeats))
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn("held", F.coalesce(F.sum("limit").over(before), F.lit(0)))
        .withColumn("open", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        # words per unit of weight if this source and all after it are not held back
        .withColumn("level", (F.col("total") - F.col("held")) / F.col("open"))
        .withColumn("level", F.max(F.when(F.col("level") <= fill, F.col("level"))).over(everything))
    )
    # without a level (nothing to share, or all held back) the limit is the target
    share = F.coalesce(F.col("level") * F.col("weight"), F.col("limit").cast("double"))
    return filled.select("source", "source_size", F.least(share, F.col("limit").cast("double")).alias("target"))


def apportion(parties: DataFrame, within: list[str], order: list[Column], claim: str, seats: str, won: str) -> DataFrame:
    """Deal ``seats`` to the rows of each group by the highest quotients ``claim / (2 * k + 1)``.

    The group's columns are ``within``; ``seats`` is the same in all its rows
    and ties go by ``order``.  Rounding ``claim / divisor`` gives the seats that
    a divisor lets each party win.  A divisor that surely gives too few and one
    that surely gives enough leave about two seats a party in dispute, and only
    their quotients are ranked.
    """
    group = Window.partitionBy(*within)
    n, total = F.count(F.lit(1)).over(group), F.sum(claim).over(group)
    exact = F.when(total > 0, F.col(claim) / total).otherwise(F.lit(0.0))
    sure = F.greatest(F.floor(exact * (F.col(seats) - n / 2 - 1) + 0.5), F.lit(0))
    enough = F.when(F.col(claim) > 0, F.floor(exact * (F.col(seats) + n / 2 + 1) + 0.5)).otherwise(F.lit(0))
    base = parties.withColumn("_sure", sure.cast("long")).withColumn("_enough", enough.cast("long"))
    base = base.withColumn("_left", F.col(seats) - F.sum("_sure").over(group))
    seat = F.explode_outer(
        F.when(F.col("_enough") > F.col("_sure"), F.sequence(F.col("_sure"), F.col("_enough") - 1))
    )
    quotient = F.col(claim) / (2 * F.col("_seat") + 1)
    rank = F.row_number().over(group.orderBy(quotient.desc_nulls_last(), *order, F.col("_seat")))
    return (
        base.withColumn("_seat", seat)
        .withColumn("_won", (F.col("_seat").isNotNull() & (rank <= F.col("_left"))).cast("long"))
        .groupBy(*parties.columns)
        .agg((F.max("_sure") + F.sum("_won")).alias(won))
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    block_words: int = BLOCK_WORDS,
    shard_words: int = SHARD_WORDS,
    seed: int = 0,
) -> DataFrame:
    """How much of every document the mix takes.

    Reads ``doc_id``, ``text`` and ``source`` and ignores other columns.
    Returns a row per input row: ``doc_id, source, size`` (words in the text),
    ``source_size, target`` (of its source), ``taken`` (words taken, repeats
    counted), and what these are: ``copies`` of the whole text plus
    ``part_words`` words from word ``part_from`` (counted from 0) on, going
    round to the first word after the last.  NULL sources form one source; NULL
    and empty texts have size 0 and nothing is taken of them.  The same rows
    and seed give the same mix, whatever their order or partitioning.
    """
    spark = docs.sparkSession
    sized = write_and_reload(
        docs.select(
            "doc_id",
            "source",
            word_count(F.col("text")).alias("size"),
            F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
        ),
        fresh_dir(spark, "mixing"),
    )
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats)
    blocks = F.round(F.sum("source_size").over(Window.partitionBy()) / block_words).cast("long")
    quotas = apportion(
        targets.withColumn("blocks", blocks), [], [F.col("source").asc_nulls_last()], "target", "blocks", "quota"
    ).drop("blocks")

    shards = (F.floor(F.col("source_size") / shard_words) + 1).cast("long")
    draws = quotas.withColumnRenamed("source", "of_source")
    placed = sized.join(draws, F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source")
    placed = placed.withColumn("shard", F.pmod(F.col("draw"), shards))
    dealt = apportion(
        placed.groupBy("source", "shard", "quota").agg(F.sum("size").alias("shard_size")),
        ["source"],
        [F.col("shard")],
        "shard_size",
        "quota",
        "shard_quota",
    ).select(F.col("source").alias("of_source"), F.col("shard").alias("of_shard"), "shard_size", "shard_quota")
    placed = placed.join(
        dealt, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("shard") == F.col("of_shard"))
    )

    # the ring: documents in seeded order, begun at a seeded block
    words = F.least(F.col("shard_quota") * block_words, F.col("shard_size") * max_repeats)
    ring = F.greatest(F.col("shard_size"), F.lit(1))
    start = F.pmod(F.xxhash64(F.lit(seed), "source", "shard"), F.ceil(ring / block_words)) * block_words
    before = (
        Window.partitionBy("source", "shard").orderBy("draw", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    )
    laid = (
        placed.withColumn("begin", F.coalesce(F.sum("size").over(before), F.lit(0)))
        .withColumn("end", F.col("begin") + F.col("size"))
        .withColumn("copies", F.floor(words / ring).cast("long"))
        .withColumn("start", start)
        .withColumn("stop", F.col("start") + words - F.col("copies") * ring)
    )
    ahead = F.greatest(F.least("end", "stop") - F.greatest("begin", "start"), F.lit(0))
    round_again = F.greatest(F.least(F.col("end"), F.col("stop") - ring) - F.col("begin"), F.lit(0))
    part = ahead + round_again
    return laid.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size") + part).alias("taken"),
        "copies",
        F.when(ahead > 0, F.greatest(F.col("start") - F.col("begin"), F.lit(0))).otherwise(F.lit(0)).alias("part_from"),
        part.alias("part_words"),
    )


def mixed_texts(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The mix itself: the documents' columns, a row per taken copy or part.

    ``mix`` comes from :func:`mix_sources` on the same documents.  Rows that
    repeat a ``doc_id`` count as one document, and a row without one is not in
    the mix.  A part keeps the white space after each of its words; where it goes round, a new line begins.
    """
    kept = docs.dropDuplicates(["doc_id"]).select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    plan = (
        mix.groupBy(F.col("doc_id").alias("of_doc"))
        .agg(F.max(F.struct("taken", "size", "copies", "part_from", "part_words")).alias("m"))
        .filter("m.taken > 0")
    )
    m = F.col("m")
    words = F.split(F.regexp_replace("row.text", r"^[\x20\x09-\x0D]+", ""), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    ahead = F.least(m.part_words, m["size"] - m.part_from).cast("int")
    part = F.array_join(
        F.concat(
            F.slice(words, m.part_from.cast("int") + 1, ahead),
            F.when(m.part_words > ahead, F.array(F.lit("\n"))).otherwise(F.array().cast("array<string>")),
            F.slice(words, F.lit(1), m.part_words.cast("int") - ahead),
        ),
        "",
    )
    pieces = F.concat(
        F.array_repeat(F.lit(True), m.copies.cast("int")),
        F.when(m.part_words > 0, F.array(F.lit(False))).otherwise(F.array().cast("array<boolean>")),
    )
    return (
        kept.join(plan, F.col("row.doc_id") == F.col("of_doc"))
        .withColumn("whole", F.explode(pieces))
        .withColumn("text", F.when(F.col("whole"), F.col("row.text")).otherwise(part))
        .select(*(F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns))
    )


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the ``documents`` table: per document its size, its source's target and the words taken."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return mix_sources(docs).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies", "part_from", "part_words"
    )
