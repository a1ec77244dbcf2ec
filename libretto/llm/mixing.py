"""Interleaving of sources in target proportions.

The mix is a row of slots that take one block of documents each. From its weight, every
source block gets a release time, before which the source would be ahead, and a deadline,
after which it would be behind. Each slot then goes to the released block with the earliest
deadline. This keeps every source within one block of its weight in every prefix. What a
source has beyond its whole blocks, which may be all of a small source, shares the slots
that stay free.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from libretto.session import shared_dir

BUCKETS = 4096
#: The mix has at most so many slots. A block is a single document until there are more.
SLOTS = 1 << 16
#: Weights are whole numbers that add up to about this.
SCALE = 10**15
WHOLE = "decimal(18, 0)"


def balanced_weights(documents: DataFrame, balance: float) -> DataFrame:
    """A weight for each source: its number of documents to the power ``balance``.

    1 keeps the proportions of the input, and 0 gives every source the same weight.
    """
    return documents.groupBy("source").agg(F.pow(F.count("*"), F.lit(balance)).alias("weight"))


def earliest_deadline_first(blocks: DataFrame, slots: int) -> DataFrame:
    """Give each slot to the released block with the earliest deadline.

    ``blocks`` has ``origin, block, release, deadline``. Returns ``slot, origin, block``
    for the slots ``0 .. slots - 1``; the last two are null where no block was waiting.

    A block is never held up by those with later deadlines. So the earlier half of the
    blocks can be placed on its own, the later half has the remaining slots, and each half
    is divided again in the same way. Which slots a half takes follows from how many of
    its blocks are released by then, a running count and a running minimum.
    """
    spark = blocks.sparkSession
    ranked = blocks.withColumn("rank", F.row_number().over(
        Window.orderBy("deadline", "origin", "block")).cast("long") - 1)
    rows = (ranked.select("rank", F.lit(None).cast("long").alias("slot"), F.col("release").alias("at"))
            .unionAll(spark.range(slots).select(F.lit(None).cast("long"), "id", "id"))
            # Two rows a slot at most: the steps below are quicker in one task than with a shuffle each.
            .withColumn("part", F.lit(0).cast("long")).coalesce(1))
    # Blocks that are released at a slot come before it.
    order = Window.partitionBy("part").orderBy("at", F.col("slot").isNotNull())
    past, so_far = (order.rowsBetween(Window.unboundedPreceding, end) for end in (-1, 0))
    bits = max(1, slots - 1).bit_length()
    for bit in [*reversed(range(bits)), None]:
        # Last, when each part has one block, that block is placed.
        early = F.expr("if(rank is null, null, true)") if bit is None else F.expr(f"shiftright(rank, {bit}) % 2 = 0")
        rows = rows.withColumn("early", early).withColumn(
            "idle", F.when(F.col("slot").isNotNull(), F.count_if("early").over(so_far) - F.col("at") - 1))
        rows = rows.select(
            "rank", "slot", "at", "part", "early",
            F.least(F.lit(0), F.min("idle").over(past)).alias("before"),
            F.least(F.lit(0), F.min("idle").over(so_far)).alias("after"))
        # The early half takes a slot unless the slot adds to those it left idle.
        rows = rows.withColumn("early", F.coalesce("early", F.expr("after = before")))
        if bit is not None:
            rows = rows.select(
                "rank", "slot", F.expr("if(early, at + before, -before)").alias("at"),
                F.expr("2 * part + if(early, 0, 1)").alias("part"))
    taken = rows.where("slot is not null").select("slot", F.expr("if(early, part, null)").alias("rank"))
    return taken.join(ranked, "rank", "left").select("slot", "origin", "block")


def mix_sources(documents: DataFrame, weights: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Order documents so that every stretch holds the sources in their target weights.

    ``weights`` has ``source, weight``. Returns ``position, epoch, document``:
    ``document`` is the whole input row, and positions count from 0 without gaps. In every
    prefix, each source is less than one block away from its weight. A block has one
    document, or as many as it takes for the mix to need no more than ``slots`` blocks.

    The mix ends with the block in which every document has been used. Until then a source
    that runs out starts again, and ``epoch`` says how often the row was used before.

    A null ``source`` is a source of its own. Documents whose source has no positive
    weight are left out; that is how a source is excluded. Repeated rows count as
    documents of their own. The sources are counted when this is called.
    """
    shared_dir(documents.sparkSession)
    origin = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    rows = documents.select(F.struct("*").alias("document"), origin.alias("origin"),
                            F.xxhash64(*[F.col(f"`{c}`") for c in documents.columns]).alias("draw"))
    rows = rows.withColumn("bucket", F.pmod("draw", F.lit(BUCKETS)))
    # Documents are numbered within buckets, so that no task orders a whole source.
    counts = rows.groupBy("origin", "bucket").agg(F.count("*").alias("size"))
    before = counts.select("origin", "bucket", (F.sum("size").over(
        Window.partitionBy("origin").orderBy("bucket")) - F.col("size")).alias("before"))

    sources = (documents.groupBy(origin.alias("origin")).agg(F.count("*").alias("n"))
               .join(weights.where("weight > 0").groupBy(origin.alias("origin"))
                     .agg(F.sum("weight").cast("double").alias("weight")), "origin")).checkpoint()
    total = sources.agg(F.sum("weight")).first()[0] or 1.0
    sources = sources.withColumn("weight", F.greatest(
        F.lit(1), F.round(F.col("weight") / total * SCALE)).cast(WHOLE))
    whole = sources.agg(F.sum("weight")).first()[0] or 1
    length = sources.agg(F.max(F.expr(f"(n * cast({whole} as {WHOLE}) + weight - 1) div weight"))).first()[0] or 0
    size = max(1, -(-length // slots))
    slots = -(-length // size)

    # Whole blocks of each source, and its share of a further one in units of 1 / `whole`.
    sources = sources.withColumn("blocks", F.expr(f"weight * {slots} div {whole}")).withColumn(
        "rest", F.expr(f"weight * {slots} % {whole}").cast(WHOLE))
    blocks = sources.select("origin", "weight", F.explode(F.expr(
        "if(blocks > 0, sequence(0L, blocks - 1), array())")).alias("block")).select(
        "origin", "block", F.expr(f"block * cast({whole} as {WHOLE}) div weight").alias("release"),
        F.expr(f"((block + 1) * cast({whole} as {WHOLE}) + weight - 1) div weight").alias("deadline"))
    placed = earliest_deadline_first(blocks, slots)
    free = F.row_number().over(Window.partitionBy("origin").orderBy("slot")) - 1
    placed = placed.withColumn("block", F.coalesce("block", free.cast("long")))

    # The rests follow one another in the free slots, in the order of their release.
    release = F.expr(f"blocks * cast({whole} as {WHOLE}) div weight")
    end = F.floor((F.sum(F.col("rest") * size).over(
        Window.orderBy(release, "origin").rowsBetween(Window.unboundedPreceding, 0)) + whole // 2) / whole)
    shares = sources.withColumn("end", end.cast("long")).withColumn("start", F.coalesce(
        F.lag("end").over(Window.orderBy(release, "origin")), F.lit(0)))

    number = F.row_number().over(Window.partitionBy("origin", "bucket").orderBy("draw")) - 1
    own = f"turn < blocks * {size}"
    turns = (rows.withColumn("number", number)
             .join(before.join(shares.drop("weight", "rest"), "origin"), ["origin", "bucket"])
             .withColumn("turn", F.explode(F.expr(
                 f"sequence(before + number, blocks * {size} + end - start - 1, n)")))
             .select("document", F.expr("turn div n").alias("epoch"),
                     F.expr(f"if({own}, origin, null)").alias("origin"),
                     F.expr(f"if({own}, turn, turn - blocks * {size} + start)").alias("turn"))
             .withColumn("block", F.expr(f"turn div {size}")))
    # There are at most `slots` places to send along.
    places = F.broadcast(placed.withColumnRenamed("origin", "owner").withColumnRenamed("block", "place"))
    return (turns.join(places, F.expr("origin <=> owner and block = place"))
            .select(F.expr(f"slot * {size} + turn % {size}").alias("position"), "epoch", "document"))
