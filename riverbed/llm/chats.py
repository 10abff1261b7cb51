"""Chat transcripts for training, without logged snapshots of longer chats.

Logs often hold a conversation several times: once after each turn. A rolling
hash of a conversation's turns gives every one of its beginnings a number; a
conversation whose whole hash is a beginning of a longer one is left out by an
anti-join, and one of several equal conversations stays. The rest are rendered
turn by turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.llm.columns import checkpointed
from riverbed.session import job
from riverbed.sources.tables import read_table

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
# Turn numbers in one group of the rolling hash, and turns after which a transcript goes on in another row.
PART_TURNS = 1000


def _hashes(*values: Column) -> list[Column]:
    """Two 64-bit hashes of the same values; NULLs count by their place."""
    told = [x for v in values for x in (v.isNull(), v)]
    return [F.xxhash64(F.lit(seed), *told) for seed in (1, 2)]


def _group(turn: str) -> Column:
    """The group of turn numbers that a turn is in; a NULL turn is in the lowest."""
    return F.coalesce(F.floor(F.col(turn) / PART_TURNS), F.lit(-(1 << 62)))


def stray_turns(turns: DataFrame) -> DataFrame:
    """Turns without a ``conv_id``, unchanged: nothing tells which of them belong together, so no transcript holds them."""
    return turns.where(F.col("conv_id").isNull())


def longest_conversations(turns: DataFrame) -> DataFrame:
    """Conversations that are not the beginning of a longer one; of equal ones, that with the smallest id.

    One row for each group of turn numbers: ``conv_id``, ``n_turns`` of the whole
    conversation, ``group`` and the number of turns ``before`` it.
    """
    turns = turns.where(F.col("conv_id").isNotNull())
    one, two = _hashes(F.col("turn"), F.col("role"), F.col("text"))
    # Position-keyed hashes joined by XOR: a turn that was logged twice must count once.
    light = checkpointed(turns.select("conv_id", "turn", _group("turn").alias("part"), one.alias("h1"), two.alias("h2")).distinct())
    totals = light.groupBy("conv_id", "part").agg(F.bit_xor("h1").alias("t1"), F.bit_xor("h2").alias("t2"), F.count("*").alias("tn"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("conv_id", "part", F.coalesce(F.bit_xor("t1").over(earlier), F.lit(0)).alias("o1"),
                            F.coalesce(F.bit_xor("t2").over(earlier), F.lit(0)).alias("o2"), F.coalesce(F.sum("tn").over(earlier), F.lit(0)).alias("on"))
    whole = totals.groupBy("conv_id").agg(F.bit_xor("t1").alias("p1"), F.bit_xor("t2").alias("p2"), F.sum("tn").alias("n"))

    so_far = Window.partitionBy("conv_id", "part").orderBy("turn", "h1", "h2").rowsBetween(Window.unboundedPreceding, 0)
    rolling = light.select("conv_id", "part", F.bit_xor("h1").over(so_far).alias("r1"), F.bit_xor("h2").over(so_far).alias("r2"), F.count("*").over(so_far).alias("rn"))
    same = [F.col("a.conv_id").eqNullSafe(F.col("b.conv_id"))]
    begun = rolling.alias("a").join(offsets.alias("b"), [*same, F.col("a.part") == F.col("b.part")]).select(
        "a.conv_id", F.col("r1").bitwiseXOR(F.col("o1")).alias("p1"), F.col("r2").bitwiseXOR(F.col("o2")).alias("p2"), (F.col("rn") + F.col("on")).alias("n"))
    shorter = begun.alias("a").join(whole.alias("b"), [*same, F.col("a.n") < F.col("b.n")], "left_semi").select("p1", "p2", "n").distinct()
    longest = whole.join(shorter, ["p1", "p2", "n"], "left_anti").groupBy("p1", "p2", "n").agg(F.min("conv_id").alias("conv_id"))
    return offsets.join(longest, "conv_id").select("conv_id", F.col("n").alias("n_turns"), F.col("part").alias("group"), F.col("on").alias("before"))


def rendered_chats(turns: DataFrame) -> DataFrame:
    """Each longest conversation as one text: ``conv_id``, ``part``, ``n_turns``, ``text``.

    ``turns`` has conv_id, turn, role and text. A turn that was logged twice
    counts once; NULL roles are ``unknown`` and NULL texts empty; a NULL turn
    comes first. A conversation of up to 1,000 turns is one row, whatever its turn
    numbers are. A longer one has several, in the order of ``part``, of fewer
    than 2,000 turn numbers each. Markers that a text holds itself are broken by a space.
    Turns with a NULL conv_id are in no conversation; ``stray_turns`` has them.
    """
    turns = turns.where(F.col("conv_id").isNotNull())
    longest = longest_conversations(turns).withColumnRenamed("conv_id", "longest_id")
    plain = F.regexp_replace(F.coalesce("text", F.lit("")), r"<\|(im_start|im_end)\|>", "< |$1|>")
    line = F.concat(F.lit(TURN_START), F.coalesce("role", F.lit("unknown")), F.lit("\n"), plain, F.lit(TURN_END + "\n"))
    mine = (F.col("conv_id") == F.col("longest_id")) & (_group("turn") == F.col("group"))
    rows = turns.select("conv_id", "turn", "role", "text").join(longest, mine).select(
        "conv_id", F.floor(F.col("before") / PART_TURNS).alias("part"), "n_turns", F.struct("turn", "role", line.alias("line")).alias("said"))
    parts = rows.groupBy("conv_id", "part", "n_turns").agg(F.sort_array(F.collect_set("said")).alias("said"))
    return parts.select("conv_id", "part", "n_turns", F.array_join(F.transform("said", lambda t: t["line"]), "").alias("text"))


@job
def rendered_chats_query(spark: SparkSession, root: str) -> DataFrame:
    """Training transcripts of all conversations that are no snapshot of a longer one."""
    return rendered_chats(read_table(spark, root, "conversations", ["conv_id", "turn", "role", "text"]))
