"""Format conversations for training in windows of a token budget.

Running sums of the turns' tokens place each turn in one window, never cutting a turn. Later
windows repeat the system turn and a limited part of what came before; only an assistant's new
turns are targets, so each is learned once. Turns are marked with control strings, and the same
strings inside texts are escaped so that everything can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from .tables import materialize

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"
#: Tokens of a window, and those of earlier turns that it may repeat.
BUDGET, HISTORY = 2048, 256
#: Running sums are made within so many turn numbers, then over the sums of these parts.
PART = 128
TARGETS = "array<struct<start:bigint,end:bigint>>"


def escape(text: Column) -> Column:
    """``text`` without control strings: each ``<|`` gets a backslash inside, and one that has some gets one more."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def tokens_of(text: Column) -> Column:
    """An estimate of a turn's tokens: words, marks, each Chinese or Japanese character, and three for the turn itself."""
    return (F.regexp_count(text, F.lit(r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}]|[\p{L}\p{N}&&[^\p{IsHan}\p{IsHiragana}\p{IsKatakana}]]+|[^\p{L}\p{N}\s]")) + 3).cast("long")


def _placed(turns: DataFrame) -> DataFrame:
    """``turns`` with ``place`` in their conversation, running sums ``start`` and ``end`` of tokens, and the ``system`` turn's tokens.

    A conversation's first turn is its system turn if its role says so; without one, ``system`` is 0.
    """
    order = ["turn", "role", "text"]
    within = W.partitionBy("conv", "part").orderBy(*order).rowsBetween(W.unboundedPreceding, 0)
    earlier = W.partitionBy("conv").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    rows = turns.withColumn("part", F.floor(F.col("turn") / PART)).withColumns({"n": F.count("*").over(within), "sum": F.sum("tokens").over(within)})
    sums = (turns.groupBy("conv", F.floor(F.col("turn") / PART).alias("part")).agg(F.count("*").alias("rows"), F.sum("tokens").alias("total"), F.min_by(F.when(F.col("role") == "system", F.col("tokens")).otherwise(0), F.struct(*order)).alias("lead"))
            .select("conv", "part", F.first("lead").over(W.partitionBy("conv").orderBy("part")).alias("system"), F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"), F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before")))
    both = rows.join(sums, (rows.conv == sums.conv) & rows.part.eqNullSafe(sums.part)).drop(sums.conv, sums.part)
    end = F.col("before") + F.col("sum")
    return both.select("conv", *order, "tokens", "system", (F.col("rows_before") + F.col("n")).alias("place"), (end - F.col("tokens")).alias("start"), end.alias("end"))


def format_windows(conversations: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
                   budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Rows ``(conv_col, window, text, repeated, targets)``; windows are in order, but not numbered without gaps.

    ``repeated`` is the number of turns at the front that earlier windows have had, and
    ``targets`` are the characters (end exclusive) to learn. Turns stand by turn number, then role
    and text. A null turn number comes first; a null role or text is an empty one; repeated rows
    are turns of their own; rows without a conversation are dropped. A window with several new turns
    keeps to the budget, by the estimate of ``tokens_of``; a turn too long for it has a window for itself. Other columns are ignored.
    """
    turns = conversations.select(F.col(conv_col).alias("conv"), F.coalesce(F.col(turn_col).cast("long"), F.lit(-(2**62))).alias("turn"),
                                 F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text")).where("conv IS NOT NULL")
    placed = _placed(turns.withColumn("tokens", tokens_of(F.col("text"))))
    # A window takes the turns that end in the same stretch of tokens. Its first may have begun
    # earlier; if it is long, it stays alone. So a window's new turns fit in 4/3 of a stretch.
    fresh = F.greatest(budget - history - F.col("system"), F.lit(1))
    stretch = F.greatest(F.floor(3 * fresh / 4), F.lit(1))
    number = F.floor((F.col("end") - 1) / stretch)
    alone = (F.col("start") < number * stretch) & (F.col("tokens") > fresh - stretch)
    rows = materialize(placed.withColumn("window", 2 * number + F.when(alone, 0).otherwise(1)), "chat-turns")

    begins = rows.groupBy("conv", "window").agg(F.min("start").alias("begin"))
    windows = begins.withColumn("previous", F.lag("window").over(W.partitionBy("conv").orderBy("window"))).where("previous IS NOT NULL")
    turn = ["place", "role", "text"]
    system = rows.where("place = 1 AND role = 'system'").select("conv", *turn).join(windows.select("conv", "window"), "conv")
    recent = (rows.where("NOT (place = 1 AND role = 'system')").withColumnRenamed("window", "previous").join(windows, ["conv", "previous"])
              .where(F.col("start") >= F.col("begin") - history))
    every = (rows.select("conv", "window", *turn, F.lit(False).alias("again"))
             .union(system.select("conv", "window", *turn, F.lit(True))).union(recent.select("conv", "window", *turn, F.lit(True))))

    head, body = F.concat(F.lit(START), escape(F.col("role")), F.lit(MESSAGE)), escape(F.col("text"))
    parts = every.select("conv", "window", F.struct("place", "again", head.alias("head"), body.alias("body"), ((F.col("role") == "assistant") & ~F.col("again")).alias("target")).alias("part"))
    grouped = parts.groupBy("conv", "window").agg(F.sort_array(F.collect_list("part")).alias("parts"))

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["head"])
        end = start + F.length(x["body"])
        span = F.array(F.struct(start.alias("start"), end.alias("end"))).cast(TARGETS)
        return F.struct((end + len(END)).alias("at"), F.when(x["target"], F.concat(state["targets"], span)).otherwise(state["targets"]).alias("targets"))

    targets = F.aggregate("parts", F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(TARGETS).alias("targets")), step, lambda state: state["targets"])
    return grouped.select(F.col("conv").alias(conv_col), "window", F.array_join(F.transform("parts", lambda x: F.concat(x["head"], x["body"], F.lit(END))), "").alias("text"),
                          F.size(F.filter("parts", lambda x: x["again"])).alias("repeated"), targets.alias("targets"))


def read_back(windows: DataFrame) -> DataFrame:
    """The new turns of each formatted window as ``turns`` (role and text), and the texts to learn as ``learned``."""
    pieces = F.filter(F.split("text", END.replace("|", r"\|"), -1), lambda x: x != "")
    cut = lambda x: F.struct(unescape(F.substring_index(F.substring(x, len(START) + 1, 2**31 - 1), MESSAGE, 1)).alias("role"), unescape(F.substring_index(x, MESSAGE, -1)).alias("text"))
    learned = F.transform("targets", lambda x: unescape(F.substring(F.col("text"), (x["start"] + 1).cast("int"), (x["end"] - x["start"]).cast("int"))))
    return windows.withColumns({"turns": F.transform(F.slice(pieces, F.col("repeated") + 1, F.greatest(F.size(pieces), F.lit(1))), cut), "learned": learned})


def conversation_digests(windows: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """What the formatted windows of each conversation hold, as counts and digests.

    A digest needs a conversation's whole text in one row; formatting itself does not.
    """
    said = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    each = read_back(windows).select(conv_col, F.struct("window", F.size("turns").alias("n"), said.alias("said"), F.array_join("learned", "").alias("learned"), F.length("text").alias("chars")).alias("part"))
    whole = each.groupBy(conv_col).agg(F.sum("part.n").alias("n_turns"), F.sum(F.col("part.chars").cast("long")).alias("formatted_chars"), F.sort_array(F.collect_list("part")).alias("parts"))
    joined = lambda name: F.array_join(F.transform("parts", lambda x: x[name]), "")
    return (whole.withColumns({"said": joined("said"), "learned": joined("learned")})
            .select(conv_col, "n_turns", F.sha2("said", 256).alias("turns_sha256"), F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars"))
