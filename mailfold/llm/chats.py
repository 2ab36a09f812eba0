"""Conversations as training windows of a token budget, with a loss mask.

A turn is written as ``<|im_start|>role``, a line break, its text and
``<|im_end|>``.  Texts may hold such markers themselves: a backslash is put
into every ``<|`` (and one more where backslashes stand there already), so that
a marker in the output is always a real one and ``unescape`` gives the text
back exactly.

Prefix sums over the tokens of a conversation's turns choose the windows: each
takes as many whole turns as fit the budget.  Windows after the first start with
the system turn and the last turns before them, as far as a history budget goes.
Repeated turns are outside the loss mask, so every assistant text is learned once.

Conversations are worked on in sections of ``SECTION`` turns, so that one with
any number of turns is spread over tasks.  Everything is built from Spark's own
functions.

Odd input: a NULL role or text is empty, turns without a number come last, turns
of equal number are ordered by role and text, repeated rows are turns of their
own, rows without ``conv_id`` form one conversation, and other columns are
ignored.  A turn longer than the budget gets a window of its own, which
``tokens`` shows to be too long.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUDGET, HISTORY = 4096, 1024  # tokens of a window, and of the turns repeated in it
SECTION = 128  # turn numbers worked on together
CARRIED = 16  # last turn numbers of a section that the next one may repeat
MARKER_TOKENS = 5  # the two markers, the role and the line breaks of a turn
START, END = "<|im_start|>", "<|im_end|>\n"
WORD_PIECES = r"[\p{L}\p{M}]{1,5}|\p{N}{1,3}|[^\s\p{L}\p{M}\p{N}]"  # a careful estimate of tokens


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def estimated_tokens(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD_PIECES)).cast("long")


def _sections(turns: DataFrame, count_tokens) -> DataFrame:
    """conv_id, section, and its turns in order: the system turn and earlier turns carried over
    from other sections (place 0 and 1), then its own (place 2)."""
    turns = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    section = F.coalesce(F.floor(F.col("turn") / SECTION), F.lit(1 << 62))
    own = turns.withColumn("section", section).withColumn("place", F.lit(2))
    carried = (own.filter(F.pmod("turn", F.lit(SECTION)) >= SECTION - CARRIED)
               .withColumns({"section": F.col("section") + 1, "place": F.lit(1)}))

    keys = own.select("conv_id", "turn", "section")
    first = keys.groupBy("conv_id").agg(F.min("turn").alias("_first"), F.min("section").alias("_from"),
                                        F.max("section").alias("_to")).filter("_from < _to")
    opening = own.filter("role = 'system'").alias("o").join(
        first.alias("f"), F.col("o.conv_id").eqNullSafe(F.col("f.conv_id")) & (F.col("turn") == F.col("_first")))
    opening = opening.groupBy("o.conv_id", "turn", "_from").agg(F.min("text").alias("text"))
    later = keys.select("conv_id", "section").distinct()
    system = opening.alias("o").join(
        later.alias("l"), F.col("o.conv_id").eqNullSafe(F.col("l.conv_id")) & (F.col("l.section") > F.col("_from")))
    system = system.select("o.conv_id", "turn", F.lit("system").alias("role"), "text", "l.section",
                           F.lit(0).alias("place"))

    rows = own.unionByName(carried).unionByName(system).withColumn(
        "tokens", count_tokens(F.col("text")) + MARKER_TOKENS)
    turn = F.struct("place", F.col("turn").isNull().alias("unnumbered"), "turn", "role", "text", "tokens")
    return (rows.groupBy("conv_id", "section").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
            .filter(F.exists("turns", lambda t: t.place == 2)))


def _running(values: Column) -> Column:
    """Prefix sums of an array of numbers, from 0 on: one more than there are values."""
    return F.aggregate(values, F.array(F.lit(0).cast("long")),
                       lambda sums, value: F.concat(sums, F.array(F.element_at(sums, -1) + value)))


def format_chats(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY,
                 count_tokens=estimated_tokens) -> DataFrame:
    """Training windows of ``turns`` (conv_id, turn, role, text), all of them, in every conversation.

    Returns conv_id, section and start (which order a conversation's windows),
    repeated (leading turns that an earlier window holds), tokens, text, and
    loss: start and length, in characters of ``text``, of the parts to learn.
    ``count_tokens`` turns a text column into its number of tokens.
    """
    rows = _sections(turns, count_tokens).withColumn(
        "marked", F.transform("turns", lambda t: F.struct(
            F.concat(F.lit(START), F.url_encode(t.role), F.lit("\n")).alias("head"), escape(t.text).alias("body"))))
    rows = rows.select(
        "conv_id", "section", "turns", "marked",
        _running(F.transform("turns", lambda t: t.tokens)).alias("sums"),
        _running(F.transform("marked", lambda m: F.length(m.head) + F.length(m.body) + len(END))).alias("chars"),
        (F.col("turns")[0].role == "system").cast("int").alias("system"),
        F.size(F.filter("turns", lambda t: t.place < 2)).alias("own"))

    sums, chars, system = F.col("sums"), F.col("chars"), F.col("system")
    opening = F.get(sums, system)  # tokens of the system turn, if there is one

    def next_cut(starts: Column, i: Column) -> Column:
        start = F.element_at(starts, -1)
        room = F.when(start == 0, budget).otherwise(budget - history - opening)
        full = (F.get(sums, i + 1) - F.get(sums, start) > room) & (i > start) & (i > system)
        return F.when(full, F.concat(starts, F.array(i))).otherwise(starts)

    count = F.size("turns")
    rows = rows.withColumn("starts", F.aggregate(F.sequence("own", count - 1), F.array("own"), next_cut))

    def window(start: Column, number: Column) -> Column:
        end = F.coalesce(F.get("starts", number + 1), count)
        earlier = F.filter(F.sequence(F.lit(0), start),
                           lambda i: (i >= system) & (F.get(sums, start) - F.get(sums, i) <= history))
        begin = F.when(start == 0, 0).otherwise(F.coalesce(F.get(earlier, F.lit(0)), start))
        again = F.when(start == 0, 0).otherwise(system)  # system turns put in front
        parts = F.concat(F.slice("marked", 1, again), F.slice("marked", begin + 1, end - begin))
        learned = F.filter(F.sequence(start, end - 1), lambda i: F.get("turns", i).role == "assistant")
        ahead = F.get(chars, again) - F.get(chars, begin)
        return F.struct(
            start.alias("start"),
            (again + start - begin).alias("repeated"),
            (F.get(sums, again) + F.get(sums, end) - F.get(sums, begin)).alias("tokens"),
            F.array_join(F.transform(parts, lambda m: F.concat(m.head, m.body, F.lit(END))), "").alias("text"),
            F.transform(learned, lambda i: F.struct(
                (ahead + F.get(chars, i) + F.length(F.get("marked", i).head)).alias("start"),
                F.length(F.get("marked", i).body).cast("long").alias("length"))).alias("loss"))

    return rows.select("conv_id", "section", F.inline(F.transform("starts", window)))


def read_back(windows: DataFrame) -> DataFrame:
    """Conversations as their windows hold them, for checks of a finished dataset.

    Returns conv_id, n_turns, turns_sha256 (of role, line break, text and line
    break of each turn), loss_chars and loss_sha256 (of all learned text), and
    formatted_chars.  A conversation must fit one row.
    """
    turns = F.split("text", r"<\|im_start\|>")
    turns = F.slice(turns, F.col("repeated") + 2, F.size(turns))
    parts = windows.select(
        "conv_id", F.length("text").cast("long").alias("chars"), F.size(turns).cast("long").alias("turns"),
        F.struct(
            "section", "start",
            F.array_join(F.transform(turns, lambda t: F.concat(
                F.url_decode(F.substring_index(t, "\n", 1)), F.lit("\n"),
                unescape(F.substr(t, F.instr(t, "\n") + 1, F.length(t) - F.instr(t, "\n") - len(END))),
                F.lit("\n"))), "").alias("said"),
            F.array_join(F.transform("loss", lambda s: unescape(F.substr("text", s.start + 1, s.length))), "")
            .alias("learned")).alias("part"))
    whole = parts.groupBy("conv_id").agg(F.sum("turns").alias("n_turns"), F.sum("chars").alias("formatted_chars"),
                                         F.array_sort(F.collect_list("part")).alias("parts"))
    learned = F.array_join(F.transform("parts", lambda p: p.learned), "")
    return whole.select(
        "conv_id", "n_turns", F.sha2(F.array_join(F.transform("parts", lambda p: p.said), ""), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        "formatted_chars")
