"""Turning chat logs into training text, once per conversation. No Python runs on rows.

A service that logs the whole history with every request leaves a snapshot of a conversation after
each turn. Every turn gets a rolling hash of the turns up to it. A conversation whose last hash is
an inner hash of another is such a snapshot, and an anti-join removes it. Only hashes are compared;
the texts are shuffled once, to be rendered.

A conversation is worked on in *parts* of a bounded number of turns, so even one that holds much
of the log is spread over many tasks.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.joins import lookup
from tillsight.llm.spans import SPANS_TYPE
from tillsight.operators.ranking import range_partition, with_position
from tillsight.sources.scratch import stage

TURNS_PER_PART = 1024


@dataclass(frozen=True)
class ChatTemplate:
    """What stands before a turn's role, between role and text, and after the text."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"


CHATML = ChatTemplate()


def _prepare_turns(log: DataFrame) -> DataFrame:
    """The log as ``text`` and ``turn``, a struct that sorts the turns and tells them apart."""
    role = F.coalesce("role", F.lit("unknown"))
    text = F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat_ws(":", F.length(role), role, text), 256)
    turn = F.struct(
        "conv_id",
        F.col("turn").isNull().alias("unnumbered"),
        F.col("turn").alias("number"),
        role.alias("role"),
        F.unhex(digest.substr(1, 32)).alias("digest"),
    )
    return log.select(turn.alias("turn"), text.alias("text"))


def _split_conversations(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add each turn's ``piece``: its conversation and part. Only long conversations are ranked."""
    chats = turns.select(F.struct("turn.conv_id").alias("chat"), "turn")
    too_long = chats.groupBy("chat").count().filter(F.col("count") > turns_per_part)
    to_cut = lookup(chats, too_long, "chat", "inner", "turn").select(
        "turn.conv_id", "turn"
    )
    positioned = with_position(
        range_partition(to_cut.distinct(), ["turn"], ["conv_id"]), ["conv_id"]
    )
    part = F.floor((F.col("position") - 1) / turns_per_part).alias("part")
    beyond_the_first = positioned.select("turn", part).filter(F.col("part") > 0)
    piece = F.struct("turn.conv_id", F.zeroifnull("part").alias("part")).alias("piece")
    return lookup(turns, beyond_the_first, "turn").select(piece, "turn", "text")


def _number_turns(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Each distinct turn with its piece, and its ``position`` in the conversation from 1."""
    position = F.col("piece.part") * turns_per_part + F.col("index") + 1
    return (
        turns.groupBy("piece")
        .agg(F.sort_array(F.collect_set("turn")).alias("turns"))
        .select("piece", F.posexplode("turns").alias("index", "turn"))
        .select("piece", "turn", position.alias("position"))
    )


def _compute_prefix_hashes(numbered: DataFrame) -> DataFrame:
    """Per turn, the length and 128-bit hash of the ``prefix`` it ends and the one it ``continued``.

    The hash is the exclusive-or of one hash per turn and position, so it rolls on in constant
    time and can be carried from one part to the next.
    """
    steps = {
        half: F.xxhash64(F.substring("turn.digest", start, 8), "position")
        for half, start in (("high", 1), ("low", 9))
    }
    parts = Window.partitionBy("piece.conv_id").orderBy("piece.part")
    earlier = parts.rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        numbered.groupBy("piece")
        .agg(*(F.bit_xor(step).alias(half) for half, step in steps.items()))
        .withColumns(
            {half: F.zeroifnull(F.bit_xor(half).over(earlier)) for half in steps}
        )
    )
    so_far = Window.partitionBy("piece").orderBy("position")
    rolled = {
        h: F.bit_xor(step).over(so_far).bitwiseXOR(F.col(h))
        for h, step in steps.items()
    }
    shorter = (F.col(half).bitwiseXOR(step).alias(half) for half, step in steps.items())
    return (
        numbered.join(carried, "piece")
        .withColumns(rolled)
        .select(
            "piece.conv_id",
            F.struct("position", *steps).alias("prefix"),
            F.struct((F.col("position") - 1).alias("position"), *shorter).alias(
                "continued"
            ),
        )
    )


def _deduplicate_by_prefix(numbered: DataFrame, turns_per_part: int) -> DataFrame:
    """The pieces of the conversations that no other continues, with their number of ``copies``."""
    hashed = stage(_compute_prefix_hashes(numbered))
    last_part = F.floor((F.col("prefix.position") - 1) / turns_per_part)
    return (
        hashed.groupBy("conv_id")
        .agg(F.max("prefix").alias("prefix"))
        .groupBy("prefix")
        .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
        .join(
            hashed.select(F.col("continued").alias("prefix")).distinct(),
            "prefix",
            "left_anti",
        )
        .withColumn("part", F.explode(F.sequence(F.lit(0), last_part)))
        .select(F.struct("conv_id", "part").alias("piece"), "copies")
    )


def _apply_chat_template(pieces: DataFrame, template: ChatTemplate) -> DataFrame:
    """Add ``text`` and ``trained_spans`` to rows with a sorted array of ``turns``."""

    def whole(item: Column) -> Column:
        opening = (
            F.lit(template.before_role),
            item.turn.role,
            F.lit(template.after_role),
        )
        return F.concat(*opening, item.text, F.lit(template.after_text))

    def with_next_end(ends: Column, text: Column) -> Column:
        return F.array_append(ends, F.element_at(ends, -1) + F.length(text))

    def trained(item: Column, index: Column) -> Column:
        end = F.col("ends")[index + 1]
        span = F.struct(end - F.length(item.text) - len(template.after_text), end)
        return F.when(item.turn.role == template.trained_role, span)

    return (
        pieces.withColumn("texts", F.transform("turns", whole))
        .withColumn(
            "ends", F.aggregate("texts", F.lit([0]).cast("array<int>"), with_next_end)
        )
        # As a generator's output the ends are added up once, not again for every turn.
        .withColumn("ends", F.explode(F.array("ends")))
        .withColumn("text", F.array_join("texts", ""))
        .withColumn(
            "trained_spans",
            F.array_compact(F.transform("turns", trained)).cast(SPANS_TYPE),
        )
    )


def format_chats(
    log: DataFrame,
    template: ChatTemplate = CHATML,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the maximal conversations of ``log`` (conv_id, turn, role, text).

    A conversation goes if its roles and texts, in turn order, begin a longer one. Of equal
    conversations the smallest id stays, and ``copies`` counts them. Gives conv_id, part, copies,
    n_turns, ``text`` and ``trained_spans``, the code points of the assistant's texts with their
    endings. There is one row per ``turns_per_part`` turns, so usually just part 0; the parts'
    texts in order are the whole conversation, whatever its length.

    A null role is ``unknown`` and a null text is empty. Turns without a number come last, and
    turns without a conversation form one whose id is null. Repeated rows count once; other turns
    that share a number are ordered by role, then by a digest of their text. Other columns are
    ignored; an empty log gives no rows.
    """
    if turns_per_part < 1:
        raise ValueError("a part needs at least one turn")
    turns = _split_conversations(_prepare_turns(log), turns_per_part)
    numbered = _number_turns(turns, turns_per_part)
    return (
        turns.groupBy("piece")
        .agg(F.sort_array(F.collect_set(F.struct("turn", "text"))).alias("turns"))
        .join(_deduplicate_by_prefix(numbered, turns_per_part), "piece")
        .transform(_apply_chat_template, template)
        .select(
            "piece.*",
            "copies",
            F.size("turns").alias("n_turns"),
            "text",
            "trained_spans",
        )
    )
