"""Training dialogues from every participant's point of view.

For each participant, the whole conversation is rendered with that speaker as the assistant and
all others as named users. Only the speaker's own turns are marked for training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Turns whose places are summed up in one window; longer conversations are carried on.
BLOCK_TURNS = 1000
# Characters of rendered dialogue in one row of ``render``.
PART_CHARS = 1_000_000
NARRATOR = "system"


def perspectives(df: DataFrame, conversation: str = "conv_id", turn: str = "turn", speaker: str = "role",
                 text: str = "text") -> DataFrame:
    """One row for each turn of a conversation and each participant it is rendered for.

    Columns: ``conversation``, ``perspective`` (the participant), ``turn``, ``role`` (system,
    assistant or user), ``name`` (of a user), ``rendered`` (the turn with its header),
    ``starts_at`` and ``ends_at`` (characters of the dialogue before and after it) and
    ``trained`` (whether the loss counts here: the participant's own turns).

    The narrator, ``system``, speaks in every dialogue but has none of its own, and a
    conversation without participants gives no rows. A null speaker is the participant
    ``unknown``, a null text is empty, and turns with equal numbers are ordered by speaker and
    text; repeated rows stay repeated. Rows without a conversation id are left out.

    Places come from sums over blocks of turns, so a long conversation is spread over tasks.
    """
    said = df.where(F.col(conversation).isNotNull()).select(
        F.col(conversation).alias("conversation"), F.col(turn).cast("long").alias("turn"),
        F.coalesce(F.trim(F.col(speaker).cast("string")), F.lit("unknown")).alias("speaker"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    participants = said.where(F.col("speaker") != NARRATOR).select(
        F.col("conversation").alias("of"), F.col("speaker").alias("perspective")
    ).distinct()
    own = F.col("speaker") == F.col("perspective")
    role = F.when(F.col("speaker") == NARRATOR, "system").when(own, "assistant").otherwise("user")
    seen = said.join(participants, F.col("conversation") == F.col("of")).select(
        "conversation", "perspective", "turn", "speaker", role.alias("role"),
        F.when(role == "user", F.col("speaker")).alias("name"), own.alias("trained"), "text",
    )
    header = F.concat(F.lit("<|"), F.col("role"), F.coalesce(F.concat(F.lit(" name="), "name"), F.lit("")), F.lit("|>\n"))
    rendered = seen.withColumn("rendered", F.concat(header, "text", F.lit("\n"))).withColumn(
        "block", F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(-1))
    )

    keys = ["conversation", "perspective", "block"]
    inside = Window.partitionBy(*keys).orderBy("turn", "speaker", "text").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*keys[:2]).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rendered.groupBy(*keys).agg(F.sum(F.length("rendered")).alias("chars")).withColumn(
        "before", F.coalesce(F.sum("chars").over(earlier), F.lit(0))
    )
    ends = F.col("before") + F.col("so_far")
    return (
        rendered.withColumn("so_far", F.sum(F.length("rendered")).over(inside)).join(blocks, keys)
        .select("conversation", "perspective", "turn", "role", "name", "rendered",
                (ends - F.length("rendered")).alias("starts_at"), ends.alias("ends_at"), "trained")
    )


def render(turns: DataFrame) -> DataFrame:
    """The dialogues of ``perspectives`` as texts, with the character spans to train on.

    Columns: ``conversation``, ``perspective``, ``part``, ``text`` and ``trained_spans``, places
    in the whole dialogue without the header of a turn. A dialogue is one part up to a million
    characters; longer ones go on in the next part, so that no row grows without bound.
    """
    body = F.col("ends_at") - F.length("rendered") + F.instr("rendered", "\n")
    piece = F.struct("starts_at", "ends_at", "rendered", "trained", body.alias("body"))
    part = F.floor(F.col("starts_at") / PART_CHARS).alias("part")
    pieces = turns.groupBy("conversation", "perspective", part).agg(F.array_sort(F.collect_list(piece)).alias("pieces"))
    return pieces.select(
        "conversation", "perspective", "part",
        F.expr("array_join(transform(pieces, p -> p.rendered), '')").alias("text"),
        F.expr("transform(filter(pieces, p -> p.trained), p -> struct(p.body AS start, p.ends_at AS end))")
        .alias("trained_spans"),
    )
