"""Chat formatting by a declarative template.

A template names the strings that open and close a turn, the roles that may
follow each other and the roles that a model is to learn. A conversation
becomes a list of text segments, each with a flag that tells whether it counts
towards the loss. Control strings inside roles and texts are escaped, so the
turns can be read back from the output exactly.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Every control string begins like this; within texts it is followed by the last sign once more.
MARK = "<|"
#: A line feed within a role, which would otherwise end it.
LINE_FEED = "<|n|>"


@dataclass(frozen=True)
class Template:
    """How turns are written, which role may follow which, and which roles are learnt.

    ``order`` maps a state to the roles that may come next; a role is the state
    that it leads to, and "" is the start. ``last`` holds the states in which a
    conversation may end.
    """

    opens: str = "<|im_start|>"
    closes: str = "<|im_end|>"
    learnt: tuple[str, ...] = ("assistant",)
    order: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    )
    last: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        marks = (self.opens, self.closes)
        if any(not m.startswith(MARK) or m.startswith((MARK + MARK[-1], LINE_FEED)) for m in marks) or self.opens.startswith(self.closes) or self.closes.startswith(self.opens):
            raise ValueError(f"control strings must differ and begin with {MARK!r}, but not with {MARK + MARK[-1]!r} or {LINE_FEED!r}")


def conversations(rows: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text") -> DataFrame:
    """(conv_id, turns): each conversation's (role, text) pairs by turn, NULL first.

    A NULL role or text is empty. Equal turn numbers are ordered by role and
    text, repeated rows count as often as they occur, and rows without a
    conversation id form one conversation.
    """
    turn = F.struct(F.col(turn_column).alias("turn"), F.coalesce(F.col(role_column), F.lit("")).alias("role"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    gathered = rows.groupBy(F.col(id_column).alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return gathered.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def _escaped(text: Column) -> Column:
    return F.replace(text, F.lit(MARK), F.lit(MARK + MARK[-1]))


def _unescaped(text: Column) -> Column:
    return F.replace(text, F.lit(MARK + MARK[-1]), F.lit(MARK))


def _in_order(turns: Column, template: Template) -> Column:
    """Whether the roles take the template's states from the start to one in which a conversation may end."""
    lost = F.lit(None).cast("string")

    def step(state: Column, turn: Column) -> Column:
        next_state = lost
        for before, roles in template.order.items():
            next_state = F.when((state == before) & turn["role"].isin(*roles), turn["role"]).otherwise(next_state)
        return next_state

    return F.coalesce(F.aggregate(turns, F.lit(""), step).isin(*template.last), F.lit(False))


def formatted(conversations: DataFrame, template: Template = Template()) -> DataFrame:
    """(conv_id, segments, in_order): each conversation's text segments, to be joined, each with its loss flag.

    ``conversations`` has ``conv_id`` and ``turns`` as the function of that name
    returns them. ``in_order`` tells whether the turns follow the template's
    order; others are formatted all the same. No turns give no segments.
    """
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    role = lambda turn: F.replace(_escaped(turn["role"]), F.lit("\n"), F.lit(LINE_FEED))
    written = lambda turn: F.array(
        segment(F.concat(F.lit(template.opens), role(turn), F.lit("\n")), F.lit(False)),
        segment(_escaped(turn["text"]), turn["role"].isin(*template.learnt)),
        segment(F.lit(template.closes + "\n"), F.lit(False)),
    )
    return conversations.select("conv_id", F.flatten(F.transform("turns", written)).alias("segments"), _in_order(F.col("turns"), template).alias("in_order"))


def output_text(segments: Column) -> Column:
    """The formatted conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learnt_text(segments: Column) -> Column:
    """All text that counts towards the loss, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: _unescaped(s["text"])), "")


def read_back(text: Column, template: Template = Template()) -> Column:
    """The (role, text) pairs of a formatted conversation."""
    between = template.closes + "\n" + template.opens
    inner = F.substring(text, len(template.opens) + 1, F.length(text) - len(template.opens) - len(template.closes) - 1)
    parts = F.when(F.length(text) > 0, F.split(inner, "\\Q" + between + "\\E")).otherwise(F.array().cast("array<string>"))

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        said = F.substring(part, F.length(role) + 2, F.length(part))
        return F.struct(_unescaped(F.replace(role, F.lit(LINE_FEED), F.lit("\n"))).alias("role"), _unescaped(said).alias("text"))

    return F.transform(parts, turn)


def formatted_conversations(conversations: DataFrame, template: Template = Template()) -> DataFrame:
    """Sizes and digests of every formatted conversation, all read back from the output; one row for each.

    ``turns_sha256`` digests each turn's role and text, both followed by a line
    feed, ``loss_sha256`` the text under the loss mask without escapes.
    """
    texts = formatted(conversations, template).select("conv_id", "in_order", output_text(F.col("segments")).alias("text"), learnt_text(F.col("segments")).alias("learnt"))
    read = texts.select("*", read_back(F.col("text"), template).alias("turns"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
        "in_order",
    )
