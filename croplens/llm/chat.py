"""Conversations as one text with marked turns and a loss flag for every segment.

A template names the control strings, the roles whose texts are learned, and which role
may follow which.  Control strings inside texts are broken up by a backslash, so that no
text can pose as a turn; reading back restores them.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START = ""


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written, learned and ordered.

    ``transitions`` maps each state to the roles that may come next; a role is also the
    state after it, and the state before the first turn is the empty string."""

    opening: str = "<|im_start|>"
    after_role: str = "<|im_sep|>"
    closing: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
    learned_roles: tuple[str, ...] = ("assistant",)
    transitions: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    final_states: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        markers = (self.opening, self.after_role, self.closing)
        if any("\\" in c or not c for c in (*markers, *self.reserved)):
            raise ValueError("control strings need a character and no backslash")
        if any(a[0] in b[1:] for a in markers for b in markers):
            raise ValueError("a marker's first character may not occur later in a marker")


def escape(text: Column, template: ChatTemplate) -> Column:
    """``text`` with a backslash after the first character of each control string."""
    controls = (template.opening, template.after_role, template.closing, *template.reserved)
    inside = "|".join(f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in controls)
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), inside, r"$0\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row for each conversation of ``turns`` (conv_id, turn, role, text).

    Returns conv_id, segments (text and loss flag each; joined, they are the formatted
    conversation), n_accepted (turns before the first that the template doesn't allow)
    and valid (all turns allowed, and the last one ends a conversation).  Conversations
    out of order are formatted all the same.  NULL roles and texts count as empty; rows
    with the same turn follow each other by role, then text."""
    parts = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    conversations = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(parts)).alias("turns"))

    def piece(text: Column | str, loss: Column | bool = False) -> Column:
        return F.struct((F.lit(text) if isinstance(text, str) else text).alias("text"), (F.lit(loss) if isinstance(loss, bool) else loss).alias("loss"))

    allowed = F.array(*[F.lit(f"{state}\n{role}") for state, roles in template.transitions.items() for role in roles])

    def step(t: Column, i: Column) -> Column:
        """One turn: the machine's state is the role before, and the turn is emitted with
        whether that state lets its role follow."""
        state = F.when(i == 0, START).otherwise(F.get("turns", i - 1).role)
        return F.struct(F.array_contains(allowed, F.concat(state, F.lit("\n"), t.role)).alias("accepted"), F.array(
            piece(template.opening), piece(escape(t.role, template)), piece(template.after_role),
            piece(escape(t.text, template), t.role.isin(*template.learned_roles)), piece(template.closing)).alias("segments"))

    steps = conversations.select("conv_id", F.transform("turns", step).alias("steps"), F.element_at("turns", -1).role.alias("last"))
    refused = F.array_position(F.transform("steps", lambda s: s.accepted), F.lit(False))
    return (steps.select("conv_id", F.flatten(F.transform("steps", lambda s: s.segments)).alias("segments"), refused.alias("refused"), F.size("steps").alias("n"), "last")
            .select("conv_id", "segments", F.when(F.col("refused") == 0, F.col("n")).otherwise(F.col("refused") - 1).cast("int").alias("n_accepted"),
                    ((F.col("refused") == 0) & F.col("last").isin(*template.final_states)).alias("valid")))


def read_conversations(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Reads ``format_conversations`` back: conv_id, n_accepted, valid, formatted (the whole text), turns
    (role and text each) and learned (the texts under the loss flag, joined)."""
    text = F.array_join(F.transform("segments", lambda s: s.text), "")
    pieces = F.split("formatted", re.escape(template.closing))
    halves = F.transform(F.slice(pieces, 1, F.size(pieces) - 1), lambda p: F.split(p, re.escape(template.after_role)))
    turns = F.transform(halves, lambda h: F.struct(
        unescape(F.substring(F.get(h, F.lit(0)), len(template.opening) + 1, 2**31 - 1)).alias("role"), unescape(F.get(h, F.lit(1))).alias("text")))
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s.loss), lambda s: unescape(s.text)), "")
    return (formatted.select("conv_id", "n_accepted", "valid", "segments", text.alias("formatted"))
            .select("conv_id", "n_accepted", "valid", "formatted", turns.alias("turns"), learned.alias("learned")))
