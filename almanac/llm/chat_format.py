"""Training text from chat turns, by a declarative template.

A template says which strings stand before and after a turn of each role,
whether its text counts in the loss, and which role may follow which. A
finite-state machine over the roles checks the turn order. The result is a
list of segments, each with its own loss flag; joined, they are the text.

Strings of the template that occur inside a turn are escaped by a backslash
behind their first character, so a turn can never end itself or open another.
Strings that look escaped already get one backslash more, so this can be
undone exactly.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Turn:
    """What stands around a turn's text, and whether the text is learned."""

    opens: str
    closes: str
    loss: bool = False


@dataclass(frozen=True)
class Template:
    """``begin`` stands before every turn. A role that is not among ``turns``
    is written out between the two strings of ``named``."""

    begin: str = "<s>"
    end: str = "</s>"
    named: tuple[str, str] = ("[ROLE]", "[/ROLE]")
    turns: dict[str, Turn] = field(
        default_factory=lambda: {
            "system": Turn("[SYS]", "[/SYS]"),
            "user": Turn("[INST]", "[/INST]"),
            "assistant": Turn("[REPLY]", "[/REPLY]", loss=True),
        }
    )
    #: Roles that may come next, by the role before; "" is the start.
    order: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",),
        }
    )

    def controls(self) -> list[str]:
        return [self.begin, self.end, *self.named, *(s for t in self.turns.values() for s in (t.opens, t.closes))]


CHAT = Template()


def _control_pattern(template: Template, backslash: str) -> str:
    heads = "".join(sorted({re.escape(c[0]) for c in template.controls()}))
    tails = "|".join(sorted({re.escape(c[1:]) for c in template.controls()}))
    return rf"([{heads}]){backslash}(\\*)({tails})"


def escape(text: Column, template: Template = CHAT) -> Column:
    """The text with a backslash inside everything that looks like a control
    string, with or without backslashes there already."""
    return F.regexp_replace(text, _control_pattern(template, ""), r"$1$2\\$3")


def unescape(text: Column, template: Template = CHAT) -> Column:
    return F.regexp_replace(text, _control_pattern(template, r"\\"), "$1$2$3")


def _segments(role: Column, text: Column, template: Template) -> Column:
    """The segments of one turn: what opens it, its text, what closes it."""

    def parts(opens: Column, loss: bool, closes: str) -> Column:
        return F.array(
            F.struct(opens.alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(text, template).alias("text"), F.lit(loss).alias("loss")),
            F.struct(F.lit(closes + template.end).alias("text"), F.lit(False).alias("loss")),
        )

    before, after = template.named
    found = parts(F.concat(F.lit(template.begin + before), escape(role, template), F.lit(after)), False, "")
    for name, turn in template.turns.items():
        found = F.when(role == name, parts(F.lit(template.begin + turn.opens), turn.loss, turn.closes)).otherwise(found)
    return found


def _in_order(roles: Column, template: Template) -> Column:
    """Run the machine whose state is the last role; a role that may not come
    next leads to a state that nothing leaves."""
    allowed = [f"{before}>{role}" for before, after in template.order.items() for role in after]

    def step(state: Column, role: Column) -> Column:
        return F.when(F.concat(state, F.lit(">"), role).isin(*allowed), role).otherwise(F.lit("!"))

    return F.aggregate(roles, F.lit(""), step) != "!"


def format_chats(
    turns: DataFrame, template: Template = CHAT, *, chat: str = "conv_id", turn: str = "turn", role: str = "role",
    text: str = "text",
) -> DataFrame:
    """One row per conversation: ``chat``, ``segments`` (text and loss flag of
    each) and ``in_order``, whether its roles follow the template's order.

    Turns stand by number, those without one first, and turns that share a
    number by role and text; repeated rows are repeated turns. A null role or
    text counts as empty. Conversations that are out of order are formatted
    all the same. Other columns are ignored.
    """
    role_, text_ = F.coalesce(F.col(role), F.lit("")), F.coalesce(F.col(text), F.lit(""))
    # Escaping happens here, before the turns of a conversation meet.
    one = F.struct(F.col(turn).alias("turn"), role_.alias("role"), _segments(role_, text_, template).alias("segments"))
    grouped = turns.groupBy(F.col(chat)).agg(F.array_sort(F.collect_list(one)).alias("_turns"))
    return grouped.select(
        chat, F.flatten("_turns.segments").alias("segments"), _in_order(F.col("_turns.role"), template).alias("in_order")
    )


def formatted_text(segments: Column) -> Column:
    return F.array_join(segments.getField("text"), "")


def loss_text(segments: Column, template: Template = CHAT) -> Column:
    """All text under the loss mask, as it was before escaping."""
    kept = F.filter(segments, lambda s: s.loss)
    return F.array_join(F.transform(kept, lambda s: unescape(s.text, template)), "")


def read_turns(formatted: Column, template: Template = CHAT) -> Column:
    """The turns (role and text) that a formatted text holds."""
    before, after = template.named
    closing = len(template.end)

    def read(piece: Column) -> Column:
        def between(opens: Column, closes: int) -> Column:
            return unescape(F.substring(piece, opens + 1, F.length(piece) - opens - closes), template)

        header = F.instr(piece, after) - 1
        name = unescape(F.substring(piece, F.lit(len(before) + 1), header - len(before)), template)
        found = F.struct(name.alias("role"), between(header + len(after), closing).alias("text"))
        for role, turn in template.turns.items():
            own = between(F.lit(len(turn.opens)), len(turn.closes) + closing)
            found = F.when(F.startswith(piece, F.lit(turn.opens)), F.struct(F.lit(role).alias("role"), own.alias("text"))).otherwise(found)
        return found

    pieces = F.split(formatted, re.escape(template.begin))
    return F.transform(F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0))), read)
