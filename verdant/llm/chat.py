"""Format conversations for supervised training from a declarative template.

A finite-state machine over the roles checks the order of the turns. The template turns each
conversation into text segments, each with a flag that says whether the training loss counts
there. Control strings of the template are escaped inside texts, and can be restored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How a turn is marked, which roles are trained on, and which role may follow which."""

    before_role: str = "### "
    after_role: str = ":\n"
    end_of_turn: str = "</turn>\n"
    loss_roles: tuple[str, ...] = ("assistant",)
    transitions: tuple[tuple[str, str], ...] = (
        ("start", "system"), ("start", "user"), ("system", "user"), ("user", "assistant"), ("assistant", "user"))
    final: tuple[str, ...] = ("assistant",)

    def _codes(self) -> list[tuple[str, str]]:
        """Control strings without their line ends, and the codes that stand for them in texts."""
        return [(self.before_role.strip(), "\\h"), (self.end_of_turn.strip(), "\\t")]

    def escape(self, text: Column) -> Column:
        """Replace control strings by codes; a backslash that would read as a code becomes ``\\b``."""
        out = F.regexp_replace(text, r"\\(?=[bhtn])", r"\\b")
        for control, code in self._codes():
            out = F.replace(out, F.lit(control), F.lit(code))
        return out

    def unescape(self, text: Column) -> Column:
        out = text
        for control, code in self._codes():
            out = F.replace(out, F.lit(code), F.lit(control))
        return F.replace(out, F.lit("\\b"), F.lit("\\"))

    def escape_role(self, role: Column) -> Column:
        """As for texts; a role also holds no line end, which closes it."""
        return F.replace(self.escape(role), F.lit("\n"), F.lit("\\n"))

    def unescape_role(self, role: Column) -> Column:
        return self.unescape(F.replace(role, F.lit("\\n"), F.lit("\n")))


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation: ``conv_id, valid, segments`` from ``conv_id, turn, role, text``.

    ``segments`` lists ``text, loss``; their texts joined are the training text. Turns come in
    order of ``turn``, those of equal number by role and text, repeated rows included. Null roles
    and texts count as empty. ``valid`` is false where the order of roles breaks the template's
    rules; such conversations are formatted as well, for the caller to use or drop.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    talks = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    rules = F.create_map(*[F.lit(x) for a, b in template.transitions for x in (f"{a}>{b}", b)])
    state = F.aggregate("turns", F.lit("start"), lambda s, t: F.coalesce(
        F.element_at(rules, F.concat(s, F.lit(">"), t["role"])), F.lit("broken")))

    def segments(t: Column) -> Column:
        head = F.concat(F.lit(template.before_role), template.escape_role(t["role"]), F.lit(template.after_role))
        return F.array(F.struct(head.alias("text"), F.lit(False).alias("loss")),
                       F.struct(template.escape(t["text"]).alias("text"), t["role"].isin(*template.loss_roles).alias("loss")),
                       F.struct(F.lit(template.end_of_turn).alias("text"), F.lit(False).alias("loss")))

    return talks.select("conv_id", state.isin(*template.final).alias("valid"),
                        F.flatten(F.transform("turns", segments)).alias("segments"))


def read_formatted(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Recover the turns from the training text alone, and the text under the loss flags.

    Returns ``conv_id, valid, text, turns`` (each ``role, text``) and ``loss_text``, unescaped.
    """
    def turn(piece: Column) -> Column:
        # Escaping keeps line ends out of roles, so the first one ends the role.
        head = F.instr(piece, template.after_role)
        start = len(template.before_role) + 1
        return F.struct(template.unescape_role(F.substring(piece, F.lit(start), head - start)).alias("role"),
                        template.unescape(F.substring(piece, head + len(template.after_role), F.length(piece))).alias("text"))

    end = template.end_of_turn.replace("\\", "\\\\")
    pieces = F.split("text", F.lit(end))
    loss = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: template.unescape(s["text"]))
    return (formatted.withColumn("text", F.array_join("segments.text", ""))
            .select("conv_id", "valid", "text", F.transform(F.slice(pieces, 1, F.size(pieces) - 1), turn).alias("turns"),
                    F.array_join(loss, "").alias("loss_text")))
