"""Chat records of many layouts, brought into one sequence of turns and one text format.

Data sets store conversations as lists of messages, as a prompt with its answer, or as an
instruction with its output.  The nested field names of a record, hashed, are the
fingerprint of its layout.  It selects the mapping that says where the turns stand.  A new
layout needs only an entry in ``LAYOUTS``.

In the formatted text three control strings mark the role and the text of each turn.  All
begin with ``<|``.  Where a role or a text holds ``<`` before bars, it gets one bar more, so it can
never hold a control string, and taking that bar away gives the original back.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START = "<|turn|>"
TEXT_START = "<|text|>"
TURN_END = "<|end|>"

ASSISTANT = "assistant"     # the role whose texts a model is trained on


@dataclass(frozen=True)
class Layout:
    """Where the turns of one kind of record stand.

    ``example`` is a record with all fields of the layout; its values don't matter.
    Either ``fields`` gives a role and a path for each turn, or ``messages`` is the path
    of a list whose items hold a role and a text under the two names in ``item``.
    ``roles`` renames roles.
    """

    name: str
    example: str
    fields: tuple[tuple[str, str], ...] = ()
    messages: str = ""
    item: tuple[str, str] = ("role", "content")
    roles: dict[str, str] = field(default_factory=dict)

    def turns(self, record: Column) -> Column:
        """The turns of ``record``, a variant, as an array of role and text; a null is an empty string."""
        if self.fields:
            return F.array(*(_turn(F.lit(role), F.try_variant_get(record, path, "string")) for role, path in self.fields))
        role, text = (f"$.{name}" for name in self.item)
        return F.transform(F.try_variant_get(record, self.messages, "array<variant>"), lambda message: _turn(
            self._renamed(F.try_variant_get(message, role, "string")), F.try_variant_get(message, text, "string")))

    def _renamed(self, role: Column) -> Column:
        renamed = role
        for old, new in self.roles.items():
            renamed = F.when(role == old, new).otherwise(renamed)
        return renamed


LAYOUTS = (
    Layout("messages", '{"messages": [{"role": "", "content": ""}]}', messages="$.messages"),
    Layout("conversations", '{"conversations": [{"from": "", "value": ""}]}', messages="$.conversations",
           item=("from", "value"), roles={"human": "user", "gpt": ASSISTANT}),
    Layout("prompt", '{"prompt": "", "completion": ""}', (("user", "$.prompt"), (ASSISTANT, "$.completion"))),
    Layout("question", '{"question": "", "answer": ""}', (("user", "$.question"), (ASSISTANT, "$.answer"))),
    Layout("instruction", '{"instruction": "", "output": ""}', (("user", "$.instruction"), (ASSISTANT, "$.output"))),
    Layout("system instruction", '{"system": "", "instruction": "", "output": ""}',
           (("system", "$.system"), ("user", "$.instruction"), (ASSISTANT, "$.output"))),
)


def _turn(role: Column, text: Column) -> Column:
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def fingerprint(record: Column) -> Column:
    """A hash of the nested field names of ``record``, a variant; values and their types don't count."""
    value_type = r": (?:STRING|VOID|VARIANT|BOOLEAN|BIGINT|DOUBLE|FLOAT|DECIMAL\(\d+,\d+\))(?=[,>])"
    return F.xxhash64(F.regexp_replace(F.schema_of_variant(record), value_type, ""))


def escaped(text: Column) -> Column:
    """``text`` with one more bar after each ``<`` that has bars after it."""
    return F.regexp_replace(text, r"<(\|+)", r"<|$1")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\|(\|+)", "<$1")


def format_records(records: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """``conv_id``, ``fingerprint``, ``layout`` and ``segments`` of every record.

    ``records`` holds ``conv_id`` and ``record``, the JSON text.  ``segments`` are pieces
    of the formatted text in order, each with ``text`` and ``loss``, whether a model is
    trained on it.  These are the texts of the assistant, escaped, without any marks.

    Field order and value types don't matter, and null roles and texts are empty.  A record
    with other field names, an empty list of messages, broken JSON or null has no layout
    and null segments; count such rows by fingerprint to see which layouts are missing.
    Repeated rows give repeated results, an empty table gives no rows, and other columns
    are ignored.  A conversation of any length is one row.
    """
    parsed = records.select("conv_id", F.try_parse_json("record").alias("parsed")).withColumn("fingerprint", fingerprint(F.col("parsed")))
    name, turns = F.lit(None).cast("string"), F.lit(None).cast("array<struct<role: string, text: string>>")
    for layout in layouts:
        known = F.col("fingerprint") == fingerprint(F.parse_json(F.lit(layout.example)))
        name = F.when(known, layout.name).otherwise(name)
        turns = F.when(known, layout.turns(F.col("parsed"))).otherwise(turns)

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    return parsed.select("conv_id", "fingerprint", name.alias("layout"), turns.alias("turns")).select(
        "conv_id", "fingerprint", "layout", F.flatten(F.transform("turns", lambda turn: F.array(
            segment(F.concat(F.lit(TURN_START), escaped(turn.role), F.lit(TEXT_START)), F.lit(False)),
            segment(escaped(turn.text), turn.role == ASSISTANT),
            segment(F.lit(TURN_END), F.lit(False))))).alias("segments"))


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s.text), "")


def read_turns(text: Column) -> Column:
    """The turns that a formatted text holds, as an array of role and text."""
    marked = F.split(text, F.lit(TURN_END.replace("|", r"\|")))
    parts = F.transform(F.slice(marked, 1, F.size(marked) - 1), lambda turn: F.split(turn, F.lit(TEXT_START.replace("|", r"\|"))))
    return F.transform(parts, lambda part: F.struct(
        unescaped(F.substring(part[0], len(TURN_START) + 1, 1 << 30)).alias("role"), unescaped(part[1]).alias("text")))


def trained_text(segments: Column) -> Column:
    """All text that a model is trained on, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s.loss), lambda s: unescaped(s.text)), "")


def turn_digests(formatted: DataFrame) -> DataFrame:
    """Per conversation counts and SHA-256 of its turns and its trained text, read back from the formatted text."""
    texts = formatted.select(
        "conv_id", formatted_text(F.col("segments")).alias("text"), trained_text(F.col("segments")).alias("trained"))
    lines = F.array_join(F.transform("turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))), "")
    return texts.select("conv_id", "text", "trained", read_turns(F.col("text")).alias("turns")).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"))
