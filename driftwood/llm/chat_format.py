"""Turn chat records of many layouts into one training format, with a mask of what to learn.

Records arrive as prompts with answers, as instructions, or as lists of messages under
various names.  The nested field paths that a record holds are hashed to a fingerprint of
its schema, and the fingerprint selects the declared layout that says how to read turns
from it.  Turns are then written between marks that no text can imitate: strings that
control a model are escaped inside texts, and :func:`read_turns` restores them exactly.

Everything is a column expression over variants, so new layouts need no code.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Layout(NamedTuple):
    """How one kind of record holds its turns.

    ``turns`` lists (role, fields) for records with one field per turn; the texts of
    several fields are joined by an empty line.  Records that list their messages name the
    ``items`` and, inside them, the fields ``role`` and ``text``.
    """

    turns: tuple[tuple[str, tuple[str, ...]], ...] = ()
    items: str = ""
    role: str = ""
    text: str = ""

    def paths(self) -> list[str]:
        if self.items:
            return sorted(f"{self.items}[].{field}" for field in (self.role, self.text))
        return sorted(field for _, fields in self.turns for field in fields)


LAYOUTS = {
    "messages": Layout(items="messages", role="role", text="content"),
    "messages with text": Layout(items="messages", role="role", text="text"),
    "conversations": Layout(items="conversations", role="from", text="value"),
    "prompt and completion": Layout((("user", ("prompt",)), ("assistant", ("completion",)))),
    "prompt and response": Layout((("user", ("prompt",)), ("assistant", ("response",)))),
    "system, prompt and response": Layout((("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",)))),
    "question and answer": Layout((("user", ("question",)), ("assistant", ("answer",)))),
    "instruction": Layout((("user", ("instruction",)), ("assistant", ("output",)))),
    "instruction with input": Layout((("user", ("instruction", "input")), ("assistant", ("output",)))),
}
# Names that layouts use for the same roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# What marks or ends turns here and in other common chat formats.
CONTROLS = ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
TURNS = "array<struct<role string, text string>>"
_REST = "|".join(re.escape(control[1:]) for control in CONTROLS)


def escape(text: Column) -> Column:
    """Break every control string by a backslash after its first character.

    One that already has backslashes there gets one more, so :func:`unescape` can tell.
    """
    return F.regexp_replace(text, rf"([<\[]\\*)(?={_REST})", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[]\\*)\\(?={_REST})", "$1")


def _items(record: Column, name: str) -> Column:
    return F.try_variant_get(record, f"$.{name}", "array<variant>")


def fingerprint(record: Column, layouts: dict[str, Layout] = LAYOUTS) -> Column:
    """Hash of those nested field paths of a variant that any layout reads.

    A path into a list counts if any item has it; a field that holds null counts too.
    """
    def held(path: str) -> Column:
        items, inside, field = path.partition("[].")
        if inside:
            return F.exists(_items(record, items), lambda item: F.try_variant_get(item, f"$.{field}", "variant").isNotNull())
        return F.try_variant_get(record, f"$.{path}", "variant").isNotNull()

    known = sorted({path for layout in layouts.values() for path in layout.paths()})
    return F.xxhash64(F.array_compact(F.array(*[F.when(held(path), F.lit(path)) for path in known])))


def _turns(record: Column, layout: Layout) -> Column:
    """The turns of a record that has this layout."""
    def text(value: Column, field: str) -> Column:
        return F.coalesce(F.try_variant_get(value, f"$.{field}", "string"), F.lit(""))

    def turn(role: Column, words: Column) -> Column:
        return F.struct(role.alias("role"), words.alias("text"))

    if not layout.items:
        return F.array(*[turn(F.lit(role), F.array_join(F.array_remove(F.array(*[text(record, f) for f in fields]), ""), "\n\n"))
                         for role, fields in layout.turns])
    names = F.create_map(*[F.lit(name) for pair in ROLES.items() for name in pair])
    return F.transform(_items(record, layout.items), lambda item: turn(
        F.coalesce(names[text(item, layout.role)], text(item, layout.role)), text(item, layout.text)))


def canonical_turns(records: DataFrame, layouts: dict[str, Layout] = LAYOUTS) -> DataFrame:
    """``records`` with ``layout`` and ``turns`` (role and text) in place of the variant ``record``.

    Both are null for records that fit no layout, among them null records and lists
    without messages.  Missing and null texts are empty; a role that is missing is too.
    """
    shape = F.col("shape")
    by_print = {name: shape == F.xxhash64(F.array(*map(F.lit, layout.paths()))) for name, layout in layouts.items()}
    return (records.withColumn("shape", fingerprint(F.col("record"), layouts))
            .withColumns({
                "layout": F.coalesce(*[F.when(fits, name) for name, fits in by_print.items()]),
                "turns": F.coalesce(*[F.when(fits, _turns(F.col("record"), layouts[name])) for name, fits in by_print.items()])})
            .drop("record", "shape"))


def format_turns(chats: DataFrame, learn: str = "assistant") -> DataFrame:
    """``chats`` with ``formatted`` text and ``loss_spans`` in place of ``turns``.

    A span has the code points from ``start`` up to ``end`` of ``formatted`` that a model
    should learn: the texts of the role ``learn``.  Null turns give null columns.
    """
    escaped = F.transform("turns", lambda turn: F.struct(
        escape(turn["role"]).alias("role"), escape(turn["text"]).alias("text"), (turn["role"] == learn).alias("learn")))

    def place(done: Column, turn: Column) -> Column:
        start = done["at"] + F.length(turn["role"]) + len(TURN + TEXT)
        end = start + F.length(turn["text"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + len(END)).alias("at"),
                        F.when(turn["learn"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start int, end int>>").alias("spans"))
    pieces = F.transform("escaped", lambda turn: F.concat(F.lit(TURN), turn["role"], F.lit(TEXT), turn["text"], F.lit(END)))
    return chats.withColumn("escaped", escaped).withColumns({
        "formatted": F.array_join(pieces, ""),
        "loss_spans": F.aggregate("escaped", nothing, place, lambda done: done["spans"])}).drop("turns", "escaped")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as they were before."""
    pieces = F.split(formatted, re.escape(END))
    parts = F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1),
                        lambda piece: F.split(piece, f"{re.escape(TURN)}|{re.escape(TEXT)}"))
    return F.transform(parts, lambda part: F.struct(unescape(part[1]).alias("role"), unescape(part[2]).alias("text")))


def learnt_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, joined without anything between."""
    return F.array_join(F.transform(loss_spans, lambda span: unescape(
        F.substring(formatted, span["start"] + 1, span["end"] - span["start"]))), "")


def gather_records(messages: DataFrame) -> DataFrame:
    """One record per ``conv_id`` from a table with a row for every message.

    Messages are in the order of ``turn``, ties by role and text; repeated rows stay.
    """
    message = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    items = F.transform("all", lambda one: F.struct(one["role"].alias("role"), one["text"].alias("text")))
    return (messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(message)).alias("all"))
            .select("conv_id", F.to_variant_object(F.struct(items.alias("messages"))).alias("record")))


def format_conversations(messages: DataFrame) -> DataFrame:
    """Format all conversations and describe each as read back from its formatted text."""
    formatted = format_turns(canonical_turns(gather_records(messages)))
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return (formatted.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                             learnt_text(F.col("formatted"), F.col("loss_spans")).alias("learnt"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                    F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
