"""Conversation records of many layouts to canonical turns and one chat template.

A record's layout is the set of nested field paths that hold a value. Its hash picks
a declarative mapping from those fields to turns. Turns are then written in a
template whose control strings cannot occur inside texts, so that formatted text
can be read back exactly. All of it runs on Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"
TURNS = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class Layout:
    """How one record layout becomes turns.

    With ``messages``, each entry of that list is a turn: ``role`` and ``text``
    name its fields, ``roles`` renames roles. Otherwise ``turns`` lists each turn's
    role and the fields that make up its text, joined by an empty line. Fields in
    ``optional`` may be absent.
    """

    name: str
    messages: str = ""
    role: str = ""
    text: str = ""
    roles: tuple[tuple[str, str], ...] = ()
    turns: tuple[tuple[str, tuple[str, ...]], ...] = ()
    optional: tuple[str, ...] = ()

    def paths(self) -> tuple[str, ...]:
        if self.messages:
            return (f"{self.messages}[].{self.role}", f"{self.messages}[].{self.text}")
        return tuple(chain.from_iterable(fields for _, fields in self.turns))


SPOKEN = (("human", "user"), ("gpt", "assistant"), ("bot", "assistant"), ("model", "assistant"))
LAYOUTS = (
    Layout("messages", messages="messages", role="role", text="content", roles=SPOKEN),
    Layout("conversations", messages="conversations", role="from", text="value", roles=SPOKEN),
    Layout(
        "instruction",
        turns=(("system", ("system",)), ("user", ("instruction", "input")), ("assistant", ("output",))),
        optional=("system", "input"),
    ),
    Layout("prompt_completion", turns=(("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout(
        "prompt_response",
        turns=(("system", ("system_prompt",)), ("user", ("prompt",)), ("assistant", ("response",))),
        optional=("system_prompt",),
    ),
    Layout("question_answer", turns=(("user", ("question",)), ("assistant", ("answer",)))),
)


def _field(schema: T.StructType, path: str) -> Column | None:
    """Column of a dotted path, or ``None`` when the schema lacks it."""
    kind: T.DataType = schema
    for name in path.split("."):
        if not isinstance(kind, T.StructType) or name not in kind.fieldNames():
            return None
        kind = kind[name].dataType
    return F.col(".".join(f"`{name}`" for name in path.split(".")))


def _present(schema: T.StructType, path: str) -> Column:
    """The path if the record has a value there, else null."""
    outer, _, inner = path.partition("[].")
    column = _field(schema, outer)
    if column is None:
        return F.lit(None).cast("string")
    there = column.isNotNull()
    if inner:
        kind = schema
        for name in outer.split("."):
            kind = kind[name].dataType
        if not isinstance(kind, T.ArrayType) or not isinstance(kind.elementType, T.StructType) or inner not in kind.elementType.fieldNames():
            return F.lit(None).cast("string")
        # An empty list still has its layout.
        there = there & ((F.size(column) == 0) | F.exists(column, lambda m: m[inner].isNotNull()))
    return F.when(there, F.lit(path))


def fingerprint(schema: T.StructType, layouts: Sequence[Layout] = LAYOUTS) -> Column:
    """Hash of a record's field paths, of those that any layout mentions."""
    known = sorted({path for layout in layouts for path in layout.paths()})
    return F.xxhash64(F.array_join(F.array_compact(F.array(*(_present(schema, p) for p in known))), ","))


def _fingerprints(layout: Layout) -> list[Column]:
    """All hashes that select a layout: one for each choice of its optional fields."""
    needed = [p for p in layout.paths() if p not in layout.optional]
    # A list whose texts or roles are all null keeps its layout.
    loose = layout.optional or (layout.paths() if layout.messages else ())
    needed = [] if layout.messages else needed
    choices = chain.from_iterable(combinations(loose, n) for n in range(bool(layout.messages), len(loose) + 1))
    return [F.xxhash64(F.lit(",".join(sorted([*needed, *choice])))) for choice in choices]


def _mapped(schema: T.StructType, layout: Layout) -> Column:
    if layout.messages:
        aliases = F.create_map(*(F.lit(x) for pair in layout.roles for x in pair)) if layout.roles else None

        def turn(message: Column) -> Column:
            role = F.coalesce(message[layout.role], F.lit(""))
            role = F.coalesce(aliases[role], role) if aliases is not None else role
            return F.struct(role.alias("role"), F.coalesce(message[layout.text], F.lit("")).alias("text"))

        return F.transform(_field(schema, layout.messages), turn).cast(TURNS)
    turns = []
    for role, fields in layout.turns:
        values = [c.cast("string") for c in (_field(schema, f) for f in fields) if c is not None]
        if values:
            some = F.coalesce(*values).isNotNull()
            turns.append(F.when(some, F.struct(F.lit(role).alias("role"), F.concat_ws("\n\n", *values).alias("text"))))
    return F.array_compact(F.array(*turns)).cast(TURNS)


def canonical_turns(records: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """``records`` with ``_layout`` (the mapping's name) and ``_turns`` (role and text, in order).

    Layouts may be mixed within one table, as ``spark.read.json`` yields it. Null
    texts and roles count as empty. A record of no known layout has null in both
    columns, so callers can list it and add a mapping; none is dropped.
    """
    schema = records.schema
    usable = [
        x for x in layouts
        if all(_field(schema, p.partition("[].")[0]) is not None for p in x.paths() if p not in x.optional)
    ]
    keyed = records.withColumn("_print", fingerprint(schema, layouts))
    name, turns = F.lit(None).cast("string"), F.lit(None).cast(TURNS)
    for layout in reversed(usable):
        chosen = F.col("_print").isin(_fingerprints(layout))
        name = F.when(chosen, F.lit(layout.name)).otherwise(name)
        turns = F.when(chosen, _mapped(schema, layout)).otherwise(turns)
    return keyed.withColumns({"_layout": name, "_turns": turns}).drop("_print")


def escape(text: Column) -> Column:
    """``text`` without any ``<|``: each gets one more backslash between its two characters."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """What ``escape`` was given."""
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def _escape_role(role: Column) -> Column:
    """A role on one line."""
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def _unescape_role(role: Column) -> Column:
    parts = F.split(unescape(role), r"\\\\")
    return F.array_join(F.transform(parts, lambda p: F.replace(p, F.lit("\\n"), F.lit("\n"))), "\\")


def format_turns(records: DataFrame, turns: str = "_turns") -> DataFrame:
    """``records`` with ``formatted`` text and its ``loss_spans``.

    A turn reads ``<|im_start|>role``, a new line, the text, ``<|im_end|>`` and a new
    line. ``loss_spans`` holds start and length, in code points, of each assistant
    text. Null turns give null; no turns give an empty text.
    """
    written = F.transform(
        turns, lambda t: F.struct(_escape_role(t["role"]).alias("role"), escape(t["text"]).alias("text"), (t["role"] == LEARNED_ROLE).alias("learned"))
    )
    out = records.withColumn("_written", written)
    text = F.array_join(
        F.transform("_written", lambda t: F.concat(F.lit(START), t["role"], F.lit("\n"), t["text"], F.lit(END + "\n"))), ""
    )
    spans = "array<struct<start:long,length:long>>"

    def add(state: Column, t: Column) -> Column:
        start = state["at"] + len(START) + F.length(t["role"]) + 1
        span = F.array(F.struct(start.alias("start"), F.length(t["text"]).cast("long").alias("length")))
        found = F.when(t["learned"], F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct((start + F.length(t["text"]) + len(END) + 1).alias("at"), found.cast(spans).alias("spans"))

    empty = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(spans).alias("spans"))
    return out.withColumns({"formatted": text, "loss_spans": F.aggregate("_written", empty, add, lambda s: s["spans"])}).drop("_written")


def read_turns(formatted: Column) -> Column:
    """Turns (role and text) that a formatted text holds."""
    split = F.split(formatted, r"<\|im_start\|>")
    pieces = F.slice(split, F.lit(2), F.size(split) - 1)

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        text = F.substring(piece, F.length(role) + 2, F.length(piece) - F.length(role) - len(END) - 2)
        return F.struct(_unescape_role(role).alias("role"), unescape(text).alias("text"))

    return F.transform(pieces, turn)


def loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped."""
    cut = lambda s: unescape(F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))
    return F.array_join(F.transform(spans, cut), "")
