"""Chat formatting of records that come in many layouts.

A record's nested field names, hashed, select a declared mapping that turns it
into canonical turns ``(role, text)``.  A template marks the turns; control
strings inside texts are escaped so that no text can open or close a turn, and
the original texts can be read back.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.llm.rows import doc_struct

START, END = "<|im_start|>", "<|im_end|>"
TURNS = "array<struct<role: string, text: string>>"
_MALFORMED = "_malformed"


@dataclass(frozen=True)
class Layout:
    """One record layout.

    ``fields`` maps each top-level field to None (a text) or to the names of
    the fields in its list of messages.  ``single`` lists ``(role, field)`` in
    turn order; ``messages`` names a list field with its role and text fields;
    ``roles`` renames roles.  Fields in ``optional`` may be missing.
    """

    name: str
    fields: dict[str, tuple[str, ...] | None]
    single: tuple[tuple[str, str], ...] = ()
    messages: tuple[str, str, str] | None = None
    roles: dict[str, str] = field(default_factory=dict)
    optional: tuple[str, ...] = ()

    def shapes(self) -> list[str]:
        """Every set of field paths this layout can show, as :func:`shape` prints it."""
        found = []
        for n in range(len(self.optional) + 1):
            for missing in itertools.combinations(self.optional, n):
                names = sorted(set(self.fields) - set(missing))
                inner = lambda f: "" if self.fields[f] is None else ".ARRAY<OBJECT<" + ",".join(sorted(self.fields[f])) + ">>"
                found.append("OBJECT<" + ",".join(f + inner(f) for f in names) + ">")
        return found

    def turns(self, record: Column) -> Column:
        if self.messages:
            items, role, text = self.messages
            renamed = lambda r: F.coalesce(*[F.when(r == old, F.lit(new)) for old, new in self.roles.items()], r)
            return F.transform(record[items], lambda m: F.struct(renamed(m[role]).alias("role"), m[text].alias("text")))
        turns = [F.when(F.lit(f not in self.optional) | record[f].isNotNull(),
                        F.struct(F.lit(role).alias("role"), record[f].alias("text"))) for role, f in self.single]
        return F.filter(F.array(*turns), lambda t: t.isNotNull())


LAYOUTS = (
    Layout("messages", {"messages": ("role", "content")}, messages=("messages", "role", "content")),
    Layout("speakers", {"conversations": ("from", "value")}, messages=("conversations", "from", "value"),
           roles={"human": "user", "gpt": "assistant"}),
    Layout("prompt", {"prompt": None, "completion": None}, single=(("user", "prompt"), ("assistant", "completion"))),
    Layout("instruction", {"instruction": None, "input": None, "output": None},
           single=(("system", "instruction"), ("user", "input"), ("assistant", "output")), optional=("input",)),
)


def outline(record: Column) -> Column:
    """A JSON text without its values: strings emptied, numbers zero, and each
    kind of object in a list of plain objects given once, however long the list."""
    string = r'(?:[^"\\]++|\\.)*+'
    emptied = F.regexp_replace(record, rf'(?s)("{string}"\s*+:)|("){string}(")', "$1$2$3")
    emptied = F.regexp_replace(emptied, r'"(\s*+:\s*+)-?+[0-9][0-9.eE+-]*+', '"$1 0')
    plain = r"\{[^{}\[\]]*+\}"
    once = lambda part: F.concat(F.lit("["), F.array_join(F.array_distinct(F.regexp_extract_all(part, F.lit(f"({plain})"), 1)), ","), F.lit("]"))
    parts = F.split(emptied, r"(?=\[)|(?<=\])", -1)
    return F.array_join(F.transform(parts, lambda part: F.when(
        part.rlike(rf"^\[\s*+{plain}(?:\s*+,\s*+{plain})*+\s*+\]$"), once(part)).otherwise(part)), "")


def shape(record: Column) -> Column:
    """The nested field names of a JSON text, sorted and without value types;
    null if it is not JSON.

    They are read from its outline, as a parsed value has a size limit that
    long texts or many turns would pass.
    """
    schema = F.schema_of_variant(F.try_parse_json(outline(record)))
    lists = F.regexp_replace(schema, r": ARRAY<OBJECT<", ".ARRAY<OBJECT<")
    return F.regexp_replace(F.regexp_replace(lists, r": [A-Z]+(\([0-9, ]+\))?", ""), ", ", ",")


def fingerprint(shape_text: Column) -> Column:
    return F.xxhash64(shape_text)


def escape(text: Column) -> Column:
    """Put a backslash into every ``<|``, behind any already there."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def canonical_turns(records: DataFrame, record: str = "record", layouts: Sequence[Layout] = LAYOUTS,
                    returning: Sequence[str] | None = None) -> DataFrame:
    """Turn JSON records of any declared layout into turns.

    Returns ``doc`` (the input row), ``layout`` and ``turns``.  Null roles and
    texts become empty strings.  A record of no declared layout, null or not
    JSON has a null ``layout`` and no turns.
    """
    known: dict[str, str] = {}
    for layout in layouts:
        for name, inner in layout.fields.items():
            known[name] = "string" if inner is None else "array<struct<" + ",".join(f"`{i}`: string" for i in inner) + ">>"
    schema = "struct<" + ",".join(f"`{n}`: {t}" for n, t in known.items()) + f", {_MALFORMED}: string>"
    options = {"maxStringLen": str(2**31 - 1), "columnNameOfCorruptRecord": _MALFORMED}
    rows = records.select(doc_struct(records, returning), F.from_json(F.col(record), schema, options).alias("parsed"),
                          fingerprint(shape(F.col(record))).alias("print"))
    name, turns = F.lit(None).cast("string"), F.lit(None).cast(TURNS)
    for layout in layouts:
        matches = F.lit(False)
        for s in layout.shapes():
            matches = matches | (F.col("print") == fingerprint(F.lit(s)))
        matches = matches & F.col("parsed")[_MALFORMED].isNull()
        name = F.when(matches, F.lit(layout.name)).otherwise(name)
        turns = F.when(matches, layout.turns(F.col("parsed")).cast(TURNS)).otherwise(turns)
    text = lambda c: F.coalesce(c, F.lit(""))
    clean = F.transform(F.coalesce(turns, F.array().cast(TURNS)), lambda t: F.struct(
        text(t["role"]).alias("role"), text(t["text"]).alias("text")))
    return rows.select("doc", name.alias("layout"), clean.alias("turns"))


def format_chat(turns: Column) -> Column:
    """Turns as one text with a loss mask.

    A struct of ``text`` and ``loss``, the spans ``(start, length)`` in code
    points of the assistant's texts.  Roles are URL-encoded, which leaves plain
    names as they are and keeps line breaks and control strings out.
    """
    pieces = F.transform(turns, lambda t: F.struct(
        F.concat(F.lit(START), F.url_encode(t["role"]), F.lit("\n")).alias("head"), escape(t["text"]).alias("body"),
        (t["role"] == "assistant").alias("learnt")))
    tail = f"{END}\n"
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, length: int>>").alias("spans"))

    def step(done: Column, p: Column) -> Column:
        at = done["at"] + F.length(p["head"])
        span = F.struct(at.alias("start"), F.length(p["body"]).alias("length"))
        return F.struct((at + F.length(p["body"]) + len(tail)).alias("at"),
                        F.when(p["learnt"], F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    text = F.array_join(F.transform(pieces, lambda p: F.concat(p["head"], p["body"], F.lit(tail))), "")
    return F.struct(text.alias("text"), F.aggregate(pieces, start, step, lambda done: done["spans"]).alias("loss"))


def read_turns(text: Column) -> Column:
    """The turns of a formatted text, as they were before formatting."""
    parts = F.slice(F.split(text, r"<\|im_start\|>", -1), F.lit(2), F.size(F.split(text, r"<\|im_start\|>", -1)))
    role = lambda p: F.substring_index(p, "\n", 1)
    return F.transform(parts, lambda p: F.struct(
        F.url_decode(role(p)).alias("role"),
        unescape(F.substring(p, F.length(role(p)) + 2, F.length(p) - F.length(role(p)) - 2 - len(END))).alias("text")))


def read_loss_text(text: Column, loss: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(loss, lambda s: unescape(F.substring(text, s["start"] + 1, s["length"]))), "")


def conversation_digest(formatted: Column) -> list[Column]:
    """Figures of a formatted conversation, read back from the text itself."""
    turns = read_turns(formatted["text"])
    lines = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learnt = read_loss_text(formatted["text"], formatted["loss"])
    return [F.size(turns).cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
            F.length(learnt).cast("long").alias("loss_chars"), F.sha2(learnt, 256).alias("loss_sha256"),
            F.length(formatted["text"]).cast("long").alias("formatted_chars")]
