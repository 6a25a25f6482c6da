"""Chat records of different layouts turned into one training format.

Chat data comes as JSON records of many layouts: message lists, prompt and completion, instruction
with input and history.  A record's nested field paths are hashed to a fingerprint, and a table of
layouts says for each fingerprint which fields hold the turns.  To take in another layout, add
its fields to ``RECORD`` and a line to ``LAYOUTS``.

The turns are then written with marks around them.  Anything in a text that looks like the beginning
of a mark gets a backslash more, which reading takes away again, so every text comes
back exactly.  All steps are column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.llm.columns import let

TURNS = "array<struct<role: string, text: string>>"

#: Every field that a layout may use; other fields of a record are ignored.
RECORD = (
    "messages array<struct<role: string, content: string>>, "
    "conversations array<struct<`from`: string, value: string>>, "
    "history array<array<string>>, "
    "system string, instruction string, input string, output string, "
    "prompt string, completion string, response string, question string, answer string"
)

#: Names that message lists use for the common roles.
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


@dataclass(frozen=True)
class Layout:
    """Fields that a record must have and may have, and how its turns are read from them.

    ``messages`` names a list and its role and text fields.  Otherwise a record holds one user and one
    assistant turn: ``asks`` names the parts of the first, which a blank line separates.
    """

    name: str
    required: tuple[str, ...]
    optional: tuple[str, ...] = ()
    messages: tuple[str, str, str] | None = None
    asks: tuple[str, ...] = ()
    answers: str = ""


LAYOUTS = (
    Layout("messages", ("messages",), ("messages[].role", "messages[].content"), ("messages", "role", "content")),
    Layout("from_value", ("conversations",), ("conversations[].from", "conversations[].value"), ("conversations", "from", "value")),
    Layout("instruction", ("instruction", "output"), ("input", "system", "history"), None, ("instruction", "input"), "output"),
    Layout("prompt_completion", ("prompt", "completion"), ("system", "history"), None, ("prompt",), "completion"),
    Layout("prompt_response", ("prompt", "response"), ("system", "history"), None, ("prompt",), "response"),
    Layout("question_answer", ("question", "answer"), ("system", "history"), None, ("question",), "answer"),
)

PATHS = sorted({path for layout in LAYOUTS for path in layout.required + layout.optional})


def _has(record: Column, path: str) -> Column:
    field, _, inner = path.partition("[].")
    held = record.getField(field)
    return F.coalesce(F.exists(held, lambda m: m.getField(inner).isNotNull()), F.lit(False)) if inner else held.isNotNull()


def fingerprint(record: Column) -> Column:
    """Hash of the nested field paths that hold a value in a parsed record."""
    held = F.array_compact(F.array(*(F.when(_has(record, p), F.lit(p)) for p in PATHS)))
    return F.xxhash64(F.array_join(held, ","))


def fingerprints_of(layout: Layout) -> list[Column]:
    """The fingerprints that a layout's records may have, with any of its optional fields."""
    some = [c for n in range(len(layout.optional) + 1) for c in combinations(layout.optional, n)]
    return [F.xxhash64(F.lit(",".join(sorted(layout.required + c)))) for c in some]


def _turn(role: str | Column, text: Column) -> Column:
    role = F.lit(role) if isinstance(role, str) else role
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def _turns(layout: Layout, record: Column) -> Column:
    if layout.messages:
        field, role, text = layout.messages
        names = F.create_map(*(F.lit(n) for pair in ROLE_NAMES.items() for n in pair))
        common = lambda m: F.coalesce(F.element_at(names, m.getField(role)), m.getField(role))
        return F.transform(record.getField(field), lambda m: _turn(common(m), m.getField(text)))
    none = F.array().cast(TURNS)
    system = record.getField("system")
    earlier = F.flatten(F.transform(record.getField("history"), lambda h: F.array(_turn("user", F.get(h, F.lit(0))), _turn("assistant", F.get(h, F.lit(1))))))
    asked = F.concat_ws("\n\n", *(F.when((record.getField(a) != "") | F.lit(a == layout.asks[0]), record.getField(a)) for a in layout.asks))
    return F.concat(
        F.when(system.isNotNull(), F.array(_turn("system", system))).otherwise(none),
        F.coalesce(earlier, none),
        F.array(_turn("user", asked), _turn("assistant", record.getField(layout.answers))),
    )


def canonical_turns(records: DataFrame, column: str = "record") -> DataFrame:
    """The records with the fields ``schema_hash``, ``layout`` and ``turns`` in place of ``column``.

    ``column`` holds a JSON object.  ``turns`` is a list of (role, text); a NULL role or text becomes empty.
    Where no layout fits (also for NULL, broken JSON and an object without known fields) layout and turns are NULL
    and the row stays, so that its hash shows which layout is missing.  Columns of those names are replaced.
    """
    record = F.from_json(F.col(column), RECORD)
    names = ("schema_hash", "layout", "turns")
    kept = [F.col(f"`{c}`") for c in records.columns if c not in (column, *names)]

    def converted(r: Column) -> Column:
        def chosen(hash: Column) -> Column:
            layout, turns = F.lit(None).cast("string"), F.lit(None).cast(TURNS)
            for known in LAYOUTS:
                fits = hash.isin(*fingerprints_of(known))
                layout = F.when(fits, F.lit(known.name)).otherwise(layout)
                turns = F.when(fits, _turns(known, r)).otherwise(turns)
            return F.struct(hash.alias("schema_hash"), layout.alias("layout"), turns.alias("turns"))

        return let(fingerprint(r), chosen)

    return records.select(*kept, let(record, converted).alias("_converted")).select(
        *kept, *(F.col(f"_converted.{n}").alias(n) for n in names)
    )


# --- the training format ------------------------------------------------------------------

START, SAYS, END = "<|start|>", "<|message|>", "<|end|>"


def escaped(text: Column) -> Column:
    """The text without ``<|``: each one, with the backslashes it may hold, gets a backslash more."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def segments(turns: Column, learned: tuple[str, ...] = ("assistant",)) -> Column:
    """The formatted turns as a list of (text, learned): marks and texts in turn.

    The texts of the roles in ``learned`` are what a model is trained to write.  Encode each segment
    by itself, so that no token crosses the border of the loss mask.
    """
    part = lambda text, learn: F.struct(text.alias("text"), learn.alias("learned"))
    return F.flatten(
        F.transform(
            turns,
            lambda t: F.array(
                part(F.concat(F.lit(START), escaped(t["role"]), F.lit(SAYS)), F.lit(False)),
                part(escaped(t["text"]), t["role"].isin(*learned)),
                part(F.lit(END), F.lit(False)),
            ),
        )
    )


def formatted(parts: Column) -> Column:
    """The whole text of a list of segments."""
    return F.array_join(F.transform(parts, lambda p: p["text"]), "")


def learned_text(parts: Column) -> Column:
    """The text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(F.filter(parts, lambda p: p["learned"]), lambda p: unescaped(p["text"])), "")


def turns_of(text: Column) -> Column:
    """The turns that a formatted text holds."""
    pieces = F.split(text, r"<\|end\|>", -1)
    return F.transform(
        F.slice(pieces, F.lit(1), F.size(pieces) - 1),
        lambda piece: let(
            F.split(piece, r"<\|message\|>", 2),
            lambda p: F.struct(
                unescaped(F.substring(p[0], F.lit(len(START) + 1), F.length(p[0]))).alias("role"), unescaped(p[1]).alias("text")
            ),
        ),
    )
