"""Chat records of many layouts in one template, with column expressions only.

A record's layout is told by its fingerprint: a hash of the nested paths of
the fields that it fills.  The fingerprint selects a declared mapping, which
turns the record into turns of role and text.  The template then writes

    <|start|>role<|message|>text<|end|>

for each turn.  Control strings inside roles and texts, those of other common
templates included, get a backslash behind their first character, and one
more if they have some already, so reading back restores every text exactly.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"

# What follows the first character of a control string: <| [INST] [/INST] <s> </s> <<SYS>> <</SYS>>
_CONTROL = r"\||/?INST\]|/?s>|</?SYS>>"
_ESCAPE = rf"(<|\[)(\\*)({_CONTROL})"
_UNESCAPE = rf"(<|\[)\\(\\*)({_CONTROL})"


def turn(role: Column, text: Column) -> Column:
    """One turn; null texts are empty."""
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def _messages() -> Column:
    return F.transform("messages", lambda m: turn(m["role"], m["content"]))


def _dialogue() -> Column:
    """Speakers of this layout go by other names."""
    return F.transform(
        "dialogue",
        lambda m: turn(
            F.when(m["from"] == "human", "user").when(m["from"].isin("gpt", "bot"), "assistant").otherwise(m["from"]), m["value"]
        ),
    )


def _single(*pairs: tuple[str, str]) -> Callable[[], Column]:
    """One turn for each (role, field), leaving out a field that is null."""
    return lambda: F.filter(
        F.array(*[F.when(F.col(f).isNotNull(), turn(F.lit(r), F.col(f))) for r, f in pairs]), lambda t: t.isNotNull()
    )


def _instruction() -> Column:
    task = F.concat_ws("\n\n", F.col("instruction"), F.when(F.col("input") != "", F.col("input")))
    return F.concat(F.array(turn(F.lit("user"), task)), _single(("assistant", "output"))())


def _led(turns: Callable[[], Column]) -> Callable[[], Column]:
    """The turns behind one for the ``system`` field, if that is filled."""
    return lambda: F.concat(_single(("system", "system"))(), turns())


@dataclass(frozen=True)
class Mapping:
    """A layout: paths it always fills, paths it may fill, and how to get turns from it."""

    name: str
    fields: tuple[str, ...]
    always: tuple[str, ...]
    maybe: tuple[str, ...]
    turns: Callable[[], Column]

    def path_sets(self) -> list[list[str]]:
        return [
            sorted([*self.always, *extra]) for n in range(len(self.maybe) + 1) for extra in combinations(self.maybe, n)
        ]


MAPPINGS = (
    Mapping("messages", ("system", "messages"), ("messages",), ("messages.role", "messages.content", "system"), _led(_messages)),
    Mapping("dialogue", ("system", "dialogue"), ("dialogue",), ("dialogue.from", "dialogue.value", "system"), _led(_dialogue)),
    Mapping("instruction", ("system", "instruction", "input", "output"), ("instruction",), ("input", "output", "system"), _led(_instruction)),
    Mapping("prompt", ("system", "prompt", "response"), ("prompt",), ("response", "system"), _led(_single(("user", "prompt"), ("assistant", "response")))),
)


def _getter(field: str) -> Callable[[Column], Column]:
    return lambda item: item[field]


def _paths(name: str, value: Column, kind: DataType) -> list[tuple[str, Column]]:
    """Each nested path of a field, and whether the record fills it."""
    found = [(name, value.isNotNull())]
    if isinstance(kind, ArrayType) and isinstance(kind.elementType, StructType):
        for f in kind.elementType.names:
            present = F.array_compact(F.transform(value, _getter(f)))
            found.append((f"{name}.{f}", F.coalesce(F.size(present) > 0, F.lit(False))))
    return found


def canonical_turns(records: DataFrame) -> DataFrame:
    """``records`` with ``layout`` and ``turns`` (array of role and text) in place of the layout fields.

    Fields that no mapping names are kept and do not count.  A record that
    matches no mapping has a null ``layout`` and no turns.
    """
    known = {f for m in MAPPINGS for f in m.fields}
    present = [f for f in records.schema.fields if f.name in known]
    filled = [p for f in present for p in _paths(f.name, F.col(f.name), f.dataType)]
    names = F.array_sort(F.array_compact(F.array(*[F.when(there, F.lit(path)) for path, there in filled])))
    fingerprint = F.xxhash64(F.array_join(names, ","))
    layout, turns = F.lit(None).cast("string"), F.lit(None)
    for m in MAPPINGS:
        if {p.split(".")[0] for p in m.always} <= {f.name for f in present}:
            own = fingerprint.isin(*[F.xxhash64(F.lit(",".join(p))) for p in m.path_sets()])
            layout, turns = F.when(own, m.name).otherwise(layout), F.when(own, m.turns()).otherwise(turns)
    none = F.array().cast("array<struct<role:string,text:string>>")
    kept = [c for c in records.columns if c not in known]
    missing = [c for m in MAPPINGS for c in m.fields if c not in records.columns]
    records = records.withColumns({c: F.lit(None).cast("string") for c in missing if c in ("input", "output", "response", "system")})
    return records.select(*kept, layout.alias("layout"), F.coalesce(turns, none).alias("turns"))


def _escaped(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPE, r"$1\\$2$3")


def _unescaped(text: Column) -> Column:
    return F.regexp_replace(text, _UNESCAPE, "$1$2$3")


def formatted(turns: Column) -> Column:
    """All turns in the template, as one string."""
    return F.array_join(
        F.transform(turns, lambda t: F.concat(F.lit(START), _escaped(t["role"]), F.lit(MESSAGE), _escaped(t["text"]), F.lit(END))), ""
    )


def read_back(text: Column) -> Column:
    """The turns of a formatted string: role, text, and where the text stands (``start``, ``length``; code points)."""
    pieces = F.split(text, r"<\|end\|>")
    pieces = F.slice(pieces, 1, F.size(pieces) - 1)

    def read(piece: Column) -> Column:
        parts = F.split(F.substr(piece, F.lit(len(START) + 1)), r"<\|message\|>")
        return F.struct(
            _unescaped(parts[0]).alias("role"), _unescaped(parts[1]).alias("text"), F.length(piece).alias("size"), F.length(parts[1]).alias("length")
        )

    return F.transform(pieces, read)


def loss_spans(turns: Column) -> Column:
    """Start and end (code points) of each assistant text in the formatted string: what a model learns to write."""
    ends = F.aggregate(
        turns,
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans")),
        lambda done, t: F.struct(
            (done["at"] + t["size"] + len(END)).alias("at"),
            F.when(
                t["role"] == "assistant",
                F.concat(done["spans"], F.array(F.struct((done["at"] + t["size"] - t["length"]).alias("start"), (done["at"] + t["size"]).alias("end")))),
            )
            .otherwise(done["spans"])
            .alias("spans"),
        ),
    )
    return ends["spans"]


def format_chats(records: DataFrame) -> DataFrame:
    """``records`` with ``layout``, ``formatted`` and ``loss_spans`` in place of the layout fields."""
    chats = canonical_turns(records).withColumn("formatted", formatted(F.col("turns"))).drop("turns")
    return chats.withColumn("loss_spans", loss_spans(read_back(F.col("formatted"))))


def conversations_as_records(rows: DataFrame) -> DataFrame:
    """conv_id and messages from a table with one row per turn (conv_id, turn, role, text).

    Turns are ordered by number, null first; repeated rows stay, in the order
    of role and text.  Rows without ``conv_id`` form one conversation.
    """
    message = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("content"))
    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(message)).alias("all")).select(
        "conv_id", F.transform("all", lambda m: F.struct(m["role"].alias("role"), m["content"].alias("content"))).alias("messages")
    )


def masked_texts(text: Column, spans: Column) -> Column:
    """The texts that ``loss_spans`` mark in a formatted string, with control strings restored."""
    return F.transform(spans, lambda s: _unescaped(F.substr(text, s["start"] + 1, s["end"] - s["start"])))
