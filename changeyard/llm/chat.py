"""Chat records of any known layout as one training text with a loss mask.

A record's layout is recognised by its schema fingerprint, a hash of its sorted
nested field paths.  Each fingerprint selects a declarative mapping that says
where the turns are.  The canonical turns are then set in one template.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeyard.llm.common import pick

TURNS = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class Layout:
    """Where the turns of a layout are: a list of messages, or one field per turn.

    With ``list``, ``fields`` names the role and the text of its elements, and
    ``roles`` translates role names.  Otherwise ``fields`` names the top-level
    fields in speaking order and ``roles`` says who speaks each.
    """

    fields: tuple[str, ...]
    roles: dict[str, str]
    list: str | None = None

    def paths(self) -> str:
        """The layout's nested field paths, as ``field_paths`` writes them."""
        inner = f"OBJECT<{', '.join(sorted(self.fields))}>"
        return f"OBJECT<{self.list}: ARRAY<{inner}>>" if self.list else inner

    def turns(self, record: Column) -> Column:
        if not self.list:
            return F.array(*[_turn(F.lit(self.roles[name]), F.try_variant_get(record, f"$.{name}", "string"))
                             for name in self.fields])
        role, text = self.fields
        found = F.try_variant_get(record, f"$.{self.list}", f"array<struct<{role}: string, {text}: string>>")
        names = F.create_map(*[F.lit(x) for pair in self.roles.items() for x in pair]) if self.roles else None
        known = (lambda name: F.coalesce(names[name], name)) if self.roles else (lambda name: name)
        return F.transform(found, lambda m: _turn(known(F.coalesce(m[role], F.lit(""))), m[text]))


def _turn(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), F.coalesce(text, F.lit("")).alias("text"))


LAYOUTS = (
    Layout(("role", "content"), {}, list="messages"),
    Layout(("from", "value"), {"human": "user", "gpt": "assistant"}, list="conversations"),
    Layout(("prompt", "completion"), {"prompt": "user", "completion": "assistant"}),
    Layout(("instruction", "output"), {"instruction": "user", "output": "assistant"}),
    Layout(("instruction", "input", "output"), {"instruction": "system", "input": "user", "output": "assistant"}),
)

# A turn is written <s>[INST] role [/INST]text</s>.
OPEN, MIDDLE, CLOSE = "<s>[INST] ", " [/INST]", "</s>"

# Control strings inside a text get one more backslash than they had.
CONTROL = r"([<\[]/?)(\\*)(s>|INST\])"
ESCAPED = r"([<\[]/?)\\(\\*)(s>|INST\])"


def escape(text: Column) -> Column:
    """Text in which no control string is left."""
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def field_paths(record: Column) -> Column:
    """The nested field paths of a variant, sorted by name, whatever the types of its values."""
    return F.regexp_replace(F.schema_of_variant(record), r": (?!OBJECT<|ARRAY<)[A-Z_]+(\([0-9, ]*\))?", "")


def canonical_turns(records: DataFrame, id_col: str = "conv_id", record_col: str = "record") -> DataFrame:
    """Turn JSON records into turns: conv_id, fingerprint and turns (role and text, in order).

    Null texts and roles become empty.  A record that is null, no JSON, or of a
    layout that is not in LAYOUTS has null turns, and its fingerprint shows
    which layout to add.
    """
    parsed = pick(records, conv_id=id_col, record=record_col).withColumn("record", F.try_parse_json("record"))
    parsed = parsed.withColumn("fingerprint", F.xxhash64(field_paths(F.col("record"))))
    turns = F.lit(None).cast(TURNS)
    for layout in LAYOUTS:
        turns = F.when(F.col("fingerprint") == F.xxhash64(F.lit(layout.paths())), layout.turns(F.col("record"))).otherwise(turns)
    return parsed.select("conv_id", "fingerprint", turns.alias("turns"))


def format_chats(records: DataFrame, id_col: str = "conv_id", record_col: str = "record") -> DataFrame:
    """Format JSON records for training: conv_id, fingerprint, formatted and loss.

    ``loss`` lists the spans (start, length, in characters from 0) that training
    should predict: the assistants' texts.  Records without turns are empty
    texts; those of an unknown layout are null.
    """
    turns = canonical_turns(records, id_col, record_col).withColumn("turns", F.transform(
        "turns", lambda t: F.struct(t.role.alias("role"), escape(t.text).alias("text"),
                                    F.concat(F.lit(OPEN), escape(t.role), F.lit(MIDDLE)).alias("head"))))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, length: int>>").alias("spans"))

    def step(done: Column, turn: Column) -> Column:
        begin = done["at"] + F.length(turn["head"])
        span = F.array(F.struct(begin.alias("start"), F.length(turn["text"]).alias("length")))
        return F.struct((begin + F.length(turn["text"]) + len(CLOSE)).alias("at"),
                        F.when(turn["role"] == "assistant", F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["text"], F.lit(CLOSE))), "")
    return turns.select("conv_id", "fingerprint", whole.alias("formatted"),
                        F.aggregate("turns", start, step, lambda done: done["spans"]).alias("loss"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted text was made from."""
    parts = F.split(formatted, CLOSE, -1)

    def turn(part: Column) -> Column:
        role = F.substring_index(part, MIDDLE, 1)
        text = F.substr(part, F.length(role) + len(MIDDLE) + 1)
        return F.struct(unescape(F.substr(role, F.lit(len(OPEN) + 1))).alias("role"), unescape(text).alias("text"))

    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def chat_digests(chats: DataFrame) -> DataFrame:
    """Per formatted chat: sizes and SHA-256 of the turns and the loss text read back from it."""
    turns = read_turns(F.col("formatted"))
    spoken = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform("loss", lambda s: unescape(
        F.substr(F.col("formatted"), s["start"] + 1, s["length"]))), "")
    return chats.select("conv_id", F.size(turns).cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
                        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
                        F.length("formatted").cast("long").alias("formatted_chars"))
