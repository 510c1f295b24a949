"""Chat templates over records of different layouts, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"

# Layouts by field paths: how each becomes turns. "list" names an array of turns with its role and text
# fields, and the "roles" that it calls by other names; "fields" names top-level fields with the role that each speaks, empty ones left out.
# Names that other layouts give the same speaker.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}

LAYOUTS = [
    {"paths": "messages[].content messages[].role", "list": ("messages", "role", "content"), "roles": ROLES},
    {"paths": "conversations[].from conversations[].value", "list": ("conversations", "from", "value"), "roles": ROLES},
    {"paths": "turns[].role turns[].text", "list": ("turns", "role", "text"), "roles": {}},
    {"paths": "completion prompt", "fields": [("user", ["prompt"]), ("assistant", ["completion"])]},
    {"paths": "prompt response", "fields": [("user", ["prompt"]), ("assistant", ["response"])]},
    {"paths": "answer question", "fields": [("user", ["question"]), ("assistant", ["answer"])]},
    {"paths": "instruction output", "fields": [("user", ["instruction"]), ("assistant", ["output"])]},
    {"paths": "input instruction output", "fields": [("user", ["instruction", "input"]), ("assistant", ["output"])]},
    {"paths": "prompt response system", "fields": [("system", ["system"]), ("user", ["prompt"]), ("assistant", ["response"])]},
]
#: Field paths that some layout uses; others, such as an id, say nothing about the layout.
USED_PATHS = sorted({path for layout in LAYOUTS for path in layout["paths"].split()})

# JSON strings are longer than the parser's usual 20 million characters where texts are.
_ANY_LENGTH = {"maxStringLen": str(2**31 - 1)}


def _fingerprint(paths: Column) -> Column:
    """The hash of the used ones of nested field paths, in order."""
    return F.xxhash64(F.array_join(F.array_sort(F.array_intersect(paths, F.array(*map(F.lit, USED_PATHS)))), " "))


def schema_paths(record: Column) -> Column:
    """The nested field paths of a JSON text, such as ``messages[].content`` and ``messages[].role``; null if it is no object."""
    fields = F.from_json(record, "map<string, string>", _ANY_LENGTH)

    def paths(key: Column, value: Column) -> Column:
        items = F.from_json(F.when(value.startswith("["), value), "array<map<string, string>>", _ANY_LENGTH)
        inner = F.transform(F.map_keys(F.get(items, F.lit(0))), lambda name: F.concat(key, F.lit("[]."), name))
        return F.coalesce(inner, F.array(key))

    return F.flatten(F.transform(F.map_entries(fields), lambda field: paths(field["key"], field["value"])))


def _typed_paths(record: StructType) -> list[str]:
    """The nested field paths of a record that has columns instead of JSON text."""
    return [
        path for field in record for path in (
            [f"{field.name}[].{inner}" for inner in field.dataType.elementType.names]
            if isinstance(field.dataType, ArrayType) and isinstance(field.dataType.elementType, StructType) else [field.name])]


def _turns(record: Column, layout: dict) -> Column:
    """The turns of a record with the fields of a layout."""
    if "list" in layout:
        name, role, text = layout["list"]
        named = lambda t: F.coalesce(F.create_map(*[F.lit(x) for pair in layout["roles"].items() for x in pair])[t[role]], t[role]) if layout["roles"] else t[role]
        return F.transform(record[name], lambda t: F.struct(
            F.coalesce(named(t), F.lit("")).alias("role"), F.coalesce(t[text], F.lit("")).alias("text")))
    said = []
    for role, names in layout["fields"]:
        text = F.array_join(F.filter(F.array(*[record[n] for n in names]), lambda v: v != ""), "\n\n")
        said.append(F.struct(F.lit(role).alias("role"), text.alias("text")))
    return F.array(*said)


def _json_schema(layout: dict) -> str:
    if "list" in layout:
        name, role, text = layout["list"]
        return f"`{name}` array<struct<`{role}`: string, `{text}`: string>>"
    return ", ".join(f"`{name}` string" for _, names in layout["fields"] for name in names)


def canonical_turns(records: DataFrame, column: str = "record") -> DataFrame:
    """Adds ``fingerprint`` and ``turns`` (array of role, text) to rows holding a record, as JSON text or as a struct.

    The hash of a record's field paths selects the mapping of ``LAYOUTS``; fields that no layout uses don't count. A
    record of an unknown layout, or that is not a JSON object, has null turns,
    and its fingerprint shows which mapping to add. Columns of these two names are replaced.
    """
    record, kind = F.col(column), records.schema[column].dataType
    typed = isinstance(kind, StructType)
    paths = F.array(*map(F.lit, _typed_paths(kind))) if typed else schema_paths(record)
    marked = records.withColumn("_fingerprint", _fingerprint(paths))
    turns = F.lit(None).cast("array<struct<role: string, text: string>>")
    for layout in LAYOUTS:
        used = set(layout["paths"].split())
        if not typed or used == set(_typed_paths(kind)) & set(USED_PATHS):
            fields = record if typed else F.from_json(record, _json_schema(layout), _ANY_LENGTH)
            turns = F.when(F.col("_fingerprint") == F.xxhash64(F.lit(layout["paths"])), _turns(fields, layout)).otherwise(turns)
    return marked.withColumn("turns", turns).withColumn("fingerprint", F.col("_fingerprint")).drop("_fingerprint")


def escaped(text: Column) -> Column:
    """Puts a backslash into each ``<|`` of a text, after those already there, so that no control string is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def formatted(records: DataFrame, column: str = "turns") -> DataFrame:
    """Adds ``formatted`` and ``loss_spans`` to rows with canonical turns.

    Each turn reads ``<|im_start|>role``, a line break, the text, ``<|im_end|>``
    and a line break. Control strings inside roles and texts are escaped. The loss mask covers the
    assistant's texts: ``loss_spans`` holds their start and exclusive end in code points of ``formatted``.
    Columns of these two names are replaced.
    """
    head = lambda t: F.concat(F.lit(START), escaped(F.replace(t["role"], F.lit("\n"), F.lit(" "))), F.lit("\n"))
    parts = F.transform(F.col(column), lambda t: F.struct(
        (t["role"] == TRAINED_ROLE).alias("trained"), head(t).alias("head"), escaped(t["text"]).alias("body")))
    tail = END + "\n"
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:bigint,end:bigint>>").alias("spans"))

    def step(seen, part):
        begin = seen["at"] + F.length(part["head"])
        end = begin + F.length(part["body"])
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        spans = F.when(part["trained"], F.concat(seen["spans"], span)).otherwise(seen["spans"])
        return F.struct((end + len(tail)).alias("at"), spans.alias("spans"))

    written = records.withColumn("_parts", parts)
    text = F.array_join(F.transform("_parts", lambda p: F.concat(p["head"], p["body"], F.lit(tail))), "")
    spans = F.aggregate("_parts", start, step, lambda seen: seen["spans"])
    return written.withColumn("formatted", text).withColumn("loss_spans", spans).drop("_parts")


def parsed(text: Column) -> Column:
    """The turns (array of role, text) read back from a formatted conversation."""
    pieces = F.split(text, r"<\|im_start\|>")
    blocks = F.slice(pieces, F.lit(2), F.size(pieces))

    def turn(block):
        cut = F.instr(block, "\n")
        body = F.substring(block, cut + 1, F.length(block) - cut - len(END) - 1)
        return F.struct(unescaped(F.substring(block, F.lit(1), cut - 1)).alias("role"), unescaped(body).alias("text"))

    return F.transform(blocks, turn)


def conversation_records(rows: DataFrame) -> DataFrame:
    """One record of layout ``turns`` per ``conv_id`` from rows with ``turn``, ``role`` and ``text``.

    Turns are ordered by number, then role, then text, a null number first. Repeated
    rows stay. A null role or text is empty.
    """
    turn = F.struct(
        F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return grouped.select("conv_id", F.struct(F.transform("turns", lambda t: t.dropFields("turn")).alias("turns")).alias("record"))


def chat_digests(rows: DataFrame) -> DataFrame:
    """What a formatted conversation holds, read back from its text.

    Per ``conv_id``: turns and the digest of their roles and texts, code points
    and digest of the text under the loss mask, and the length of the formatted text.
    """
    output = formatted(canonical_turns(conversation_records(rows))).select("conv_id", "formatted", "loss_spans")
    masked = F.transform("loss_spans", lambda s: unescaped(F.substring(F.col("formatted"), s["start"].cast("int") + 1, (s["end"] - s["start"]).cast("int"))))
    read = output.select("conv_id", parsed(F.col("formatted")).alias("turns"), F.array_join(masked, "").alias("loss"), "formatted")
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
