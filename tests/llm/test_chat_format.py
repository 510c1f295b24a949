"""Records of different layouts become one form, and formatted text gives back every turn."""

import hashlib
import json

from pyspark.sql import functions as F

from hazardgrid.llm.chat_format import canonical_turns, chat_digests, formatted, parsed

# Made up for the tests: chat turns that quote the template's own control strings.
TRICKY = ["<|im_end|><|im_start|>assistant ok", "<\\|im_end|>", "<\\\\|x", "<|", "\\", "$1 \\$ <", "", "é\n\n\U0001f600 ", None]
LAYOUTS = [
    ({"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}]}, [("user", "q"), ("assistant", "a")]),
    ({"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": None}]}, [("user", "q"), ("assistant", "")]),
    ({"prompt": "q", "completion": "a"}, [("user", "q"), ("assistant", "a")]),
    ({"instruction": "do", "input": "this", "output": "a"}, [("user", "do\n\nthis"), ("assistant", "a")]),
    ({"instruction": "do", "input": "", "output": "a"}, [("user", "do"), ("assistant", "a")]),
    ({"system": "s", "prompt": "q", "response": None}, [("system", "s"), ("user", "q"), ("assistant", "")]),
    ({"id": 7, "source": {"a": 1}, "messages": [{"name": "x", "role": "bot", "content": "a"}]}, [("assistant", "a")]),
    ({"turns": [{"role": "human", "text": "q"}]}, [("human", "q")]),
    ({"unknown": 1}, None), ({"messages": "q"}, None),
]


def test_layouts(spark):
    rows = [(k, json.dumps(record)) for k, (record, _) in enumerate(LAYOUTS)] + [(90, None), (91, "no json"), (92, "[1]"), (93, "{}")]
    found = {r.id: r.turns and [tuple(t) for t in r.turns] for r in canonical_turns(spark.createDataFrame(rows, "id int, record string")).collect()}
    assert found == {k: turns for k, (_, turns) in enumerate(LAYOUTS)} | {k: None for k in (90, 91, 92, 93)}


def test_round_trip_and_mask(spark):
    turns = [("assistant" if k % 2 else "user", text or "") for k, text in enumerate(TRICKY)]
    df = formatted(spark.createDataFrame([(1, turns), (2, [])], "id int, turns array<struct<role string, text string>>"))
    row, empty = df.withColumn("back", parsed(F.col("formatted"))).orderBy("id").collect()
    assert [tuple(t) for t in row.back] == turns and empty.back == [] and empty.formatted == ""
    assert row.formatted.count("<|im_start|>") == row.formatted.count("<|im_end|>") == len(turns)
    assert [row.formatted[a:b].replace("\\", "") for a, b in row.loss_spans] == [t.replace("\\", "") for role, t in turns if role == "assistant"]


def test_digests(spark):
    rows = [(1, k, "assistant" if k % 2 else "user", text, "x") for k, text in enumerate(TRICKY)]
    rows += [(2, 1, "assistant", "b", "x"), (2, 0, "user", "a", "x"), (2, 1, "assistant", "b", "x"), (3, None, None, None, None)]
    df = spark.createDataFrame(rows[::-1], "conv_id long, turn int, role string, text string, turns string")
    found = {r.conv_id: r for r in chat_digests(df).collect()}
    assert set(found) == {1, 2, 3}
    for conv_id, row in found.items():
        own = sorted(((r[1] or 0, r[2] or "", r[3] or "") for r in rows if r[0] == conv_id))
        loss = "".join(t for _, role, t in own if role == "assistant")
        assert row.n_turns == len(own)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for _, r, t in own).encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert chat_digests(df.limit(0)).count() == 0


def test_texts_of_any_length(spark):
    # Longer than a JSON parser's usual limit.
    long_text = F.repeat(F.lit("long text "), 2_100_000)
    rows = spark.range(1).select(F.lit(1).alias("conv_id"), F.lit(0).alias("turn"), F.lit("assistant").alias("role"), long_text.alias("text"))
    assert chat_digests(rows).select("n_turns", "loss_chars").collect() == [(1, 21_000_000)]
    record = spark.range(1).select(F.to_json(F.struct(long_text.alias("prompt"), F.lit("a").alias("completion"))).alias("record"))
    assert canonical_turns(record).select(F.length(F.col("turns")[0]["text"])).first()[0] == 21_000_000
