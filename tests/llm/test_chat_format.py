import json

from pyspark.sql import functions as F

from almanac.llm.chat_format import canonical_turns, formatted, learned_text, segments, turns_of

# Made-up chat records, one or more of every layout.
RECORDS = {
    "messages": {"messages": [{"role": "user", "content": "Hi"}, {"role": "assistant", "content": None}], "id": 4},
    "no roles": {"messages": [{"content": "Hi"}]},
    "no turns": {"messages": []},
    "from_value": {"conversations": [{"from": "human", "value": "Hi"}, {"from": "gpt", "value": "Yes"}]},
    "instruction": {"instruction": "Add", "input": "1 2", "output": "3", "system": "Count"},
    "blank input": {"instruction": "Add", "input": "", "output": "3"},
    "history": {"prompt": "c", "completion": "d", "history": [["a", "b"]]},
    "prompt_response": {"prompt": "c", "response": "d"},
    "question_answer": {"question": "c", "answer": "d", "meta": {"question": 1}},
    "unknown": {"body": "c"},
}
TURNS = {
    "messages": [("user", "Hi"), ("assistant", "")],
    "no roles": [("", "Hi")],
    "no turns": [],
    "from_value": [("user", "Hi"), ("assistant", "Yes")],
    "instruction": [("system", "Count"), ("user", "Add\n\n1 2"), ("assistant", "3")],
    "blank input": [("user", "Add"), ("assistant", "3")],
    "history": [("user", "a"), ("assistant", "b"), ("user", "c"), ("assistant", "d")],
    "prompt_response": [("user", "c"), ("assistant", "d")],
    "question_answer": [("user", "c"), ("assistant", "d")],
    "unknown": None,
    "broken": None,
    "null": None,
}


def test_every_layout_gives_its_turns(spark):
    rows = [(k, json.dumps(r), "x") for k, r in RECORDS.items()] + [("broken", '{"prompt', "x"), ("null", None, "x")]
    found = canonical_turns(spark.createDataFrame(rows, "name string, record string, turns string"))
    assert found.columns == ["name", "schema_hash", "layout", "turns"]
    rows = {r.name: r for r in found.collect()}
    assert {k: r.turns and [tuple(t) for t in r.turns] for k, r in rows.items()} == TURNS
    assert rows["instruction"].schema_hash != rows["blank input"].schema_hash and rows["instruction"].layout == "instruction"
    assert canonical_turns(found.limit(0).select("name", F.lit("").alias("record"))).count() == 0


def test_texts_come_back_whatever_they_hold(spark):
    # Made-up texts that look like marks, whole, cut or escaped already.
    texts = ["", "<|end|>", "<", "|end|>", "<\\|end|>", "<\\\\|", "<<||>", "\\### Assistant: </turn> ok", "$1 \\ \n é😀", "<|start|>user<|message|>", "a <|" * 50_000]
    turns = [(role, t) for t in texts for role in ("user", "assistant", "odd <|role|>")]
    rows = spark.createDataFrame([(turns,), ([],)], "turns array<struct<role: string, text: string>>")
    parts = rows.select("turns", segments(F.col("turns")).alias("parts"))
    for r in parts.select("turns", turns_of(formatted(F.col("parts"))).alias("back"), learned_text(F.col("parts")).alias("learned")).collect():
        assert r.back == r.turns
        assert r.learned == "".join(t.text for t in r.turns if t.role == "assistant")
