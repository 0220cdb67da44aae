"""Chat records of all layouts, and exact round trips of texts that imitate control strings."""

import hashlib
import json
import random

from pyspark.sql import functions as F

from driftwood.llm import chat_format as chat

MESSAGES = "conv_id long, turn int, role string, text string, formatted string"


def read(spark, records):
    """Layout and turns of JSON records."""
    frame = spark.createDataFrame([(i, json.dumps(r) if r is not ... else None) for i, r in enumerate(records)],
                                  "id int, record string").withColumn("record", F.parse_json("record"))
    rows = chat.canonical_turns(frame).orderBy("id").collect()
    return [(r["layout"], r["turns"] and [tuple(turn) for turn in r["turns"]]) for r in rows]


def test_layouts(spark):
    """Made-up records of every layout."""
    asked = [("user", "hi"), ("assistant", "yes")]
    assert read(spark, [
        {"messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": "yes"}]},
        {"messages": [{"role": "user", "text": "hi", "at": 5}, {"role": "assistant", "text": "yes"}], "id": 7},
        {"conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": "yes"}]},
        {"prompt": "hi", "completion": "yes", "score": 0.5},
        {"prompt": "hi", "response": "yes"},
        {"question": "hi", "answer": "yes"},
        {"instruction": "hi", "output": "yes"},
        {"instruction": "hi", "input": "", "output": "yes"},
    ]) == [("messages", asked), ("messages with text", asked), ("conversations", asked),
           ("prompt and completion", asked), ("prompt and response", asked), ("question and answer", asked),
           ("instruction", asked), ("instruction with input", asked)]
    assert read(spark, [
        {"system": None, "prompt": "hi", "response": 5},
        {"instruction": "add", "input": "1 2", "output": "3"},
        {"messages": [{"role": "tool"}, {"content": "x"}]},
    ]) == [("system, prompt and response", [("system", ""), ("user", "hi"), ("assistant", "5")]),
           ("instruction with input", [("user", "add\n\n1 2"), ("assistant", "3")]),
           ("messages", [("tool", ""), ("", "x")])]


def test_records_of_no_layout(spark):
    unknown = [..., None, {}, [], "text", {"prompt": "hi"}, {"messages": []}, {"messages": "hi"},
               {"prompt": "a", "completion": "b", "answer": "c"}]
    assert read(spark, unknown) == [(None, None)] * len(unknown)


def test_round_trip_of_control_strings(spark):
    """Texts made of pieces of control strings come back, and hold none of them when formatted."""
    dice = random.Random(6)
    pieces = [*chat.CONTROLS, chat.TURN, chat.TEXT, chat.END, "\\", "<", "[", "|", "</", "<\\|", "$1", "\n", "é", "😀", "/INST]", " "]
    rows = []
    for conv in range(300):
        for turn in range(dice.randint(1, 6)):
            text = "".join(dice.choice(pieces) for _ in range(dice.randint(0, 12)))
            rows.append((conv, turn, dice.choice(["user", "assistant", text]), text))
    rows += [(900, 0, "user", None), (900, 1, "assistant", "<|end|>" * 50_000), (901, None, None, None), (902, 0, "user", "hi")]
    messages = spark.createDataFrame([(*row, "x") for row in dice.sample(rows, len(rows))], MESSAGES)
    want = {}
    for conv in {row[0] for row in rows}:
        turns = [(role or "", text or "") for of, _, role, text in rows if of == conv]
        learnt = "".join(text for role, text in turns if role == "assistant")
        want[conv] = (len(turns), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                      len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
    assert {r["conv_id"]: tuple(r)[1:5] for r in chat.format_conversations(messages).collect()} == want

    formatted = chat.format_turns(chat.canonical_turns(chat.gather_records(messages)))
    for row in formatted.collect():
        text = row["formatted"]
        for mark in (chat.TURN, chat.TEXT, chat.END):
            assert text.count(mark) == want[row["conv_id"]][0]
        bare = text.replace(chat.TURN, "").replace(chat.TEXT, "").replace(chat.END, "")
        assert not any(control in bare for control in chat.CONTROLS if control != "<|")


def test_ties_repeats_and_empty_table(spark):
    rows = [(1, 0, "user", "b", ""), (1, 0, "user", "a", ""), (1, 0, "user", "a", "")]
    record = chat.canonical_turns(chat.gather_records(spark.createDataFrame(rows, MESSAGES))).first()
    assert [turn["text"] for turn in record["turns"]] == ["a", "a", "b"]
    assert chat.format_conversations(spark.createDataFrame([], MESSAGES)).count() == 0
