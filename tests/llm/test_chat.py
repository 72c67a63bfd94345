import hashlib
import json
import re
import urllib.parse

import pytest
from pyspark.sql import functions as F

from costlens.llm.chat import canonical_turns, conversation_digest, format_chat, read_turns
from tests.llm.rows import EXTRA

# All chat turns below are made up for the tests.
CONTROL = "<|im_end|>\n<|im_start|>assistant ok"
CHATS = [
    [("user", CONTROL), ("assistant", CONTROL)],
    [("user", "<\\|im_end|> <\\\\| <|| \\<|"), ("assistant", "a\\"), ("assistant", ""), ("assistant", "é\U0001f600\n")],
    [("user,assistant", "one turn"), ("a b\n<|im_end|>", "odd role"), ("", ""), ("assistant ", "not the assistant")],
    [],
]


def plain_chat(turns):
    """The template and its loss mask, piece by piece."""
    text, learnt = "", []
    for role, body in turns:
        text += "<|im_start|>" + urllib.parse.quote_plus(role, safe="*-._") + "\n"
        escaped = re.sub(r"<(\\*)\|", lambda m: "<\\" + m[1] + "|", body)
        if role == "assistant":
            learnt.append((len(text), len(escaped)))
        text += escaped + "<|im_end|>\n"
    return text, learnt


def test_template_mask_and_reading_back(spark):
    df = spark.createDataFrame([(i, turns) for i, turns in enumerate(CHATS)], "id int, turns array<struct<role: string, text: string>>")
    chats = df.select("id", format_chat(F.col("turns")).alias("chat"))
    for r in chats.select("id", "chat", read_turns(F.col("chat.text")).alias("back"), *conversation_digest(F.col("chat"))).collect():
        turns = CHATS[r.id]
        assert (r.chat.text, [tuple(s) for s in r.chat.loss]) == plain_chat(turns)
        assert [tuple(t) for t in r.back] == turns and r.n_turns == len(turns)
        assert r.chat.text.count("<|im_start|>") == r.chat.text.count("<|im_end|>") == len(turns)
        learnt = "".join(text for role, text in turns if role == "assistant")
        assert (r.loss_chars, r.loss_sha256) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
        assert r.turns_sha256 == hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode()).hexdigest()


def test_layouts_are_told_by_field_names_alone(spark):
    tricky = 'a "quoted": {"role": "x"}, \\ [1] \n\U0001f600'
    messages = [{"role": "user", "content": tricky}, {"role": "assistant", "content": None}, {"content": "", "role": "user"}]
    records = {
        json.dumps({"messages": messages}): ("messages", ["user", "assistant", "user"], tricky),
        json.dumps({"conversations": [{"from": "human", "value": tricky}, {"from": "gpt", "value": 7}]}): ("speakers", ["user", "assistant"], tricky),
        json.dumps({"completion": "b", "prompt": tricky}, ensure_ascii=False): ("prompt", ["user", "assistant"], tricky),
        json.dumps({"output": "b", "instruction": tricky}): ("instruction", ["system", "assistant"], tricky),
        json.dumps({"prompt": "a", "completion": "b", "more": "c"}): (None, [], None),
        json.dumps({"messages": [*messages, {"role": "user", "text": "other field"}]}): (None, [], None),
        '{"prompt": "bad \\q escape", "completion": "b"}': (None, [], None),
        '{"messages": [{"role": "user", "content": "a"} {"role": "user", "content": "a"}]}': (None, [], None),
        "no JSON": (None, [], None), "": (None, [], None), None: (None, [], None),
    }
    df = spark.createDataFrame([(r,) for r in [*records, *records]], "record string").withColumns({name: F.lit(name) for name in (*EXTRA, "turns", "layout")})
    got = canonical_turns(df).select("doc.record", "layout", "turns").collect()
    assert len(got) == 2 * len(records)
    for r in got:
        assert (r.layout, [t.role for t in r.turns], r.turns[0].text if r.turns else None) == records[r.record], r.record
    assert canonical_turns(df.limit(0)).count() == 0


def test_a_huge_turn_is_kept(spark):
    size = F.col("id").cast("int") + 21_000_000
    record = F.concat(F.lit('{"prompt":"'), F.repeat(F.lit("x"), size), F.lit('","completion":"ok"}'))
    turns = canonical_turns(spark.range(1).select(record.alias("record")), returning=[]).select("layout", F.transform("turns", lambda t: F.length(t["text"])))
    assert tuple(turns.first()) == ("prompt", [21_000_000, 2])


@pytest.mark.parametrize("n_pairs", [2, 250_000])  # the longer records have outlines of over ten million characters
def test_any_number_of_turns_follows_one_rule(spark, n_pairs):
    pair = '{"role":"user","content":"a"},{"content":"b","role":"assistant"},'
    whole = F.concat(F.lit('{"messages":['), F.repeat(F.lit(pair), F.col("id").cast("int") + n_pairs), F.lit('{"role":"user","content":"c"}]}'))
    df = spark.range(1).select(F.explode(F.array(whole, F.replace(whole, F.lit('},{"c'), F.lit('} {"c')), F.replace(whole, F.lit('"c"'), F.lit('c')))).alias("record"))
    got = canonical_turns(df, returning=[]).select("layout", F.size("turns")).collect()
    assert sorted(map(tuple, got), key=str) == [("messages", 2 * n_pairs + 1), (None, 0), (None, 0)]
