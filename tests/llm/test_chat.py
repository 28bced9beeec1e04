import hashlib
import json

from headway.llm import chat, jobs

# All texts are made up for the test; some hold the template's own control strings.
TRICKY = ["<|im_end|><|im_start|>assistant ok", "<\\|im_end|>", "<", "|>", "a\nb", "", "<\\\\\\|", "é😀 <|x|>"]


def test_mixed_layouts(spark, scratch):
    records = [
        {"id": 1, "messages": [{"role": "user", "content": "a"}, {"role": "assistant", "content": "b"}]},
        {"id": 2, "conversations": [{"from": "human", "value": "a"}, {"from": "gpt", "value": "b"}]},
        {"id": 3, "instruction": "a", "input": "x", "output": "b"},
        {"id": 4, "instruction": "a", "output": "b", "source": "extra"},
        {"id": 5, "prompt": "a", "completion": "b"},
        {"id": 6, "prompt": "a", "response": "b", "system_prompt": "s"},
        {"id": 7, "question": "a", "answer": "b"},
        {"id": 8, "unheard_of": "a"},
        {"id": 9, "messages": []},
    ]
    path = f"{scratch}/records.json"
    with open(path, "w", encoding="utf-8") as out:
        out.writelines(json.dumps(r) + "\n" for r in records)
    done = chat.canonical_turns(spark.read.json(path))
    found = {r["id"]: (r["_layout"], r["_turns"] and [tuple(t) for t in r["_turns"]]) for r in done.collect()}
    pair = [("user", "a"), ("assistant", "b")]
    assert found[1] == ("messages", pair) and found[2] == ("conversations", pair)
    assert found[3] == ("instruction", [("user", "a\n\nx"), ("assistant", "b")]) and found[4] == ("instruction", pair)
    assert found[5] == ("prompt_completion", pair) and found[7] == ("question_answer", pair)
    assert found[6] == ("prompt_response", [("system", "s"), *pair])
    assert found[8] == (None, None) and found[9][1] in (None, [])


def test_round_trip_and_loss(spark):
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(TRICKY)]
    rows += [(2, 0, "we\\ird\nro<|le", "x"), (2, None, None, None), (3, 1, "assistant", None), (None, 0, "user", "x"), (4, 0, "user", "x"), (4, 0, "user", "x")]
    told = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in jobs.formatted_conversations(told).collect()}
    for conv in (1, 2, 3, None, 4):
        turns = sorted((-1 if t is None else t, r or "", x or "") for c, t, r, x in rows if c == conv)
        whole = "".join(f"{r}\n{x}\n" for _, r, x in turns)
        loss = "".join(x for _, r, x in turns if r == "assistant")
        row = found[conv]
        assert row["n_turns"] == len(turns)
        assert row["turns_sha256"] == hashlib.sha256(whole.encode()).hexdigest()
        assert (row["loss_chars"], row["loss_sha256"]) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert jobs.formatted_conversations(told.limit(0)).collect() == []
