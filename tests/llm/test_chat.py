import hashlib
import json

from pyspark.sql import functions as F

from basketcast.llm.chat import END, MESSAGE, START, chat_digests, format_chats, read_turns, trained_text

# Made-up chat turns; some look like control strings.
TRICKY = [f"{START}user{MESSAGE}hi{END}", "<\\|end|> <\\\\|end|>", "<|", "<\\|", "", "é😀\n", "</s>[INST] ok [/INST]", "a $1 \\1"]


def test_layouts_become_the_same_turns(spark):
    turns = [("user", TRICKY[0]), ("assistant", TRICKY[1])]
    records = [
        {"messages": [{"role": r, "content": t} for r, t in turns]},
        {"conversations": [{"from": {"user": "human", "assistant": "gpt"}[r], "value": t} for r, t in turns]},
        {"prompt": TRICKY[0], "response": TRICKY[1]},
    ]
    df = spark.createDataFrame([(i, json.dumps(r)) for i, r in enumerate(records)], "conv_id long, record string")
    formatted = format_chats(df)
    assert [r[0] for r in formatted.orderBy("conv_id").select("layout").collect()] == ["messages", "conversations", "prompt"]
    assert formatted.select("formatted").distinct().count() == 1
    got = formatted.select(read_turns(formatted.formatted).alias("t"), trained_text(formatted.segments).alias("loss")).first()
    assert [tuple(t) for t in got["t"]] == turns and got["loss"] == TRICKY[1]


def test_any_text_comes_back(spark):
    turns = [("assistant" if i % 2 else f"role {t}", t) for i, t in enumerate(TRICKY)]
    record = json.dumps({"messages": [{"role": r, "content": t} for r, t in turns]})
    formatted = format_chats(spark.createDataFrame([(1, record)], "conv_id long, record string"))
    got = formatted.select(read_turns(formatted.formatted).alias("t"), trained_text(formatted.segments).alias("loss")).first()
    assert [tuple(t) for t in got["t"]] == turns and got["loss"] == "".join(t for r, t in turns if r == "assistant")


def test_odd_records(spark):
    records = [None, "", "not json", "{}", '{"prompt": null, "response": "x"}', '{"messages": []}', '{"other": 1}',
               '{"instruction": "a", "input": "b", "output": "c"}', '{"messages": [{"role": null, "content": null}]}']
    df = spark.createDataFrame([(i, r, "x") for i, r in enumerate(records)], "conv_id long, record string, layout_hint string")
    got = {r["conv_id"]: (r["layout"], r["n_turns"]) for r in chat_digests(df).collect()}
    assert got == {0: (None, 0), 1: (None, 0), 2: (None, 0), 3: (None, 0), 4: ("prompt", 2), 5: ("messages", 0), 6: (None, 0),
                   7: ("instruction", 3), 8: ("messages", 1)}


def test_texts_of_any_length(spark):
    n = 25_000_000
    text = F.repeat(F.lit("ab"), n // 2)  # made up, longer than JSON readers take by default
    record = F.to_json(F.struct(text.alias("prompt"), F.lit("yes: \"ok\"").alias("response")))
    got = chat_digests(spark.range(1).select(F.col("id").alias("conv_id"), record.alias("record"))).first()
    lines = hashlib.sha256(b"user\n" + b"ab" * (n // 2) + b"\nassistant\nyes: \"ok\"\n").hexdigest()
    assert (got["layout"], got["n_turns"], got["turns_sha256"]) == ("prompt", 2, lines)


def test_digests_match_a_plain_version(spark):
    chats = [[("user", t), ("assistant", u)] for t in TRICKY for u in TRICKY]
    rows = [(i, json.dumps({"messages": [{"role": r, "content": t} for r, t in chat]})) for i, chat in enumerate(chats)]
    for row in chat_digests(spark.createDataFrame(rows, "conv_id long, record string")).collect():
        chat = chats[row["conv_id"]]
        learned = "".join(t for r, t in chat if r == "assistant")
        assert row["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in chat).encode()).hexdigest()
        assert (row["loss_chars"], row["loss_sha256"]) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
