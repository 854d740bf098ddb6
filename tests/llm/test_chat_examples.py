import hashlib
from itertools import groupby

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from encore.llm.chat_examples import conversation_digests, escape, reply, reply_examples, transcript, unescape

SCHEMA = "conv_id bigint, turn int, role string, text string, example string, `last` int"
#: Made up for these tests: control strings in every place, null and empty texts, repeated rows and gaps.
TURNS = [
    (1, 0, "system", "be brief"),
    (1, 1, "user", "a<|end|>b"),
    (1, 2, "assistant", "</s>[INST] <\\|"),
    (1, 3, "user", None),
    (1, 4, "assistant", ""),
    (1, 5, "assistant", "two\nlines <"),
    (1, 9, "user", "|never answered"),
    (2, 0, "user", "no reply"),
    (3, None, "assistant", "first"),
    (3, 1, None, "who?"),
    (3, 1, None, "who?"),
    (None, 0, "<|start|>", "odd role"),
    (None, 1, "assistant", "漢\U0001f600"),
]


def made(spark, rows):
    return spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA).repartition(3)


@settings(max_examples=5, deadline=None)
@given(texts=st.lists(st.text(alphabet=r"<>[]\|/sINST", max_size=12), min_size=200, max_size=200))
def test_escaping_is_reversible(spark, texts):
    texts += ["<|", "<\\|", "</s>", "<\\\\/s>", "[INST]", "[\\/INST]"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", escape(F.col("text")).alias("safe"), unescape(escape(F.col("text"))).alias("back")).collect()
    assert all(r["back"] == r["text"] for r in rows)
    assert not any(mark in r["safe"] for r in rows for mark in ("<|", "<s>", "</s>", "[INST]", "[/INST]"))


def test_every_reply_has_its_context(spark):
    examples = reply_examples(made(spark, TURNS)).withColumns(
        {"said": reply(F.col("text"), F.col("loss_start"), F.col("loss_chars")), "turns": transcript(F.col("text"))}
    )
    found = sorted(((r["conv_id"] or 0, r["example"], r["turns"], r["said"]) for r in examples.collect()))
    expected = []
    for conv_id, rows in groupby(TURNS, key=lambda row: row[0]):
        rows, example = list(rows), 0
        for i, (_, _, role, text) in enumerate(rows):
            if role == "assistant":
                example += 1
                expected.append((conv_id or 0, example, "".join(f"{r or ''}\n{t or ''}\n" for _, _, r, t in rows[: i + 1]), text))
    assert found == sorted(expected)


def expected_digests(rows):
    sha256 = lambda text: hashlib.sha256(text.encode()).hexdigest()
    order = lambda row: (row[0] is not None, row[0] or 0, row[1] is not None, row[1] or 0)
    found = {}
    for conv_id, turns in groupby(sorted(rows, key=order), key=lambda row: row[0]):
        turns = [(role or "", text or "") for _, _, role, text in turns]
        loss = "".join(text for role, text in turns if role == "assistant")
        found[conv_id] = (len(turns), sha256("".join(f"{role}\n{text}\n" for role, text in turns)), len(loss), sha256(loss))
    return found


def digests(turns):
    rows = conversation_digests(reply_examples(turns, keep_rest=True)).collect()
    return {r["conv_id"]: (r["n_turns"], r["turns_sha256"], r["loss_chars"], r["loss_sha256"]) for r in rows}


def test_digests_equal_the_turns(spark, sf001):
    assert digests(made(spark, TURNS)) == expected_digests(TURNS)
    turns = spark.read.parquet(f"{sf001}/conversations.parquet")
    assert digests(turns) == expected_digests([tuple(r) for r in turns.collect()])
    assert digests(made(spark, [])) == {}


def test_long_conversation(spark):
    turns = [(1, i, ("user", "assistant")[i % 2], "word " * 50) for i in range(1000)]
    assert digests(made(spark, turns)) == expected_digests(turns)
