import hashlib
import re
import time

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from encore.llm import private_data as p


def plain_spans(text):
    def ip(s):
        return all(int(x) <= 255 for x in s.split("."))

    def card(s):
        d = [int(c) for c in s if c.isdigit()][::-1]
        return 13 <= len(d) <= 19 and (sum(d[::2]) + sum(sum(divmod(2 * x, 10)) for x in d[1::2])) % 10 == 0

    checks = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", ip),
        (r"[0-9]([\x20-]?[0-9])+", card),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= sum(c.isdigit() for c in s) <= 15),
    ]
    return [(kind, *m.span()) for kind, (pattern, good) in enumerate(checks) for m in re.finditer(pattern, text) if good(m.group())]


@settings(max_examples=1000, deadline=None)
@given(text=st.text(alphabet=st.sampled_from("ab@@..-_+ 0123456789()é"), max_size=60))
def test_spans_equal_the_patterns_run_over_the_whole_text(text):
    assert p.spans(text) == plain_spans(text)


def test_whole_table(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    found = {r["doc_id"]: r for r in p.find_private_data(docs).collect()}
    for row in docs.collect():
        base = ",".join(f"{p.KINDS[k]}:{s}:{e}" for k, s, e in plain_spans(row["text"] or ""))
        result = found[row["doc_id"]]
        assert result["base_sha256"] == hashlib.sha256(base.encode()).hexdigest()
        assert result["spans"].startswith(base)


def test_a_name_beside_its_address_is_found(make_docs):
    """Names and addresses are made up for the test."""
    filler = ["plain words stand here", "other things were seen", "nothing much happened today", "many people came along", "some more words follow"]
    rows = [(i, f"{filler[i % 5]} {i} ask Quillon about it, quillon@mail.example {filler[(i + 2) % 5]}", "a") for i in range(5)]
    rows += [(10 + i, f"{filler[i % 5]} ask about it, user{'abcdefghij'[i]}@mail.example {filler[(i + 1) % 5]}", "a") for i in range(10)]
    docs = make_docs(rows)
    found = p.find_private_data(docs).join(docs.select(F.col("doc_id").alias("i"), "text"), F.col("doc_id") == F.col("i"))
    clean = {r["doc_id"]: r["clean"] for r in found.select("doc_id", p.masked(F.col("text"), F.col("spans"), F.col("disclosing")).alias("clean")).collect()}
    assert clean[0] == "plain words stand here 0 ask [term] about it, [email] nothing much happened today"
    assert clean[10] == "plain words stand here ask about it, [email] other things were seen"


def test_copies_of_one_context_reveal_nothing(make_docs):
    rows = [(i, "meet Quillon at quillon@mail.example tomorrow", "a") for i in range(20)]
    assert p.find_private_data(make_docs(rows)).filter("size(disclosing) > 0").count() == 0


def test_a_revealing_name_is_marked_far_from_its_address(make_docs):
    """Names and addresses are made up for the test."""
    letters = "abcdefghijklmnopqrst"
    rows = [(i, f"{letters[i] * 4} {letters[i + 1] * 5} ask Quillon, quillon@mail.example" + " and so on" * 50 + " says QUILLON", "a") for i in range(5)]
    rows += [(10 + i, f"ask and say so on, {c * 3}@mail.example {c * 4} {c * 5}", "a") for i, c in enumerate(letters)]
    rows += [(100 + i, "they ask and say so on", "a") for i in range(100)]
    rows += [(500, "Nobody but Quillon was there", "a")]
    found = {r["doc_id"]: r for r in p.find_private_data(make_docs(rows)).collect()}
    texts = {i: text for i, text, _ in rows}
    for i in [*range(5), 500]:
        places = [(m.start(), m.end()) for m in re.finditer("Quillon|QUILLON", texts[i])]
        assert set(places) <= {(t["start"], t["end"]) for t in found[i]["disclosing"]}
        assert all(f"term:{start}:{end}" in found[i]["spans"].split(",") for start, end in places)


def test_words_are_judged_by_all_texts(make_docs):
    """Names and addresses are made up for the test. The word `weather` is common, but beside one address alone; the name stands there once."""
    rows = [(i, f"weather {c * 4} quillon@mail.example {c * 5}", "a") for i, c in enumerate("abcd")]
    rows += [(10, "weather Tamsin tamsin@mail.example", "a")] * 3
    rows += [(100 + i, f"the weather of day {i}", "a") for i in range(200)]
    found = {r["doc_id"]: [(t["start"], t["end"], t["action"]) for t in r["disclosing"]] for r in p.find_private_data(make_docs(rows)).collect()}
    assert found[10] == [(8, 14, "remove")]
    assert not any(start == 0 for i in range(4) for start, _, _ in found[i])
    assert not any(found[100 + i] for i in range(200))


def test_copies_of_a_text_count_once(make_docs):
    """One text with an address, made up for the test, has many copies, which must not make its ordinary words revealing."""
    rows = [(i, "lantern at shop@mail.example", "a") for i in range(100)] + [(200 + i, f"a lantern for day {i}", "a") for i in range(40)]
    rows += [(1000 + i, f"nothing happened on day {i}", "a") for i in range(400)]
    assert p.find_private_data(make_docs(rows)).filter("size(disclosing) > 0").count() == 0


def test_long_runs_take_linear_time():
    """Each of these took hours where every position was a new start."""
    n = 1_000_000
    started = time.monotonic()
    for text in ("7" * n, "a" * n + "@", "a" * n + "@b", "@" * n, "a@" * n, "1." * n, "+1" + "(" * n, "+1" * n, "1 " * n, "a.b-" * n + "@" + "c-" * n):
        p.spans(text)
    assert time.monotonic() - started < 60


def test_one_chance_meeting_is_no_evidence(make_docs):
    """Addresses are made up for the test. Rare words stand beside them once; only the name is part of its address."""
    rows = [(i, f"{c * 5} Orla{c} orla{c}@mail.example {c * 7}", "a") for i, c in enumerate("bcdefgh")]
    rows += [(100 + i, f"nothing happened on day {i}", "a") for i in range(100)]
    found = {r["doc_id"]: [(t["start"], t["end"]) for t in r["disclosing"]] for r in p.find_private_data(make_docs(rows)).collect()}
    assert all(found[i] == [(6, 11)] for i in range(7))
