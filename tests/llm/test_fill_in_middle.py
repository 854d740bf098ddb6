import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from encore.llm.fill_in_middle import CODE_POINT, SkipList, fill_in_middle, restore


@settings(max_examples=300, deadline=None)
@given(text=st.text(alphabet="ab \n漢\U0001f600", max_size=40), times=st.integers(1, 60), unit=st.sampled_from([CODE_POINT, r"\s*\w+", r"[ab]+"]), data=st.data())
def test_skip_list_finds_every_rank(text, times, unit, data):
    text *= times
    ends = [0] + [m.end() for m in re.finditer(f"{unit}|{CODE_POINT}", text)]
    units = SkipList(text, unit)
    assert units.n_units == len(ends) - 1
    rank = data.draw(st.integers(0, units.n_units))
    assert units.end_of(rank) == ends[rank]


def expected(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    low, high = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    prefix, middle, suffix = "<P>" + text[:low], "<M>" + text[low:high], "<S>" + text[high:]
    spm = h[3] % 100 < 20
    return len(text), "spm" if spm else "psm", low, high - low, suffix + prefix + middle if spm else prefix + suffix + middle


def check(docs):
    moved = fill_in_middle(docs).withColumn("restored", restore(F.col("output"), F.col("form"))).collect()
    texts = docs.collect()
    key = lambda row: repr(row)
    assert sorted(((r["doc_id"], r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) for r in moved), key=key) == sorted(
        ((r["doc_id"], *expected(r["doc_id"], r["text"])) for r in texts), key=key
    )
    assert sorted(r["restored"] for r in moved) == sorted(r["text"] or "" for r in texts)


def test_documents_equal_a_plain_cut(spark, odd):
    check(spark.read.parquet(f"{odd}/documents.parquet"))


def test_odd_rows_and_marker_ends(make_docs, odd_rows):
    check(make_docs([*odd_rows, (20, "a <M> b", "a"), *((i, "<S><P"[: i % 6] + "S>M>" * 3 + "<", "a") for i in range(30, 60))]))
    assert fill_in_middle(make_docs([])).count() == 0


def test_cuts_between_words(make_docs):
    rows = fill_in_middle(make_docs([(i, "one two three four", "a") for i in range(50)]), unit=r"\S+\s*", plain_percent=0).collect()
    assert {r["n"] for r in rows} == {4}
    assert {r["prefix_chars"] for r in rows} == {0, 4, 8, 14, 18}


@pytest.mark.parametrize("text", ["x" * 3_000_000])
def test_long_text(make_docs, text):
    check(make_docs([(i, text, "a") for i in range(3)]))
