"""The alignment equals a plain one that encodes whole texts and lists all links."""

import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from encore.llm import token_alignment
from encore.llm.token_alignment import Aligner, Block, align_tokens


@pytest.fixture(scope="module")
def vocabularies(piece_model):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as json, open(piece_model, "rb") as model:
        return json.read(), model.read()


@pytest.fixture(scope="module")
def plain(vocabularies):
    """Encodes a whole text both ways; returns the groups and the links, or nothing."""
    a = tokenizers.Tokenizer.from_str(vocabularies[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_proto=vocabularies[1])
    alphabet = token_alignment.byte_level_alphabet()

    def b_bytes(i):
        piece = b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()

    def align(text):
        if not text:
            return [], []
        left = [(i, bytes(alphabet[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
        right = [(i, b_bytes(i)) for i in b.encode(text)]
        if any(b"".join(token for _, token in side) != (" " + text).encode() for side in (left, right)):
            return [], []
        groups, links = [([], [])], []
        i = j = end_a = end_b = 0
        while i < len(left) or j < len(right):
            if end_a <= end_b:
                groups[-1][0].append(left[i][0])
                end_a, i = end_a + len(left[i][1]), i + 1
                if end_b > end_a - len(left[i - 1][1]):
                    links.append((left[i - 1][0], right[j - 1][0]))
            else:
                groups[-1][1].append(right[j][0])
                end_b, j = end_b + len(right[j][1]), j + 1
                links.append((left[i - 1][0], right[j - 1][0]))
            if end_a == end_b:
                groups.append(([], []))
        return groups[:-1], links

    return align


def printed(groups):
    return ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)


@pytest.fixture(scope="module")
def block(vocabularies):
    return Block(Aligner(*vocabularies))


@settings(max_examples=400, deadline=None)
@given(texts=st.lists(st.text(alphabet=st.sampled_from(" \n\tthe.,'s1é漢▁\xa0　\x1c\U0001f600</s>|"), max_size=40), min_size=1, max_size=4))
def test_word_by_word_equals_the_whole(block, plain, texts):
    for text, (n_a, n_b, n_groups, n_links, groups) in zip(texts, block.add(texts)):
        expected, links = plain(text)
        assert groups == printed(expected)
        assert (n_a, n_b) == (sum(len(a) for a, _ in expected), sum(len(b) for _, b in expected))
        assert (n_groups, n_links) == (len(expected), len(links))
    block.clear()


def expected_scores(rows, plain):
    aligned = {i: plain(text) for i, text in rows}
    counts = Counter(link for _, links in aligned.values() for link in links)
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    found = {}
    for i, (groups, links) in aligned.items():
        n_best = sum(counts[link] == most[link[1]] for link in links)
        found[i] = (len(groups), len(links), n_best, sum(counts[link] for link in links), printed(groups))
    documents = Counter(link for _, links in aligned.values() for link in set(links))
    return found, {(a, b, documents[a, b], n) for (a, b), n in counts.items()}


@pytest.mark.parametrize("block_links", [1, 3_000_000])
def test_scores_equal_a_plain_count(spark, odd, vocabularies, plain, block_links, monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK_LINKS", block_links)
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").limit(300).dropDuplicates(["doc_id"]).checkpoint().repartition(3)
    scores, pairs = expected_scores([(r["doc_id"], r["text"]) for r in docs.collect()], plain)
    aligned = align_tokens(docs, *vocabularies)
    rows = aligned.scores().collect()
    assert {r["doc_id"]: (r["n_groups"], r["n_links"], r["n_best"], r["count_sum"], r["groups"]) for r in rows} == scores
    assert {(r["a"], r["b"], r["documents"], r["links"]) for r in aligned.pairs().collect()} == pairs


def test_frequent_pairs_take_bitmaps(spark, vocabularies):
    docs = spark.range(3000).selectExpr("id AS doc_id", "repeat('the ', int(id % 6)) || 'end' AS text").coalesce(1)
    aligned = align_tokens(docs, *vocabularies)
    assert aligned.postings.filter(f"octet_length(bitmap) = {token_alignment.BITMAP_BYTES}").count() > 0
    pairs = {(r["documents"], r["links"]) for r in aligned.pairs().collect()}
    assert pairs == {(2500, 7500), (3000, 3000)}
    assert {(r["n_links"], r["count_sum"]) for r in aligned.scores().collect()} == {(n + 1, 7500 * n + 3000) for n in range(6)}


def test_odd_rows(make_docs, odd_rows, vocabularies):
    scores = align_tokens(make_docs(odd_rows), *vocabularies).scores().collect()
    assert len(scores) == len(odd_rows)
    assert {(r["n_a"], r["count_sum"], r["groups"]) for r in scores if r["doc_id"] in (1, 2)} == {(0, 0, "")}
    assert align_tokens(make_docs([]), *vocabularies).scores().count() == 0
