import zlib

import pytest
from pyspark.sql import functions as F

from encore.llm import quality, toxicity
from encore.llm.shared import labelled_texts


def held_out_accuracy(scored, labels, label):
    found = scored.join(labels.select("doc_id", F.col(label).alias("label")), "doc_id").filter("held_out")
    row = found.agg(F.count("*").alias("n"), F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("right"), F.corr("score", "label").alias("corr")).first()
    assert row["n"] > 50
    return row["right"], row["corr"]


@pytest.mark.parametrize("operator, label, folds, held", [(quality.score_quality, "quality", 4, 2), (toxicity.score_toxicity, "toxic", 5, 0)])
def test_held_out_labels_are_predicted(spark, sf01, operator, label, folds, held):
    docs, labels = (spark.read.parquet(f"{sf01}/{name}.parquet") for name in ("documents", "labels"))
    scored = operator(docs, labels).persist()
    right, corr = held_out_accuracy(scored, labels, label)
    assert right > 0.95 and corr > 0.8
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % folds == held) and 0 <= r["score"] <= 1 for r in scored.collect())


def test_held_out_labels_are_not_learned(spark, sf001_labels, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    turned = sf001_labels.withColumn("quality", F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, 1 - F.col("quality")).otherwise(F.col("quality")))
    assert quality.score_quality(docs, turned).collect() == quality.score_quality(docs, sf001_labels).collect()


@pytest.fixture(scope="module")
def sf001_labels(spark, sf0001):
    return spark.read.parquet(f"{sf0001}/labels.parquet")


@pytest.fixture(scope="module")
def sf01(sf001):
    return sf001.replace("sf0.01", "sf0.1")


def test_clauses_decide_not_words_alone():
    """The sentences are made up for the test."""
    scorer = toxicity.ClauseScorer({})
    plain, aimed, denied, quoted, both = (
        scorer.evidence(text)
        for text in ("What an idiot.", "You are an idiot.", "Surely not an idiot.", "Ann said idiot.", "Nobody here. Ann wrote, you idiot!")
    )
    assert aimed > plain > denied > 0 and plain > quoted > 0
    assert both == aimed, "a comma ends what is reported"
    assert scorer.evidence("A quiet day, and no harm done.") == 0 == scorer.evidence("")


def test_composed_grammar_equals_its_parts_in_sequence():
    whole = toxicity.grammar()
    parts = (toxicity.threats(), toxicity.insults(), toxicity.negation(), toxicity.reported_speech(), toxicity.targets())
    kinds = [toxicity.TARGET, toxicity.NEGATION, toxicity.INSULT, toxicity.REPORT, toxicity.THREAT, toxicity.OTHER, toxicity.INSULT]
    kinds += [toxicity.SPEAKER, toxicity.INTENT, toxicity.THREAT, toxicity.TARGET]
    state, states = (((("start", 0), 0), 0), 0), ["start", 0, 0, 0, 0]
    for kind in kinds:
        state, _, weight = whole[state, kind]
        product = 1.0
        for i, part in enumerate(parts):
            states[i], kind, factor = part[states[i], kind]
            product *= factor
        assert weight == pytest.approx(product)


def test_a_threat_needs_speaker_intent_and_target():
    """The sentences are made up for the test."""
    score = toxicity.ClauseScorer({}).evidence
    threats = [score(text) for text in ("I will kill you.", "We are here and I'll really hurt them", "we shall destroy you")]
    others = [score(text) for text in ("Will you kill the lights", "Kill the process.", "You will hurt your back", "I will kill the process")]
    assert min(threats) > 1.9 * max(others)
    assert score("I will not kill you.") < min(threats)
    assert score("What an idiot you are") > score("What an idiot it is") > 0


def test_training_texts_are_bounded_together(spark, make_docs, make_labels):
    rows = [(i, "x" * (100 * i), "a") for i in range(1, 9)]
    labels = make_labels([(i, 1, 0) for i in range(1, 9)] * 2)
    sample = lambda limit, characters: [len(text) for text, _ in labelled_texts(make_docs(rows * 3), labels, "quality", 4, -1, limit, characters)]
    assert sample(100, 10_000) == [100 * i for i in range(1, 9)]
    assert sample(100, 1000) == [100, 200, 300, 400]
    assert len(sample(3, 10_000)) == 3
