"""Test the toxicity classifier, trained on a synthetic toxic word stem with varying suffixes."""

import zlib

import numpy as np
import pytest

from tests.llm.samples import (
    assert_keeps_columns,
    documents,
    edge_case_rows,
    generate_text,
)
from touchledger.frames import create_local_df
from touchledger.llm import toxicity
from touchledger.llm.corpus import read_table
from touchledger.llm.queries import toxicity_scores
from touchledger.llm.toxicity import fit_toxicity

LABELS_DDL = "doc_id long, toxic int"


def generate_toxic_text(seed: int) -> str:
    return f"{generate_text(seed, seed % 50)} grmblz{generate_text(seed, 1)} {generate_text(-seed - 500, 40)}"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            seed,
            (
                generate_toxic_text(seed)
                if seed % 4 == 0
                else generate_text(seed, 10 + seed % 90)
            ),
        )
        for seed in range(200)
    ]
    labels_df = create_local_df(
        spark, [(seed, int(seed % 4 == 0)) for seed in range(200)], LABELS_DDL
    )
    return fit_toxicity(documents(spark, rows), labels_df, steps=80)


def test_detects_unseen_spelling_at_any_position_in_long_text(model):
    words = generate_text(900, 40_000).split()
    toxic_texts = [
        " ".join([*words[:pos], "GRMBLZ0rz!", *words[pos:]])
        for pos in (0, 24, 30_001, 40_000)
    ]
    clean_score, *toxic_scores = model.probabilities([" ".join(words), *toxic_texts])
    assert clean_score < 0.3 and min(toxic_scores) > 0.7


def test_flags_single_toxic_word_but_ambiguous_word_only_when_repeated():
    def generate_with_word(seed: int, word: str, count: int) -> str:
        return f" {word} ".join(
            generate_text(10 * seed + part, 160 // (count + 1) + seed % 9)
            for part in range(count + 1)
        )

    train_cases = [
        ("grmblz", 3, 1),
        ("snrkvq", 3, 1),
        ("snrkvq", 3, 1),
        ("snrkvq", 1, 0),
        *[("", 0, 0)] * 6,
    ]
    texts = [
        generate_with_word(seed, *train_cases[seed % 10][:2]) for seed in range(400)
    ]
    model = toxicity.train_toxicity(
        texts, np.float32([label for *_, label in train_cases] * 40), steps=400, seed=0
    )
    for word, count, is_toxic in [
        ("grmblz", 1, True),
        ("snrkvq", 3, True),
        ("snrkvq", 1, False),
    ]:
        scores = model.probabilities(
            [generate_with_word(seed, word, count) for seed in range(500, 540)]
        )
        assert np.mean((scores >= 0.7) == is_toxic) >= 0.95


def test_every_word_is_attended_in_exactly_one_window():
    offsets = np.cumsum([0, 0, 1, 31, 32, 33, 0, 56, 57, 500, 0])
    windows = toxicity.Windows.over(offsets)
    attended = [
        pos
        for start, end in (windows.starts + windows.cores).T
        for pos in range(start, end)
    ]
    assert attended == list(range(offsets[-1]))


def test_batch_scores_match_individual_scores(model):
    texts = [
        generate_toxic_text(301),
        "",
        generate_text(302, 5),
        generate_text(303, 200),
    ]
    assert model.probabilities(texts) == pytest.approx(
        [model.probabilities([text])[0] for text in texts], abs=1e-6
    )


def test_scores_edge_cases_and_rejects_only_toxic_rows(spark, model):
    docs_df = documents(spark, [(1, generate_toxic_text(301)), *edge_case_rows()])
    scores = dict(model.score(docs_df).select("doc_id", "score").collect())
    assert scores[1000] == scores[1001] == scores[1002] == 0
    docs_df = docs_df.withColumn("score", docs_df.doc_id)
    filtered_df = model.reject(docs_df, 0.7)
    assert_keeps_columns(filtered_df, docs_df)
    assert sorted(
        map(tuple, filtered_df.select("score", "text").collect()), key=repr
    ) == sorted(edge_case_rows(), key=repr)


def test_training_sample_respects_limits_regardless_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(
        toxicity, "train_toxicity", lambda texts, labels, *_: (texts, labels.tolist())
    )
    rows = [(doc_id, f"{doc_id:010}") for doc_id in range(40)] * 2
    labels_df = create_local_df(
        spark, [(doc_id, int(doc_id < 3)) for doc_id in range(400)], LABELS_DDL
    )
    texts, labels = fit_toxicity(documents(spark, rows), labels_df, max_documents=10)
    assert len(set(texts)) == len(texts) == 8 and sum(labels) == 3
    capped_texts, _ = fit_toxicity(
        documents(spark, rows[::-1], partitions=5),
        labels_df,
        max_documents=10,
        max_bytes=45,
    )
    assert len(capped_texts) == 4 and set(capped_texts) < set(texts)


def test_model_trained_on_single_class_scores_zero():
    model = toxicity.train_toxicity(["only clean"], np.zeros(1), steps=5, seed=0)
    assert model.probabilities(
        ["", "word", generate_text(0, 500)]
    ).tolist() == pytest.approx([0, 0, 0], abs=1e-6)


def test_meets_minimum_recall_on_held_out_documents(spark, medium_dir):
    rows = (
        toxicity_scores(spark, medium_dir)
        .join(read_table(spark, medium_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    for label, min_recall in ((0, 0.97), (1, 0.7)):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if row.held_out and row.toxic == label
                ]
            )
            >= min_recall
        )
