"""The quality and toxicity classifiers. The junk and the insults below are made up for the tests."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from rodante.llm import gru, queries
from rodante.llm.labelled import draw_training_sample
from rodante.llm.quality import QualityModel, fit_linear_svm, log_count_ratios
from rodante.llm.toxicity import ToxicityModel
from rodante.operators.sizing import create_local_dataframe
from rodante.registry.tables import read
from tests.llm.corpus import documents, make_edge_case_rows, prose
from tests.support import assert_rows_equal

JOBS = [
    (queries.quality_scores, "quality", 3, 1),
    (queries.toxicity_scores, "toxic", 5, 0),
]


def labels(spark, rows):
    return create_local_dataframe(spark, list(rows), "doc_id long, label int")


def insulting(
    chance: random.Random,
    words: int,
    insults=("grumblewort", "grumbleworts", "snarfwit"),
) -> str:
    tokens = prose(chance, words).split()
    for _ in range(2 + words // 60):
        tokens.insert(chance.randrange(len(tokens)), chance.choice(insults))
    return " ".join(tokens)


def test_training_sample_respects_limits_and_ignores_invalid_labels(spark):
    docs = documents(
        spark,
        [(1, "b"), (1, "a"), (2, None), (3, "c"), (4, "d"), (5, "e"), (None, "f")],
    )
    labels_df = labels(
        spark,
        [(1, 1), (1, 1), (2, 0), (3, 0), (3, 1), (4, None), (5, 7), (None, 1), (99, 1)],
    )
    assert_rows_equal(
        draw_training_sample(docs, labels_df, 2, 100), [(1, 1, "a"), (2, 0, "")]
    )
    docs = documents(spark, [(n, "x" * 10) for n in range(50)])
    labels_df = labels(spark, [(n, 1) for n in range(50)])
    assert draw_training_sample(docs, labels_df, 20, 1000).count() == 20
    assert_rows_equal(
        draw_training_sample(docs.repartition(3), labels_df, 20, 75),
        draw_training_sample(docs, labels_df, 7, 1000),
    )


def test_log_count_ratios_match_hand_computed_values():
    ratios = log_count_ratios(
        [np.array([0, 1]), np.array([0, 2]), np.array([1])],
        np.array([1, 1, 0]),
        min_documents=2,
    )
    assert np.allclose(
        ratios[:3], [np.log((3 / 5) / (1 / 3)), np.log((2 / 5) / (2 / 3)), 0]
    )


def test_dual_coordinate_descent_minimizes_hinge_objective():
    rng = np.random.default_rng(0)
    points = rng.standard_normal((80, 3)) / 2
    targets = np.sign(points @ [1, -2, 0] + 0.3 + rng.standard_normal(80) / 3)
    weights, bias = fit_linear_svm(
        [(np.arange(3), point) for point in points],
        targets,
        3,
        cost=0.5,
        tolerance=1e-6,
    )

    def objective(params: np.ndarray) -> float:
        return (
            params @ params / 2
            + 0.5 * np.maximum(1 - targets * (points @ params[:3] + params[3]), 0).sum()
        )

    solution = np.append(weights, bias)
    assert all(
        objective(solution) < objective(solution + step) + 0.01
        for step in rng.standard_normal((500, 4)) / 10
    )


def test_gru_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = {
        name: value.shape for name, value in gru.initial_parameters(3, 4, rng).items()
    }
    params = {name: rng.standard_normal(shape) for name, shape in shapes.items()}
    inputs = rng.standard_normal((5, 3, 2))
    weights = np.array([1.0, -0.7])
    mask = np.arange(5)[:, None] < [5, 3]
    param_grads, input_grads = gru.backward(
        params, gru.forward(params, inputs, mask, for_training=True), weights
    )
    for value, gradient in [
        *((params[name], param_grads[name]) for name in params),
        (inputs, input_grads),
    ]:
        direction = rng.standard_normal(value.shape)
        losses = []
        for step in (1e-6, -2e-6, 1e-6):
            value += step * direction
            losses.append(gru.forward(params, inputs, mask).logits @ weights)
        assert (losses[0] - losses[1]) / 2e-6 == pytest.approx(
            (gradient * direction).sum(), rel=1e-4
        )
    unpadded_output = gru.forward(params, inputs[:3, :, 1:], mask[:3, 1:])
    assert unpadded_output.logits[0] == pytest.approx(
        gru.forward(params, inputs, mask).logits[1]
    )


def test_detects_insults_with_unseen_spellings_anywhere_in_long_text(spark):
    rng = random.Random(8)
    texts = [
        (insulting if i % 4 == 0 else prose)(rng, rng.randint(5, 200))
        for i in range(240)
    ]
    labels_df = labels(spark, [(i, int(i % 4 == 0)) for i in range(240)])
    model = ToxicityModel.fit(documents(spark, enumerate(texts)), labels_df)
    clean = make_edge_case_rows()
    toxic_text = insulting(rng, 10, ["GRUMBLEWORTY!", "snarfwitz"])
    filler = clean[-6][1]
    toxic = [
        (-1, f"{toxic_text} {filler}"),
        (-2, f"{filler} {toxic_text} {filler}"),
        (-3, f"{filler} {toxic_text}"),
    ]
    scored = (
        documents(spark, clean + toxic)
        .select("doc_id", "text", model.score(spark).alias("score"))
        .collect()
    )
    assert {row.doc_id for row in scored if row.score >= 0.5} == {-1, -2, -3} and len(
        scored
    ) == len(clean) + 3
    assert all(row.score == 0 for row in scored if not row.text)
    for row in scored:
        assert row.score == pytest.approx(
            model.scores(pa.array([row.text or ""]))[0].as_py(), abs=1e-4
        )


def test_detects_low_quality_patterns_with_unseen_vocabulary(spark):
    rng = random.Random(9)
    corruptions = [
        lambda text: text.upper().replace(" ", "!! "),
        lambda text: " ".join(text.split()[:2] * 60),
    ]
    texts = [prose(rng, rng.randint(30, 300)) for _ in range(200)]
    texts[:40] = [corruptions[i % 2](text) for i, text in enumerate(texts[:40])]
    model = QualityModel.fit(
        documents(spark, enumerate(texts)),
        labels(spark, [(n, int(n >= 40)) for n in range(200)]),
    )
    unseen_text = "quick brown foxes jump over lazy dogs while seven wizards box and five sphinxes judge their vows"
    rows = [
        *make_edge_case_rows(),
        (-1, corruptions[0](unseen_text)),
        (-2, corruptions[1](unseen_text)),
    ]
    scored = documents(spark, rows).select("doc_id", model.score(spark)).collect()
    scores = dict(scored)
    assert len(scored) == len(rows) and all(0 <= score <= 1 for _, score in scored)
    assert (
        scores[-1] < 0.5 and scores[-2] < 0.5 < scores[900] and scores[0] == scores[1]
    )


@pytest.mark.parametrize(
    "kind, unlabelled", [(QualityModel, True), (ToxicityModel, False)]
)
def test_empty_or_single_class_sample_gives_constant_prediction(
    spark, kind, unlabelled
):
    docs = documents(spark, [(1, "some words"), (2, "other words")])
    for label_rows, expected in (([], unlabelled), ([(1, 0)], False), ([(1, 1)], True)):
        model = kind.fit(docs, labels(spark, label_rows))
        assert_rows_equal(docs.select(model.score(spark) >= 0.5), [(expected,)] * 2)
    empty_df = documents(spark, [])
    assert empty_df.select(
        kind.fit(empty_df, labels(spark, [(1, 1)])).score(spark)
    ).isEmpty()


@pytest.mark.parametrize("job, label, folds, fold", JOBS)
def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, medium_dir, tmp_path, job, label, folds, fold
):
    true_labels = dict(
        read(spark, medium_dir, "labels").select("doc_id", label).collect()
    )
    scored = job(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        for row in scored
    )
    for class_label in (0, 1):
        class_rows = [
            row
            for row in scored
            if row.held_out and true_labels.get(row.doc_id) == class_label
        ]
        assert np.mean([row.predicted == class_label for row in class_rows]) >= 0.9

    flipped = [
        (row.doc_id, true_labels[row.doc_id] ^ row.held_out)
        for row in scored
        if row.doc_id in true_labels
    ]
    labels(spark, flipped).toDF("doc_id", label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    read(spark, medium_dir, "documents").select("doc_id", "text").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rerun_scores = dict(job(spark, str(tmp_path)).select("doc_id", "score").collect())
    assert rerun_scores == pytest.approx(
        {row.doc_id: row.score for row in scored}, abs=1e-4
    )
