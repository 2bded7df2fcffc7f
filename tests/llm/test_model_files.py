"""Test that saving and loading a language model preserves its scores. All texts are synthetic."""

from __future__ import annotations

import shutil
from pathlib import Path

import numpy as np
import pytest

from scorewright.llm.language_model import LanguageModel, MaxentTrainer
from scorewright.llm.model_files import load_language_model, save_language_model
from tests.llm.corpus import documents, generate_text
from tests.support import assert_rows, get_file_mtimes, collect_sorted_rows

TRAINING_CONFIG = MaxentTrainer(
    vocabulary=40, branching=4, levels=2, smoothing=0.5, bucket_range=(1, 1), steps=2
)


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    return TRAINING_CONFIG.fit(
        documents(spark, [(seed, generate_text(seed, 200)) for seed in range(20)])
    )


@pytest.fixture(scope="module")
def folder(model, tmp_path_factory) -> Path:
    path = tmp_path_factory.mktemp("language_model")
    save_language_model(model, str(path))
    return path


def test_round_trip_preserves_weights_and_scores(spark, model, folder, odd_docs):
    loaded = load_language_model(spark, str(folder))
    assert model.maxent.weights.any() and np.array_equal(
        loaded.maxent.weights, model.maxent.weights
    )
    for name, values in vars(model.maxent.classes).items():
        assert np.array_equal(getattr(loaded.maxent.classes, name), values)
    assert loaded.train_tokens == model.train_tokens
    assert all(str(folder) in file for file in loaded.counts.inputFiles())
    assert_rows(
        loaded.score(odd_docs),
        collect_sorted_rows(model.score(odd_docs)),
        tolerance=1e-6,
    )


def test_round_trip_supports_model_trained_on_empty_input(spark, no_docs, tmp_path):
    save_language_model(TRAINING_CONFIG.fit(no_docs), str(tmp_path))
    scores_df = load_language_model(spark, str(tmp_path)).score(
        documents(spark, [(1, "any words")])
    )
    assert_rows(scores_df, [(1, 3, 0, 0.0, 0.0)])


def test_save_does_not_overwrite_existing_model(model, folder):
    mtimes_before = get_file_mtimes(folder)
    with pytest.raises(FileExistsError):
        save_language_model(model, str(folder))
    assert get_file_mtimes(folder) == mtimes_before


@pytest.mark.parametrize(
    ("lost", "error"), [("model.json", FileNotFoundError), ("part-00000*", ValueError)]
)
def test_load_rejects_incomplete_model_directory(spark, folder, tmp_path, lost, error):
    incomplete_dir = shutil.copytree(
        folder, tmp_path / "copy", ignore=shutil.ignore_patterns(lost)
    )
    with pytest.raises(error):
        load_language_model(spark, str(incomplete_dir))
