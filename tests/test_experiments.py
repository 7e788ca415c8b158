"""Tests that an interrupted end-to-end experiment resumes and returns results consistent with its saved model."""

import numpy as np
import pytest
from latentshelf.jobs import end_to_end
from latentshelf.models.factors import FactorModel
from latentshelf.plans.experiments import queries
from latentshelf.plans.training.queries import csv_to_recommendations
from latentshelf.sources.storage import Workspace
from tests.helpers import (
    brute_force_top_k,
    select,
    collect_vectors_by_id,
)


def stop(*_):
    raise InterruptedError


def test_end_to_end_run_resumes_from_last_completed_stage(
    spark, odd_dir, out, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FactorModel, "recommend", stop)
        csv_to_recommendations(spark, odd_dir, out)
    monkeypatch.setattr(end_to_end, "read_shelf_rows", stop)
    monkeypatch.setattr(end_to_end, "fit_als", stop)
    recommendations = sorted(
        map(tuple, csv_to_recommendations(spark, odd_dir, out).collect())
    )

    model = FactorModel.load(Workspace(spark, out))
    users = collect_vectors_by_id(model.users)
    books = collect_vectors_by_id(model.books)
    assert (set(users), len(books)) == ({100}, 15)
    expected_matches = brute_force_top_k(users[100], books, 500)
    assert recommendations == [
        (100, rank, *match) for rank, match in enumerate(expected_matches, 1)
    ]
