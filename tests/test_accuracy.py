"""Test held-out accuracy on 20,000 applicants. These tests take minutes, so they run only with ``-m slow``."""

import os

import pytest

from riskloom.plans import refitting
from tests.support import pairwise_auc

pytestmark = pytest.mark.slow


@pytest.mark.parametrize(
    "job, column, least",
    [
        (refitting.train_scoring_artifacts, "default_probability", 0.77),
    ],
)
def test_held_out_auc_exceeds_threshold(spark, job, column, least, record_property):
    predictions = job(
        spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    ).toPandas()
    auc = pairwise_auc(predictions.target, predictions[column])
    record_property("auc", auc)
    assert auc > least
