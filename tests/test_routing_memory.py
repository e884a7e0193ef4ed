"""Test that routing a batch through a tree retains no references to the batch."""

import gc
import weakref

import numpy as np

from riskloom.models.trees import Node, InputBatch, Tree


def test_routed_batch_is_freed_without_garbage_collection():
    batch = InputBatch(2, {"X": np.array([1.0, 5.0])}, {})
    batch_ref = weakref.ref(batch)
    gc.disable()
    try:
        assert Tree([Node(0, 1, 2, "X", 3.0), Node(1), Node(2)]).leaves(
            batch
        ).tolist() == [1, 2]
        del batch
        assert batch_ref() is None
    finally:
        gc.enable()
