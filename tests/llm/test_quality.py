"""Feature extraction of the quality scores."""

import time

import numpy as np
import pyarrow as pa

from buyerlens.llm.quality import text_features
from buyerlens.llm.words import text_blocks


def least_seconds(step, *args):
    """CPU time of this thread, the least of three runs."""
    taken = []
    for _ in range(3):
        start = time.thread_time()
        step(*args)
        taken.append(time.thread_time() - start)
    return min(taken)


def test_features_of_a_text_do_not_depend_on_its_neighbours():
    texts = ["", "one", None, "one one ONE", " \n", "Two words, two WORDS! 12 #", "one"]
    (_, _, data, offsets), = text_blocks(pa.array(texts))
    buckets, first = text_features(data, offsets)
    for text, begin, end in zip(texts, first[:-1], first[1:]):
        (_, _, data, offsets), = text_blocks(pa.array([text], pa.string()))
        alone, _ = text_features(data, offsets)
        assert buckets[begin:end].tolist() == alone.tolist() == sorted(set(alone.tolist()))
