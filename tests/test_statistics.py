"""Queries without an SQL specification, checked against brute-force computations."""

import math

import numpy as np
from wxlayers.plans import layers


def test_tuned_model_beats_or_matches_persistence(spark, data_root):
    rows = layers.next_day_temp_tuned_model(spark, str(data_root / "sf0.001")).collect()
    assert rows
    assert all(r.validation_mae <= r.persistence_mae + 1e-12 for r in rows)
