"""The step runner stops at the first failing step and writes nothing after it."""

from __future__ import annotations

import os

import pytest

from gearshift.plans import jobs as J


def test_run_stops_at_a_failing_first_step(spark, tmp_path):
    raw = tmp_path / "listings.csv"
    raw.write_text("listing_date,brand,price\n2024-01-05,alfa,3000\n")  # made-up, too few columns
    out = tmp_path / "out"
    out.mkdir()
    with pytest.raises(ValueError, match="missing required listing columns"):
        J.run_all_steps(spark, str(raw), str(out))
    assert os.listdir(out) == []
