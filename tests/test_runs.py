"""Runs of equal keys over sorted frames, however the rows are cut into frames."""

from __future__ import annotations

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from supplyline.functions.runs import key_runs


@settings(max_examples=150, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(2 ** 60, 2 ** 60 + 2)), max_size=12), st.sets(st.integers(0, 12)))
def test_runs_do_not_depend_on_frames(keys, cuts):
    rows = pd.DataFrame({"name": pd.Series([k for k, _ in keys], dtype=object), "n": pd.Series([n for _, n in keys], dtype="int64"),
                         "place": range(len(keys))})
    bounds = sorted({0, len(keys), *(c for c in cuts if c < len(keys))})
    frames = [rows.iloc[a:b].reset_index(drop=True) for a, b in zip(bounds, bounds[1:])] + [rows.iloc[:0]]
    want: list[tuple] = []
    for place, key in enumerate(keys):
        if want and want[-1][0] == key:
            want[-1][1].append(place)
        else:
            want.append((key, [place]))
    assert [(tuple(k), f["place"].tolist()) for k, f in key_runs(frames, ["name", "n"])] == want
