"""Grouping of sorted row batches inside ``mapInPandas`` tasks."""

from __future__ import annotations

import numpy as np
import pandas as pd


def _same(a, b) -> bool:
    return bool(a is b or a == b or (pd.isna(a) and pd.isna(b)))


def key_runs(batches, keys: list[str]):
    """Yield ``(key tuple, frame)`` runs of consecutive equal keys from sorted Arrow batches.

    Missing values count as equal.  Each row is compared once and the frames of
    a run are joined when it ends, so long runs take time in proportion.
    """
    held: list[pd.DataFrame] = []
    key: tuple = ()

    def run():
        return key, held[0] if len(held) == 1 else pd.concat(held, ignore_index=True)

    for pdf in batches:
        if pdf.empty:
            continue
        changed = np.zeros(len(pdf) - 1, bool)
        for column in (pdf[k] for k in keys):
            values, missing = column.to_numpy(), column.isna().to_numpy()
            changed |= (values[1:] != values[:-1]) & ~(missing[1:] & missing[:-1])
        bounds = [0, *(np.flatnonzero(changed) + 1).tolist(), len(pdf)]
        for start, end in zip(bounds, bounds[1:]):
            first = tuple(pdf[k].iloc[start] for k in keys)
            if held and not all(map(_same, key, first)):
                yield run()
                held = []
            key = first
            held.append(pdf.iloc[start:end].reset_index(drop=True))
    if held:
        yield run()
