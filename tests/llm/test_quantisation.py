"""Vector codes against a search of all entries; all vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest

from fiscalflow.llm import quantisation


def nearest(entries: np.ndarray, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distances = ((parts[:, None] - entries) ** 2).sum(-1)
    return distances.argmin(1), distances.min(1)


@pytest.mark.parametrize("spread", [2, 50, 1 << 27])
@pytest.mark.parametrize("size", [1, 3, 16, 200])
def test_the_tree_finds_the_first_of_the_nearest_entries(spread, size):
    """Small spreads make many ties and equal entries."""
    made = np.random.default_rng(size)
    entries, parts = made.integers(-spread, spread, (size, 3)), made.integers(-spread, spread, (500, 3))
    which, best = quantisation.search(quantisation.build(entries), entries, parts)
    assert (which == nearest(entries, parts)[0]).all() and (best == nearest(entries, parts)[1]).all()


def test_branches_are_dropped(monkeypatch):
    made = np.random.default_rng(1)
    entries = (made.integers(0, 8, (64, 4)) * 1000) + made.integers(0, 9, (64, 4))
    tree, measured, plain = quantisation.build(entries), [], quantisation.squares
    monkeypatch.setattr(quantisation, "squares", lambda parts, entry: measured.append(len(parts)) or plain(parts, entry))
    quantisation.search(tree, entries, entries[made.integers(0, 64, 1000)] + 1)
    assert sum(measured) < 0.6 * 64 * 1000


def test_codes_match_plain_clustering(spark):
    vectors = np.random.default_rng(4).normal(size=(300, 8)).round(1)
    vectors[40] = vectors[3]
    odd = [(None, [1.0] * 8), (900, None), (901, []), (902, [float("nan")] * 8), (903, [1.0, None] * 4), (904, [float("inf")] * 8), (905, [1.0] * 5), (906, [1e30] * 8)]
    rows = [(k, vector, "c", k % 3) for k, vector in enumerate(vectors.tolist())] + [(k, vector, "c", 1) for k, vector in odd]
    rows.append(rows[5])
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, code string, label int").repartition(5)
    whole = np.floor(np.vstack((vectors, vectors[5:6])) * 4096).astype(np.int64).reshape(301, 4, 2)
    order = np.argsort([*range(300), 5], kind="stable")
    books = whole[order[:6]].transpose(1, 0, 2).copy()
    for _ in range(3):
        for own, part in zip(books, whole.transpose(1, 0, 2), strict=True):
            which, _ = nearest(own, part)
            own[:] = [part[which == k].sum(0) // max(1, (which == k).sum()) if (which == k).any() else own[k] for k in range(6)]
    trained = quantisation.train(table, 4, 6, 3)
    assert (trained.entries == books).all()
    found = sorted(map(tuple, quantisation.encode(table, trained, ("label", "code")).collect()))
    codes = [nearest(own, part) for own, part in zip(books, whole.transpose(1, 0, 2), strict=True)]
    assert found == sorted(
        (row[0], row[3], "".join(f"{which[k]:02x}" for which, _ in codes), sum(int(best[k]) for _, best in codes))
        for k, row in enumerate([*rows[:300], rows[5]])
    )


def test_no_usable_vector(spark):
    assert quantisation.train(spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")) is None
