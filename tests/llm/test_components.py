"""Connected components of made-up graphs."""

from __future__ import annotations

import random

from shoplake.llm import components


def test_components_and_needed_links(spark, monkeypatch):
    rng = random.Random(6)
    links = [(i, i + 1) for i in range(0, 400)] + [(rng.randrange(1000, 1600), rng.randrange(1000, 1600)) for _ in range(2_000)]
    links += [(i, i + 7) for i in range(2_000, 2_600, 20)] + [(5, 5), (1, 0)]
    groups = components.Groups(3_000)
    for a, b in links:
        groups.join(a, b)
    names: dict[int, int] = {}
    nodes = sorted({n for a, b in links if a != b for n in (a, b)})
    want = {n: names.setdefault(groups.top(n), n) for n in nodes}
    monkeypatch.setattr(components, "AT_ONCE", 500)
    table = spark.createDataFrame(links, "a long, b long")
    assert {r.node: r.component for r in components.components(table).collect()} == want
    monkeypatch.undo()
    few = components.needed_links(table.coalesce(1)).collect()
    assert len(few) == len(nodes) - len(set(want.values()))
