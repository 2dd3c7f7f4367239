"""Links of components that are found already aren't moved again."""

from shoplens.operators import components
from shoplens.sources.workspace import Workspace


def test_settled_components_are_not_moved_again(spark, monkeypatch):
    moved, step = [], components._larger_step

    def counted(links):
        moved.append(links.count())
        return step(links)

    monkeypatch.setattr(components, "_larger_step", counted)
    pairs = [(1000 + 2 * i, 1001 + 2 * i) for i in range(50)]
    chain = [(i, i + 1) for i in range(1, 9)]
    links = spark.createDataFrame(pairs + chain, "a long, b long")
    found = components.connected_components(links, Workspace(spark, "settled")).collect()
    assert sorted(map(tuple, found)) == [(i, 1) for i in range(2, 10)] + [(b, a) for a, b in pairs]
    assert moved and max(moved) <= len(chain)
