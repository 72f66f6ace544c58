"""Tables written on the way to another one are removed once that is written."""

from __future__ import annotations

from pathlib import Path

from chronofeat.llm.store import settled, written
from chronofeat.session import storage_root


def test_passing_tables_are_removed(spark):
    root = storage_root(spark).removeprefix("file:")

    def folders(name: str) -> int:
        return len(list(Path(root).glob(f"passing-{name}-*")))

    kept = written(spark.range(5), "passing-before")

    def inner():
        return written(kept.where("id > 1"), "passing-inner")

    def build():
        first = settled(inner, "passing-first")
        assert (folders("inner"), folders("first")) == (0, 1)
        return written(first, "passing-second").where("id > 2")

    assert sorted(r.id for r in settled(build, "passing-last").collect()) == [3, 4]
    assert [folders(x) for x in ("before", "inner", "first", "second", "last")] == [1, 0, 0, 0, 1]
