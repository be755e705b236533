"""Promotion from silver to gold behind the quality gate."""

from __future__ import annotations

from velolake.operators.quality import GateReport, Rules, enforce, evaluate
from velolake.operators.transforms import filter_batch
from velolake.sources.tables import TableStore, delete_batch


def promote(
    store: TableStore,
    silver: str,
    gold: str,
    rules: Rules,
    mode: str = "overwrite",
    batch: tuple[str, object] | None = None,
    purge: bool = False,
) -> GateReport:
    """Check a written silver table and publish it to gold only if every rule passes.

    ``mode="overwrite"`` replaces the gold snapshot; ``mode="partition"`` replaces the gold
    partition ``batch = (column, value)`` (a re-run never duplicates the batch). With
    ``purge``, the batch is then dropped from silver. A failed rule raises
    ``GateFailed`` naming every failed rule, and neither table changes.
    """
    rows = store.read(silver)
    if batch is not None:
        rows = filter_batch(rows, *batch)
    report = enforce(evaluate(rows, rules), gold if batch is None else f"{gold} {batch[1]}")
    if mode == "overwrite":
        store.overwrite(rows, gold)
    elif mode == "partition":
        if batch is None:
            raise ValueError("partition mode needs batch=(column, value)")
        store.replace_partition(rows, gold, batch[0], batch[1])
    else:
        raise ValueError(f"unknown mode {mode!r}")
    if purge and batch is not None:
        delete_batch(store, silver, *batch)
    return report
