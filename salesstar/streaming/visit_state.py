"""Visit gaps with each client's purchase dates as keyed state, so that a batch reads no stored visits."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

CHANGES = "client_id bigint, date_id bigint, days_since_last_purchase int"


def changed_gaps(known: list[int], arrived: set[int]) -> tuple[list[int], list[tuple[int, int | None]]]:
    """Merge ``arrived`` dates (``yyyyMMdd``) into the sorted ``known`` ones.

    Returns all dates, and (date, days since the date before) for each new
    date and for each known one that now follows a new date.
    """
    new = arrived.difference(known)
    dates = sorted(new.union(known))
    changes = []
    for i, date in enumerate(dates):
        before = dates[i - 1] if i else None
        if date in new or before in new:
            changes.append((date, None if before is None else (_day(date) - _day(before)).days))
    return dates, changes


def _day(date: int) -> dt.date:
    return dt.date(date // 10000, date // 100 % 100, date % 100)


class VisitDates(StatefulProcessor):
    """Keeps a client's purchase dates, at most one per calendar day, and emits the visits whose gap is new."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._dates = handle.getValueState("dates", "dates array<bigint>")

    def _known(self) -> list[int]:
        stored = self._dates.get()
        return list(stored[0]) if stored else []

    def handleInitialState(self, key, initialState: Row, timerValues) -> None:
        self._dates.update((sorted(initialState.dates),))

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        dates, changes = changed_gaps(self._known(), {r.date_id for r in rows})
        if changes:
            self._dates.update((dates,))
        for date, gap in changes:
            yield Row(client_id=key[0], date_id=date, days_since_last_purchase=gap)


def visit_changes(visits: DataFrame, stored: DataFrame) -> DataFrame:
    """New and corrected visits of a stream of (client_id, date_id); the latest row of a visit holds.

    A client's date passes to its state only once, so the state of a client
    with very many invoices still takes at most one row per calendar day.
    ``stored`` visits are the state that the first batch starts from.
    """
    first = stored.groupBy("client_id").agg(F.collect_set("date_id").alias("dates"))
    return (
        visits.dropDuplicates(["client_id", "date_id"])
        .groupBy("client_id")
        .transformWithState(VisitDates(), CHANGES, "Append", "None", first.groupBy("client_id"))
    )
