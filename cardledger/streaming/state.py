"""Keyed state of continuous authorization: what each account's later requests need to know about earlier ones."""

from __future__ import annotations

import bisect
from collections.abc import Iterator

from pyspark.sql import Row
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from ..operators.decisions import DECISION, decide_one, within_window


class StoredState:
    """The state of one account as :func:`decide_one` uses it, for its requests of one micro-batch.

    An entry is read from the state store when first asked for, if the account has any, and written back once by ``save``.
    """

    def __init__(self, accounts: AccountDecisions, start: int):
        self.stored = accounts
        known = accounts.balance.get()
        self.before = None if known is None else known[0]
        self.balance = start if known is None else known[0]
        self.has_approvals, self.has_results = accounts.approvals.exists(), accounts.results.exists()
        self.approvals: dict[tuple, list[int]] = {}
        self.results: dict[str, tuple | None] = {}
        self.approved: set[tuple] = set()
        self.recorded: set[str] = set()

    def times(self, key: tuple) -> list[int]:
        if key not in self.approvals:
            found = self.stored.approvals.getValue(key) if self.has_approvals else None
            self.approvals[key] = [] if found is None else list(found[0])
        return self.approvals[key]

    def duplicate(self, key: tuple, t: int) -> bool:
        return within_window(self.times(key), t)

    def remember(self, key: tuple, t: int) -> None:
        bisect.insort(self.times(key), t)
        self.approved.add(key)

    def result(self, token: str) -> tuple | None:
        if token not in self.results:
            found = self.stored.results.getValue((token,)) if self.has_results else None
            self.results[token] = None if found is None else tuple(found)
        return self.results[token]

    def record(self, token: str, result: tuple) -> None:
        self.results[token] = result
        self.recorded.add(token)

    def save(self) -> None:
        if self.balance != self.before:
            self.stored.balance.update((self.balance,))
        for key in self.approved:
            self.stored.approvals.updateValue(key, (self.approvals[key],))
        for token in self.recorded:
            self.stored.results.updateValue((token,), self.results[token])


class AccountDecisions(StatefulProcessor):
    """Decides each account's requests in ``(received_at, request_id)`` order across micro-batches.

    Stored per account: its balance, the approval times of each duplicate key, and the result of each used token. A request
    may come late by any time, so approvals stay unless ``approvals_kept_ms`` is given: then Spark drops those of a
    key that long after the last of them was decided, and later requests no longer count as their repeats.
    """

    def __init__(self, keep: T.StructType, approvals_kept_ms: int | None = None):
        self.keep, self.kept_ms = keep.names, approvals_kept_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.balance = handle.getValueState("balance", "cents long")
        self.approvals = handle.getMapState("approvals", "card_id long, amount_c long, merchant_name string, authorization_code string",
                                            "times array<long>", self.kept_ms)
        self.results = handle.getMapState("results", "token string", "approved boolean, code string, reason string")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        state, names = None, [*DECISION.names, *self.keep]
        # A micro-batch bounds how many requests of one account are held here.
        for row in sorted(rows, key=lambda r: (r.received_at, r.request_id)):
            state = state or StoredState(self, row.start_c)
            decision = decide_one(row, state, with_tokens=True)
            yield Row(**dict(zip(names, (row.request_id, *decision, *(row[c] for c in self.keep)))))
        if state is not None:
            state.save()

    def close(self) -> None:
        pass
