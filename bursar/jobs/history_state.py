"""State tracking and incremental update planning for the stored history.

The history is defined as the result of applying all requests, in order, to the current inputs. Tracking the requests
and each snapshot's version lets an update reach the same result by recomputing only what changed. The state holds a
few entries per run, regardless of data volume.
"""

from __future__ import annotations

import bisect
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from itertools import takewhile
from typing import NamedTuple

_CLOSE_PREFIX = "close of "


class SnapshotRequest(NamedTuple):
    """A snapshot to store, named by its epoch or `format_close_name`. `ranked` requests are ordered by `run_id`."""

    snapshot: str
    run_id: int | None = None
    ranked: bool = False


class SnapshotVersion(NamedTuple):
    """Digests of a snapshot's `files` (if any), `rows` and `corrections`.

    `day` is the snapshot's partition date, or None if it has no holdings.
    """

    files: str | None
    rows: str | None
    corrections: str
    day: str | None


class SnapshotPrecedence(NamedTuple):
    """The index (`turn`) and `run_id` of a snapshot's last request, and the index at which it registered its assets."""

    day: str
    turn: int
    run_id: int | None
    admitting_turn: int | None


class UpdatePlan(NamedTuple):
    """The snapshots and dates that an update must recompute.

    Attributes:
        stale: Snapshots that are new or whose stored gaps are out of date.
        touched: Dates whose own snapshots changed.
        revisited: The `touched` dates, plus dates where a change in the known assets could include or exclude a gap.
    """

    stale: set[str]
    touched: set[str]
    revisited: set[str]


def format_close_name(day: date) -> str:
    return f"{_CLOSE_PREFIX}{day}"


def parse_close_date(snapshot: str) -> date | None:
    """Parse the date from a `format_close_name` result. Return None for an epoch name."""
    return (
        date.fromisoformat(snapshot.removeprefix(_CLOSE_PREFIX))
        if snapshot.startswith(_CLOSE_PREFIX)
        else None
    )


@dataclass(frozen=True)
class HistoryState:
    """Metadata committed with the cells. Dates are ISO strings.

    Attributes:
        imported: Dates of the initial wide history.
        commits: Number of committed updates.
        revision: Number of commits that changed cells.
        mark: Random revision ID that ties an export to this revision of this particular history.
        rewritten: Dates rewritten by the last update.
    """

    imported: Sequence[str]
    requests: Sequence[SnapshotRequest] = ()
    versions: Mapping[str, SnapshotVersion] = field(default_factory=dict)
    admit_new_assets: bool = False
    commits: int = 0
    revision: int = 0
    mark: str = ""
    rewritten: Sequence[str] = ()

    @classmethod
    def from_notes(cls, metadata: Mapping) -> HistoryState:
        requests = tuple(SnapshotRequest(*request) for request in metadata["requests"])
        versions = {
            snapshot: SnapshotVersion(*version)
            for snapshot, version in metadata["versions"].items()
        }
        return cls(**{**metadata, "requests": requests, "versions": versions})

    def notes(self) -> dict:
        return asdict(self)

    def after_rewriting(self, dates: Collection[str]) -> HistoryState:
        """Return the state to commit with the rewritten cells of `dates`."""
        committed = replace(self, commits=self.commits + 1, rewritten=sorted(dates))
        if self.commits and not dates:
            return committed
        return replace(committed, revision=self.revision + 1, mark=uuid.uuid4().hex)

    def dates(self) -> list[date]:
        """Return the known dates in ascending order."""
        return sorted(
            map(
                date.fromisoformat,
                {
                    *self.imported,
                    *(precedence.day for precedence in self.offers().values()),
                },
            )
        )

    def with_requests(
        self, incoming: Iterable[SnapshotRequest]
    ) -> tuple[SnapshotRequest, ...]:
        """Return the existing and `incoming` requests, merged in processing order.

        A ranked request is inserted once, before the first one with a higher id. Unranked requests are appended unless
        the list already ends with them, which makes retries idempotent.
        """
        incoming, ordered, existing = (
            list(incoming),
            list(self.requests),
            set(self.requests),
        )
        indices = [index for index, request in enumerate(ordered) if request.ranked]
        run_ids, indices = [ordered[index].run_id for index in indices], [
            *indices,
            len(ordered),
        ]
        new_ranked = [
            request
            for request in incoming
            if request.ranked and request not in existing
        ]
        for request in sorted(
            new_ranked, key=lambda request: request.run_id, reverse=True
        ):
            ordered.insert(indices[bisect.bisect(run_ids, request.run_id)], request)
        unranked = [request for request in incoming if not request.ranked]
        return tuple(
            ordered
            if ordered[len(ordered) - len(unranked) :] == unranked
            else ordered + unranked
        )

    def offers(self) -> dict[str, SnapshotPrecedence]:
        """Return the precedence of each snapshot with holdings. The first one on a new date registers its assets."""
        precedences: dict[str, SnapshotPrecedence] = {}
        seen_dates = set(self.imported)
        for index, (snapshot, run_id, _) in enumerate(self._effective()):
            day = self.versions[snapshot].day
            initial = SnapshotPrecedence(
                day,
                index,
                run_id,
                index if day not in seen_dates or self.admit_new_assets else None,
            )
            precedences[snapshot] = precedences.get(snapshot, initial)._replace(
                turn=index, run_id=run_id
            )
            seen_dates.add(day)
        return precedences

    def work_since(self, old_state: HistoryState) -> UpdatePlan:
        """Plan the update of the stored cells from `old_state` to this state."""
        old_sources = old_state._writers()
        new_sources = self._writers()
        changed_dates = {
            day
            for day in old_sources.keys() | new_sources.keys()
            if old_sources[day] != new_sources[day]
        }
        stale_snapshots = {
            name
            for name in self.versions
            if old_state._content(name) != self._content(name)
        }
        common_prefix_len = sum(
            1
            for _ in takewhile(
                lambda pair: pair[0] == pair[1], zip(old_state._turns(), self._turns())
            )
        )
        downstream_dates = {
            precedence.day
            for state in (old_state, self)
            for precedence in state.offers().values()
            if precedence.turn >= common_prefix_len
        }
        return UpdatePlan(
            stale_snapshots, changed_dates, changed_dates | downstream_dates
        )

    def _effective(self) -> list[SnapshotRequest]:
        return [
            request for request in self.requests if self.versions[request.snapshot].day
        ]

    def _content(self, snapshot: str) -> SnapshotVersion | None:
        return (
            self.versions[snapshot]._replace(files=None)
            if snapshot in self.versions
            else None
        )

    def _writers(self) -> dict[str, list[tuple]]:
        """Return the dependencies of each date's cells, excluding the set of known assets."""
        sources_by_date = defaultdict(list)
        for snapshot, precedence in sorted(
            self.offers().items(), key=lambda item: item[1].turn
        ):
            sources_by_date[precedence.day].append(
                (snapshot, precedence.run_id, self._content(snapshot))
            )
        return sources_by_date

    def _turns(self) -> list[tuple]:
        """Return the inputs that determine the known assets, in request order. Corrections do not affect them."""
        registration_indices = {
            precedence.admitting_turn for precedence in self.offers().values()
        }
        return [
            (
                request.snapshot,
                (
                    self.versions[request.snapshot].rows
                    if index in registration_indices
                    else None
                ),
            )
            for index, request in enumerate(self._effective())
        ]
