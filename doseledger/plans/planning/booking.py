"""Optimal appointment scheduling for one patient's small set of outstanding doses. Days are integer offsets."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import combinations
from typing import NamedTuple


@dataclass(frozen=True)
class VisitPolicy:
    """Scheduling constraints for a patient's appointments.

    Attributes:
        max_doses: maximum number of doses per visit.
        min_days_apart: minimum gap between two visits.
        live_days_apart: minimum gap between two visits that both include a live vaccine.
        max_wait_days: maximum delay of a visit past the first day on which a dose could be given.
    """

    max_doses: int = 4
    min_days_apart: int = 7
    live_days_apart: int = 28
    max_wait_days: int = 14

    def __post_init__(self):
        if min(self.max_doses, self.min_days_apart) < 1:
            raise ValueError("A visit must have room for a dose, and a day of its own.")


class Dose(NamedTuple):
    """An outstanding dose to schedule.

    ``interval`` is the minimum gap after the previous dose in the series. ``conflicts`` lists the rules that
    cannot share a visit with this dose.
    """

    series_id: int
    position: int
    vaccine_id: int
    earliest: int
    latest: int
    interval: int
    is_live: bool
    conflicts: list[int]


# Search frontier: (dose index, earliest feasible day) for the next dose of each series that can still continue.
Fronts = tuple[tuple[int, int], ...]


def schedule_doses(doses: Sequence[Dose], policy: VisitPolicy) -> list[int | None]:
    """Return each dose's day, or None if unscheduled, in a plan that maximises doses and then minimises visits.

    ``doses`` must be sorted by series and position. A visit's day is determined by its doses, so this memoised
    branch-and-bound search branches on each feasible next visit. It prunes visits that could not beat the best plan
    so far even if each series were scheduled independently. Ties between bounds are broken by earliest day, then
    most doses, then earliest deadlines.
    """

    def advance_series(index: int, day: int, next_live_day: int) -> Fronts:
        """Return the series' next frontier entry, if any, after the dose at ``index`` is given on ``day``."""
        if (
            index + 1 == len(doses)
            or (dose := doses[index + 1]).series_id != doses[index].series_id
        ):
            return ()
        return build_entry(
            index + 1, max(dose.earliest, day + dose.interval), day, next_live_day
        )

    def build_entry(
        index: int, ready_day: int, last_visit_day: int, next_live_day: int
    ) -> Fronts:
        ready_day = max(
            ready_day,
            last_visit_day + policy.min_days_apart,
            next_live_day if doses[index].is_live else ready_day,
        )
        return ((index, ready_day),) if ready_day <= doses[index].latest else ()

    @cache
    def count_feasible_doses(index: int, ready_day: int) -> int:
        """Count the remaining doses that can be scheduled for a series, ignoring all other series."""
        return 1 + sum(
            count_feasible_doses(*entry)
            for entry in advance_series(index, ready_day, ready_day)
        )

    def generate_visits(frontier: Fronts, next_live_day: int) -> Iterator[tuple]:
        for size in range(1, min(policy.max_doses, len(frontier)) + 1):
            for visit in combinations(frontier, size):
                indices, ready_days = zip(*visit)
                day, visit_doses = max(ready_days), [doses[index] for index in indices]
                if day > min(ready_days) + policy.max_wait_days or any(
                    day > dose.latest for dose in visit_doses
                ):
                    continue
                if any(
                    dose_a.vaccine_id in dose_b.conflicts
                    for dose_a, dose_b in combinations(visit_doses, 2)
                ):
                    continue
                new_live_day = max(
                    next_live_day,
                    day
                    + policy.live_days_apart
                    * any(dose.is_live for dose in visit_doses),
                )
                # Drop pending doses that this visit would delay beyond max_wait_days.
                pending = (
                    entry
                    for entry in frontier
                    if entry not in visit and day <= entry[1] + policy.max_wait_days
                )
                new_frontier = [
                    *(build_entry(*entry, day, new_live_day) for entry in pending),
                    *(advance_series(i, day, new_live_day) for i in indices),
                ]
                new_frontier = tuple(sorted(sum(new_frontier, ())))
                dose_counts = [count_feasible_doses(*entry) for entry in new_frontier]
                lower_bound = -size - sum(dose_counts), 1 + max(
                    -(-sum(dose_counts) // policy.max_doses), *dose_counts, 0
                )
                yield lower_bound, day, -size, sorted(
                    dose.latest for dose in visit_doses
                ), indices, new_frontier, new_live_day

    @cache
    def find_best_plan(
        frontier: Fronts, next_live_day: int
    ) -> tuple[tuple[int, int], dict[int, int]]:
        """Return the minimum cost, as (-dose count, visit count), and its plan mapping dose index to day."""
        best_cost, best_plan = (0, 0), {}
        for lower_bound, day, _, _, indices, new_frontier, new_live_day in sorted(
            generate_visits(frontier, next_live_day)
        ):
            if lower_bound >= best_cost:
                break
            (neg_dose_count, visit_count), subplan = find_best_plan(
                new_frontier, new_live_day
            )
            if (cost := (neg_dose_count - len(indices), visit_count + 1)) < best_cost:
                best_cost = cost
                best_plan = subplan | dict.fromkeys(indices, day)
        return best_cost, best_plan

    first_dose_indices = (
        i
        for i, dose in enumerate(doses)
        if not i or doses[i - 1].series_id != dose.series_id
    )
    initial_frontier = tuple((i, doses[i].earliest) for i in first_dose_indices)
    _, plan = find_best_plan(
        initial_frontier, min((dose.earliest for dose in doses), default=0)
    )
    return [plan.get(index) for index in range(len(doses))]
