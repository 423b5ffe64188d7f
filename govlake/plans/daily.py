"""Daily batch job that loads newly landed fetches into the lakehouse.

Each table tracks its own progress and commits atomically, so an interrupted run can safely be
restarted. This module never reads the system clock.
"""

import logging
import time
from collections.abc import Collection, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date
from enum import Enum

from pyspark import inheritable_thread_target

from govlake.plans.catalog import TABLES
from govlake.plans.lakehouse import Lakehouse, Tables
from govlake.plans.loads.base import Table
from govlake.plans.policy import Policy
from govlake.sources.feeds import FeedFolder

log = logging.getLogger(__name__)

RETRIES = 2
RETRY_WAIT_SECONDS = 5


class Status(Enum):
    LOADED = "loaded"
    UP_TO_DATE = "up to date"
    FAILED = "failed"
    HELD_BACK = "held back"


@dataclass(frozen=True)
class TableLoadResult:
    """The result of loading a single table."""

    status: Status
    error: Exception | None = None

    @property
    def is_good(self) -> bool:
        return self.status in (Status.LOADED, Status.UP_TO_DATE)


class IncompleteRun(RuntimeError):
    """Some tables failed or were blocked by an upstream failure. All others are up to date."""

    def __init__(self, outcomes: Mapping[str, TableLoadResult]):
        self.outcomes = outcomes
        failures = (
            f"{name} {o.status.value}" for name, o in outcomes.items() if not o.is_good
        )
        super().__init__(", ".join(failures))


def run_daily(
    feeds: FeedFolder,
    lakehouse: Lakehouse,
    run_date: date | None = None,
    *,
    policy: Policy | None = None,
    only: Collection[str] = TABLES,
    rebuild: bool = False,
    retries: int = RETRIES,
    retry_wait_seconds: float = RETRY_WAIT_SECONDS,
) -> dict[str, TableLoadResult]:
    """Load the tables in dependency order, running independent loads in parallel.

    If a table still fails after all retries, its downstream tables are skipped. The rest of the
    run continues, and ``IncompleteRun`` is raised at the end.

    ``only`` limits which tables are loaded. Their other dependencies are read as currently stored,
    or derived from the feeds if they have never been stored. ``rebuild`` overwrites the gold tables
    and silver history tables even if their inputs are unchanged, as required after a code change.
    """
    if unknown := set(only) - set(TABLES):
        raise ValueError(f"Unknown tables: {sorted(unknown)}")
    stored_names = frozenset([*only, *lakehouse.published()])
    tables = Tables(
        feeds,
        lakehouse,
        stored_names,
        run_date=run_date,
        policy=policy or Policy(),
        rebuild=rebuild,
    )
    # A missing setting is a caller error, so fail fast before anything is written.
    tables.settings([setting for name in only for setting in TABLES[name].settings])

    def load_after_upstream(table: Table, upstream: list[Future]) -> TableLoadResult:
        if not all(dependency.result().is_good for dependency in upstream):
            log.warning("%s: held back", table.name)
            return TableLoadResult(Status.HELD_BACK)
        return _load_with_retries(table, tables, retries, retry_wait_seconds)

    futures: dict[str, Future] = {}
    with ThreadPoolExecutor(max_workers=len(TABLES)) as pool:
        for name, table in TABLES.items():
            if name in only:
                upstream = [
                    futures[source] for source in tables.sources(table.inputs) & {*only}
                ]
                task = inheritable_thread_target(lakehouse.spark)(load_after_upstream)
                futures[name] = pool.submit(task, table, upstream)
    outcomes = {name: future.result() for name, future in futures.items()}
    errors = [outcome.error for outcome in outcomes.values() if outcome.error]
    if errors:
        raise IncompleteRun(outcomes) from errors[0]
    return outcomes


def _load_with_retries(
    table: Table, tables: Tables, retries: int, wait_seconds: float
) -> TableLoadResult:
    try:
        changed = table.load(tables, tables.stored(table.name))
    except Exception as error:
        log.warning(
            "%s: failed with %d retries left", table.name, retries, exc_info=True
        )
        if retries == 0:
            return TableLoadResult(Status.FAILED, error)
        time.sleep(wait_seconds)
        return _load_with_retries(table, tables, retries - 1, wait_seconds)
    status = Status.LOADED if changed else Status.UP_TO_DATE
    log.info("%s: %s", table.name, status.value)
    return TableLoadResult(status)
