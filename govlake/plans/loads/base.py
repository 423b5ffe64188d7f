"""Base classes for loads, which compute a change and apply it with write-audit-publish."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import KW_ONLY, dataclass, replace
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame

from govlake.storage.tables import Change, StoredTable, Tally, ValidationError, Version

if TYPE_CHECKING:
    from govlake.plans.lakehouse import Tables


@dataclass(frozen=True)
class Check:
    """A data quality rule that new rows must pass before they are published.

    ``violations`` takes the staged table and the tables named in ``inputs``.
    """

    violations: Callable[..., DataFrame]
    inputs: Sequence[str] = ()


def require_no_violations(violations: DataFrame, message: str) -> None:
    """Raise ``ValidationError`` with a few sample rows if there are any violations."""
    sample_rows = violations.take(5)
    if sample_rows:
        raise ValidationError(f"{message}: {sample_rows}")


@dataclass(frozen=True)
class Table(ABC):
    """A table that ``build`` computes from the feeds or tables named in ``inputs``."""

    name: str
    build: Callable[..., DataFrame]
    inputs: Sequence[str]
    _: KW_ONLY
    settings: Sequence[str] = ()
    """The run settings (run date or policy fields) passed to ``build`` as keyword arguments."""
    checks: Sequence[Check] = ()
    report: Callable[[DataFrame], DataFrame] | None = None
    """Builds a summary of each load, stored alongside its data."""
    tally: Tally | None = None
    """Replaces ``report`` when the summary counts every row, which saves a scan."""

    @property
    def layer(self) -> str:
        prefix = self.name.partition("_")[0]
        return prefix if prefix in ("bronze", "silver") else "gold"

    def derive(self, tables: Tables) -> DataFrame:
        """Build the full table lazily from its inputs, without persisting it."""
        return tables.call(self.build, self.inputs, self.settings)

    @abstractmethod
    def next_change(
        self, tables: Tables, target: StoredTable, version: Version
    ) -> Change | None:
        """Return the pending write for ``version`` of the target, or None if it is up to date."""

    def load(self, tables: Tables, target: StoredTable) -> bool:
        """Bring ``target`` up to date and return whether a new version was published."""
        version = target.version()
        change = self.next_change(tables, target, version)
        if change is None:
            return False
        staged = target.stage(replace(change, tally=self.tally), version)
        self._audit(tables, target, staged)
        target.publish(staged)
        return True

    def _audit(self, tables: Tables, target: StoredTable, staged: Version) -> None:
        for check in self.checks:
            violations = check.violations(
                target.read(staged), *(tables[name] for name in check.inputs)
            )
            require_no_violations(
                violations, f"{self.name} has {check.violations.__name__}"
            )
        if self.report is not None:
            target.write_report(staged.load, self._report(target, staged))

    def _report(self, target: StoredTable, staged: Version) -> DataFrame:
        return self.report(target.read(staged, staged.new_folders))


@dataclass(frozen=True)
class View:
    """A cheaper way to derive rows of the ``stored_in`` tables when those are not materialized.

    Most views skip name lookups that their consumers do not need.
    """

    name: str
    build: Callable[..., DataFrame]
    inputs: Sequence[str]
    _: KW_ONLY
    stored_in: Sequence[str]
    from_stored: Callable[..., DataFrame] | None = None
    """Builds the view from the stored tables. If None, the single stored table is read as is."""
    settings: Sequence[str] = ()

    def derive(self, tables: Tables) -> DataFrame:
        return tables.call(self.build, self.inputs, self.settings)
