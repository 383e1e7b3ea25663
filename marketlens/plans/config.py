"""Parameters of a monthly reporting run."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from marketlens.functions import periods


@dataclass(frozen=True)
class ReportRun:
    """One monthly run.

    ``as_of`` replaces the wall clock: its month M is the run month, the
    snapshot stamp is M as ``yyyyMM`` and the report month is M-1.
    """

    as_of: dt.date = dt.date(2025, 12, 15)
    company_types: tuple[str, ...] = ("Meta", "OTA")
    focus_company: str = "Wayfarer"
    top_n: int = 10
    share_months: int = 12
    trailing_months: int = 3
    salt: str = "marketlens"
    # Listed competitors for the web traffic report; None takes every
    # company of the company-to-domain mapping.
    competitors: tuple[str, ...] | None = field(default=None)

    @property
    def stamp(self) -> str:
        return periods.stamp_of(self.as_of)

    @property
    def previous_stamp(self) -> str:
        return periods.stamp_of(periods.add_months(self.as_of, -1))

    @property
    def report_month(self) -> dt.date:
        return periods.add_months(self.as_of, -1)

    @property
    def history(self) -> periods.Window:
        return periods.history_window(self.as_of)

    @property
    def recent(self) -> periods.Window:
        return periods.recent_window(self.as_of)

    @property
    def share_window(self) -> periods.Window:
        return periods.report_months(self.as_of, self.share_months)


CURRENT_RUN = ReportRun()
