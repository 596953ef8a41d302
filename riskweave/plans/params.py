"""Parameters of one risk report request."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from riskweave.functions.dates import as_date

SAMPLERS = ("normal", "fitted")


@dataclass(frozen=True)
class RunParams:
    """A risk report request; defaults are the standard five-year report."""

    portfolio_id: int = 7000000000001
    as_of: dt.date = dt.date(2023, 1, 20)
    start: dt.date = dt.date(2018, 1, 23)
    end: dt.date = dt.date(2023, 1, 23)
    min_years: float = 5.0
    days_per_year: int = 260
    horizon: int = 10
    n_trials: int = 10_000
    seed: int = 42
    alpha: float = 0.05
    replicates: int = 100
    ci_p: float = 0.05
    sampler: str = "normal"

    def with_(self, **kw) -> "RunParams":
        return replace(self, **kw)

    @property
    def history_key(self) -> tuple:
        """Parameters that decide the return and model tables."""
        return (self.start, self.end, self.min_years, self.days_per_year, self.horizon)

    @classmethod
    def from_row(cls, row) -> "RunParams":
        return cls(
            portfolio_id=int(row["portfolio_id"]), as_of=as_date(row["as_of"]),
            start=as_date(row["start_date"]), end=as_date(row["end_date"]),
            min_years=float(row["min_years"]), days_per_year=int(row["days_per_year"]),
            horizon=int(row["horizon"]), n_trials=int(row["n_trials"]), seed=int(row["seed"]),
            alpha=float(row["alpha"]), replicates=int(row["replicates"]), ci_p=float(row["ci_p"]),
            sampler=str(row["sampler"]).strip().lower(),
        )
