"""Shared job defaults and settings read from environment variables."""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

DEFAULT_SCHEMA = "healthcare"
DEFAULT_SEED = 42

# Environment variables for the logical date of a scheduled run or rerun, and for the secret used
# to generate patient tokens.
RUN_DATE_ENV_VAR = "WARDLEDGER_RUN_DATE"
TOKEN_SECRET_ENV_VAR = "WARDLEDGER_TOKEN_SECRET"

# Go-live date of the billing system. Bills dated earlier are invalid.
OPENING_DATE = date(2023, 1, 1)


def resolve_run_date(run_date: date | None = None) -> date:
    """Return ``run_date``, falling back to ``WARDLEDGER_RUN_DATE`` and then to today."""
    env_value = os.environ.get(RUN_DATE_ENV_VAR)
    return run_date or (date.fromisoformat(env_value) if env_value else date.today())


def resolve_training_cutoff(cutoff: date | None = None) -> date:
    """Return ``cutoff``, defaulting to January 1 of the run year.

    By default, models are trained on earlier years and evaluated on the run year.
    """
    return cutoff or date(resolve_run_date().year, 1, 1)


@dataclass(frozen=True)
class Settings:
    """Source schema name and database URL. The URL may contain a password."""

    schema: str = DEFAULT_SCHEMA
    database_url: str | None = field(default=None, repr=False)

    @classmethod
    def from_environment(cls, environment: Mapping[str, str] = os.environ) -> Settings:
        """Read the schema name from ``INDUSTRY`` and the database URL from ``DB_URL``."""
        return cls(
            environment.get("INDUSTRY") or DEFAULT_SCHEMA,
            environment.get("DB_URL") or None,
        )
