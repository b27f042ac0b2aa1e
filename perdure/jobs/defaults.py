"""Default job arguments for an export that covers the first two weeks of March 2026."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, datetime

from perdure.functions.backoff import (
    DEFAULT_CONDITION_WAIT,
    DEFAULT_POLLING,
    DEFAULT_RETRY,
    Jitter,
)

AS_OF = datetime(2026, 3, 15, tzinfo=UTC)
# Orders run at the first timestamp and resume at the second.
RUN_TIMES = (datetime(2026, 3, 8, tzinfo=UTC), AS_OF)
# Arrival-time cutoffs that split the journal into incremental loads.
LOAD_CUTOFFS = (datetime(2026, 3, 6, tzinfo=UTC), datetime(2026, 3, 11, tzinfo=UTC))
# Train/test split: models are trained on data before this time and scored on the rest.
TRAINING_END = datetime(2026, 3, 11, tzinfo=UTC)

# The default strategies with jitter disabled, for reports that show the nominal backoff schedule.
NO_JITTER_RETRY = replace(DEFAULT_RETRY, jitter=Jitter.NONE)
NO_JITTER_CONDITION_WAIT = replace(DEFAULT_CONDITION_WAIT, jitter=Jitter.NONE)
NO_JITTER_POLLING = replace(DEFAULT_POLLING, jitter=Jitter.NONE)
