"""Retry and polling backoff strategies as column expressions.

A strategy only computes the delay; jobs record it instead of sleeping. Jitter is derived from a hash
of the attempt's key, so a retried task or a replayed execution gets the same delay.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    floor,
    greatest,
    least,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from perdure.functions.times import micros_between
from perdure.functions.validation import validate_count, validate_seconds

_DOUBLE_BITS = 53


def jitter_fraction(*key_cols: Column | str, seed: int = 0) -> Column:
    """Hash the key columns to a deterministic, uniformly distributed number in [0, 1)."""
    hash_bits = shiftrightunsigned(xxhash64(*key_cols, lit(seed)), 64 - _DOUBLE_BITS)
    return hash_bits / float(1 << _DOUBLE_BITS)


class Jitter(Enum):
    """How much of a delay is randomized: none, all of it (full jitter), or half of it (equal jitter)."""

    NONE = "NONE"
    FULL = "FULL"
    HALF = "HALF"

    def spread(self, delay: Column, fraction: Column | None) -> Column:
        if self is Jitter.NONE:
            return delay
        if fraction is None:
            raise ValueError("a jittered delay needs a fraction; see jitter_fraction")
        return fraction * delay if self is Jitter.FULL else (1 + fraction) * delay / 2


def _round_half_up(value: Column) -> Column:
    return floor(value + 0.5)


@dataclass(frozen=True, kw_only=True)
class Backoff(ABC):
    """Base strategy with an attempt limit and delays in whole seconds. Subclass it to define a custom schedule."""

    max_attempts: int
    jitter: Jitter = Jitter.NONE

    def __post_init__(self) -> None:
        validate_count("max_attempts", self.max_attempts)

    @abstractmethod
    def base_seconds(self, attempt: Column) -> Column:
        """Return the capped delay before jitter is applied."""

    def seconds(self, attempt: Column, fraction: Column | None = None) -> Column:
        """Return the delay after `attempt` (1-based), ignoring `max_attempts`. The minimum is one second."""
        jittered_delay = self.jitter.spread(self.base_seconds(attempt), fraction)
        return greatest(_round_half_up(jittered_delay), lit(1))

    def delay(self, attempt: Column, fraction: Column | None = None) -> Column:
        """Return the delay after `attempt`, or null once attempts are exhausted."""
        return when(attempt < self.max_attempts, self.seconds(attempt, fraction))

    def delay_after(
        self, _cause: Column, attempt: Column, fraction: Column | None = None
    ) -> Column:
        """Return `delay`, ignoring the cause of the retry."""
        return self.delay(attempt, fraction)


@dataclass(frozen=True, kw_only=True)
class AdaptiveBackoff:
    """Backoff that depends on the cause of the retry: a step's or block's error, or a condition's state.

    `rule(cause, attempt)` returns the delay in seconds, or null to stop retrying.
    """

    rule: Callable[[Column, Column], Column]
    max_attempts: int
    jitter: Jitter = Jitter.NONE

    def __post_init__(self) -> None:
        validate_count("max_attempts", self.max_attempts)

    def delay_after(
        self, cause: Column, attempt: Column, fraction: Column | None = None
    ) -> Column:
        seconds = _round_half_up(
            self.jitter.spread(self.rule(cause, attempt), fraction)
        )
        return when(
            attempt < self.max_attempts, when(seconds < 1, 1).otherwise(seconds)
        )


RetryStrategy = Backoff | AdaptiveBackoff


@dataclass(frozen=True, kw_only=True)
class ExponentialBackoff(Backoff):
    initial_seconds: int
    max_seconds: int
    rate: float = 2.0

    def __post_init__(self) -> None:
        super().__post_init__()
        validate_seconds("initial_seconds", self.initial_seconds)
        validate_seconds("max_seconds", self.max_seconds)
        if not self.rate > 0:
            raise ValueError(f"rate must be positive, not {self.rate}")

    def base_seconds(self, attempt: Column) -> Column:
        return least(
            self.initial_seconds * F.pow(float(self.rate), attempt - 1),
            lit(self.max_seconds),
        )


@dataclass(frozen=True, kw_only=True)
class ConditionWaitBackoff(ExponentialBackoff):
    """Backoff between condition checks. The base delay may stay constant or increase, but never decreases."""

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.rate < 1:
            raise ValueError(
                f"the rate of a condition wait must be at least 1, not {self.rate}"
            )


@dataclass(frozen=True, kw_only=True)
class LinearBackoff(Backoff):
    initial_seconds: int
    increment_seconds: int
    max_seconds: int | None = None

    def __post_init__(self) -> None:
        super().__post_init__()
        validate_seconds("initial_seconds", self.initial_seconds)
        validate_seconds("increment_seconds", self.increment_seconds)
        validate_seconds("max_seconds", self.max_seconds)

    def base_seconds(self, attempt: Column) -> Column:
        uncapped_delay = self.initial_seconds + float(self.increment_seconds) * (
            attempt - 1
        )
        return least(uncapped_delay, lit(self.max_seconds))


@dataclass(frozen=True, kw_only=True)
class FixedBackoff(Backoff):
    delay_seconds: int

    def __post_init__(self) -> None:
        super().__post_init__()
        validate_seconds("delay_seconds", self.delay_seconds)

    def base_seconds(self, attempt: Column) -> Column:
        return lit(self.delay_seconds)


@dataclass(frozen=True, kw_only=True)
class PollingBackoff:
    """Backoff between backend polls, in milliseconds, with no attempt limit.

    The cap is applied after jitter here, so later delays converge on the cap instead of staying randomized.
    """

    base_millis: int
    max_millis: int
    rate: float = 2.0
    jitter: Jitter = Jitter.NONE

    def __post_init__(self) -> None:
        for name in ("base_millis", "max_millis", "rate"):
            if not getattr(self, name) > 0:
                raise ValueError(f"{name} must be positive, not {getattr(self, name)}")

    @classmethod
    def fixed(cls, millis: int) -> PollingBackoff:
        return cls(base_millis=millis, max_millis=millis, rate=1.0)

    def millis(self, attempt: Column, fraction: Column | None = None) -> Column:
        jittered_delay = self.jitter.spread(
            self.base_millis * F.pow(float(self.rate), attempt - 1), fraction
        )
        return _round_half_up(least(jittered_delay, lit(self.max_millis)))


def millis_until(due_at: Column | str, now: Column | str) -> Column:
    """Return the delay in whole milliseconds for a poll scheduled at `due_at`, or 0 if that time has passed."""
    micros = micros_between(now, due_at)
    return when(micros < 0, 0).otherwise(call_function("div", micros, lit(1000)))


# Standard presets.
DEFAULT_RETRY = ExponentialBackoff(
    max_attempts=6, initial_seconds=5, max_seconds=60, rate=2.0, jitter=Jitter.FULL
)
LINEAR_RETRY = LinearBackoff(
    max_attempts=6, initial_seconds=1, increment_seconds=1, max_seconds=5
)
NO_RETRY = FixedBackoff(max_attempts=1, delay_seconds=1)
DEFAULT_CONDITION_WAIT = ConditionWaitBackoff(
    max_attempts=60, initial_seconds=5, max_seconds=300, rate=1.5, jitter=Jitter.FULL
)
DEFAULT_POLLING = PollingBackoff(
    base_millis=1_000, max_millis=10_000, rate=2.0, jitter=Jitter.FULL
)
