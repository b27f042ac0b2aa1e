"""Per-item tasks for the bulk jobs: pricing an item and calling a service that fails intermittently."""

from __future__ import annotations

import re
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array_size, get, zeroifnull

from perdure.functions.tasks import build_outcome, python_task, require

_QUANTITY_PATTERN = "[0-9]{1,6}"


class BadQuantity(ValueError):
    """Raised when a quantity is not one to six digits."""


class NoPrice(ValueError):
    """Raised when an item has no unit price."""


def compute_price(quantity: Column, unit_cents: Column) -> Column:
    """Return the outcome of pricing a raw quantity string, which is validated without trimming or normalization."""
    return build_outcome(
        quantity.try_cast("bigint") * unit_cents,
        require(
            quantity.rlike(rf"^{_QUANTITY_PATTERN}\z"),
            "BadQuantity",
            "the quantity is not one to six digits",
        ),
        require(unit_cents.isNotNull(), "NoPrice", "the item has no unit price"),
    )


def price_item(item: Column, _idx: Column | None = None) -> Column:
    return compute_price(item["quantity"], item["unit_cents"])


@python_task("bigint")
def price_item_blocking(item: dict[str, Any]) -> int:
    """Blocking version of `price_item`, for jobs that time and limit their calls."""
    if not re.fullmatch(_QUANTITY_PATTERN, item["quantity"] or ""):
        raise BadQuantity(item["quantity"])
    if item["unit_cents"] is None:
        raise NoPrice(item["item_id"])
    return int(item["quantity"]) * item["unit_cents"]


def call_service(item: Column, attempt: Column) -> Column:
    """Return the outcome of the given service call attempt, based on the item's recorded `faults`."""
    faults_exhausted = attempt > zeroifnull(array_size(item["faults"]))
    return build_outcome(
        attempt,
        require(
            faults_exhausted, get(item["faults"], attempt - 1), "the service failed"
        ),
    )
