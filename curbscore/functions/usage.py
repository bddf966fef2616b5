"""Rules for scoring taxi trips as indicators of demand for light vehicles."""

from dataclasses import dataclass
from functools import reduce
from operator import add, and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbscore.functions.numbers import is_finite

SHORT_TRIP_MILES = 2


@dataclass(frozen=True)
class UsageRule:
    """Scores a trip one point each for being short, being shared and exceeding ``amount_limit``.

    A distance of zero usually means that the meter did not run, so by default it is not short.
    """

    distance_limit: float = SHORT_TRIP_MILES
    amount_limit: float = 5
    zero_is_short: bool = False

    def points(self) -> Column:
        """Compute the score (0 to 3) of a complete trip from its input columns."""
        conditions = [
            self._is_short(F.col("trip_distance")),
            self._is_shared(F.col("passenger_count")),
            self._pays(F.col("total_amount")),
        ]
        return reduce(add, [condition.cast("int") for condition in conditions])

    def score_lists(
        self, distances: Column, passenger_counts: Column, amounts: Column
    ) -> Column:
        """Sum the points over three arrays. Null arrays and null or NaN elements score zero."""
        matches = [
            F.filter(distances, self._is_short),
            F.filter(passenger_counts, self._is_shared),
            F.filter(amounts, self._pays),
        ]
        return reduce(
            add,
            [F.coalesce(F.array_size(arr), F.lit(0)).cast("long") for arr in matches],
        )

    def _is_short(self, distance: Column) -> Column:
        is_below_limit = distance < self.distance_limit
        return (
            is_below_limit if self.zero_is_short else is_below_limit & (distance != 0)
        )

    def _is_shared(self, passenger_count: Column) -> Column:
        return (passenger_count >= 2) & ~F.isnan(passenger_count)

    def _pays(self, amount: Column) -> Column:
        return (amount > self.amount_limit) & ~F.isnan(amount)


DEFAULT_USAGE_RULE = UsageRule()


def required_field_checks() -> dict[str, Column]:
    """Return a validity predicate for each field required to score a trip."""
    return {
        "vendorid": F.col("vendorid").isNotNull(),
        "tpep_pickup_datetime": F.col("tpep_pickup_datetime").isNotNull(),
        "passenger_count": F.col("passenger_count").isNotNull(),
        "trip_distance": is_finite(F.col("trip_distance")),
        "pulocationid": F.col("pulocationid").isNotNull(),
        "total_amount": is_finite(F.col("total_amount")),
    }


def is_complete() -> Column:
    return reduce(and_, required_field_checks().values())


def is_short_trip() -> Column:
    """Check if a trip is short enough for a light vehicle. Unlike the score, excludes refunds."""
    return (F.col("trip_distance") > 0) & (F.col("trip_distance") < SHORT_TRIP_MILES)
