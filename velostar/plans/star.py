"""The full build of every silver and gold model from one set of raw tables.

All models are lazy DataFrames; nothing runs until a job writes or collects
one.  Reports read the gold tables through ``rides`` and
``completed_payments``, the distinct rows of the two facts.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostar.operators.relational import fits_broadcast
from velostar.plans import marts, staging
from velostar.sources.raw import RawTables

COMPLETED = "COMPLETED"


class StarSchema:
    def __init__(self, raw: RawTables, scale: int = 2):
        self.raw = raw
        self.scale = scale
        self._fits: dict[str, bool] = {}

    def fits(self, table: str) -> bool:
        """Whether raw ``table`` is small enough to broadcast; lookups derived
        from it are never larger.  Counted once per schema."""
        if table not in self._fits:
            self._fits[table] = fits_broadcast(self.raw.table(table))
        return self._fits[table]

    # silver
    @cached_property
    def stg_bikes(self) -> DataFrame:
        return staging.stg_bikes(self.raw.bikes, self.scale)

    @cached_property
    def stg_dates(self) -> DataFrame:
        return staging.stg_dates(self.raw.dates)

    @cached_property
    def stg_weather(self) -> DataFrame:
        return staging.stg_weather(self.raw.weather)

    @cached_property
    def stg_zones(self) -> DataFrame:
        return staging.stg_zones(self.raw.stations)

    @cached_property
    def stg_stations(self) -> DataFrame:
        return staging.stg_stations(self.raw.stations, self.stg_zones, self.fits("stations"))

    @cached_property
    def stg_promotions(self) -> DataFrame:
        return staging.stg_promotions(self.raw.rides)

    @cached_property
    def stg_memberships(self) -> DataFrame:
        return staging.stg_memberships(self.raw.memberships, self.scale)

    @cached_property
    def stg_users(self) -> DataFrame:
        return staging.stg_users(self.raw.users)

    @cached_property
    def stg_rides(self) -> DataFrame:
        return staging.stg_rides(self.raw.rides, self.scale)

    @cached_property
    def stg_payments(self) -> DataFrame:
        return staging.stg_payments(self.raw.payments, self.raw.rides, self.scale)

    # gold
    @cached_property
    def dim_bike(self) -> DataFrame:
        return marts.dim_bike(self.stg_bikes)

    @cached_property
    def dim_date(self) -> DataFrame:
        return marts.dim_date(self.stg_dates)

    @cached_property
    def dim_weather(self) -> DataFrame:
        return marts.dim_weather(self.stg_weather)

    @cached_property
    def dim_promotion(self) -> DataFrame:
        return marts.dim_promotion(self.stg_promotions)

    @cached_property
    def dim_station(self) -> DataFrame:
        return marts.dim_station(self.stg_stations, self.stg_zones, self.fits("stations"))

    @cached_property
    def fct_rides(self) -> DataFrame:
        return marts.fct_rides(self.stg_rides)

    @cached_property
    def fct_payments(self) -> DataFrame:
        return marts.fct_payments(self.stg_payments)

    # what reports read
    @cached_property
    def rides(self) -> DataFrame:
        """Distinct rows of the ride fact, dealt out by ride so that later joins and
        groups on the ride need no further shuffle."""
        return self.fct_rides.repartition("ride_id").distinct()

    @cached_property
    def payments(self) -> DataFrame:
        """Distinct rows of the payment fact, every status."""
        return self.fct_payments.distinct()

    @cached_property
    def completed_payments(self) -> DataFrame:
        """Distinct rows of the payment fact whose status is COMPLETED."""
        return self.fct_payments.where(F.col("payment_status") == COMPLETED).distinct()
