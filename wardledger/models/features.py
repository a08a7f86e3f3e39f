"""Build a point-in-time feature table in which no row leaks data from after its booking."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    isnotnull,
    isnull,
    least,
    lit,
    stack,
    unix_date,
    when,
    zeroifnull,
)
from pyspark.sql.types import DecimalType

from wardledger.functions.dates import visit_day
from wardledger.functions.visits import is_completed, is_no_show
from wardledger.operators.joins import lookup_join
from wardledger.operators.skew import find_hot_keys, get_shuffle_partitions
from wardledger.operators.stacking import union_by_name
from wardledger.schemas import DATE, INT, LONG, TOTAL, layout
from wardledger.sources.tables import Location, read_tables
from wardledger.sources.versioned import VersionedTable
from wardledger.sources.workspace import materialize, new_output_path

VISIT_FEATURES_SCHEMA = layout(
    appointment_id=LONG,
    patient_id=LONG,
    cutoff_date=DATE,
    visits_365d=LONG,
    no_shows_365d=LONG,
    bills_365d=LONG,
    billed_365d=TOTAL,
    days_since_visit=INT,
)

_LOOKBACK_DAYS = 365

# Event types in a patient's history.
_BOOKING, _VISIT, _NO_SHOW, _BILL = range(4)


def build_visit_features(appointments: DataFrame, billing: DataFrame) -> DataFrame:
    """Compute the features in ``VISIT_FEATURES_SCHEMA`` for each appointment.

    A single window covers each patient's bookings, visits and bills, needing one shuffle and no
    join. That would send every row of a hot key, such as the walk-in account, to one task. Hot keys
    are therefore pre-aggregated to at most one row per day, and their bookings are joined to the
    daily features.
    """
    cutoff = least("booked_on", visit_day())
    events = _build_events(appointments, billing, cutoff)
    measures = {
        "visits_365d": (col("kind") == _VISIT).cast(INT),
        "no_shows_365d": (col("kind") == _NO_SHOW).cast(INT),
        "bills_365d": (col("kind") == _BILL).cast(INT),
        "billed_365d": col("amount_charged"),
    }
    # The hot key threshold is 1/8 of an average partition, so no remaining key skews a task's sort.
    patient_ids = union_by_name(
        table.select("patient_id") for table in (appointments, billing)
    )
    hot_keys = find_hot_keys(
        patient_ids, ["patient_id"], tasks=4 * get_shuffle_partitions(patient_ids)
    )
    is_hot_key = hot_keys.contains_row() if hot_keys else lit(False)

    # Add the measure columns after the shuffle to keep the shuffled rows narrow.
    non_hot_events = (
        events.filter(~is_hot_key).repartition("patient_id").withColumns(measures)
    )
    windowed_features = _with_rolling_features(non_hot_events, measures).filter(
        col("kind") == _BOOKING
    )

    hot_daily_totals = (
        events.filter(is_hot_key)
        .groupBy("patient_id", "day")
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
    )
    bookings = appointments.select("appointment_id", "patient_id", cutoff.alias("day"))
    joined_features = lookup_join(
        bookings.filter(is_hot_key | isnull("patient_id") | isnull("day")),
        materialize(_with_rolling_features(hot_daily_totals, measures)),
        ["patient_id", "day"],
        row_id="appointment_id",
    )
    return union_by_name(
        features.withColumnRenamed("day", "cutoff_date").to(VISIT_FEATURES_SCHEMA)
        for features in (windowed_features, joined_features)
    )


def visit_feature_table(
    spark: SparkSession, source: Location, *, output: str | None = None
) -> DataFrame:
    """Write and return the patient's pre-booking visit and billing features for each appointment.

    The cutoff is the earlier of the booking and visit dates. Only days before it are used: the last
    365 for the counts and the sum, and the full history for days since the last completed visit.
    All five features are null if the patient id or cutoff is null. Each run overwrites the table.
    """
    table_path = f"{output or new_output_path(spark, 'features')}/visit-features"
    table = VersionedTable(spark, table_path, VISIT_FEATURES_SCHEMA)
    table.replace(
        build_visit_features(*read_tables(spark, source, "appointments", "billing"))
    )
    return table.read()


def _build_events(
    appointments: DataFrame, billing: DataFrame, cutoff: Column
) -> DataFrame:
    """Union booking, visit, no-show and bill events, dropping those with a null patient or date.

    Bookings are dated by their cutoff. ``kind`` holds the event type. It is null for a bill without
    an id, which contributes to the billed amount but not to the bill count.
    """
    booking = lit(_BOOKING), cutoff, col("appointment_id")
    outcome = (
        when(is_completed(), _VISIT).when(is_no_show(), _NO_SHOW),
        visit_day(),
        lit(None),
    )
    stacked_events = stack(lit(2), *booking, *outcome).alias(
        "kind", "day", "appointment_id"
    )
    visits = appointments.select("patient_id", stacked_events).filter(isnotnull("kind"))
    bills = billing.select(
        "patient_id",
        when(isnotnull("bill_id"), _BILL).alias("kind"),
        col("bill_date").alias("day"),
        "amount_charged",
    )
    return union_by_name([visits, bills], any_columns=True).dropna(
        subset=["patient_id", "day"]
    )


def _with_rolling_features(df: DataFrame, sum_columns: Iterable[str]) -> DataFrame:
    """Replace ``sum_columns`` with their sums over the prior 365 days and add ``days_since_visit``.

    Each rolling sum is the difference of two running sums, because Spark would re-aggregate a
    sliding frame for each day.
    """
    patient_window = Window.partitionBy("patient_id").orderBy(unix_date("day"))
    history_window = patient_window.rangeBetween(Window.unboundedPreceding, -1)
    expired_window = patient_window.rangeBetween(
        Window.unboundedPreceding, -_LOOKBACK_DAYS - 1
    )
    # Reserve one digit of precision, or Spark would round when subtracting high-scale decimals.
    amount_type = DecimalType(37, df.schema["billed_365d"].dataType.scale)

    def running_sum(name: str, window: WindowSpec) -> Column:
        return zeroifnull(F.sum(name).over(window)).cast(
            amount_type if name == "billed_365d" else LONG
        )

    rolling_sums = {
        name: running_sum(name, history_window) - running_sum(name, expired_window)
        for name in sum_columns
    }
    last_visit = F.max(when(col("visits_365d") > 0, col("day"))).over(history_window)
    return df.withColumns(
        {**rolling_sums, "days_since_visit": datediff("day", last_visit)}
    )
