"""Scalar column expressions.

Every function here returns a ``pyspark.sql.Column`` built from Spark's
built-in functions, so it runs inside whole-stage code generation and never
leaves the JVM.  Parsing uses the ``try_`` family: malformed text becomes
NULL instead of failing the job under ANSI mode.  Date arithmetic that must
be in UTC works on epoch microseconds, so results never depend on the
session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Utility 1 per-technology capacity columns (MW) and the JSON keys they are
# published under, in publication order.
TECHNOLOGY_COLUMNS: list[tuple[str, str]] = [
    ("SolarPV", "solar_pv_mw"),
    ("EnergyStorageSystem", "energy_storage_mw"),
    ("Wind", "wind_mw"),
    ("MicroTurbine", "micro_turbine_mw"),
    ("SynchronousGenerator", "synchronous_gen_mw"),
    ("InductionGenerator", "induction_gen_mw"),
    ("FarmWaste", "farm_waste_mw"),
    ("FuelCell", "fuel_cell_mw"),
    ("CombinedHeatandPower", "chp_mw"),
    ("GasTurbine", "gas_turbine_mw"),
    ("Hydro", "hydro_mw"),
    ("InternalCombustionEngine", "ice_mw"),
    ("SteamTurbine", "steam_turbine_mw"),
    ("Other", "other_mw"),
]

# Technology aliases: upper-cased project type -> standard technology name.
TECHNOLOGY_ALIASES: dict[str, str] = {
    "SOLAR": "Solar",
    "PV": "Solar",
    "WIND": "Wind",
    "BATTERY": "Battery",
    "BESS": "Battery",
}

# Planned-project statuses that count as being in the delivery pipeline.
PIPELINE_STATUSES: tuple[str, ...] = ("APPROVED", "IN_PROGRESS")

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing spaces only; tabs and case are kept."""
    return F.trim(_col(c))


def blank_text(c: Column | str) -> Column:
    """True when the text is NULL, empty or only spaces."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == F.lit(""))


def non_blank(c: Column | str) -> Column:
    """True when the text is non-NULL and has something besides spaces."""
    c = _col(c)
    return c.isNotNull() & (F.trim(c) != F.lit(""))


def is_valid_number(c: Column | str) -> Column:
    """True for a non-NULL, non-NaN double."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c)


def positive_rating(c: Column | str) -> Column:
    """True for a rating that is non-NULL, not NaN and strictly positive."""
    c = _col(c)
    return is_valid_number(c) & (c > F.lit(0.0))


def sum_null_as_zero(*cols: Column | str) -> Column:
    """Add columns treating NULL as 0; all NULL gives 0.0."""
    total = F.lit(0.0)
    for c in cols:
        total = total + F.coalesce(_col(c).cast("double"), F.lit(0.0))
    return total


def pack_technology_json(mapping: list[tuple[str, str]] | None = None) -> Column:
    """Pack per-technology capacity columns into one JSON object text.

    NULL values are omitted, zeros kept; a row with every value NULL gives
    ``{}``.
    """
    mapping = TECHNOLOGY_COLUMNS if mapping is None else mapping
    return F.to_json(F.struct(*[F.col(src).cast("double").alias(key) for src, key in mapping]))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    days = (micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def parse_offset_stamp(c: Column | str) -> Column:
    """Parse ``yyyy/MM/dd HH:mm:ss`` followed by ``Z``, ``±HH`` or ``±HHmm``.

    Returns the instant as a timestamp.  Any other text, including a
    ``±HH:mm`` offset, ISO dates and empty text, gives NULL.
    """
    shaped = _col(c).rlike(r"^\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}(Z|[+-]\d{2}(\d{2})?)$")
    return F.when(shaped, F.try_to_timestamp(_col(c), F.lit("yyyy/MM/dd HH:mm:ssX")))


def parse_us_date(c: Column | str) -> Column:
    """Strict ``MM/dd/yyyy`` (two-digit month and day) to date, else NULL."""
    return F.try_to_date(_col(c), "MM/dd/yyyy")


def parse_us_timestamp(c: Column | str) -> Column:
    """Strict ``MM/dd/yyyy HH:mm`` read as UTC, else NULL.

    A ``Z`` is appended so the text is read as an instant in UTC and the
    result does not depend on the session time zone.  Text with seconds or
    any trailing characters does not match.
    """
    return F.try_to_timestamp(F.concat(_col(c), F.lit("Z")), F.lit("MM/dd/yyyy HH:mmX"))


def parse_iso_date(c: Column | str) -> Column:
    """Strict ``yyyy-MM-dd`` to date; invalid text gives NULL."""
    return F.try_to_date(_col(c), "yyyy-MM-dd")


def parse_iso_date_prefix(c: Column | str) -> Column:
    """Date of text that starts with a valid ``yyyy-MM-dd``.

    The date may be followed by a space or ``T`` and a time; anything else
    (other layouts, ``TBD``, leading spaces) gives NULL.
    """
    c = _col(c)
    shaped = c.rlike(r"^\d{4}-\d{2}-\d{2}([ T]\d{1,2}:\d{2}(:\d{2}([.]\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?)?$")
    return F.when(shaped, F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"))


def cast_date(c: Column | str) -> Column:
    """Timestamp or ISO text to date; anything else gives NULL."""
    return _col(c).try_cast("date")


def days_from(c: Column | str, as_of: _dt.date | str) -> Column:
    """Signed whole days from ``as_of`` to the date column."""
    return F.datediff(_col(c), F.lit(as_of).cast("date"))


def standardize_technology(c: Column | str, aliases: dict[str, str] | None = None) -> Column:
    """Map technology aliases to a standard name, ignoring case.

    The upper-cased value is compared exactly (no trimming); values that are
    not an alias are returned unchanged and NULL stays NULL.
    """
    aliases = TECHNOLOGY_ALIASES if aliases is None else aliases
    c = _col(c)
    up = F.upper(c)
    expr = None
    for alias, standard in aliases.items():
        expr = (F.when(up == F.lit(alias), F.lit(standard)) if expr is None
                else expr.when(up == F.lit(alias), F.lit(standard)))
    return c if expr is None else expr.otherwise(c)


def der_category(der_status: Column | str, project_status: Column | str,
                 pipeline_statuses: tuple[str, ...] = PIPELINE_STATUSES) -> Column:
    """``OPERATIONAL`` for installed, ``PIPELINE`` for planned projects whose
    status is exactly one of ``pipeline_statuses``, ``FUTURE`` otherwise."""
    der_status, project_status = _col(der_status), _col(project_status)
    return (F.when(der_status == F.lit("INSTALLED"), F.lit("OPERATIONAL"))
            .when((der_status == F.lit("PLANNED")) & project_status.isin(*pipeline_statuses), F.lit("PIPELINE"))
            .otherwise(F.lit("FUTURE")))


def cast_count(c: Column | str) -> Column:
    """Narrow a count to int."""
    return _col(c).cast("int")


def audit_timestamp(now: _dt.datetime | None = None) -> Column:
    """Processing-time stamp: ``now`` when given, else the query's start time."""
    return F.current_timestamp() if now is None else F.lit(now).cast("timestamp")
