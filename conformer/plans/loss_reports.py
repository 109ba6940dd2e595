"""Reports on the version history of transactions: monthly movements, loss events and claim frequency.

All of them reduce the history to cells first (months, loss days, years), whose number is bound by the calendar
however many claims a contract has; only those cells are put in order or joined.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from conformer.functions.mapping import business_date, utc_timestamp
from conformer.functions.timeutil import utc_day
from conformer.operators.joins import lookup_join

_TOTAL = "decimal(26,5)"


def _total(values: Column) -> Column:
    """Exact sum; 0 where there is nothing to add."""
    return F.coalesce(F.sum(values), F.lit(0)).cast(_TOTAL)


def monthly_movements(history: DataFrame) -> DataFrame:
    """How the value of all claims of each direction moved from month to month.

    A version that is valid from a midnight on is booked in the month of the day which that midnight ends.  Columns:
    MONTH (its first day), TRANSACTION_DIRECTION, OPENING, NEW_CLAIMS, NEW_VALUE, CORRECTIONS, INCREASES, DECREASES
    (0 or less) and CLOSING.  Each direction has a row for every month between the first and the last
    booking of any.  Missing values count as 0.
    """
    month = F.trunc(F.date_from_unix_date((utc_day("VALID_FROM") - 1).cast("int")), "month")
    value = F.coalesce("CONFORMED_VALUE", F.lit(0))
    before = F.coalesce(F.lag(value).over(Window.partitionBy("NSE_ID").orderBy("VERSION")), F.lit(0))
    booked = history.select(month.alias("MONTH"), "TRANSACTION_DIRECTION", (F.col("VERSION") == 1).alias("new"), (value - before).alias("change"))
    new, change = F.col("new"), F.col("change")
    cells = booked.groupBy("MONTH", "TRANSACTION_DIRECTION").agg(
        F.count_if(new).alias("NEW_CLAIMS"), _total(F.when(new, change)).alias("NEW_VALUE"), F.count_if(~new).alias("CORRECTIONS"),
        _total(F.when(~new & (change > 0), change)).alias("INCREASES"), _total(F.when(~new & (change < 0), change)).alias("DECREASES"))
    first, last = history.agg(F.min(month), F.max(month)).first()
    months = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH"))
    calendar = cells.select("TRANSACTION_DIRECTION").distinct().select("TRANSACTION_DIRECTION", F.explode(months).alias("MONTH"))
    counted = ["NEW_CLAIMS", "NEW_VALUE", "CORRECTIONS", "INCREASES", "DECREASES"]
    filled = calendar.join(cells, ["MONTH", "TRANSACTION_DIRECTION"], "left").withColumns(
        {c: F.coalesce(c, F.lit(0)).cast(cells.schema[c].dataType) for c in counted})
    moved = F.col("NEW_VALUE") + F.col("INCREASES") + F.col("DECREASES")
    closing = F.sum(moved).over(Window.partitionBy("TRANSACTION_DIRECTION").orderBy("MONTH"))
    return filled.withColumn("closing", closing).select(
        "MONTH", "TRANSACTION_DIRECTION", (F.col("closing") - moved).cast(_TOTAL).alias("OPENING"), *counted, F.col("closing").cast(_TOTAL).alias("CLOSING"))


def _current_losses(history: DataFrame) -> DataFrame:
    """Claims and value of the current transactions of each contract and loss day."""
    current = history.where(F.col("VALID_TO").isNull() & F.col("BUSINESS_DATE").isNotNull())
    return current.groupBy("CONTRACT_SOURCE_SYSTEM_ID", "BUSINESS_DATE").agg(F.count("*").alias("CLAIMS"), _total(F.col("CONFORMED_VALUE")).alias("INCURRED"))


def loss_events(history: DataFrame, days: int = 3) -> DataFrame:
    """Losses of each contract gathered into events of at most ``days`` days, as reinsurance settles them.

    The earliest loss that is in no event yet opens one, which takes all losses of that day and the following
    ``days`` - 1.  Columns: CONTRACT_SOURCE_SYSTEM_ID, EVENT_NO (from 1 in time order), FIRST_LOSS, LAST_LOSS, CLAIMS, INCURRED.
    """
    losses, contract = _current_losses(history), "CONTRACT_SOURCE_SYSTEM_ID"

    def opened(found: Column, day: Column) -> Column:
        covered = day < F.date_add(F.try_element_at(found, F.lit(-1)), days)
        return F.when(F.coalesce(covered, F.lit(False)), found).otherwise(F.concat(found, F.array(day)))

    # One entry for each loss day, so the lists are as long as the calendar at most.
    by_contract = losses.groupBy(contract).agg(F.sort_array(F.collect_list(F.struct("BUSINESS_DATE", "CLAIMS", "INCURRED"))).alias("lost"))
    opens = F.aggregate(F.col("lost.BUSINESS_DATE"), F.array().cast("array<date>"), opened)
    by_day = by_contract.select(contract, "lost", opens.alias("opens")).select(contract, "opens", F.inline("lost"))
    # A loss belongs to the event that opened last by its day.
    event = F.size(F.filter("opens", lambda day: day <= F.col("BUSINESS_DATE")))
    return by_day.groupBy(contract, event.alias("EVENT_NO")).agg(
        F.min("BUSINESS_DATE").alias("FIRST_LOSS"), F.max("BUSINESS_DATE").alias("LAST_LOSS"), F.sum("CLAIMS").alias("CLAIMS"), _total(F.col("INCURRED")).alias("INCURRED"))


def insured_periods(contracts: DataFrame, until: date) -> DataFrame:
    """(CONTRACT_ID, CONTRACT_TYPE, FIRST_DAY, LAST_DAY) of each contract id in its latest version, up to ``until``.

    Contracts without a readable period, or with none of it by then, are left out.
    """
    stated = ["ARRIVED_AT", "FEED_FILE", "CONTRACT_TYPE", "INSURED_PERIOD_FROM", "INSURED_PERIOD_TO"]
    latest = contracts.where("CONTRACT_ID IS NOT NULL").groupBy("CONTRACT_ID").agg(
        F.max(F.struct(utc_timestamp("CREATION_DATE").alias("created"), *stated)).alias("terms"))
    kind = F.translate(F.trim("terms.CONTRACT_TYPE"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return latest.select(
        "CONTRACT_ID", F.when(kind != "", kind).otherwise("unknown").alias("CONTRACT_TYPE"), business_date("terms.INSURED_PERIOD_FROM").alias("FIRST_DAY"),
        F.when(business_date("terms.INSURED_PERIOD_TO").isNotNull(), F.least(business_date("terms.INSURED_PERIOD_TO"), F.lit(until))).alias("LAST_DAY"),
    ).where("FIRST_DAY <= LAST_DAY")


def claim_frequency(history: DataFrame, contracts: DataFrame, until: date) -> DataFrame:
    """Claims in relation to the days insured, for each year and contract type.

    Columns: YEAR, CONTRACT_TYPE, INSURED_DAYS (of all contracts up to ``until``), CLAIMS and INCURRED of losses on an insured
    day of their contract, and FREQUENCY, the claims for each insured year of 365 days.
    """
    periods = insured_periods(contracts, until)
    years = periods.select("*", F.explode(F.sequence(F.year("FIRST_DAY"), F.year("LAST_DAY"))).alias("YEAR"))
    start, end = (F.make_date("YEAR", F.lit(m), F.lit(d)) for m, d in ((1, 1), (12, 31)))
    insured = F.datediff(F.least("LAST_DAY", end), F.greatest("FIRST_DAY", start)) + 1
    exposure = years.groupBy("YEAR", "CONTRACT_TYPE").agg(F.sum(insured).alias("INSURED_DAYS"))
    losses = lookup_join(_current_losses(history), periods, [("CONTRACT_SOURCE_SYSTEM_ID", "CONTRACT_ID")], ["CONTRACT_TYPE", "FIRST_DAY", "LAST_DAY"], "inner")
    hit = losses.where(F.col("BUSINESS_DATE").between(F.col("FIRST_DAY"), F.col("LAST_DAY"))).groupBy(F.year("BUSINESS_DATE").alias("YEAR"), "CONTRACT_TYPE").agg(
        F.sum("CLAIMS").alias("CLAIMS"), _total(F.col("INCURRED")).alias("INCURRED"))
    claims = F.coalesce("CLAIMS", F.lit(0)).cast("long")
    return exposure.join(hit, ["YEAR", "CONTRACT_TYPE"], "left").select(
        "YEAR", "CONTRACT_TYPE", "INSURED_DAYS", claims.alias("CLAIMS"), F.coalesce("INCURRED", F.lit(0)).cast(_TOTAL).alias("INCURRED"),
        ((claims * 365).cast("double") / F.col("INSURED_DAYS").cast("double")).alias("FREQUENCY"))
