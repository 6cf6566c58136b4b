"""ISIN lineage and trading gap detection for securities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lead, struct, unix_date

from dailybars.functions.bars import is_valid_bar
from dailybars.operators.calendars import build_trading_calendar
from dailybars.operators.components import find_component_roots
from dailybars.operators.daily import traded_days
from dailybars.operators.frames import join_skewed
from dailybars.schema import SECURITY_DAY_KEYS
from dailybars.scratch import materialize


def security_lineage(bars: DataFrame) -> DataFrame:
    """Map each ISIN to the ``current_isin`` of its connected component.

    ISINs are connected when they share an order book (``security_id``). The current ISIN is the
    most recently traded one; ties resolve to the smallest. Each ISIN is linked only to its order
    book's smallest ISIN, so a book with many ISINs yields a star graph instead of all pairs.
    """
    date_range_aggs = [
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    ]
    trade_date = col("trade_date").try_cast("date")
    valid_bars = bars.filter(is_valid_bar()).withColumns(
        {"first_day": trade_date, "last_day": trade_date}
    )
    listings = materialize(
        valid_bars.groupBy("isin", "security_id").agg(*date_range_aggs)
    )

    listings_with_id = listings.filter(col("security_id").isNotNull())
    hubs = listings_with_id.groupBy("security_id").agg(F.min("isin").alias("hub"))
    edges = join_skewed(listings_with_id, hubs, ["security_id"]).select("isin", "hub")
    roots = find_component_roots(edges).withColumnRenamed("node", "isin")
    members = listings.groupBy("isin").agg(*date_range_aggs).join(roots, "isin", "left")
    members = members.withColumn("root", coalesce("root", "isin"))

    latest = F.min(struct(-unix_date("last_day"), "isin"))
    lineages = members.groupBy("root").agg(
        latest["isin"].alias("current_isin"), count("*").alias("lineage_size")
    )
    return join_skewed(members, lineages, ["root"]).select(
        "isin",
        "current_isin",
        "lineage_size",
        col("first_day").cast("string").alias("first_date"),
        col("last_day").cast("string").alias("last_date"),
    )


def find_trading_gaps(bars: DataFrame) -> DataFrame:
    """Find runs of consecutive market days on which a previously traded security did not trade.

    Gaps are detected from jumps in the market day number between a security's traded days, so no
    rows are generated for days without trades. ``resumed_on`` is null for a gap that is still open.
    """
    security_days = materialize(
        bars.filter(is_valid_bar()).select(*SECURITY_DAY_KEYS).distinct()
    )
    next_traded_day = lead(struct("trade_date", "day_number", "day_before")).over(
        traded_days()
    )
    numbered_days = security_days.join(
        build_trading_calendar(security_days), "trade_date"
    ).withColumn("resumed", next_traded_day)
    missed_days = coalesce("resumed.day_number", "day_count") - col("day_number") - 1
    return numbered_days.filter(missed_days > 0).select(
        "isin",
        col("day_after").alias("gap_start"),
        coalesce("resumed.day_before", "last_market_day").alias("gap_end"),
        missed_days.alias("missed_days"),
        col("trade_date").alias("last_traded"),
        col("resumed.trade_date").alias("resumed_on"),
    )
