from dailybars.operators.securities import security_lineage, find_trading_gaps
from tests.compare import rows
from tests.made_up import bar, weekdays


def test_lineage_links_isins_by_shared_non_null_security_id(frame):
    listings = [
        ("D", 1),
        ("B", 1),
        ("B", 2),
        ("A", 2),
        ("A", 3),
        ("C", 3),
        ("D", None),
        ("E", None),
    ]
    days = {"A": "2022-01-05", "C": "2022-01-06", "D": "2022-01-06"}
    bars = frame(
        bar(days.get(isin, "2022-01-04"), isin=isin, security_id=sec_id)
        for isin, sec_id in listings
    )
    lineages = rows(security_lineage(bars), "isin", "current_isin", "lineage_size")
    assert lineages == [*((isin, "C", 4) for isin in "ABCD"), ("E", "E", 1)]


def test_weekend_does_not_extend_or_split_trading_gap(frame):
    days = weekdays(8)
    bars = frame(
        [*map(bar, days), bar(days[3], isin="RARE"), bar(days[6], isin="RARE")]
    )
    assert rows(find_trading_gaps(bars)) == [
        ("RARE", "2022-01-07", "2022-01-10", 2, "2022-01-06", "2022-01-11"),
        ("RARE", "2022-01-12", "2022-01-12", 1, "2022-01-11", None),
    ]
