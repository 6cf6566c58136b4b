"""Reference dates for the predefined queries over the historical dataset."""

from datetime import date, datetime

ARCHIVE_START = date(2022, 1, 3)
ARCHIVE_END = date(2022, 3, 31)
REPORT_CUTOFF = "2022-01-04"
LATEST_MONTH = "2022-03-01"

FEED_START = date(2022, 3, 30)
FIRST_REPORT_DATE = "2022-04-01"
RUN_TIME = datetime(2022, 4, 22, 19)
