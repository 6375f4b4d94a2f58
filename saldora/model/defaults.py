"""Default dates for the predefined queries."""

from datetime import date

from saldora.model.periods import Period

OPENING_DATE = date(2017, 12, 31)
BUSINESS_DAY = date(2018, 1, 15)
MONTH = Period(date(2018, 1, 1), date(2018, 1, 31))
QUARTER = Period(date(2018, 1, 1), date(2018, 3, 31))
REPORT_DATE = date(2018, 2, 1)
REPORT_DATES = (date(2018, 2, 1), date(2018, 2, 15), date(2018, 3, 1), date(2018, 4, 1))
LEARNING_PERIOD = Period(date(2017, 12, 1), date(2018, 2, 28))
FORECAST_PERIOD = Period(date(2018, 3, 1), date(2018, 3, 31))
