"""Dates, experiment arms and random seed used by the predefined queries."""

from datetime import UTC, date, datetime

from feedgauge.functions.periods import Period
from feedgauge.operators.experiments.comparisons import ArmPair

RUN_DATE = date(2022, 9, 19)
RUN_TIME = datetime(2022, 9, 19, 16, 30, tzinfo=UTC)

YESTERDAY = Period.trailing(RUN_DATE, days=1)
REPORT_PERIOD = Period.trailing(RUN_DATE, days=8)
HISTORICAL_PERIOD = Period.before(RUN_DATE)

# Arrival-time cutoffs for the initial load of each incremental table.
SLICES_FIRST_LOAD = datetime(2022, 9, 16, 13, tzinfo=UTC)
USER_TABLES_FIRST_LOAD = datetime(2022, 9, 12, tzinfo=UTC)
RECEIPTS_FIRST_LOAD = datetime(2022, 9, 16, tzinfo=UTC)

# The ranking experiment and its one-week pre-treatment period.
PRE_PERIOD = Period.days(date(2022, 8, 27), date(2022, 9, 2))
TEST_PERIOD = Period.days(date(2022, 9, 3), date(2022, 9, 9))
PERIODS = {"pre": PRE_PERIOD, "test": TEST_PERIOD}
MAIN_PAIR = ArmPair(control=1, treatment=2)
PAIRS = (MAIN_PAIR, ArmPair(control=0, treatment=3))
PAIRED_ARMS = (0, 1, 2, 3)
AA_TEST_PAIR = ArmPair(control=2, treatment=3)

# Models are trained on data up to these cutoffs and can be evaluated on later days.
UPLIFT_TRAINING_PERIOD = Period.days(date(2022, 9, 3), date(2022, 9, 7))
PREDICTION_CUTOFF = date(2022, 9, 12)

SEED = 42
DASHBOARD_LINK = "https://dashboards.example.com/app-health"
