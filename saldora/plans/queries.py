"""Predefined workflows over a directory of Parquet tables, each run in a temporary warehouse."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldora.ingest.queries import read_archived_deliveries
from saldora.marts.dimensions import accounts_on
from saldora.marts.jobs import load_opening_balances
from saldora.model.defaults import MONTH, OPENING_DATE, QUARTER, REPORT_DATE
from saldora.model.periods import ONE_DAY, Period
from saldora.model.tables import BALANCES, FORM101, FORM101_COPY
from saldora.sources.ledger import Ledger
from saldora.sources.scratch import create_scratch_folder
from saldora.sources.warehouse import Warehouse
