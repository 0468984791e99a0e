"""Typed access to the input tables under one root folder."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cardledger.operators import ingest
from cardledger.operators.calendar import CalendarSpan, validate_calendar
from cardledger.operators.cleaning import clean_by_rules
from cardledger.operators.delay import delay_by_sequence
from cardledger.operators.rules import Rule, collect_rules
from cardledger.sources.feed import read_input

# The as-of date the reporting job's panel is run for.
REPORT_DATE = dt.date(2024, 8, 22)


@dataclass
class Inputs:
    """The input tables of one root folder, with the derived sets most jobs share."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return read_input(self.spark, self.root, name)

    @property
    def raw(self) -> DataFrame:
        return self.table("card_txns")

    @property
    def calendar(self) -> DataFrame:
        return self.table("work_calendar").select("day", "is_nonworking")

    @cached_property
    def span(self) -> CalendarSpan:
        return validate_calendar(self.calendar)

    @cached_property
    def rules(self) -> list[Rule]:
        return collect_rules(self.table("clean_rules"))

    @property
    def report_dates(self) -> DataFrame:
        return self.table("report_dates")

    @property
    def ledger(self) -> DataFrame:
        return self.table("ledger_snapshot")

    def current(self, *columns: str) -> DataFrame:
        """Current transactions, as by `ingest.current_transactions`."""
        return ingest.current_transactions(self.raw, *columns)

    def silver(self) -> DataFrame:
        """Current transactions with cleaned descriptions (silver columns)."""
        cleaned = clean_by_rules(self.current(), self.rules)
        return cleaned.select("txn_id", "txn_date", "post_date", "txn_amt", "desc_cleaned", "cust_key")

    def delayed(self) -> DataFrame:
        """Silver plus the default (working-day sequence) delay."""
        return delay_by_sequence(self.silver(), self.calendar, self.span)
