"""Shared inputs and helpers for all jobs."""

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from foyer.operators.dimensions.calendar import calendar_days, dim_date
from foyer.operators.dimensions.customers import dim_customer
from foyer.operators.dimensions.movies import dim_movie
from foyer.operators.dimensions.venues import dim_venue
from foyer.operators.facts.bookings import clean_bookings, fact_bookings
from foyer.sources.inputs import read_input
from foyer.sources.scratch import create_scratch_folder
from foyer.sources.warehouse import Warehouse

# Default as-of date for recency, status and daily series.
REPORTING_DATE = date(2026, 4, 15)


@dataclass
class StarSchema:
    """The star schema as lazy DataFrames over the input tables. Spark computes only the columns that a job uses."""

    spark: SparkSession
    data_dir: str

    @cached_property
    def bookings(self) -> DataFrame:
        """The raw booking table."""
        return read_input(self.spark, self.data_dir, "bookings")

    @cached_property
    def plans(self) -> DataFrame:
        """The pass plans."""
        return read_input(self.spark, self.data_dir, "pass_plans")

    @cached_property
    def benefit_types(self) -> DataFrame:
        """The benefit type lookup table."""
        return read_input(self.spark, self.data_dir, "benefit_types")

    @cached_property
    def days(self) -> DataFrame:
        """The calendar without holiday attributes."""
        return calendar_days(self.spark)

    @cached_property
    def calendar(self) -> DataFrame:
        """The date dimension."""
        return dim_date(read_input(self.spark, self.data_dir, "holidays"))

    @cached_property
    def customers(self) -> DataFrame:
        """The customer dimension."""
        return dim_customer(self.bookings)

    @cached_property
    def movies(self) -> DataFrame:
        """The movie dimension."""
        return dim_movie(self.bookings)

    @cached_property
    def venues(self) -> DataFrame:
        """The venue dimension."""
        return dim_venue(self.bookings)

    @cached_property
    def facts(self) -> DataFrame:
        """The booking facts without dimension keys."""
        return clean_bookings(self.bookings)

    @cached_property
    def keyed_facts(self) -> DataFrame:
        """The booking facts with their dimension keys. The first access eagerly resolves the distinct ids."""
        return fact_bookings(self.bookings, self.customers, self.venues, self.days)


def open_warehouse(spark: SparkSession, warehouse_dir: str | None) -> Warehouse:
    """Open the warehouse in `warehouse_dir`, or create one on shared scratch storage if no directory is given."""
    return Warehouse(spark, warehouse_dir or create_scratch_folder(spark))


def select_columns(df: DataFrame, columns: str) -> DataFrame:
    """Select the whitespace-separated `columns` in the given order."""
    return df.selectExpr(*columns.split())
