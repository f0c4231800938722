"""The three related clean tables that every metric works on."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Portfolio:
    """Clean customers own loans, loans receive repayments.

    The fields are lazy DataFrames; building a Portfolio runs nothing.
    """

    customers: DataFrame
    loans: DataFrame
    repayments: DataFrame

    def persist(self) -> "Portfolio":
        """Keep the three tables cached for repeated filtered queries."""
        return Portfolio(self.customers.persist(), self.loans.persist(), self.repayments.persist())
