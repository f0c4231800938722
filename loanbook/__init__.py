"""loanbook: loan-portfolio cleaning and credit-risk analytics on Apache Spark.

Raw customer, loan and repayment extracts are cleaned by ordered, audited rules
and turned into delinquency, recovery and collection metrics, all as lazy
DataFrame plans that Spark optimises and runs across a cluster.
"""

from loanbook.portfolio import Portfolio

__all__ = ["Portfolio"]
__version__ = "0.1.0"
