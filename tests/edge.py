"""A hand-sized portfolio whose results can be checked by hand.

The rows are made up for the tests. The first column is _ingest_seq; an
empty field is null.
"""

import datetime as dt
import decimal

from loanbook.schemas import CUSTOMERS_RAW, LOANS_RAW, REPAYMENTS_RAW
from loanbook.sources.raw import RawTables

CUSTOMERS = """\
1,CU1,Retail,Delhi,701,2024-01-10
2,CU2,SME,Gujarat,,2024-02-11
3,CU3,SME,Delhi,950,not-a-date
4,CU4,,Gujarat,250,2024-03-12
5,CU5,Agri,Delhi,600,2024-04-13
6,CU1,Agri,Gujarat,400,2024-01-10"""

LOANS = """\
1,L1,CU1,Auto,1000,10,12,2025-01-05,0,Active
2,L2,CU1,Auto,2000,-12,,2025-01-06,30,Active
3,L3,CU2,Home,3000,9,24,2025-02-30,31,Active
4,L4,CU3,Home,4000,9,36,2025-02-01,91,Active
5,L5,CU4,Auto,500,15,6,2025-02-02,-5,Active
6,L6,CU2,Home,1500,11,18,2025-03-01,,Active
7,L7,CU3,Personal,1000,20,48,2025-03-02,200,Restructured
8,L8,CU9,Auto,,-8,60,2025-03-03,0,Active
9,L9,CU1,Auto,,10,60,2025-03-04,0,Active
10,L1,CU1,Auto,1000,10,12,2025-01-05,4,Active"""

REPAYMENTS = """\
1,T1,L1,2025-04-01,100,UPI
2,T2,L1,2025-04-30,-50,UPI
3,T3,L3,2025-06-01,300,Cash
4,T4,L4,unknown,200,NEFT
5,T5,L2,2025-06-02,,NACH
6,T6,L9,2025-06-03,70,Cash
7,T7,,2025-06-04,80,Cheque
8,T1,L1,2025-04-01,100,UPI"""

LANDED = dt.datetime(2025, 7, 1)


def _value(text, field):
    if text == "":
        return None
    name = field.dataType.typeName()
    if name == "decimal":
        return decimal.Decimal(text).quantize(decimal.Decimal("0.01"))
    if name in ("integer", "long"):
        return int(text)
    if name == "double":
        return float(text)
    return text


def _frame(spark, text, schema, order):
    rows = []
    for line in text.splitlines():
        parts = line.split(",")
        values = dict(zip(order, parts))
        row = []
        for f in schema.fields:
            if f.name == "landed_at":
                row.append(LANDED)
            else:
                row.append(_value(values[f.name], f))
        rows.append(tuple(row))
    return spark.createDataFrame(rows, schema)


def edge_raw(spark) -> RawTables:
    return RawTables(
        _frame(spark, CUSTOMERS, CUSTOMERS_RAW,
               ["_ingest_seq", "customer_id", "segment", "state", "credit_score", "onboarding_date"]),
        _frame(spark, LOANS, LOANS_RAW,
               ["_ingest_seq", "loan_id", "customer_id", "loan_type", "principal_amount", "interest_rate",
                "tenor_months", "disbursement_date", "days_past_due", "loan_status"]),
        _frame(spark, REPAYMENTS, REPAYMENTS_RAW,
               ["_ingest_seq", "transaction_id", "loan_id", "payment_date", "amount_paid", "payment_method"]),
    )
