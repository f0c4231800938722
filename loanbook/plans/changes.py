"""What differs between two versions of the clean tables, so that copies elsewhere can be brought up to date."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.operators import rules as R
from loanbook.plans import cleaning as C
from loanbook.sources.tables import write_table

KEYS = {"customers": "customer_id", "loans": "loan_id", "repayments": "transaction_id"}


def record_changes(earlier: DataFrame, later: DataFrame, key: str) -> DataFrame:
    """(record_key, change, changed_columns, later) per record that differs; `later` is its later version, null if removed.

    Keys are unique in both tables. Text is compared exactly, and two nulls are equal.
    """
    columns = sorted(set(later.columns) - {key})
    both = (earlier.select(key, F.struct(*earlier.columns).alias("earlier"))
            .join(later.select(key, F.struct(*later.columns).alias("later")), key, "full_outer"))
    differs = lambda c: ~F.col(f"earlier.{c}").eqNullSafe(F.col(f"later.{c}"))
    change = (F.when(F.col("earlier").isNull(), "added").when(F.col("later").isNull(), "removed")
              .when(reduce(lambda a, b: a | b, map(differs, columns)), "changed"))
    names = F.array_compact(F.array(*(F.when(differs(c), F.lit(c)) for c in columns)))
    return (both.withColumn("change", change).filter("change is not null")
            .select(F.col(key).alias("record_key"), "change",
                    F.when(F.col("change") == "changed", names).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
                    "later"))


def first_copies(known: DataFrame, newer: DataFrame, key: str) -> DataFrame:
    """The rows that keep_first chooses among `known` alone (in_first) or among both tables together (in_second).

    A row chosen both times comes once. Each table is reduced to one row per
    key first, and the two then meet where they are, without another shuffle.
    """
    one = lambda df, name: R.keep_first(df, key).select(key, F.struct(*df.columns).alias(name))
    stays = F.coalesce(F.col(f"known.{R.ORDER_COL}") <= F.col(f"newer.{R.ORDER_COL}"), F.col("known").isNotNull())
    entry = lambda row, first, second: F.struct(F.col(row).alias("row"), first.alias("in_first"), second.alias("in_second"))
    chosen = F.array_compact(F.array(
        F.when(F.col("known").isNotNull(), entry("known", F.lit(True), stays)),
        F.when(~stays, entry("newer", F.lit(False), F.lit(True)))))
    return (one(known, "known").join(one(newer, "newer"), key, "full_outer")
            .select(F.inline(chosen)).select("row.*", "in_first", "in_second"))


def payments_of_one_run(known: DataFrame, newer: DataFrame, first_loans: DataFrame, second_loans: DataFrame,
                        folder: str) -> tuple[DataFrame, DataFrame]:
    """Clean payments of a run over `known` and of one that also has `newer`, without the rows that both runs keep.

    Cleaning a payment depends on nothing but its raw row and whether its loan
    is a clean one, so a row that both runs keep cannot differ. The few other
    rows are stored in `folder`. When and in which order they arrived is no
    part of a clean payment, so that is not carried along.
    """
    mark = lambda loans, name: loans.select("loan_id", F.lit(True).alias(name))
    loans = mark(first_loans, "_first").join(mark(second_loans, "_second"), "loan_id", "full_outer")
    kept = lambda run: F.col(f"in{run}") & F.coalesce(F.col(run), F.lit(False))
    rows = write_table(first_copies(known.drop("landed_at"), newer.drop("landed_at"), "transaction_id")
                       .drop(R.ORDER_COL).join(loans, "loan_id")
                       .withColumn("in_first", kept("_first")).withColumn("in_second", kept("_second"))
                       .filter("in_first <> in_second").drop("_first", "_second"), folder)
    rows = rows.withColumns({"landed_at": F.lit(None).cast("timestamp"), R.ORDER_COL: F.lit(None).cast("bigint")})
    clean = lambda run, keys: C.clean_repayments_from(C.flag_repayments(rows.filter(run), keys.select("loan_id")))
    return clean("in_first", first_loans), clean("in_second", second_loans)


def publish_changes(earlier: dict[str, DataFrame], later: dict[str, DataFrame], folder: str) -> DataFrame:
    """One row per record that differs in any table.

    Writes the later version of all added and changed records to
    `folder`/<table>, ready to be merged into a copy by key.
    """
    found = []
    for table, key in KEYS.items():
        changes = write_table(record_changes(earlier[table], later[table], key), f"{folder}/changes/{table}")
        write_table(changes.filter("change <> 'removed'").select("later.*"), f"{folder}/{table}")
        found.append(changes.select(F.lit(table).alias("table"), "record_key", "change", "changed_columns"))
    return reduce(DataFrame.unionByName, found)
