"""Cleaning rules, each usable on any table.

Every rule is a lazy transform. Rules that the audit counts also add a boolean
flag column so that one aggregate over the flags yields all the counts without
an action per rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.dates import strict_date

ORDER_COL = "_ingest_seq"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def keep_first(df: DataFrame, key: str | Sequence[str], order: str = ORDER_COL) -> DataFrame:
    """One row per key: the row received first (lowest `order`), even when later copies differ.

    Planned as row_number() = 1, which Spark runs with a partial group limit
    before the shuffle: each map task keeps only its earliest row per key, so a
    key that holds a large share of the rows never reaches one task whole.
    Copies tied on `order` are whole-row copies, so whichever survives is the same.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(order).asc())
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def median_of(df: DataFrame, c: str) -> Column:
    """The exact median of a column's non-null values as a scalar subquery.

    Even counts take the mean of the two middle values; no values gives null.
    The aggregate is computed once and the single value is broadcast; when the
    imputed column is not used downstream Catalyst prunes the subquery away.
    """
    return df.select(F.median(F.col(c).cast("double"))).scalar()


def impute(c, value: Column) -> Column:
    """Fill nulls of a column with a value (a median subquery)."""
    return F.coalesce(_col(c), value)


def clip(c, lo, hi) -> Column:
    """Clamp into [lo, hi]; null stays null (never greatest/least, which turn null into a bound)."""
    c = _col(c)
    return F.when(c < lo, F.lit(lo)).when(c > hi, F.lit(hi)).otherwise(c)


def outside(c, lo, hi) -> Column:
    """True when strictly outside [lo, hi]; false for null."""
    c = _col(c)
    return F.coalesce((c < lo) | (c > hi), F.lit(False))


def floor_at_zero(c) -> Column:
    """Raise negatives to 0; null stays null."""
    c = _col(c)
    return F.when(c < 0, F.lit(0)).otherwise(c)


def absolute(c) -> Column:
    """Flip negatives to positive; zero and null pass through."""
    return F.abs(_col(c))


def is_negative(c) -> Column:
    return F.coalesce(_col(c) < 0, F.lit(False))


def parse_date(c) -> Column:
    """Strict yyyy-MM-dd parse; bad text becomes null and the row stays."""
    return strict_date(c)


def outside_domain(c, allowed: Sequence[str]) -> Column:
    """True when the value is not exactly one of `allowed`, null included."""
    return ~F.coalesce(_col(c).isin(list(allowed)), F.lit(False))


def flag_parent(child: DataFrame, parent_keys: DataFrame, key: str, flag: str) -> DataFrame:
    """Add `flag`, true when the child's key exactly equals a key of the parent.

    `parent_keys` must hold each key at most once, so the left join never
    repeats a child row. A null key never matches, so it is flagged false.
    Spark sizes the join at run time: it broadcasts the parent only when it is
    small and otherwise sort-merges, splitting a hot child key across tasks.
    """
    parents = parent_keys.select(F.col(key)).withColumn(flag, F.lit(True))
    return child.join(parents, on=key, how="left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def orphans(child: DataFrame, parent_keys: DataFrame, key: str) -> DataFrame:
    """Child rows whose key is null or matches no parent key."""
    return child.join(parent_keys.select(key), on=key, how="left_anti")


def removed_copies(df: DataFrame, key: str, order: str = ORDER_COL) -> DataFrame:
    """The rows keep_first drops, as (key, order): every copy but the first of each key.

    Copies are counted per (key, order) with partial aggregation, so a key or a
    group of whole-row copies holding a large share of the table is reduced on
    the map side. Repeated raw rows come back repeated.
    """
    per = df.groupBy(key, order).agg(F.count(F.lit(1)).alias("_n"))
    firsts = per.groupBy(F.col(key).alias("_key")).agg(F.min(order).alias("_first"))
    # Null-safe: keep_first treats a null key as one key, so its copies are listed too.
    removed = (per.join(firsts, per[key].eqNullSafe(firsts["_key"]))
               .select(key, order, F.when(F.col(order) == F.col("_first"), F.col("_n") - 1)
                       .otherwise(F.col("_n")).alias("_times"))
               .filter(F.col("_times") > 0))
    return expand_counts(removed, "_times")


EXPAND_CHUNK = 100_000


def expand_counts(df: DataFrame, times: str) -> DataFrame:
    """Repeat each row `times` times, dropping the count column.

    Every row is first split into chunks of at most EXPAND_CHUNK repeats that
    are spread over tasks, so no single task generates an unbounded run.
    """
    cols = [c for c in df.columns if c != times]
    left = F.col("_t") - F.col("_chunk") * EXPAND_CHUNK
    return (df.select(*cols, F.col(times).cast("bigint").alias("_t"),
                      F.explode(F.sequence(F.lit(0), F.floor((F.col(times) - 1) / EXPAND_CHUNK))).alias("_chunk"))
            .repartition("_chunk", *cols)
            .select(*cols, F.explode(F.sequence(F.lit(1), F.least(F.lit(EXPAND_CHUNK), left).cast("int"))).alias("_i"))
            .drop("_i"))


def shuffled_key(key: str) -> Column:
    """A text key to group by after a join on the same key.

    Grouping on the joined column itself would reuse the join's partitioning:
    no shuffle, but also no way to split a key that holds a large share of the
    rows. As an expression of its own the key gets partial sums and a shuffle
    of one row per key and task, and the join below may split the hot key.
    """
    return F.concat(F.col(key), F.lit("")).alias(key)
