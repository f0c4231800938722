"""Quality rules on whole documents and on lines that a host repeats across documents.

Lines are normalised and hashed; a line that occurs in a larger share of one
host's distinct documents than allowed counts as boilerplate. Removing boilerplate must leave
enough of a document, else it is rejected. Everything is built-in DataFrame
functions. Texts are read once; after that only hashes and counts move, and
lines are counted with partial sums, so a line that most documents share is
no burden on one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GAPS = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def repeated_window_words(words: Column, window: int = 3) -> Column:
    """How many words lie in a run of `window` words that occurs more than once in the array."""
    def hashed(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(w) - (window - 1)),
                           lambda i: F.xxhash64(*(F.element_at(w, i + k) for k in range(window))))

    def places(sorted_runs: Column) -> Column:
        same = lambda run, other: F.coalesce(run["hash"] == F.get(sorted_runs, other)["hash"], F.lit(False))
        repeated = F.filter(sorted_runs, lambda run, k: same(run, k - 1) | same(run, k + 1))
        return F.sort_array(F.transform(repeated, lambda run: run["place"]))

    def covered(starts: Column) -> Column:
        first = F.struct(F.lit(-window).alias("last"), F.lit(0).alias("n"))
        return F.aggregate(starts, first, lambda seen, at: F.struct(
            at.alias("last"), (seen["n"] + F.least(at - seen["last"], F.lit(window))).alias("n")))["n"]

    def count(hashes: Column) -> Column:
        runs = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("place")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            let(F.sort_array(runs), lambda r: covered(places(r))))

    return F.when(F.size(words) < window, 0).otherwise(let(words, lambda w: let(hashed(w), count))).cast("long")


def plain_lines(text: str) -> Column:
    """The normalised form of each line of a text column.

    Normalising lower-cases a line, takes digits for one digit and drops
    everything but letters and digits.
    """
    plain = F.regexp_replace(F.regexp_replace(F.lower(text), r"\p{Nd}", "0"), r"[^\p{L}0\n]+", " ")
    return F.transform(F.split(plain, "\n"), F.trim)


def profile(docs: DataFrame, id_col: str, text_col: str, host_col: str) -> DataFrame:
    """Counts of each row's text, and the hash and number of words of each of its normalised lines."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    worded = F.filter(F.split("text", "\n"), lambda line: F.length(F.btrim(line, F.lit(" \t\x0b\x0c\r"))) > 0)
    lines = F.transform(F.filter(plain_lines("text"), lambda line: line != ""),
                        lambda line: F.struct(F.xxhash64(line).alias("hash"),
                                              (F.length(line) - F.length(F.replace(line, F.lit(" "))) + 1).alias("words")))
    table = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                        F.col(host_col).alias("host"), text.alias("text"))
    words = F.filter(F.split("text", GAPS), lambda word: word != "")
    return table.select(
        "row", "id", "host", F.xxhash64("text").alias("text_hash"), lines.alias("lines"),
        F.length(F.regexp_replace("text", GAPS, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        let(worded, lambda w: F.size(w) - F.size(F.array_distinct(w))).cast("long").alias("n_dup_lines"),
        let(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"),
                                      repeated_window_words(w).alias("n_repeat_words"))).alias("of_words"),
    ).select("*", "of_words.*").drop("of_words")


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                    most_documents: int = 20, most_share: float = 0.01, least_left: float = 0.5, least_words: int = 50,
                    most_repeated: float = 0.5) -> DataFrame:
    """One row per document: its counts, what boilerplate takes away, and whether it is kept.

    `base_failed`: fewer than `least_words` words, or more than `most_repeated`
    of them in repeated three-word runs. A line is boilerplate where more than
    `most_share` of the host's distinct texts contain it, and more than
    `most_documents` of them, so that a verdict does not depend on how much of
    a host was collected; exact copies count as one text. A document is
    depleted, and not kept, when boilerplate holds more than 1 - `least_left`
    of the words of its lines. Null hosts are one host; a null text is empty
    and fails. Repeated rows are judged alike; an empty table gives no rows.
    """
    judged = verdicts(docs, id_col, text_col, host_col, most_documents, most_share, least_left, least_words, most_repeated)
    return judged.select(F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept", F.col("removed_lines").cast("long"),
                         F.col("removed").alias("removed_words"))


def remove_boilerplate(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                       most_documents: int = 20, most_share: float = 0.01, least_left: float = 0.5, least_words: int = 50,
                       most_repeated: float = 0.5) -> DataFrame:
    """The rows that judge_documents keeps, with the boilerplate lines taken out of their texts.

    All other lines and columns stay as they are. Equal texts of one host share
    one verdict, which meets the rows by a hash of the text.
    """
    judged = verdicts(docs, id_col, text_col, host_col, most_documents, most_share, least_left, least_words, most_repeated)
    kept = (judged.filter("kept").dropDuplicates(["host", "text_hash"])
            .select(F.col("host").alias("of_host"), F.col("text_hash").alias("of_text"), "boilerplate"))
    rows = docs.select(F.struct("*").alias("document"), F.col(host_col).alias("host"), F.col(text_col).alias("text"))
    left = let(plain_lines("text"), lambda plain: F.array_join(F.filter(
        F.split("text", "\n"), lambda _, n: ~F.array_contains("boilerplate", F.xxhash64(F.get(plain, n)))), "\n"))
    return (rows.join(kept, (F.xxhash64(F.coalesce("text", F.lit(""))) == F.col("of_text")) & F.col("host").eqNullSafe(F.col("of_host")))
            .withColumn("text", F.when(F.col("boilerplate").isNull(), F.col("text")).otherwise(left))
            .select(F.col("document").withField(f"`{text_col}`", F.col("text")).alias("document")).select("document.*"))


def verdicts(docs: DataFrame, id_col: str, text_col: str, host_col: str, most_documents: int, most_share: float,
             least_left: float, least_words: int, most_repeated: float) -> DataFrame:
    """The profile of each row, the hashes of its boilerplate lines and whether it is kept."""
    known = profile(docs, id_col, text_col, host_col).checkpoint()
    texts = known.dropDuplicates(["host", "text_hash"])
    hosts = texts.groupBy(F.col("host").alias("whole_host")).agg(F.count(F.lit(1)).alias("of_all"))
    frequent = (texts.select("host", F.explode(F.array_distinct(F.transform("lines", lambda line: line["hash"])))
                             .alias("hash"))
                .groupBy("host", "hash").agg(F.count(F.lit(1)).alias("documents"))
                .filter(F.col("documents") > most_documents)
                .join(hosts, F.col("host").eqNullSafe(F.col("whole_host"))).filter(F.col("documents") > most_share * F.col("of_all"))
                .select(F.col("host").alias("of_host"), F.col("hash").alias("of_hash")))
    lines = known.select("row", "host", F.explode("lines").alias("line"))
    removed = (lines.join(frequent, (F.col("line.hash") == F.col("of_hash")) & F.col("host").eqNullSafe(F.col("of_host")))
               .groupBy("row").agg(F.sum("line.words").alias("removed"), F.count(F.lit(1)).alias("removed_lines"),
                    F.collect_set("line.hash").alias("boilerplate")))
    in_lines = F.aggregate("lines", F.lit(0).cast("long"), lambda n, line: n + line["words"])
    return (known.join(removed, "row", "left").fillna(0, ["removed", "removed_lines"])
            .withColumn("base_failed", (F.col("n_words") < least_words)
                        | (F.col("n_repeat_words") > most_repeated * F.col("n_words")))
            .withColumn("kept", ~F.col("base_failed") & (F.col("removed") <= (1 - least_left) * in_lines)))
