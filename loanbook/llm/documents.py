"""Telling the rows of a document table apart, and selecting rows by decisions made elsewhere.

Operations decide on slim tables (a key and a few numbers) and only the last
step meets the full rows again. A row's key is its id together with a hash of
its text, so repeated or missing ids do not confuse different texts. Whole
rows travel inside one struct column, so no column name of the table can
clash with the names used here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keyed_texts(docs: DataFrame, *more: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(key, text, any further columns asked for) of each row; a null text counts as empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(document_key(id_col, text_col).alias("key"), text.alias("text"), *more)


def document_key(id_col: str = "doc_id", text_col: str = "text"):
    text = F.coalesce(F.col(text_col), F.lit(""))
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"))


def packed_rows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(key, document): each row's key and the row itself as one struct."""
    return docs.select(document_key(id_col, text_col).alias("key"), F.struct("*").alias("document"))


def keep_documents(docs: DataFrame, keys: DataFrame, one_per_key: bool = False) -> DataFrame:
    """The rows of `docs` whose key is in `keys`, with their own columns.

    `one_per_key` keeps a single row where id and text repeat exactly.
    """
    kept = packed_rows(docs).join(keys.select("key"), "key", "left_semi")
    if one_per_key:
        kept = kept.dropDuplicates(["key"])
    return kept.select("document.*")
