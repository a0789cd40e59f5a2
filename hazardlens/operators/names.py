"""One name for each thing: renamed accounts and differing spellings in the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlens.functions.text import is_nonempty

SPELLED_FIELDS = ("generated_by", "assign_to", "location")
# Compares texts by their base letters: case and accents don't count, spaces and punctuation do.
BASE_LETTERS = "UNICODE_CI_AI"


def replaced(table: DataFrame, column: str, names: DataFrame) -> DataFrame:
    """``table`` with ``column`` changed wherever it equals an ``old`` of ``names`` (old, new)."""
    target = names.select(F.col("old").alias("_old"), F.col("new").alias("_new"))
    return table.join(target, F.col(column) == F.col("_old"), "left").select(
        *[F.coalesce("_new", column).alias(c) if c == column else F.col(c) for c in table.columns])


def renamed_accounts(users: DataFrame, next_users: DataFrame) -> DataFrame:
    """(user_id, old_name, new_name) of accounts that are still there under another name."""
    now = next_users.select(F.col("id").alias("user_id"), F.col("username").alias("new_name"))
    return (users.select(F.col("id").alias("user_id"), F.col("username").alias("old_name")).distinct()
            .join(now, "user_id").where(F.col("old_name") != F.col("new_name")))


def with_row_counts(accounts: DataFrame, history: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """``accounts`` with the number of rows that each table of ``history`` (name to table, column) has under the old name."""
    for name, (table, column) in history.items():
        counts = table.groupBy(F.col(column).alias("old_name")).agg(F.count(F.lit(1)).alias(name))
        accounts = accounts.join(counts, "old_name", "left").withColumn(name, F.coalesce(name, F.lit(0)).cast("long"))
    return accounts.select("user_id", "old_name", "new_name", *history)


def unified_spellings(obs: DataFrame) -> DataFrame:
    """Per field and distinct value: its reports, and the most used among the spellings equal to it.

    Spellings are equal if they differ only in case or accents.  Ties go to the
    first in code point order.  Values are counted before spellings are
    compared, so a common value costs a row per task.
    """
    fields = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in SPELLED_FIELDS])
    values = (obs.select(F.explode(fields).alias("v")).select("v.*").where(is_nonempty("value"))
              .groupBy("field", "value").agg(F.count(F.lit(1)).alias("reports"))
              .withColumn("letters", F.collate("value", BASE_LETTERS)))
    best = values.groupBy("field", "letters").agg(
        F.min(F.struct((-F.col("reports")).alias("fewer"), "value")).alias("best"))
    return values.join(best, ["field", "letters"]).select("field", "value", "reports", F.col("best.value").alias("unified"))
