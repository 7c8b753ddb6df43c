"""Joins against a small side whose size is checked before it is broadcast.

A lookup table (one row per landed file, per port, ...) is broadcast only
when its row count, measured on the cluster, is under a limit. Beyond it the
join is a shuffle join in which the big side's rows are spread over several
salt values per key, so that one key holding a large share of the rows (one
huge file, one busy port) is still split over many tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpointed

# Rows of a lookup table that may be broadcast to every executor.
BROADCAST_ROW_LIMIT = 200_000
# Salt values per key for the shuffle fallback.
FALLBACK_SALTS = 64
# Distinct keys (one bigint column) that may be broadcast to every executor.
KEY_BROADCAST_LIMIT = 2_000_000
# Most groups whose totals are broadcast because they hold many rows.
HOT_GROUPS = 10_000


def lookup_join(big: DataFrame, small: DataFrame, on: str | list[str],
                how: str = "inner", small_rows: int | None = None,
                salt_source: str | None = None) -> DataFrame:
    """Join `big` with the lookup table `small` on equal keys.

    `small_rows` is the measured row count of `small` (counted here when not
    given). Under BROADCAST_ROW_LIMIT the small side is broadcast, so the big
    side is never shuffled. Otherwise every small row is repeated for
    FALLBACK_SALTS salt values and each big row picks one salt from a hash of
    `salt_source` (a column that varies within a key; all columns when not
    given), so a hot key is spread over FALLBACK_SALTS tasks instead of one.
    Inner, left, semi and anti joins keep their meaning: each big row meets
    exactly one copy of each matching small row.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if small_rows is None:
        small_rows = small.count()
    if small_rows <= BROADCAST_ROW_LIMIT:
        return big.join(F.broadcast(small), keys, how)
    salt_col = "__salt"
    spread_cols = [salt_source] if salt_source else big.columns
    big_s = big.withColumn(salt_col, F.pmod(F.hash(*[F.col(c) for c in spread_cols]),
                                            F.lit(FALLBACK_SALTS)))
    small_s = small.withColumn(salt_col, F.explode(F.sequence(F.lit(0), F.lit(FALLBACK_SALTS - 1))))
    # Spark judges the repeated side by its size before the repetition, and would broadcast it.
    return big_s.join(small_s.hint("merge"), keys + [salt_col], how).drop(salt_col)


def stored_small(df: DataFrame) -> tuple[DataFrame, int]:
    """Write a table expected to be small as a checkpoint in the shared folder
    and count it, so its size is known before it is used in `lookup_join`
    and it is computed only once."""
    df = df.transform(checkpointed)
    return df, df.count()


def without_keys(big: DataFrame, keys: DataFrame, key: str, n_keys: int) -> DataFrame:
    """Rows of `big` whose `key` is not among `keys` (distinct, non-NULL).

    With at most KEY_BROADCAST_LIMIT keys (measured), the keys are broadcast
    and `big` is filtered where it lies, without a shuffle. Beyond that both
    sides shuffle on the key; keys are unique on both sides, so no task gets
    a hot key and no salting is needed."""
    if n_keys <= KEY_BROADCAST_LIMIT:
        return big.join(F.broadcast(keys), key, "left_anti")
    return big.join(keys, key, "left_anti")


def only_keys(big: DataFrame, keys: DataFrame, key: str, n_keys: int) -> DataFrame:
    """Rows of `big` joined with `keys` (unique `key`, measured count `n_keys`).

    Up to KEY_BROADCAST_LIMIT keys are broadcast and `big` stays where it
    lies; beyond that both sides shuffle on the key."""
    if n_keys <= KEY_BROADCAST_LIMIT:
        return big.join(F.broadcast(keys), key)
    return big.join(keys, key)


def join_group_totals(rows: DataFrame, groups: DataFrame, key: list[str], size: str,
                      shuffled: bool = False) -> DataFrame:
    """Give every row of `rows` the columns of its group in `groups` (one row
    per `key`; `size` is the group's number of rows).

    A group with more than 1 / HOT_GROUPS of all rows is broadcast; there are
    fewer than HOT_GROUPS of those, whatever the data. The others meet their
    rows in a shuffle join, where no key can be hot, or a broadcast join if
    Spark takes them for small; with `shuffled`, always in a shuffle join.
    `rows` is read twice, so it should be a stored table of few columns."""
    total = groups.agg(F.sum(size)).first()[0] or 0
    limit = total // HOT_GROUPS
    hot = groups.where(F.col(size) > max(limit, 1))
    cold = groups.where(F.col(size) <= max(limit, 1))
    rest = rows.join(F.broadcast(hot.select(*key)), key, "left_anti")
    return rows.join(F.broadcast(hot), key).unionByName(rest.join(cold.hint("merge") if shuffled else cold, key))
