"""Skew-aware joins of claims against keyed tables (contracts, digests).

Two join shapes occur in the load:

* existence joins - keep the claims whose key exists among the contracts
  (semi), the others (anti), or mark each claim (mark).  They never multiply
  rows and a NULL key never matches.  The right side is first reduced to its
  distinct non-NULL keys (a map-side aggregate);
* lookup joins - attach values from a table holding one row per key.

Both pick their strategy from a checked size, not an estimate:

* the right side's rows are counted; if they fit ``broadcast_rows`` the side
  is broadcast and the claims are joined in place, with no shuffle of them;
* otherwise both sides are shuffled on the key.  Left keys holding at least
  ``hot_key_rows`` rows (one fleet contract can carry a large share of all
  claims) are spread over ``salt_buckets`` salt values, and only those keys are
  replicated on the right, so no task receives a whole hot key.  The hot-key
  list is itself bounded: at most (left rows / ``hot_key_rows``) keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from conformer.session import DEFAULT_BROADCAST_ROWS, DEFAULT_HOT_KEY_ROWS, DEFAULT_SALT_BUCKETS

KeyPairs = Sequence[tuple[str, str]]

# The load's join: claim CONTRAT_ID against contract CONTRACT_ID, source systems ignored.
CONTRACT_ID_PAIRS = [("CONTRAT_ID", "CONTRACT_ID")]

_SALT = "__salt"
_HOT = "__hot"
_FOUND = "__found"


# Hot keys that are broadcast to be salted, at most.
MAX_HOT_KEYS = 10_000


def _key(i: int) -> str:
    return f"__k{i}"


def _all_not_null(columns: Sequence[str]) -> Column:
    cond = None
    for c in columns:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return cond


def _key_counts(df: DataFrame, columns: Sequence[str], hot_key_rows: int) -> DataFrame:
    counted = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("__rows"))
    return counted.where((F.col("__rows") >= hot_key_rows) & _all_not_null(columns))


def hot_keys(df: DataFrame, columns: Sequence[str], hot_key_rows: int) -> DataFrame:
    """Non-NULL values of ``columns`` held by at least ``hot_key_rows`` rows."""
    return _key_counts(df, columns, hot_key_rows).select(*columns)


def _keyed(right: DataFrame, pairs: KeyPairs, values: Sequence[str]) -> DataFrame:
    return right.select(*[F.col(r).alias(_key(i)) for i, (_, r) in enumerate(pairs)], *[F.col(v) for v in values])


def _condition(left: DataFrame, right: DataFrame, pairs: KeyPairs) -> Column:
    cond = None
    for i, (l, _) in enumerate(pairs):
        c = left[l] == right[_key(i)]
        cond = c if cond is None else cond & c
    return cond


def _join_keyed(left: DataFrame, keyed: DataFrame, pairs: KeyPairs, values: Sequence[str], how: str,
                broadcast_rows: int, hot_key_rows: int, salt_buckets: int) -> DataFrame:
    """Join ``left`` with a right side already keyed by ``__k*`` and unique per key."""
    out_values = [] if how in ("left_semi", "left_anti") else list(values)
    if broadcast_rows > 0 and keyed.count() <= broadcast_rows:
        joined = left.join(F.broadcast(keyed), _condition(left, keyed, pairs), how)
        return joined.select(*[left[c] for c in left.columns], *[keyed[v] for v in out_values])
    left_cols = [l for l, _ in pairs]
    hot = _key_counts(left, left_cols, hot_key_rows)
    # Past the bound only the hottest keys are salted; the others still join correctly unsalted.
    hot = hot.orderBy(F.desc("__rows")).limit(MAX_HOT_KEYS).select(*left_cols)
    n_hot = hot.count()
    if n_hot == 0:
        # Beyond the checked bound the right side is never broadcast: sort-merge, which spills.
        keyed = keyed.hint("merge")
        joined = left.join(keyed, _condition(left, keyed, pairs), how)
        return joined.select(*[left[c] for c in left.columns], *[keyed[v] for v in out_values])
    hot = hot.withColumn(_HOT, F.lit(True))
    # Left rows of hot keys get a salt from their content: deterministic, so a retried task agrees.
    tagged = left.join(F.broadcast(hot), on=left_cols, how="left")
    row_hash = F.xxhash64(*[F.col(f"`{c}`") for c in left.columns])
    salted = tagged.withColumn(
        _SALT, F.when(F.col(_HOT), F.pmod(row_hash, F.lit(salt_buckets))).otherwise(F.lit(0))
    ).drop(_HOT)
    # Only hot keys are replicated over all salt values on the right.
    key_names = [_key(i) for i in range(len(pairs))]
    hot_right = hot.select(*[F.col(l).alias(k) for l, k in zip(left_cols, key_names)], _HOT)
    salts = F.when(F.col(_HOT), F.sequence(F.lit(0), F.lit(salt_buckets - 1))).otherwise(F.array(F.lit(0)))
    right_salted = keyed.join(F.broadcast(hot_right), on=key_names, how="left").withColumn(
        _SALT, F.explode(salts)
    ).drop(_HOT).hint("merge")
    cond = _condition(salted, right_salted, pairs) & (salted[_SALT] == right_salted[_SALT])
    joined = salted.join(right_salted, cond, how)
    return joined.select(*[salted[c] for c in left.columns], *[right_salted[v] for v in out_values])


def exists_join(
    left: DataFrame,
    right: DataFrame,
    pairs: KeyPairs,
    how: str = "left_semi",
    *,
    flag: str | None = None,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    hot_key_rows: int = DEFAULT_HOT_KEY_ROWS,
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """Left rows whose key exists (``left_semi``) or not (``left_anti``) among the right's keys.

    With ``how="mark"`` every left row is kept once and a boolean column named
    ``flag`` tells whether its key exists.
    """
    if how not in ("left_semi", "left_anti", "mark"):
        raise ValueError("how must be 'left_semi', 'left_anti' or 'mark'")
    if how == "mark" and not flag:
        raise ValueError("how='mark' needs a flag column name")
    keys = _keyed(right, pairs, []).where(_all_not_null([_key(i) for i in range(len(pairs))])).distinct()
    if how != "mark":
        return _join_keyed(left, keys, pairs, [], how, broadcast_rows, hot_key_rows, salt_buckets)
    keys = keys.withColumn(_FOUND, F.lit(True))
    joined = _join_keyed(left, keys, pairs, [_FOUND], "left", broadcast_rows, hot_key_rows, salt_buckets)
    return joined.select(*[F.col(f"`{c}`") for c in left.columns], F.coalesce(F.col(_FOUND), F.lit(False)).alias(flag))


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    pairs: KeyPairs,
    values: Sequence[str],
    how: str = "left",
    *,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    hot_key_rows: int = DEFAULT_HOT_KEY_ROWS,
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """Left rows with ``values`` from a right side holding at most one row per key (``left`` or ``inner``)."""
    if how not in ("left", "inner"):
        raise ValueError("how must be 'left' or 'inner'")
    keyed = _keyed(right, pairs, values)
    return _join_keyed(left, keyed, pairs, values, how, broadcast_rows, hot_key_rows, salt_buckets)


def keep_known_contracts(claims: DataFrame, contracts: DataFrame, **kw) -> DataFrame:
    """Claims whose CONTRAT_ID equals some CONTRACT_ID, source systems ignored."""
    return exists_join(claims, contracts, CONTRACT_ID_PAIRS, "left_semi", **kw)


def drop_known_contracts(claims: DataFrame, contracts: DataFrame, **kw) -> DataFrame:
    """Claims whose CONTRAT_ID is NULL or equals no CONTRACT_ID: the rows the load drops."""
    return exists_join(claims, contracts, CONTRACT_ID_PAIRS, "left_anti", **kw)


def mark_known_contracts(claims: DataFrame, contracts: DataFrame, flag: str = "HAS_CONTRACT", **kw) -> DataFrame:
    """Every claim once, with a boolean column telling whether the load keeps it."""
    return exists_join(claims, contracts, CONTRACT_ID_PAIRS, "mark", flag=flag, **kw)


def keep_known_contracts_composite(claims: DataFrame, contracts: DataFrame, **kw) -> DataFrame:
    """Claims matching a contract on both source system and id, the declared contract key."""
    pairs = [("CONTRACT_SOURCE_SYSTEM", "SOURCE_SYSTEM"), ("CONTRAT_ID", "CONTRACT_ID")]
    return exists_join(claims, contracts, pairs, "left_semi", **kw)
