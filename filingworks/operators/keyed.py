"""Skew-resistant joins and per-key row selection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingworks.functions.expressions import with_sql_columns, aliased_columns
from filingworks.scratch import materialize

KEY_HASH = "_key_hash"

# Salts are derived from row position, so a typical key has one salt and a heavily skewed key has thousands.
_ROWS_PER_SALT = 4096
_MAX_SALTS = 65536

# Maximum number of skewed keys whose entries are broadcast. Any other key has under 1 / _MAX_SKEWED_KEYS of the facts.
_MAX_SKEWED_KEYS = 10_000


def with_key_hash(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add a hash of ``key`` as the column ``KEY_HASH``.

    Use the hash as a prefix to the key, never as a replacement. It lets sorts compare one number
    rather than identifiers that share long prefixes.
    """
    return with_sql_columns(df, **{KEY_HASH: f"xxhash64({', '.join(key)})"})


def repartition_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Repartition by ``key`` before a step that multiplies rows.

    Spark coalesces small partitions unless the partition count is explicit, and here the input
    size understates the work per partition.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key
    )


def top_k_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str], k: int, rank_col: str
) -> DataFrame:
    """Return the first ``k`` rows of each key, numbered from 1 in ``rank_col``.

    ``order`` holds SQL sort expressions, such as ``"transdollars DESC"``, and must leave no ties.
    Spark applies the limit inside every task before the shuffle, so a key of any size shuffles at
    most ``k`` rows per task.
    """
    key_sql = ", ".join(key)
    partition_by = key_sql if KEY_HASH in key else f"xxhash64({key_sql}), {key_sql}"
    ranked = with_sql_columns(
        df,
        **{
            rank_col: f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {', '.join(order)})"
        },
    )
    return ranked.where(f"{rank_col} <= {k:d}")


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the first row of each key; see :func:`top_k_per_key`."""
    return top_k_per_key(df, key, order, 1, "_rank").drop("_rank")


def skew_join(
    facts: DataFrame, entries: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join ``facts``, which may be skewed on ``key``, to ``entries``, which is not.

    Adaptive query execution splits a skewed join partition only if both sides come directly from
    a shuffle and no later step relies on the join's partitioning. Neither holds in the common
    case where one side was just aggregated on the same key. Adding a hash of the key to the join
    keys forces dedicated shuffles, so the split always applies. A side below Spark's broadcast
    threshold is broadcast instead.
    """
    hash_expr = f"hash({', '.join(key)}) AS _join_hash"
    joined = facts.selectExpr("*", hash_expr).join(
        entries.selectExpr("*", hash_expr), ["_join_hash", *key], how
    )
    return joined.drop("_join_hash")


def _salt(position: str) -> str:
    return f"pmod(hash({position} DIV {_ROWS_PER_SALT}), {_MAX_SALTS})"


def collect_used_salts(position: str) -> Column:
    """Return an aggregate that collects the distinct salts of a key's facts for :func:`salted_lookup`."""
    return F.expr(f"collect_set({_salt(position)}) AS _salts")


def salted_lookup(
    facts: DataFrame,
    entries: DataFrame,
    key: Sequence[str],
    position: str,
    how: str = "inner",
) -> DataFrame:
    """Join like :func:`skew_join`, but split skewed keys by salting. Facts must have a unique ``position``.

    Each entry is replicated only for the salts its facts use, so a skewed key is distributed at no
    cost to other keys. Entries aggregated from the facts can supply those salts with
    :func:`collect_used_salts`; otherwise the fact keys are scanned again to collect them.
    """
    if "_salts" not in entries.columns:
        entries = skew_join(
            entries,
            facts.groupBy(*key).agg(collect_used_salts(position)).hint("merge"),
            key,
        )
    salted_entries = entries.selectExpr("* EXCEPT (_salts)", "explode(_salts) AS _salt")
    salted_facts = facts.selectExpr("*", f"{_salt(position)} AS _salt")
    # Spark underestimates the size of facts read from compressed files and might broadcast them without the hint.
    return skew_join(
        salted_facts, salted_entries.hint("merge"), [*key, "_salt"], how
    ).drop("_salt")


def bucketed_join(
    df: DataFrame, entries: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join on ``key`` without shuffling a side that is bucketed by the last key column.

    Spark uses bucketing only if it covers all equi-join keys, so the other columns use range predicates.
    """
    *other_cols, bucket_col = key
    conditions = [
        f"{bucket_col} = _their_{bucket_col}",
        *(
            f"{name} >= _their_{name} AND {name} <= _their_{name}"
            for name in other_cols
        ),
    ]
    right_aliases = {name: f"_their_{name}" for name in key}
    joined = df.join(
        entries.withColumnsRenamed(right_aliases).hint("merge"),
        F.expr(" AND ".join(conditions)),
        how,
    )
    return joined.drop(*right_aliases.values())


def bucketed_lookup(
    facts: DataFrame, entries: DataFrame, key: Sequence[str], position: str
) -> DataFrame:
    """Join like :func:`salted_lookup`, without shuffling ``entries`` bucketed by the last key column (a string).

    Facts are shuffled to their key's bucket. Skewed keys would overload a bucket, so their few
    entries are broadcast instead and their facts are distributed across all buckets by ``position``.
    """
    *other_cols, bucket_col = key = list(key)
    key_counts = (
        facts.groupBy(*key)
        .agg(*aliased_columns(_size="count(*)"))
        .where(f"_size > {_ROWS_PER_SALT}")
    )
    skewed_keys = F.broadcast(
        materialize(key_counts.orderBy(F.desc("_size"), *key).limit(_MAX_SKEWED_KEYS))
    )
    entries = with_sql_columns(entries, _found="true")
    value_cols = [name for name in entries.columns if name not in key]
    skewed_entries = entries.join(skewed_keys, key, "left_semi").withColumnsRenamed(
        {name: f"_sent_{name}" for name in value_cols}
    )
    routed_facts = with_sql_columns(
        facts.join(skewed_keys, key, "left").join(
            F.broadcast(skewed_entries), key, "left"
        ),
        _route=f"IF(_size IS NULL, {bucket_col}, string({position}))",
    )
    joined = bucketed_join(
        routed_facts,
        entries.withColumnRenamed(bucket_col, "_route"),
        [*other_cols, "_route"],
        "left",
    )
    value_exprs = (
        f"IF(_size IS NULL, {name}, _sent_{name}) AS {name}" for name in value_cols
    )
    return (
        joined.selectExpr(*facts.columns, *value_exprs).where("_found").drop("_found")
    )
