"""Salted joins for skewed keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_SALT = 256
MAX_SALTS = 16_384
MAX_SALTED_KEYS = 10_000


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    join_key: str,
    frequency_col: str,
    salt_source_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join `df` to a `lookup` table with one row per `join_key`, whose `frequency_col` is the key's row count in `df`.

    Rows with a hot key are salted by a hash of `salt_source_col`, and the lookup row is replicated for each salt.
    Only the `MAX_SALTED_KEYS` most frequent keys are broadcast; no other key can cause significant skew.
    """
    hot_keys = (
        lookup.filter(F.col(frequency_col) > ROWS_PER_SALT)
        .orderBy(F.desc(frequency_col), join_key)
        .limit(MAX_SALTED_KEYS)
    )
    salts_per_hot_key = F.least(
        F.ceil(F.col(frequency_col) / ROWS_PER_SALT), F.lit(MAX_SALTS)
    ).cast("int")
    salt_counts = F.broadcast(
        hot_keys.select(join_key, salts_per_hot_key.alias("salts"))
    )
    num_salts = F.coalesce("salts", F.lit(1))
    salted_df = df.join(salt_counts, join_key, "left").withColumn(
        "salt", F.pmod(F.xxhash64(salt_source_col), num_salts).cast("int")
    )
    replicated_lookup = lookup.join(salt_counts, join_key, "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted_df.drop("salts")
        .join(replicated_lookup.drop("salts"), [join_key, "salt"], how)
        .drop("salt")
    )
