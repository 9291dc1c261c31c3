"""Hot key detection and salted joins for skewed data."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendgauge.functions.columns import aliased_columns
from lendgauge.operators.sizing import fits_broadcast
from lendgauge.operators.totals import observe_aggregates
from lendgauge.sources.scratch import materialize_with_totals

# A key with more rows than this is hot, and is split into salt buckets of about this size.
ROWS_PER_PIECE = 100_000
# Keys are counted on a sample with about this many rows per salt bucket. Sampling affects only load balance.
SAMPLES_PER_SALT = 100
# Maximum number of hot keys to broadcast, at 16 bytes each. The rest are looked up with a shuffle join.
BROADCAST_KEYS = 1_000_000


def key_hash_sql(df: DataFrame, key: Sequence[str]) -> str:
    """Return SQL that hashes the `key` columns after casting them to their types in `df`."""
    dtypes = dict(df.dtypes)
    return (
        "xxhash64("
        + ", ".join(f"cast(`{name}` as {dtypes[name]})" for name in key)
        + ")"
    )


@dataclass(frozen=True)
class HotKeys:
    """All hot keys of a table, with no limit on their number. Falsy if there are none.

    Attributes:
        key_hash: SQL for the hash of a row's key.
        table: the `_hash` of each hot key and its number of salt buckets, `_pieces`.
        n_pieces: an upper bound on the total number of salt buckets.
        n_rows: the estimated row count of the input across all keys; 0 unless `count` scanned it.
    """

    key_hash: str = ""
    table: DataFrame | None = None
    n_pieces: int = 0
    n_rows: int = 0

    @classmethod
    def find(cls, df: DataFrame, key: Sequence[str]) -> "HotKeys":
        """Find keys with more than `ROWS_PER_PIECE` rows. An input too small to overload a task is not scanned."""
        return cls() if fits_broadcast(df) else cls.count(df, key, ROWS_PER_PIECE)

    @classmethod
    def count(cls, df: DataFrame, key: Sequence[str], rows_per_piece: int) -> "HotKeys":
        """Find keys with more than about `rows_per_piece` rows, in one pass over the `key` columns."""
        key_hash = key_hash_sql(df, key)
        samples_per_salt = min(SAMPLES_PER_SALT, rows_per_piece)
        # PySpark ignores the `seed` keyword unless `fraction` is also passed by keyword.
        sample_df = df.selectExpr(f"{key_hash} as _hash").sample(
            fraction=samples_per_salt / rows_per_piece, seed=0
        )
        counts_df, observation = observe_aggregates(
            sample_df.groupBy("_hash").count(), n_rows="nvl(sum(count), 0)"
        )
        hot_counts_df = counts_df.filter(f"count > {samples_per_salt}")
        salt_counts_df = hot_counts_df.selectExpr(
            "_hash", f"count div {samples_per_salt} + 1 as _pieces"
        )
        hot_keys_df, totals = materialize_with_totals(
            salt_counts_df, "hot-keys", n_pieces="sum(_pieces)"
        )
        n_rows = observation.get["n_rows"] * rows_per_piece // samples_per_salt
        return (
            cls(key_hash, hot_keys_df, totals["n_pieces"], n_rows)
            if totals["n_pieces"]
            else cls(n_rows=n_rows)
        )

    @property
    def n_hot_rows(self) -> int:
        """The estimated total row count of the keys from `find`, rounded up to whole salt buckets."""
        return self.n_pieces * ROWS_PER_PIECE

    def __bool__(self) -> bool:
        return self.n_pieces > 0

    def __or__(self, other: "HotKeys") -> "HotKeys":
        """Return the union of the hot keys of two tables with the same key columns."""
        if not (self and other):
            return self or other
        merged_df = (
            self.table.union(other.table)
            .groupBy("_hash")
            .agg(*aliased_columns(_pieces="max(_pieces)"))
        )
        return HotKeys(self.key_hash, merged_df, self.n_pieces + other.n_pieces)

    def split(self, df: DataFrame, spread_by: str) -> tuple[DataFrame, DataFrame]:
        """Split `df` into rows with a hot key and all other rows."""
        if not self:
            return df.filter("false"), df
        tagged_df = self._with_pieces(df, spread_by)
        return tagged_df.filter("_pieces > 1").drop("_pieces"), tagged_df.filter(
            "_pieces = 1"
        ).drop("_pieces")

    def deal(self, df: DataFrame, spread_by: str, salt_col: str) -> DataFrame:
        """Assign each row one of its key's salts in `salt_col`, hashing `spread_by` so retries are deterministic."""
        salt = F.expr(f"pmod(xxhash64(`{spread_by}`), _pieces)")
        return (
            self._with_pieces(df, spread_by).withColumn(salt_col, salt).drop("_pieces")
        )

    def copy(
        self, df: DataFrame, salt_col: str, spread_by: str | None = None
    ) -> DataFrame:
        """Replicate each row once per salt of its key, in `salt_col`. Rows without a hot key appear only once."""
        salts = F.expr("explode(sequence(0L, _pieces - 1))")
        return (
            self._with_pieces(df, spread_by).withColumn(salt_col, salts).drop("_pieces")
        )

    def _with_pieces(self, df: DataFrame, spread_by: str | None) -> DataFrame:
        """Add `_pieces`, the number of salt buckets for each row's key, or 1 if the key is not hot.

        Fewer than `BROADCAST_KEYS` keys can each hold over `1 / BROADCAST_KEYS` of all buckets, so those are broadcast.
        The rest use a shuffle join, in which rows of the broadcast keys are distributed by `spread_by` to avoid skew.
        """
        threshold = self.n_pieces // BROADCAST_KEYS
        heavy_keys_df = self.table.filter(f"_pieces > {threshold}").toDF(
            "_heavy_hash", "_heavy"
        )
        joined_df = df.join(
            F.broadcast(heavy_keys_df), F.expr(f"{self.key_hash} = _heavy_hash"), "left"
        )
        coalesce_args = "_heavy"
        if threshold:
            light_keys_df = self.table.filter(f"_pieces <= {threshold}").toDF(
                "_light_hash", "_light"
            )
            join_key = (
                f"nvl2(_heavy, xxhash64(`{spread_by}`), {self.key_hash})"
                if spread_by
                else self.key_hash
            )
            joined_df = joined_df.join(
                light_keys_df, F.expr(f"{join_key} = _light_hash"), "left"
            )
            coalesce_args = "_heavy, _light"
        tagged_df = joined_df.withColumn(
            "_pieces", F.expr(f"coalesce({coalesce_args}, 1L)")
        )
        return tagged_df.drop("_heavy_hash", "_heavy", "_light_hash", "_light")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join `df` to a lookup with few rows per key, salting hot keys. Supports inner, left, semi and anti joins.

    Each hot key's rows are distributed over several tasks, and only the lookup rows of those keys are replicated. A
    lookup that Spark can broadcast needs no salting. Otherwise the join keys are counted first, so if `df` is expensive
    to compute, pass its materialized source table as `keys_from`.
    """
    hot_keys = (
        HotKeys()
        if fits_broadcast(lookup_df)
        else HotKeys.find(df if keys_from is None else keys_from, on)
    )
    if not hot_keys:
        return df.join(lookup_df, list(on), how)
    return (
        hot_keys.deal(df, spread_by, "_salt")
        .join(hot_keys.copy(lookup_df, "_salt"), [*on, "_salt"], how)
        .drop("_salt")
    )


@dataclass(frozen=True)
class JoinSide:
    """One input of a `grid_join`: its DataFrame, its hot keys, and a row-identifying column to derive salts from."""

    rows: DataFrame
    hot: HotKeys
    spread_by: str


def add_grid_salts(
    left: JoinSide, right: JoinSide
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both salted sides and the salt column names. Each left-right pair with equal keys matches exactly once."""
    left_df = left.rows
    right_df = right.rows
    salt_cols = []
    if left.hot:
        left_df = left.hot.deal(left_df, left.spread_by, "_left")
        right_df = left.hot.copy(right_df, "_left", right.spread_by)
        salt_cols.append("_left")
    if right.hot:
        left_df = right.hot.copy(left_df, "_right", left.spread_by)
        right_df = right.hot.deal(right_df, right.spread_by, "_right")
        salt_cols.append("_right")
    return left_df, right_df, salt_cols


def grid_join(left: JoinSide, right: JoinSide, on: Sequence[str]) -> DataFrame:
    """Inner join with hot keys on either or both sides. Each pair of a key's salt buckets is joined in one task."""
    left_df, right_df, salt_cols = add_grid_salts(left, right)
    return left_df.join(right_df, [*on, *salt_cols]).drop(*salt_cols)
