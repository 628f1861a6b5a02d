"""History tables for streaming jobs, indexed so that a batch reads only the keys it affects."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from quizmill.plans.joins import lookup_join
from quizmill.sources.store import OutputFolder

MAX_PUSHED_VALUES = 1000

_ROWS_PER_PAGE = 256
# For longer IN lists, Parquet uses only the min and max values for page skipping.
_VALUES_PER_LIST = 10


def _any_of(conditions: Sequence[str]) -> str:
    """Combine SQL conditions with OR, using a balanced tree to limit expression depth."""
    if len(conditions) < 2:
        return conditions[0] if conditions else "false"
    middle = len(conditions) // 2
    return f"({_any_of(conditions[:middle])} OR {_any_of(conditions[middle:])})"


class IndexedHistoryTable:
    """An append-only table sorted by a hash of ``key`` and written with small Parquet pages.

    Parquet indexes each page's min and max values, so a key lookup reads about one page per part.
    """

    def __init__(
        self, output: OutputFolder, name: str, schema_ddl: str, key: Sequence[str]
    ):
        self._key = key
        self._key_hash = xxhash64(*key).alias("key_hash")
        self.table = replace(
            output.table(name, f"{schema_ddl}, key_hash bigint"),
            sorted_by="key_hash",
            write_options={"parquet.page.row.count.limit": str(_ROWS_PER_PAGE)},
        )
        self.columns = self.table.schema.names[:-1]

    def append(self, df: DataFrame, load_id: str) -> DataFrame:
        """Append ``df`` and return the written rows, read back from storage."""
        return self.table.append(df.select("*", self._key_hash), load_id).drop(
            "key_hash"
        )

    def touched_by(self, batch_df: DataFrame, without: str | None = None) -> DataFrame:
        """Return stored rows whose key appears in ``batch_df``, excluding load id ``without``.

        Above ``MAX_PUSHED_VALUES`` keys, this uses one full scan instead of predicate pushdown.
        """
        df = self.table.read(without)
        if not df.inputFiles():
            return df.drop("key_hash")
        batch_keys = batch_df.select(*self._key).distinct()
        hash_rows = batch_keys.select(self._key_hash).take(MAX_PUSHED_VALUES + 1)
        if len(hash_rows) <= MAX_PUSHED_VALUES:
            hash_chunks = batched(
                (str(row.key_hash) for row in hash_rows), _VALUES_PER_LIST
            )
            df = df.filter(
                _any_of([f"key_hash IN ({', '.join(chunk)})" for chunk in hash_chunks])
            )
        return lookup_join(df.drop("key_hash"), batch_keys, self._key, "left_semi")
