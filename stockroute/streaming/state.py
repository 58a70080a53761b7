"""Maintain a few aggregate rows per key in Spark's state store, so that each batch accesses only its own keys."""

import sys
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, shiftright
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from stockroute.sinks.batch_tables import TOMBSTONE_COL
from stockroute.sources.schemas import FLAG, TIME, record

# Pickle this module by value so that the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Up to 2**BLOCK_BITS consecutive ids share a state entry, which amortises the overhead of each Python call.
BLOCK_BITS = 7


def aggregate_state_by_key(
    stream: DataFrame,
    key_cols: Sequence[str],
    combine: Callable[[pd.DataFrame], pd.DataFrame],
) -> DataFrame:
    """Emit the updated aggregate rows for the ids in each batch, plus tombstones for the rows they supersede.

    ``key_cols`` identifies an aggregate row, and its first column must be an integer id. ``combine`` reduces null-free
    rows, possibly for multiple ids, to aggregate rows with the same schema, and must be associative and commutative.
    It also runs as a map-side combine, so each task shuffles only a few rows for a hot key.
    """
    timestamp_cols = [field.name for field in stream.schema if field.dataType == TIME]
    encoded_df, key_cols = stream.withColumns(
        {name: _to_microseconds(name) for name in timestamp_cols}
    ), list(key_cols)

    def update_state(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        new_rows = next(batches).drop(columns="block")
        for batch in batches:
            new_rows = combine(pd.concat([new_rows, batch.drop(columns="block")]))
        old_state = (
            pa.ipc.deserialize_pandas(state.get[0], use_threads=False)
            if state.exists
            else new_rows[:0]
        )
        new_state = combine(pd.concat([old_state, new_rows]))
        state.update(
            (pa.ipc.serialize_pandas(new_state, preserve_index=False).to_pybytes(),)
        )
        changes = pd.concat(
            [
                new_state.assign(**{TOMBSTONE_COL: False}),
                old_state.assign(**{TOMBSTONE_COL: True}),
            ]
        ).drop_duplicates(key_cols)
        yield changes[changes[key_cols[0]].isin(new_rows[key_cols[0]])]

    output_schema = StructType([*encoded_df.schema, *record(**{TOMBSTONE_COL: FLAG})])
    return (
        encoded_df.mapInPandas(lambda batches: map(combine, batches), encoded_df.schema)
        .withColumn("block", shiftright(key_cols[0], BLOCK_BITS))
        .groupBy("block")
        .applyInPandasWithState(
            update_state,
            output_schema,
            "summary binary",
            "update",
            GroupStateTimeout.NoTimeout,
        )
        .withColumns({name: _from_microseconds(name) for name in timestamp_cols})
    )


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _to_microseconds(timestamp_col: str) -> Column:
    """Convert a timestamp to epoch microseconds for ``combine``, because pandas cannot represent dates after 2262."""
    return ((col(timestamp_col) - _epoch()).cast("decimal(20,6)") * 1_000_000).cast(
        "long"
    )


def _from_microseconds(microseconds_col: str) -> Column:
    return _epoch() + col(microseconds_col) * expr("INTERVAL '0.000001' SECOND")
