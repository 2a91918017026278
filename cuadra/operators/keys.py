"""Surrogate key generation: persistent sequences, and IDs that continue from a table's maximum key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadra.functions.columns import ColumnOrName
from cuadra.functions.numbers import zero_if_null
from cuadra.operators.ordering import count_and_number_rows, number_rows, sort_rows
from cuadra.schema.tables import SchemaError
from cuadra.sources.warehouse import Warehouse


class KeySequence:
    """A named sequence that allocates one contiguous block of keys per load and persists the allocation."""

    def __init__(self, warehouse: Warehouse, name: str) -> None:
        self.name = name
        self._record = warehouse.record(name, "sequence")

    def create(self, start: int = 1, step: int = 1) -> "KeySequence":
        """Create the sequence if it doesn't exist. An existing sequence keeps its current value."""
        if step == 0:
            raise SchemaError(f"sequence {self.name} needs a step other than 0")
        if self._record.read() is None:
            self._record.write({"next": start, "step": step, "blocks": {}})
        return self

    def drop(self) -> None:
        """Delete the sequence's state, so that it restarts when it is created again."""
        self._record.write(None)

    def assign(
        self, df: DataFrame, column: str, order_by: Sequence[ColumnOrName], load_id: str
    ) -> DataFrame:
        """Assign the next keys to `column` in the given order.

        A retried load reuses its previously reserved block.
        """
        count, numbered_df = count_and_number_rows(sort_rows(df, *order_by), column)
        first_key, step = self._reserve(load_id, count)
        return numbered_df.withColumn(column, (F.col(column) - 1) * step + first_key)

    def _reserve(self, load_id: str, count: int) -> tuple[int, int]:
        state = self._record.read()
        if state is None:
            raise SchemaError(f"there is no sequence {self.name}")
        if load_id not in state["blocks"]:
            state["blocks"][load_id] = {"first": state["next"], "count": count}
            state["next"] += count * state["step"]
            self._record.write(state)
        block = state["blocks"][load_id]
        if count != block["count"]:
            raise SchemaError(
                f"load {load_id} took {block['count']} keys from {self.name} before, not {count}"
            )
        return block["first"], state["step"]


def assign_next_ids(
    df: DataFrame, existing_df: DataFrame, column: str, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Assign consecutive IDs in the given order, starting after the maximum existing ID, or at 1 if there is none."""
    max_id = existing_df.agg(zero_if_null(F.max(column))).scalar()
    return number_rows(df, order_by, column).withColumn(column, F.col(column) + max_id)
