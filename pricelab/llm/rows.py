"""Running a Python function over the texts of a DataFrame in Arrow batches."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: Rows handed to a function at once; keeps the Python side small when texts are long.
SLICE_ROWS = 512


def slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def release_memory() -> None:
    """Give memory that is no longer used back to the system.

    Python workers outlive their tasks: what a task leaves behind would come on
    top of what the worker's next task needs.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux":
        getattr(ctypes.CDLL(None), "malloc_trim", int)(0)


def releasing(function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """The same function, which releases memory when a task's batches are done."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        release_memory()  # what the function remembered is gone by now

    return run


def map_texts(
    docs: DataFrame, keep: list[str], text: str, fields: list[tuple[str, str, pa.DataType]], make: Callable[[], Callable],
    values: Callable[[pa.Array], list] = pa.Array.to_pylist,
) -> DataFrame:
    """``keep`` columns unchanged, then one new column per entry of ``fields``.

    ``fields`` holds name, Spark type and Arrow type.  ``make`` is called once
    in each task and returns a function from a list of texts (None for null)
    to one sequence of values per field; ``values`` makes that list.
    """
    frame = docs.select(*keep, text)
    kinds = {f.name: f.dataType.simpleString() for f in frame.schema.fields}
    schema = ", ".join([f"`{k}` {kinds[k]}" for k in keep] + [f"`{name}` {kind}" for name, kind, _ in fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for part in slices(batches):
            columns = function(values(part.column(len(keep))))
            new = [x if isinstance(x, pa.Array) else pa.array(x, kind) for x, (_, _, kind) in zip(columns, fields)]
            yield pa.RecordBatch.from_arrays(
                [*(part.column(i) for i in range(len(keep))), *new], names=[*keep, *(name for name, _, _ in fields)]
            )

    return frame.mapInArrow(releasing(run), schema)
