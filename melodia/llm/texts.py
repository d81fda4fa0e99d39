"""Running a function of whole texts over a DataFrame, in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

ROWS_AT_ONCE = 512
WHITE_SPACE = b" \t\n\x0b\x0c\r"
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def free_name(taken: Iterable[str], name: str) -> str:
    """``name``, with underscores added until no column is called that."""
    used = {c.lower() for c in taken}
    while name.lower() in used:
        name += "_"
    return name


def utf8(column: pa.Array) -> pa.Array:
    """A string column as its UTF-8 bytes (no copy)."""
    return column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary())


def with_struct(
    docs: DataFrame,
    text: str,
    name: str,
    fields: str,
    make: Callable[[], Callable[[bytes | None], tuple]],
    keep: list[str] | None = None,
) -> DataFrame:
    """The columns ``keep`` (default: all) and a struct ``name`` computed from each row's ``text``.

    ``make()`` runs once per task and returns the function of one text's UTF-8
    bytes (None for null); its tuples hold the values of ``fields``.  Texts are
    taken a few hundred at a time, so memory follows the batch, not the table.
    """
    keep = list(docs.columns) if keep is None else list(keep)
    source = docs.select(*keep, *([] if text in keep else [text]))
    at, struct = source.columns.index(text), T.StructType.fromDDL(fields)
    schema = T.StructType([*(source.schema[c] for c in keep), T.StructField(name, struct)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [to_arrow_type(f.dataType) for f in struct]
        function = make()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                values = zip(*map(function, utf8(part.column(at)).to_pylist()), strict=True)
                arrays = [pa.array(v, k) for v, k in zip(values, kinds, strict=True)]
                made = pa.StructArray.from_arrays(arrays, names=struct.names)
                yield pa.RecordBatch.from_arrays([*part.columns[: len(keep)], made], names=[*keep, name])

    return source.mapInArrow(run, schema)
