"""Run a Python function over the texts of a table, chunk by chunk, inside Spark's tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Characters handled at once. One longer text makes a chunk of its own, so memory follows the longest text.
CHUNK_CHARS = 2_000_000

# ASCII A-Z in lower case; every other ASCII character that is neither a letter nor a digit becomes a space.
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def chunks(texts: list[str], size: int = CHUNK_CHARS) -> Iterator[slice]:
    """Slices of ``texts`` of about ``size`` characters each."""
    if texts:
        part = [total // size for total in accumulate(map(len, texts))]
        edges = [0, *(i for i in range(1, len(part)) if part[i] != part[i - 1]), len(texts)]
        yield from (slice(a, b) for a, b in pairwise(edges))


def map_texts(
    docs: DataFrame,
    make: Callable[[], Callable[[list[str]], dict[str, list]]],
    columns: str,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per row of ``docs``: its id and the ``columns`` computed from its text.

    ``make`` is called once in each task and returns the function that turns a
    list of texts into lists of column values. A null text counts as empty. Other
    columns of ``docs`` are not read, so their names cannot clash with the result's.
    """
    read = docs.select(F.col(id_col), F.coalesce(F.col(text_col).cast("string"), F.lit("")))
    schema = StructType([docs.schema[id_col], *StructType.fromDDL(columns)])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1).to_pylist()
            for part in chunks(texts):
                made = function(texts[part])
                arrays = [ids.slice(part.start, part.stop - part.start).cast(arrow[0].type)]
                arrays += [pa.array(made[field.name], field.type) for field in list(arrow)[1:]]
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow)

    return read.mapInArrow(run, schema)


def word_bytes(text: str) -> list[bytes]:
    """Words of letters, digits and non-ASCII characters, ASCII in lower case, as UTF-8."""
    return text.encode().translate(_WORD_BYTES).split()


def hash_words(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, equal on every machine."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values over all positions."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One hash for each ordered pair of hashes."""
    return mix(left * np.uint64(0x9E3779B97F4A7C15) + right)
