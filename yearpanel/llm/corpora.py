"""What the corpus operators share: the notion of a word, and written intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from yearpanel.session import run_dir

#: Words are runs of anything but these six ASCII white-space characters.
SPACES = "\t\n\x0b\x0c\r "
#: The same characters as a pattern for Spark's split().
SPACE_PATTERN = r"[\t-\r ]+"


def split_words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8; bytes.split() cuts at exactly the characters of SPACES."""
    return (text or "").encode().split()


def word_count(text: Column) -> Column:
    """Number of words, computed by Spark; 0 for null."""
    parts = F.split(F.coalesce(text, F.lit("")), SPACE_PATTERN, -1)
    edges = (F.element_at(parts, 1) == "").cast("int") + (F.element_at(parts, -1) == "").cast("int")
    return F.greatest(F.size(parts) - edges, F.lit(0)).cast("long")


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    This cuts its lineage: a lost executor costs a re-read, not the work before it.
    """
    spark: SparkSession = df.sparkSession
    path = f"{run_dir(spark, 'llm')}/{job}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def per_text(
    docs: DataFrame, columns: list[str], measure: Callable[..., tuple], schema: str,
    using: tuple[str, ...] = ("text",),
) -> DataFrame:
    """Run ``measure`` on every text; its tuple fills ``schema`` after the carried ``columns``.

    ``measure`` gets the values of the columns ``using``. Rows stay where they are (no shuffle),
    and one text at a time is held as a Python object.
    """
    chosen = docs.select(*columns, *using)
    out = StructType([*chosen.schema[: len(columns)], *StructType.fromDDL(schema)])
    names, types = out.names, [to_arrow_type(field.dataType) for field in out]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                inputs = zip(*part.columns[len(columns) :], strict=True)
                made = zip(*(measure(*(v.as_py() for v in row)) for row in inputs), strict=True)
                arrays = [*part.columns[: len(columns)], *map(pa.array, made)]
                arrays = [a.cast(t) for a, t in zip(arrays, types, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, names=names)

    return chosen.mapInArrow(run, out)
