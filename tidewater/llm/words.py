"""Cutting texts into words, on UTF-8 bytes.

Working on bytes keeps two rules cheap: only A-Z are lower-cased, and every
character outside ASCII belongs to a word.  A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tidewater.session import ship_package

#: Text that goes to a Python worker at once.  Texts differ too much in length for a number of rows.
BATCH_BYTES = 8_000_000

#: Makes Python workers hand freed memory back, instead of keeping the most that any task needed.
MEMORY = {"ARROW_DEFAULT_MEMORY_POOL": "system", "MALLOC_ARENA_MAX": "1", "MALLOC_MMAP_THRESHOLD_": "131072",
          "MALLOC_TRIM_THRESHOLD_": "131072"}

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Lower-cases A-Z and blanks every ASCII character that is neither a digit nor a letter.
LETTERS = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in LOWER)


def ready_workers(spark: SparkSession) -> None:
    """Let Python workers import this package, send them batches of bounded size, and have them free memory."""
    ship_package(spark)
    for name, value in MEMORY.items():
        spark.sparkContext.environment.setdefault(name, value)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def plain_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of digits, ASCII letters and characters outside ASCII."""
    return text.translate(LETTERS).split()


def spaced_words(text: bytes) -> list[bytes]:
    """Runs of anything but ASCII white space, unchanged."""
    return text.split()


def utf8(column: Column | str) -> Column:
    """The column as UTF-8 bytes, null as empty: what the functions here take from Spark."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit("")).cast("binary")


def column_words(text: Column) -> Column:
    """The words of ``spaced_words`` as an array, computed by Spark's own functions."""
    text = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, r"[\x20\x09-\x0D]+"))


def each_text(texts: pa.Array) -> Iterator[bytes]:
    """The texts of an Arrow batch one at a time, so that only one is copied into Python."""
    return (value.as_py() for value in texts)


def groups(texts: Iterable[bytes], size: int) -> Iterator[list[bytes]]:
    """The texts in order, in lists that end once they hold ``size`` bytes."""
    group, held = [], 0
    for text in texts:
        group.append(text)
        if (held := held + len(text)) >= size:
            yield group
            group, held = [], 0
    if group:
        yield group


def in_fold(doc_id: Column | str, folds: int, fold: int) -> Column:
    """Whether a document belongs to the given fold, by the CRC-32 of its id's digits."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))
