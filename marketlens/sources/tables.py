"""Access to the raw tables of one dataset folder.

``Tables`` reads each table with its declared schema and hands out
deduplicated frames.  Copies are removed with a keyed ``dropDuplicates``:
Spark combines copies map-side before the shuffle, so even a group of copies
holding a large share of the table never lands whole on one task.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marketlens.functions.ids import packed_id, unpacked_id
from marketlens.sources.schemas import COPY_KEYS, ID_COLUMNS, RAW_SCHEMAS, UNIQUE_TABLES


# Fields may hold line breaks; a quote inside a quoted field is doubled.
CSV_INPUT = {"header": "true", "multiLine": "true", "escape": '"', "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]"}


class MissingTableError(FileNotFoundError):
    """A raw table the analysis needs is not present."""


@dataclass
class Tables:
    """The raw tables under ``base``, one ``<name>.parquet`` each, or ``<name>.csv`` with ``suffix="csv"``.

    Each is a file or a folder of files. A CSV file is read by one task, so a large table is best given
    as a folder. CSV has no empty text: empty fields are null. With ``suffix="table"`` they are the
    catalog tables ``<base>_<name>`` that ``sources/organised.py`` writes.
    """

    spark: SparkSession
    base: str
    suffix: str = "parquet"
    _raw: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def path(self, name: str) -> str:
        return f"{self.base.rstrip('/')}/{name}.{self.suffix}"

    def _read(self, name: str) -> DataFrame:
        if self.suffix == "table":
            return self.spark.table(f"{self.base}_{name}")
        reader = self.spark.read.schema(RAW_SCHEMAS[name])
        if self.suffix == "parquet":
            return reader.parquet(self.path(name))
        texts = [f.name for f in RAW_SCHEMAS[name] if isinstance(f.dataType, StringType)]
        return reader.options(**CSV_INPUT).csv(self.path(name)).withColumns({c: F.nullif(c, F.lit("")) for c in texts})

    def raw(self, name: str) -> DataFrame:
        """The table as stored (repeats included), read with its declared schema."""
        if name not in self._raw:
            try:
                df = self._read(name)
            except Exception as exc:  # Spark reports a missing path as AnalysisException
                if any(sign in str(exc) for sign in ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND", "does not exist")):
                    raise MissingTableError(f"table '{name}' not found at {self.path(name)}") from exc
                raise
            self._raw[name] = df
        return self._raw[name]

    def clean(self, name: str, where: Column | None = None) -> DataFrame:
        """The table with identical repeated rows counted once.

        ``where`` keeps only some rows before copies are removed, so that it can reach the scan.
        """
        return self.without_copies(name, self.raw(name) if where is None else self.raw(name).where(where))

    def without_copies(self, name: str, df: DataFrame) -> DataFrame:
        """Rows taken from the table ``name``, identical repeated ones once."""
        if name in UNIQUE_TABLES or self.suffix == "table":
            return df
        keys = COPY_KEYS.get(name)
        return df.dropDuplicates(keys) if keys else df.distinct()

    # Shorthands for the deduplicated tables.
    @property
    def purchases(self) -> DataFrame:
        return self.clean("purchases")

    @property
    def buyers(self) -> DataFrame:
        return self.clean("buyers")

    @property
    def lines(self) -> DataFrame:
        return self.clean("order_lines")

    @property
    def products(self) -> DataFrame:
        return self.clean("products")

    @property
    def sellers(self) -> DataFrame:
        return self.clean("sellers")

    @property
    def payments(self) -> DataFrame:
        return self.clean("payments")

    @property
    def reviews(self) -> DataFrame:
        return self.clean("reviews")

    @property
    def geolocation(self) -> DataFrame:
        return self.clean("geolocation")

    @property
    def category_names(self) -> DataFrame:
        """Category translation, a short fixed list that Spark broadcasts by its size."""
        return self.clean("category_names")


@dataclass
class PackedTables(Tables):
    """Tables whose ids are packed (``functions/ids.py``), for work that moves many rows."""

    given: Tables | None = None

    def _read(self, name: str) -> DataFrame:
        df = self.given.raw(name)
        return df.withColumns({c: packed_id(c) for c in df.columns if c in ID_COLUMNS})


def packed(t: Tables) -> Tables:
    """``t`` with packed ids. Catalog tables stay as they are: they are stored by id, which saves moving them at all."""
    if t.suffix == "table" or isinstance(t, PackedTables):
        return t
    return PackedTables(t.spark, t.base, t.suffix, given=t)


def unpacked(df: DataFrame) -> DataFrame:
    """``df`` with its packed ids as texts again."""
    return df.withColumns({c: unpacked_id(c) for c, kind in df.dtypes if c in ID_COLUMNS and kind == "binary"})


def as_tables(spark: SparkSession, source: "str | Tables") -> Tables:
    """Accept a dataset folder or an existing ``Tables``."""
    if isinstance(source, Tables):
        return source
    return Tables(spark, str(source))
