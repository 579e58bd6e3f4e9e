"""Read a batch of landed Parquet files, tolerating schema drift and corrupt files."""

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tripstrata.functions.clock import to_utc_timestamp_ntz
from tripstrata.sources.files import Folder

RESCUED_COLUMN = "rescued_values"
READ_ERRORS = (Py4JJavaError, PySparkException)

_FOOTER_THREADS = 16
_MAX_REASON_CHARS = 500
# Matches Spark errors for unsupported Parquet types and duplicate column names.
_SCHEMA_ERROR_PATTERN = re.compile("PARQUET_TYPE_|COLUMN_ALREADY_EXISTS")


class LandedFiles:
    """A batch of Parquet files grouped by the physical schema in their footers.

    A file is marked ``unreadable`` only if it fails twice even though its bytes can be read from storage.
    Any other failure may be transient, so it is raised and the file is retried on the next run.
    """

    def __init__(self, spark: SparkSession, paths: Sequence[str]):
        self._spark = spark
        self.unreadable: dict[str, str] = {}
        with ThreadPoolExecutor(_FOOTER_THREADS) as pool:
            self._layouts = dict(zip(paths, pool.map(self._layout, paths), strict=True))

    def read(self) -> list[DataFrame]:
        """Load the readable files into one DataFrame per schema, with lowercase column names."""
        paths_by_schema = defaultdict(list)
        for path, schema in self._layouts.items():
            if path not in self.unreadable:
                paths_by_schema[schema].append(path)
        dfs = []
        for paths in paths_by_schema.values():
            try:
                dfs.append(self._read(paths))
            except READ_ERRORS as error:
                if not _SCHEMA_ERROR_PATTERN.search(str(error)):
                    raise
                self._set_aside(paths, error)
        return dfs

    def set_aside_damaged(self, failure: Exception) -> bool:
        """Rescan the files named in ``failure`` and return whether any were newly marked unreadable.

        This detects files with corrupt data but a valid footer.
        """
        initial_count = len(self.unreadable)
        for path in self._layouts.keys() - self.unreadable.keys():
            if _path_pattern(path).search(str(failure)):
                try:
                    self._read([path]).write.format("noop").mode("append").save()
                except READ_ERRORS as error:
                    self._set_aside([path], error)
        return len(self.unreadable) > initial_count

    def _layout(self, path: str) -> str | None:
        for is_retry in (False, True):
            try:
                return Folder(self._spark, path).parquet_layout()
            except READ_ERRORS as error:
                if is_retry:
                    self._set_aside([path], error)
        return None

    def _read(self, paths: Sequence[str]) -> DataFrame:
        escaped_paths = [re.sub(r"([\\{}\[\]*?])", r"\\\1", path) for path in paths]
        schema = StructType()
        for field in self._spark.read.parquet(escaped_paths[0]).schema:
            schema.add(field.name.lower(), field.dataType)
        return self._spark.read.schema(schema).parquet(*escaped_paths)

    def _set_aside(self, paths: Sequence[str], error: Exception) -> None:
        file = Folder(self._spark, paths[0])
        if file.exists():
            file.read_through()
        reason = (
            error.java_exception.getMessage()
            if isinstance(error, Py4JJavaError)
            else str(error)
        )
        self.unreadable |= dict.fromkeys(
            paths, str(reason).partition("\n")[0][:_MAX_REASON_CHARS]
        )


def _path_pattern(path: str) -> re.Pattern:
    """Build a regex that matches the file name in an error message, even if it is percent-encoded."""
    return re.compile(re.sub(r"[^A-Za-z0-9_-]+", r"[^/]+", path.rpartition("/")[2]))


def widen_type(data_type: DataType) -> DataType:
    """Return the storage type for a new column, widened to accept wider types in later files."""
    if isinstance(data_type, IntegralType):
        return LongType()
    return DoubleType() if isinstance(data_type, FloatType) else data_type


def cast_columns(df: DataFrame, target_types: Mapping[str, DataType]) -> DataFrame:
    """Cast each column to its type in ``target_types``, using UTC for TIMESTAMP to TIMESTAMP_NTZ casts.

    Original values that a cast fails to preserve are stored as JSON in ``RESCUED_COLUMN``.
    """
    columns, rescued = {}, []
    for field in df.schema:
        value = df[f"`{field.name}`"]
        source_type = field.dataType
        target_type = target_types[field.name]
        if source_type == target_type:
            continue
        if isinstance(source_type, TimestampType) and isinstance(
            target_type, TimestampNTZType
        ):
            columns[field.name] = to_utc_timestamp_ntz(value)
        else:
            columns[field.name], is_lossy = _cast_with_loss_flag(
                value, source_type, target_type
            )
            rescued.append(F.when(is_lossy, value).alias(field.name))
    if rescued:
        columns[RESCUED_COLUMN] = F.nullif(F.to_json(F.struct(*rescued)), F.lit("{}"))
    return df.withColumns(columns)


def _cast_with_loss_flag(
    value: Column, source_type: DataType, wanted: DataType
) -> tuple[Column, Column]:
    """Return ``value`` cast to ``wanted`` and a flag indicating whether the cast was lossy."""
    if isinstance(source_type, NumericType) and isinstance(wanted, NumericType):
        return value.try_cast(wanted), ~value.try_cast(wanted).try_cast(
            source_type
        ).eqNullSafe(value)
    string_value = (
        value.cast(StringType()) if isinstance(wanted, AtomicType) else F.lit(None)
    )
    return string_value.try_cast(wanted), string_value.try_cast(wanted).isNull()
