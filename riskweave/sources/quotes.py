"""Quote deliveries: validation, quarantine, file ingest and factor scans."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.errors import PySparkTypeError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import DataType

from riskweave.sources.tables import QUOTES

#: At most so many tasks read the footers of delivered files.
FOOTER_TASKS = 1000
SHEET_FIELDS = {
    "open": "double", "high": "double", "low": "double", "close": "double", "adj_close": "double", "volume": "bigint",
}


def is_finite(col: str | Column) -> Column:
    """True for a non-null value that is neither NaN nor infinite."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def valid_quotes(quotes: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Rows with a usable adjusted close, as ``(instrument_id, trade_date, seq, value)``.

    Repeated deliveries are kept; operators that need one row per delivery
    call :func:`observations`.
    """
    return quotes.where(is_finite("adj_close")).select(
        "instrument_id", "trade_date", "seq", F.col("adj_close").alias("value"), *extra
    )


def observations(quotes: DataFrame) -> DataFrame:
    """One row per distinct valid delivery: the clean observations table.

    Weekend dates, zero prices and unknown instruments pass unchanged.  The
    distinct is hashed on all four columns, so one very active instrument is
    spread over every reducer, and exact copies are dropped map-side first.
    """
    return valid_quotes(quotes).distinct()


def quarantine_quotes(quotes: DataFrame) -> DataFrame:
    """Distinct rejected deliveries with the reason: ``missing`` or ``not_finite``."""
    return (
        quotes.where(~is_finite("adj_close"))
        .select(
            "seq",
            "instrument_id",
            "trade_date",
            F.when(F.col("adj_close").isNull(), F.lit("missing"))
            .otherwise(F.lit("not_finite"))
            .alias("reason"),
        )
        .distinct()
    )


def _check_parquet_files(spark: SparkSession, files: list[str]) -> None:
    """Raises ValueError unless every file has all columns of ``QUOTES`` with their types.

    Tasks read the footers, one row of the table of files at a time; only the
    first few misfits reach the driver.
    """
    declared = {f.name: f.dataType for f in spark.createDataFrame([], QUOTES).schema}

    def misfits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column(0).to_pylist():
                source, path = pa.fs.FileSystem.from_uri(file)
                found = {f.name: f.type for f in pq.read_schema(path, filesystem=source)}
                wrong = [name for name, kind in declared.items() if name not in found or not _same_type(found[name], kind)]
                if wrong:
                    yield pa.RecordBatch.from_pydict({"file": [file], "columns": [", ".join(wrong)]})

    table = spark.createDataFrame([(f,) for f in files], "file string").repartition(min(len(files), FOOTER_TASKS))
    if wrong := table.mapInArrow(misfits, "file string, columns string").take(5):
        raise ValueError("; ".join(f"{r.file} lacks the columns {r.columns} of the declared types" for r in wrong))


def _same_type(stored: pa.DataType, declared: DataType) -> bool:
    try:
        return from_arrow_type(stored, prefer_timestamp_ntz=True) == declared
    except PySparkTypeError:
        return False


def read_quote_files(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read delivered quote files with the declared schema.

    ``fmt="csv"`` reads a folder of CSV files with a header row (one file per
    instrument, or any other split).  A single file that doesn't fit the schema
    aborts the load rather than turning into nulls: a Parquet file when a column
    is missing or has another type, a CSV file at the first value that can't be
    parsed, also in a column that the caller doesn't use.
    """
    if fmt == "parquet":
        rows = spark.read.schema(QUOTES).parquet(path)
        if files := rows.inputFiles():
            _check_parquet_files(spark, files)
        return rows
    if fmt == "csv":
        rows = (
            spark.read.schema(QUOTES)
            .option("header", True)
            .option("mode", "FAILFAST")
            .option("enforceSchema", False)
            .option("nanValue", "NaN")
            .option("positiveInf", "Infinity")
            .option("negativeInf", "-Infinity")
            .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
            .csv(path)
        )
        # True for every row, but it makes the reader parse all columns.
        return rows.where(F.size(F.array(*(F.col(c).isNull() for c in rows.columns))) == len(rows.columns))
    raise ValueError(f"unknown quote file format: {fmt}")


def write_quote_csv(quotes: DataFrame, path: str) -> None:
    """Write quotes as CSV files with a header, one folder of files per call."""
    (
        quotes.write.mode("error")
        .option("header", True)
        .option("nanValue", "NaN")
        .option("positiveInf", "Infinity")
        .option("negativeInf", "-Infinity")
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        .csv(path)
    )


def factor_list(factor_names: DataFrame) -> list[dict]:
    """The model's factors in position order.

    The factor set defines the model (3K+1 regression terms, K scenario
    columns), so it is read once on the driver.
    """
    rows = factor_names.select("symbol", "name", "position", "chart_scale").orderBy("position").collect()
    return [r.asDict() for r in rows]


def scan_named_factors(factor_quotes: DataFrame, factor_names: DataFrame, start, end) -> DataFrame:
    """Factor quotes of all named factors with ``start <= trade_date < end``, all columns."""
    in_range = factor_quotes.where(
        (F.col("trade_date") >= F.lit(start).cast("date")) & (F.col("trade_date") < F.lit(end).cast("date"))
    )
    return in_range.join(factor_names.select("symbol"), "symbol", "left_semi")


def unpivot_sheets(sheets: DataFrame) -> DataFrame:
    """Long factor quotes from wide sheets with columns named ``FIELD_SYMBOL``.

    Of a trade date's rows only the one with the largest ``sheet_id`` counts.
    NaN counts as empty and comes out as null; a symbol without any value on
    a date has no row for it.  Symbols are taken from the column names.
    """
    named = re.compile(f"({'|'.join(sorted(SHEET_FIELDS, key=len, reverse=True))})_(.+)")
    cells = {m.groups(): c for c in sheets.columns if (m := named.fullmatch(c))}
    value = lambda field, symbol: (
        F.when(~F.isnan(F.col(f"last.`{cells[field, symbol]}`").cast("double")), F.col(f"last.`{cells[field, symbol]}`"))
        if (field, symbol) in cells else F.lit(None)
    )
    quotes = [
        F.struct(F.lit(symbol).alias("symbol"), *(value(f, symbol).cast(kind).alias(f) for f, kind in SHEET_FIELDS.items()))
        for symbol in sorted({symbol for _, symbol in cells})
    ]
    latest = sheets.groupBy("trade_date").agg(F.max_by(F.struct(*(f"`{c}`" for c in cells.values())), "sheet_id").alias("last"))
    rows = latest.select("trade_date", F.explode(F.array(*quotes)).alias("q"))
    filled = F.coalesce(*(F.col(f"q.{f}").cast("double") for f in SHEET_FIELDS)).isNotNull()
    return rows.where(filled).select("q.symbol", "trade_date", *(f"q.{f}" for f in SHEET_FIELDS))


def scan_factor_quotes(factor_quotes: DataFrame, symbols: list[str], start, end) -> DataFrame:
    """Factor quotes of ``symbols`` with ``start <= trade_date < end``, all columns.

    The symbol list and the range become Parquet filters on the scan.
    """
    return factor_quotes.where(
        F.col("symbol").isin(list(symbols))
        & (F.col("trade_date") >= F.lit(start).cast("date"))
        & (F.col("trade_date") < F.lit(end).cast("date"))
    )


def select_price_field(factor_quotes: DataFrame, factor_names: DataFrame) -> DataFrame:
    """Adjusted close of each model-factor quote with its display name and position."""
    names = factor_names.select("symbol", "name", "position")
    return factor_quotes.join(F.broadcast(names), "symbol").select(
        "symbol", "name", "position", "trade_date", "adj_close"
    )


def factor_observations(factor_quotes: DataFrame, symbols: list[str], start, end) -> DataFrame:
    """Valid factor quotes in ``[start, end)`` as ``(symbol, trade_date, value)``."""
    return (
        scan_factor_quotes(factor_quotes.select("symbol", "trade_date", "adj_close"), symbols, start, end)
        .where(is_finite("adj_close"))
        .select("symbol", "trade_date", F.col("adj_close").alias("value"))
    )
