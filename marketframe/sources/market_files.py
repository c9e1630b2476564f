"""Market-wide bar files as other tools write them: all tickers in one file, quoted fields, free text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.functions.columns import is_finite
from marketframe.sources.bars import PRICE_COLUMNS, bar_date

NUMBERS = [*PRICE_COLUMNS, "volume"]
REQUIRED = ["ticker", "date", *NUMBERS]
# Digits, with commas between thousands or without.
GROUPED = r"^[+-]?\d{1,3}(,\d{3})+(\.\d*)?$"


def number(text: Column) -> Column:
    """The number that ``text`` writes, with or without commas between thousands; NULL if it writes none."""
    value = F.when(text.rlike(GROUPED), F.replace(text, F.lit(","), F.lit(""))).otherwise(text).try_cast("double")
    return F.when(is_finite(value), value)


def _headers(spark: SparkSession, path: str) -> DataFrame:
    """The column names of each file: the cells of its first line."""
    text = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"),
                                        F.col("_metadata.file_block_start").alias("block"),
                                        F.monotonically_increasing_id().alias("row"))
    first = text.filter("block = 0").groupBy("file").agg(F.min_by("value", "row").alias("line"))
    names = F.transform(F.split("line", ","), lambda c: F.regexp_replace(c, r'^[\x{FEFF}\s"]+|[\s"]+$', ""))
    return first.select("file", names.alias("names"))


def read_market_files(spark: SparkSession, path: str, required=tuple(REQUIRED), text_columns=("remark",)) -> DataFrame:
    """Every line of the CSV files under ``path``, each read by the header of its own file.

    Fields may be quoted, with inner quotes doubled, and may hold commas and line breaks, but column
    names may not.  Returns ``ticker``, ``date``, prices, volume, ``text_columns`` (unchanged; NULL
    where a file lacks one) and ``reason``: NULL on good lines, else the first column that holds no
    date or number.  An empty volume is missing, not wrong.  A file that lacks a required column fails
    the read, naming the file and all columns that it lacks.

    A quoted field may span lines, so a file is read by one task; files should stay well below a
    task's share of the input.
    """
    headers = _headers(spark, path).checkpoint()
    lacks = F.array_except(F.array(*[F.lit(c) for c in required]), "names")
    faulty = headers.select("file", lacks.alias("lacks")).filter(F.size("lacks") > 0).orderBy("file").first()
    if faulty:
        raise ValueError(f"{faulty['file']} lacks the columns {', '.join(faulty['lacks'])}")
    width = headers.agg(F.max(F.size("names"))).first()[0] or 1
    cells = [f"c{i}" for i in range(width)]
    data = (spark.read.schema(", ".join(f"{c} string" for c in cells))
            .csv(path, header=True, multiLine=True, quote='"', escape='"')
            .select(F.array(*cells).alias("cells"), F.col("_metadata.file_path").alias("file")))
    cell = {c: F.get("cells", F.array_position("names", F.lit(c)).cast("int") - 1) for c in (*required, *text_columns)}
    text = {c: F.when(F.array_contains("names", c), F.coalesce(cell[c], F.lit(""))) for c in text_columns}
    lines = data.join(headers, "file").select(
        cell["ticker"].alias("ticker"), bar_date(cell["date"]).alias("date"), *[number(cell[c]).alias(c) for c in NUMBERS],
        *[value.alias(c) for c, value in text.items()], (F.coalesce(cell["volume"], F.lit("")) == "").alias("no_volume"))
    wrong = [F.when(F.col(c).isNull(), F.lit(c)) for c in ("ticker", "date", *PRICE_COLUMNS)]
    return lines.withColumn("reason", F.coalesce(*wrong, F.when(F.col("volume").isNull() & ~F.col("no_volume"), F.lit("volume")))
                            ).drop("no_volume")


def market_bars(lines: DataFrame) -> DataFrame:
    """One row per ticker and date from the good lines; of differing ones the greatest counts.

    The order of files and lines changes nothing.
    """
    good = lines.filter(F.col("reason").isNull()).drop("reason")
    values = [c for c in good.columns if c not in ("ticker", "date")]
    return good.groupBy("ticker", "date").agg(F.max(F.struct(*values)).alias("bar")).select("ticker", "date", "bar.*")
