"""Landed daily bar files: validation, quarantine and de-duplication into one bars table.

A ticker's history can arrive in many overlapping files, and the later download is the newer
truth.  Lines are checked, tagged with their file's download time, and reduced to one bar per
``(ticker, date)`` by a grouped ``max_by``.  The reduction hashes on both key columns and is
pre-aggregated map-side, so a ticker that holds a large share of the lines (a benchmark fund
polled daily) spreads over many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketframe.functions.columns import nan_to_null
from marketframe.schema import DOWNLOAD_COLUMNS, RAW_BAR_COLUMNS, require_columns

PRICE_COLUMNS = ["open", "high", "low", "close"]

# Quarantine reasons, in the order they are tested.
REASON_FILE_NAME = "file_name"
REASON_DATE = "date"
REASON_MISSING = "missing"
REASON_NOT_POSITIVE = "not_positive"
REASON_RANGE = "range"


def ticker_from_file_name(file_name: str | Column) -> Column:
    """``landing/.../{TICKER}_{START}_{END}.csv`` -> ``TICKER``, case and characters kept."""
    fn = F.col(file_name) if isinstance(file_name, str) else file_name
    base = F.regexp_replace(F.substring_index(fn, "/", -1), r"\.csv$", "")
    return F.regexp_extract(base, r"^(.+)_[^_]*_[^_]*$", 1)


def bar_date(raw: str | Column) -> Column:
    """The first ten characters as ``YYYY-MM-DD``, NULL when they are not a real date."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    head = F.substring(raw, 1, 10)
    return F.when(head.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(head, "yyyy-MM-dd"))


def _reason(ticker: Column, date: Column) -> Column:
    o, h, lo, c = (F.col(x) for x in PRICE_COLUMNS)
    missing = F.lit(False)
    for x in (o, h, lo, c):
        missing = missing | x.isNull() | F.isnan(x)
    return (
        F.when(ticker == "", F.lit(REASON_FILE_NAME))
        .when(date.isNull(), F.lit(REASON_DATE))
        .when(missing, F.lit(REASON_MISSING))
        .when((o <= 0) | (h <= 0) | (lo <= 0) | (c <= 0), F.lit(REASON_NOT_POSITIVE))
        .when((h < lo) | (o < lo) | (o > h) | (c < lo) | (c > h), F.lit(REASON_RANGE))
    )


def checked_lines(raw_bars: DataFrame, downloads: DataFrame | None = None) -> DataFrame:
    """Every landed line with its ticker, parsed date, download time and quarantine reason.

    ``reason`` is NULL on good lines.  The download table has one row per file, far fewer rows
    than lines; the optimizer broadcasts it when its measured size is under the broadcast
    threshold and falls back to a sort-merge join otherwise.  Without download records all files
    count as equally old.
    """
    require_columns(raw_bars, RAW_BAR_COLUMNS, "raw bars")
    if downloads is None:
        downloads = raw_bars.sparkSession.createDataFrame([], "file_name string, downloaded_at timestamp")
    require_columns(downloads, DOWNLOAD_COLUMNS, "bar downloads")
    lines = raw_bars.select(
        "file_name", "line_no",
        bar_date("date").alias("date"),
        *[F.col(c).cast("double").alias(c) for c in PRICE_COLUMNS],
        nan_to_null(F.col("volume").cast("double")).alias("volume"),
    )
    files = downloads.select("file_name", "downloaded_at", ticker_from_file_name("file_name").alias("__file_ticker"))
    lines = lines.join(files, "file_name", "left")
    # The ticker is parsed once per download record; only lines without one parse it themselves.
    lines = lines.withColumn("ticker", F.coalesce(F.col("__file_ticker"), ticker_from_file_name("file_name")))
    lines = lines.drop("__file_ticker")
    return lines.withColumn("reason", _reason(F.col("ticker"), F.col("date")))


def quarantine(lines: DataFrame) -> DataFrame:
    """Bad lines, each once, with their file, line number and first failed check."""
    bad = lines.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "ticker", "reason")
    return bad.dropDuplicates(["file_name", "line_no"])


def latest_good_bars(lines: DataFrame) -> DataFrame:
    """One bar per ``(ticker, date)``: the good line from the newest download.

    Ties on download time go to the greater file name, then the smaller line number.  A file
    without a download record counts as the oldest.
    """
    good = lines.filter(F.col("reason").isNull())
    order = F.struct(
        F.col("downloaded_at").isNotNull().alias("known"),
        F.col("downloaded_at"),
        F.col("file_name"),
        (-F.col("line_no")).alias("neg_line"),
    )
    winner = F.max_by(F.struct(*[F.col(c) for c in PRICE_COLUMNS + ["volume"]]), order)
    return (
        good.groupBy("ticker", "date")
        .agg(winner.alias("bar"))
        .select("ticker", "date", *[F.col(f"bar.{c}").alias(c) for c in PRICE_COLUMNS + ["volume"]])
    )


def bars_from_landed(raw_bars: DataFrame, downloads: DataFrame | None = None) -> DataFrame:
    """The validated, de-duplicated bars table keyed by ``(ticker, date)``."""
    return latest_good_bars(checked_lines(raw_bars, downloads))


def read_bars_csv(spark: SparkSession, path: str, names: dict[str, str] | None = None) -> DataFrame:
    """Lines of ``{TICKER}_{START}_{END}.csv`` files, whatever the column order of each file.

    ``names`` maps further column names to the canonical ones, such as ``{"day": "date"}``.  Every
    file starts with a header, and each line is read by the header of its own file.  A file that
    lacks a required column fails the read, naming the file and all columns it lacks.  Returns the
    columns of landed lines, for :func:`checked_lines` or :func:`bars_from_landed`.  Cells may be
    quoted; one that holds no number where a number belongs, such as ``"1,010"``, is read as NULL, so
    a line without a usable price is set aside.
    """
    known = {c: c for c in RAW_BAR_COLUMNS if c not in ("file_name", "line_no")} | (names or {})
    wanted = list(dict.fromkeys(known.values()))
    text = spark.read.text(path)
    value = F.regexp_replace("value", "^\ufeff", "")
    names_in = F.array(*[F.lit(n) for n in known])
    # No cell beyond the widest header is ever asked for.
    plain = F.transform(F.split(value, ","), lambda c: F.regexp_replace(c, r'^[\s"]+|[\s"]+$', ""))
    width = text.agg(F.max(F.when(F.arrays_overlap(plain, names_in), F.size(plain)))).first()[0] or 1
    columns = [f"c{i}" for i in range(width)]
    parsed = F.from_csv(value, ", ".join(f"{c} string" for c in columns),
                        {"escape": '"', "ignoreLeadingWhiteSpace": "true", "ignoreTrailingWhiteSpace": "true"})
    cells = F.array(*[parsed[c] for c in columns])
    place = Window.partitionBy("file_name").orderBy("block", "row")
    lines = text.select(F.col("_metadata.file_path").alias("file_name"), cells.alias("cells"),
                        F.col("_metadata.file_block_start").alias("block"),
                        F.monotonically_increasing_id().alias("row"))
    lines = lines.withColumn("line_no", F.row_number().over(place) - 1)
    # A cell of a data line is a date or a number, so a line that holds a column name is a header.
    is_header = F.coalesce(F.arrays_overlap("cells", names_in), F.lit(False))
    places = [F.greatest(*[F.array_position("cells", n) for n in known if known[n] == c], F.lit(0)).alias(c)
              for c in wanted]
    headers = (lines.groupBy("file_name").agg(F.max(F.when(is_header, F.col("cells"))).alias("cells"))
               .select("file_name", *places))
    lacks = F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(0)) == 0, F.lit(c)) for c in wanted]))
    faulty = headers.select("file_name", lacks.alias("lacks")).filter(F.size("lacks") > 0).orderBy("file_name").first()
    if faulty:
        raise ValueError(f"{faulty['file_name']} lacks the columns {', '.join(faulty['lacks'])}")
    data = lines.filter(~is_header).join(headers, "file_name")
    cell = {c: F.get("cells", F.col(c).cast("int") - 1) for c in wanted}
    return data.select("file_name", "line_no", cell["date"].alias("date"),
                       *[cell[c].try_cast("double").alias(c) for c in PRICE_COLUMNS + ["volume"]])
