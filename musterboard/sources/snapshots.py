"""Week snapshots as CSV files with a header, one file per region and week.

Field rules: an empty field is NULL; text that is empty or holds a comma, a
double quote or a line break is written in double quotes with quotes doubled;
``event_recurring`` is ``True``/``False``; dates are ``yyyy-MM-dd``. So NULL
and '' stay apart and leading zeros of times survive a round trip.

Both directions are Spark string expressions: files are parsed from their
text with regular expressions (records may span lines inside quotes) and
written as text lines, so no file passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from musterboard.functions.times import norm_time
from musterboard.sources.tables import SNAPSHOT_COLUMNS

# A quoted run with doubled quotes inside. Possessive repeats keep the matcher's stack flat for fields of any length.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
# One CSV record: unquoted characters other than line breaks, or quoted runs.
_RECORD = rf'(?:[^"\r\n]++|{_QUOTED})++'
# One field of a record that begins with a comma, captured with its quotes.
_FIELD = rf',({_QUOTED}|[^,"]*+)'

SNAPSHOT_FILE_COLUMNS = ["region_schema", "output_name", "saved_at", "csv_text"]


def _unquote(field: Column) -> Column:
    """A captured field as text: quoted -> unquoted with quotes undoubled, empty -> NULL."""
    inner = F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"')
    return (F.when(field.startswith('"'), inner)
            .when(field == "", F.lit(None).cast("string")).otherwise(field))


def _fields(record: Column) -> Column:
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD), 1), _unquote)


def parse_snapshot_files(files: DataFrame, normalize_time: bool = True) -> DataFrame:
    """One typed row per CSV record of each file's ``csv_text``, in header order, with the file's fields.

    ``normalize_time`` restores the four-digit form of times ('530' -> '0530')
    that spreadsheet tools strip; turn it off to read back text exactly.
    """
    recs = F.regexp_extract_all("csv_text", F.lit(_RECORD), 0)
    header = _fields(F.get(recs, 0))
    per_file = files.select("region_schema", "output_name", "saved_at", header.alias("header"), recs.alias("recs"))
    body = per_file.select("region_schema", "output_name", "saved_at", "header",
                           F.posexplode("recs").alias("pos", "rec")).where(F.col("pos") > 0)
    raw = body.select("region_schema", "output_name", "saved_at", "header",
                      _fields(F.col("rec")).alias("vals"))

    def field(name: str) -> Column:
        return F.get(F.col("vals"), (F.array_position(F.col("header"), F.lit(name)) - 1).cast("int"))  # NULL without such a column

    typed = {c: field(c) for c in SNAPSHOT_COLUMNS}
    typed["event_date"] = F.try_to_date(typed["event_date"], "yyyy-MM-dd")
    if normalize_time:
        typed["event_time"] = norm_time(typed["event_time"])
    typed["event_recurring"] = (F.when(typed["event_recurring"] == "True", F.lit(True))
                                .when(typed["event_recurring"] == "False", F.lit(False)))
    return raw.select("region_schema", "output_name", "saved_at", *[typed[c].alias(c) for c in SNAPSHOT_COLUMNS])


def _csv_field(c: Column) -> Column:
    text = c.cast("string")
    needs_quotes = (text == "") | text.rlike('[",\r\n]')
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.isNull(), F.lit("")).when(needs_quotes, quoted).otherwise(text)


def snapshot_lines(rows: DataFrame) -> Column:
    """The CSV line of a week row (no line break)."""
    vals = []
    for c in SNAPSHOT_COLUMNS:
        col = F.col(c)
        if c == "event_date":
            col = F.date_format(col, "yyyy-MM-dd")
        elif c == "event_recurring":
            col = F.when(col, F.lit("True")).when(~col, F.lit("False"))
        vals.append(_csv_field(col))
    return F.concat_ws(",", *vals)


def write_snapshot_files(rows: DataFrame, weeks: DataFrame, path: str) -> None:
    """Write one CSV file with header per (region_schema, output_name) in ``weeks``.

    A week without rows gets a header-only file. The text of a week is put
    together as one row (it is bounded by a region's venues and seven days), so
    it can't end up in two files however the rows are partitioned.
    """
    line = F.struct(F.col("event_date"), F.col("ao_channel_id"), F.col("event_time"), snapshot_lines(rows).alias("line"))
    body = (rows.select("region_schema", "output_name", line.alias("r")).groupBy("region_schema", "output_name")
            .agg(F.array_sort(F.collect_list("r")).getField("line").alias("lines")))
    header = F.array(F.lit(",".join(SNAPSHOT_COLUMNS)))
    texts = weeks.distinct().join(body, ["region_schema", "output_name"], "left").select(
        "region_schema", "output_name", F.array_join(F.concat(header, F.coalesce("lines", F.array().cast("array<string>"))), "\n").alias("value"))
    texts.write.mode("overwrite").partitionBy("region_schema", "output_name").option("lineSep", "\n").text(path)


def _path_value(path: Column, name: str) -> Column:
    """Value of a ``name=value`` folder in a file path, unescaped the way Spark escaped it."""
    raw = F.regexp_extract(path, f"/{name}=([^/]*)/", 1)
    plain = lambda x: F.url_decode(F.replace(x, F.lit("+"), F.lit("%2B")))  # a plus sign stands for itself in a path
    return plain(plain(raw))  # once for the path's own encoding, once for the folder name's


def read_snapshot_folder(spark: SparkSession, path: str, saved_at=None) -> DataFrame:
    """Read files written by ``write_snapshot_files`` back as week_snapshot_files rows.

    Region and week come from the folder names (not from inferred partition
    columns, whose type inference could turn a numeric-looking name into a number).
    """
    files = spark.read.text(path, wholetext=True).select("value", F.col("_metadata.file_path").alias("_path"))
    ts = F.current_timestamp() if saved_at is None else F.lit(saved_at).cast("timestamp")
    return files.select(_path_value(F.col("_path"), "region_schema").alias("region_schema"),
                        _path_value(F.col("_path"), "output_name").alias("output_name"),
                        ts.alias("saved_at"), F.col("value").alias("csv_text"))


def replace_snapshots(files: DataFrame, current: DataFrame, changed: DataFrame, csv_dir: str) -> DataFrame:
    """Write the rows of each changed week as a file under ``csv_dir``; returns ``files`` with those, and the other weeks' as they were."""
    write_snapshot_files(current, changed, csv_dir)
    new = read_snapshot_folder(files.sparkSession, csv_dir).select(*SNAPSHOT_FILE_COLUMNS)
    return files.join(changed, ["region_schema", "output_name"], "left_anti").select(*SNAPSHOT_FILE_COLUMNS).unionByName(new)
