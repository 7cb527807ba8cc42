"""CSV input and output.

* ``read_csv_inferred``: a header CSV whose column types are inferred from the
  data, with the usual missing-value tokens read as null.
* ``read_csv_typed``: a header CSV mapped by position onto a declared schema,
  in UTF-8 or a single-byte Western encoding (ISO-8859-1 / Windows-1252),
  with ``\\N`` as null and month/day/year dates parsed during the load.
* ``write_csv_ordered``: an ordered CSV folder with a header, and
  ``read_csv_with_schema`` to read such a folder back exactly.

Type inference is one aggregate pass over the string columns that counts, per
column, the values each candidate type accepts; it never samples or collects
rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from retail_spark.functions.dates import parse_mdy_date
from retail_spark.session import checkpointed

# Field texts read as missing by ``read_csv_inferred``, besides the empty field.
DEFAULT_NA_TOKENS = ("NA", "N/A", "null", "NaN", "None")

# Whole numbers, which alone may become bigint when types are inferred.
_INT_PATTERN = r"^[+-]?[0-9]+$"
# Numbers with a fraction or exponent, and infinity; not "1d", which a cast accepts.
_DOUBLE_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*([eE][+-]?[0-9]+)?|\.[0-9]+([eE][+-]?[0-9]+)?|[iI]nf(inity)?)$"


def _windows_1252_upper_half() -> tuple[str, str]:
    """Map the C1 range U+0080..U+009F (what ISO-8859-1 gives for bytes
    0x80..0x9F) to the characters Windows-1252 assigns those bytes. Bytes the
    code page leaves undefined keep their ISO-8859-1 meaning."""
    src, dst = [], []
    for b in range(0x80, 0xA0):
        try:
            ch = bytes([b]).decode("cp1252")
        except UnicodeDecodeError:
            continue
        src.append(chr(b))
        dst.append(ch)
    return "".join(src), "".join(dst)


_C1_SRC, _CP1252_DST = _windows_1252_upper_half()


def decode_windows_1252(col: str | Column) -> Column:
    """Fix text read as ISO-8859-1 from a Windows-1252 file."""
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(c, _C1_SRC, _CP1252_DST)


def _raw_reader(spark: SparkSession, multi_line: bool, sep: str = ",", quote: str = '"'):
    return (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("quote", quote)
        .option("escape", quote)
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
    )


def read_csv_inferred(
    spark: SparkSession,
    path: str,
    na_tokens: tuple[str, ...] = DEFAULT_NA_TOKENS,
    multi_line: bool = True,
) -> DataFrame:
    """Read a UTF-8 CSV with a header and infer each column's type.

    A field that is empty or exactly one of ``na_tokens`` is null. Each column
    becomes the first of boolean (``true``/``false`` in any case), bigint,
    double and string that all its non-null fields parse as. Other text is kept
    exactly, blanks and quotes included. ``multi_line`` allows quoted line
    breaks; it makes each file a single split, so large inputs should be many
    files.
    """
    raw = _raw_reader(spark, multi_line).option("inferSchema", False).csv(path)
    tokens = list(na_tokens)
    cleaned = raw.select(
        [
            F.when(
                F.col(f"`{c}`").isNull()
                | (F.col(f"`{c}`") == "")
                | F.col(f"`{c}`").isin(tokens),
                F.lit(None).cast(StringType()),
            )
            .otherwise(F.col(f"`{c}`"))
            .alias(c)
            for c in raw.columns
        ]
    )
    counts = []
    for c in cleaned.columns:
        v = F.col(f"`{c}`")
        counts += [
            F.count(v),
            F.count(F.when(F.lower(v).isin("true", "false"), 1)),
            F.count(F.when(v.rlike(_INT_PATTERN), v.try_cast(LongType()))),
            F.count(F.when(v.rlike(_DOUBLE_PATTERN), v.try_cast("double"))),
        ]
    stats = cleaned.agg(*counts).first()
    casts = []
    for i, c in enumerate(cleaned.columns):
        n, n_bool, n_long, n_double = stats[4 * i : 4 * i + 4]
        v = F.col(f"`{c}`")
        if n_bool == n:
            casts.append((F.lower(v) == "true").alias(c))
        elif n_long == n:
            casts.append(v.try_cast(LongType()).alias(c))
        elif n_double == n:
            casts.append(v.try_cast("double").alias(c))
        else:
            casts.append(v.alias(c))
    return cleaned.select(casts)


def read_csv_typed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    encoding: str = "windows-1252",
    null_token: str = "\\N",
    multi_line: bool = False,
    date_parser=parse_mdy_date,
    sep: str = ",",
    quote: str = '"',
    strict: bool = False,
) -> DataFrame:
    """Load a header CSV by column position into ``schema``.

    The header row is skipped and fields map to ``schema`` by position.
    ``null_token`` marks null; an empty field is empty text, quoted or not. With
    ``encoding`` ``windows-1252`` the bytes are read as ISO-8859-1 and the
    0x80-0x9F range is remapped to the code page's characters. Date columns of
    the schema are parsed from month/day/year text (others give null); other
    columns are cast to their declared types, an unreadable number giving null.
    ``multi_line`` allows quoted line breaks at the cost of file splitting.
    ``sep`` and ``quote`` set the delimiter and the quote character (a quote
    inside a quoted field is doubled). With ``strict``, a present field that
    does not fit its column's type fails the load, naming the column and the
    text; the typed rows are then materialised (checkpointed) so every
    column is checked, including those a query does not select.
    """
    enc = encoding.lower().replace("_", "-")
    cp1252 = enc in ("windows-1252", "cp1252")
    read_enc = "ISO-8859-1" if cp1252 or enc in ("latin1", "latin-1") else encoding
    as_text = StructType([StructField(f.name, StringType(), True) for f in schema])
    raw = (
        _raw_reader(spark, multi_line, sep, quote)
        .option("encoding", read_enc)
        .option("nullValue", _NEVER_IN_TEXT)
        .option("enforceSchema", True)
        .schema(as_text)
        .csv(path)
    )
    cols = []
    for f in schema:
        read = F.coalesce(F.col(f"`{f.name}`"), F.lit(""))
        text = F.when(read != null_token, read)
        if cp1252:
            text = decode_windows_1252(text)
        if isinstance(f.dataType, DateType):
            v = date_parser(text)
        elif isinstance(f.dataType, BooleanType):
            v = F.lower(F.trim(text)).try_cast(BooleanType())
        elif not isinstance(f.dataType, StringType):
            v = F.trim(text).try_cast(f.dataType)
        else:
            v = text
        if strict and not isinstance(f.dataType, StringType):
            message = F.concat(F.lit(f"value does not fit {f.name} ({f.dataType.simpleString()}): "), text)
            v = F.when(text.isNotNull() & v.isNull(), F.raise_error(message).cast(f.dataType)).otherwise(v)
        cols.append(v.alias(f.name))
    out = raw.select(cols)
    # A strict load materialises the typed rows, so every column is checked,
    # not only those a later projection keeps.
    return checkpointed(out) if strict else out


# Spark's CSV reader turns an unquoted empty field into its null token and a
# quoted empty field ("") into its empty-value token; with both defaulting to
# the empty string, empty text would read back as null. A null token that
# never occurs in text keeps the two apart.
_NEVER_IN_TEXT = "\u0000"


def read_csv_with_schema(
    spark: SparkSession, path: str, schema: StructType, multi_line: bool = True
) -> DataFrame:
    """Read a header CSV written by ``write_csv_ordered`` back into
    ``schema``: an empty field is null, ``""`` is empty text, and blanks,
    quotes and line breaks inside values are kept."""
    return (
        _raw_reader(spark, multi_line)
        .option("nullValue", _NEVER_IN_TEXT)
        .schema(schema)
        .csv(path)
    )


def write_csv_ordered(
    df: DataFrame, path: str, order_col: str, mode: str = "errorifexists"
) -> None:
    """Write ``df`` as a CSV folder with a header, rows in ``order_col`` order.

    The global sort range-partitions the rows, so part files follow each other
    in order and are written in parallel. Null is an empty field, empty text is
    ``""``, and blanks inside values are kept.
    """
    (
        df.orderBy(order_col)
        .write.mode(mode)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", '""')
        .csv(path)
    )
