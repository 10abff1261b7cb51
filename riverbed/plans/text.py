"""Text jobs over lines of files: word counts, word filters, case mapping,
line metrics, labelled inspection and log error counts.

Each job has a builder that takes DataFrames (so it serves tables and
streams alike), a query over the stored tables, and, where the output is
fully determined, reference SQL for DuckDB over the same tables.

Word counts explode tokens and aggregate with a partial (map-side) count, so
a very frequent word costs one row per map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.functions.format import key_value_line, labelled
from riverbed.functions.records import ISO_INSTANT_PATTERN
from riverbed.functions.text import (
    split_on,
    tokenize_ascii,
    tokenize_ascii_keep_empty,
    tokenize_whitespace,
    normalize_token,
    upper_text,
)
from riverbed.operators.aggregate import count_if_global, count_per_element
from riverbed.operators.metrics import counter, distribution, metrics_row, observed
from riverbed.operators.routing import flat_map
from riverbed.operators.windows import windowed_counts
from riverbed.sinks.console import render
from riverbed.sinks.files import write_text_lines
from riverbed.plans.sql_parts import DUCK_ASCII_SPACE_RUN, DUCK_EPOCH, DUCK_WHITE_SPACE, DUCK_WHITE_SPACE_RUN
from riverbed.session import job
from riverbed.sources.tables import read_table
from riverbed.sources.text import text_lines

# --- word counts ----------------------------------------------------------


def count_words(lines: DataFrame, tokens: Column, name: str = "word") -> DataFrame:
    """The reusable count transform: explode tokens, count each distinct one."""
    return count_per_element(flat_map(lines, tokens, name), name, "count")


def word_count(lines: DataFrame, line: str = "line") -> DataFrame:
    """Case-sensitive word frequencies; words split on any Unicode white space."""
    return count_words(lines, tokenize_whitespace(line))


def word_count_ascii(lines: DataFrame, line: str = "line") -> DataFrame:
    """Word frequencies where only ASCII white space separates words."""
    return count_words(lines, tokenize_ascii(line))


def word_count_keep_empty(lines: DataFrame, line: str = "line") -> DataFrame:
    """Token frequencies from a Java-style split on ASCII white-space runs, empty tokens kept."""
    return count_words(lines, tokenize_ascii_keep_empty(line))


def word_count_normalized(lines: DataFrame, line: str = "line") -> DataFrame:
    """Word frequencies ignoring case and the marks . , ! ? at word edges."""
    words = flat_map(lines, tokenize_whitespace(line), "raw")
    return count_per_element(words.select(normalize_token("raw").alias("word")), "word", "count")


def word_count_lines(counts: DataFrame) -> DataFrame:
    """'word: count' text lines."""
    return counts.select(key_value_line("word", "count").alias("value"))


def run_word_count(spark: SparkSession, path: str, output: str, shards: int | None = None,
                   tokenizer: str = "unicode") -> None:
    """Read text files by path or glob, count words, write 'word: count' lines."""
    lines = text_lines(spark, path)
    counts = {"unicode": word_count, "ascii": word_count_ascii, "keep_empty": word_count_keep_empty}[tokenizer](lines)
    write_text_lines(word_count_lines(counts), "value", output, shards)


@job
def word_count_query(spark: SparkSession, root: str) -> DataFrame:
    return word_count(read_table(spark, root, "corpus_lines", ["line"]))


@job
def word_count_ascii_query(spark: SparkSession, root: str) -> DataFrame:
    return word_count_ascii(read_table(spark, root, "corpus_lines", ["line"]))


@job
def word_count_keep_empty_query(spark: SparkSession, root: str) -> DataFrame:
    return word_count_keep_empty(read_table(spark, root, "corpus_lines", ["line"]))


@job
def word_count_normalized_query(spark: SparkSession, root: str) -> DataFrame:
    return word_count_normalized(read_table(spark, root, "corpus_lines", ["line"]))


_DUCK_WS = DUCK_WHITE_SPACE_RUN
_DUCK_ASCII = DUCK_ASCII_SPACE_RUN

WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_split_to_array(line, '{_DUCK_WS}')) AS word FROM corpus_lines)
WHERE word <> ''
GROUP BY word
"""

WORD_COUNT_ASCII_SQL = f"""
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_split_to_array(line, '{_DUCK_ASCII}')) AS word FROM corpus_lines)
WHERE word <> ''
GROUP BY word
"""

WORD_COUNT_KEEP_EMPTY_SQL = f"""
WITH pieces AS (
  SELECT line, regexp_split_to_array(line, '{_DUCK_ASCII}') AS p FROM corpus_lines
), tokens AS (
  SELECT CASE
    WHEN line = '' THEN ['']
    WHEN regexp_full_match(line, '{_DUCK_ASCII}') THEN []::VARCHAR[]
    WHEN p[len(p)] = '' THEN p[1:len(p) - 1]
    ELSE p END AS t
  FROM pieces
)
SELECT word, count(*) AS count FROM (SELECT unnest(t) AS word FROM tokens) GROUP BY word
"""

WORD_COUNT_NORMALIZED_SQL = f"""
SELECT word, count(*) AS count
FROM (
  SELECT trim(lower(w), '.,!?') AS word
  FROM (SELECT unnest(regexp_split_to_array(line, '{_DUCK_WS}')) AS w FROM corpus_lines)
  WHERE w <> ''
)
GROUP BY word
"""

# --- word filters, splitting and case --------------------------------------


def long_words(lines: DataFrame, min_length: int = 3) -> DataFrame:
    """Words longer than ``min_length`` code points, one row per occurrence, with their position."""
    words = flat_map(lines, tokenize_whitespace("line"), "word", keep=["file_path", "line_no"], position="position",
                     base=1)
    return words.where(F.length("word") > min_length)


@job
def long_words_query(spark: SparkSession, root: str) -> DataFrame:
    return long_words(read_table(spark, root, "corpus_lines", ["file_path", "line_no", "line"]))


LONG_WORDS_SQL = f"""
SELECT file_path, line_no, CAST(i AS INTEGER) AS position, word
FROM (
  SELECT file_path, line_no, unnest(ws) AS word, unnest(range(1, len(ws) + 1)) AS i
  FROM (
    SELECT file_path, line_no, list_filter(regexp_split_to_array(line, '{_DUCK_WS}'), lambda x: x <> '') AS ws
    FROM corpus_lines
  )
)
WHERE length(word) > 3
"""


def split_on_space(lines: DataFrame) -> DataFrame:
    """Every piece between single U+0020 spaces, empty pieces kept, 0-based index."""
    return flat_map(lines, split_on("line", " "), "piece", keep=["file_path", "line_no"], position="piece_index")


@job
def split_on_space_query(spark: SparkSession, root: str) -> DataFrame:
    return split_on_space(read_table(spark, root, "corpus_lines", ["file_path", "line_no", "line"]))


SPLIT_ON_SPACE_SQL = """
SELECT file_path, line_no, CAST(i - 1 AS INTEGER) AS piece_index, piece
FROM (
  SELECT file_path, line_no, unnest(p) AS piece, unnest(range(1, len(p) + 1)) AS i
  FROM (SELECT file_path, line_no, string_split(line, ' ') AS p FROM corpus_lines)
)
"""


def uppercase_lines(lines: DataFrame) -> DataFrame:
    """Each line upper-cased with the full Unicode case mapping."""
    return lines.select("file_path", "line_no", upper_text("line").alias("line_upper"))


@job
def uppercase_lines_query(spark: SparkSession, root: str) -> DataFrame:
    return uppercase_lines(read_table(spark, root, "corpus_lines", ["file_path", "line_no", "line"]))


# DuckDB's upper() maps 'ß' to 'ẞ'; the full case mapping gives 'SS'.
UPPERCASE_LINES_SQL = """
SELECT file_path, line_no, upper(replace(line, 'ß', 'SS')) AS line_upper FROM corpus_lines
"""

# --- line metrics ------------------------------------------------------------


def line_length_metric_columns(line: str = "line") -> dict[str, Column]:
    return {"processed_count": counter(), **distribution(F.length(line), "length")}


def uppercase_with_metrics(lines: DataFrame, line: str = "line"):
    """The upper-cased lines as the main output, with a processed counter and
    the length distribution of the original lines attached as an Observation."""
    upper = lines.withColumn("line_upper", upper_text(line))
    return observed(upper, "line_metrics", line_length_metric_columns(line))


def line_length_metrics(lines: DataFrame, line: str = "line") -> DataFrame:
    """The counter and length distribution as one row."""
    m = metrics_row(lines, line_length_metric_columns(line))
    return m.select(
        F.col("processed_count").cast("bigint").alias("processed_count"),
        F.col("length_count").cast("bigint").alias("length_count"),
        "length_sum", "length_min", "length_max", "length_mean",
    )


def run_uppercase_with_metrics(lines: DataFrame, output: str) -> dict:
    """Write the upper-cased lines and return the metrics collected on the way."""
    upper, obs = uppercase_with_metrics(lines)
    write_text_lines(upper, "line_upper", output)
    return obs.get


@job
def line_length_metrics_query(spark: SparkSession, root: str) -> DataFrame:
    return line_length_metrics(read_table(spark, root, "corpus_lines", ["line"]))


LINE_LENGTH_METRICS_SQL = """
SELECT count(*) AS processed_count, count(line) AS length_count,
       coalesce(sum(length(line)), 0) AS length_sum, min(length(line)) AS length_min,
       max(length(line)) AS length_max, avg(length(line)) AS length_mean
FROM corpus_lines
"""

# --- labelled inspection -----------------------------------------------------


def labelled_lines(lines: DataFrame, label: str = "corpus") -> DataFrame:
    """The rows unchanged plus ``rendered = label + ': ' + line``."""
    return render(lines.select("file_path", "line_no", "line"), label, "line")


def run_labelled_lines(lines: DataFrame, log_path: str, label: str = "corpus") -> DataFrame:
    """Write every rendered row to a text log, and pass the rows on."""
    out = labelled_lines(lines, label)
    write_text_lines(out, "rendered", log_path)
    return out


@job
def labelled_lines_query(spark: SparkSession, root: str) -> DataFrame:
    return labelled_lines(read_table(spark, root, "corpus_lines", ["file_path", "line_no", "line"]))


LABELLED_LINES_SQL = """
SELECT file_path, line_no, line, 'corpus: ' || line AS rendered FROM corpus_lines
"""

# --- log errors --------------------------------------------------------------

# Case-sensitive marker of an error log line.
ERROR_MARKER = "ERROR"


def log_error_count(lines: DataFrame, line: str = "line", marker: str = ERROR_MARKER) -> DataFrame:
    """One row: the number of lines containing the case-sensitive marker (0 when none)."""
    return count_if_global(lines, F.col(line).contains(marker), "error_lines")


def run_log_error_count(spark: SparkSession, glob: str, output: str) -> None:
    """Count error lines across log files named by a glob; write the total as one text line."""
    total = log_error_count(text_lines(spark, glob))
    write_text_lines(total, F.col("error_lines").cast("string"), output, shards=1)


@job
def log_error_count_query(spark: SparkSession, root: str) -> DataFrame:
    return log_error_count(read_table(spark, root, "log_lines", ["line"]))


LOG_ERROR_COUNT_SQL = """
SELECT count(*) FILTER (WHERE contains(line, 'ERROR')) AS error_lines FROM log_lines
"""


def log_errors_per_minute(lines: DataFrame) -> DataFrame:
    """Error lines per host and one-minute window of the time written at the start of the line."""
    first = F.regexp_extract(F.col("line"), r"^[\p{IsWhite_Space}\x1c-\x1f]*([^\p{IsWhite_Space}\x1c-\x1f]+)", 1)
    stamped = lines.select(
        F.get(F.split("file_path", "/", -1), 1).alias("host"),
        F.when(F.regexp_like(first, F.lit(ISO_INSTANT_PATTERN)), first.try_cast("timestamp")).alias("ts"),
        F.col("line").contains(ERROR_MARKER).alias("is_error"),
    )
    errors = stamped.where(F.col("is_error") & F.col("ts").isNotNull())
    return windowed_counts(errors, "host", "ts", 60, name="error_lines")


@job
def log_errors_per_minute_query(spark: SparkSession, root: str) -> DataFrame:
    return log_errors_per_minute(read_table(spark, root, "log_lines", ["file_path", "line"]))


LOG_ERRORS_PER_MINUTE_SQL = rf"""
WITH s AS (
  SELECT split_part(file_path, '/', 2) AS host,
         regexp_extract(line, '^{DUCK_WHITE_SPACE}*([^{DUCK_WHITE_SPACE[1:-1]}]+)', 1) AS f,
         line
  FROM log_lines
), t AS (
  SELECT host, CAST(f AS TIMESTAMPTZ) AS ts FROM s
  WHERE contains(line, 'ERROR')
    AND regexp_full_match(f, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\.[0-9]+)?(Z|[+-][0-9]{{2}}:[0-9]{{2}})')
)
SELECT host, time_bucket(INTERVAL 60 SECOND, ts, {DUCK_EPOCH}) AS window_start,
       time_bucket(INTERVAL 60 SECOND, ts, {DUCK_EPOCH}) + INTERVAL 60 SECOND AS window_end,
       count(*) AS error_lines
FROM t GROUP BY 1, 2, 3
"""
