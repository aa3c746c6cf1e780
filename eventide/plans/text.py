"""Jobs over text files ``text_lines``: tokens, word counts and an inverted index.

Lines are split on the space character only; tabs, punctuation and
non-ASCII characters stay inside tokens, and empty tokens (from leading,
trailing or repeated spaces) are dropped.  Arrival order is
``(file_name, line_no)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.hashing import abs_java_string_hash, utf16_length
from eventide.functions.parsing import trim_ws
from eventide.operators.ordering import file_blocks, running_aggregate
from eventide.sources.tables import read_table

# Characters the inverted index treats as word separators, besides the space.
INDEX_SEPARATORS = ',.;:"(){}'


def space_tokens(line) -> Column:
    """Non-empty space-separated tokens of a line, in order."""
    c = F.col(line) if isinstance(line, str) else line
    return F.filter(F.split(c, " ", -1), lambda t: t != "")


def tokenize_lines(lines: DataFrame, line: str = "line", keep: list[str] = ("file_name", "line_no")) -> DataFrame:
    """One row per token with its 1-based ``position`` among the line's kept tokens.

    Expands each line in place (``posexplode``); no shuffle.
    """
    return lines.select(*keep, F.posexplode(space_tokens(line)).alias("pos", "token")).select(
        *keep, (F.col("pos") + 1).cast("int").alias("position"), "token"
    )


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per space-separated token of every text line."""
    return tokenize_lines(read_table(spark, data_dir, "text_lines"))


TOKENIZE_SQL = """
WITH t AS (SELECT file_name, line_no, list_filter(string_split(line, ' '), lambda x: x <> '') AS toks FROM text_lines)
SELECT file_name, line_no, unnest(generate_series(1, len(toks)))::INTEGER AS position, unnest(toks) AS token
FROM t WHERE len(toks) > 0
"""


def count_words(lines: DataFrame, line: str = "line") -> DataFrame:
    """Occurrences of each token; the partial aggregate shrinks hot words before the shuffle."""
    tokens = lines.select(F.explode(space_tokens(line)).alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of occurrences of each space-separated token across all lines."""
    return count_words(read_table(spark, data_dir, "text_lines"))


WORD_COUNT_SQL = """
SELECT word, count(*) AS cnt FROM
  (SELECT unnest(list_filter(string_split(line, ' '), lambda x: x <> '')) AS word FROM text_lines)
GROUP BY word
"""


def running_word_counts(lines: DataFrame) -> DataFrame:
    """After every token occurrence, the total for that token so far in arrival order.

    A bucketed running count per word: files are cut into blocks of lines
    and scanned in parallel, so frequent words do not land in one task.
    """
    tokens = tokenize_lines(lines).withColumnRenamed("token", "word")
    bucket = F.struct(*file_blocks("file_name", "line_no"))
    counted = running_aggregate(
        tokens, ["word"], ["file_name", "line_no", "position"], bucket, {"total": ("count", F.lit(1))}
    )
    return counted.select("file_name", "line_no", "position", "word", F.col("total").cast("bigint"))


def running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per token occurrence, the updated total for that token so far."""
    return running_word_counts(read_table(spark, data_dir, "text_lines"))


RUNNING_WORD_COUNT_SQL = """
WITH t AS (SELECT file_name, line_no, list_filter(string_split(line, ' '), lambda x: x <> '') AS toks FROM text_lines),
u AS (SELECT file_name, line_no, unnest(generate_series(1, len(toks)))::INTEGER AS position, unnest(toks) AS word
      FROM t WHERE len(toks) > 0)
SELECT file_name, line_no, position, word,
       count(*) OVER (PARTITION BY word ORDER BY file_name, line_no, position
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total
FROM u
"""


def index_words(lines: DataFrame, min_length: int = 5) -> DataFrame:
    """Occurrences per ``(word, file_name)`` of words of at least ``min_length`` characters.

    Separator characters become spaces, case is kept, and length counts
    UTF-16 code units.  ``id`` is the absolute value of Java's hash of
    ``word + file_name``; ids can collide, so rows are keyed by
    ``(word, file_name)``.  The hash is computed once per distinct key,
    after the aggregate.
    """
    spaced = F.translate(F.col("line"), INDEX_SEPARATORS, " " * len(INDEX_SEPARATORS))
    words = lines.select("file_name", F.explode(space_tokens(spaced)).alias("word"))
    # length counts code points, which never exceed UTF-16 units: only short tokens need the exact count
    long_enough = (F.length("word") >= min_length) | (utf16_length(F.col("word")) >= min_length)
    counts = words.where(long_enough).groupBy("word", "file_name").agg(F.count(F.lit(1)).alias("cnt"))
    return counts.select(
        abs_java_string_hash(F.concat("word", "file_name")).alias("id"), "word", "file_name", "cnt"
    )


def inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverted index rows ``(id, word, file_name, cnt)`` computed from the text lines."""
    return index_words(read_table(spark, data_dir, "text_lines"))


def _utf16_units_sql(expr: str) -> str:
    """DuckDB expression: the UTF-16 code units of ``expr`` as a list."""
    return (
        f"flatten(list_transform(string_split({expr}, ''), lambda ch: CASE WHEN unicode(ch) > 65535 "
        "THEN [55296 + ((unicode(ch) - 65536) >> 10), 56320 + ((unicode(ch) - 65536) & 1023)] "
        "ELSE [unicode(ch)] END))"
    )


INVERTED_INDEX_SQL = f"""
WITH w AS (SELECT file_name, unnest(list_filter(string_split(translate(line, ',.;:"(){{}}', '         '), ' '),
                                                 lambda x: x <> '')) AS word FROM text_lines),
k AS (SELECT word, file_name, count(*) AS cnt FROM w
      WHERE len({_utf16_units_sql('word')}) >= 5 GROUP BY word, file_name),
h AS (SELECT *, list_reduce(list_concat([0::BIGINT], {_utf16_units_sql('word || file_name')}),
                            lambda a, u: (a * 31 + u) % 4294967296) AS hu FROM k)
SELECT CASE WHEN hu >= 2147483648 THEN 4294967296 - hu ELSE hu END AS id, word, file_name, cnt FROM h
"""

INVERTED_INDEX_UPSERT_SQL = INVERTED_INDEX_SQL


def search_documents(lines: DataFrame, max_id_bytes: int = 512) -> tuple[DataFrame, DataFrame]:
    """Search documents keyed by the line itself, and the lines whose id is too long.

    Lines that are empty or only white space are skipped.  A document's id
    is the line and its source is ``{"aaa": line}``; repeated lines give one
    document.  Ids longer than ``max_id_bytes`` in UTF-8 are rejected.
    """
    used = lines.where(trim_ws(F.col("line")) != "")
    too_long = F.octet_length("line") > max_id_bytes
    docs = (
        used.where(~too_long)
        .select(F.col("line").alias("doc_id"))
        .dropDuplicates(["doc_id"])
        .withColumn("source", F.to_json(F.struct(F.col("doc_id").alias("aaa"))))
    )
    rejects = used.where(too_long).select("file_name", "line_no", "line")
    return docs, rejects


def search_index_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents a search index holds after indexing every text line."""
    docs, _ = search_documents(read_table(spark, data_dir, "text_lines"))
    return docs
