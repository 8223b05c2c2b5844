"""Dictionary-based tokenization, including unspaced Han text, using a lexicon table.

Every substring with the length of some lexicon word is a candidate. A join with the lexicon finds the matches,
and a fold over each text's matches selects the tokens. This scales to a lexicon of any size, and each distinct
text is tokenized only once.
"""

import re
from collections.abc import Callable, Iterator
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    get,
    length,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    sha2,
    sort_array,
    split,
    struct,
    translate,
    udtf,
    unhex,
    when,
)

from tillhouse.functions.documents import with_column_evaluated_once
from tillhouse.functions.views import is_search
from tillhouse.operators.relational import join_aggregate

HAN_RANGE = r"\x{4E00}-\x{9FFF}"

# An atom is the smallest unit of text: an ASCII alphanumeric run, one Han character, or a run of separators.
_ATOM_PATTERN = f"[A-Za-z0-9]+|[{HAN_RANGE}]|[^A-Za-z0-9{HAN_RANGE}]+"

_MAX_SERIALIZED_LEXICON_CHARS = 5_000_000

Tokenizer = Callable[[DataFrame, DataFrame], DataFrame]
"""Takes distinct (``text_id``, ``text``) rows and a lexicon, and returns ``text_id`` with a ``words`` array."""


def extract_search_phrases(views: DataFrame) -> DataFrame:
    """Return ``seq``, ``mid``, ``ts`` and the search phrase (as ``text``) for each search."""
    return views.filter(is_search()).select(
        "seq", "mid", "ts", col("page.item").alias("text")
    )


def _text_id() -> Column:
    return unhex(sha2("text", 256))


def is_han(atom: Column) -> Column:
    """Return true if the text starts with a Han character."""
    return F.ascii(atom).between(0x4E00, 0x9FFF)


def _get_han_words(lexicon: DataFrame) -> DataFrame:
    return (
        lexicon.filter(col("word").rlike(rf"^[{HAN_RANGE}]+\z"))
        .select("word")
        .distinct()
    )


def find_matches(texts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return every single atom, and every atom sequence found in the lexicon, for (``text_id``, ``atoms``) rows.

    Each match has a 0-based ``start``, a ``size`` in atoms, the ``word``, and ``known`` (true if in the lexicon).
    """
    words = _get_han_words(lexicon)
    # Safe to collect: n distinct word lengths require a lexicon of at least n * n / 2 characters.
    word_lengths = sorted({1, *words.agg(collect_set(length("word"))).first()[0]})
    start, size = col("start"), col("size")
    candidates = (
        texts.select("text_id", "atoms", posexplode("atoms").alias("start", "atom"))
        .withColumn(
            "size",
            explode(when(is_han(col("atom")), lit(word_lengths)).otherwise(lit([1]))),
        )
        .filter((size == 1) | is_han(get("atoms", start + size - 1)))
        .select(
            "text_id",
            "start",
            "size",
            array_join(F.slice("atoms", start + 1, size), "").alias("word"),
        )
    )
    joined = candidates.join(
        words.withColumn("known", lit(True)), "word", "left"
    ).fillna({"known": False})
    return joined.filter((size == 1) | col("known"))


def concat_adjacent_matches(matches: Column) -> Column:
    """Concatenate ``shown`` for each match in the array that starts where the previously selected match ended.

    Accumulates a string rather than an array because Spark copies the whole accumulator at every step.
    """

    def append_if_adjacent(acc: Column, match: Column) -> Column:
        appended = struct(
            (match["start"] + match["size"]).alias("end"),
            concat(acc["shown"], match["shown"]).alias("shown"),
        )
        return when(match["start"] == acc["end"], appended).otherwise(acc)

    return aggregate(
        matches, struct(lit(0).alias("end"), lit("").alias("shown")), append_if_adjacent
    )["shown"]


def format_token() -> Column:
    """Format a match for :func:`concat_adjacent_matches`: lowercase a word and append a space, or drop a separator."""
    word = col("word")
    lowercased = translate(word, ascii_uppercase, ascii_lowercase)
    return when(
        word.rlike(f"^[A-Za-z0-9{HAN_RANGE}]"), concat(lowercased, lit(" "))
    ).otherwise("")


def split_tokens(text: Column) -> Column:
    """Split concatenated :func:`format_token` output into an array of tokens."""
    return array_remove(split(text, " "), "")


def _segment_by_longest_match(
    texts: DataFrame, lexicon: DataFrame, token_expr: Column
) -> DataFrame:
    """Segment each text by forward maximum matching and concatenate ``token_expr`` for the selected matches."""
    matches = find_matches(
        with_column_evaluated_once(
            texts, "atoms", regexp_extract_all("text", lit(_ATOM_PATTERN), 0)
        ),
        lexicon,
    )
    match = struct("start", -col("size"), "size", token_expr.alias("shown"))
    return matches.groupBy("text_id").agg(
        concat_adjacent_matches(sort_array(collect_list(match))).alias("shown")
    )


def cut_longest_first(texts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Tokenize by forward maximum matching. This is the default :data:`Tokenizer`.

    A run of ASCII letters and digits becomes one lowercase token. In Han text, the next token is the longest
    matching lexicon word, falling back to a single character. All other characters are separators.
    """
    segmented = _segment_by_longest_match(texts, lexicon, format_token())
    return segmented.select("text_id", split_tokens(col("shown")).alias("words"))


def _with_tokens(df: DataFrame, lexicon: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    df = df.filter(col("text").isNotNull())
    tokenized = tokenizer(
        df.select("text").distinct().withColumn("text_id", _text_id()), lexicon
    )
    return join_aggregate(
        df.withColumn("text_id", _text_id()).drop("text"), tokenized, ["text_id"]
    ).drop("text_id")


def explode_words(
    df: DataFrame, lexicon: DataFrame, tokenizer: Tokenizer = cut_longest_first
) -> DataFrame:
    """Explode into one row per token, replacing ``text`` with ``word`` and its 1-based position ``pos``."""
    words = _with_tokens(df, lexicon, tokenizer).select(
        "*", posexplode_outer("words").alias("pos", "word")
    )
    return (
        words.drop("words")
        .filter(col("pos").isNotNull())
        .withColumn("pos", col("pos") + 1)
    )


def find_unknown_terms(searches: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Find out-of-vocabulary runs of two or more Han characters, as candidates to add to the lexicon."""

    def tokenize_unknown(texts: DataFrame, words: DataFrame) -> DataFrame:
        unknown_or_space = when(
            is_han(col("word")) & ~col("known"), col("word")
        ).otherwise(" ")
        unknown_terms = regexp_extract_all("shown", lit(f"[{HAN_RANGE}]{{2,}}"), 0)
        return _segment_by_longest_match(texts, words, unknown_or_space).select(
            "text_id", unknown_terms.alias("words")
        )

    terms = explode_words(searches.select("mid", "text"), lexicon, tokenize_unknown)
    return terms.groupBy(col("word").alias("term")).agg(
        count("*").alias("occurrence_ct"), count_distinct("mid").alias("device_ct")
    )


def register_split_words(
    lexicon: DataFrame,
    name: str = "split_words",
    max_characters: int = _MAX_SERIALIZED_LEXICON_CHARS,
) -> bool:
    """Expose :func:`cut_longest_first` to SQL: ``SELECT pos, word FROM t, LATERAL split_words(t.phrase)``.

    Streaming queries cannot join and aggregate inside a table function, so the lexicon is serialized with a Python
    UDTF. If the lexicon exceeds ``max_characters``, a batch-only SQL function is registered instead.
    Returns whether the registered function supports streaming.
    """
    words = _get_han_words(lexicon)
    if (words.agg(F.sum(length("word"))).first()[0] or 0) > max_characters:
        _register_sql_function(words, name)
        return False
    vocabulary = frozenset(row.word for row in words.collect())
    word_lengths = sorted({len(word) for word in vocabulary}, reverse=True)

    def tokenize(phrase: str) -> Iterator[str]:
        for latin, han in re.findall("([A-Za-z0-9]+)|([一-鿿]+)", phrase):
            if latin:
                yield latin.lower()
            start = 0
            while start < len(han):
                word = next(
                    filter(
                        vocabulary.__contains__,
                        (han[start : start + size] for size in word_lengths),
                    ),
                    han[start],
                )
                start += len(word)
                yield word

    class SplitWords:
        def eval(self, phrase: str | None) -> Iterator[tuple[int, str]]:
            yield from enumerate(tokenize(phrase or ""), 1)

    split_words_udtf = udtf(
        SplitWords, returnType="pos INT, word STRING", useArrow=False
    )
    lexicon.sparkSession.udtf.register(name, split_words_udtf.asDeterministic())
    return True


def _register_sql_function(words: DataFrame, name: str) -> None:
    """Register the tokenizer as a SQL table function, which Spark plans as a lexicon join over distinct phrases."""
    words.createOrReplaceTempView(f"{name}_lexicon")
    words.sparkSession.sql(f"DROP TEMPORARY FUNCTION IF EXISTS {name}")
    words.sparkSession.sql(rf"""
        CREATE TEMPORARY FUNCTION {name}(phrase STRING) RETURNS TABLE (pos INT, word STRING) RETURN
        SELECT place + 1, lower(piece)
        FROM (
            SELECT sort_array(collect_list(struct(c.start, -c.size AS minus_size, c.word))) AS matches
            FROM (
                SELECT start, size, array_join(slice(atoms, start + 1, size), '') AS word
                FROM (
                    SELECT regexp_extract_all(phrase, r'{_ATOM_PATTERN}', 0) AS atoms,
                           (SELECT array_union(collect_set(length(word)), array(1)) FROM {name}_lexicon) AS sizes
                )
                LATERAL VIEW posexplode(atoms) AS start, atom
                LATERAL VIEW explode(sizes) AS size
                WHERE start + size <= array_size(atoms)
            ) c
            LEFT JOIN {name}_lexicon known ON known.word = c.word
            WHERE c.size = 1 OR known.word IS NOT NULL
        )
        LATERAL VIEW posexplode(regexp_extract_all(
            aggregate(matches, struct(0 AS next, '' AS shown), (taken, m) -> if(
                m.start = taken.next,
                struct(m.start - m.minus_size AS next, taken.shown || ' ' || m.word AS shown),
                taken
            )).shown,
            r'[A-Za-z0-9{HAN_RANGE}]+',
            0
        )) AS place, piece
        """)
