"""Text quality signals, computed in pure Spark SQL without a shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit, struct

from tabscore.functions.sql_text import quoted

SIGNAL_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WORD_CHAR_PATTERN = r"[^\x20\x09-\x0D]"
_POSITION_SQL = "int(key & 4294967295)"

# Each key packs a window's hash (high 32 bits) and position (low 32 bits), so an integer sort
# groups candidate duplicates. Only those candidates are built as strings and compared.
_INTERMEDIATE_EXPRS = {
    "words": f"regexp_extract_all(text, r'{_WORD_CHAR_PATTERN}+', 0)",
    "lines": rf"filter(split(text, '\n'), line -> line RLIKE r'{_WORD_CHAR_PATTERN}')",
    "keys": """sort_array(transform(words, (word, i) ->
        shiftleft(xxhash64(word, get(words, i + 1), get(words, i + 2)), 32) | i))""",
    "windows": f"""sort_array(transform(
        filter(keys, (key, i) -> shiftright(key ^ get(keys, i - 1), 32) = 0
            OR shiftright(key ^ get(keys, i + 1), 32) = 0),
        key -> struct(
            concat_ws(' ', words[{_POSITION_SQL}], get(words, {_POSITION_SQL} + 1), get(words, {_POSITION_SQL} + 2))
                AS spelling,
            {_POSITION_SQL} AS place)))""",
}

_SIGNAL_EXPRS = {
    "n_words": "size(words)",
    "word_chars": "length(concat_ws('', words))",
    "n_symbols": "octet_length(text) - octet_length(regexp_replace(text, '[#*$%&|<>]+', ''))",
    "n_dup_lines": "size(lines) - size(array_distinct(lines))",
    "n_repeat_words": """size(array_distinct(flatten(transform(
        filter(windows, (w, i) -> w.spelling = get(windows, i - 1).spelling
            OR w.spelling = get(windows, i + 1).spelling),
        w -> array(w.place, w.place + 1, w.place + 2)))))""",
}


def compute_signals(docs: DataFrame) -> DataFrame:
    """Return each input row as the struct ``doc``, with the quality signals of its ``text``.

    Words are separated by ASCII whitespace. ``word_chars`` counts their code points,
    ``n_symbols`` the characters in ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that
    duplicate an earlier line, and ``n_repeat_words`` the words inside any 3-word window that occurs
    more than once. All signals are zero for a null text.
    """
    doc = struct(*map(quoted, docs.columns)).alias("doc")
    df = docs.select(doc, coalesce("text", lit("")).alias("text"))
    for name, sql in _INTERMEDIATE_EXPRS.items():
        df = df.withColumn(name, expr(sql))
    signals_sql = ", ".join(
        f"bigint({_SIGNAL_EXPRS[name]}) AS {name}" for name in SIGNAL_COLUMNS
    )
    # The inline() generator stops Spark from recomputing a signal for each use in a later filter.
    return df.selectExpr("doc", f"inline(array(struct({signals_sql})))")
