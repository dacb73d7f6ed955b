"""Quality rules whose thresholds follow each language and source.

Fixed cutoffs that suit one language or site reject good text of another. Here
every rule compares a document with the distribution of its own group, taken
from quantile sketches that merge across tasks, sources and languages.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.graph import store
from cartwheel.llm.text import WHITE_SPACE, words

#: Share by which a document must exceed its group's usual range at least, by rule.
MARGINS = {
    "symbols_per_word": 0.15,
    "duplicate_line_share": 0.35,  # above one of three lines, which occurs in good short texts
    "repeated_word_share": 0.3,
    "chars_per_word": 5.0,
    "capital_share": 0.3,
}
#: Size of a group whose own limits count as much as those of its language, and of a language as much as those of all documents.
EVEN_GROUP = 100


def _sketch(name: str) -> str:
    return f"{name}_sketch"


def with_text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add word, symbol and repetition counts of a text column.

    Adds `n_words` (runs of characters other than ASCII white space),
    `word_chars` (code points in them), `n_symbols` (characters of
    `#*$%&|<>`), `n_lines` (lines with a word), `n_dup_lines` (those that equal
    an earlier one), `n_repeat_words` (words inside three-word windows that
    occur at least twice, the first occurrence included) and `n_capitals`.
    Null and empty texts count zero everywhere.

    Repeated windows are found by sorting numbers that hold a window's hash in
    the upper bits and its position in the lower ones, so the cost of a text
    grows as n log n with its length. Texts whose windows all differ skip that.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    steps = [
        {"_body": body},
        {
            "_words": words(F.col("_body")),
            "_lines": F.filter(F.split("_body", "\n"), lambda x: F.btrim(x, F.lit(WHITE_SPACE)) != ""),
        },
        {
            "n_words": F.size("_words").cast("long"),
            "_hashes": F.transform("_words", lambda w: F.xxhash64(w)),
            "_shift": F.length(F.bin(F.size("_words"))),
        },
        {
            "_triples": F.expr(
                "slice(zip_with(zip_with(_hashes, slice(_hashes, 2, size(_hashes)), (a, b) -> xxhash64(a, b)),"
                " slice(_hashes, 3, size(_hashes)), (a, b) -> xxhash64(a, b)), 1, greatest(size(_hashes) - 2, 0))"
            )
        },
        {
            "_windows": F.expr(
                "if(size(array_distinct(_triples)) = size(_triples), cast(array() as array<bigint>),"
                " sort_array(transform(_triples, (x, i) -> shiftleft(x, _shift) | i)))"
            )
        },
        {
            "_places": F.expr(
                "sort_array(transform(filter(_windows, (x, i) ->"
                " shiftright(x, _shift) <=> shiftright(get(_windows, i - 1), _shift)"
                " or shiftright(x, _shift) <=> shiftright(get(_windows, i + 1), _shift)),"
                " x -> x & (shiftleft(1L, _shift) - 1)))"
            )
        },
        {
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.regexp_count("_body", F.lit("[#*$%&|<>]")).cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": F.expr(
                "aggregate(transform(_places, (x, i) -> least(3L, coalesce(get(_places, i + 1) - x, 3L))),"
                " 0L, (a, b) -> a + b)"
            ),
            "n_capitals": F.regexp_count("_body", F.lit("\\p{Lu}")).cast("long"),
        },
    ]
    out = docs
    for step in steps:
        out = out.withColumns(step)
    return out.drop(*(k for step in steps for k in step if k.startswith("_")))


def _rules() -> dict[str, Column]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "symbols_per_word": F.col("n_symbols") / words,
        "duplicate_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "repeated_word_share": F.col("n_repeat_words") / words,
        "chars_per_word": F.col("word_chars") / words,
        "capital_share": F.col("n_capitals") / F.greatest(F.col("word_chars"), F.lit(1)),
    }


def _limits(groups: DataFrame) -> DataFrame:
    """Upper limit of each rule: six times the lower quartile distance above the median, plus the margin."""
    quantile = lambda name, rank: F.kll_sketch_get_quantile_double(_sketch(name), F.lit(rank))
    return groups.withColumns(
        {
            name: quantile(name, 0.5) + 6 * (quantile(name, 0.5) - quantile(name, 0.25)) + margin
            for name, margin in MARGINS.items()
        }
    ).drop(*map(_sketch, MARGINS))


def thresholds(measured: DataFrame) -> DataFrame:
    """Upper limits of every rule for each (`lang`, `source`), nulls being groups of their own.

    A group's own limits are blended with those of its language, and these with
    those of all documents. The more documents a group has, the more its own count.
    Sketches are built once per group; those of a language and of all
    documents are merges of them. They are approximate and partly random, so
    a limit can differ slightly between runs, and with it the verdict of a
    document that lies almost on it.
    """
    rules = _rules()
    sources = store(
        measured.groupBy("lang", "source").agg(
            F.count("*").alias("n"), *(F.kll_sketch_agg_double(c).alias(_sketch(k)) for k, c in rules.items())
        )
    )
    merged = [F.sum("n").alias("n"), *(F.kll_merge_agg_double(_sketch(k)).alias(_sketch(k)) for k in MARGINS)]
    packed = lambda t, name: _limits(t).withColumn(name, F.struct("n", *MARGINS)).drop("n", *MARGINS)
    language = packed(sources.groupBy("lang").agg(*merged), "of_language").withColumnRenamed("lang", "_lang")
    everyone = F.col("n") > 0
    overall = packed(sources.groupBy(everyone.alias("_any")).agg(*merged), "of_all")
    own = packed(sources, "own")

    def blend(name: str, of: str, wider: Column) -> Column:
        size = F.col(of)["n"]
        return (size * F.col(of)[name] + EVEN_GROUP * wider) / (size + EVEN_GROUP)

    limits = [blend(k, "own", blend(k, "of_language", F.col("of_all")[k])).alias(k) for k in MARGINS]
    return (
        own.join(language, F.col("lang").eqNullSafe(F.col("_lang")))
        .join(overall, (F.col("own.n") > 0) == F.col("_any"))
        .select("lang", "source", F.struct(*limits).alias("limits"))
    )


def judge(measured: DataFrame) -> DataFrame:
    """Add `base_failed` and `kept` to measured documents with `lang` and `source`.

    `base_failed` marks texts under 50 words or with more than half of their
    words in repeated windows. `kept` is false for those, and for texts above
    any limit of their group.
    """
    limits = store(thresholds(measured)).withColumnsRenamed({"lang": "_lang", "source": "_source"})
    same = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    words, repeated = F.col("n_words"), F.col("n_repeat_words")
    failed = (words < 50) | (100 * repeated > 50 * words)
    above = reduce(Column.__or__, (value > F.col("limits")[name] for name, value in _rules().items()))
    return (
        measured.join(limits, same)
        .withColumns({"base_failed": failed, "kept": ~failed & ~above})
        .drop("_lang", "_source", "limits")
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass the quality rules, with their columns as they are, whatever their names.

    Measured documents are stored once, since the limits need them all before
    the first can be judged. Null texts have no words and go.
    """
    rows = docs.select(F.struct(*docs.columns).alias("document"), "lang", "source", "text")
    judged = judge(store(with_text_measures(rows).drop("text")))
    return judged.where("kept").select("document.*")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text measures and verdict of every document; repeated rows are judged each, null texts fail."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang", "source", "text")
    judged = judge(store(with_text_measures(docs).drop("text")))
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *measures, "base_failed", "kept", "n_capitals")
