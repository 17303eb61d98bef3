"""Rule-based filtering with thresholds that follow each language and source.

A fixed cutoff suits one kind of text: a share of symbols that marks junk in
prose is normal in a forum on programming. Here the cutoffs come from the data.
The distribution of every measure is summarised by a quantile sketch for each
language and source. Sketches are built per task and merged, so a source of any
size passes through no single task. Few documents do not tell what is normal, so the
quantiles of a small group are blended with those of its language, and these with the
whole corpus. A document fails where it lies far outside the usual range so found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.near_duplicates import saved
from crease.llm.text_measures import text_measures
from crease.session import run_folder
from crease.sources.tables import read_table

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
# A document fails above the group's third quartile plus so many times its distance to the median.
SPREADS = 6
# A group of so many documents counts as much as the wider group around it.
EVEN_ROWS = 200
# Margins that are harmless in any group, so that uniform groups do not reject slight differences.
MARGINS = {"symbols": 0.03, "exclamations": 0.05, "dup_lines": 0.3, "word_length": 4.0}


def shares(m: str) -> dict[str, Column]:
    """Measures that are comparable between texts of any length, from the counts in column ``m``."""
    per = lambda count, total: F.coalesce(F.try_divide(F.col(f"{m}.{count}"), F.col(f"{m}.{total}")), F.lit(0.0))
    return {"symbols": per("n_symbols", "word_chars"), "exclamations": per("n_exclamations", "word_chars"),
            "dup_lines": per("n_dup_lines", "n_lines"), "word_length": per("word_chars", "n_words")}


def group_limits(measured: DataFrame, folder: str) -> DataFrame:
    """(lang, source, limits): the highest accepted value of every share in each language and source.

    ``folder`` takes the quantiles of all groups, languages and the corpus.
    """
    sketches = measured.rollup("_lang", "_source").agg(
        F.count("*").alias("rows"), *[F.kll_sketch_agg_double(value).alias(name) for name, value in shares("_measures").items()])
    quantiles = saved(sketches.select("_lang", "_source", "rows", *[
        F.kll_sketch_get_quantile_double(name, F.lit(rank)).alias(f"{name}_{part}")
        for name in MARGINS for part, rank in (("middle", 0.5), ("upper", 0.75))]), folder)
    values = [f"{name}_{part}" for name in MARGINS for part in ("middle", "upper")]

    def blended(groups: DataFrame, wider: DataFrame, on: list[str]) -> DataFrame:
        wider = wider.select(*on, *[F.col(value).alias(f"wider_{value}") for value in values])
        own = F.col("rows") / (F.col("rows") + EVEN_ROWS)
        joined = groups.join(F.broadcast(wider), on) if on else groups.crossJoin(F.broadcast(wider))
        return joined.select("_lang", "_source", "rows", *[
            (own * F.col(value) + (1 - own) * F.col(f"wider_{value}")).alias(value) for value in values])

    languages = blended(quantiles.where("_lang is not null and _source is null"), quantiles.where("_lang is null"), [])
    groups = blended(quantiles.where("_source is not null"), languages, ["_lang"])
    return groups.select("_lang", "_source", F.struct(*[
        (F.col(f"{name}_upper") + SPREADS * (F.col(f"{name}_upper") - F.col(f"{name}_middle")) + margin).alias(name)
        for name, margin in MARGINS.items()]).alias("_limits"))


def measured(docs: DataFrame, text_column: str, lang_column: str, source_column: str) -> DataFrame:
    """``docs`` with ``_measures`` and its group; null languages and sources form groups of their own."""
    group = lambda column: F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit(""))
    return docs.withColumns({"_measures": text_measures()(F.col(text_column).cast("string")),
                             "_lang": group(lang_column), "_source": group(source_column)})


def judged(rows: DataFrame, limits: DataFrame) -> DataFrame:
    """``rows`` with ``_base_failed`` and ``_kept``."""
    failed = ((F.col("_measures.n_words") < MIN_WORDS)
              | (100 * F.col("_measures.n_repeat_words") > MAX_REPEATED_PERCENT * F.col("_measures.n_words")))
    within = [value <= F.col(f"_limits.{name}") for name, value in shares("_measures").items()]
    kept = ~F.col("_base_failed")
    for condition in within:
        kept = kept & condition
    return (rows.join(limits, ["_lang", "_source"]).withColumn("_base_failed", failed).withColumn("_kept", kept))


def accepted(docs: DataFrame, text_column: str = "text", lang_column: str = "lang",
             source_column: str = "source") -> DataFrame:
    """``docs`` without the documents that the rules reject, columns unchanged.

    Null and empty texts have no words and are rejected; repeated rows share their verdict.
    """
    folder = run_folder(docs.sparkSession, "quality_rules")
    # Written with its measures, so that no text is measured for the limits and again for its verdict.
    rows = saved(measured(docs, text_column, lang_column, source_column), f"{folder}/measured")
    limits = saved(group_limits(rows, f"{folder}/quantiles"), f"{folder}/limits")
    return judged(rows, limits).where("_kept").select(*docs.columns)


def document_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    folder = run_folder(spark, "quality_rules")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")
    rows = saved(measured(docs, "text", "lang", "source").drop("text"), f"{folder}/measured")
    verdicts = judged(rows, saved(group_limits(rows, f"{folder}/quantiles"), f"{folder}/limits"))
    return verdicts.select("doc_id", "_measures.n_words", "_measures.word_chars", "_measures.n_symbols",
                           "_measures.n_dup_lines", "_measures.n_repeat_words",
                           F.col("_base_failed").alias("base_failed"), F.col("_kept").alias("kept"))
