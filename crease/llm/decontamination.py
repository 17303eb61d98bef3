"""Benchmark questions that leaked into documents, also in part or with changed values.

Benchmarks leak in re-parameterised form: the same question with other numbers,
names or units. Both sides are reduced to templates: numbers, units of measure behind
them and capitalised words inside a sentence become placeholders of their type; other
words are lower-cased without punctuation. A capitalised word that starts a sentence may
be a name or an ordinary word, so it is tried as both. Windows of template words are
hashed and joined. Where one is shared, the two texts are lined up and compared word by
word: enough of the item must be there, and a changed value must be changed in the same
way throughout, or the match is a coincidence of form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.near_duplicates import saved
from crease.session import run_folder
from crease.sources.tables import read_table

WINDOW_WORDS = 7
MIN_COVERAGE = 0.6
# So many words in a row count as a leak however long the item is.
RUN_WORDS = 13
# Fewer ordinary words than these, with other values between them, fit by chance.
LEAST_ORDINARY = 3
# Shorter items, such as the answer "Yes", stand in many texts; they match only a text that is nothing else.
LEAST_WORDS = 5
# Abbreviated and written units of length, mass, volume, time, speed, money and share.
UNITS = ("mm", "cm", "m", "km", "inch", "inches", "feet", "foot", "mile", "miles", "meter", "meters", "metre", "metres",
         "g", "kg", "gram", "grams", "pound", "pounds", "ounce", "ounces", "ton", "tons", "ml", "l", "liter", "liters",
         "litre", "litres", "second", "seconds", "minute", "minutes", "hour", "hours", "day", "days", "week", "weeks",
         "month", "months", "year", "years", "mph", "kmh", "dollar", "dollars", "euro", "euros", "cent", "cents", "percent")
SPACE = r"[\x20\x09-\x0D]+"
# Private-use characters, which survive the removal of punctuation, stand for the placeholders.
NUMBER, UNIT, NAME = "\uE000", "\uE001", "\uE002"
# Stands before a capitalised word that may be a name or only start a sentence.
START = "\uE003"


def plain_words(text: Column) -> Column:
    """Lower-cased words of a text without punctuation and symbols."""
    bare = F.regexp_replace(F.lower(text), r"[\p{P}\p{S}]+", "")
    return F.filter(F.split(bare, SPACE), lambda word: word != "")


def with_placeholders(text: Column) -> Column:
    """A text with typed placeholders and marked sentence starts, and as many words as before."""
    numbers = F.regexp_replace(text, r"\p{N}+(?:[.,:]\p{N}+)*", NUMBER)
    units = F.regexp_replace(numbers, rf"({NUMBER}{SPACE[:-1]}?)(?:{'|'.join(UNITS)})\b", f"$1{UNIT}")
    names = F.regexp_replace(units, r"(?<=[\p{L}\p{N},;] )\p{Lu}\p{Ll}+", NAME)
    return F.regexp_replace(names, r"(?<!\p{L})(?=\p{Lu}\p{Ll})", START)


def as_word(form: Column) -> Column:
    """A template word, taken as an ordinary word where it starts a sentence."""
    return F.translate(form, START, "")


def as_name(form: Column) -> Column:
    """A template word, taken as a name where it starts a sentence."""
    return F.when(form.startswith(START), NAME).otherwise(form)


def template_windows(texts: DataFrame, size: int, shorter: list[int], as_said: bool = False) -> DataFrame:
    """``texts`` (..., text) with ``keys``: for every word, the hashes of the windows that start there.

    Windows have ``size`` template words; a shorter text has one window of all its words, a
    text without words has none. Windows of the sizes ``shorter`` are added where they hold
    enough ordinary words or are the whole text, with their own words and as templates, and
    with ``as_said`` those of ``size`` with their own words.
    """
    text = F.coalesce("text", F.lit(""))
    hashed = lambda words, form: F.transform(words, lambda word: F.xxhash64(form(word)))
    forms = texts.withColumn("forms", plain_words(with_placeholders(text)))
    rows = forms.withColumns({"as_words": hashed("forms", as_word), "as_names": hashed("forms", as_name)}
                             | ({"as_said": hashed(plain_words(text), lambda word: word)} if shorter or as_said else {}))
    window = lambda words, i, n: F.xxhash64(*[F.get(words, i + k) for k in range(n)])
    if not shorter and not as_said:
        last = F.greatest(F.size("forms") - size, F.lit(0))
        keys = F.transform(F.sequence(F.lit(0), last), lambda i: F.array_distinct(
            F.array(window("as_words", i, size), window("as_names", i, size))))
    else:
        def starting(i: Column) -> Column:
            found = [F.when((i == 0) | (i + size <= F.size("forms")), window(words, i, size))
                     for words in ("as_words", "as_names", *(["as_said"] if as_said else []))]
            for n in shorter:
                fits, whole = i + n <= F.size("forms"), (i == 0) & (F.size("forms") == n)
                if n < LEAST_WORDS:
                    found.append(F.when(whole, window("as_said", i, n)))
                    continue
                for words, last in (("as_words", NAME), ("as_names", START)):
                    ordinary = sum((~F.get("forms", i + k).rlike(f"[{NUMBER}-{last}]")).cast("int") for k in range(n))
                    enough = fits & (ordinary >= LEAST_ORDINARY)
                    found.append(F.when(enough, window(words, i, n)))
                found.append(F.when(enough | whole, window("as_said", i, n)))
            return F.array_distinct(F.array(*found))

        keys = F.transform(F.sequence(F.lit(0), F.size("forms") - 1), starting)
    return rows.withColumn("keys", F.when(F.size("forms") > 0, keys)).drop("forms", "as_words", "as_names", "as_said")


def compared(aligned: DataFrame) -> DataFrame:
    """Consistent alignments of an item with a document, with what they have in common.

    ``there`` lists the item's words found between the shared windows, ``n_there`` counts
    those found anywhere in line, and ``run`` tells whether enough of them stand in a row.
    """
    def pair(form: Column, i: Column) -> Column:
        other = F.get("doc_forms", i + F.col("shift"))
        word, name = as_word(form) == as_word(other), as_name(form) == as_name(other)
        return F.struct(i.alias("i"), F.get("item_words", i).alias("asked"), F.get("doc_words", i + F.col("shift")).alias("said"),
                        F.coalesce(word | name, F.lit(False)).alias("agrees"),
                        form.rlike(f"[{NUMBER}-{NAME}]").alias("value"), form.startswith(START).alias("start"))

    inside = lambda p: p["agrees"] & (p["i"] >= F.col("first")) & (p["i"] < F.col("end"))
    said = lambda pairs: F.array_distinct(F.transform(pairs, lambda p: F.struct(p["asked"], p["said"])))
    rows = aligned.withColumn("pairs", F.transform("item_forms", pair)).drop("item_forms", "item_words", "doc_forms", "doc_words")
    rows = rows.withColumns({"values": said(F.filter("pairs", lambda p: inside(p) & p["value"])),
                             "starts": said(F.filter("pairs", lambda p: inside(p) & p["start"]))})
    # A word that only starts sentences may be an ordinary one, which is free to differ.
    names = F.filter("starts", lambda p: F.exists("values", lambda v: v["asked"] == p["asked"]))
    rows = rows.withColumn("checked", F.array_distinct(F.concat("values", names)))
    # Consistent: no value of the item stands for two values of the document.
    consistent = F.size(F.array_distinct(F.transform("checked", lambda p: p["asked"]))) == F.size("checked")
    agreeing = F.filter("pairs", lambda p: p["agrees"])
    in_row = F.array_join(F.transform("pairs", lambda p: F.when(p["agrees"], "1").otherwise("0")), "")
    mostly_same = 2 * F.size(F.filter(agreeing, lambda p: p["asked"] == p["said"])) >= F.size(agreeing)
    return rows.where(consistent).select(
        "id", "item", F.size("pairs").alias("n_words"), F.size(agreeing).alias("n_there"),
        F.transform(F.filter("pairs", inside), lambda p: p["i"]).alias("there"),
        (in_row.contains("1" * RUN_WORDS) & mostly_same).alias("run"),
        F.size(F.filter(F.array_distinct(F.concat("values", "starts")), lambda p: p["asked"] != p["said"])).alias("changed"))


def leaked_items(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 item_column: str = "item_id", window: int = WINDOW_WORDS, coverage: float = MIN_COVERAGE) -> DataFrame:
    """(id, item, coverage, changed) for every document that holds a benchmark item or a long run of its words.

    ``coverage`` is the share of the item's words found in the document and ``changed`` the
    number of values that differ. A document and an item are compared if they share ``window``
    template words in a row, at least one of them an ordinary word, or all words of a shorter
    item. Items of values alone are found with the same values only, and items of fewer than
    five words only as whole texts. Null and empty texts match nothing, and repeated rows of
    either side add none.
    """
    folder = run_folder(docs.sparkSession, "leaked_items")
    asked = items.select(F.col(item_column).alias("item"), F.col("text").cast("string").alias("text")).distinct()
    forms = lambda text: plain_words(with_placeholders(text))
    asked = saved(asked.withColumns({"item_forms": forms(F.col("text")), "item_words": plain_words(F.col("text"))}),
                  f"{folder}/items").where(F.size("item_forms") > 0)
    length = F.size("item_forms")
    shorter = sorted(row.n for row in asked.where(length < window).select(length.alias("n")).distinct().collect())
    # An item shorter than the window has one window, of all its words, as a template and as it is.
    windows = template_windows(asked, window, []).select("item", "item_forms", "item_words", F.posexplode("keys").alias("item_at", "keys"))
    # Any list of values fits a window without ordinary words, at every place, so such windows don't count.
    ordinary = F.exists(F.slice("item_forms", F.col("item_at") + 1, window), lambda form: ~form.rlike(f"[{NUMBER}-{NAME}]"))
    windows = windows.withColumn("ordinary", ordinary)
    hashes = F.transform("item_words", lambda word: F.xxhash64(word))
    only_values = asked.where((length >= window) & ~F.exists("item_forms", lambda form: ~form.rlike(f"[{NUMBER}-{NAME}]")))
    as_said = not only_values.isEmpty()
    own_windows = F.transform(F.sequence(F.lit(0), length - window), lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(window)]))
    windows = windows.where("ordinary").select("item", "item_at", F.explode("keys").alias("key"))
    if as_said:
        windows = windows.union(only_values.select("item", F.posexplode(own_windows)))
    if shorter:
        own = F.xxhash64(*[F.get(hashes, F.lit(k)) for k in range(window)])
        windows = windows.union(asked.where(length < window).select("item", F.lit(0), own))
    windows = saved(windows.distinct(), f"{folder}/windows")
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    # The outer form keeps Spark from filtering on the size of ``keys``, which would compute them twice over.
    found = (template_windows(texts, window, shorter, as_said).select("id", F.posexplode_outer("keys").alias("at", "keys"))
                  .select("id", "at", F.explode_outer("keys").alias("key"))
                  .join(windows, "key")
                  .groupBy("id", "item", (F.col("at") - F.col("item_at")).alias("shift"))
                  .agg(F.min("item_at").alias("first"), (F.max("item_at") + window).alias("end")))
    found = saved(found, f"{folder}/found")
    # Written out, texts are split once and not for every place where an item may stand, nor for every word compared.
    split = saved(texts.join(found.select("id").distinct(), "id", "left_semi").select(
        "id", forms(F.col("text")).alias("forms"), plain_words(F.col("text")).alias("words")), f"{folder}/texts")
    beside = lambda words: F.slice(words, F.greatest("shift", F.lit(0)) + 1, length + F.least("shift", F.lit(0)))
    aligned = found.join(asked.drop("text"), "item").join(split, "id").select(
        "id", "item", "first", "end", F.least("shift", F.lit(0)).alias("shift"), "item_forms", "item_words",
        beside("forms").alias("doc_forms"), beside("words").alias("doc_words"))
    aligned = saved(aligned, f"{folder}/aligned")
    there = F.greatest(F.max("n_there"), F.size(F.array_distinct(F.flatten(F.collect_list("there")))))
    return (compared(aligned).groupBy("id", "item")
                 .agg((there / F.max("n_words")).alias("coverage"), F.min("changed").cast("bigint").alias("changed"),
                      F.max("run").alias("run"))
                 .where((F.col("coverage") >= coverage) | F.col("run"))
                 .select(F.col("id").alias(id_column), F.col("item").alias(item_column), "coverage", "changed"))


def without_leaks(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark item, columns unchanged."""
    leaks = leaked_items(docs, items, id_column, text_column).select(id_column).distinct()
    return docs.join(saved(leaks, run_folder(docs.sparkSession, "leaked_documents")), id_column, "left_anti").select(*docs.columns)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents of the corpus that hold benchmark items."""
    return leaked_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
