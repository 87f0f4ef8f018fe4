"""Find benchmark questions in a corpus, also when their names and numbers were changed.

Names, numbers and units become typed placeholders, so a question and its re-parameterised copy have
the same template.  Non-overlapping blocks of the documents' templates are hash-joined with every
window of the questions' templates; the documents that hit are then compared window by window, and
the values that fill a template's slots must map consistently from the question to the document.
A capital may stand for a name or only for the start of a sentence, so texts are read in several ways.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.frames import row_key

WINDOW = 5
#: Shorter questions are phrases: five-word windows cannot tell them from ordinary text, so they are searched word for word.
LEAST_WORDS = 2 * WINDOW
#: Units that count as a slot after a number.
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg ounce ounces pound pounds ton tons "
    "ml l litre litres liter liters gallon gallons second seconds minute minutes hour hours day days week "
    "weeks month months year years cent cents dollar dollars euro euros percent degree degrees"
).split()
NAME, NUMBER, UNIT = "\u0001", "\u0002", "\u0003"
#: Marks a capitalised word that may be a name or just begin a sentence.
START = "\u0004"
#: Begins an anchor that is made of values, not of placeholders.
VALUES = "\u0005"
#: Letters of scripts without spaces between words (Thai, Lao, Burmese, Khmer, Japanese, Chinese); each counts as a word.
UNSPACED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3005-\u3007\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}]"


def plain_words(text: Column) -> Column:
    """Words in lower case, joined by one space, with marks before capitalised ones; numbers keep their separators."""
    inside = F.regexp_replace(text, r"(?<= )(?=\p{Lu})(?<=[\p{Ll}\d,;] )", NAME)
    marked = F.regexp_replace(inside, r"(?=\p{Lu})(?<![\p{L}\p{N}" + NAME + "])", START)
    spaced = F.regexp_replace(F.lower(marked), UNSPACED, " $0 ")
    # A run of separators, unless it's one point or comma between digits.  A plain class is repeated here: a repeated
    # group would need the stack for each character of a long line.
    other = r"[^\p{L}\p{N}" + NAME + START + "]"
    return F.trim(F.regexp_replace(spaced, other + r"(?<!\d[.,](?=\d))" + other + "*+", " "))


def readings(words: Column) -> list[Column]:
    """The words with every capitalised one as a name, with only those inside sentences, and with none.

    The first finds other names anywhere; the others find copies whose capitals or separators differ.
    """
    return [F.translate(words, START, NAME), F.translate(words, ".," + START, "  "), F.translate(words, ".," + START + NAME, "  ")]


def template(words: Column) -> Column:
    """The words with a placeholder for every name, number and unit after a number."""
    named = F.regexp_replace(words, NAME + r"\S*", NAME)
    measured = F.regexp_replace(named, r"(?<=\d )(?:" + "|".join(sorted(UNITS, key=len, reverse=True)) + r")(?= |$)", UNIT)
    return F.regexp_replace(measured, r"(?<![^ ])\d[\d.,]*(?= |$)", NUMBER)


def with_slots(words: Column) -> Column:
    """The words with placeholders for numbers and units only: names still carry their marks."""
    units = "|".join(sorted(UNITS, key=len, reverse=True))
    measured = F.regexp_replace(words, r"(?<=\d )[" + NAME + START + "]?(?:" + units + r")(?= |$)", UNIT)
    return F.regexp_replace(measured, r"(?<![^ ])\d[\d.,]*(?= |$)", NUMBER)


def anchor_templates(slots: Column) -> Column:
    """The templates of all readings, from a text or a part of it :func:`with_slots`; without capitals there is one only."""
    named = F.array(
        F.regexp_replace(slots, "[" + NAME + START + r"]\S*+", NAME),
        F.regexp_replace(F.translate(slots, START, ""), NAME + r"\S*+", NAME),
        F.translate(slots, START + NAME, ""),
    )
    return F.when(slots.contains(NAME) | slots.contains(START), named).otherwise(F.array(slots))


def windows(df: DataFrame, *keys: str) -> DataFrame:
    """(keys, place, shape, filled): every window of a ``words`` column as template and with its values."""
    tokens = df.select(*keys, F.split("words", " ").alias("filled"), F.split(template(F.col("words")), " ").alias("shape"))
    places = F.sequence(F.lit(1), F.size("shape") - WINDOW + 1)
    return (
        tokens.where(F.size("shape") >= WINDOW)
        .select(*keys, "shape", "filled", F.explode(places).alias("place"))
        .select(*keys, "place", F.slice("shape", F.col("place"), WINDOW).alias("shape"), F.slice("filled", F.col("place"), WINDOW).alias("filled"))
    )


def find_phrases(rows: DataFrame, items: DataFrame) -> DataFrame | None:
    """(id, key, item) where a row has all words of an item of under ten words in a row, or None without such items."""
    size = F.size(F.split("words", " "))
    short = items.select("item", readings(F.col("words"))[-1].alias("words")).where((F.col("words") != "") & (size < LEAST_WORDS))
    sizes = sorted(r["size"] for r in short.select(size.alias("size")).distinct().collect())
    if not sizes:
        return None
    words = rows.select("id", "key", plain_words(F.col("text")).alias("words"))
    words = words.select("id", "key", F.split(readings(F.col("words"))[-1], " ").alias("words"))
    sized = words.select("*", F.explode(F.array(*map(F.lit, sizes))).alias("size")).where(F.size("words") >= F.col("size"))
    placed = sized.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)).alias("place"))
    phrases = placed.select("id", "key", F.array_join(F.slice("words", F.col("place"), F.col("size")), " ").alias("words"))
    hashed = [df.withColumn("hash", F.xxhash64("words")) for df in (phrases, short)]
    return hashed[0].join(hashed[1], ["hash", "words"]).select("id", "key", "item").distinct()


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text: str = "text",
    item_column: str = "item_id", item_text: str = "text", similarity: float = 0.8,
) -> DataFrame:
    """(id, key, item, similarity, changed) for every document that holds a benchmark question.

    ``similarity`` is the share of the question's five-word windows that the document has; at least
    ``similarity`` of the slot values must map to one value each.  ``changed`` tells that some values differ.
    ``key`` identifies the row's content.  Null or empty texts hold nothing; questions of under ten
    words must be there word for word; repeated rows give one result.  Other columns are ignored.
    """
    # Items may repeat an id with another text, so a question is known by both.
    items = benchmark.select(F.col(item_column).alias("item"), plain_words(F.col(item_text)).alias("words"))
    rows = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"), row_key(F.col(id_column), F.col(text)).alias("key"))
    phrases = find_phrases(rows, items)
    marked = items
    items = items.select("item", F.explode(F.array(*readings(F.col("words")))).alias("words")).distinct()
    items = items.where(F.size(F.split("words", " ")) >= LEAST_WORDS).withColumn("question", F.xxhash64("item", "words"))
    asked = windows(items, "item", "question").withColumn("hash", F.xxhash64(F.array_join("shape", " ")))

    # A share of 0.8 leaves a run of matching windows as long as a block, so one block lies in it whole.
    block = F.lit(r"(?:\S++ ){%d}\S++" % (WINDOW - 1))
    # Windows of names and numbers alone would hit any table, so there the values themselves are the anchor.
    values = F.lit(r"(?<![^ ])(?:[{0}\d]\S*+ ){{{1}}}[{0}\d]\S*+".format(NAME, WINDOW - 1))
    in_tables = F.transform(F.regexp_extract_all(readings(F.col("words"))[0], values, F.lit(0)), lambda v: F.concat(F.lit(VALUES), v))
    anchored = F.when(F.startswith("block", F.lit(VALUES)), F.array(F.translate("block", VALUES, ""))).otherwise(anchor_templates(F.col("block")))
    blocks = F.regexp_extract_all(with_slots(F.col("words")), block, F.lit(0))
    worded = F.exists("shape", lambda w: w.rlike(r"\p{L}"))
    anchors = asked.select(F.when(worded, F.col("hash")).otherwise(F.xxhash64(F.array_join("filled", " "))).alias("hash"))
    places = F.sequence(F.lit(1), F.size("shape") - WINDOW + 1)
    same_way = (
        marked.where(F.size(F.split("words", " ")) >= LEAST_WORDS)
        .select(F.explode(anchor_templates(with_slots(F.col("words")))).alias("shape")).select(F.split("shape", " ").alias("shape"))
        .select("shape", F.explode(places).alias("place")).select(F.slice("shape", F.col("place"), WINDOW).alias("shape"))
    )
    anchors = anchors.union(same_way.where(worded).select(F.xxhash64(F.array_join("shape", " ")))).distinct()
    suspects = (
        # Outer explodes: plain ones make Spark compute the blocks once more, to filter empty lists.
        rows.select("key", plain_words(F.col("text")).alias("words"))
        .select("key", F.explode_outer(F.concat(blocks, in_tables)).alias("block"))
        .select("key", F.explode_outer(anchored).alias("block"))
        .select("key", F.xxhash64("block").alias("hash"))
        .join(anchors, "hash", "left_semi")
        .select("key")
        .distinct()
    )
    suspected = rows.join(suspects, "key", "left_semi").select("id", "key", plain_words(F.col("text")).alias("words"))
    held = windows(suspected.select("id", "key", F.explode(F.array(*readings(F.col("words")))).alias("words")), "id", "key")
    held = held.select("id", "key", F.col("place").alias("at"), "filled", F.xxhash64(F.array_join("shape", " ")).alias("hash")).distinct()

    # Where several places of a document fit a window, the one with the question's own values counts, or else
    # the one that lines up with most of the question's other windows.
    same = F.col("filled") == F.col("asked")
    aligned = Window.partitionBy("id", "key", "question", "shift")
    match = F.max(F.struct(same.alias("same"), "aligned", "shift", "filled")).alias("best")
    pairs = (
        held.join(asked.select("item", "question", "place", "hash", "shape", F.col("filled").alias("asked")), "hash")
        .withColumn("shift", F.col("at") - F.col("place"))
        .withColumn("aligned", F.count("*").over(aligned))
        .groupBy("id", "key", "item", "question", "place", "shape", "asked")
        .agg(match)
    )
    slots = F.filter(
        F.transform(
            F.arrays_zip("shape", "asked", F.col("best.filled").alias("filled")),
            lambda w: F.struct(w["shape"].alias("shape"), w["asked"].alias("asked"), w["filled"].alias("filled")),
        ),
        lambda w: w["shape"].isin(NAME, NUMBER, UNIT),
    )
    found = pairs.groupBy("id", "key", "item", "question").agg(
        F.count("*").alias("matched"),
        F.array_distinct(F.flatten(F.collect_set(slots))).alias("slots"),
        F.min("best.same").alias("verbatim"),
    )
    sizes = items.select("question", (F.size(F.split("words", " ")) - WINDOW + 1).alias("size"))
    values = F.size(F.array_distinct(F.transform("slots", lambda w: F.struct(w["shape"], w["asked"]))))
    leaks = (
        found.join(sizes, "question")
        .withColumn("similarity", F.col("matched") / F.col("size"))
        .where(F.col("similarity") >= similarity)
        .where(values >= similarity * F.size("slots"))
        .select("id", "key", "item", "similarity", "verbatim")
    )
    if phrases is not None:
        leaks = leaks.union(phrases.select("*", F.lit(1.0), F.lit(True)))
    return (
        leaks.groupBy("id", "key", "item")
        .agg(F.max(F.struct("similarity", "verbatim")).alias("best"))
        .select("id", "key", "item", "best.similarity", (~F.col("best.verbatim")).alias("changed"))
    )


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the documents in which :func:`find_leaks` finds a question."""
    leaks = find_leaks(docs, benchmark, id_column, text).select("key").distinct()
    keyed = docs.withColumn("_key", row_key(F.col(id_column), F.col(text)))
    return keyed.join(leaks, F.col("_key") == F.col("key"), "left_anti").drop("_key")
