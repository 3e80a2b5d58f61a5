"""Benchmark decontamination by winnowing, in DataFrame operations only.

A document is contaminated where it repeats a passage of a benchmark item: a
window of 13 words, or the whole item if it has fewer.  Winnowing keeps, of
every 8 neighbouring hashes of 6 words, only the smallest one.  Six and eight
make 13, so whatever 13 words a document shares with an item, both keep the
same hash at the same place in them.  Joining these few hashes therefore finds
every shared window; each hit is extended to its 13 words and compared word by
word.  Items of fewer than 13 words are looked up by a hash of all their words.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from provtypes.llm.rows import carried, restored
from provtypes.operators.lineage import materialise

GRAM, WINDOW = 6, 8
SPAN = GRAM + WINDOW - 1
#: A fingerprint packs 36 bits of hash above 27 bits of position.
PLACE = 27
#: Benchmark windows up to this number are broadcast; more are shuffled.
BROADCAST_ROWS = 200_000

_UPPER = "".join(map(chr, range(65, 91)))
_APART = "".join(chr(c) for c in range(128) if not chr(c).isalnum() and c != 32)


def words(text: Column) -> Column:
    """The words of a text: runs of ASCII letters and digits and of all
    characters beyond ASCII, with A-Z lower-cased.  Null has no words."""
    plain = F.translate(F.coalesce(text, F.lit("")), _UPPER + _APART, _UPPER.lower() + " " * len(_APART))
    return F.array_remove(F.split(plain, " "), "")


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once for the row, however often
    ``use`` reads it; a plain column could be put in place at every use."""
    return F.transform(F.array(value), use)[0]


def _later(array: Column, by: int) -> Column:
    """``array`` without its first ``by`` elements."""
    return F.slice(array, by + 1, F.greatest(F.size(array) - by, F.lit(0)))


def _joined(left: Column, right: Column) -> Column:
    """Hashes of two neighbouring runs of words each, while both are there."""
    return F.zip_with(F.slice(left, 1, F.size(right)), right, lambda a, b: F.xxhash64(a, b))


def _least(array: Column, by: int) -> Column:
    """Smallest of each element and the one ``by`` places later, if there."""
    return bound(array, lambda x: F.zip_with(x, _later(x, by), lambda a, b: F.least(a, b)))


def _placed(grams: Column) -> Column:
    """36 bits of each hash with its position."""
    return F.transform(grams, lambda h, i: F.shiftleft(F.shiftrightunsigned(h, 64 - 36), PLACE).bitwiseOR(i.cast("long")))


def fingerprints(words: Column) -> Column:
    """The winnowed fingerprints of an array of words: of every window of 8
    neighbouring hashes of 6 words the smallest, the first of equal ones."""

    def six(two: Column) -> Column:
        return bound(_joined(two, _later(two, 2)), lambda four: _joined(four, _later(two, 4)))

    two = bound(F.transform(words, lambda w: F.xxhash64(w)), lambda one: _joined(one, _later(one, 1)))
    grams = _placed(bound(two, six))
    return F.array_distinct(_least(_least(_least(grams, 1), 2), 4))


def _hash_of(fingerprint: str) -> Column:
    return F.shiftright(fingerprint, PLACE)


def _place_of(fingerprint: str) -> Column:
    return F.col(fingerprint).bitwiseAND((1 << PLACE) - 1).cast("int")


def benchmark_windows(items: DataFrame, item: str = "item_id", text: str = "text") -> DataFrame:
    """``hash, offset, span, passage, items``: every distinct window of the
    items with the fingerprint to look for, its place in the window, the number
    of words, the words themselves and the items that hold it."""
    parts = items.select(F.col(item).cast("string").alias("item"), words(F.col(text)).alias("w")).where("size(w) > 0")
    spans = parts.select(
        "item",
        F.explode(F.expr(f"transform(sequence(0, greatest(size(w) - {SPAN}, 0)), i -> slice(w, i + 1, {SPAN}))")).alias("words"),
    )
    distinct = spans.groupBy("words").agg(F.array_sort(F.collect_set("item")).alias("items"))
    short = F.size("words") < SPAN
    return distinct.withColumn("kept", fingerprints(F.col("words"))).select(
        F.when(short, short_hash(F.col("words"))).otherwise(F.shiftright(F.col("kept")[0], PLACE)).alias("hash"),
        F.when(short, 0).otherwise(F.col("kept")[0].bitwiseAND((1 << PLACE) - 1)).cast("int").alias("offset"),
        F.size("words").alias("span"),
        F.array_join("words", " ").alias("passage"),
        "items",
    )


def short_hash(words: Column) -> Column:
    """Hash of a whole short item; negative, so apart from the fingerprints."""
    return -F.shiftrightunsigned(F.xxhash64(words), 2) - 1


def contamination(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` (words inside a window that occurs
    in the document), ``items`` (identifiers of the items whose windows occur,
    as sorted strings) and ``contaminated`` (at least one word in twenty hit).

    Null texts have no words and are never contaminated, nor is an empty
    benchmark found anywhere.  Items without an identifier count as hits but
    are not listed.  Rows that share a key are each judged by their own text."""
    windows = materialise(benchmark_windows(items, item, item_text), "benchmark-windows")
    n_windows, short = windows.agg(F.count("*"), F.collect_set(F.when(F.col("span") < SPAN, F.col("span")))).first()
    sought = windows.select("hash", "offset", "span", "passage", "items")
    if n_windows <= BROADCAST_ROWS:
        sought = F.broadcast(sought)

    worded = docs.select(F.col(key).alias("_key"), words(F.col(text)).alias("words"))
    found = worded.select("_key", F.explode(fingerprints(F.col("words"))).alias("fp")).select("_key", _hash_of("fp").alias("hash"), _place_of("fp").alias("at"))
    for span in sorted(short):  # at most one pass for each length below 13
        grams = F.expr(f"transform(sequence(0, size(words) - {span}), i -> slice(words, i + 1, {span}))")
        some = worded.where(F.size("words") >= span).select("_key", F.posexplode(F.transform(grams, short_hash)).alias("at", "hash"))
        found = found.unionByName(some.select("_key", "hash", "at"))
    hits = (
        found.join(sought, "hash")
        .select("_key", F.struct((F.col("at") - F.col("offset")).alias("start"), "span", "passage", "items").alias("hit"))
        .groupBy("_key").agg(F.collect_set("hit").alias("_hits"))
    )

    def judged(own: Column) -> Column:
        """The number of words and the hits that hold in them word by word."""
        holds = F.filter(
            "_hits",
            lambda h: (h.start >= 0) & (F.array_join(F.slice(own, F.greatest(h.start, F.lit(0)) + 1, h.span), " ") == h.passage),
        )
        return F.struct(F.size(own).cast("long").alias("n"), holds.alias("hits"))

    hit_words = F.size(F.array_distinct(F.flatten(F.transform("_judged.hits", lambda h: F.sequence(h.start, h.start + h.span - 1)))))
    hit_items = F.array_sort(F.array_distinct(F.flatten(F.transform("_judged.hits", lambda h: h["items"]))))
    return (
        carried(docs, key=F.col(key), text=F.col(text))
        .join(hits, F.col("key").eqNullSafe(F.col("_key")), "left")
        .withColumn("_judged", bound(words(F.col("text")), judged))
        .withColumn("n_words", F.col("_judged.n"))
        .withColumn("n_hit", F.coalesce(hit_words, F.lit(0)).cast("long"))
        .withColumn("items", F.coalesce(hit_items, F.array().cast("array<string>")))
        .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * 20 >= F.col("n_words")))
        .select(restored(docs, "n_words", "n_hit", "items", "contaminated"))
    )
