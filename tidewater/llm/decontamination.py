"""Documents that hold benchmark items, found by SimHash over item-sized windows.

All work is done by Spark's own functions. Windows as long as an item are laid at
every start from which enough of the window's word shingles occur in items of that
length (any other window is less similar than asked), and get a SimHash.
Fingerprints are cut into more blocks than bits may differ, so every pair within
the radius agrees in a block and meets in an equality join. The exact weighted similarity of the shingles then decides.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import stored
from tidewater.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
#: Bits in which the fingerprints of a window and an item may differ. Texts with a
#: similarity of 0.8 differ in about 10 of 64 bits, with a deviation of 3.
RADIUS = 20
#: Items are broadcast up to this many shingles; beyond it they are joined by a shuffle.
BROADCAST_SHINGLES = 200_000


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once and not wherever ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def normal_words(text: str) -> Column:
    """Lower-case words of letters and digits; an empty array for null and for texts without any."""
    return F.filter(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _shingles(tokens: Column, size: int) -> Column:
    """Hashes of all runs of ``size`` words; none if there are fewer words.

    Runs are hashed from the hashes of two shorter ones, which may overlap.
    """
    def joined(step: int) -> Callable[[Column], Column]:
        return lambda h: F.zip_with(h, F.slice(h, step + 1, F.greatest(F.size(h) - step, F.lit(0))), lambda a, b: F.xxhash64(a, b))

    hashes, span = F.transform(tokens, lambda w: F.xxhash64(w)), 1
    while span < size:
        step = min(span, size - span)
        hashes = _let(hashes, joined(step))
        span += step
    return _let(hashes, lambda h: F.slice(h, 1, F.greatest(F.size(h) - (size - 1), F.lit(0))))


def simhash(hashes: Column) -> Column:
    """64-bit SimHash: a bit is set if over half the ``hashes`` set it, each as often as it occurs."""
    def bit(i: int) -> Column:
        on = F.size(F.filter(hashes, lambda h: F.getbit(h, F.lit(i)) == 1))
        return F.when(2 * on > F.size(hashes), F.lit(1 << i if i < 63 else -(1 << 63)).cast("bigint")).otherwise(F.lit(0).cast("bigint"))

    out = bit(0)
    for i in range(1, 64):
        out = out.bitwiseOR(bit(i))
    return out


def _bounds(radius: int) -> list[int]:
    return [64 * i // (radius + 1) for i in range(radius + 2)]


def _first_equal_block(difference: Column, radius: int) -> Column:
    """The first block without a bit of ``difference``; a pair that agrees in several is scored in this one only."""
    bounds = _bounds(radius)
    return F.coalesce(*[F.when(F.shiftrightunsigned(difference, a).bitwiseAND((1 << (b - a)) - 1) == 0, F.lit(i))
                        for i, (a, b) in enumerate(zip(bounds, bounds[1:]))])


def _blocks(fingerprint: str, radius: int) -> Column:
    """One key for each of ``radius`` + 1 blocks of bits: within the radius at least one is equal."""
    bounds = _bounds(radius)
    return F.array(*[F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(fingerprint, a).bitwiseAND((1 << (b - a)) - 1).alias("bits"))
                     for i, (a, b) in enumerate(zip(bounds, bounds[1:]))])


def _weights(hashes: str) -> Column:
    """Each distinct shingle with the number of times it occurs."""
    return F.transform(F.array_distinct(hashes), lambda h: F.struct(
        h.alias("h"), F.size(F.filter(hashes, lambda x: x == h)).alias("n")))


def weighted_similarity(a: str, b: str) -> Column:
    """Sum of the smaller over sum of the larger counts of all shingles in arrays ``a`` and ``b``."""
    shared = F.aggregate(_weights(a), F.lit(0), lambda total, w: total + F.least(
        w["n"], F.size(F.filter(b, lambda x: x == w["h"]))))
    return shared / (F.size(a) + F.size(b) - shared)


def _starts(places: Column, shingles: Column, least: Column) -> Column:
    """Every start from which a window of ``shingles`` covers at least ``least`` of the sorted ``places``, once each."""
    def run(first: Column, i: Column) -> Column:
        last = F.get(places, i + least - 1)
        low = F.greatest(last - shingles + 1, F.coalesce(F.get(places, i - 1) + 1, F.lit(0)))
        return F.when(low <= first, F.sequence(low, first)).otherwise(F.array().cast("array<int>"))

    return F.flatten(F.transform(F.slice(places, 1, F.greatest(F.size(places) - least + 1, F.lit(0))), run))


def _possible_starts(places: Column, shingles: Column, total: Column, similarity: float) -> Column:
    """Starts of all windows that can be as similar as ``similarity`` to an item of as many ``shingles``.

    A full window then shares 2 s / (1 + s) of them, and one cut short by the end of
    the text, which has ``total`` shingles, at least the part s.
    """
    part = lambda p: F.greatest(F.ceil(shingles * p - 1e-9).cast("int"), F.lit(1))
    full = F.filter(_starts(places, shingles, part(2 * similarity / (1 + similarity))), lambda at: at <= total - shingles)
    return F.concat(full, F.filter(_starts(places, shingles, part(similarity)), lambda at: at > total - shingles))


def benchmark_matches(docs: DataFrame, items: DataFrame, shingle_words: int = SHINGLE_WORDS,
                      min_similarity: float = MIN_SIMILARITY, radius: int = RADIUS) -> DataFrame:
    """Which rows of ``docs`` (doc_id, text) hold which ``items`` (item_id, text), and where best.

    Returns one row for each doc_id and item_id with ``similarity`` and the
    ``start`` word of the best window, the first one of equals. Letter case and
    punctuation don't count. Items of fewer than ``shingle_words`` words are one
    shingle; items without words, and null or empty texts, match nothing. Repeated
    rows give one match. No items or no documents give no rows.
    """
    size = F.least(F.size("words"), F.lit(shingle_words))
    shingles = F.coalesce(*[F.when(size == k, _shingles(F.col("words"), k)) for k in range(1, shingle_words + 1)])
    known = stored(items.select("item_id", normal_words("text").alias("words")).where("size(words) > 0").select(
        "item_id", F.size("words").alias("n"), size.alias("size"),
        _let(shingles, lambda h: F.struct(h.alias("shingles"), simhash(h).alias("item_print"))).alias("s")).select(
        "item_id", "n", "size", "s.*"), "benchmark-items")
    places = known.select("n", "size", F.explode("shingles").alias("shingle")).distinct()
    summary = known.agg(F.collect_set("size"), F.sum(F.size("shingles"))).first()
    small = (summary[1] or 0) <= BROADCAST_SHINGLES
    sized = (lambda df: F.broadcast(df)) if small else (lambda df: df)

    # Sizes are ``shingle_words`` and, for shorter items only, what lies below it.
    sizes = sorted(summary[0])
    if not sizes:
        return docs.select("doc_id", F.lit(0).alias("n")).limit(0).join(items.select("item_id").limit(0)).select(
            "doc_id", "item_id", F.lit(0.0).alias("similarity"), F.lit(0).alias("start"))
    # Different texts may share an id, so a text is known by its hash too.
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    per_doc = texts.select("doc_id", "text_hash", _let(normal_words("text"), lambda w:
        F.array(*[F.struct(F.lit(k).alias("size"), _shingles(w, k).alias("hashes")) for k in sizes])).alias("by_size"))
    found = per_doc.select("doc_id", "text_hash", F.explode("by_size").alias("s")).select(
        "doc_id", "text_hash", "s.size", F.size("s.hashes").alias("total"), F.posexplode("s.hashes").alias("place", "shingle"))
    length = F.col("n") - F.col("size") + 1
    laid = stored(found.join(sized(places), ["size", "shingle"]).groupBy("doc_id", "text_hash", "size", "total", "n").agg(
        F.sort_array(F.collect_set("place")).alias("places")).select(
        F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), "size", "n", _possible_starts(F.col("places"), length, F.col("total"), min_similarity).alias("starts")).where(
        "size(starts) > 0"), "benchmark-places")
    hashes = F.coalesce(*[F.when(F.col("size") == k, _shingles(normal_words("text"), k)) for k in sizes])
    windows = texts.join(laid, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash"))).select(
        "doc_id", "size", "n", "starts", hashes.alias("hashes")).select(
        "doc_id", "size", "n", "hashes", F.explode("starts").alias("start")).select(
        "doc_id", "size", "n", "start", F.slice("hashes", F.col("start") + 1, length).alias("window"))
    windows = stored(windows.withColumn("print", simhash(F.col("window"))), "benchmark-windows")

    left = windows.select("*", F.explode(_blocks("print", radius)).alias("key"))
    right = known.select("item_id", "n", "size", "shingles", "item_print", F.explode(_blocks("item_print", radius)).alias("key"))
    difference = F.col("print").bitwiseXOR(F.col("item_print"))
    near = left.join(sized(right), ["size", "n", "key"]).where(
        (F.bit_count(difference) <= radius) & (F.col("key.block") == _first_equal_block(difference, radius)))
    scored = near.select("doc_id", "item_id", "start", weighted_similarity("window", "shingles").alias("similarity"))
    return scored.where(F.col("similarity") >= min_similarity).groupBy("doc_id", "item_id").agg(
        F.max(F.struct("similarity", (-F.col("start")).alias("back"))).alias("best")).select(
        "doc_id", "item_id", "best.similarity", (-F.col("best.back")).alias("start"))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items held by any document."""
    return benchmark_matches(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
