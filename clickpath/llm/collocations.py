"""Mine phrases whose words occur together more often than apart.

Phrases are counted by length. Within a block of text every word gets a number by
its frequency, so pairs of frequent words fall into few tiles of a square table.
Full tiles are counted by direct address in a dense array, all other pairs as a
sorted list of coordinates. For longer phrases, frequent pairs are numbered anew by
frequency and paired with the next word in the same way.

A phrase is never more frequent than its parts. So each length only counts phrases
whose parts were frequent before. That is looked up in a bitmap of hashes of a fixed
largest size: a clash lets a rare phrase through, which its own count then removes.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpath.runtime import materialize

MAX_WORDS = 3
MIN_COUNT = 10
#: A phrase goes if a longer one with it has this percentage of its count.
COVERED = 50
TOP = 2000

#: Characters of text counted at once.
BLOCK = 1 << 23
TILE = 1024
#: A tile with fewer pairs than this is kept as a list of coordinates.
FULL_TILE = TILE * TILE // 8
#: Bits of the bitmap for each frequent phrase, and its largest size (64 MB).
BITS_PER_PHRASE = 16
MAX_BITS = 1 << 29
#: Size of the bitmaps that Spark's bitmap functions build.
BUCKET_BYTES = 4096

#: Characters that end a piece; a phrase lies within one piece.
ENDS = b".,;:!?\n\x0b\x0c\r"
END = re.compile(b"[" + ENDS + b"]")
PLAIN = bytes.maketrans(ENDS, b"." * len(ENDS))
UNKNOWN = "und"

SPACE = pa.scalar(b" ", pa.large_binary())
COUNTS = "lang string, phrase string, n long"


def split_words(text: bytes) -> list[bytes]:
    """The words in lower case (A-Z only), with b'.' at the end of each piece."""
    return text.lower().translate(PLAIN).replace(b".", b" . ").split()


def count_pairs(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first, second, count) of the distinct pairs of numbers; low numbers should be the frequent ones."""
    width = int(second.max(initial=0)) // TILE + 1
    tile = first.astype(np.int64) // TILE * width + second // TILE
    is_full = np.bincount(tile, minlength=1) >= FULL_TILE
    found = []
    for full in np.flatnonzero(is_full):
        inside = tile == full
        counts = np.bincount(first[inside] % TILE * TILE + second[inside] % TILE, minlength=TILE * TILE)
        cells = np.flatnonzero(counts)
        found.append((full // width * TILE + cells // TILE, full % width * TILE + cells % TILE, counts[cells]))
    sparse = ~is_full[tile]
    pairs, counts = np.unique(first[sparse].astype(np.int64) << 32 | second[sparse], return_counts=True)
    found.append((pairs >> 32, pairs & 0xFFFFFFFF, counts))
    return tuple(np.concatenate(column) for column in zip(*found))


def by_frequency(codes: np.ndarray, n: int) -> np.ndarray:
    """For each of n codes its number in the order of frequency."""
    numbers = np.empty(n, np.int64)
    numbers[np.argsort(-np.bincount(codes, minlength=n), kind="stable")] = np.arange(n)
    return numbers


class Sieve:
    """Bitmap of the hashes of frequent phrases; it may also pass others."""

    def __init__(self, frequent: DataFrame):
        wanted = BITS_PER_PHRASE * max(1, frequent.count())
        self.bits = min(MAX_BITS, 1 << max(16, int(wanted - 1).bit_length()))
        # the bitmap functions count from 1
        place = F.pmod(F.xxhash64(F.concat_ws("\0", "lang", "phrase")), F.lit(self.bits)) + 1
        buckets = frequent.select(F.bitmap_bucket_number(place).alias("bucket"), F.bitmap_bit_position(place).alias("bit"))
        maps = buckets.groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("map")).collect()
        self.map = np.zeros(max(self.bits // 8, BUCKET_BYTES), np.uint8)
        for row in maps:
            self.map[(row.bucket - 1) * BUCKET_BYTES : row.bucket * BUCKET_BYTES] = np.frombuffer(row.map, np.uint8)

    def passes(self, lang: str, phrases: pa.Array) -> np.ndarray:
        """Whether each phrase may be frequent."""
        head = lang.encode() + b"\0"
        hashes = (xxhash.xxh64_intdigest(head + p, 42) for p in phrases.to_pylist())
        place = np.fromiter(hashes, np.uint64, len(phrases)) & np.uint64(self.bits - 1)
        return (self.map[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def count_phrases(text: bytes, lang: str, length: int, sieves: list[Sieve]) -> tuple[pa.Array, np.ndarray]:
    """The phrases of `length` words in a text whose parts may be frequent, and their counts."""
    words = pa.array(split_words(text), pa.large_binary()).dictionary_encode()
    phrases, codes = words.dictionary, words.indices.to_numpy()
    is_word = codes != pc.index(phrases, b".").as_py()
    if length == 1:
        counts = np.bincount(codes[is_word], minlength=len(phrases))
        some = np.flatnonzero(counts)
        return phrases.take(pa.array(some)), counts[some]
    single = phrases
    known = sieves[0].passes(lang, single)[codes] & is_word
    numbers = by_frequency(codes[known], len(single))
    singles, word = single.take(pa.array(np.argsort(numbers))), numbers[codes]
    at, own, phrases = np.flatnonzero(known), word[known], singles
    for size in range(2, length + 1):
        # phrases of one word less at these places, followed by a frequent word
        follows = at + size - 1 < len(codes)
        follows[follows] = known[at[follows] + size - 1]
        at, own = at[follows], own[follows]
        after = word[at + size - 1]
        first, second, counts = count_pairs(own, after)
        longer = pc.binary_join_element_wise(phrases.take(pa.array(first)), singles.take(pa.array(second)), SPACE)
        if size == length:
            return longer, counts
        kept = sieves[size - 1].passes(lang, longer)
        keys = first[kept] << 32 | second[kept]
        order = np.argsort(keys)
        place = np.searchsorted(keys[order], own << 32 | after)
        place[place == len(keys)] = 0
        frequent = keys[order][place] == (own << 32 | after) if len(keys) else np.zeros(len(own), bool)
        at, codes_here = at[frequent], order[place[frequent]]
        numbers = by_frequency(codes_here, len(keys))
        phrases = longer.filter(pa.array(kept)).take(pa.array(np.argsort(numbers)))
        own = numbers[codes_here]
        # the phrase without its first word must be frequent too
        starts = np.zeros(len(codes) + 1, bool)
        starts[at] = True
        at, own = at[starts[at + 1]], own[starts[at + 1]]
    raise ValueError("length must be positive")


def text_blocks(text: bytes, size: int = BLOCK) -> Iterator[bytes]:
    """A text in parts of about `size` bytes, cut only where a piece ends."""
    start = 0
    while len(text) - start > size and (end := END.search(text, start + size)):
        yield text[start : end.end()]
        start = end.end()
    yield text[start:]


def counted_phrases(docs: DataFrame, length: int, sieves: list[Sieve], min_count: int) -> DataFrame:
    """(lang, phrase, n) of the phrases of `length` words found min_count times; the empty phrase counts all words."""

    def count(texts: dict[str, list[bytes]]) -> Iterator[pa.RecordBatch]:
        for lang, own in texts.items():
            phrases, counts = count_phrases(b".".join([*own, b""]), lang, length, sieves)
            if length == 1:
                phrases = pa.concat_arrays([phrases, pa.array([b""], phrases.type)])
                counts = np.append(counts, counts.sum())
            columns = [pa.repeat(pa.scalar(lang), len(phrases)), phrases.cast(pa.string()), pa.array(counts, pa.int64())]
            batch = pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "n"])
            for at in range(0, len(batch), 100_000):
                yield batch.slice(at, 100_000)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, held = defaultdict(list), 0
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                for block in text_blocks(text.as_py().encode("utf-8", "surrogatepass")):
                    texts[lang.as_py()].append(block)
                    held += len(block)
                    if held >= BLOCK:
                        yield from count(texts)
                        texts, held = defaultdict(list), 0
        yield from count(texts)

    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    total = texts.mapInArrow(rows, COUNTS).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return total.where((F.col("n") >= min_count) | (F.col("phrase") == ""))


def frequent_phrases(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT) -> DataFrame:
    """(lang, phrase, n, words) of all phrases of up to max_words words; words is 0 for the count of all words."""
    found, sieves = None, []
    for length in range(1, max_words + 1):
        counts = materialize(counted_phrases(docs, length, sieves, min_count))
        sieves.append(Sieve(counts.where("phrase != ''")))
        sized = counts.withColumn("words", F.when(F.col("phrase") == "", 0).otherwise(length))
        found = sized if found is None else found.union(sized)
    return found


def scored(counts: DataFrame) -> DataFrame:
    """Candidates of two words or more: lang, phrase, words, a, and the score, l and r of their weakest cut.

    A cut's score is floor(10**6 * a * a / (l * r)), in decimals, as the products pass 64 bits.
    """
    words, k = F.split("phrase", " "), F.col("k")
    cuts = counts.where("words >= 2").select(
        "lang", "phrase", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")
    )
    cuts = cuts.withColumns({
        "left": F.array_join(F.slice(words, 1, k), " "), "right": F.array_join(F.slice(words, k + 1, F.col("words") - k), " "),
    })
    for part, n in (("left", "l"), ("right", "r")):
        parts = counts.where("words >= 1").select("lang", F.col("phrase").alias(part), F.col("n").alias(n))
        cuts = cuts.join(parts, ["lang", part])
    score = F.expr("(cast(a as decimal(19)) * a * 1000000) div (cast(l as decimal(19)) * r)")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return cuts.groupBy("lang", "phrase", "words", "a").agg(weakest).select(
        "lang", "phrase", "words", "a", "cut.score", "cut.l", "cut.r"
    )


def without_covered(candidates: DataFrame, covered: int = COVERED) -> DataFrame:
    """Candidates that no longer one contains with `covered` percent of their count."""
    words = F.split("phrase", " ")
    sizes = F.sequence(F.lit(2), F.col("words") - 1)
    inner = candidates.where("words >= 3").select("lang", "words", "a", "phrase", F.explode(sizes).alias("size"))
    starts = F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1))
    inner = inner.select("lang", "a", words.alias("all"), "size", starts.alias("start"))
    inside = F.array_join(F.slice("all", F.col("start"), F.col("size")), " ")
    most = inner.groupBy("lang", inside.alias("phrase")).agg(F.max("a").alias("longer"))
    joined = candidates.join(most, ["lang", "phrase"], "left")
    return joined.where(F.coalesce(100 * F.col("longer") < covered * F.col("a"), F.lit(True))).drop("longer")


def mine_collocations(
    docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, covered: int = COVERED, top: int = TOP
) -> DataFrame:
    """The `top` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    Texts are lower-cased (A-Z) and end a piece at . , ; : ! ? and line ends; words
    are what spaces and tabs part. a counts a phrase of 2 to max_words words within
    pieces, overlaps included, from min_count on. l and r count the two parts of its
    weakest cut, n all words of the language. Ties go to the more frequent phrase,
    then to the first in byte order. Languages without phrases don't appear.

    NULL texts have no words, and a NULL lang is 'und'. Repeated rows count each
    time. Further columns are ignored. An empty table gives an empty result.
    """
    counts = frequent_phrases(docs, max_words, min_count)
    candidates = without_covered(materialize(scored(counts)), covered)
    order = (F.desc("score"), F.desc("a"), F.col("phrase"))
    # the best of each part first, so that no task ranks a whole language
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    best = candidates.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    words = counts.where("words = 0").select("lang", F.col("n"))
    return ranked.where(F.col("rank") <= top).join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
