"""Find training documents that contain benchmark items, edited words included.

Words are compared in lower case without punctuation. Masks of fixed shape look at
five words of a window and ignore the positions between them, so a replaced word
spoils only the windows that look at it. Hashes of masked benchmark windows are
joined with those of the documents. Around each hit, item and document are laid
side by side and compared word by word; an item counts as found if enough of its
words stand in their place.

Short items have fewer windows than words that may change. So an item under five words
is looked up whole, and one under ten words with each of its words left out in turn.

Null texts have no words. Repeated items or documents do not repeat result rows.
Documents are told apart by id and text, so those without an id are found as well.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketcast.llm.tables import stored
from basketcast.operators.joins import bounded_broadcast

# 1: the word counts, 0: it is ignored.
MASKS = ("11111", "1101011", "110010011", "101101001")
# Masked windows of benchmark items that are broadcast at a time.
BLOCK_WINDOWS = 200_000
MIN_SIMILARITY = 0.8
# Items of fewer words get masks of their own length, as only one of their words may change.
SHORT_ITEM_WORDS = 10


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def short_item_masks(n: int) -> tuple[str, ...]:
    """Masks that cover a whole item of n words: all words, or from five words on, all but one."""
    if n < 5:
        return ("1" * n,)
    return tuple("1" * i + "0" + "1" * (n - i - 1) for i in range(n))


def _windows(df: DataFrame, key: str, masks: tuple[str, ...], name: str, whole: tuple[str, ...] = ()) -> DataFrame:
    """(key, `name`, seed) for each masked window of the array `words`: its hash and its first word's index.

    Masks in `whole` are applied only to arrays of exactly their length.
    """
    column = F.col("words")
    shifted = [F.slice(column, i + 1, F.greatest(F.size(column) - i, F.lit(0))) for i in range(max(map(len, masks)))]
    at = [F.col(f"_w.{i}") for i in range(len(shifted))]
    seeds = [
        F.when(
            at[len(mask) - 1].isNotNull() & (F.col("_n") == len(mask) if mask in whole else F.lit(True)),
            F.xxhash64(F.lit(mask), *(at[i] for i, c in enumerate(mask) if c == "1")),
        )
        for mask in masks
    ]
    return (
        df.select(key, F.size(column).alias("_n"), F.posexplode(F.arrays_zip(*(a.alias(str(i)) for i, a in enumerate(shifted)))).alias(name, "_w"))
        .select(key, name, F.explode(F.array(*seeds)).alias("seed"))
        .where("seed IS NOT NULL")
    )


def benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    masks: tuple[str, ...] = MASKS,
    min_similarity: float = MIN_SIMILARITY,
    block_windows: int = BLOCK_WINDOWS,
) -> DataFrame:
    """(doc_id, item_id, similarity, start_word) for documents (doc_id, text) that contain a benchmark item.

    similarity is the share of the item's words found in their place, start_word the
    index of the best match's first word (the first of equal ones). Large
    benchmarks are joined in blocks, each of them small enough to broadcast.
    """
    found = _overlaps(docs, benchmark, masks, min_similarity, block_windows)
    return found.select("doc_id", "item_id", "similarity", "start_word")


def _document_key() -> Column:
    return F.xxhash64("doc_id", "text")


def _overlaps(docs: DataFrame, benchmark: DataFrame, masks: tuple[str, ...], min_similarity: float, block_windows: int) -> DataFrame:
    """benchmark_overlaps with the document's key."""
    split = docs.select(_document_key().alias("doc_key"), "doc_id", words(F.col("text")).alias("words"))
    items = benchmark.select("item_id", words(F.col("text")).alias("item_words")).distinct()
    lengths = items.select(F.size("item_words").alias("n")).where(F.col("n").between(1, SHORT_ITEM_WORDS - 1)).distinct()
    whole = tuple(mask for row in lengths.orderBy("n").collect() for mask in short_item_masks(row["n"]))  # at most nine rows
    masks += whole
    seeds = stored(_windows(items.withColumnRenamed("item_words", "words"), "item_id", masks, "item_at", whole), "benchmark_windows")
    blocks = max(1, -(-seeds.count() // block_windows))
    windows, found = _windows(split, "doc_key", masks, "doc_at"), []
    for block in range(blocks):
        part = seeds.where(F.pmod(F.xxhash64("seed", "item_id", "item_at"), F.lit(blocks)) == block)
        found.append(
            windows.join(F.broadcast(part), "seed")  # about block_windows rows of three numbers
            .select("doc_key", "item_id", (F.col("doc_at") - F.col("item_at")).alias("start"))
            .distinct()
        )
    hits = stored(reduce(DataFrame.unionByName, found).distinct(), "benchmark_hits")
    # Only the words beside each hit leave the row of their document.
    placed = hits.join(items.select("item_id", F.size("item_words").alias("n")).distinct(), "item_id")
    by_doc = placed.groupBy("doc_key").agg(F.collect_list(F.struct("item_id", "start", "n")).alias("hits"))

    def beside(hit: Column) -> Column:
        first = F.greatest(hit.start, F.lit(0))
        length = F.greatest(hit.n + hit.start - first, F.lit(0))
        return F.struct(hit.item_id.alias("item_id"), hit.start.alias("start"), F.slice("words", first + 1, length).alias("beside"))

    hit_docs = bounded_broadcast(hits.select("doc_key").distinct())  # so that other texts are not shuffled
    laid = split.join(hit_docs, "doc_key", "left_semi").join(by_doc, "doc_key").select(
        "doc_key", "doc_id", F.inline(F.transform("hits", beside))
    ).join(items, "item_id")
    item_part = F.slice("item_words", F.greatest(F.lit(1), 1 - F.col("start")), F.size("item_words"))
    same = F.size(F.filter(F.zip_with(item_part, "beside", lambda a, b: a == b), lambda x: x))
    return (
        laid.select("doc_key", "doc_id", "item_id", (same / F.size("item_words")).alias("similarity"), "start")
        .where(F.col("similarity") >= min_similarity)
        .groupBy("doc_key", "doc_id", "item_id")
        .agg(F.max("similarity").alias("similarity"), F.min_by("start", F.struct(-F.col("similarity"), "start")).alias("start_word"))
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """docs without the documents that contain a benchmark item."""
    leaks = stored(_overlaps(docs, benchmark, MASKS, MIN_SIMILARITY, BLOCK_WINDOWS).select("doc_key").distinct(), "contaminated")
    rows = docs.select(F.struct("*").alias("row"), _document_key().alias("doc_key"))  # so that no column name can clash
    return rows.join(bounded_broadcast(leaks), "doc_key", "left_anti").select("row.*")
