"""Score texts with a hierarchical Pitman-Yor language model of words.

Each word is a context of its own.
A context is a restaurant: the words that follow it are customers, seated at tables
by the Chinese restaurant process. Each table is a customer of the parent restaurant
that all contexts share, whose own tables draw from all words evenly. Where people sit
is sampled: in each sweep all customers get up, and those of a word in a restaurant are
seated anew given the tables of all others as they were before the sweep. Probabilities are
averaged over the later sweeps.

Texts are kept as chunks of numbered words. Words are dealt to groups by their hash. A
chunk sends each group one packet with the distinct pairs of context and word it holds,
so what moves between tasks is packed arrays of pairs, not words. A group adds up its
packets as they come in, samples its words with all their contexts, and answers each
packet. What a restaurant holds in total is added up in the group of its own word, which
tells the other groups. Groups sample on their own for some sweeps, then tell each other
their totals and go on.

Each text ends with an end mark, which counts as a word and as the context of the first
one. Null texts are empty. Words outside the training texts share one probability. Every
row gives one result row, repeated ids included.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketcast.llm.tables import stored

DISCOUNT, STRENGTH = 0.6, 1.0
CHUNK_CHARS = 24_000_000
# Tokens for each group, about; a group's distinct pairs are in memory at once.
GROUP_TOKENS = 2_000_000
# Rounds after which groups exchange their totals; sweeps of a round, and those before averaging.
ROUNDS = 2
SWEEPS, BURN_IN = 6, 2
# Up to so many customers of a word in a restaurant, the distribution of their number of tables is exact.
EXACT = 32
# Stands for a null id while texts are in chunks.
NO_ID = -(1 << 63)


def _partition_ratios() -> np.ndarray:
    """[c, t]: weight of all ways to seat c customers at t + 1 tables, divided by that for t tables."""
    ways = np.zeros((EXACT + 1, EXACT + 2))
    ways[1, 1] = 1.0
    for c in range(1, EXACT):
        t = np.arange(1, EXACT + 2)
        ways[c + 1, 1:] = ways[c, :-1] + np.maximum(c - DISCOUNT * t, 0) * ways[c, 1:]
    return np.divide(ways[:, 1:], ways[:, :-1], out=np.zeros((EXACT + 1, EXACT + 1)), where=ways[:, :-1] > 0)


RATIOS = _partition_ratios()
# For many customers the ratio of t + 1 tables to t is near FULLNESS / (discount * t), where FULLNESS depends on
# customers a table only (saddle point of the generating function). Off by 5% at EXACT customers, by 1% at 1000.
_EMPTY = np.geomspace(1 - 1e-9, 1e-30, 4000)
FULLNESS = 1 - _EMPTY**DISCOUNT
LOG_TABLE_SIZE = np.log((1 - _EMPTY) * DISCOUNT * _EMPTY ** (DISCOUNT - 1) / FULLNESS)
# Numbers of tables among which a draw for many customers chooses; they cover six deviations to each side.
CHOICES = 64


def _draw_many(customers: np.ndarray, others: np.ndarray, chance: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Tables of more than EXACT customers each, drawn around the likeliest number."""
    customers, others, chance = (x[:, None].astype(float) for x in (customers, others, chance))

    def log_ratio(t: np.ndarray) -> np.ndarray:
        """Log weight of t + 1 tables less that of t."""
        full = np.interp(np.log(customers / t), LOG_TABLE_SIZE, FULLNESS)
        return np.log(np.maximum(full, 1e-300) * (others + DISCOUNT * t) * chance / (DISCOUNT * t))

    low, high = np.ones_like(customers), customers.copy()
    for _ in range(40):
        middle = np.sqrt(low * high)
        rising = log_ratio(middle) > 0
        low, high = np.where(rising, middle, low), np.where(rising, high, middle)
    nearby = np.minimum(low * 1.01 + 1, customers)
    slope = (log_ratio(low) - log_ratio(nearby)) / np.maximum(nearby - low, 1e-9)
    deviation = 1 / np.sqrt(np.maximum(slope, 1 / customers**2))
    step = np.ceil(12 * deviation / CHOICES)
    tables = np.maximum(np.floor(low - step * CHOICES / 2), 1) + step * np.arange(CHOICES)
    gain = step * log_ratio(np.minimum(tables + (step - 1) / 2, customers))
    weight = np.cumsum(gain, axis=1) - gain
    weight = np.where(tables <= customers, np.exp(weight - weight.max(axis=1, keepdims=True)), 0)
    below = np.cumsum(weight, axis=1)
    at = (below <= rng.random(customers.shape) * below[:, -1:]).sum(axis=1)
    drawn = tables[np.arange(len(at)), np.minimum(at, CHOICES - 1)] + np.floor(rng.random(len(at)) * step[:, 0])
    return np.minimum(drawn, customers[:, 0]).astype(np.int64)


def draw_tables(customers: np.ndarray, others: np.ndarray, chance: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """At how many tables the customers of a word sit, drawn for many words and restaurants at once.

    others is strength + discount * tables of other words in the restaurant, chance the
    probability of the word in the parent restaurant. Time doesn't grow with the number of customers.
    """
    tables = np.minimum(customers, 1).astype(np.int64)
    capped = np.minimum(customers, EXACT + 1)
    order = np.argsort(capped, kind="stable")
    cuts = np.searchsorted(capped[order], np.arange(2, EXACT + 2))
    for c, first, end in zip(range(2, EXACT + 1), cuts, cuts[1:]):
        if first < end:
            at = order[first:end]
            more = RATIOS[c, 1:c] * (others[at, None] + DISCOUNT * np.arange(1, c)) * chance[at, None]
            below = np.cumsum(np.cumprod(more, axis=1), axis=1) + 1.0
            drawn = rng.random(len(at)) * below[:, -1]
            tables[at] = 1 + (drawn >= 1.0) + (below[:, :-1] <= drawn[:, None]).sum(axis=1)
    at = np.flatnonzero(customers > EXACT)
    if len(at):
        tables[at] = _draw_many(customers[at], others[at], chance[at], rng)
    return tables


def sample_tables(
    word: np.ndarray, count: np.ndarray, open_weight: np.ndarray, parent_tables: float, vocabulary: float, seed: int,
    seats: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mean number of tables of each pair, and of customers and tables of each word in the parent restaurant.

    Pairs are sorted by `word` (0, 1, ...). open_weight is strength + discount * tables of a
    pair's context, parent_tables the number of customers in the parent restaurant. `seats` are the
    tables of each pair that these totals hold, one by default.
    """
    rng, n = np.random.default_rng(seed), int(word[-1]) + 1 if len(word) else 0
    seats = np.minimum(count, 1).astype(float) if seats is None else seats
    others = np.maximum(open_weight - DISCOUNT * seats, STRENGTH)
    customers = np.bincount(word, weights=seats, minlength=n)
    own = np.minimum(customers, 1)
    fresh = (STRENGTH + DISCOUNT * vocabulary) / (vocabulary + 1)
    sums = [np.zeros(len(word)), np.zeros(n), np.zeros(n)]
    for sweep in range(SWEEPS):
        left = customers[word] - seats  # in the parent restaurant, without those of the pair
        shared = np.maximum(left - DISCOUNT * np.minimum(own[word], left), 0) + fresh
        seats = draw_tables(count, others, shared / (STRENGTH + parent_tables), rng)
        customers = np.bincount(word, weights=seats, minlength=n)
        rest = np.full(n, STRENGTH + DISCOUNT * max(vocabulary - 1, 0))
        own = draw_tables(customers.astype(np.int64), rest, np.full(n, 1 / (vocabulary + 1)), rng)
        if sweep >= BURN_IN:
            for total, now in zip(sums, (seats, customers, own)):
                total += now
    return tuple(s / (SWEEPS - BURN_IN) for s in sums)


def packed(values: np.ndarray) -> bytes:
    """Numbers compressed, with their first bytes together, then their second bytes, and so on."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def named(contexts: np.ndarray) -> dict[str, bytes]:
    """Hashes of contexts as a list of different ones, frequent ones first, and the place of each in it."""
    names, place, times = np.unique(contexts, return_inverse=True, return_counts=True)
    order = np.argsort(-times, kind="stable")
    rank = np.empty(len(order), np.int32)
    rank[order] = np.arange(len(order))
    return {"contexts": names[order].tobytes(), "places": packed(rank[place])}


def contexts_of(row: tuple) -> np.ndarray:
    return np.frombuffer(row.contexts, np.int64)[unpacked(row.places, np.int32)]


def _chunked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts as chunks of CHUNK_CHARS or one text more: ids, lengths, numbered words, and the hash of each number's word."""
    numbers, codes, ids, held_out, chars = {b"": 0}, [], [], [], 0

    def chunk() -> pd.DataFrame:
        hashes = np.fromiter((xxhash.xxh64_intdigest(w) for w in numbers), np.uint64, len(numbers))
        parts = {
            "doc_ids": np.array(ids, np.int64),
            "held_out": np.array(held_out, bool),
            "lengths": np.array([len(c) for c in codes], np.int64),
            "words": np.concatenate(codes),
            "hashes": hashes,
        }
        return pd.DataFrame({name: [values.tobytes()] for name, values in parts.items()} | {"tokens": [len(parts["words"])]})

    for batch in batches:
        for doc_id, text, held in zip(batch["doc_id"], batch["text"], batch["held_out"]):
            words = (text or "").encode().lower().split()
            words.append(b"")  # the end mark
            codes.append(np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int32, len(words)))
            ids.append(doc_id)
            held_out.append(held)
            chars += len(text or "")
            if chars >= CHUNK_CHARS:
                yield chunk()
                numbers, codes, ids, held_out, chars = {b"": 0}, [], [], [], 0
    if ids:
        yield chunk()


CHUNK = "doc_ids binary, held_out binary, lengths binary, words binary, hashes binary, tokens long"


class Pairs:
    """The distinct pairs of context and word of a chunk, in order of group, word and context."""

    def __init__(self, chunk: pd.Series, groups: int):
        words, hashes = np.frombuffer(chunk["words"], np.int32), np.frombuffer(chunk["hashes"], np.int64)
        before = np.concatenate([[0], words[:-1]]).astype(np.int64)
        distinct, at = np.unique(before << 32 | words, return_inverse=True)
        word, context = hashes[distinct & 0xFFFFFFFF], hashes[distinct >> 32]
        order = np.lexsort((context, word, word % groups))
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        self.of_token, self.context = rank[at], context[order]
        # Numbers of the words in the chunk: of each pair's word and context, and of the words in order.
        self.number, self.context_number = (distinct & 0xFFFFFFFF)[order], (distinct >> 32)[order]
        self.starts = np.flatnonzero(np.diff(self.number, prepend=-1))
        self.names = self.number[self.starts]
        self.word = hashes[self.names]
        self.sizes = np.diff(self.starts, append=len(order)).astype(np.int32)
        self.groups = groups

    def packets(self, **of_pairs: np.ndarray) -> pd.DataFrame:
        """One row per group, with its words, the number of pairs of each, and its part of each column as bytes."""
        group = self.word % self.groups
        first = np.flatnonzero(np.diff(group, prepend=-1))
        starts = self.starts[first]
        parts = pd.DataFrame([named(part) for part in np.split(self.context, starts[1:])])
        parts["group"] = group[first].astype(np.int32)
        parts["words"] = [part.tobytes() for part in np.split(self.word, first[1:])]
        parts["pairs"] = [packed(part) for part in np.split(self.sizes, first[1:])]
        return parts.assign(**{name: [packed(part) for part in np.split(x, starts[1:])] for name, x in of_pairs.items()})


def _in_training(chunk: pd.Series) -> np.ndarray:
    """Whether each word of a chunk belongs to a training text."""
    return np.repeat(~np.frombuffer(chunk["held_out"], bool), np.frombuffer(chunk["lengths"], np.int64))


def _added_up(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """(word, context, count) of several packets as one, sorted, each pair once; pairs without a count drop out."""
    word, context, count = (np.concatenate(column) for column in zip(*parts))
    order = np.lexsort((context, word))
    order = order[count[order] > 0]
    word, context, count = word[order], context[order], count[order]
    first = np.ones(len(word), bool)
    first[1:] = (word[1:] != word[:-1]) | (context[1:] != context[:-1])
    starts = np.flatnonzero(first)
    return word[starts], context[starts], np.add.reduceat(count, starts) if len(starts) else count


def _group_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The counts of one group from all its packets. Memory holds distinct pairs, however many packets repeat them."""
    total, parts, waiting, group = (np.empty(0, np.int64),) * 3, [], 0, None
    for batch in batches:
        for row in batch.itertuples(index=False):
            group = row.group
            word = np.repeat(np.frombuffer(row.words, np.int64), unpacked(row.pairs, np.int32))
            parts.append((word, contexts_of(row), unpacked(row.counts, np.int32)))
            waiting += len(word)
            if waiting > max(GROUP_TOKENS // 4, len(total[0])):
                total, parts, waiting = _added_up([total, *parts]), [], 0
    if group is not None:
        word, context, count = _added_up([total, *parts])
        words, pairs = np.unique(word, return_counts=True)
        yield pd.DataFrame(
            {
                "group": [group], "words": [words.tobytes()], "pairs": [packed(pairs.astype(np.int32))],
                "counts": [packed(count.astype(np.int64))],
                "vocabulary": [len(words)], "tables": [len(word)], "customers": [int(count.sum())],
            }
            | {name: [data] for name, data in named(context).items()}
        )


def _by_restaurant(contexts: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct contexts in order of their own group, the place of each pair's context, and where groups start."""
    names, place = np.unique(contexts, return_inverse=True)
    order = np.argsort(names % groups, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    names = names[order]
    return names, rank[place], np.flatnonzero(np.diff(names % groups, prepend=-1))


def _table_packets(sender: int, contexts: np.ndarray, tables: np.ndarray | None, groups: int) -> pd.DataFrame:
    """How many tables a group's words have in each restaurant (one a pair without `tables`), one packet per restaurants' group."""
    names, place, starts = _by_restaurant(contexts, groups)
    seats = np.bincount(place, weights=tables, minlength=len(names)).astype(np.float32)
    return pd.DataFrame(
        {
            "group": (names[starts] % groups).astype(np.int32), "sender": np.full(len(starts), sender, np.int32),
            "contexts": [x.tobytes() for x in np.split(names, starts[1:])][: len(starts)],
            "seats": [packed(x) for x in np.split(seats, starts[1:])][: len(starts)],
        }
    )


def _restaurant_totals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Answers each packet of a group with the tables that its restaurants have in all packets."""
    rows = [row for batch in batches for row in batch.itertuples(index=False)]
    if rows:
        contexts = [np.frombuffer(row.contexts, np.int64) for row in rows]
        _, place = np.unique(np.concatenate(contexts), return_inverse=True)
        total = np.bincount(place, weights=np.concatenate([unpacked(row.seats, np.float32) for row in rows]))[place]
        ends = np.cumsum([len(c) for c in contexts])
        for row, part in zip(rows, np.split(total, ends[:-1])):
            yield pd.DataFrame({"group": [row.sender], "sender": [row.group], "seats": [packed(part)]})


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """One row per row of docs (doc_id, text), learning from the rows where held_out is false.

    Columns: doc_id, held_out, n_tokens, n_known, train_tokens, base_score (add-one word
    frequencies) and score, both log10 probabilities of the whole text.
    """
    # Ids travel with their chunk, so a text is read once and never joined again.
    rows = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    chunks = stored(rows.mapInPandas(_chunked, CHUNK).withColumn("chunk", F.monotonically_increasing_id()), "text_chunks")
    groups = 1 + (chunks.agg(F.sum("tokens")).first()[0] or 0) // GROUP_TOKENS

    def count_packets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, chunk in batch.iterrows():
                pairs = Pairs(chunk, groups)
                counts = np.bincount(pairs.of_token[_in_training(chunk)], minlength=len(pairs.context))
                yield pairs.packets(counts=counts.astype(np.int32))

    packet = "group int, words binary, pairs binary, contexts binary, places binary"
    counts = stored(
        chunks.mapInPandas(count_packets, f"{packet}, counts binary")
        .repartitionById(groups, "group")
        .mapInPandas(_group_counts, f"{packet}, counts binary, vocabulary long, tables long, customers long"),
        "word_pairs",
    )
    sums = counts.agg(*(F.sum(c) for c in ("vocabulary", "tables", "customers"))).first()
    vocabulary, tables, n = (x or 0 for x in sums)

    table_packets = "group int, sender int, contexts binary, seats binary"

    def tables_held(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                seats = None if row.tables is None else unpacked(row.tables, np.float32)
                yield _table_packets(row.group, contexts_of(row), seats, groups)

    def sampling(parent_tables: float, seed: int):
        def sampled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            """Samples a group, whose counts come first, then the totals of its restaurants in order."""
            row, seats_of = None, []
            for batch in batches:
                for part in batch.itertuples(index=False):
                    if part.sender < 0:
                        row = part
                    else:
                        seats_of.append(unpacked(part.seats, np.float64))
            if row is None:
                return
            context, count, pairs = contexts_of(row), unpacked(row.counts, np.int64), unpacked(row.pairs, np.int32)
            word = np.repeat(np.arange(len(pairs)), pairs)
            open_weight = STRENGTH + DISCOUNT * np.concatenate([*seats_of, np.empty(0)])[_by_restaurant(context, groups)[1]]
            before = None if row.tables is None else unpacked(row.tables, np.float32)
            seats, customers, own = sample_tables(
                word, count, open_weight, parent_tables, vocabulary, seed * groups + row.group, before
            )
            known = np.bincount(word, weights=count, minlength=len(pairs)).astype(np.int64)
            yield pd.DataFrame(
                {
                    "group": [row.group], "words": [row.words], "pairs": [row.pairs], "contexts": [row.contexts],
                    "places": [row.places], "counts": [row.counts],
                    "excess": [packed((count - DISCOUNT * seats).astype(np.float32))],
                    "tables": [packed(seats.astype(np.float32))],
                    "shared": [(customers - DISCOUNT * own).astype(np.float32).tobytes()],
                    "known": [known.tobytes()], "own": [float(own.sum())], "seats": [float(seats.sum())],
                }
            )

        return sampled

    model, own, seated = counts.withColumn("tables", F.lit(None).cast("binary")), vocabulary, tables
    columns = f"{packet}, counts binary, excess binary, tables binary, shared binary, known binary, own double, seats double"
    for turn in range(ROUNDS):
        totals = (
            model.select("group", "contexts", "places", "tables").mapInPandas(tables_held, table_packets)
            .repartitionById(groups, "group")
            .mapInPandas(_restaurant_totals, "group int, sender int, seats binary")
        )
        model = stored(
            model.select("group", F.lit(-1).alias("sender"), "words", "pairs", "contexts", "places", "counts", "tables")
            .unionByName(totals, allowMissingColumns=True)
            .repartitionById(groups, "group")
            .sortWithinPartitions("sender")
            .mapInPandas(sampling(seated, turn), columns),
            "word_model",
        )
        own, seated = (x or 0.0 for x in model.agg(F.sum("own"), F.sum("seats")).first())
    fresh = (STRENGTH + DISCOUNT * own) / (vocabulary + 1)

    def question_packets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, chunk in batch.iterrows():
                yield Pairs(chunk, groups).packets().assign(chunk=chunk["chunk"])

    def answered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Answers packets of a group, whose model comes first, then the tables in the restaurants of its words."""
        last = np.iinfo(np.int64).max  # ends the list, so that a search always has a place
        for batch in batches:
            answers = []
            for row in batch.itertuples(index=False):
                if row.chunk == -1:
                    tables_of[np.searchsorted(names, np.frombuffer(row.contexts, np.int64))] += unpacked(row.seats, np.float32)
                    continue
                context, sizes = contexts_of(row), unpacked(row.pairs, np.int32)
                if row.chunk == -2:
                    names = np.append(np.frombuffer(row.words, np.int64), last)
                    excess, shared = unpacked(row.excess, np.float32), np.append(np.frombuffer(row.shared, np.float32), 0.0)
                    known, tables_of = np.append(np.frombuffer(row.known, np.int64), 0), np.zeros(len(names))
                    contexts = np.unique(context)
                    pair = np.append(np.repeat(np.arange(len(sizes)), sizes) << 32 | np.searchsorted(contexts, context), last)
                    contexts, excess = np.append(contexts, last), np.append(excess, 0.0)
                    continue
                word = np.frombuffer(row.words, np.int64)
                place = np.searchsorted(names, word)
                place[names[place] != word] = len(names) - 1
                near = np.searchsorted(contexts, context)
                asked = np.repeat(place, sizes) << 32 | near
                at = np.searchsorted(pair, asked)
                here = np.where((pair[at] == asked) & (contexts[near] == context), excess[at], 0.0)
                parent = (shared[place] + fresh) / (STRENGTH + seated)
                of_words = (parent.astype(np.float32), known[place], tables_of[place].astype(np.float32))
                answers.append((row.chunk, row.group, packed(here.astype(np.float32)), *map(packed, of_words)))
            yield pd.DataFrame(answers, columns=["chunk", "group", "here", "parent", "known", "tables"])

    questions = chunks.mapInPandas(question_packets, f"{packet}, chunk long")
    first = model.drop("own", "seats", "tables", "counts").withColumn("chunk", F.lit(-2).cast("long"))
    second = model.select("group", "contexts", "places", "tables").mapInPandas(tables_held, table_packets).drop("sender")
    answers = (
        first.unionByName(second.withColumn("chunk", F.lit(-1).cast("long")), allowMissingColumns=True)
        .unionByName(questions, allowMissingColumns=True)
        .repartitionById(groups, "group")
        .sortWithinPartitions("chunk")
        .mapInPandas(answered, "chunk long, group int, here binary, parent binary, known binary, tables binary")
    )

    def scored(chunk: pd.DataFrame, answer: pd.DataFrame) -> pd.DataFrame:
        answer, row = answer.sort_values("group"), chunk.iloc[0]
        pairs = Pairs(row, groups)

        def of_words(column: str, kind: type) -> np.ndarray:
            values = np.empty(len(pairs.names), kind)
            values[pairs.names] = np.concatenate([unpacked(data, kind) for data in answer[column]])
            return values

        known, parent, tables_of = of_words("known", np.int64), of_words("parent", np.float32), of_words("tables", np.float32)
        here, context = np.concatenate([unpacked(data, np.float32) for data in answer["here"]]), pairs.context_number
        chances = np.log10((here + (STRENGTH + DISCOUNT * tables_of[context]) * parent[pairs.number]) / (STRENGTH + known[context]))
        lengths, known = np.frombuffer(row["lengths"], np.int64), known[np.frombuffer(row["words"], np.int32)]
        starts = np.cumsum(lengths) - lengths
        return pd.DataFrame(
            {
                "doc_id": np.frombuffer(row["doc_ids"], np.int64),
                "held_out": np.frombuffer(row["held_out"], bool),
                "n_tokens": lengths,
                "n_known": np.add.reduceat(known > 0, starts, dtype=np.int64),
                "train_tokens": n,
                "base_score": np.add.reduceat(np.log10((known + 1) / (n + vocabulary + 1)), starts),
                "score": np.add.reduceat(chances[pairs.of_token], starts),
            }
        )

    result = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    scores = chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInPandas(scored, result)
    return scores.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))
