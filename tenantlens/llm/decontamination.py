"""Find documents that hold benchmark items, also with other numbers and names.

Words are canonicalised: numbers (in digits or words), units after a number, and names (capitalised
words inside a sentence) become typed placeholders, so that "Ann has 3 apples"
and "Tom has 12 apples" have the same template.  Windows of eight template
tokens are hashed and joined with those of the benchmark.  Windows that follow
each other in both texts form one occurrence.  From its first window to its
last, names must be consistent: equal names stay equal and different ones different.  Numbers are
free, because they are often equal by chance.  A sentence may also start with a name, so a second template takes
every capitalised first word for one.  Plain lower-case windows are joined too,
so that a copy is found whatever its capitals.  An item shorter than a window
is one window of its own length.
"""

from __future__ import annotations

import math
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.llm.tables import bound_batches, read_table
from tenantlens.llm.words import byte_hashes, hash_words, mix, text_slices

WINDOW = 8
#: Tokens of a window that must be words, not placeholders.
LITERALS = 5
#: A document holds an item when it has this share of the item's windows.
COVERAGE = 0.5
#: Benchmark text that is broadcast at a time; a larger benchmark is searched block by block.
BLOCK_BYTES = 32 << 20

UNITS = """
    mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres kilometer kilometers
    mg g kg t lb lbs oz gram grams kilogram kilograms pound pounds ounce ounces ton tons
    ml l liter liters litre litres gallon gallons cup cups
    s sec min h hr second seconds minute minutes hour hours day days week weeks month months year years
    c f k degree degrees percent cent cents dollar dollars euro euros usd eur w kw v a hz mph kph
""".split()

NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()

_CODE = np.arange(256)
_DIGIT = (_CODE >= ord("0")) & (_CODE <= ord("9"))
_UPPER = (_CODE >= ord("A")) & (_CODE <= ord("Z"))
_LETTER = _UPPER | ((_CODE >= ord("a")) & (_CODE <= ord("z"))) | (_CODE >= 0x80)
_TABLE = byte_hashes(_DIGIT | _LETTER)
# In UTF-8 the second bytes of accented capitals lie 32 below those of their small letters.
_TABLE[0x80:0x9F] = _TABLE[0xA0:0xBF]
_STOP = np.isin(_CODE, [ord(c) for c in ".!?:;|\n"])
_NUMBER, _UNIT, _NAME = 1, 2, 3


def _hashes(words: list[str]) -> np.ndarray:
    data = " ".join(words).encode()
    return np.unique(hash_words(np.frombuffer(data, dtype=np.uint8), np.array([0, len(data)]), _TABLE)[0])


_UNIT_HASHES, _NUMBER_HASHES = _hashes(UNITS), _hashes(NUMBER_WORDS)


def token_views(data: np.ndarray, offsets: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Codes, slot values (0 for words) and text bounds of the tokens in three views: plain words,
    the template, and the template in which capitalised first words of sentences are names too."""
    plain, starts, bounds = hash_words(data, offsets, _TABLE)
    views = [(plain, np.zeros(len(plain), dtype=np.uint64), bounds)]
    if not len(plain):
        return views * 3
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    new_text = np.diff(text, prepend=-1) != 0
    stops = np.cumsum(_STOP[data])[starts]
    first = new_text | (np.diff(stops, prepend=-1) != 0)
    lead = data[starts]
    accented = (lead == 0xC3) & (data[np.minimum(starts + 1, len(data) - 1)] < 0x9F)
    capital = _UPPER[lead] | accented
    number = _DIGIT[lead] | np.isin(plain, _NUMBER_HASHES)
    for names in (capital & ~first, capital):
        kind = np.where(number, _NUMBER, np.where(names, _NAME, 0))
        after_number = np.flatnonzero(np.append(False, kind[:-1] == _NUMBER) & ~new_text)
        kind[after_number[np.isin(plain[after_number], _UNIT_HASHES)]] = _UNIT
        same = np.append(False, (kind[1:] == kind[:-1]) & (kind[1:] > 0)) & ~new_text & ~(first & (kind == _NAME))
        kept = np.flatnonzero(~same)
        values = np.add.reduceat(np.where(kind > 0, mix(plain + same), np.uint64(0)), kept)
        codes = np.where(kind[kept] > 0, kind[kept].astype(np.uint64), plain[kept])
        views.append((codes, values, np.searchsorted(kept, bounds)))
    return views


def windows(codes: np.ndarray, slots: np.ndarray, bounds: np.ndarray, view: int, size: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text and start of every window of `size` tokens that lies in one text and has enough words."""
    count = len(codes) - size + 1
    if count < 1:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    hashed = np.full(count, view + 3 * (WINDOW - size), dtype=np.uint64)
    for i in range(size):
        hashed = (hashed ^ codes[i:i + count]) * np.uint64(0x9E3779B97F4A7C55) + (hashed >> np.uint64(29))
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    whole = text[:count] == text[size - 1:]
    filled = np.append(0, np.cumsum(slots > 0))
    whole &= (filled[size:] - filled[:count] <= size - LITERALS) | (view == 0)
    at = np.flatnonzero(whole)
    return mix(hashed[at]), text[at], at


class Index:
    """The windows of a block of benchmark items."""

    def __init__(self, ids: list[int], texts: list[str]):
        self.ids, parts, self.values = ids, [], []
        base = 0
        self.counts = np.zeros((3, len(ids)), dtype=np.int64)
        self.sizes = [{WINDOW}, {WINDOW}, {WINDOW}]
        for first, data, offsets in text_slices(pa.array(texts, pa.large_string())):
            for view, tokens in enumerate(token_views(data, offsets)):
                lengths = np.diff(tokens[2])
                for size in {WINDOW, *lengths[(lengths > 0) & (lengths < WINDOW)].tolist()}:
                    found = windows(*tokens, view, size)
                    hashed, item, at = (x[(size == WINDOW) | (lengths[found[1]] == size)] for x in found)
                    if len(at):
                        self.sizes[view].add(size)
                    np.add.at(self.counts[view], item + first, 1)
                    parts.append((hashed, item + first, at + base, np.full(len(at), view)))
                self.values.append(tokens[1])
                base += len(tokens[1])
        self.values = np.concatenate([*self.values, np.zeros(WINDOW, dtype=np.uint64)])
        hashed, item, at, view = (np.concatenate(x) if x else np.zeros(0, dtype=np.int64) for x in (zip(*parts) if parts else [()] * 4))
        hashed = hashed.astype(np.uint64)
        order = np.argsort(hashed, kind="stable")
        self.hashed, self.item, self.at, self.view = hashed[order], item[order], at[order], view[order]
        self.bits = np.zeros(1 << 22, dtype=bool)
        self.bits[(self.hashed & np.uint64((1 << 22) - 1)).astype(np.int64)] = True


def entries(index, hashed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(window, entry) for every entry of the index that has the hash of a window."""
    maybe = np.flatnonzero(index.bits[(hashed & np.uint64((1 << 22) - 1)).astype(np.int64)])
    low = np.searchsorted(index.hashed, hashed[maybe], "left")
    many = np.searchsorted(index.hashed, hashed[maybe], "right") - low
    entry = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + np.repeat(low, many)
    return np.repeat(maybe, many), entry


def _consistent(pairs: set[tuple[int, int]]) -> bool:
    """Whether the names of two texts correspond one to one."""
    return len({a for a, _ in pairs}) == len(pairs) == len({b for _, b in pairs})


def find_items(index, texts: pa.Array) -> list[list[dict]]:
    """For each text the items of an index that it holds, with the share of their windows and the number of changed values."""
    found = [[] for _ in range(len(texts))]
    for first, data, offsets in text_slices(texts):
        hits: dict[tuple[int, int], list] = {}
        mixed: set[tuple[int, int]] = set()
        for view, tokens in enumerate(token_views(data, offsets)):
            codes, values, _ = tokens
            runs: dict[tuple[int, int, int, int], list] = {}
            for size in index.sizes[view]:
                hashed, text, at = windows(*tokens, view, size)
                for w, e in zip(*entries(index, hashed)):
                    if index.view[e] == view:
                        runs.setdefault((text[w], index.item[e], at[w] - index.at[e], size), []).append((at[w], index.at[e]))
            held: dict[tuple[int, int], tuple[set, int]] = {}
            unlike: dict[tuple[int, int], set] = {}
            for (doc, item, _, size), places in runs.items():
                (w, e), last = min(places), max(places)[0] + size
                slots = {(e + i, w + i) for i in range(last - w) if values[w + i] and index.values[e + i]}
                pairs = {(int(index.values[e]), int(values[w])) for e, w in slots}
                if _consistent({(int(index.values[e]), int(values[w])) for e, w in slots if codes[w] == _NAME}):
                    seen, changed = held.get((doc, item), (set(), 0))
                    held[doc, item] = seen | {e for _, e in places}, max(changed, sum(a != b for a, b in pairs))
                else:
                    unlike.setdefault((doc, item), set()).update(e for _, e in places)
            for key, (seen, changed) in held.items():
                # The last view cannot tell names that the one before has found to be mixed up.
                if view < 2 or key not in mixed:
                    hits.setdefault(key, []).append((len(seen) / index.counts[view][key[1]], -changed))
            mixed = {key for key, seen in unlike.items() if len(seen) >= COVERAGE * index.counts[view][key[1]]}
        for (doc, item), views in sorted(hits.items()):
            share, changed = max(views)
            if share >= COVERAGE:
                found[first + doc].append({"item_id": index.ids[item], "coverage": float(share), "changed_values": int(-changed)})
    return found


def _searcher(index):
    item = pa.struct([("item_id", pa.int64()), ("coverage", pa.float64()), ("changed_values", pa.int64())])

    @F.arrow_udf("array<struct<item_id:bigint,coverage:double,changed_values:bigint>>")
    def search(texts: pa.Array) -> pa.Array:
        return pa.array(find_items(SimpleNamespace(**index.value), texts), pa.list_(item))

    return search


def mark_leaks(docs: DataFrame, benchmark: DataFrame, name: str = "leaks") -> DataFrame:
    """Add `name` to documents (text): an array of the benchmark items (item_id, text) that each holds.

    An element has item_id, coverage (share of the item's windows found) and
    changed_values (placeholders with other values than in the item).  Null
    and empty texts hold nothing.  Items of fewer than eight tokens must be there
    as a whole, with other values only if five tokens are words.  The benchmark is broadcast in blocks of bounded size.
    """
    bound_batches(docs.sparkSession)
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, leaks = max(1, math.ceil(size / BLOCK_BYTES)), []
    for block in range(blocks):
        rows = benchmark.where((F.pmod(F.xxhash64("text"), F.lit(blocks)) == block) & F.col("item_id").isNotNull())
        rows = rows.select("item_id", "text").distinct().orderBy("item_id", "text").toPandas()
        # Plain lists and arrays can be read where this package is not installed.
        index = docs.sparkSession.sparkContext.broadcast(vars(Index(rows["item_id"].tolist(), rows["text"].tolist())))
        leaks.append(_searcher(index)("text"))
    return docs.withColumn(name, F.concat(*leaks))


def leaked_items_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row for each document and benchmark item that it holds; clean documents have none."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    marked = mark_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return marked.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
