"""Benchmark passages in documents, also where numbers, names or units were exchanged.

Texts are brought to template form: numbers, names and units become typed
placeholders, other words lose case and punctuation. Windows of the template and
of the plain words are joined by hash, and what fills the placeholders must be
exchanged consistently.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.common import row_hash, stored

#: Words in a window. Passages with fewer are matched as a whole; those under SHORTEST words only word for word.
WINDOW, SHORTEST = 8, 5
#: Plain words that a window keeps when names that begin sentences are slots too.
LEAST_PLAIN = 3
#: The part of a passage's windows that a document must hold.
LEAST_COVERAGE = 0.5
#: Bits of the filter that keeps other windows from being shuffled; larger benchmarks only let more of them pass.
FILTER_BITS = 1 << 24

UNITS = frozenset("""
mm cm m km in ft yd mi mg g kg lb oz t ml cl l s sec min h hr hrs day days week weeks month months year years
hour hours minute minutes second seconds meter meters metre metres kilometer kilometers mile miles inch inches foot feet
gram grams kilogram kilograms pound pounds liter liters litre litres dollar dollars cent cents euro euros usd eur gbp
percent mph kmh degrees
""".split())
MARKS = re.compile(r"[\W_]+")
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
NUMBER, NAME, UNIT = (np.uint64(xxhash.xxh64_intdigest(s)) for s in ("<number>", "<name>", "<unit>"))


#: Marks of a word: it has letters or digits, fills a slot, is capitalised, ends a sentence.
BARE, SLOT, TITLED, ENDS = 1, 2, 4, 8
#: Words remembered before a worker starts afresh.
KNOWN_WORDS = 1 << 19
#: Characters of the texts that are searched together.
PORTION = 500_000


class Canonicaliser(dict):
    """Maps words to places in arrays of their codes and marks, and remembers them from text to text."""

    def __init__(self):
        super().__init__()
        self.literal, self.codes = np.zeros(KNOWN_WORDS, np.uint64), np.zeros(KNOWN_WORDS, np.uint64)
        self.marks, self.plain = np.zeros(KNOWN_WORDS, np.uint8), []

    def __missing__(self, word: str) -> int:
        place, bare = len(self.plain), MARKS.sub("", word)
        folded = bare.casefold()
        if place == len(self.codes):
            self.literal, self.codes, self.marks = (np.resize(a, 2 * place) for a in (self.literal, self.codes, self.marks))
        slot = NUMBER if any(map(str.isdigit, bare)) else UNIT if folded in UNITS else None
        self.literal[place] = xxhash.xxh64_intdigest(folded.encode("utf-8", "surrogatepass"))
        self.codes[place] = self.literal[place] if slot is None else slot
        titled = slot is None and len(bare) > 1 and bare[0].isupper() and bare[1:].islower()
        ends = word.rstrip("\"')]»”").endswith((".", "!", "?", ":"))
        self.marks[place] = BARE * bool(bare) | SLOT * (slot is not None) | TITLED * titled | ENDS * ends
        self.plain.append(folded)
        self[word] = place
        return place

    def template(self, texts: list[str | None]) -> Template:
        if len(self.plain) > KNOWN_WORDS:
            self.__init__()
            self.clear()
        split = [(text or "").split() for text in texts]
        places = np.array([self[word] for line in split for word in line], dtype=np.int64)
        owners = np.repeat(np.arange(len(texts)), [len(line) for line in split])
        bare = self.marks[places] & BARE > 0
        places, owners = places[bare], owners[bare]
        marks, codes = self.marks[places], self.codes[places]
        slots, titled = marks & SLOT > 0, marks & TITLED > 0
        inside = titled.copy()
        inside[:1] = False
        inside[1:] &= (marks[:-1] & ENDS == 0) & (owners[1:] == owners[:-1])
        return Template(owners, Plain(self.plain, places), [
            (self.literal[places], np.zeros(len(places), bool)),
            (np.where(inside, NAME, codes), slots | inside),
            (np.where(titled, NAME, codes), slots | titled)])


class Plain:
    """The plain words of texts, looked up only where they are asked for."""

    def __init__(self, words: list[str], places: np.ndarray):
        self.words, self.places = words, places

    def __getitem__(self, i: int) -> str:
        return self.words[self.places[i]]


@dataclass
class Template:
    """The words of some texts in a row: the text each belongs to, the plain words, and codes and slot marks in three forms.

    The first form has plain words only, so that copies match whatever their
    capitals. In the second a capitalised word is a name unless it begins a
    sentence, in the third it always is: names begin sentences too.
    """
    owners: np.ndarray
    plain: Plain
    forms: list[tuple[np.ndarray, np.ndarray]]


def window_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash for every run of ``size`` codes."""
    n = len(codes) - size + 1
    total = np.full(max(n, 0), np.uint64(size))
    for k in range(size if n > 0 else 0):
        total = (total ^ codes[k:k + n]) * MULTIPLIER
        total ^= total >> np.uint64(29)
    return total


def windows_of(template: Template, size: int, wanted: np.ndarray | None = None) -> list[tuple]:
    """(text, hash, position, places of the slots, what fills them) of the windows in each form that differs from those before it.

    Without a filter, windows with slots are listed only if they have more plain words
    than slots, since many texts share the others; their plain words are always listed.
    Names that begin sentences don't count as slots there, but LEAST_PLAIN words must stay.
    """
    owners, found, n_before = template.owners, [], None
    if not 0 < size <= len(owners):
        return []
    whole = owners[size - 1:] == owners[:len(owners) - size + 1]
    first = np.searchsorted(owners, owners)
    for form, (codes, slots) in enumerate(template.forms if size >= SHORTEST else template.forms[:1]):
        sums = np.r_[0, np.cumsum(slots)]
        n_slots = sums[size:] - sums[:-size]
        good = whole if n_before is None else whole & (n_slots > n_before)
        hashes = window_hashes(codes, size)
        if wanted is None and form:
            sure = np.r_[0, np.cumsum(template.forms[1][1])]
            good = good & (2 * (sure[size:] - sure[:-size]) < size) & ((form < 2) | (size - n_slots >= LEAST_PLAIN))
        elif wanted is not None:
            bit = hashes & np.uint64(FILTER_BITS - 1)
            good = good & (wanted[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        for i in np.flatnonzero(good):
            filled = (i + np.flatnonzero(slots[i:i + size])).tolist()
            found.append((int(owners[i]), int(hashes[i].view(np.int64)), int(i - first[i]),
                          [j - int(first[i]) for j in filled], [template.plain[j] for j in filled]))
        n_before = n_slots
    return found


def passage_windows(benchmark: DataFrame) -> DataFrame:
    """Windows of the benchmark: item_id, size, n_windows, n_open, open, hash, position, places, slots.

    A window is open if other numbers, names or units may stand in it, or if it has none.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Canonicaliser()
        for batch in batches:
            rows = []
            for item, text in zip(batch.column("item_id").to_pylist(), batch.column("text").to_pylist()):
                template = words.template([text])
                size = min(WINDOW, len(template.owners))
                found = windows_of(template, size)
                exchangeable = {at for _, _, at, places, _ in found if places or not template.forms[1][1][at:at + size].any()}
                n_windows = len(template.owners) - size + 1
                rows += [(item, size, n_windows, len(exchangeable), w[1] in exchangeable, *w) for _, *w in found]
            yield batch_of(rows, {"item_id": pa.int64(), "size": pa.int32(), "n_windows": pa.int32(), "n_open": pa.int32(),
                                  "open": pa.bool_(), "hash": pa.int64(), "position": pa.int32(),
                                  "places": pa.list_(pa.int32()), "slots": pa.list_(pa.string())})

    return benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        cut, "item_id bigint, size int, n_windows int, n_open int, open boolean, hash bigint, position int, "
        "places array<int>, slots array<string>")


def batch_of(rows: list[tuple], kinds: dict[str, pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in kinds]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], names=list(kinds))


def portions(texts: pa.Array) -> Iterator[tuple[int, list[str | None]]]:
    """Texts in lists of about PORTION characters, each with the place of its first."""
    some, chars = [], 0
    for i, text in enumerate(texts):
        some.append(text.as_py())
        chars += len(some[-1] or "")
        if chars >= PORTION or i == len(texts) - 1:
            yield i + 1 - len(some), some
            some, chars = [], 0


def window_filter(passages: DataFrame) -> tuple[bytes, list[int]]:
    """A bit for the hash of every benchmark window, and the window sizes in use; both of bounded size."""
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in (passages.selectExpr(f"int(shiftright(hash & {FILTER_BITS - 1}, 3)) as byte", "shiftleft(1, int(hash & 7)) as bit")
                .groupBy("byte").agg(F.bit_or("bit").alias("bits")).toLocalIterator()):
        bits[row["byte"]] = row["bits"]
    return bits.tobytes(), sorted(r["size"] for r in passages.select("size").distinct().collect())


def consistent(run: list[dict]) -> tuple[list[int], list[int], bool]:
    """Positions of a run's windows without a conflicting filler, the open ones among them, whether any filler differs.

    A filler's counterpart is the word that stands for it in more places than
    any other; where two lead alike, neither is.
    """
    places = {p for w in run for p in zip(w["places"], w["slots"], w["fills"])}
    leading = {}
    for (slot, fill), n in Counter((slot, fill) for _, slot, fill in places).most_common():
        best = leading.setdefault(slot, (n, fill))
        if best[0] == n and best[1] != fill:
            leading[slot] = (n, None)
    kept = [w for w in run if all(leading[slot][1] == fill for slot, fill in zip(w["slots"], w["fills"]))]
    return (sorted({w["position"] for w in kept}), sorted({w["position"] for w in kept if w["open"]}),
            any(slot != fill for w in kept for slot, fill in zip(w["slots"], w["fills"])))


def contaminated(docs: DataFrame, benchmark: DataFrame, least: float = LEAST_COVERAGE) -> DataFrame:
    """Document and passage pairs: doc_id, row, item_id, coverage, exchanged.

    A pair is listed if at least ``least`` of the passage's windows, or of those that
    other parameters may fill, occur in the document. In each run, only windows count
    whose fillers all have their prevailing counterpart. ``exchanged`` tells whether
    any filler differs: the question was given other parameters. ``row``
    is the hash of id and text, which tells rows with a null or repeated id apart.
    Passages of few words are found wherever these words stand in a row, so one of a single
    common word is found in many documents. Null and empty texts hold nothing; nor does an empty benchmark.
    """
    @F.pandas_udf("positions array<int>, open array<int>, exchanged boolean")
    def judge(runs: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(list(map(consistent, runs)), columns=["positions", "open", "exchanged"])

    passages = stored(passage_windows(benchmark), "passages")
    wanted, sizes = window_filter(passages)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, bits = Canonicaliser(), np.frombuffer(wanted, np.uint8)
        kinds = {"doc_id": pa.int64(), "row": pa.int64(), "hash": pa.int64(), "at": pa.int32(), "fills": pa.list_(pa.string())}
        for batch in batches:
            ids, rows = batch.column("doc_id").to_pylist(), batch.column("row").to_pylist()
            for first, texts in portions(batch.column("text")):
                template = words.template(texts)
                yield batch_of([(ids[first + k], rows[first + k], code, at, fills) for size in sizes
                                for k, code, at, _, fills in windows_of(template, size, bits)], kinds)

    found = docs.select(F.col("doc_id").cast("long"), row_hash(F.col("doc_id"), F.col("text")).alias("row"),
                        F.col("text").cast("string")).mapInArrow(
        search, "doc_id bigint, row bigint, hash bigint, at int, fills array<string>")
    pair = ["doc_id", "row", "item_id", "n_windows", "n_open"]
    # Runs are windows that keep their distance from the passage's start.
    runs = (found.join(passages, "hash").withColumn("shift", F.col("at") - F.col("position"))
            .groupBy(*pair, "shift").agg(F.collect_list(F.struct("position", "open", "places", "slots", "fills")).alias("windows"))
            .select(*pair, judge("windows").alias("run")))
    n, n_open = (F.size(F.array_distinct(F.flatten(F.collect_list(f"run.{part}")))) for part in ("positions", "open"))
    # With other parameters only open windows can be found, so these also count by themselves.
    coverage = F.greatest(F.col("n") / F.col("n_windows"), F.when(F.col("n_open") > 0, F.col("n_found_open") / F.col("n_open")))
    return (runs.groupBy(*pair).agg(n.alias("n"), n_open.alias("n_found_open"), F.max("run.exchanged").alias("exchanged"))
            .select("doc_id", "row", "item_id", coverage.alias("coverage"), "exchanged")
            .where(F.col("coverage") >= least))


def without_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage."""
    rows = contaminated(docs, benchmark).select(F.col("row").alias("__row")).distinct()
    return docs.withColumn("__row", row_hash(docs["doc_id"], docs["text"])).join(rows, "__row", "left_anti").drop("__row")
