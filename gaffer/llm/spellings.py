"""Group words that differ by one letter, and name each group's usual spelling.

Every word has a vector that counts its letters in each of sixteen groups. The
vectors form a trie with one level for each group. One changed letter adds at
most one to a count and takes at most one from another, so the search for a
word's neighbours goes down the trie with a budget of one surplus and one
deficit, and compares only the words of the leaves that it reaches. The surplus
is spent first; of two neighbours, one finds the other in just one direction.

A change leaves the first or the last letters of a word alone, so words are
dealt out by both, and each task searches tries of its own. A very common
beginning or ending is split further by the top levels of its trie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaffer.llm.common import map_arrow, saved

WORD = r"[A-Za-zÀ-ÿ]+"
GROUPS, BITS = 16, 4
MOST = (1 << BITS) - 1
#: Levels that split the trie of a very common beginning or ending, and the words from which it is split.
TOP_LEVELS, SPLIT_WORDS = 4, 200_000
#: Words whose tries are searched together, and words that search at once.
TRIE_WORDS, SEARCHING = 50_000, 10_000
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def word_counts(texts: DataFrame, min_letters: int = 7, min_count: int = 2, pattern: str = WORD) -> DataFrame:
    """``word, n`` of the words in ``text`` with enough letters and occurrences; only A-Z become small letters."""
    runs = F.regexp_extract_all(F.translate("text", _UPPER, _UPPER.lower()), F.lit(pattern), F.lit(0))
    words = texts.select(F.explode(runs).alias("word")).where(F.length("word") >= min_letters)
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words in a row, and each word's length."""
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4")
    return codes, np.array([len(w) for w in words], np.int64)


def _vectors(words: list[str]) -> np.ndarray:
    """Letter counts by code point modulo ``GROUPS``, four bits each; larger counts stay at the largest."""
    codes, sizes = _codes(words)
    owner = np.repeat(np.arange(len(words)), sizes)
    counts = np.bincount(owner * GROUPS + codes % GROUPS, minlength=len(words) * GROUPS).reshape(-1, GROUPS)
    vector = np.zeros(len(words), np.uint64)
    for count in np.minimum(counts, MOST).astype(np.uint64).T:
        vector = vector << np.uint64(BITS) | count
    return vector


def _level(vectors: np.ndarray, level: int) -> np.ndarray:
    return (vectors >> np.uint64(BITS * (GROUPS - 1 - level)) & np.uint64(MOST)).astype(np.int64)


def _equal_letters(codes: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
    """How many code points agree from places ``a`` and ``b`` on, going by ``step``."""
    equal, left, k = np.zeros(len(a), np.int64), np.arange(len(a)), 0
    while len(left):
        left = left[most[left] > k]
        left = left[codes[a[left] + step * k] == codes[b[left] + step * k]]
        equal[left] += 1
        k += 1
    return equal


class _Trie:
    """Tries over the vectors of the words at home in each group, searched level by level for many words at once."""

    def __init__(self, group: np.ndarray, vectors: np.ndarray):
        self.order = np.lexsort((vectors, group))
        group, vectors = group[self.order], vectors[self.order]
        new = np.concatenate(([True], group[1:] != group[:-1]))[: len(group)]
        self.roots, node = group[new], np.cumsum(new) - 1
        self.children = []
        for level in range(GROUPS):
            child = node << BITS | _level(vectors, level)
            new = np.concatenate(([True], child[1:] != child[:-1]))[: len(child)]
            self.children.append(child[new])
            node = np.cumsum(new) - 1
        self.starts = np.concatenate((np.flatnonzero(new), [len(node)]))
        self.place = np.empty(len(node), np.int64)
        self.place[self.order] = np.arange(len(node))

    def search(self, group: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Leaves that each vector reaches: the number of the vector, the leaf, and the changes spent (0 to 2)."""
        who, node, spent = self._found(self.roots, group, np.arange(len(group)), np.zeros(len(group), np.int64))
        for level, children in enumerate(self.children):
            own = _level(vectors, level)[who]
            more, less = (spent == 0) & (own < MOST), (spent == 1) & (own > 0)
            keys = np.concatenate([node << BITS | own, node[more] << BITS | own[more] + 1, node[less] << BITS | own[less] - 1])
            whose = np.concatenate([who, who[more], who[less]])
            who, node, spent = self._found(children, keys, whose, np.concatenate([spent, spent[more] + 1, spent[less] + 1]))
        return who, node, spent

    @staticmethod
    def _found(known: np.ndarray, keys: np.ndarray, who: np.ndarray, spent: np.ndarray) -> tuple[np.ndarray, ...]:
        if not len(known):
            return tuple(np.zeros(0, np.int64) for _ in range(3))
        at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        hit = known[at] == keys
        return who[hit], at[hit], spent[hit]


def _near_pairs(group: np.ndarray, home: np.ndarray, vectors: np.ndarray, words: list[str], anchor: int) -> Iterator[np.ndarray]:
    """Pairs of row numbers whose words differ by one letter, each pair once over both of its groups."""
    codes, sizes = _codes(words)
    starts = np.cumsum(sizes) - sizes
    at_home = np.flatnonzero(home)
    trie = _Trie(group[at_home], vectors[at_home])
    rows = at_home[trie.order]
    place = np.full(len(words), -1)
    place[at_home] = trie.place
    for k in range(0, len(words), SEARCHING):
        who, leaf, spent = trie.search(group[k : k + SEARCHING], vectors[k : k + SEARCHING])
        who += k
        first, stop = trie.starts[leaf], trie.starts[leaf + 1]
        first = np.where(spent == 0, place[who] + 1, first)  # of words with equal vectors, the earlier finds the later
        counts = stop - first
        a = np.repeat(who, counts)
        b = rows[np.arange(len(a)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(first, counts)]
        likely = np.abs(sizes[a] - sizes[b]) <= 1
        a, b = a[likely], b[likely]
        shorter, longer = np.minimum(sizes[a], sizes[b]), np.maximum(sizes[a], sizes[b])
        head = _equal_letters(codes, starts[a], starts[b], shorter, 1)
        right = (head >= anchor) == (group[a] & 1 == 0)  # pairs with equal beginnings belong to the groups of those
        a, b, head, shorter, longer = (x[right] for x in (a, b, head, shorter, longer))
        tail = _equal_letters(codes, (starts + sizes - 1)[a], (starts + sizes - 1)[b], shorter - head, -1)
        near = head + tail >= longer - 1
        yield np.stack([a[near], b[near]])


def near_words(words: DataFrame, min_letters: int = 7) -> DataFrame:
    """``word, near, near_n``: both directions of every pair of distinct words that differ by one letter.

    One code point inserted, deleted or replaced makes the difference. ``words`` has distinct ``word`` of at least ``min_letters`` (3 or more)
    code points and their ``n``.
    """
    anchor = (min_letters - 1) // 2

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _vectors(batch["word"].to_pylist()).view(np.int64)
            yield pa.RecordBatch.from_pydict({"word": batch["word"], "n": batch["n"], "vector": vectors})

    measured = map_arrow(words.select("word", "n"), measure, "word string, n long, vector long")
    ends = [F.struct(F.lit(side).alias("side"), end.alias("letters")) for side, end in
            ((0, F.substring("word", 1, anchor)), (1, F.substring("word", -anchor, anchor)))]
    dealt = saved(measured.select("*", F.explode(F.array(*ends)).alias("end")).select("*", "end.*").drop("end"), "spellings")
    # Fewer than one row for each SPLIT_WORDS words and end.
    common = dealt.groupBy("side", "letters").agg(F.count("*").alias("_n")).where(F.col("_n") > SPLIT_WORDS)
    flagged = dealt.join(F.broadcast(common), ["side", "letters"], "left")
    placed = flagged.select(
        "word", "n", "vector", "side", "letters", F.explode(F.when(F.col("_n").isNull(), F.array(F.lit(-1).cast("long"))).otherwise(_tops())).alias("top"),
    )
    own = F.shiftrightunsigned("vector", BITS * (GROUPS - TOP_LEVELS))
    group = F.xxhash64("side", "letters", "top").bitwiseAND(F.lit(-2)) + F.col("side")
    grouped = placed.select(group.alias("group"), F.col("top").isin(-1, own).alias("home"), "vector", "word", "n")
    spread = grouped.repartition("group").sortWithinPartitions("group")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches):
            group, home, vectors, n = (table[c].to_numpy() for c in ("group", "home", "vector", "n"))
            found = table["word"].combine_chunks()
            for a, b in _near_pairs(group, home, vectors.view(np.uint64), found.to_pylist(), anchor):
                for x, y in ((a, b), (b, a)):
                    yield pa.RecordBatch.from_pydict({"word": found.take(pa.array(x)), "near": found.take(pa.array(y)), "near_n": n[y]})

    return map_arrow(spread, search, "word string, near string, near_n long")


def _tops():
    """Top levels of a word's vector, and of every vector that it can reach by spending the surplus first."""
    own = F.shiftrightunsigned("vector", BITS * (GROUPS - TOP_LEVELS))
    steps = [1 << BITS * level for level in reversed(range(TOP_LEVELS))]
    count = [F.floor(own / step) % (MOST + 1) for step in steps]
    reached = [own]
    for i, up in enumerate(steps):
        reached.append(F.when(count[i] < MOST, own + up))
        reached += [F.when((count[i] < MOST) & (count[j] > 0), own + up - steps[j]) for j in range(i + 1, TOP_LEVELS)]
    return F.array_compact(F.array(*reached))


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of ``TRIE_WORDS`` rows or more that end where a group ends; ``batches`` are sorted by group."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(len(b) for b in held) >= TRIE_WORDS:
            table = pa.Table.from_batches(held)
            group = table["group"].to_numpy()
            last = int(np.searchsorted(group, group[-1]))
            if last:
                yield table.slice(0, last)
                held = table.slice(last).combine_chunks().to_batches()
    if held:
        yield pa.Table.from_batches(held)


def group_spellings(words: DataFrame, min_letters: int = 7, times: int = 10) -> DataFrame:
    """``word, n, form, form_n, root, n_near`` of every word of ``words`` (``word, n``).

    ``form`` is the near word with the largest ``n`` (of equal ones the first
    in code-point order), if that is at least ``times`` the word's own;
    otherwise it is null. ``root`` follows forms to the last one. Words are
    distinct; null ones and those of fewer than ``min_letters`` code points
    are left out. An empty table gives an empty one; other columns are ignored.
    """
    words = saved(words.select("word", F.col("n").cast("long")).where(F.length("word") >= min_letters), "spellings")
    best = near_words(words, min_letters).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best")
    )
    usual = -F.col("best.n") >= times * F.col("n")
    judged = words.join(best, "word", "left").select(
        "word",
        "n",
        F.when(usual, F.col("best.near")).alias("form"),
        F.when(usual, -F.col("best.n")).alias("form_n"),
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
    )
    judged = saved(judged, "spellings")
    roots = _roots(judged.where("form is not null").select("word", F.col("form").alias("root")))
    return judged.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def _roots(steps: DataFrame) -> DataFrame:
    """Follow each word's form to the last; a round doubles the steps taken, and counts grow with every step."""
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        if steps.join(onward, "root", "left_semi").isEmpty():
            return steps
        steps = saved(steps.join(onward, "root", "left").select("word", F.coalesce("_next", "root").alias("root")), "spellings")
