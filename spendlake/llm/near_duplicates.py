"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its word shingles. Several independent trees branch the documents
by minwise tokens: similar sets probably agree on the smallest hash of their members, so
they probably take the same path. A node with few documents is compared exhaustively; a
larger one is branched again by its next token, and meanwhile each of its documents is compared
with the node's first one, which ties dense groups of copies together without
looking at all their pairs. Candidates are screened on signatures and every link is confirmed
on the full sets. Groups are the connected components of the links. Nodes that are still large at
the last level and hold several groups are compared exhaustively on the full sets, block by block.

The deeper a node, the likelier similar documents part before it. Documents that had to be branched so
deep that links may be missed get further turns, each with new trees, until that is unlikely enough.

Documents with equal sets are one item throughout, however many copies there are.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.llm.tables import Steps, read
from spendlake.session import ship_by_value

TREES, LAST_DEPTH = 12, 8
#: Probability at most with which a pair at the similarity limit shares no node in which it is compared.
MISSED = 0.00002
#: Documents in a node that is compared exhaustively.
SMALL_NODE = 24
#: Documents in a block of a node that stays large, and documents and shingles that are counted at once there.
BLOCK, ROWS, COLUMNS = 2048, 512, 1024
#: How far an estimate from TREES x LAST_DEPTH tokens may fall below the similarity (over 4 deviations).
SCREEN_MARGIN = 0.16

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_MIX = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def hash_orders(turn: int) -> np.ndarray:
    """Factors of the TREES x LAST_DEPTH hash orders of a turn."""
    return (np.random.RandomState(7 + turn).randint(1, 1 << 62, TREES * LAST_DEPTH).astype(np.uint64) << np.uint64(1)) | np.uint64(1)


def depths(similarity: float) -> list[int]:
    """The numbers of tokens after which nodes are looked at, growing.

    The first is the deepest one at which a single turn misses few enough pairs. At the last one, a tree
    still finds every sixth pair or more, so a few turns do. There is one level between them: more of them
    would find a few pairs earlier, but each takes several jobs.
    """
    last = next((d - 1 for d in range(2, LAST_DEPTH + 1) if similarity**d < 0.16), LAST_DEPTH)
    first = max((d for d in range(1, last + 1) if (1 - similarity**d) ** TREES <= MISSED), default=1)
    return sorted({first, (first + last) // 2, last})


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's ``words``-word shingles.

    A-Z are lower-cased and words are split at ASCII white space. A text with fewer words is one
    shingle; one without words has none.
    """
    codes = np.frombuffer((text or "").encode("utf-8", "surrogatepass").translate(_LOWER), dtype=np.uint8)
    inside = ~_SPACE[codes]
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]])) if len(codes) else []
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    place = np.arange(len(codes)) - np.repeat(np.concatenate([[0], starts[1:]]), np.diff(np.concatenate([[0], starts[1:], [len(codes)]])))
    if starts[0]:
        place -= np.where(np.arange(len(codes)) < (starts[1] if len(starts) > 1 else len(codes)), starts[0], 0)
    letters = np.where(inside, _mixed(codes.astype(np.uint64) + (place.astype(np.uint64) << np.uint64(8)) + np.uint64(1)), np.uint64(0))
    hashes = _mixed(np.add.reduceat(letters, starts))
    size = min(words, len(hashes))
    shingles = hashes[: len(hashes) - size + 1]
    for i in range(1, size):
        shingles = _mixed(shingles * _STEP + hashes[i : len(hashes) - size + 1 + i])
    return np.unique(shingles)


def minwise_tokens(shingles: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """The smallest member of a non-empty set under each of the hash orders."""
    lowest = np.full(len(orders), np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), 256):
        block = shingles[at : at + 256, None] * orders
        np.minimum(lowest, (block ^ (block >> np.uint64(31))).min(axis=0), out=lowest)
    return lowest


def item_of(shingles: np.ndarray) -> int:
    """Number of a set: a hash of its members in any order."""
    return int(_mixed(_mixed(shingles).sum(keepdims=True) + np.uint64(len(shingles)))[0].astype(np.int64))


def describe(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, code, item, n_shingles, tokens): ``item`` is equal for equal sets and NULL for empty ones.

    ``code`` is a hash of the text, which tells rows of one id apart.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        orders = hash_orders(0)
        for batch in batches:
            items, sizes, tokens = [], [], []
            for text in batch["text"]:
                shingles = shingle_set(text, words)
                sizes.append(len(shingles))
                items.append(item_of(shingles) if len(shingles) else None)
                tokens.append(minwise_tokens(shingles, orders).astype("<u2").tobytes() if len(shingles) else None)
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].astype("Int64"), "code": batch["code"], "item": pd.array(items, dtype="Int64"),
                "n_shingles": np.array(sizes, dtype="int64"), "tokens": tokens,
            })

    return docs.select("doc_id", "text", F.xxhash64("text").alias("code")).mapInPandas(run, "doc_id long, code long, item long, n_shingles long, tokens binary")


def describe_again(items: DataFrame, turn: int) -> DataFrame:
    """``items`` (item, root, missed, shingles) with the tokens of another turn in place of the shingles."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        orders = hash_orders(turn)
        for batch in batches:
            tokens = [minwise_tokens(np.frombuffer(s, dtype="<u8"), orders).astype("<u2").tobytes() for s in batch["shingles"]]
            yield batch[["item", "root", "missed"]].assign(tokens=tokens)

    return items.select("item", "root", "missed", "shingles").mapInPandas(run, "item long, root long, missed double, tokens binary")


def _node(tree, depth: int):
    """Hash of the first ``depth`` tokens on a tree's path."""
    return F.xxhash64(tree, F.expr(f"substring(tokens, tree * {2 * LAST_DEPTH} + 1, {2 * depth})"))


def _alike(a: bytes, b: bytes) -> float:
    return float((np.frombuffer(a, dtype="<u2") == np.frombuffer(b, dtype="<u2")).mean())


def _pairs_within(nodes: DataFrame, least: float) -> DataFrame:
    """Pairs of each small node, from different groups, whose signatures agree well enough."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for members in batch["members"]:
                if len(members) < 2:
                    continue
                items, roots = (np.array([m[name] for m in members]) for name in ("item", "root"))
                tokens = np.stack([np.frombuffer(m["tokens"], dtype="<u2") for m in members])
                for i in range(1, len(items)):
                    alike = (tokens[:i] == tokens[i]).mean(axis=1)
                    found += [(min(items[i], items[j]), max(items[i], items[j]), alike[j]) for j in np.flatnonzero((alike >= least) & (roots[:i] != roots[i]))]
            yield pd.DataFrame(found, columns=["a", "b", "alike"])

    return nodes.mapInPandas(compare, "a long, b long, alike double")


def candidate_pairs(items: DataFrame, similarity: float, steps: Steps) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(a, b, alike): pairs of ``items`` that meet in a node, look alike and are in different groups.

    ``items`` holds (item, tokens, root, missed): ``root`` is the item's group so far, and ``missed`` the
    logarithm of the probability that earlier turns missed a link of it. Nodes are branched level by level
    until all are small or the last depth is reached; what is in large nodes then is given as (node, item,
    size), for :func:`links_within`. The third table has the items that need another turn (item, missed).
    A pair needs one only if both its items do.

    Nodes are counted before any is gathered, so no task holds a large one, and tokens only travel
    with documents that share a node. An item is joined with its tokens once a level, however many nodes it is in.
    """
    least, levels = similarity - SCREEN_MARGIN, depths(similarity)
    chance = {depth: math.log(1 - similarity**depth) for depth in levels}
    known = items.select("item", "tokens", "root")
    firsts = known.select(F.col("item").alias("first"), F.col("tokens").alias("theirs"), F.col("root").alias("other"))
    places, found, deeper = known.withColumn("tree", F.explode(F.array(*map(F.lit, range(TREES))))), [], []
    for depth, following in zip(levels, [*levels[1:], None]):
        level = places.select("item", "root", "tree", _node(F.col("tree"), depth).alias("node"))
        sizes = level.groupBy("node").agg(F.count("*").alias("size"), F.min("item").alias("first"), F.min("root").alias("low"), F.max("root").alias("high"))
        shared = level.drop("root").join(steps.keep(sizes.where("low != high").drop("low", "high")), "node")
        shared = shared.groupBy("item").agg(F.collect_list(F.struct("node", "tree", "size", "first")).alias("nodes"))
        held = steps.keep(shared.join(known, "item"))
        placed = held.select("item", "tokens", "root", F.inline("nodes"))
        small = placed.where(F.col("size") <= SMALL_NODE).groupBy("node").agg(F.collect_list(F.struct("item", "tokens", "root")).alias("members"))
        found.append(_pairs_within(small.select("members"), least))
        large = placed.where(F.col("size") > SMALL_NODE)
        if large.isEmpty():
            break
        leading = F.array_distinct(F.expr(f"transform(filter(nodes, n -> n.size > {SMALL_NODE} AND n.first != item), n -> n.first)"))
        tied = held.select("item", "tokens", "root", F.explode(leading).alias("first")).join(firsts, "first")
        found.append(_screened(tied.where("root != other"), least))
        if following:
            deeper.append(large.select("item", F.lit(chance[following] - chance[depth]).alias("more")))
            places = large.select("item", "tokens", "root", "tree")
    missed = items.select("item", (F.col("missed") + TREES * chance[levels[0]]).alias("more"))
    missed = reduce(DataFrame.unionByName, deeper, missed).groupBy("item").agg(F.sum("more").alias("missed"))
    pairs = reduce(DataFrame.unionByName, found).groupBy("a", "b").agg(F.max("alike").alias("alike"))
    return pairs, large.select("node", "item", "size"), missed.where(F.col("missed") > math.log(MISSED))


def _screened(tied: DataFrame, least: float) -> DataFrame:
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            alike = np.array([_alike(a, b) for a, b in zip(batch["tokens"], batch["theirs"])], dtype=float)
            out = pd.DataFrame({"a": np.minimum(batch["item"], batch["first"]), "b": np.maximum(batch["item"], batch["first"]), "alike": alike})
            yield out[alike >= least]

    return tied.mapInPandas(compare, "a long, b long, alike double")


def confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets have 100 x intersection >= ``percent`` x union."""

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = []
            for left, right in zip(batch["left"], batch["right"]):
                x, y = np.frombuffer(left, dtype="<u8"), np.frombuffer(right, dtype="<u8")
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.loc[keep, ["a", "b"]]

    left = sets.select(F.col("item").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("item").alias("b"), F.col("shingles").alias("right"))
    return pairs.select("a", "b").join(left, "a").join(right, "b").mapInPandas(check, "a long, b long")


def links_within(crowded: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between different ``groups`` (item, root) that connect all similar sets of each large node (node, item, size).

    Nodes whose items are all in one group already are left out. The others are
    dealt into blocks, and each pair of blocks is compared whole, so no task holds a node.
    """

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        items, roots = block["item"].to_numpy(), block["root"].to_numpy()
        links = _spanning_links(_similar([np.frombuffer(s, dtype="<u8") for s in block["shingles"]], percent)) if block["root"].nunique() > 1 else []
        return pd.DataFrame([(items[i], items[j]) for i, j in links if roots[i] != roots[j]], columns=["a", "b"]).astype("int64")

    rooted = crowded.join(groups, "item", "left").withColumn("root", F.coalesce("root", "item"))
    apart = rooted.groupBy("node").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    blocks = rooted.join(apart.select("node"), "node").withColumn("parts", F.ceil(F.col("size") / BLOCK))
    blocks = blocks.withColumn("own", F.pmod(F.xxhash64("item"), "parts")).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    blocks = blocks.groupBy("item", "root").agg(F.collect_list(F.struct("node", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"))).alias("blocks"))
    return blocks.join(sets, "item").select("item", "root", "shingles", F.inline("blocks")).groupBy("node", "left", "right").applyInPandas(compare, "a long, b long")


def _similar(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of the sets are similar, as a square table, from the numbers of members that they share."""
    sizes = np.array([len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, shared = np.repeat(np.arange(len(sets)), sizes), count > 1
    owner, column = owner[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    similar = np.zeros((len(sets), len(sets)), dtype=bool)
    for first in range(0, len(sets), ROWS):
        both = np.zeros((min(ROWS, len(sets) - first), len(sets)), dtype=np.float32)
        for at in range(0, int(shared.sum()), COLUMNS):
            part = slice(*np.searchsorted(column, [at, at + COLUMNS]))
            table = np.zeros((len(sets), COLUMNS), dtype=np.float32)
            table[owner[part], column[part] - at] = 1
            both += table[first : first + ROWS] @ table.T
        similar[first : first + ROWS] = 100.0 * both.astype(float) >= percent * (sizes[first : first + ROWS, None] + sizes - both)
    return similar


def _spanning_links(similar: np.ndarray) -> list[tuple[int, int]]:
    """Just enough of the links in a square table to connect what they connect."""
    seen, links = np.zeros(len(similar), dtype=bool), []
    for first in range(len(similar)):
        queue = [] if seen[first] else [first]
        seen[first] = True
        while queue:
            i = queue.pop()
            new = np.flatnonzero(similar[i] & ~seen)
            seen[new] = True
            queue += new.tolist()
            links += [(i, j) for j in new]
    return links


def components(edges: DataFrame, steps: Steps) -> DataFrame:
    """(item, root): the smallest item connected to each item of ``edges`` (a, b).

    In each round every item points to its smallest neighbour, pointers are followed twice, and
    edges are drawn anew between the items they lead to. Groups shrink by at least half each
    time; it ends when no edge is left.
    """
    edges = steps.keep(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    roots = None
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = both.groupBy(F.col("a").alias("item")).agg(F.min("b").alias("near"))
        near = steps.keep(near.select("item", F.least("item", "near").alias("root")))
        step = near
        for _ in range(2):
            step = step.join(near.select(F.col("item").alias("root"), F.col("root").alias("next")), "root").select("item", F.col("next").alias("root"))
        step = steps.keep(step)
        onward = step.select(F.col("item").alias("root"), F.col("root").alias("next"))
        roots = step if roots is None else steps.keep(
            roots.join(onward, "root", "left").select("item", F.coalesce("next", "root").alias("root")))
        a = step.select(F.col("item").alias("a"), F.col("root").alias("x"))
        b = step.select(F.col("item").alias("b"), F.col("root").alias("y"))
        # an item that points on keeps an edge to where it points, so nothing comes apart
        drawn = edges.join(a, "a").join(b, "b").select(F.col("x").alias("a"), F.col("y").alias("b"))
        drawn = drawn.unionByName(step.join(near.select(F.col("item").alias("root"), F.col("root").alias("next")), "root").select(F.col("root").alias("a"), F.col("next").alias("b")))
        edges = steps.keep(drawn.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    return roots if roots is not None else edges.select(F.col("a").alias("item"), F.col("b").alias("root"))


def merge_groups(groups: DataFrame, links: DataFrame, steps: Steps) -> DataFrame:
    """``groups`` (item, root) with those joined that ``links`` (a, b) connect; items in none are alone so far.

    Only the groups are connected anew, not their items.
    """
    a = groups.select(F.col("item").alias("a"), F.col("root").alias("x"))
    b = groups.select(F.col("item").alias("b"), F.col("root").alias("y"))
    between = links.join(a, "a", "left").join(b, "b", "left").select(F.coalesce("x", "a").alias("a"), F.coalesce("y", "b").alias("b"))
    merged = components(between, steps)
    onward = merged.select(F.col("item").alias("root"), F.col("root").alias("next"))
    moved = groups.join(onward, "root", "left").select("item", F.coalesce("next", "root").alias("root"))
    return steps.keep(moved.unionByName(merged.join(groups, "item", "left_anti")))


def _grouped(docs: DataFrame, words: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """The described rows, and (item, root, least, row) of their distinct sets.

    ``least`` is the smallest id with that set and ``row`` its smallest (key, code), see :func:`_keyed`.
    """
    steps = Steps(docs.sparkSession, "near-duplicates")
    described = steps.keep(describe(docs, words))
    items = described.where("item IS NOT NULL").groupBy("item").agg(
        F.min("doc_id").alias("least"), F.min(F.struct(_key(), "code")).alias("row"), F.first("tokens").alias("tokens"))
    items = steps.keep(items)
    alone = items.select("item", "tokens", F.col("item").alias("root"), F.lit(0.0).alias("missed"))
    pairs, crowded, unsure = candidate_pairs(alone, percent / 100, steps)
    pairs, unsure = steps.keep(pairs), steps.keep(unsure)

    involved = pairs.select(F.explode(F.array("a", "b")).alias("item"))
    involved = involved.unionByName(crowded.select("item")).unionByName(unsure.select("item")).distinct()
    wanted = involved.join(items.select("item", "row.*"), "item")
    sets = steps.keep(_sets(docs, wanted, words))
    # most links follow from each item's best match; other pairs matter only between groups
    best = pairs.groupBy("b").agg(F.max_by("a", F.struct("alike", "a")).alias("a"))
    groups = components(confirm(best, sets, percent), steps)
    a = groups.select(F.col("item").alias("a"), F.col("root").alias("x"))
    b = groups.select(F.col("item").alias("b"), F.col("root").alias("y"))
    apart = pairs.join(a, "a", "left").join(b, "b", "left").where("coalesce(x, a) != coalesce(y, b)")
    apart = apart.join(best.select("a", "b"), ["a", "b"], "left_anti")
    for turn in count(1):
        more = steps.keep(confirm(apart, sets, percent).unionByName(links_within(crowded, groups, sets, percent)))
        if not more.isEmpty():
            groups = merge_groups(groups, more, steps)
        if unsure.isEmpty():
            break
        again = unsure.join(groups, "item", "left").withColumn("root", F.coalesce("root", "item")).join(sets, "item")
        apart, crowded, unsure = candidate_pairs(steps.keep(describe_again(again, turn)), percent / 100, steps)
        unsure = steps.keep(unsure)

    return described, items.drop("tokens").join(groups, "item", "left").withColumn("root", F.coalesce("root", "item"))


def group_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) whose shingle sets are similar, directly or by a chain.

    Gives (doc_id, n_shingles, component_id, kept) for each row: ``component_id`` is the smallest
    doc_id of the group and ``kept`` marks that document. Texts without words are in no group
    and are kept. NULL ids count as the largest; a group of them only has a NULL id and
    keeps all. Other columns are ignored.
    """
    described, rooted = _grouped(docs, words, percent)
    smallest = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(smallest, "root").select("item", "component_id")
    out = described.select("doc_id", "item", "n_shingles").join(named, "item", "left")
    out = out.withColumn("component_id", F.when(F.col("item").isNull(), F.col("doc_id")).otherwise(F.col("component_id")))
    return out.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with exactly one row of each group of similar texts, and all texts without words.

    The row with the smallest id stays, NULL being the largest. Rows are told apart by id and text, so
    ids may repeat or be missing; of rows that are equal in both, any one stays. All columns are kept.
    """
    chosen = _grouped(docs, words, percent)[1].groupBy("root").agg(F.min("row").alias("row")).select("row.*")
    rows = _keyed(docs, F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("whole"))
    wordless = docs.where(~F.coalesce("text", F.lit("")).rlike(r"[^ \t\n\x0B\f\r]"))
    return rows.join(chosen, ["key", "code"]).select("whole.*").unionByName(wordless)


def _key() -> Column:
    return F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("key")


def _keyed(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """(key, code) and the given columns, one row for each id and text: the id with NULL last, and the text's hash."""
    return docs.select(_key(), F.xxhash64("text").alias("code"), *columns).dropDuplicates(["key", "code"])


def _sets(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """(item, shingles): full sets of the ``wanted`` items (item, key, code), read from one row each."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"item": batch["item"], "shingles": [shingle_set(text, words).astype("<u8").tobytes() for text in batch["text"]]})

    return _keyed(docs, "text").join(wanted, ["key", "code"]).select("item", "text").mapInPandas(run, "item long, shingles binary")


def group_document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are near copies of each other, and which one of each group to keep."""
    return group_near_duplicates(read(spark, tables_dir, "documents"), words=3, percent=85)


ship_by_value(sys.modules[__name__])
